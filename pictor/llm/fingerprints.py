"""Order-independent document fingerprints that can be updated and compared.

A text is taken as a multiset of short paragraphs: its lines, sentences and table cells.
Each paragraph hashes to 128 random bits, and the fingerprint adds these bits lane by
lane over all paragraphs, modulo a power of two.  So texts with the same paragraphs in any
order have equal fingerprints, and adding or subtracting a paragraph's vector updates a
fingerprint without reading the rest of the text.

Seen as random signs, the lanes also form a sketch: the scalar product of two
fingerprints estimates how many paragraphs the texts share, with a standard error of about
0.09 for the likeness.

Everything here is a Column expression, so fingerprints cost no shuffle and no Python.
A vector is ``array<long>``: the number of paragraphs, then 64 sums of two lanes each (32
bits apart, which no text that fits a string can overflow).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pictor.llm.text import let

# A paragraph ends after a line end, a sentence end or a table cell; space after it is ignored.
PARAGRAPH_END = r"(?<=[\n.!?|])\s*"
LANES = 128
_TWO_LANES = (1 << 32) | 1
_LANE_MODULUS = 1 << 16


def paragraph_hashes(text: Column) -> Column:
    """A 64-bit hash of each paragraph; none for null and empty texts."""
    parts = F.filter(F.split(F.coalesce(text, F.lit("")), PARAGRAPH_END),
                     lambda part: part != "")
    return F.transform(parts, lambda part: F.xxhash64(part))


def _lane_sums(hashes: Column) -> Column:
    """32 sums over the hashes, each of bits j and j + 32."""
    return F.transform(
        F.sequence(F.lit(0), F.lit(31)),
        lambda j: F.aggregate(
            hashes, F.lit(0).cast("long"),
            lambda total, h: total + F.call_function("shiftrightunsigned", h, j)
            .bitwiseAND(F.lit(_TWO_LANES))))


def multiset_vector(text: Column) -> Column:
    """The additive vector of a text's paragraphs (all zeros without any)."""
    return let(paragraph_hashes(text), lambda hashes: F.concat(
        F.array(F.size(hashes).cast("long")),
        _lane_sums(hashes),
        let(F.transform(hashes, lambda h: F.xxhash64(h)), _lane_sums)))


def add(vector: Column, other: Column) -> Column:
    """The vector after the other's paragraphs are inserted."""
    return F.zip_with(vector, other, lambda a, b: a + b)


def subtract(vector: Column, other: Column) -> Column:
    """The vector after the other's paragraphs, all of them present, are deleted."""
    return F.zip_with(vector, other, lambda a, b: a - b)


def _hex(value: Column, width: int) -> Column:
    return F.lpad(F.lower(F.hex(value)), width, "0")


def fingerprint(vector: Column) -> Column:
    """The vector as hexadecimal text: paragraphs modulo 2^32, then lanes modulo 2^16."""
    low = F.lit(_LANE_MODULUS - 1)
    return F.concat(
        _hex(vector[0].bitwiseAND(F.lit((1 << 32) - 1)), 8),
        F.array_join(F.transform(
            F.slice(vector, 2, LANES // 2),
            lambda pair: F.concat(_hex(pair.bitwiseAND(low), 4),
                                  _hex(F.shiftright(pair, 32).bitwiseAND(low), 4))), ""))


def _signed_lanes(vector: Column) -> Column:
    """Each lane as the sum of a random sign per paragraph."""
    count = vector[0]
    return F.flatten(F.transform(
        F.slice(vector, 2, LANES // 2),
        lambda pair: F.array(
            (2 * pair.bitwiseAND(F.lit((1 << 32) - 1)) - count).cast("double"),
            (2 * F.shiftright(pair, 32) - count).cast("double"))))


def likeness(vector: Column, other: Column) -> Column:
    """The estimated share of common paragraphs (cosine of the counts), from 0 to 1.

    Equal vectors give exactly 1, also when both are empty; an empty and a filled one give 0.
    """
    def product(a: Column, b: Column) -> Column:
        return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0),
                           lambda total, x: total + x)

    def cosine(lanes: Column) -> Column:
        norms = F.sqrt(product(lanes["a"], lanes["a"]) * product(lanes["b"], lanes["b"]))
        share = product(lanes["a"], lanes["b"]) / F.nullif(norms, F.lit(0.0))
        return F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.coalesce(share, F.lit(0.0))))

    return F.when(vector == other, F.lit(1.0)).otherwise(let(
        F.struct(_signed_lanes(vector).alias("a"), _signed_lanes(other).alias("b")), cosine))
