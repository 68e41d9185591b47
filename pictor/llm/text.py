"""Shared text helpers: UTF-8 buffers, fast word hashes, repeatable samples.

Words are hashed with numpy over whole Arrow buffers.  A word's hash is the difference of
two running sums of byte values times powers of an odd number, moved to position 0 and
then mixed, so no Python object is made per word.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Bytes hashed at a time; longer runs happen only inside a single longer word.
_CHUNK_BYTES = 1 << 14
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))

# Bytes that separate words: white space only, or everything but letters and digits.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[9, 10, 11, 12, 13, 32]] = True
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def held_out(doc_id: Column, parts: int, part: int) -> Column:
    """Whether the id's checksum falls into the given part of so many."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % parts == part, F.lit(False))


def hash_share(key: Column) -> Column:
    """A repeatable, evenly spread number from 0 to 1 for a key."""
    return F.pmod(F.xxhash64(key, F.lit("share")), F.lit(1 << 40)) / float(1 << 40)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluates ``value`` once per row and passes it to ``body``.

    A column named in an earlier select may be copied into every place that uses it,
    also into the lambdas of array functions, which would evaluate it for each element.
    """
    return F.transform(F.array(value), body)[0]


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts and the offsets of each text; nulls are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(offsets, width)[texts.offset:texts.offset + len(texts) + 1]
    bounds = bounds.astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[bounds[0]:bounds[-1]], bounds - bounds[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit hashes evenly (the finaliser of SplitMix64)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_powers: tuple[np.ndarray, np.ndarray] = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < size:
        def table(base: np.uint64) -> np.ndarray:
            return np.cumprod(np.append(np.uint64(1), np.full(size, base)), dtype=np.uint64)
        _powers = table(_BASE), table(_BASE_INVERSE)
    return _powers


class Words(NamedTuple):
    """The words of several texts: hashes, byte ranges, and each text's first word and byte."""
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    text_starts: np.ndarray


def _looked_up(data: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The entry of a table of 256 bytes for each byte; much faster than indexing."""
    return np.frombuffer(data.tobytes().translate(table.tobytes()), table.dtype)


def words(texts: pa.Array, separators: np.ndarray = WHITE_SPACE) -> Words:
    """Hashes the texts' words, with A-Z in lower case; byte ranges count from the first text."""
    data, offsets = utf8(texts)
    inside = _looked_up(data, ~separators)
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside & (edge[:-1] | ~np.append(False, inside[:-1])))
    ends = np.flatnonzero(inside & (edge[1:] | ~np.append(inside[1:], False))) + 1
    hashes, lower = np.empty(len(starts), np.uint64), _looked_up(data, _LOWER)
    first = 0
    while first < len(starts):
        last = int(np.searchsorted(ends, starts[first] + _CHUNK_BYTES, "right"))
        last = max(last, first + 1)
        base = starts[first]
        part = lower[base:ends[last - 1]].astype(np.uint64)
        part += np.uint64(1)
        power, inverse = _power_tables(len(part))
        part *= power[:len(part)]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part, out=sums[1:])
        at, to = starts[first:last] - base, ends[first:last] - base
        hashes[first:last] = mix((sums[to] - sums[at]) * inverse[at])
        first = last
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets), offsets)


def shingles(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words and each text's first one.

    A text with fewer words has one shingle of all its words; one without words has none.
    """
    count = np.diff(found.offsets)
    number = np.where(count == 0, 0, np.maximum(count - size + 1, 1))
    offsets = np.append(0, np.cumsum(number))
    text = np.repeat(np.arange(len(count)), number)
    at = np.arange(offsets[-1]) - offsets[text] + found.offsets[text]
    short = np.flatnonzero((count < size) & (count > 0))
    padded = np.append(found.hashes, np.zeros(size, np.uint64))
    runs = np.zeros(len(found.hashes), np.uint64)
    for j in range(size):
        runs += padded[j:j + len(runs)]
        runs *= _BASE
    result = runs[at]
    for i in short:
        part = np.append(found.hashes[found.offsets[i]:found.offsets[i + 1]],
                         np.zeros(size - count[i], np.uint64))
        value = np.uint64(0)
        for h in part:
            value = np.uint64((int(value) + int(h)) * int(_BASE) & 0xFFFFFFFFFFFFFFFF)
        result[offsets[i]] = value
    return mix(result), offsets


def text_slices(texts: pa.Array, size: int = 1 << 20, most: int = 1_000) -> Iterator[pa.Array]:
    """The texts in runs of about ``size`` bytes and ``most`` texts at most, so that work on a run
    needs little memory."""
    offsets = utf8(texts)[1]
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
        last = min(max(last, first + 1), first + most, len(texts))
        yield texts.slice(first, last - first)
        first = last
    release_memory()


def release_memory() -> None:
    """Hands freed memory back to the system, as a worker lives on and serves other jobs."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)
