"""Finding and removing long passages that repeat across documents, edited ones included.

Each text gives seeds: of every 16 consecutive eight-word shingles the one with the smallest
hash.  A shared run of 23 words therefore shares a seed, one of 50 words at least two.  Texts with two
seeds in common are compared with the first two texts of a seed (by text hash).  That may miss a passage
of which these have just a part.  So texts that share no passage around a seed with its first text, and all others of
that seed, are also looked up by stretches of 50 words and more: every run of 50 words, and edited stretches
by their two ends.  Each stretch that lies in no passage yet meets the first text that has it, then the first of
those left, and at last all earlier texts that have it.  A frequent piece of fewer words thus brings no pairs.
For a linked pair, matching seeds are chained in order with a cost for gaps, through a
Fenwick tree, and the chains are aligned word by word and extended at both ends.  A chain that
joins passages across too much other text is split into the longest parts that are alike enough.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pictor.llm.keyfilter import possibly_in
from pictor.llm.neardup import text_key
from pictor.llm.text import NOT_ALPHANUMERIC, Words, mix, shingles, text_slices, words
from pictor.session import materialize, prepare_workers
from pictor.tables import read_table

MIN_WORDS = 50
MIN_IDENTITY = 0.8
SEED_WORDS = 8
WINDOW = 16
# Chaining: the cost of a skipped word on either side.
GAP_COST = 0.1
# At an edit, both sides may skip this many words to a run of RESUME matching words.
MAX_EDIT = 8
RESUME = 4
# The most words of an edited stretch that is looked up by its two ends.
FRAME = 66
# Texts of a stretch that others meet one after the other, before those left meet all.
LEADERS = 2
# Size of the table that tells which shingles may be seeds.
MARK_BITS = 20
# Words compared at a time between two chained seeds.
STRIP = 4_096
# A place in both texts, and the words matched up to there.
Mark = tuple[int, int, int]
# The first and the last seed of a stretch of equal words, each by its place in both texts.
Run = tuple[int, int, int, int]
# Each seed of a text with all its places.
Places = dict[int, list[int]]
SPAN = ("struct<start:bigint,end:bigint,first_start:bigint,first_end:bigint,"
        "words:bigint,identity:double>")
SHARED = f"struct<spans:array<{SPAN}>,inside:array<bigint>>"


def _window_minima(hashes: np.ndarray) -> np.ndarray:
    """The smallest of each 16 consecutive hashes."""
    for step in (1, 2, 4, 8):
        hashes = np.minimum(hashes[:-step], hashes[step:]) if len(hashes) > step else hashes[:0]
    return hashes


def _minima(hashes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The window minima of each text's hashes, without direct repeats, and the texts they are of."""
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    smallest = _window_minima(hashes)
    inside = np.flatnonzero(text[:len(smallest)] == text[WINDOW - 1:])
    smallest, text = smallest[inside], text[inside]
    new = np.append(True, (smallest[1:] != smallest[:-1]) | (text[1:] != text[:-1]))[:len(text)]
    return smallest[new], text[new]


def seeds(texts: pa.Array) -> pa.Array:
    """The distinct seeds of each text; none for texts of fewer than 50 words."""
    result, numbers = [np.zeros(0, np.int64)], [np.zeros(1, np.int64)]
    for part in text_slices(texts):
        found = words(part, NOT_ALPHANUMERIC)
        smallest, text = _minima(*shingles(found, SEED_WORDS))
        long = np.diff(found.offsets)[text] >= MIN_WORDS
        smallest, text = smallest[long], text[long]
        order = np.lexsort((smallest, text))
        smallest, text = smallest[order], text[order]
        new = np.append(True, (smallest[1:] != smallest[:-1]) | (text[1:] != text[:-1]))[:len(text)]
        result.append(smallest[new].view(np.int64))
        numbers.append(np.bincount(text[new], minlength=len(part)))
    lengths = np.cumsum(np.concatenate(numbers)).astype(np.int32)
    return pa.ListArray.from_arrays(lengths, pa.array(np.concatenate(result)))


def _frames(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of stretches of a text's words, with the first word of each and the word after it.

    A key stands for 50 equal words, or for ``FRAME`` words or fewer, at least 50, that start and end
    alike with whatever lies between.
    """
    found = Words(hashes, hashes, hashes, np.array([0, len(hashes)]), hashes[:0])
    whole, ends = shingles(found, MIN_WORDS)[0], shingles(found, RESUME)[0]
    # Of every four consecutive ends, the one with the smallest hash.
    windows = np.lib.stride_tricks.sliding_window_view(ends, RESUME)
    at = np.unique(windows.argmin(axis=1) + np.arange(len(windows)))
    low, high = (np.searchsorted(at, at + size - RESUME, side) for size, side in ((MIN_WORDS, "left"), (FRAME, "right")))
    count = high - low
    first = np.repeat(np.arange(len(at)), count)
    last = np.arange(len(first)) - np.repeat(np.cumsum(count) - count, count) + low[first]
    # The same words at both ends tell nothing about what lies between.
    differ = ends[at[first]] != ends[at[last]]
    start, end = at[first[differ]], at[last[differ]]
    n = np.arange(len(whole))
    return (np.append(whole, mix(ends[start] + mix(ends[end]))), np.append(n, start),
            np.append(n + MIN_WORDS, end + RESUME))


def open_frames(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """The keys of each text's stretches that do not lie wholly within the given passages of it."""
    result: list[np.ndarray] = []
    for part in text_slices(texts):
        found = words(part, NOT_ALPHANUMERIC)
        for n, own in enumerate(spans.slice(len(result), len(part)).to_pylist()):
            keys, starts, ends = _frames(found.hashes[found.offsets[n]:found.offsets[n + 1]])
            if own:
                first, last = _characters(part[n].as_py(), found, n)
                covered = np.zeros(len(first) + 1, np.int64)
                for span in own:
                    covered[np.searchsorted(first, span["start"])] += 1
                    covered[np.searchsorted(last, span["end"], "right")] -= 1
                bare = np.append(0, np.cumsum(np.cumsum(covered[:-1]) == 0))
                keys = keys[bare[ends] > bare[starts]]
            result.append(np.unique(keys).view(np.int64))
    lengths = np.append(0, np.cumsum([len(x) for x in result])).astype(np.int32)
    return pa.ListArray.from_arrays(lengths, pa.array(np.concatenate([*result, np.zeros(0, np.int64)])))


def seed_places(hashes: np.ndarray, offsets: np.ndarray) -> list[Places]:
    """All places of each text's seeds in its shingles."""
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    smallest, owner = _minima(hashes, offsets)
    salt = mix(np.arange(1, len(offsets), dtype=np.uint64))
    keys, wanted = hashes ^ salt[text], smallest ^ salt[owner]
    # A small table rules out most of the others, so that few hashes are sorted.
    low = np.uint64((1 << MARK_BITS) - 1)
    marked = np.zeros(1 << MARK_BITS, bool)
    marked[wanted & low] = True
    chosen = np.flatnonzero(marked[keys & low])
    chosen = chosen[np.isin(keys[chosen], wanted)]
    result: list[Places] = [{} for _ in offsets[1:]]
    own = text[chosen]
    for n, value, i in zip(own.tolist(), hashes[chosen].tolist(), (chosen - offsets[own]).tolist()):
        result[n].setdefault(value, []).append(i)
    return result


def matching_seeds(one: Places, other: Places) -> list[tuple[int, int]]:
    """Places of shared seeds, in order of the first text.

    The n-th occurrence of a seed meets the n-th one of the other text.  Where that has fewer, they are
    met over again as often as all of them fit, and the last ones by what remains.
    """
    result = []
    for value in one.keys() & other.keys():
        here, there = one[value], other[value]
        whole = max(len(here) // len(there), 1) * len(there)
        result += [(i, there[n % len(there) if n < whole else n - len(here)]) for n, i in enumerate(here)]
    return sorted(result)


def equal_runs(anchors: list[tuple[int, int]], a: np.ndarray, b: np.ndarray) -> list[Run]:
    """Joins neighbouring anchors if all words between them are equal, too."""
    if not anchors:
        return []
    i, j = np.array(anchors).T
    step = np.diff(i)
    joined = (np.diff(j) == step) & (step <= WINDOW)
    at, k = np.flatnonzero(joined & (step > SEED_WORDS)), np.arange(SEED_WORDS, WINDOW)
    joined[at] = ((a[i[at, None] + k] == b[j[at, None] + k]) | (k >= step[at, None])).all(axis=1)
    first, last = np.flatnonzero(np.append(True, ~joined)), np.flatnonzero(np.append(~joined, True))
    return list(zip(i[first].tolist(), j[first].tolist(), i[last].tolist(), j[last].tolist()))


def chains(runs: list[Run]) -> list[list[Run]]:
    """Splits runs into chains that rise in both texts, the best first.

    A run adds its words less the gap cost to the best chain that ends before it in both texts.
    That cost is a sum over both texts, so a Fenwick tree of prefix maxima finds the best one.
    """
    rank = {j: r + 1 for r, j in enumerate(sorted({j for run in runs for j in run[1::2]}))}
    tree: list[tuple[float, int]] = [(-np.inf, -1)] * (len(rank) + 1)
    score, before = [0.0] * len(runs), [-1] * len(runs)
    for n, (i, j, x, y) in enumerate(runs):
        best, r = (-np.inf, -1), rank[j] - 1
        while r:
            best, r = max(best, tree[r]), r & (r - 1)
        score[n] = float(SEED_WORDS)
        if best[1] >= 0:
            last = runs[best[1]]
            new = min(SEED_WORDS, i - last[2], j - last[3])
            joined = best[0] - GAP_COST * (i + j) + new
            if joined > score[n]:
                score[n], before[n] = joined, best[1]
        score[n] += x - i
        entry, r = (score[n] + GAP_COST * (x + y), n), rank[y]
        while r < len(tree):
            tree[r] = max(tree[r], entry)
            r += r & -r
    result, used = [], [False] * len(runs)
    for n in sorted(range(len(runs)), key=lambda n: -score[n]):
        chain = []
        while n >= 0 and not used[n]:
            used[n] = True
            chain.append(runs[n])
            n = before[n]
        if chain:
            result.append(chain[::-1])
    return result


def _same(a: np.ndarray, b: np.ndarray) -> int:
    """How many words two runs share from their start."""
    n = min(len(a), len(b))
    if not n:
        return 0
    differs = a[:n] != b[:n]
    first = int(differs.argmax())
    return first if differs[first] else n


def _extend(a: np.ndarray, b: np.ndarray) -> list[Mark]:
    """Where the passage that both start with is interrupted by edits, and last where it ends."""
    i = j = matched = 0
    marks = [(0, 0, 0)]
    while True:
        n = _same(a[i:i + 512], b[j:j + 512])
        i, j, matched = i + n, j + n, matched + n
        if n == 512:
            continue
        marks.append((i, j, matched))
        runs = [x[at:at + MAX_EDIT + RESUME] for x, at in ((a, i), (b, j))]
        if min(map(len, runs)) < RESUME:
            return marks
        equal = runs[0][:, None] == runs[1]
        resumes = equal[:len(equal) - RESUME + 1, :equal.shape[1] - RESUME + 1].copy()
        for k in range(1, RESUME):
            resumes &= equal[k:k + resumes.shape[0], k:k + resumes.shape[1]]
        resumes = np.argwhere(resumes)
        if not len(resumes):
            return marks
        x, y = min(resumes.tolist(), key=lambda skip: (max(skip), sum(skip)))
        i, j = i + x, j + y
        marks.append((i, j, matched))


def common_words(a: list[int], b: list[int]) -> int:
    """The length of the longest common subsequence.

    One bit for each word of ``a`` says whether the best subsequence so far can still grow there, so
    an addition takes up a word of ``b``.  Runs of ``STRIP`` bits, joined by their carries, bound memory.
    """
    carries, result = [0] * len(b), 0
    for at in range(0, len(a), STRIP):
        strip, places = a[at:at + STRIP], dict[int, int]()
        for i, word in enumerate(strip):
            places[word] = places.get(word, 0) | 1 << i
        free = full = (1 << len(strip)) - 1
        for j, word in enumerate(b):
            met = free & places.get(word, 0)
            moved = free + met + carries[j]
            carries[j] = moved >> len(strip)
            free = moved & full | free - met
        result += len(strip) - free.bit_count()
    return result


def _matched(a: np.ndarray, b: np.ndarray) -> int:
    """Words that two runs have in common, in order: both ends first, then what lies between."""
    ends = _same(a, b)
    a, b = a[ends:][::-1], b[ends:][::-1]
    last = _same(a, b)
    return ends + last + common_words(a[last:].tolist(), b[last:].tolist())


def _between(a: np.ndarray, b: np.ndarray) -> list[Mark]:
    """Marks from the start to the end of two runs: what follows the text before them, what lies
    between, and what leads up to the text after them."""
    on = _extend(a, b)
    i, j, matched = on[-1]
    back = _extend(a[i:][::-1], b[j:][::-1])
    x, y, last = back[-1]
    matched += _matched(a[i:len(a) - x], b[j:len(b) - y])
    return on + [(len(a) - p, len(b) - q, matched + last - m) for p, q, m in back[::-1]]


def alike_parts(marks: list[Mark]) -> list[tuple[Mark, Mark]]:
    """The longest part between two marks that is long and alike enough, then those beside it."""
    places = np.array(marks)
    steps = np.diff(places, axis=0)
    # A part is alike enough if this sum does not fall from its first mark to its last.
    gain = np.append(0, np.cumsum(np.rint(steps[:, 2] * 100 - steps[:, :2].max(axis=1) * 100 * MIN_IDENTITY)))
    result, waiting = [], [(0, len(marks))]
    while waiting:
        low, high = waiting.pop()
        if high - low < 2:
            continue
        own = gain[low:high]
        first = low + np.searchsorted(-np.minimum.accumulate(own), -own)
        words = places[low:high, 0] - places[first, 0]
        last = int(words.argmax())
        if words[last] >= MIN_WORDS:
            start, end = int(first[last]), low + last
            result.append((marks[start], marks[end]))
            waiting += [(low, start + 1), (end, high)]
    return result


def align(a: np.ndarray, b: np.ndarray, a_shingles: np.ndarray, b_shingles: np.ndarray
          ) -> list[tuple[int, int, int, int, float]]:
    """Passages (a start, a end, b start, b end, identity) of two texts' word hashes."""
    return align_at(a, b, *(seed_places(x, np.array([0, len(x)]))[0] for x in (a_shingles, b_shingles)))


def align_at(a: np.ndarray, b: np.ndarray, a_seeds: Places, b_seeds: Places
             ) -> list[tuple[int, int, int, int, float]]:
    """The passages of ``align`` for two texts whose seeds are placed already."""
    result: list[tuple[int, int, int, int, float]] = []
    for chain in chains(equal_runs(matching_seeds(a_seeds, b_seeds), a, b)):
        (i, j, *_), (*_, x, y) = chain[0], chain[-1]
        if any(s <= i and x + SEED_WORDS <= e for s, e, *_ in result):
            continue
        gaps = [(a[p:r], b[q:s]) for (*_, p, q), (r, s, *_) in zip(chain, chain[1:])]
        inner = [_matched(*gap) for gap in gaps]
        equal = [run[2] - run[0] for run in chain]
        back, on = _extend(a[:i][::-1], b[:j][::-1]), _extend(a[x:], b[y:])
        marks = [(i - p, j - q, back[-1][2] - m) for p, q, m in back[::-1]]
        whole = marks[0], (x + on[-1][0], y + on[-1][1], back[-1][2] + sum(inner) + sum(equal) + on[-1][2])
        parts = [whole]
        if _identity(*whole) < MIN_IDENTITY:
            marks.append((*chain[0][2:], marks[-1][2] + equal[0]))
            for (*_, p, q), gap, matched, run, same in zip(chain, gaps, inner, chain[1:], equal[1:]):
                # Few other words need no closer look.
                steps = _between(*gap) if max(map(len, gap)) - matched > MAX_EDIT else [
                    (0, 0, 0), (*map(len, gap), matched)]
                before = marks[-1][2]
                marks += [(p + u, q + v, before + m) for u, v, m in steps[1:]]
                marks.append((*run[2:], marks[-1][2] + same))
            before = marks[-1][2]
            marks += [(x + u, y + v, before + m) for u, v, m in on[1:]]
            parts = alike_parts(marks)
        for first, last in parts:
            start, end = first[0], last[0]
            if end - start >= MIN_WORDS and not any(s <= start and end <= e for s, e, *_ in result):
                result.append((start, end, first[1], last[1], _identity(first, last)))
    return sorted(result)


def _identity(first: Mark, last: Mark) -> float:
    return (last[2] - first[2]) / max(last[0] - first[0], last[1] - first[1], 1)


def seeds_inside(places: Places, spans: list[tuple[int, int, int, int, float]]) -> np.ndarray:
    """The seeds of a text that occur only inside the given passages of it."""
    inside = {i for start, end, *_ in spans for i in range(start, end - SEED_WORDS + 1)}
    return np.array(sorted(value for value, own in places.items() if inside.issuperset(own)), np.uint64).view(np.int64)


def shared_passages(texts: pa.Array, others: pa.Array) -> pa.Array:
    """Passages of each text that the other one beside it has too, with character positions, and the
    seeds inside them."""
    result: list[dict] = []
    for part in text_slices(texts):
        # A text that is in many pairs is hashed, and its seeds and characters are placed, once.
        pair = [x.dictionary_encode() for x in (part, others.slice(len(result), len(part)))]
        found: list[Words] = [words(x.dictionary, NOT_ALPHANUMERIC) for x in pair]
        seeded = [seed_places(*shingles(x, SEED_WORDS)) for x in found]
        characters = [lru_cache(None)(lambda n, x=x, w=w: _characters(x.dictionary[n].as_py(), w, n))
                      for x, w in zip(pair, found)]
        for at in zip(*(x.indices.to_pylist() for x in pair)):
            own = [w.hashes[w.offsets[n]:w.offsets[n + 1]] for w, n in zip(found, at)]
            seeds_of = [x[n] for x, n in zip(seeded, at)]
            spans = align_at(*own, *seeds_of)
            places = [locate(n) for locate, n in zip(characters, at)] if spans else []
            result.append({"inside": seeds_inside(seeds_of[0], spans) if spans else [], "spans": [{
                "start": int(places[0][0][s]), "end": int(places[0][1][e - 1]),
                "first_start": int(places[1][0][p]), "first_end": int(places[1][1][q - 1]),
                "words": e - s, "identity": identity} for s, e, p, q, identity in spans]})
    span = pa.struct([(c, pa.int64()) for c in ("start", "end", "first_start", "first_end", "words")]
                     + [("identity", pa.float64())])
    return pa.array(result, pa.struct([("spans", pa.list_(span)), ("inside", pa.list_(pa.int64()))]))


def _characters(text: str, found: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Character positions where the words of text ``n`` start and end."""
    data = np.frombuffer(text.encode(), np.uint8)
    number = np.append(0, np.cumsum((data & 0xC0) != 0x80))
    own = slice(found.offsets[n], found.offsets[n + 1])
    base = found.text_starts[n]
    return number[found.starts[own] - base], number[found.ends[own] - base]


def _texts(ids: DataFrame, keyed: DataFrame) -> DataFrame:
    """The stored text of each listed id."""
    needed = materialize(ids.distinct(), "passages")
    return materialize(keyed.where(possibly_in(needed, "id")(F.col("id"))).join(needed, "id", "left_semi").groupBy(
        "id").agg(F.first("text").alias("text")), "passages")


def _compared(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Stored rows (id, first, spans, inside) of the pairs (id, first) that share a passage."""
    both = pairs.join(texts, "id").join(texts.select(
        F.col("id").alias("first"), F.col("text").alias("first_text")), "first")
    found = both.select("id", "first", F.arrow_udf(shared_passages, SHARED)("text", "first_text").alias("found"))
    # Filtered after storing: a filter on the result would compare every pair a second time.
    return materialize(found.select("id", "first", "found.*"), "passages").where(F.size("spans") > 0)


def _still_open(frames: DataFrame, texts: DataFrame, found: DataFrame) -> DataFrame:
    """Stored rows (id, frame) of the listed stretches that do not lie within passages found already."""
    listed = frames.groupBy("id").agg(F.collect_list("frame").alias("listed"))
    spans = found.select("id", F.explode("spans").alias("span")).groupBy("id").agg(
        F.collect_set(F.struct("span.start", "span.end")).alias("spans"))
    bare = F.arrow_udf(open_frames, "array<bigint>")("text", "spans")
    return materialize(texts.join(listed, "id").join(spans, "id", "left").select(
        "id", F.array_intersect(bare, "listed").alias("frames")), "passages").select(
        "id", F.explode("frames").alias("frame"))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Rows (text_key, first_key, start, end, first_start, first_end, words, identity).

    Each row is a passage of 50 words or more, at least 80% the same, that the text ``text_key``
    shares with ``first_key``, a text that comes before it by hash.  A stretch that lies within passages shared with
    some earlier texts needs no row for each other text that has it.  Equal texts count as one text.  Null, empty
    and short texts have no passages.
    """
    prepare_workers(docs.sparkSession)
    keyed = docs.select(text_key(F.col("text")).alias("id"), "text").where("id IS NOT NULL")
    seeded = materialize(keyed.select("id", F.arrow_udf(seeds, "array<bigint>")("text").alias("seeds"))
                         .groupBy("id").agg(F.first("seeds").alias("seeds")),
                         "passages").select("id", F.explode("seeds").alias("seed"))
    repeated = seeded.groupBy("seed").agg(F.count("*").alias("n")).where("n > 1")
    # The seeds that each text has in common with others, the rarest first.
    common = materialize(seeded.join(repeated, "seed").groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct("n", "seed")))["seed"].alias("seeds")).where(F.size("seeds") > 1),
        "passages")
    others = common.select(F.col("id").alias("first"), F.col("seeds").alias("first_seeds"))
    two_seeds = F.size(F.array_intersect("seeds", "first_seeds")) > 1
    # Texts with two seeds in common also meet without the most frequent seed of each.
    rare = common.select("id", F.explode(F.slice("seeds", 1, F.size("seeds") - 1)).alias("seed"))
    shared = rare.join(rare.groupBy("seed").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1"), "seed")
    second = shared.where("first < id").groupBy("seed").agg(F.min("id").alias("second"))
    held = materialize(shared.join(second, "seed"), "passages")
    pairs = materialize(held.select("id", F.explode(F.array("first", "second")).alias("first")).where(
        "first < id").distinct().join(common, "id").join(others, "first").where(two_seeds).select("id", "first"), "passages")
    found = _compared(pairs, _texts(pairs.select("id").union(pairs.select("first")), keyed))
    # Where a text shares no passage around a seed with its first text, all texts of that seed are looked
    # up by whole stretches of 50 words and more, so that a frequent short piece brings no pairs.
    apart = held.where("second < id").select("id", "seed", "first").join(
        found.select("id", "first", F.explode("inside").alias("seed")), ["id", "seed", "first"], "left_anti")
    texts = _texts(held.join(apart.select("seed").distinct(), "seed", "left_semi").select("id"), keyed)
    framed = materialize(texts.select("id", F.arrow_udf(open_frames, "array<bigint>")(
        "text", F.lit(None).cast("array<struct<start:bigint,end:bigint>>")).alias("frames")), "passages").select(
        "id", F.explode("frames").alias("frame"))
    repeats = framed.groupBy("frame").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    met = materialize(framed.join(repeats.drop("n"), "frame"), "passages").select("id", "frame", "first")
    # Stretches that are not yet within passages meet the first text that has them, then the first of
    # those still left, and at last every earlier text.
    left = met.where("first < id")
    for _ in range(LEADERS):
        more = materialize(left.where("first < id").select("id", "first").distinct().join(
            pairs, ["id", "first"], "left_anti"), "passages")
        pairs, found = pairs.union(more), found.unionByName(_compared(more, texts))
        left = _still_open(left, texts, found)
        left = left.join(left.groupBy("frame").agg(F.min("id").alias("first")), "frame")
    rest = materialize(left.select("id", "frame").join(met.select("frame", F.col("id").alias("first")), "frame").where(
        "first < id").select("id", "first").distinct().join(pairs, ["id", "first"], "left_anti"), "passages")
    found = found.unionByName(_compared(rest, texts))
    return found.select(F.col("id").alias("text_key"), F.col("first").alias("first_key"), F.inline("spans"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """The documents without passages that another text, kept whole there, has too.

    Only texts that may lose a passage are shuffled.  Rows and columns stay, whatever their names; ``n_chars`` follows the text if there is one.  Equal texts lose
    the same passages, so remove copies of whole documents first.
    """
    spans = materialize(repeated_passages(docs).groupBy("text_key").agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("cuts")), "passages")

    def cut(texts: pa.Array, cuts: pa.Array) -> pa.Array:
        result = []
        for text, spans in zip(texts.to_pylist(), cuts.to_pylist()):
            kept, at = [], 0
            for span in spans or ():
                kept.append(text[at:max(at, span["start"])])
                at = max(at, span["end"])
            result.append(text if text is None or not spans else "".join([*kept, text[at:]]))
        return pa.array(result, pa.string())

    rows = docs.select(F.struct("*").alias("row"), text_key(F.col("text")).alias("text_key"))
    marked = rows.withColumn("listed", possibly_in(spans, "text_key")(F.col("text_key")))
    joined = marked.where("listed").join(spans, "text_key", "left")
    changed = {"text": F.arrow_udf(cut, "string")("row.text", "cuts")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.col("cuts").isNull(), F.col("row.n_chars")).otherwise(
            F.length(changed["text"])).cast(docs.schema["n_chars"].dataType)
    return joined.select(*(changed.get(name, F.col(f"row.`{name}`")).alias(name) for name in docs.columns)).unionByName(
        marked.where("NOT listed").select("row.*"))


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage that a document shares with an earlier text, and a document with that text.

    A document whose whole text repeats another's is listed with it as one passage.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    passages = repeated_passages(docs)
    keyed = materialize(docs.select("doc_id", text_key(F.col("text")).alias("text_key")).where(
        "text_key IS NOT NULL"), "passages")
    holders = keyed.groupBy("text_key").agg(F.min("doc_id").alias("first_doc_id"), F.count("*").alias("n"))
    repeated = materialize(holders.where("n > 1").drop("n"), "passages")
    # Words are counted in repeated texts only.
    copies = docs.withColumn("text_key", text_key(F.col("text"))).where(
        possibly_in(repeated, "text_key")(F.col("text_key"))).select(
        "doc_id", "text_key", F.length("text").cast("long").alias("chars"),
        F.size(F.split("text", r"\s+")).cast("long").alias("words")).join(repeated, "text_key").where(
        (F.col("doc_id") != F.col("first_doc_id")) & (F.col("words") >= MIN_WORDS))
    zero = F.lit(0).cast("long")
    whole = copies.select("doc_id", "first_doc_id", zero.alias("start"), F.col("chars").alias("end"),
                          zero.alias("first_start"), F.col("chars").alias("first_end"), "words",
                          F.lit(1.0).alias("identity"))
    return passages.join(keyed, "text_key").join(
        holders.withColumnRenamed("text_key", "first_key"), "first_key"
    ).select(whole.columns).unionByName(whole)
