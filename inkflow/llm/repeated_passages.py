"""Passages that repeat across documents, also with small differences.

Runs of five words are sampled by their hashes and joined as seeds. The seeds that two documents share are
chained in order, where each gap costs, and every chain is aligned word by word to find where the common
passage begins and ends. Each seed is compared with its first document only, so a passage that thousands of
documents share gives one row per document, not one per pair. Long runs of words are sampled as well: documents
that share a whole passage meet by them, even where earlier documents hold all its seeds in pieces. Where the
holders of a long run go on with different words, its first document may share too little with them, so there
every run of the wanted length is compared.

Most runs of a corpus are in one document only. Therefore only seeds are compared for all texts; long runs are
taken from stretches whose seeds other documents have too, as an equal long run has equal seeds.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inkflow.llm.shingles import mix, shingle_hashes, text_bytes, text_slices, word_hashes
from inkflow.session import materialize

#: Words in a seed, and in how many successive seeds the one with the smallest hash is kept. Two texts with
#: an equal run of SEED + WINDOW - 1 words have a seed in common, as have passages of 50 words with up to three
#: changed ones (6 %). WINDOW is a power of two.
SEED, WINDOW = 5, 8

#: Cost of a word of gap between chained seeds, against a gain of SEED for each seed.
GAP_COST = 0.1

#: Words around a chain that are compared too: the ends of a passage may lie this far from a seed.
MARGIN = 64

#: Of the words that one side has more or changed, at most this many lie together within a passage.
BREAK = 12


#: The order in which ``walk`` tries to skip words of both texts: fewest edits first, and of these equal steps first.
_STEPS = np.empty((BREAK + 1, BREAK + 1), dtype=np.int64)
for _rank, _step in enumerate(sorted(np.ndindex(_STEPS.shape), key=lambda s: (max(s), s[0] != s[1], s[0] < s[1], min(s)))):
    _STEPS[_step] = _rank


def sampled_seeds(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the seeds to keep: the smallest hash of every window, and of equal neighbours among them the first.

    The second array has the place of the last of these neighbours.
    """
    if len(runs) <= WINDOW:
        only = np.array([int(runs.argmin())]) if len(runs) else np.empty(0, np.int64)
        return only, only
    low = runs.copy()
    step = 1
    while step < WINDOW:  # the minimum of the next WINDOW values, by doubling
        low[: len(low) - step] = np.minimum(low[: len(low) - step], low[step:])
        step *= 2
    # A seed is kept if it is the smallest of a window that it lies in.
    windows = low[: len(runs) - WINDOW + 1]
    best = windows.copy()
    reach = np.concatenate([np.zeros(WINDOW - 1, np.uint64), best, np.zeros(WINDOW - 1, np.uint64)])
    step = 1
    while step < WINDOW:
        reach[: len(reach) - step] = np.maximum(reach[: len(reach) - step], reach[step:])
        step *= 2
    kept = np.flatnonzero(reach[: len(runs)] == runs)
    changes = np.flatnonzero(runs[kept[1:]] != runs[kept[:-1]])
    return kept[np.append(0, changes + 1)], kept[np.append(changes, len(kept) - 1)]


def chains(places: list[tuple[int, int]]) -> list[list[tuple[int, int]]]:
    """Chain matches (place in one text, place in the other) that rise in both texts, best chains first.

    A match adds SEED to a chain and each word between matches takes off GAP_COST. As that cost is linear,
    the best earlier match is the one with the largest (score + cost of its own place), which a Fenwick
    tree over the second place keeps as prefix maxima.
    """
    places = sorted(set(places), key=lambda p: (p[0], -p[1]))
    rank = {y: r for r, y in enumerate(sorted({y for _, y in places}), 1)}
    tree: list[tuple[float, int]] = [(float("-inf"), -1)] * (len(rank) + 1)
    scores, previous = [], []
    for i, (x, y) in enumerate(places):
        best, r = (float("-inf"), -1), rank[y] - 1
        while r > 0:
            best = max(best, tree[r])
            r -= r & -r
        gain = best[0] - GAP_COST * (x + y)
        scores.append(SEED + max(gain, 0.0))
        previous.append(best[1] if gain > 0 else -1)
        entry, r = (scores[i] + GAP_COST * (x + y), i), rank[y]
        while r < len(tree):
            tree[r] = max(tree[r], entry)
            r += r & -r
    found, used = [], [False] * len(places)
    for i in sorted(range(len(places)), key=lambda i: -scores[i]):
        chain = []
        while i >= 0 and not used[i]:
            used[i] = True
            chain.append(places[i])
            i = previous[i]
        if chain:
            found.append(chain[::-1])
    return found


def walk(one: np.ndarray, other: np.ndarray) -> tuple[int, int, int]:
    """Align two word sequences from their start for as long as they stay alike.

    Returns the words used of each and the edits. After a difference, the sequences go on where the next
    four words agree with the least edits; without such a place within BREAK words, the alignment ends.
    """
    i = j = edits = 0
    while True:
        length = min(len(one) - i, len(other) - j)
        step = 256
        while length > 0:
            differ = one[i : i + min(step, length)] != other[j : j + min(step, length)]
            same = int(differ.argmax()) if differ.any() else len(differ)
            i, j, length = i + same, j + same, length - same
            if same < len(differ):
                break
            step *= 4
        ahead = one[i : i + BREAK + 4, None] == other[None, j : j + BREAK + 4]
        if min(ahead.shape) < 4:
            return i, j, edits
        agree = ahead[:-3, :-3] & ahead[1:-2, 1:-2] & ahead[2:-1, 2:-1] & ahead[3:, 3:]
        if not agree.any():
            return i, j, edits
        step = np.where(agree, _STEPS[: agree.shape[0], : agree.shape[1]], _STEPS.size)
        a, b = divmod(int(step.argmin()), step.shape[1])
        i, j, edits = i + a, j + b, edits + max(a, b)


def long_runs(runs: np.ndarray, width: int) -> np.ndarray:
    """A hash for each run of ``width`` words, from the hashes of the seeds that cover it."""
    count = max(0, len(runs) + SEED - width)
    total = np.zeros(count, dtype=np.uint64)
    for k in [*range(0, width - SEED, SEED), width - SEED]:
        total = mix(total + runs[k : k + count])
    return total


def long_width(least: int) -> int:
    """Words in the sampled long runs: any two texts with ``least`` equal words in a row have one in common."""
    return max(SEED + 1, least - WINDOW + 1)


def _seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch):
            words, bounds = word_hashes(*text_bytes(part.column("text")))
            seeds = shingle_hashes(words, SEED)
            found = [sampled_seeds(seeds[a : max(a, b - SEED + 1)]) for a, b in zip(bounds[:-1], bounds[1:])]
            rows = np.repeat(np.arange(len(part)), [len(places) for places, _ in found])
            places, lasts = (np.concatenate(x).astype(np.int64) for x in zip(*found))
            yield pa.record_batch([part.column("doc_id").take(pa.array(rows)), pa.array(places.astype(np.int32)),
                                   pa.array((lasts - places).astype(np.int32)), pa.array(seeds[places + bounds[:-1][rows]].view(np.int64))],
                                  names=["doc_id", "place", "reach", "seed"])


def _stretches(least: int) -> object:
    """Where sampled long runs may begin that another document has too: places between which no window lacks a shared seed."""
    inner = long_width(least) - SEED + 1 - WINDOW  # the last window of a long run begins this far from its start

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, seeds in zip(batch.column("doc_id").to_pylist(), batch.column("seeds")):
                places = seeds.values.field("place").to_numpy()
                ends = np.maximum.accumulate(places + seeds.values.field("reach").to_numpy())
                gaps = np.flatnonzero(places[1:] - ends[:-1] > WINDOW)
                first, last = places[np.append(0, gaps + 1)] - WINDOW + 1, ends[np.append(gaps, len(ends) - 1)] - inner
                if (wide := first <= last).any():
                    rows.append((doc_id, [{"first": a, "last": b} for a, b in zip(first[wide].tolist(), last[wide].tolist())]))
            if rows:
                doc_id, stretches = zip(*rows)
                yield pa.record_batch([pa.array(doc_id, pa.int64()), pa.array(stretches, pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())])))],
                                      names=["doc_id", "stretches"])

    return run


def _long_runs(least: int) -> object:
    """Sampled long runs that begin in the given stretches, each with a hash of the ``least`` words from there.

    A text that ends before has the hash of all its words instead.
    """
    long = long_width(least)
    wanted = max(least, long)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                words, bounds = word_hashes(*text_bytes(part.column("text")))
                seeds = shingle_hashes(words, SEED)
                runs, whole = long_runs(seeds, long), long_runs(seeds, wanted)
                found = []
                for a, b, stretches in zip(bounds[:-1].tolist(), bounds[1:].tolist(), part.column("stretches").to_pylist()):
                    places, _ = sampled_seeds(runs[a : max(a, b - long + 1)])
                    near = np.zeros(len(places), dtype=bool)
                    for s in stretches:
                        near |= (places >= s["first"]) & (places <= s["last"])
                    found.append(places[near])
                rows = np.repeat(np.arange(len(part)), [len(x) for x in found])
                places = np.concatenate(found).astype(np.int64)
                at = places + bounds[:-1][rows]
                texts = np.array([words[a:b].sum(dtype=np.uint64) for a, b in zip(bounds[:-1], bounds[1:])], dtype=np.uint64)
                ahead = texts[rows]
                inside = at + wanted <= bounds[1:][rows]
                ahead[inside] = whole[at[inside]]
                yield pa.record_batch([part.column("doc_id").take(pa.array(rows)), pa.array(places.astype(np.int32)),
                                       pa.array(runs[at].view(np.int64)), pa.array(ahead.astype(np.uint32).view(np.int32))],
                                      names=["doc_id", "place", "seed", "ahead"])

    return run


def _whole_runs(least: int) -> object:
    """Every run of ``least`` words that covers one of the given long runs, with the first document of that run."""
    wanted = max(least, long_width(least))
    spare = wanted - long_width(least)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                words, bounds = word_hashes(*text_bytes(part.column("text")))
                whole = long_runs(shingle_hashes(words, SEED), wanted)
                rows = []
                for doc_id, a, b, held in zip(part.column("doc_id").to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist(), part.column("held").to_pylist()):
                    known = {p: h["first_id"] for h in held for p in range(max(0, h["place"] - spare), min(h["place"], b - a - wanted) + 1)}
                    rows += [(doc_id, p, a + p, first_id) for p, first_id in known.items()]
                if rows:
                    doc_id, place, at, known_id = zip(*rows)
                    yield pa.record_batch([pa.array(doc_id, pa.int64()), pa.array(place, pa.int32()), pa.array(whole[np.array(at)].view(np.int64)),
                                           pa.array(known_id, pa.int64())], names=["doc_id", "place", "seed", "known_id"])

    return run


def _chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for x in batch.to_pylist():
            for chain in chains([(m["place"], m["first_place"]) for m in x["matches"]]):
                (a, b), (c, d) = chain[0], chain[-1]
                rows.append((x["doc_id"], a, c + SEED, x["first_id"], b, d + SEED))
        if rows:
            yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*rows)],
                                  names=["doc_id", "start", "end", "other_id", "other_start", "other_end"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of each wanted span of a text, with a margin, as hashes."""
    for batch in batches:
        for part in text_slices(batch):
            words, bounds = word_hashes(*text_bytes(part.column("text")))
            rows = []
            for first, last, spans in zip(bounds[:-1].tolist(), bounds[1:].tolist(), part.column("spans").to_pylist()):
                for s in spans:
                    low, high = first + max(0, s["start"] - MARGIN), min(last, first + s["end"] + MARGIN)
                    rows.append((s["chain"], s["side"], low - first, (words[low:high] >> np.uint64(32)).astype(np.uint32).tobytes()))
            if rows:
                chain, side, start, cut = zip(*rows)
                yield pa.record_batch([pa.array(chain, pa.string()), pa.array(side, pa.int32()), pa.array(start, pa.int64()), pa.array(cut, pa.binary())],
                                      names=["chain", "side", "first", "words"])


def _align(least: int) -> object:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = set()
            for chain, cuts in zip(batch.column("chain").to_pylist(), batch.column("cuts").to_pylist()):
                doc_id, start, other_id, other_start = map(int, chain.split(","))
                sides = [[(c["first"], np.frombuffer(c["words"], dtype=np.uint32)) for c in cuts if c["side"] == side] for side in (0, 1)]
                for (first, one), (other_first, other) in product(*sides):  # more than one of each only where rows share a doc_id
                    a, b = start - first, other_start - other_first
                    left, other_left, before = walk(one[:a][::-1], other[:b][::-1])
                    right, other_right, after = walk(one[a:], other[b:])
                    if left + right >= least:
                        rows.add((doc_id, start - left, start + right, other_id, other_start - other_left, other_start + other_right, before + after))
            if rows:
                yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*rows)],
                                      names=["doc_id", "start", "end", "other_id", "other_start", "other_end", "edits"])

    return run


def _shared(runs: DataFrame, *columns: str) -> DataFrame:
    """The rows whose run (``seed``) two or more documents hold, with the run's first document and place there."""
    same = Window.partitionBy("seed")
    held = runs.select("*", F.min(F.struct("doc_id", "place")).over(same).alias("first"), F.max("doc_id").over(same).alias("last"))
    return held.where("first.doc_id < last").select(
        "doc_id", "place", F.col("first.doc_id").alias("first_id"), F.col("first.place").alias("first_place"), *columns)


def repeated_passages(documents: DataFrame, least: int = 50) -> DataFrame:
    """Passages of at least ``least`` words that a document shares with an earlier one (by doc_id).

    Returns doc_id, start and end, other_id, other_start and other_end (places in words, end exclusive) and
    edits. Letters A-Z match in either case. Of the documents that share a passage, the others are compared
    with the first, so together the rows connect all of them. Where earlier documents hold long pieces of a passage,
    a row may end 64 words from the last run that no earlier one has. Null and short texts share nothing; rows
    without a doc_id, and repeats within one document, are not reported.
    """
    rows = documents.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    seeds = materialize(_shared(rows.mapInArrow(_seeds, "doc_id long, place int, reach int, seed long"), "reach"), "seeds")
    if long_width(least) - SEED + 1 < WINDOW:  # so short a run may hold no seed
        near = rows.withColumn("stretches", F.expr("array(named_struct('first', 0, 'last', 2147483647))"))
    else:
        places = seeds.groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("place", "reach"))).alias("seeds"))
        near = rows.join(materialize(places.mapInArrow(
            _stretches(least), "doc_id long, stretches array<struct<first: int, last: int>>"), "stretches"), "doc_id")
    runs = near.mapInArrow(_long_runs(least), "doc_id long, place int, seed long, ahead int")
    same = Window.partitionBy("seed")
    runs = materialize(_shared(runs.withColumn("parting", F.min("ahead").over(same) != F.max("ahead").over(same)), "parting"), "long-runs")
    # Later documents may share a whole run where each shares only a part of it with the first one.
    parting = materialize(runs.where("parting").groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("place", "first_id"))).alias("held")), "parting")
    whole = rows.join(parting, "doc_id").mapInArrow(_whole_runs(least), "doc_id long, place int, seed long, known_id long")
    hidden = _shared(whole, "known_id").where("first_id <> known_id").drop("known_id")
    pairs = seeds.drop("reach").unionByName(runs.drop("parting")).unionByName(hidden).where("doc_id <> first_id")
    matches = pairs.groupBy("doc_id", "first_id").agg(F.collect_list(F.struct("place", "first_place")).alias("matches"))
    found = materialize(matches.mapInArrow(
        _chain, "doc_id long, start long, end long, other_id long, other_start long, other_end long"), "chains")
    # A chain may be short of the passage by a margin at both ends.
    found = found.where(F.col("end") - F.col("start") + 2 * MARGIN >= least).withColumn(
        "chain", F.concat_ws(",", "doc_id", "start", "other_id", "other_start"))
    spans = found.select("doc_id", F.struct("chain", F.lit(0).alias("side"), "start", "end").alias("span")).union(
        found.select("other_id", F.struct("chain", F.lit(1).alias("side"), F.col("other_start").alias("start"), F.col("other_end").alias("end"))))
    # The first document of a passage that very many share holds its span once for each of them: such lists are split.
    spans = spans.groupBy("doc_id", F.pmod(F.xxhash64("span.chain"), F.lit(64)).alias("part")).agg(F.collect_list("span").alias("spans"))
    cuts = rows.join(spans.drop("part"), "doc_id").mapInArrow(_cut, "chain string, side int, first long, words binary")
    both = cuts.groupBy("chain").agg(F.collect_set(F.struct("side", "first", "words")).alias("cuts"))
    return both.mapInArrow(
        _align(least), "doc_id long, start long, end long, other_id long, other_start long, other_end long, edits long").distinct()
