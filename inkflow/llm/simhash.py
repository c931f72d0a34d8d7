"""Near duplicates by SimHash: fingerprints that differ in a few bits, found with vantage-point trees.

A vantage-point tree splits fingerprints by their distance from a chosen one, the vantage point. By the
triangle inequality two fingerprints that differ in t bits have distances that differ by at most t, so only
fingerprints within t of the boundary belong to both sides. Distances between 64-bit fingerprints lie close
together and t = 3 would put a third of them on both sides of every split. There is a tree for each half
of the bits instead: fingerprints that differ in 3 bits differ in at most one bit of one half, and its tree
needs an overlap of one.

The upper part of each tree is grown on a bounded sample and deals all fingerprints to shards. Each shard
grows its own part further and compares the fingerprints of each leaf in full, so every pair is found.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from inkflow.llm.components import connected_components
from inkflow.llm.shingles import text_slices
from inkflow.session import materialize

#: Fingerprints that the upper part of the trees is grown on, and the number that a shard should get.
SAMPLE, SHARD = 1 << 16, 1 << 13

#: A leaf with more fingerprints is split further if that saves comparisons.
LEAF = 1 << 10

#: Vantage points tried for each split.
TRIED = 8

_HALVES = (np.uint64(0xFFFFFFFF00000000), np.uint64(0x00000000FFFFFFFF))


def simhash(text: str | None, width: int = 3, seed: int = 42) -> int:
    """The 64-bit fingerprint of a text: each bit that is set in over half of the hashes of its word runs.

    Words are separated by ASCII white space, A-Z count as lower case. Repeated runs count each time. A text
    with fewer words than ``width`` is one run; a text without words (or null) has fingerprint 0.
    """
    hashes = run_hashes(text, width, seed)
    return int(_majority(hashes, np.array([0]))[0]) if len(hashes) else 0


def run_hashes(text: str | None, width: int, seed: int) -> np.ndarray:
    """XXH64 of each run of ``width`` words, joined by a space."""
    words = (text or "").encode().lower().split()
    line = b" ".join(words)
    if len(words) <= width:
        return np.array([xxh64_intdigest(line, seed)] if words else [], np.uint64)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)
    runs = map(line.__getitem__, map(slice, starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist()))
    return np.fromiter(map(xxh64_intdigest, runs, repeat(seed)), np.uint64, len(words) - width + 1)


def _majority(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Per segment of ``hashes`` a value with the bits that over half of them have; no segment is empty."""
    bits = np.unpackbits(hashes.astype(">u8").view(np.uint8)).reshape(-1, 64)
    counts = np.add.reduceat(bits, starts, axis=0, dtype=np.int32)
    sizes = np.diff(np.append(starts, len(hashes)))
    return np.packbits(2 * counts > sizes[:, None], axis=1).view(">u8").ravel().astype(np.uint64)


def _fingerprints(width: int, seed: int) -> object:
    """A function for mapInArrow that turns texts into fingerprints."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                hashes = [run_hashes(text, width, seed) for text in part.column("text").to_pylist()]
                sizes = np.array(list(map(len, hashes)))
                prints = np.zeros(len(hashes), dtype=np.uint64)
                if sizes.any():
                    prints[sizes > 0] = _majority(np.concatenate(hashes), (np.cumsum(sizes) - sizes)[sizes > 0])
                yield pa.record_batch([part.column("doc_id"), pa.array(prints.view(np.int64))], names=["doc_id", "print"])

    return run


def choose_split(prints: np.ndarray, half: np.uint64, overlap: int) -> tuple[int, int] | None:
    """The vantage point and radius that leave the fewest pairs to compare, or None if no split saves a tenth."""
    best, found = 0.9 * len(prints) ** 2, None
    for vantage in prints[:: max(1, len(prints) // TRIED)][:TRIED]:
        counts = np.bincount(np.bitwise_count((prints ^ vantage) & half), minlength=66).astype(np.float64)
        within = np.cumsum(counts)
        inside, outside = np.append(within[overlap:], np.repeat(within[-1], overlap)), within[-1] - within
        pairs = inside**2 + outside**2
        radius = int(np.argmin(pairs))
        if pairs[radius] < best:
            best, found = pairs[radius], (int(vantage), radius)
    return found


def sides(prints: np.ndarray, half: np.uint64, overlap: int, split: tuple[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Which fingerprints belong inside and outside. A pair within ``overlap`` of each other shares a side."""
    distance = np.bitwise_count((prints ^ np.uint64(split[0])) & half)
    return distance <= split[1] + overlap, distance > split[1]


def grow(prints: np.ndarray, half: np.uint64, overlap: int, size: int) -> list:
    """A tree as nested lists [split, inside, outside], whose leaves [] have ``size`` fingerprints or cannot be split."""
    split = choose_split(prints, half, overlap) if len(prints) > size else None
    if not split:
        return []
    return [split, *(grow(prints[side], half, overlap, size) for side in sides(prints, half, overlap, split))]


def shards_of(prints: np.ndarray, tree: list, half: np.uint64, overlap: int) -> Iterator[np.ndarray]:
    """Per leaf of the tree, in order, the fingerprints that belong there."""
    if not tree:
        yield prints
        return
    for side, below in zip(sides(prints, half, overlap, tree[0]), tree[1:]):
        yield from shards_of(prints[side], below, half, overlap)


def near_links(prints: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Join each fingerprint to the first of its group, where groups are linked by ``bits`` differing bits or fewer.

    The fingerprints are compared in blocks of rows, so memory stays bounded.
    """
    anchor = np.arange(len(prints))
    rows = max(1, (1 << 22) // max(len(prints), 1))
    for first in range(0, len(prints), rows):
        near = np.bitwise_count(prints[first : first + rows, None] ^ prints[None, first:]) <= bits
        a, b = np.nonzero(near)
        _join(anchor, a[a < b] + first, b[a < b] + first)
    moved = np.flatnonzero(anchor != np.arange(len(prints)))
    return prints[moved], prints[anchor[moved]]


def _join(anchor: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the groups of the linked places ``a`` and ``b``; ``anchor`` gives each place the lowest of its group."""
    while len(a):
        low, high = np.minimum(anchor[a], anchor[b]), np.maximum(anchor[a], anchor[b])
        apart = low < high
        a, b, low, high = a[apart], b[apart], low[apart], high[apart]
        np.minimum.at(anchor, high, low)
        while (anchor[anchor] != anchor).any():
            anchor[:] = anchor[anchor]


def _deal(trees: object, overlap: int) -> object:
    """A function for mapInArrow that sends fingerprints to the shards they belong to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch.column("print").to_numpy().view(np.uint64)
            for number, (half, tree) in enumerate(zip(_HALVES, trees.value)):
                for shard, members in enumerate(shards_of(prints, tree, half, overlap)):
                    if len(members):
                        yield pa.record_batch(
                            [pa.array(np.full(len(members), number, np.int32)), pa.array(np.full(len(members), shard, np.int32)),
                             pa.array(members.view(np.int64))], names=["tree", "shard", "print"])

    return run


def _compare(bits: int, overlap: int) -> object:
    """A function for applyInArrow that links the near fingerprints of one shard."""

    def leaves(prints: np.ndarray, half: np.uint64) -> Iterator[np.ndarray]:
        split = choose_split(prints, half, overlap) if len(prints) > LEAF else None
        if not split:
            yield prints
            return
        for side in sides(prints, half, overlap, split):
            yield from leaves(prints[side], half)

    def run(table: pa.Table) -> pa.Table:
        half = _HALVES[table.column("tree")[0].as_py()]
        prints = np.sort(table.column("print").to_numpy().view(np.uint64))
        found = [near_links(leaf, bits) for leaf in leaves(prints, half)]
        a, b = (np.concatenate(side) for side in zip(*found))
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    return run


def simhash_classes(documents: DataFrame, bits: int = 3, width: int = 3, seed: int = 42) -> DataFrame:
    """Each document with its fingerprint and the class of near duplicates that it belongs to.

    Documents are linked when their fingerprints differ in at most ``bits`` bits; see ``simhash`` for the
    fingerprint. Returns doc_id, fingerprint (16 hex digits) and component_id (the smallest doc_id that can be
    reached by links, itself included) for each row of ``documents``.

    Null and empty texts have fingerprint 0 and are linked like any other. Repeated rows are in one class.
    Rows without a doc_id link others but cannot name a class; a class of such rows only has a null
    component_id. Other columns are ignored.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = materialize(rows.mapInArrow(_fingerprints(width, seed), "doc_id long, print long"), "fingerprints")
    prints = materialize(signed.groupBy("print").agg(F.min("doc_id").alias("doc_id")), "distinct")

    total = prints.count()
    drawn = prints.select("print").orderBy(F.xxhash64("print"), "print").limit(SAMPLE)
    sample = np.array([row["print"] for row in drawn.collect()], dtype=np.int64).view(np.uint64)
    overlap = bits // len(_HALVES)
    size = max(SHARD * len(sample) // max(total, 1), 2 * TRIED)
    trees = [grow(sample, half, overlap, size) for half in _HALVES]
    dealt = prints.select("print").mapInArrow(
        _deal(documents.sparkSession.sparkContext.broadcast(trees), overlap), "tree int, shard int, print long")
    links = dealt.groupBy("tree", "shard").applyInArrow(_compare(bits, overlap), "a long, b long")

    roots = connected_components(links).withColumnRenamed("node", "print")
    classes = prints.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    lowest = classes.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    classes = classes.join(lowest, "root").select("print", "component_id")
    return signed.join(classes, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
