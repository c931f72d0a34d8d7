"""Near-duplicate classes of documents: a size-aware join of shingle sets by Jaccard similarity.

Sets are joined by one of two ways, depending on their size. Light (small) sets enumerate subsets of
the size that any sufficiently similar partner must share, and meet where a subset is equal. Heavy
sets are entered in inverted lists under their rarest shingles, and the lists are scanned to count
the shingles that their members share. The boundary is the size up to which enumerating costs less.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkflow.llm.columns import free_name
from inkflow.llm.components import connected_components
from inkflow.llm.shingles import mix, shingle_hashes, shingle_sets, text_bytes, text_slices, word_hashes
from inkflow.session import materialize

#: Words are counted in this many hashed cells, a table of fixed size whatever the corpus.
CELL_BITS = 21
_SLICE_BITS = 16

#: Shared keys and candidates are marked in so many bits of hashed cells, so that hardly any other row is shuffled for them.
MARK_BITS = 26

#: Shingles that one task compares at once; larger groups of candidates are compared block by block.
BLOCK_SHINGLES = 4_000_000


def word_rarity(documents: DataFrame) -> np.ndarray:
    """How common the words of all texts are: per hashed cell 0 for none, 1 for a single occurrence, then 1 + 8 log2."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(1 << CELL_BITS, dtype=np.int64)
        for batch in batches:
            for part in text_slices(batch):
                words, _ = word_hashes(*text_bytes(part.column("text")))
                cells += np.bincount((words >> np.uint64(64 - CELL_BITS)).astype(np.int64), minlength=len(cells))
        if cells.any():
            yield _slices(dict(enumerate(cells.reshape(-1, 1 << _SLICE_BITS))))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, cells in zip(batch.column("slice").to_pylist(), batch.column("cells")):
                sums[k] = sums.get(k, 0) + np.frombuffer(cells.as_buffer(), dtype=np.int64)
        if sums:
            yield _slices(sums)

    slices = 1 << (CELL_BITS - _SLICE_BITS)
    shape = "slice int, cells binary"
    counts = np.zeros((slices, 1 << _SLICE_BITS), dtype=np.int64)
    summed = documents.select("text").mapInArrow(count, shape).repartition(slices, "slice").mapInArrow(add, shape)
    for row in summed.toLocalIterator():
        counts[row["slice"]] = np.frombuffer(row["cells"], dtype=np.int64)
    counts = counts.ravel()
    return np.where(counts > 0, np.minimum(255, 1 + np.round(8 * np.log2(np.maximum(counts, 1)))), 0).astype(np.uint8)


def _slices(cells: dict[int, np.ndarray]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(list(cells), pa.int32()), pa.array([x.tobytes() for x in cells.values()], pa.binary())],
                           names=["slice", "cells"])


def needed(size: int, percent: int) -> int:
    """Shingles that a set of this size shares with any similar set that is no larger."""
    return -(-size * percent // 100)


def subset_sizes(size: int, percent: int) -> list[int]:
    """Sizes of the subsets that a light set enumerates, one for each size of a larger partner."""
    return [c for c in range(needed(size, percent), size + 1)
            if any(needed(k, percent) == c for k in range(max(size, c), c * 100 // percent + 1))]


def light_limit(rarity: np.ndarray, percent: int) -> int:
    """The largest set size for which enumerating subsets costs no more than scanning inverted lists.

    Enumerating costs one row per subset. Scanning costs one row per listed shingle plus a visit to the
    others in its list, whose number follows from how common the rarest tenth of all words is.
    """
    counts = np.sort(np.exp2((rarity[rarity > 0].astype(np.float64) - 1) / 8))
    rare = counts[np.cumsum(counts) <= max(counts.sum() / 10, 1)] if len(counts) else counts
    length = float((rare**2).sum() / rare.sum()) if len(rare) else 1.0
    size = 1
    while (sum(comb(size + 1, c) for c in subset_sizes(size + 1, percent))
           <= (size + 2 - needed(size + 1, percent)) * (1 + length)) and size < 60:
        size += 1
    return size


def _subset_keys(elements: np.ndarray, percent: int) -> np.ndarray:
    """One key for each enumerated subset: the sum of all elements less those left out."""
    spread = mix(elements)
    keys = []
    for c in subset_sizes(len(elements), percent):
        left_out = np.array([sum(x) & 0xFFFFFFFFFFFFFFFF for x in combinations(spread.tolist(), len(elements) - c)], np.uint64)
        keys.append(mix(spread.sum() - left_out + np.uint64(c)))
    return np.concatenate(keys)


def _sign(percent: int, width: int, limit: int, rarity) -> object:
    """A function for mapInArrow that turns texts into set ids, set sizes and join keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = rarity.value.astype(np.uint64)
        for batch in batches:
            for part in text_slices(batch):
                ids, sizes, keys = [], [], []
                words, bounds = word_hashes(*text_bytes(part.column("text")))
                runs = shingle_hashes(words, width)
                level = common[(words >> np.uint64(64 - CELL_BITS)).astype(np.int64)]
                rarest, total = level[: len(runs)].copy(), level[: len(runs)].copy()
                for k in range(1, width):
                    np.minimum(rarest, level[k : k + len(runs)], out=rarest)
                    total += level[k : k + len(runs)]
                # Rarest shingles first: by their rarest word, then by all words, then by hash.
                order = (rarest << np.uint64(56)) | ((total // np.uint64(width)) << np.uint64(48)) | (runs >> np.uint64(16))
                for first, last in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                    if last - first >= width:
                        at = np.argsort(order[first : last - width + 1])
                        elements = runs[first : last - width + 1][at]
                        new = np.ones(len(elements), dtype=bool)
                        new[1:] = elements[1:] != elements[:-1]
                        elements, rank = elements[new], rarest[first : last - width + 1][at][new]
                    else:
                        elements = shingle_hashes(words[first:last], last - first) if last > first else runs[:0]
                        rank = np.full(len(elements), 255, np.uint64)
                    size = len(elements)
                    found = [np.empty(0, np.uint64)]
                    if 0 < size <= limit:
                        found.append(_subset_keys(elements, percent))
                    if size >= needed(limit + 1, percent) and size:
                        # A word that occurs once makes a shingle that no other text has.
                        head = size - needed(size, percent) + 1
                        found.append(elements[:head][rank[:head] > 1])
                    ids.append(set_id(elements))
                    sizes.append(size)
                    keys.append(np.concatenate(found).view(np.int64))
                yield pa.record_batch(
                    [part.column("doc_id").cast(pa.int64()), pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()),
                     pa.ListArray.from_arrays(np.cumsum([0, *map(len, keys)]).astype(np.int32), np.concatenate(keys))],
                    names=["doc_id", "set_id", "n_shingles", "keys"])

    return run


def set_id(elements: np.ndarray) -> int:
    """Equal sets have equal ids, in whatever order their elements come."""
    return int(mix(np.array([mix(elements).sum() + np.uint64(len(elements))], np.uint64)).view(np.int64)[0])


def _scan(percent: int, width: int) -> object:
    """A function for applyInArrow that finds the similar pairs among the candidates of one block."""

    def run(table: pa.Table) -> pa.Table:
        ids, copies, sides = (table.column(c).to_numpy() for c in ("set_id", "copies", "side"))
        hubs, hub = table.column("hubs").to_pylist(), table.column("hub")[0].as_py()
        sets, members = [], []
        seen = set()
        for k, elements in enumerate(shingle_sets(table.column("text").combine_chunks(), width)):
            if ids[k] not in seen and set_id(elements) == ids[k]:
                seen.add(ids[k])
                sets.append(elements)
                members.append(k)
        ids, copies, sides, hubs = ids[members], copies[members], sides[members], [set(hubs[k]) for k in members]
        apart = table.column("low")[0] != table.column("high")[0]
        sizes = np.array([len(x) for x in sets], dtype=np.int64)
        lowest, links = np.arange(len(sets)), np.zeros(len(sets), dtype=np.int64)
        if len(sets) > 1:
            owner = np.repeat(np.arange(len(sets)), sizes)
            _, element = np.unique(np.concatenate(sets), return_inverse=True)
            lists = owner[np.argsort(element, kind="stable")]
            ends = np.cumsum(np.bincount(element))
            begins = ends - np.bincount(element)
            edges = np.cumsum(np.append(0, sizes))
            for i in range(len(sets) - 1):
                own = element[edges[i] : edges[i + 1]]
                lengths = ends[own] - begins[own]
                place = np.repeat(begins[own] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
                shared = np.bincount(lists[place], minlength=len(sets))[i + 1 :]
                similar = 100 * shared >= percent * (sizes[i] + sizes[i + 1 :] - shared)
                for j in (np.flatnonzero(similar) + i + 1).tolist():
                    if apart and sides[i] == sides[j]:
                        continue  # both lie in one block, which is compared with itself elsewhere
                    if lowest[i] != lowest[j]:
                        low, high = sorted((lowest[i], lowest[j]))
                        lowest[lowest == high] = low
                    if min(hubs[i] & hubs[j]) == hub:  # a pair with several common hubs counts once
                        links[i] += copies[j]
                        links[j] += copies[i]
        return pa.table({"set_id": ids, "anchor": ids[lowest] if len(ids) else ids, "links": links})

    return run


def rows_marked(rows: DataFrame, marks: DataFrame, column: str) -> DataFrame:
    """The ``rows`` whose ``column`` may be in ``marks``, filtered where they are read.

    Values are marked in a bitmap of fixed size, so a few other rows stay as well; the caller joins them away.
    """
    cell = F.pmod(F.xxhash64(column), F.lit(1 << MARK_BITS)) + 1
    parts = (marks.select(cell.alias("cell")).groupBy(F.bitmap_bucket_number("cell").alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("cell")).alias("bits")))
    bitmap = np.zeros((1 << (MARK_BITS - 15), 1 << 12), dtype=np.uint8)
    for row in parts.toLocalIterator():
        bitmap[row["part"] - 1] = np.frombuffer(row["bits"], dtype=np.uint8)
    marked = rows.sparkSession.sparkContext.broadcast(bitmap.ravel())
    added = free_name(rows, "marked_cell")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = batch.column(added).to_numpy() - 1
            found = (marked.value[cells >> 3] >> (cells & 7).astype(np.uint8)) & 1
            yield batch.filter(pa.array(found.astype(bool))).drop_columns(added)

    return rows.withColumn(added, cell).mapInArrow(keep, rows.schema)


def jaccard_classes(documents: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """Each document with the class of near duplicates that it belongs to.

    Words are runs of characters other than white space, with A-Z in lower case; a document is its set of
    distinct runs of ``width`` words (of its whole sequence, if shorter). Two documents are linked when
    their sets share at least ``percent`` per cent of their union. Returns a row per row of
    ``documents``: ``doc_id``, ``n_shingles`` (set size), ``component_id`` (the smallest doc_id that can
    be reached by links, itself included) and ``n_links`` (how many other documents it is linked with).

    Null and empty texts have no shingles and link with nothing. Repeated rows count as copies of each
    other. Rows without a doc_id are returned with a null class.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rarity = word_rarity(documents)
    limit = light_limit(rarity, percent)
    sign = _sign(percent, width, limit, documents.sparkSession.sparkContext.broadcast(rarity))
    signed = materialize(
        documents.mapInArrow(sign, "doc_id long, set_id long, n_shingles long, keys array<long>"), "signed")

    sets = (signed.where("n_shingles > 0 and doc_id is not null").groupBy("set_id")
            .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), F.max("n_shingles").alias("size"),
                 F.any_value("keys").alias("keys")))
    postings = sets.select("set_id", "size", F.explode("keys").alias("key"))
    shared = postings.groupBy("key").agg(F.min("set_id").alias("low"), F.max("set_id").alias("high")).where("low < high")
    # Similar sets have sizes within a factor: each set enters its own size band and the next.
    band = F.floor(F.log(F.col("size")) / float(np.log(100 / percent))).cast("int")
    shared = materialize(shared.select("key"), "shared-keys")
    entries = materialize(
        rows_marked(postings, shared, "key").join(shared, "key").select("key", "set_id", F.explode(F.array(band, band + 1)).alias("band")), "entries")
    # The smallest id in a list is its hub. Lists with one hub are compared together, so that copies
    # which share many shingles meet once, not once for each of them.
    lists = entries.groupBy("key", "band").agg(F.min("set_id").alias("hub"), F.max("set_id").alias("last")).where("hub < last")
    members = entries.join(lists, ["key", "band"]).groupBy("set_id").agg(F.collect_set("hub").alias("hubs"))
    members = materialize(members.join(sets.drop("keys"), "set_id"), "members")

    blocks = (members.select(F.explode("hubs").alias("hub"), "size").groupBy("hub")
              .agg(F.ceil(F.sum("size") / BLOCK_SHINGLES).cast("int").alias("blocks")))
    placed = (members.withColumn("hub", F.explode("hubs")).join(blocks, "hub")
              .withColumn("side", F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int"))
              .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
              .select("hub", F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high"),
                      "side", "set_id", "copies", "hubs", "doc_id"))
    texts = rows_marked(documents, members, "doc_id")
    compared = materialize(
        placed.hint("merge").join(texts, "doc_id").groupBy("hub", "low", "high")
        .applyInArrow(_scan(percent, width), "set_id long, anchor long, links long"), "compared")

    roots = connected_components(compared.select(F.col("set_id").alias("a"), F.col("anchor").alias("b")))
    classes = (sets.select("set_id", "doc_id", "copies")
               .join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
               .join(compared.groupBy("set_id").agg(F.sum("links").alias("links")), "set_id", "left")
               .withColumn("root", F.coalesce("root", "set_id")))
    lowest = classes.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    classes = classes.join(lowest, "root").select(
        "set_id", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    known = F.col("doc_id").isNotNull()
    return signed.drop("keys").join(classes, "set_id", "left").select(
        "doc_id", "n_shingles",
        F.when(known, F.coalesce("component_id", "doc_id")).alias("component_id"),
        F.when(known, F.coalesce("n_links", F.lit(0))).otherwise(0).alias("n_links"))


def without_near_duplicates(documents: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """One document of each class of near duplicates, the one with the smallest doc_id; see ``jaccard_classes``.

    Equal rows stay once. Documents without a doc_id belong to no class and stay.
    """
    classes = jaccard_classes(documents, percent, width)
    kept = classes.where("doc_id is null or doc_id = component_id").select("doc_id").distinct()
    return documents.join(kept, documents["doc_id"].eqNullSafe(kept["doc_id"]), "left_semi").dropDuplicates(["doc_id", "text"])
