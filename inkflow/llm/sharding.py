"""Cut a corpus into shards of nearly equal size that keep equal texts together."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkflow.llm.ranking import spread_ranks

#: Texts are ordered by hash in this many atomic groups, so the sizes that the driver holds are bounded.
GROUP_BITS = 16


def minimax_cuts(sizes: np.ndarray, shards: int) -> np.ndarray:
    """Where to cut ordered groups into contiguous shards whose largest is as small as possible.

    Returns the first group of each shard but the first. The smallest feasible capacity is found by
    binary search, checking each capacity greedily. Of the cuts that keep to it, those nearest to equal
    sizes are taken, so that one large group does not leave other shards empty.
    """
    ends = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    total, count = int(ends[-1]), len(sizes)

    def furthest(first: int, capacity: int) -> int:
        return int(np.searchsorted(ends, ends[first] + capacity, "right")) - 1

    def fits(capacity: int) -> bool:
        first = 0
        for _ in range(shards):
            first = furthest(first, capacity)
        return first >= count

    low, high = max(int(sizes.max(initial=0)), -(-total // shards)), total
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fits(middle) else (middle + 1, high)
    # earliest[k]: the first group from which k shards of this capacity reach the end.
    earliest = [count]
    for _ in range(shards):
        earliest.append(int(np.searchsorted(ends, ends[earliest[-1]] - low, "left")))
    cuts, first = [], 0
    for left in range(shards - 1, 0, -1):
        aim = ends[first] + (total - ends[first]) / (left + 1)
        near = int(np.searchsorted(ends, aim, "left"))
        if near and aim - ends[near - 1] < ends[min(near, count)] - aim:
            near -= 1
        first = min(max(near, earliest[left], first), furthest(first, low))
        cuts.append(first)
    return np.array(cuts, dtype=np.int64)


def shard_documents(documents: DataFrame, shards: int = 24, overhead: int = 8) -> DataFrame:
    """Per row of ``documents``: doc_id, size, text_crc32, shard and slot.

    ``size`` is the UTF-8 length of the text and ``overhead`` bytes. Shards have nearly equal sums of
    sizes; equal texts lie in one shard (null counts as empty), so a text with very many copies can make its
    shard larger. ``slot`` numbers the rows of a shard without gaps from 0.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = documents.select(
        "doc_id", (F.octet_length(text) + overhead).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.shiftrightunsigned(F.xxhash64(text), 64 - GROUP_BITS).cast("int").alias("group"))
    sizes = np.zeros(1 << GROUP_BITS, dtype=np.int64)
    for row in rows.groupBy("group").agg(F.sum("size").alias("size")).collect():
        sizes[row["group"]] = row["size"]
    firsts = F.array(*(F.lit(int(x)) for x in minimax_cuts(sizes, shards))) if shards > 1 else F.array().cast("array<int>")
    placed = rows.withColumn("shard", F.size(F.filter(firsts, lambda first: first <= F.col("group"))))
    return spread_ranks(placed, "shard", "group", "doc_id").select(
        "doc_id", "size", "text_crc32", "shard", F.col("rank").alias("slot"))
