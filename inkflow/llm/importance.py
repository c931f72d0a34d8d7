"""Draw the documents that look most like a target set, by importance resampling on hashed word runs."""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkflow.llm.ranking import sorted_ranks
from inkflow.llm.shingles import text_bytes, text_slices
from inkflow.session import materialize

#: What separates words: every ASCII character that is no digit or lower-case letter.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Features are counted in this many hashed buckets.
BUCKETS = 10_000


def feature_buckets(texts: pa.Array, longest: int = 1, buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every run of up to ``longest`` words, and the text that it comes from.

    A bucket is the CRC-32 of the run, its words joined by a space, modulo ``buckets``. Each different run
    of the batch is hashed once: words are dictionary-encoded, and longer runs are pairs of a known run and
    the index of the word after it.
    """
    # The lower-casing kernel misreads slices, so the texts are given to it as an array of their own.
    data, offsets = text_bytes(texts)
    texts = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(np.ascontiguousarray(offsets)), pa.py_buffer(data))
    split = pc.split_pattern_regex(pc.ascii_lower(texts), SEPARATORS)
    words, owner = pc.list_flatten(split), pc.list_parent_indices(split).to_numpy(zero_copy_only=False)
    solid = pc.not_equal(words, "")
    encoded, owner = words.filter(solid).dictionary_encode(), owner[solid.to_numpy(zero_copy_only=False)]
    index = encoded.indices.to_numpy().astype(np.int64)
    names = [name.encode() for name in encoded.dictionary.to_pylist()]
    sums = np.fromiter(map(zlib.crc32, names), np.int64, len(names))
    found, owners, runs = [sums[index] % buckets], [owner], index
    for length in range(2, longest + 1):
        same = owner[length - 1 :] == owner[: len(owner) - length + 1]
        pairs, place = np.unique((runs[: len(same)] * len(names) + index[length - 1 :])[same], return_inverse=True)
        heads, tails = pairs // max(len(names), 1), pairs % max(len(names), 1)
        sums = np.fromiter((zlib.crc32(b" " + names[t], s) for t, s in zip(tails.tolist(), sums[heads].tolist())), np.int64, len(pairs))
        runs = np.zeros(len(same), dtype=np.int64)
        runs[same] = place
        found.append(sums[place] % buckets)
        owners.append(owner[: len(same)][same])
    return np.concatenate(found), np.concatenate(owners)


def bucket_counts(documents: DataFrame, longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for part in text_slices(batch):
                total += np.bincount(feature_buckets(part.column("text"), longest, buckets)[0], minlength=buckets)
        some = np.flatnonzero(total)
        yield pa.record_batch([pa.array(some, pa.int64()), pa.array(total[some], pa.int64())], names=["bucket", "features"])

    counts = np.zeros(buckets, dtype=np.int64)
    texts = documents.select(F.col("text").cast("string").alias("text"))
    for row in texts.mapInArrow(count, "bucket long, features long").groupBy("bucket").agg(F.sum("features").alias("features")).collect():
        counts[row["bucket"]] = row["features"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target and in the corpus, each count raised by one."""
    above, below = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log(float((t + 1) * above) / float((s + 1) * below)))
                     for s, t in zip(corpus.tolist(), target.tolist())], dtype=np.int64)


def resample(documents: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20,
             longest: int = 1, buckets: int = BUCKETS, seed: int = 2024) -> DataFrame:
    """Weigh every document by its likeness to the texts of ``target`` and draw ``percent`` per cent of them.

    A document's ``weight`` is the mean gain of its features, rounded down. ``score`` adds Gumbel noise that
    depends on ``seed`` and doc_id only, so the highest scores are a draw without replacement in proportion
    to the exponential of the weights, and a rerun draws the same. Only documents of ``least_words`` words or
    more are drawn; ``rank`` numbers those drawn from 1, ties by doc_id, and is null for all others.

    Returns doc_id, n_features, weight, score and rank for each row. Null and empty texts have no features
    and weight 0. Rows that share a doc_id share its noise, and rows without one share that of an empty id.
    Other columns are ignored.
    """
    gains = bucket_gains(bucket_counts(documents, longest, buckets), bucket_counts(target, longest, buckets))
    known = documents.sparkSession.sparkContext.broadcast(gains)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                found, owner = feature_buckets(part.column("text"), longest, buckets)
                features = np.bincount(owner, minlength=len(part))
                order = np.argsort(owner, kind="stable")
                some = np.flatnonzero(features)
                total = np.zeros(len(part), dtype=np.int64)
                if len(some):
                    total[some] = np.add.reduceat(known.value.take(found[order]), (np.cumsum(features) - features)[some])
                # A text of n words has n runs of one word, n - 1 of two, and so on.
                yield pa.record_batch(
                    [part.column("doc_id"), pa.array(features, pa.int64()), pa.array(total // np.maximum(features, 1), pa.int64())],
                    names=["doc_id", "n_features", "weight"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    weighed = materialize(rows.mapInArrow(weigh, "doc_id long, n_features long, weight long"), "weighed")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    noise = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    gumbel = F.floor(-1000 * F.log(-F.log((noise + 0.5) / 4294967296.0)))
    least = sum(max(least_words - k, 0) for k in range(longest))
    scored = weighed.withColumn("score", F.col("weight") + gumbel).withColumn("drawable", (F.col("n_features") >= least).cast("int"))
    ranked = sorted_ranks(scored, "drawable", F.col("score").desc(), F.col("doc_id").asc())
    drawn = (F.col("drawable") == 1) & (F.col("rank") < F.floor(F.col("group_size") * percent / 100))
    return ranked.select("doc_id", "n_features", "weight", "score", F.when(drawn, F.col("rank") + 1).alias("rank"))
