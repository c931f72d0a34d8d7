"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

The unlabelled texts hold toxic ones too, so they are no negative examples. Non-negative
positive-unlabelled learning corrects for that: the risk of the negative class is what the unlabelled
texts give, less the share that toxic texts are expected to have in it, and it may not fall below zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkflow.llm.shingles import mix, text_bytes, text_slices, word_hashes

#: Hashed cells that features share: whole words, and words' first four bytes for inflected forms.
CELL_BITS, HEAD = 20, 4

#: Texts that the classifier is fitted on at most, chosen by a hash of doc_id.
MOST_TOXIC, MOST_UNLABELLED = 4_000, 16_000

#: How unlikely a cell's count in toxic texts must be by chance, as a negative logarithm.
SURPRISE = 8.0


@dataclass(frozen=True)
class ToxicityModel:
    weights: np.ndarray  # per cell; 0 where the cell says nothing
    bias: float


def _cells(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The cells of all words of a batch, and the row that each belongs to."""
    data, offsets = text_bytes(part.column("text"))
    words, bounds = word_hashes(data, offsets)
    heads, _ = word_hashes(data, offsets, head=HEAD)
    rows = np.repeat(np.arange(len(part)), np.diff(bounds))
    cells = np.concatenate([words, mix(heads + np.uint64(1))]) >> np.uint64(64 - CELL_BITS)
    return cells.astype(np.int64), np.concatenate([rows, rows])


def _distinct(cells: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each cell of a row once."""
    both = np.unique((rows << CELL_BITS) | cells)
    return both & ((1 << CELL_BITS) - 1), both >> CELL_BITS


def fit(toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, steps: int = 800) -> ToxicityModel:
    """Train a linear classifier on the distinct cells of each text; ``prior`` is the share of toxic texts."""
    if not toxic or not unlabelled:
        return ToxicityModel(np.zeros(1 << CELL_BITS), float(np.log(max(prior, 1e-6) / max(1 - prior, 1e-6))))
    size = 1 << CELL_BITS
    in_all = np.bincount(np.concatenate(unlabelled), minlength=size)
    toxic = without_copies(toxic, in_all <= len(unlabelled) / 500)
    in_toxic = np.bincount(np.concatenate(toxic), minlength=size)
    # A cell enters if most texts that have it are toxic, and if toxic texts have it so much more often
    # than all texts that chance does not explain it (the exponent of a Poisson tail).
    expected = (in_all + 1) * len(toxic) / len(unlabelled)
    surprise = in_toxic * np.log(np.maximum(in_toxic, 1) / expected) - (in_toxic - expected)
    chance = prior * in_toxic / expected
    chance = np.where((chance > 0.5) & (surprise > SURPRISE), np.clip(chance, 0.5, 0.95), 0.5)
    ratio = np.log(chance / (1 - chance))
    texts = [x[ratio[x] > 0] for x in toxic + unlabelled]
    rows, cells = np.repeat(np.arange(len(texts)), [len(x) for x in texts]), np.concatenate(texts)
    known = np.arange(len(texts)) < len(toxic)
    used = np.flatnonzero(ratio)
    cells, scale = np.searchsorted(used, cells), ratio[used]
    weights, bias = scale.copy(), -2.0
    for step in range(steps):
        totals = np.bincount(rows, weights=weights[cells], minlength=len(texts)) + bias
        score = 1 / (1 + np.exp(-np.clip(totals, -30, 30)))
        as_negative = -np.log(np.maximum(1 - score, 1e-12))
        pull = np.where(known, prior * (score - 1) / len(toxic), 0.0)
        # At or below zero the corrected risk is as small as it can be, and only the toxic texts pull.
        if as_negative[~known].mean() > prior * as_negative[known].mean():
            pull += np.where(known, -prior * score / len(toxic), score / len(unlabelled))
        rate = 4.0 * (1 - step / steps)
        weights -= rate * scale * np.bincount(cells, weights=pull[rows], minlength=len(used))
        weights = np.maximum(weights, 0)
        bias -= 0.2 * rate * pull.sum()
    # Scores reach 0.7 from where about as many unlabelled texts lie above as are expected to be toxic:
    # in the widest gap between their totals near that share.
    totals = np.sort(np.bincount(rows, weights=weights[cells], minlength=len(texts))[~known] + bias)[::-1]
    low, high = int(0.7 * prior * len(totals)), min(len(totals) - 1, int(1.3 * prior * len(totals)) + 1)
    gap = low + int(np.argmax(totals[low:high] - totals[low + 1 : high + 1])) if high > low else low
    middle = (totals[gap] + totals[min(gap + 1, len(totals) - 1)]) / 2
    table = np.zeros(size)
    table[used] = 2 * weights
    return ToxicityModel(table, 2 * (bias - middle) + float(np.log(0.7 / 0.3)))


def without_copies(texts: list[np.ndarray], rare: np.ndarray) -> list[np.ndarray]:
    """Leave out near copies of earlier texts, whose chance words would count again with each copy."""
    owner, kept = np.full(len(rare), -1, dtype=np.int64), []
    for cells in texts:
        own = cells[rare[cells]]
        known = owner[own]
        if len(own) < 4 or np.bincount(known[known >= 0], minlength=1).max() < len(own) / 4:
            owner[own] = len(kept)
            kept.append(cells)
    return kept


def training_texts(documents: DataFrame, labels: DataFrame, allowed: Column) -> tuple[list[np.ndarray], list[np.ndarray], float]:
    """Cells of confirmed toxic and of unlabelled texts among the ``allowed`` rows, and the share of toxic texts."""
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    known = labels.where(allowed & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    prior = known.agg(F.avg("toxic")).first()[0] or 0.0
    confirmed = known.where("toxic = 1").select("doc_id").distinct().orderBy(chance, "doc_id").limit(MOST_TOXIC)
    share = MOST_UNLABELLED / max(1, documents.count())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                cells, rows = _distinct(*_cells(part))
                ends = np.searchsorted(rows, np.arange(len(part) + 1)).astype(np.int32)
                yield pa.record_batch([part.column("doc_id"), part.column("toxic"), part.column("sampled"),
                                       pa.ListArray.from_arrays(ends, cells.astype(np.int32))], names=["doc_id", "toxic", "sampled", "cells"])

    rows = (documents.where(allowed).select("doc_id", "text", (chance < share).alias("sampled"))
            .join(F.broadcast(confirmed.withColumn("toxic", F.lit(True))), "doc_id", "left")
            .where("toxic or sampled").select("doc_id", "text", F.coalesce("toxic", F.lit(False)).alias("toxic"), "sampled"))
    kind = dict(documents.dtypes)["doc_id"]
    found = rows.mapInArrow(run, f"doc_id {kind}, toxic boolean, sampled boolean, cells array<int>").toArrow().sort_by("doc_id")
    cells = [np.array(x.values) for x in found.column("cells")]
    toxic, sampled = found.column("toxic").to_pylist(), found.column("sampled").to_pylist()
    return [c for c, t in zip(cells, toxic) if t], [c for c, s in zip(cells, sampled) if s], float(prior)


def score_toxicity(documents: DataFrame, labels: DataFrame, allowed: Column) -> DataFrame:
    """A toxicity score from 0 to 1 for every text, as ``doc_id`` and ``score``.

    ``labels`` (doc_id, toxic) is used only for rows that meet the condition ``allowed`` on doc_id, as is
    the text that the classifier is fitted on. Null and empty texts get the score of a text without words.
    """
    shared = documents.sparkSession.sparkContext.broadcast(fit(*training_texts(documents, labels, allowed)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        telling = model.weights != 0
        for batch in batches:
            for part in text_slices(batch):
                cells, rows = _cells(part)
                used = telling[cells]
                cells, rows = _distinct(cells[used], rows[used])
                total = np.bincount(rows, weights=model.weights[cells], minlength=len(part)) + model.bias
                yield pa.record_batch([part.column("doc_id"), pa.array(1 / (1 + np.exp(-np.clip(total, -30, 30))))], names=["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {dict(documents.dtypes)['doc_id']}, score double")
