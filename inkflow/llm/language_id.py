"""Language identification by averaged subword embeddings.

A text is the average of the embeddings of its hashed subwords (runs of three and four bytes, which
cross word borders as one space), followed by a linear softmax. Both are trained together by stochastic
gradient descent. As everything after the average is linear, a trained model folds into one table of
scores per subword, so that predicting a text means averaging rows of a small table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkflow.llm.columns import free_name
from inkflow.llm.shingles import SPACES, text_bytes, text_slices

UNKNOWN = "und"

#: Hashed cells that subwords share.
CELLS = 1 << 16

#: Texts longer than this many characters are left out of training, which keeps the sample's size bounded.
LONGEST_EXAMPLE = 20_000

_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32
_LOWER[SPACES] = 32


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    scores: np.ndarray  # one row per cell, one column per language
    bias: np.ndarray
    temperature: float
    least: float  # predictions less certain than this are rejected


def subword_cells(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The cells of the three-byte and four-byte subwords that begin at each byte of some text."""
    low = _LOWER[data]
    padded = np.concatenate([low, np.full(3, 32, np.uint32)])
    three = padded[:-3] | (padded[1:-2] << np.uint32(8)) | (padded[2:-1] << np.uint32(16))
    four = three | (padded[3:] << np.uint32(24))
    return ((three * np.uint32(2654435761)) >> np.uint32(16)), ((four * np.uint32(2246822519)) >> np.uint32(16))


def fit(texts: list[str], labels: list[str], size: int = 16, passes: int = 6, seed: int = 7) -> LanguageModel:
    """Train on labelled texts; a fifth of them calibrates the certainty and takes no part in training."""
    languages = sorted(set(labels))
    random = np.random.default_rng(seed)
    examples = []
    for text, label in zip(texts, labels):
        data = np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)
        if len(data):
            cells, counts = np.unique(np.concatenate(subword_cells(data)), return_counts=True)
            examples.append((cells, (counts / counts.sum()).astype(np.float32), languages.index(label)))
    order = random.permutation(len(examples))
    held, train = order[: len(order) // 5], order[len(order) // 5 :]
    embed = random.uniform(-1 / size, 1 / size, (CELLS, size)).astype(np.float32)
    weights, bias = np.zeros((size, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    steps, done = max(1, passes * len(train)), 0
    for _ in range(passes):
        for k in random.permutation(train):
            cells, share, label = examples[k]
            rate = np.float32(0.5 * (1 - done / steps))
            done += 1
            mean = share @ embed[cells]
            error = _softmax(mean @ weights + bias)
            error[label] -= 1
            back = weights @ error
            weights -= rate * np.outer(mean, error)
            bias -= rate * 0.1 * error
            # Every subword moves by its share; the factor makes up for the many that share one text.
            embed[cells] -= (rate * 20) * np.outer(share, back)
    scores = embed @ weights
    logits = np.array([examples[k][1] @ scores[examples[k][0]] + bias for k in (held if len(held) else train)])
    truth = np.array([examples[k][2] for k in (held if len(held) else train)])
    temperature = 1.0
    if len(truth):
        loss = {t: -np.log(np.maximum(_softmax(logits / t)[np.arange(len(truth)), truth], 1e-12)).mean()
                for t in np.geomspace(0.1, 10, 41)}
        temperature = float(min(loss, key=loss.get))
    # A prediction is rejected where all other languages together are as likely as the predicted one.
    return LanguageModel(languages, scores, bias, temperature, least=0.5)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=-1, keepdims=True))
    return x / x.sum(axis=-1, keepdims=True)


def labelled_sample(documents: DataFrame, allowed: Column, most: int = 1000) -> tuple[list[str], list[str]]:
    """About ``most`` labelled texts of each language, chosen by a hash of doc_id among the allowed rows."""
    usable = documents.where(allowed & F.col("lang").isNotNull() & (F.length("text") <= LONGEST_EXAMPLE))
    usable = usable.where(F.col("text").rlike(r"\p{L}")).select("doc_id", "text", "lang")
    sizes = usable.groupBy("lang").count()
    chance = (F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30))
    rows = usable.join(F.broadcast(sizes), "lang").where(chance * F.col("count") < most).select("doc_id", "text", "lang")
    # Sorted, as the result of the descent depends on the order of its examples.
    rows = sorted(((r["doc_id"] or 0, r["text"], r["lang"]) for r in rows.collect()))
    return [r[1] for r in rows], [r[2] for r in rows]


def predict_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Per row of ``documents``: doc_id, lang_pred, score and rejected.

    ``score`` is the calibrated probability of ``lang_pred``; ``rejected`` says that it is too low to
    rely on. Null texts and texts without a letter give ``und`` with score 0 and are rejected.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                names, score, rejected = _score(part, "has_letter", shared.value)
                yield pa.record_batch([part.column("doc_id"), pa.array(names, pa.string()), pa.array(score), pa.array(rejected)],
                                      names=["doc_id", "lang_pred", "score", "rejected"])

    rows = documents.select("doc_id", "text", _has_letter().alias("has_letter"))
    return rows.mapInArrow(run, f"doc_id {dict(documents.dtypes)['doc_id']}, lang_pred string, score double, rejected boolean")


def _has_letter() -> Column:
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))


def _score(part: pa.RecordBatch, has_letter: str, model: LanguageModel) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Predicted language, calibrated probability and rejection of each text of a batch."""
    data, offsets = text_bytes(part.column("text"))
    three, four = subword_cells(data)
    lengths = np.diff(offsets)
    full = lengths > 0
    sums = np.zeros((len(part), len(model.languages)))
    for k, column in enumerate(np.ascontiguousarray(model.scores.T)):
        if full.any():
            sums[full, k] = np.add.reduceat(column[three] + column[four], offsets[:-1][full], dtype=np.float64)
    chance = _softmax((sums / np.maximum(2 * lengths, 1)[:, None] + model.bias) / model.temperature)
    best = chance.argmax(axis=1)
    letters = np.array(part.column(has_letter).to_pylist(), dtype=bool)
    score = np.where(letters, chance[np.arange(len(part)), best], 0.0)
    return [model.languages[k] if known else UNKNOWN for k, known in zip(best, letters)], score, score < model.least


def documents_in_known_languages(documents: DataFrame, most: int = 1000) -> DataFrame:
    """The rows of ``documents`` whose language is told with enough certainty, learned from their lang column.

    Null texts, texts without a letter and texts that no learned language explains are left out. Without
    any labelled text nothing can be told, and all texts with a letter stay.
    """
    texts, labels = labelled_sample(documents, F.lit(True), most)
    shared = documents.sparkSession.sparkContext.broadcast(fit(texts or ["?"], labels or [UNKNOWN]))
    added = free_name(documents, "has_letter")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                yield part.filter(pa.array(~_score(part, added, shared.value)[2])).drop_columns([added])

    return documents.withColumn(added, _has_letter()).mapInArrow(run, documents.schema)


def identify_languages(documents: DataFrame, allowed: Column, most: int = 1000) -> DataFrame:
    """Learn from the lang column of the ``allowed`` rows and predict every row; see ``predict_languages``.

    Without any labelled text every prediction is ``und``.
    """
    texts, labels = labelled_sample(documents, allowed, most)
    if not texts:
        texts, labels = ["?"], [UNKNOWN]
    return predict_languages(documents, fit(texts, labels))
