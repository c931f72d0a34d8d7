"""Context-triggered piecewise hashes: short fingerprints of texts that stay alike when the texts do.

A hash of the last eight bytes decides where a text is cut into chunks, so an edit moves only the cuts
near it. Each chunk gives one character. The usual chunk length, the block size, is a power of two that
follows the text's length; a fingerprint holds the characters at this block size and at twice it, and two
fingerprints are compared by edit distance where they have a block size in common.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inkflow.llm.shingles import mix, text_slices
from inkflow.session import materialize

#: Chunks that a text of usual kind has at most, and the most characters of a part before its block size is doubled.
CHUNKS, LONGEST = 64, 128

#: Parts of fingerprints without a common run of this length count as unrelated.
COMMON_RUN = 4

_LETTERS = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", dtype=np.uint8)


def fingerprints(texts: list[bytes]) -> list[str]:
    """The fingerprint of each text, as block size, characters at it and characters at twice it."""
    gap = bytes(7)
    data = np.frombuffer(gap + gap.join(texts), dtype=np.uint8).astype(np.uint64)
    window = data.copy()  # the last eight bytes at each position, by doubling
    for step in (1, 2, 4):
        earlier = window[:-step] << np.uint64(8 * step)
        window[step:] |= earlier
    rolling = mix(window)
    found, first = [], 7
    for text in texts:
        own = rolling[first : first + len(text)]
        first += len(text) + 7
        level = max(0, (len(text) - 1) // CHUNKS).bit_length()
        parts = _characters(own, level), _characters(own, level + 1)
        while len(parts[0]) > LONGEST:
            level += 1
            parts = parts[1], _characters(own, level + 1)
        found.append(f"{1 << level}:{parts[0]}:{parts[1]}")
    return found


def _characters(rolling: np.ndarray, level: int) -> str:
    """A character per chunk, where a chunk ends at each hash with ``level`` zero bits; longer runs count as three."""
    if not len(rolling):
        return ""
    ends = np.flatnonzero((rolling & np.uint64((1 << level) - 1)) == 0) + 1
    starts = np.concatenate([[0], ends[ends < len(rolling)]])
    codes = mix(np.add.reduceat(rolling, starts)) >> np.uint64(58)
    if len(codes) > 3:
        fourth = (codes[3:] == codes[2:-1]) & (codes[3:] == codes[1:-2]) & (codes[3:] == codes[:-3])
        codes = codes[np.concatenate([[True] * 3, ~fourth])]
    return _LETTERS[codes].tobytes().decode()


def edit_distance(a: str, b: str) -> int:
    """Insertions, deletions and replacements that turn ``a`` into ``b``; columns of the table are kept as bits."""
    if not a or not b:
        return len(a) + len(b)
    where: dict[str, int] = {}
    for i, c in enumerate(a):
        where[c] = where.get(c, 0) | 1 << i
    full, last = (1 << len(a)) - 1, 1 << (len(a) - 1)
    up, down, distance = full, 0, len(a)
    for c in b:
        same = where.get(c, 0)
        vertical = same | down
        horizontal = (((same & up) + up) ^ up) | same
        rise, fall = down | (full & ~(horizontal | up)), up & horizontal
        distance += bool(rise & last) - bool(fall & last)
        rise, fall = (rise << 1 | 1) & full, fall << 1 & full
        up, down = fall | (full & ~(vertical | rise)), rise & vertical
    return distance


def likeness(one: str, other: str) -> float:
    """From 0 (unrelated, or of block sizes that cannot be compared) to 1 (equal fingerprints)."""
    if one == other:
        return 1.0
    size, *parts = one.split(":")
    other_size, *other_parts = other.split(":")
    mine, theirs = ({int(s): parts[0], 2 * int(s): parts[1]} for s, parts in ((size, parts), (other_size, other_parts)))
    best = 0.0
    for level in mine.keys() & theirs.keys():
        a, b = mine[level], theirs[level]
        run = min(COMMON_RUN, len(a), len(b))
        if run and not {a[i : i + run] for i in range(len(a) - run + 1)}.isdisjoint(b[i : i + run] for i in range(len(b) - run + 1)):
            best = max(best, 1 - edit_distance(a, b) / max(len(a), len(b)))
    return best


def half_replaced(text: str, following: str) -> str:
    """``text`` with its last half replaced by as many characters from the start of the following text."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


_FIELDS = [("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
           ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64()),
           ("shard", pa.int32()), ("first_text", pa.string()), ("last_text", pa.string())]
_COLUMNS = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
            "near_edited double, near_next double, shard int, first_text string, last_text string")


def _compared(rows: list[tuple[int | None, str]], following: list[str], own: list[str], after: list[str]) -> list[dict]:
    edited = [half_replaced(text, other).encode("utf-8", "replace") for (_, text), other in zip(rows, following)]
    return [{"doc_id": doc_id, "n_chars": len(text), "edited_sha256": hashlib.sha256(new).hexdigest(), "fingerprint": mine,
             "edited_fingerprint": theirs, "near_edited": likeness(mine, theirs), "near_next": likeness(mine, beside)}
            for (doc_id, text), new, mine, theirs, beside in zip(rows, edited, own, fingerprints(edited), after)]


def edited_fingerprints(documents: DataFrame) -> DataFrame:
    """Fingerprint every text, and measure how its fingerprint stands an edit.

    The edited text has its last half replaced by the start of the next document's text, in descending
    order of doc_id; after the last comes the first. Returns per row doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited and near_next: the likeness to the edited text's and to
    the next document's fingerprint. Null texts count as empty, rows without a doc_id come last, and rows
    that share one are ordered by text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, first, waiting = TaskContext.get().partitionId(), None, None
        told = False  # whether a row has carried the partition's first text
        for batch in batches:
            for part in text_slices(batch):
                rows = list(zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()))
                own = fingerprints([text.encode("utf-8", "replace") for _, text in rows])
                first = rows[0][1] if first is None else first
                if waiting:  # the last row of the slice before
                    rows, own = [waiting[0], *rows], [waiting[1], *own]
                waiting = rows[-1], own[-1]
                if len(rows) > 1:
                    done = _compared(rows[:-1], [text for _, text in rows[1:]], own[:-1], own[1:])
                    if not told:
                        done[0] |= {"shard": shard, "first_text": first}
                        told = True
                    yield pa.RecordBatch.from_pylist(done, schema=pa.schema(_FIELDS))
        if waiting:
            (doc_id, text), mine = waiting
            yield pa.RecordBatch.from_pylist([{"doc_id": doc_id, "fingerprint": mine, "shard": shard, "last_text": text}
                                              | ({} if told else {"first_text": text})], schema=pa.schema(_FIELDS))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for x in batch.to_pylist():
                after = fingerprints([x["first_text"].encode("utf-8", "replace")])
                yield pa.RecordBatch.from_pylist(
                    _compared([(x["doc_id"], x["last_text"])], [x["first_text"]], [x["fingerprint"]], after), schema=pa.schema(_FIELDS[:7]))

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    shards = max(1, documents.rdd.getNumPartitions())
    ordered = rows.repartitionByRange(shards, F.desc_nulls_last("doc_id")).sortWithinPartitions(F.desc_nulls_last("doc_id"), "text")
    found = materialize(ordered.mapInArrow(run, _COLUMNS), "fingerprints")

    # The last document of each partition still waits for the first text of the next one.
    firsts = found.where("first_text is not null").select("shard", "first_text")
    order = Window.orderBy("shard")
    follows = firsts.select("shard").withColumn("next", F.coalesce(
        F.lead("shard").over(order), F.min("shard").over(Window.partitionBy()))).join(
        firsts.withColumnRenamed("shard", "next"), "next").select("shard", "first_text")
    last = found.where("last_text is not null").select("doc_id", "fingerprint", "last_text", "shard").join(follows, "shard")
    results = found.columns[:7]
    return found.where("last_text is null").select(results).union(last.mapInArrow(finish, ", ".join(_COLUMNS.split(", ")[:7])))
