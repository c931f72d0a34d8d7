"""Token ids of a corpus in grammar-compressed files with random access.

A file set is a Parquet folder whose rows are blocks of token ids. Each block holds whole documents in
ascending doc_id order and is compressed by pair replacement: frequent neighbouring ids are replaced by a
new symbol, again and again. A block stores the rules, the number of ids that each new symbol stands for,
and the remaining sequence. These lengths tell where in the sequence a position lies, so that a part of a
block can be decoded without the rest.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inkflow.llm.shingles import text_slices

#: A block ends with the document that takes it to this many ids.
BLOCK_IDS = 1 << 19

#: Passes of pair replacement over a block, new symbols per pass, and the count that makes a pair worth one.
PASSES, PAIRS_PER_PASS, LEAST_COUNT = 6, 8192, 24

#: Bytes that the remembered words of a worker may take, and those of an entry besides its word and ids.
REMEMBERED_BYTES, ENTRY_BYTES = 96 << 20, 190

#: Punctuation that is cut off the end of a word before the word is looked up.
ENDINGS = ".,;:!?%#*)"

#: Stands for a character that is no letter; no merge rule holds it.
OTHER = "\0"

BLOCK_SCHEMA = ("shard int, block int, doc_ids array<long>, n_tokens array<long>, first_symbol long, "
                "rules binary, lengths binary, ids binary")


class LetterUnits(dict):
    """How the vocabulary's merge rules see each letter: in lower case, as one character for each UTF-8 byte.

    Letters whose lower case has anything but letters are marked by ``OTHER``.
    """

    def __init__(self, normalizer):
        from tokenizers.pre_tokenizers import ByteLevel

        super().__init__()
        self.normalizer, self.bytes = normalizer, ByteLevel(add_prefix_space=False, use_regex=False)

    def __missing__(self, letter: int) -> str:
        lower = self.normalizer.normalize_str(chr(letter))
        self[letter] = "".join(part for part, _ in self.bytes.pre_tokenize_str(lower)) if lower.isalpha() else OTHER
        return self[letter]


class WordIds(dict):
    """The ids of words as little-endian 32-bit bytes, encoded when first asked for.

    Words of letters only are one unit for the vocabulary, so they go straight to its merge rules, which
    takes a fraction of the time of a full call. All other words are encoded by a full call. Words in upper
    case or with punctuation at the end are put together from the ids of their parts and not remembered.
    """

    def __init__(self, tokenizer: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs a task per core
        from tokenizers import Tokenizer

        super().__init__()
        self.size = 0
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.merges, self.units = self.tokenizer.model, LetterUnits(self.tokenizer.normalizer)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text. The vocabulary drops white space, so the ids of its words follow each other."""
        if self.size > REMEMBERED_BYTES:
            self.clear()
            self.size = 0
        # Each distinct word of the texts is looked up once.
        words = pc.split_pattern(pc.replace_substring(pa.array(texts, pa.large_string()), "\n", " "), " ")
        places = words.flatten().dictionary_encode()
        known = [self[word] for word in places.dictionary.to_numpy(zero_copy_only=False)]
        ids = pa.array(known, pa.large_binary()).take(places.indices)
        _, ends, data = ids.buffers()
        bounds = np.frombuffer(ends, dtype=np.int64)[words.offsets.to_numpy()].tolist() if texts else [0]
        data = memoryview(data or b"")
        return [bytes(data[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]

    def __missing__(self, word: str) -> bytes:
        stem = word.rstrip(ENDINGS)
        unit = self._unit(stem)
        if unit is None:
            ids = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        elif len(stem) < len(word):
            return self[stem] + self[word[len(stem):]]
        elif unit != word and word.isascii():
            return self[unit]
        else:
            ids = array("I", [token.id for token in self.merges.tokenize(unit)]).tobytes()
        self[word] = ids
        self.size += ENTRY_BYTES + len(word) + len(ids)
        return ids

    def _unit(self, word: str) -> str | None:
        """A word of letters as the merge rules see it; None if it has others, also once it is normalized."""
        if not word.isalpha():
            return None
        if word.isascii():
            return word.lower()
        unit = word.translate(self.units)
        return unit if OTHER not in unit and is_normalized("NFC", word) else None


@lru_cache(maxsize=1)
def worker_words(tokenizer: str) -> WordIds:
    """The words that this Python worker knows; they outlive a task."""
    return WordIds(tokenizer)


def compress(ids: np.ndarray, first_symbol: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Replace frequent pairs by symbols from ``first_symbol`` on.

    Returns the rules (two symbols each), the number of ids each new symbol stands for, and the sequence.
    A pass replaces its most frequent pairs together; where two of them overlap, the left one goes first.
    """
    rules, lengths = [np.empty((0, 2), np.uint32)], [np.empty(0, np.uint32)]
    symbols, next_symbol = ids.astype(np.uint32), first_symbol
    for _ in range(PASSES):
        if len(symbols) < 2:
            break
        pairs = (symbols[:-1].astype(np.uint64) << np.uint64(32)) | symbols[1:]
        # A pair is frequent only if its hashed cell is, which spares most pairs the sorting.
        cells = _cell(pairs).astype(np.int64)
        ordered = np.sort(pairs[np.bincount(cells, minlength=1 << 18)[cells] >= LEAST_COUNT])
        starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])[: len(ordered)])
        counts = np.diff(np.append(starts, len(ordered)))
        often = np.flatnonzero(counts >= LEAST_COUNT)
        if not len(often):
            break
        chosen = np.sort(ordered[starts[often[np.argsort(-counts[often], kind="stable")[:PAIRS_PER_PASS]]]])
        # Pairs are looked up by their cells. Of chosen pairs in one cell, one is replaced now, the others later.
        rule_of = np.full(1 << 18, -1, dtype=np.int32)
        rule_of[_cell(chosen)] = np.arange(len(chosen))
        chosen = chosen[rule_of[_cell(chosen)] == np.arange(len(chosen))]
        rule_of[_cell(chosen)] = np.arange(len(chosen))
        rule = rule_of[cells]
        maybe = np.flatnonzero(rule >= 0)
        rule = rule[maybe]
        found = chosen[rule] == pairs[maybe]
        at, rule = maybe[found], rule[found]
        # In a run of overlapping pairs every other one is replaced.
        run_starts = np.concatenate([[True], np.diff(at) > 1])
        first = np.maximum.accumulate(np.where(run_starts, np.arange(len(at)), 0))
        taken = (np.arange(len(at)) - first) % 2 == 0
        at, rule = at[taken], rule[taken]
        symbols[at] = next_symbol + rule
        symbols = np.delete(symbols, at + 1)
        rules.append(np.stack([chosen >> np.uint64(32), chosen & np.uint64(0xFFFFFFFF)], axis=1).astype(np.uint32))
        known = np.concatenate(lengths)
        lengths.append(symbol_lengths(rules[-1], known, first_symbol).sum(axis=1, dtype=np.uint32))
        next_symbol += len(chosen)
    return np.concatenate(rules), np.concatenate(lengths), symbols


def _cell(pairs: np.ndarray) -> np.ndarray:
    return (pairs * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(46)


def symbol_lengths(symbols: np.ndarray, lengths: np.ndarray, first_symbol: int) -> np.ndarray:
    """How many ids each symbol stands for."""
    spans = np.ones(symbols.shape, dtype=np.uint32)
    new = symbols >= first_symbol
    spans[new] = lengths[symbols[new] - first_symbol]
    return spans


def expand(symbols: np.ndarray, rules: np.ndarray, first_symbol: int) -> np.ndarray:
    """The ids that a sequence of symbols stands for."""
    while (new := symbols >= first_symbol).any():
        ends = np.cumsum(new + 1)
        wider = np.empty(int(ends[-1]), dtype=np.uint32)
        wider[ends[~new] - 1] = symbols[~new]
        pairs = rules[symbols[new] - first_symbol]
        wider[ends[new] - 2], wider[ends[new] - 1] = pairs[:, 0], pairs[:, 1]
        symbols = wider
    return symbols


def decode(block: dict, first: int = 0, last: int | None = None) -> np.ndarray:
    """Ids ``first`` to ``last`` (exclusive) of a block; of its sequence, only the symbols that cover them are expanded."""
    rules = np.frombuffer(block["rules"], dtype="<u4").reshape(-1, 2)
    symbols, lengths = np.frombuffer(block["ids"], dtype="<u4"), np.frombuffer(block["lengths"], dtype="<u4")
    spans = symbol_lengths(symbols, lengths, block["first_symbol"])
    ends = np.cumsum(spans, dtype=np.int64)
    last = int(ends[-1]) if last is None and len(ends) else last or 0
    if first >= last:
        return np.empty(0, np.uint32)
    low, high = np.searchsorted(ends, first, "right"), np.searchsorted(ends, last, "left") + 1
    skipped = int(ends[low - 1]) if low else 0
    symbols, spans, ends = symbols[low:high], spans[low:high], ends[low:high] - skipped
    # Each rule is expanded once; every symbol then copies its ids from there, or itself.
    source = np.concatenate([expand(rules.ravel(), rules, block["first_symbol"]), symbols])
    begins = np.arange(len(source) - len(symbols), len(source))
    new = symbols >= block["first_symbol"]
    begins[new] = (np.cumsum(lengths, dtype=np.int64) - lengths)[symbols[new] - block["first_symbol"]]
    return source[np.repeat(begins - (ends - spans), spans) + np.arange(ends[-1])][first - skipped : last - skipped]


def write_token_files(documents: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode every text, end it with ``end_id`` and write the ids to ``path`` in ascending doc_id order.

    ``tokenizer`` is the JSON text of a vocabulary that lower-cases, splits at white space and drops it, and
    splits between letters and other characters; its special tokens have no white space. A special token
    within a text has its own id. Other columns are ignored. Null texts count as empty. Rows without a doc_id come first; rows that share one are ordered by text.
    """
    shards = max(1, documents.rdd.getNumPartitions())
    vocabulary = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = worker_words(vocabulary.value)
        first_symbol = max(words.tokenizer.get_vocab_size(), end_id + 1)
        end = np.array([end_id], dtype="<u4").tobytes()
        shard, block = TaskContext.get().partitionId(), 0
        doc_ids, parts, size = [], [], 0

        def packed() -> pa.RecordBatch:
            rules, lengths, symbols = compress(np.frombuffer(b"".join(parts), dtype="<u4"), first_symbol)
            row = {"shard": shard, "block": block, "doc_ids": doc_ids, "n_tokens": [len(x) // 4 for x in parts],
                   "first_symbol": first_symbol, "rules": rules.astype("<u4").tobytes(),
                   "lengths": lengths.astype("<u4").tobytes(), "ids": symbols.astype("<u4").tobytes()}
            return pa.RecordBatch.from_pylist([row], schema=pa.schema([
                ("shard", pa.int32()), ("block", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
                ("n_tokens", pa.list_(pa.int64())), ("first_symbol", pa.int64()), ("rules", pa.binary()),
                ("lengths", pa.binary()), ("ids", pa.binary())]))

        for batch in batches:
            for part in text_slices(batch):
                encoded = words.encode([text or "" for text in part.column("text").to_pylist()])
                for doc_id, ids in zip(part.column("doc_id").to_pylist(), encoded):
                    doc_ids.append(doc_id)
                    parts.append(ids + end)
                    size += len(parts[-1]) // 4
                    if size >= BLOCK_IDS:
                        yield packed()
                        doc_ids, parts, size, block = [], [], 0, block + 1
        if doc_ids:
            yield packed()

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ordered = rows.repartitionByRange(shards, "doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(run, BLOCK_SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document of a file set, decoded: doc_id, start (ids of all documents before it), n_tokens and ids_crc32.

    ``ids_crc32`` is the checksum of the document's ids as little-endian 32-bit integers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker_words.cache_clear()  # workers are used again, and their words are not needed to decode
        for batch in batches:
            for number in range(len(batch)):
                block = batch.slice(number, 1).to_pylist()[0]
                ids = decode(block).astype("<u4")
                ends = np.cumsum(block["n_tokens"])
                starts = ends - np.array(block["n_tokens"])
                sums = [zlib.crc32(ids[a:b].data) for a, b in zip(starts.tolist(), ends.tolist())]
                yield pa.record_batch([
                    pa.array(block["doc_ids"], pa.int64()), pa.array(np.full(len(sums), block["shard"]), pa.int32()),
                    pa.array(np.full(len(sums), block["block"]), pa.int32()), pa.array(starts, pa.int64()),
                    pa.array(block["n_tokens"], pa.int64()), pa.array(sums, pa.int64())],
                    names=["doc_id", "shard", "block", "inside", "n_tokens", "ids_crc32"])

    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    sizes = blocks.select("shard", "block", F.expr("aggregate(n_tokens, 0L, (a, n) -> a + n)").alias("ids"))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    shards = sizes.groupBy("shard").agg(F.sum("ids").alias("ids")).select(
        "shard", F.coalesce(F.sum("ids").over(before.orderBy("shard")), F.lit(0)).alias("before_shard"))
    starts = sizes.select("shard", "block", F.coalesce(
        F.sum("ids").over(before.partitionBy("shard").orderBy("block")), F.lit(0)).alias("before_block")).join(shards, "shard")
    documents = blocks.mapInArrow(run, "doc_id long, shard int, block int, inside long, n_tokens long, ids_crc32 long")
    return documents.join(starts, ["shard", "block"]).select(
        "doc_id", (F.col("before_shard") + F.col("before_block") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")
