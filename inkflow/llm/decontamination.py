"""Find passages of benchmark items in documents, also slightly edited ones.

By the q-gram lemma, a passage within ``e`` edits of an item of ``m`` bytes keeps at least
``m + 1 - q - q * e`` of its q-grams, and all of them on diagonals (place in the document less place in the
item) that differ by at most ``e``. So shared q-grams are counted in diagonal bands of width ``2 * e + 1``
that overlap by half, and only bands that reach the bound are verified, by aligning the item within the band.
Documents that quote a part of an item are found in the same way, by windows of the item that overlap.
In short items the bound is below one q-gram. A single change leaves their first or second half as it is, so these
are found by their halves instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkflow.llm.shingles import mix, text_bytes, text_slices

#: Length of the shared q-grams in bytes, and the share of an item's bytes that edits may touch.
GRAM, EDITS = 12, 0.05

#: Edits of a short text may also touch this many bytes, about one word, up to an eighth of the text.
WORD = 12

#: Items below SHORT bytes are found by their halves, as one changed word can touch all of their q-grams.
#: Items below SHORTEST bytes are a word or two that any text may hold.
SHORT, SHORTEST = 26, 12

#: Bytes in a window of an item, and from one window to the next. A quote of WINDOW + STEP - 1 bytes holds a whole window.
WINDOW, STEP = 80, 16

#: Bytes of benchmark text that are searched at once; a larger benchmark is searched in several passes.
BLOCK_BYTES = 4 << 20

_CELL_BITS = 22
_BASE = np.uint64(0x9E3779B97F4A7C15)
_FOUND = "doc_id long, item_id long, start long, end long, edits long"


def _folded(text: bytes) -> np.ndarray:
    """Bytes with A-Z in lower case and white space as spaces."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[9:14] = 32
    return table[np.frombuffer(text, dtype=np.uint8)]


def _grams(data: np.ndarray) -> np.ndarray:
    """A hash of the twelve bytes from each position on."""
    if len(data) < GRAM:
        return np.empty(0, np.uint64)
    pairs = data[:-1].astype(np.uint64) | (data[1:].astype(np.uint64) << np.uint64(8))
    fours = pairs[:-2] | (pairs[2:] << np.uint64(16))
    eights = fours[:-4] | (fours[4:] << np.uint64(32))
    return mix(eights[: len(data) - GRAM + 1] * np.uint64(0x9E3779B97F4A7C15) + fours[8 : 8 + len(data) - GRAM + 1])


def _budget(size: int) -> int:
    """The edits that a passage of ``size`` bytes may have."""
    return max(int(size * EDITS), min(size // 8, WORD))


def _least(size: int) -> int:
    """The q-grams that stay when edits are spread over a passage, or when one word is replaced."""
    return size + 1 - GRAM - max(GRAM * int(size * EDITS), min(size // 8, WORD) + GRAM - 1)


def banded_alignment(item: np.ndarray, text: np.ndarray, first: int, width: int) -> tuple[int, int, int]:
    """Align all of ``item`` with the best part of ``text`` on the ``width`` diagonals from ``first`` on.

    Returns the edits, and where the part begins and ends in ``text``.
    """
    far = len(item) + width
    steps = np.arange(width)
    place = first + steps
    costs = np.where((place >= 0) & (place <= len(text)), 0, far)  # the part may begin on any diagonal
    begins = place.copy()
    for i in range(1, len(item) + 1):
        at = first + i + steps  # bytes of text used, per diagonal
        inside = (at >= 1) & (at <= len(text))
        wrong = np.ones(width, dtype=np.int64)
        wrong[inside] = text[at[inside] - 1] != item[i - 1]
        best = np.where(inside, costs + wrong, far)
        dropped = np.append(costs[1:] + 1, far)  # a byte of the item is missing in the text
        origin = np.where(dropped < best, np.append(begins[1:], 0), begins)
        best = np.where((at >= 0) & (at <= len(text)), np.minimum(best, dropped), far)
        added = np.minimum.accumulate(best - steps)  # bytes of the text that the item lacks
        source = np.maximum.accumulate(np.where(best - steps == added, steps, 0))
        costs, begins = added + steps, origin[source]
    end = int(costs.argmin())
    return int(costs[end]), int(begins[end]), min(len(text), first + len(item) + end)


def _runs(data: np.ndarray, lengths: dict) -> Iterator[tuple[int, np.ndarray]]:
    """For each of the lengths in turn, a hash of that many bytes from each position on."""
    total = np.zeros(len(data), dtype=np.uint64)
    for length in range(1, min(max(lengths, default=0), len(data)) + 1):
        total = total[: len(data) - length + 1] * _BASE + data[length - 1 :]
        if length in lengths:
            yield length, mix(total)


def _halves(texts: list[np.ndarray]) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The halves of short items that one change leaves as they are, by length: their hashes in order, items and places."""
    found: dict[int, list[tuple[int, int, int]]] = {}
    for number, text in enumerate(texts):
        budget = _budget(len(text))
        length = -(-(len(text) - budget) // 2) if budget else len(text)
        for place in {0, len(text) - length}:
            (_, hashes), = _runs(text[place : place + length], {length: None})
            found.setdefault(length, []).append((int(hashes[0]), number, place))
    return {length: (np.array([h for h, _, _ in sorted(rows)], dtype=np.uint64), *np.array([x[1:] for x in sorted(rows)]).T)
            for length, rows in found.items()}


def _find_short(short: tuple, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
    """As ``_find``, for short items."""
    ids, texts, halves = short
    found = set()
    for length, hashes in _runs(data, halves):
        keys, items, places = halves[length]
        cells = np.zeros(1 << 16, dtype=bool)
        cells[keys >> np.uint64(48)] = True
        at = np.flatnonzero(cells[hashes >> np.uint64(48)])
        low, high = np.searchsorted(keys, hashes[at], "left"), np.searchsorted(keys, hashes[at], "right")
        row = np.searchsorted(offsets, at, "right") - 1
        known = (high > low) & (at + length <= offsets[row + 1])
        for a, r, first, last in zip(at[known].tolist(), row[known].tolist(), low[known].tolist(), high[known].tolist()):
            text = data[offsets[r] : offsets[r + 1]]
            for item, place in zip(items[first:last].tolist(), places[first:last].tolist()):
                budget = _budget(len(texts[item]))
                edits, start, end = banded_alignment(texts[item], text, a - int(offsets[r]) - place - budget, 2 * budget + 1)
                if edits <= budget and (r, item, start, end) not in found:
                    found.add((r, item, start, end))
                    yield r, ids[item], start, end, edits


def _search(items: list[tuple[int, str]]) -> tuple[tuple, tuple]:
    """Tables for one block of items: one for those that are long enough for q-grams, one for the others."""
    folded = [(item_id, _folded(text.encode("utf-8", "replace"))) for item_id, text in items]
    short = [x for x in folded if len(x[1]) < SHORT]
    texts = [text for _, text in short]
    return _gram_tables([x for x in folded if len(x[1]) >= SHORT]), ([item_id for item_id, _ in short], texts, _halves(texts))


def _gram_tables(items: list[tuple[int, np.ndarray]]) -> tuple:
    """The ids of items, their bytes, edit budgets and least counts, and their q-grams."""
    ids = np.array([item_id for item_id, _ in items], dtype=np.int64)
    texts = [text for _, text in items]
    budgets = np.array([_budget(len(x)) for x in texts], dtype=np.int64)
    grams = [_grams(x) for x in texts]
    keys = np.concatenate([np.empty(0, np.uint64), *grams])
    order = np.argsort(keys, kind="stable")
    owners = np.repeat(np.arange(len(texts)), np.array([len(x) for x in grams], dtype=np.int64))[order]
    places = np.concatenate([np.empty(0, np.int64), *(np.arange(len(x)) for x in grams)])[order]
    least = np.array([_least(len(x)) for x in texts], dtype=np.int64)
    cells = np.zeros(1 << _CELL_BITS, dtype=bool)
    cells[keys >> np.uint64(64 - _CELL_BITS)] = True
    return ids, texts, budgets, least, keys[order], owners, places, cells


def _find(search: tuple, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
    """Row, item, start, end and edits of each passage in a batch of texts; places are in bytes of the row's text."""
    (ids, texts, budgets, least, keys, owners, places, cells), short = search
    yield from _find_short(short, data, offsets)
    if not texts:
        return
    grams = _grams(data)
    at = np.flatnonzero(cells[grams >> np.uint64(64 - _CELL_BITS)])
    low, high = np.searchsorted(keys, grams[at], "left"), np.searchsorted(keys, grams[at], "right")
    row = np.searchsorted(offsets, at, "right") - 1
    known = (high > low) & (at + GRAM <= offsets[row + 1])
    at, low, high, row = at[known], low[known], high[known], row[known]
    count = high - low
    entry = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
    item, row = owners[entry], np.repeat(row, count)
    # Diagonals count from the start of the row's text; the longest item keeps them above zero.
    shift = max(map(len, texts))
    diagonal = np.repeat(at, count) - offsets[row] - places[entry] + shift
    hits, _, counts = _bands(row, item, diagonal, budgets[item] + 1)
    passages: dict[tuple[int, int], list[tuple[int, int]]] = {}
    for r, k, b in hits[counts >= least[hits[:, 1]]].tolist():
        text = data[offsets[r] : offsets[r + 1]]
        width = int(budgets[k]) + 1
        edits, start, end = banded_alignment(texts[k], text, b * width - shift, 2 * width)
        if edits <= budgets[k] and (start, end) not in passages.get((r, k), ()):
            passages.setdefault((r, k), []).append((start, end))
            yield r, int(ids[k]), start, end, edits
    width = _budget(WINDOW) + 1
    for r, k, b, first, last in _quotes(row, item, diagonal, places[entry], np.array([len(x) for x in texts])):
        text, known = data[offsets[r] : offsets[r + 1]], passages.setdefault((r, k), [])
        for start, end, edits in _aligned(texts[k], text, first, last, b * width - shift, 2 * width, known):
            known.append((start, end))
            yield r, int(ids[k]), start, end, edits


def _bands(row: np.ndarray, item: np.ndarray, diagonal: np.ndarray, step: np.ndarray | int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bands with shared q-grams as (row, item, band), the band of each q-gram (all lie in two), and their counts."""
    band = diagonal // step
    hits = np.concatenate([np.stack([row, item, band], axis=1), np.stack([row, item, band - 1], axis=1)])
    if not len(hits):
        return hits, np.empty(0, int), np.empty(0, int)
    order = np.lexsort(hits.T[::-1])
    new = np.concatenate([[True], (np.diff(hits[order], axis=0) != 0).any(axis=1)])
    of = np.empty(len(hits), dtype=np.int64)
    of[order] = np.cumsum(new) - 1
    return hits[order[new]], of, np.bincount(of)


def _quotes(row: np.ndarray, item: np.ndarray, diagonal: np.ndarray, place: np.ndarray, sizes: np.ndarray) -> Iterator[list[int]]:
    """Runs of windows with enough shared q-grams in a band: row, item, band, and the first and last window's place."""
    longer = sizes[item] > WINDOW
    bands, of, counts = _bands(row[longer], item[longer], diagonal[longer], _budget(WINDOW) + 1)
    often = counts[of] >= _least(WINDOW)
    of, place = of[often], np.tile(place[longer], 2)[often]
    final = sizes[bands[of, 1]] - WINDOW  # the last window ends with the item
    keys = [np.empty(0, np.int64)]
    for back in range(-1, WINDOW // STEP):
        number = place // STEP - back
        begin = np.minimum(number * STEP, final)
        inside = (number >= 0) & (number * STEP < final + STEP) & (begin <= place) & (place + GRAM <= begin + WINDOW)
        keys.append((of[inside] << 32) + number[inside])
    windows, counts = np.unique(np.concatenate(keys), return_counts=True)
    windows = windows[counts >= _least(WINDOW)]
    for run in np.split(windows, np.flatnonzero(np.diff(windows) != 1) + 1) if len(windows) else ():
        r, k, b = bands[run[0] >> 32].tolist()
        yield [r, k, b, *(min(int(x & 0xFFFFFFFF) * STEP, int(sizes[k]) - WINDOW) for x in (run[0], run[-1]))]


def _aligned(item: np.ndarray, text: np.ndarray, first: int, last: int, diagonal: int, width: int,
             known: list[tuple[int, int]]) -> Iterator[tuple[int, int, int]]:
    """Start, end and edits of the quoted part of an item whose windows at ``first`` to ``last`` may be in a text.

    If the whole run has too many edits, its halves are tried. Windows that reach out of a known passage by less than a half are part of it.
    """
    low, high = first + diagonal, last + WINDOW + diagonal + width
    if any(start - WINDOW // 2 <= low and high <= end + WINDOW // 2 for start, end in known):
        return
    part = item[first : last + WINDOW]
    edits, start, end = banded_alignment(part, text, low, width)
    if edits <= _budget(len(part)):
        stop = last + WINDOW
        while first and start and item[first - 1] == text[start - 1]:
            first, start = first - 1, start - 1
        while stop < len(item) and end < len(text) and item[stop] == text[end]:
            stop, end = stop + 1, end + 1
        yield start, end, edits
    elif last > first:
        middle = first + (last - first) // STEP // 2 * STEP
        yield from _aligned(item, text, first, middle, diagonal, width, known)
        yield from _aligned(item, text, min(middle + STEP, last), last, diagonal, width, known)


def benchmark_passages(documents: DataFrame, benchmark: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """Where documents hold text of benchmark items: doc_id, item_id, start, end and edits.

    Letters A-Z match in either case and white space of any kind matches. A passage is a whole item or a
    part of at least 80 bytes; any quote of 95 bytes counts. One edited byte in twenty is allowed, and in short
    passages one changed word of up to twelve bytes or an eighth of the passage. ``start`` and ``end`` are byte places in the UTF-8 text. Overlapping repeats of one
    item may be reported more than once. Null and empty texts hold nothing. Items shorter than
    ``shortest`` bytes are left out, as any text may hold them; those below eight bytes must match exactly.
    """
    rows = documents.where("text is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = documents.sparkSession.createDataFrame([], _FOUND)
    for search in _searches(benchmark, shortest):
        found = found.union(rows.mapInArrow(_passages(search), _FOUND))
    return found


def documents_without_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``documents`` that hold no passage of a benchmark item, as ``benchmark_passages`` finds them."""
    for search in _searches(benchmark):
        documents = documents.mapInArrow(_clean(search), documents.schema)
    return documents


def _searches(benchmark: DataFrame, shortest: int = SHORTEST) -> Iterator[Broadcast]:
    """The benchmark's items in blocks of bounded size, ready to be searched for."""
    items = benchmark.where(F.octet_length("text") >= max(1, shortest)).select(F.col("item_id").cast("long").alias("item_id"), "text")
    blocks = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES)
    for block in range(blocks):
        chosen = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        if chosen:
            yield benchmark.sparkSession.sparkContext.broadcast(_search([(r["item_id"], r["text"]) for r in chosen]))


def _clean(search: Broadcast) -> object:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                data, offsets = text_bytes(part.column("text"))
                clean = np.ones(len(part), dtype=bool)
                clean[[row for row, *_ in _find(search.value, _folded(data), offsets)]] = False
                yield part.filter(pa.array(clean))

    return run


def _passages(search: Broadcast) -> object:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                data, offsets = text_bytes(part.column("text"))
                found = list(_find(search.value, _folded(data), offsets))
                if found:
                    rows, *columns = zip(*found)
                    yield pa.record_batch([part.column("doc_id").take(pa.array(rows)), *(pa.array(c, pa.int64()) for c in columns)],
                                          names=["doc_id", "item_id", "start", "end", "edits"])

    return run
