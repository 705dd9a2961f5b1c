"""Passages that repeat anywhere in a corpus, found with enhanced suffix arrays.

A suffix array of a whole corpus doesn't fit a machine, so it is built in parts that need nothing of each
other. Of every ``LENGTH`` bytes the ``GRAM`` bytes with the least hash are the anchor. Equal strings have equal
anchors at equal places, so all occurrences of a repeated string meet in the part that holds its anchor.

Each part sorts the suffixes that start at its anchors, and the texts before the anchors read backwards. The
common prefixes of neighbours in either order cut it into intervals, one level of the interval tree for each
depth. An interval of common continuations splits by what stands before: anchors that share ``n`` bytes before
and ``LENGTH - n`` bytes from the anchor on are all occurrences of one repeat, not just neighbours. All but the
first occurrence are marked; over all depths these marks reach as far as each maximal repeat.

Only anchors that occur more than once are sent with the text around them. Repeats within a batch are marked
there and not sent, so a passage that stands in a third of all documents reaches its part once per batch.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotstream.llm.tables import Workspace, read_table
from lotstream.llm.words import Texts, mix, texts_of

#: Bytes of the shortest repeat that counts, and of an anchor.
LENGTH, GRAM = 100, 16

#: Most bytes before an anchor in a string of ``LENGTH`` bytes that contains it.
BEFORE = LENGTH - GRAM

#: Bytes of text handled at a time: small arrays stay in the processor's cache.
BLOCK = 1 << 18

#: Anchors in one part of the suffix array, about.
PART = 100_000

#: Numbers in lists that are sent to all executors at most (64 MB); longer lists are joined by a shuffle.
FEW_NUMBERS = 8_000_000

_CODES = np.random.default_rng(5).integers(1, 2**63, 256, dtype=np.uint64)
_ROW = np.uint64(0xD6E8FEB86659FD93)


def anchors(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Place and hash of the anchor of every string of ``LENGTH`` bytes within one text; repeats once."""
    starts = len(texts.data) - LENGTH + 1
    if starts < 1:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    hashes, factor, span = _CODES[texts.data], 0x9E3779B97F4A7C15, 1
    while span < GRAM:
        hashes = hashes[:-span] * np.uint64(factor) + hashes[span:]
        factor, span = factor * factor % 2**64, 2 * span
    hashes = mix(hashes)
    # The low bits hold the place, so the least value names it and equal hashes go to the first place.
    place_bits = np.uint64((1 << len(hashes).bit_length()) - 1)
    least, span = (hashes & ~place_bits) | np.arange(len(hashes), dtype=np.uint64), 1
    while 2 * span <= BEFORE + 1:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    rest = BEFORE + 1 - span
    least = np.minimum(least[:starts], least[rest : rest + starts])
    inside = np.ones(starts, bool)
    for end in texts.offsets[1:-1]:
        inside[max(end - LENGTH + 1, 0) : end] = False
    places = (least[inside] & place_bits).astype(np.int64)
    places = places[np.append(True, places[1:] != places[:-1])] if len(places) else places
    return places, hashes[places]


def _with_repeats(docs: DataFrame, workspace: Workspace) -> DataFrame:
    """``doc_id`` and ``repeated``: the hashes of its anchors that occur more than once in ``docs``."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in texts_of(batch.column("text"), BLOCK):
                places, hashes = anchors(texts)
                row = np.searchsorted(texts.offsets, places, "right") - 1
                ids = batch.column("doc_id").take(pa.array(row + texts.first_row))
                yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), ids], ["anchor", "doc_id"])

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows that have the same anchor as the row before or after them; rows are sorted by anchor."""
        held, before = None, None
        for batch in batches:
            batch = pa.RecordBatch.from_arrays(batch.columns, ["anchor", "doc_id"])
            if held is not None:
                batch = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
            keys = batch.column(0).to_numpy()
            same = keys[1:] == keys[:-1]
            good = np.append(len(keys) and keys[0] == before, same) | np.append(same, False)
            held = batch.slice(len(keys) - 1)  # whether the last row repeats is known with the next batch
            before = keys[-2] if len(keys) > 1 else before
            yield batch.slice(0, len(keys) - 1).filter(pa.array(good[:-1]))
        if held is not None and held.column(0)[0].as_py() == before:
            yield held

    schema = "anchor long, doc_id long"
    found = docs.mapInArrow(find, schema).repartition("anchor").sortWithinPartitions("anchor").mapInArrow(repeated, schema)
    return workspace.store(found.groupBy("doc_id").agg(F.collect_set("anchor").alias("repeated")))


def _sent_if_short(lists: DataFrame, column: str) -> DataFrame:
    total = lists.agg(F.sum(F.size(column) + 4)).first()[0] or 0
    return F.broadcast(lists) if total <= FEW_NUMBERS else lists


def _not_first(keys: np.ndarray, occurrence: np.ndarray) -> np.ndarray:
    """Marks rows that have the key of an earlier occurrence. Rows are in order of occurrence."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    new = np.append(True, ordered[1:] != ordered[:-1])[: len(keys)]
    first = order[np.maximum.accumulate(np.where(new, np.arange(len(keys)), 0))]
    out = np.empty(len(keys), bool)
    out[order] = occurrence[order] != occurrence[first]
    return out


def _occurrences(doc_ids: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of rows by document and place, and a number for each row in it that equal ones share."""
    order = np.lexsort((places, doc_ids))
    changed = (np.diff(doc_ids[order]) != 0) | (np.diff(places[order]) != 0)
    return order, np.append(0, np.cumsum(changed))[: len(order)]


def _around(texts: Texts, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row and place in its text of each anchor, the bytes around it, and how many of them lie before and after."""
    row = np.searchsorted(texts.offsets, places, "right") - 1
    before = np.minimum(places - texts.offsets[row], BEFORE)
    after = np.minimum(texts.offsets[row + 1] - places, LENGTH)
    reach = np.arange(-BEFORE, LENGTH)
    around = texts.data[np.clip(places[:, None] + reach, 0, len(texts.data) - 1)]
    around[(reach < -before[:, None]) | (reach >= after[:, None])] = 0
    return row, places - texts.offsets[row], around, np.column_stack([before, after])


_PLACED = "anchor long, doc_id long, place long, around binary, before long, after long"


def _send_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated anchors with the text around them; without it where an equal one is in the same batch before."""
    for batch in batches:
        doc_ids = batch.column("doc_id").to_numpy()
        parts = []
        for texts in texts_of(batch.column("text"), BLOCK):
            places, hashes = anchors(texts)
            lists = batch.column("repeated").slice(texts.first_row, len(texts))
            listed = lists.flatten().to_numpy().view(np.uint64)
            sizes = lists.value_lengths().fill_null(0).to_numpy()
            known = mix(listed + np.repeat(np.arange(len(texts), dtype=np.uint64), sizes) * _ROW)
            row = (np.searchsorted(texts.offsets, places, "right") - 1).astype(np.uint64)
            good = np.isin(mix(hashes + row * _ROW), known)
            row, place, around, sides = _around(texts, places[good])
            parts.append((hashes[good].view(np.int64), doc_ids[row + texts.first_row], place, around, sides))
        if not parts:
            continue
        hashes, ids, place, around, sides = (np.concatenate(x) for x in zip(*parts))
        order, occurrence = _occurrences(ids, place)
        hashes, ids, place, around, sides = (x[order] for x in (hashes, ids, place, around, sides))
        weights = mix(np.arange(1, around.shape[1] // 8 + 1, dtype=np.uint64)) | np.uint64(1)
        content = (mix(np.ascontiguousarray(around).view(np.uint64)) * weights).sum(axis=1, dtype=np.uint64)
        known = _not_first(mix(content + (sides[:, 0] * 1000 + sides[:, 1]).astype(np.uint64)), occurrence)
        hashes[known] = mix(np.arange(known.sum(), dtype=np.uint64)).view(np.int64)  # spreads rows that are done
        width = around.shape[1]
        sizes = np.where(known, 0, width)
        texts = pa.Array.from_buffers(
            pa.binary(),
            len(ids),
            [None, pa.py_buffer(np.append(0, np.cumsum(sizes)).astype(np.int32)), pa.py_buffer(around[~known].tobytes())],
        )
        columns = [pa.array(hashes), pa.array(ids), pa.array(place), texts, *(pa.array(np.ascontiguousarray(s)) for s in sides.T)]
        yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in _PLACED.split(", ")])


def _suffix_array(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of ``rows`` of bytes, and how many bytes each row in it shares with the one before."""
    padded = np.zeros((len(rows), -(-rows.shape[1] // 8) * 8), np.uint8)
    padded[:, : rows.shape[1]] = rows
    order = np.lexsort(padded.view(">u8").astype(np.uint64).T[::-1])
    ordered = rows[order]
    differs = np.column_stack([ordered[1:] != ordered[:-1], np.ones(max(len(rows) - 1, 0), bool)])
    return order, np.append(0, differs.argmax(axis=1))[: len(rows)]


def repeat_reach(around: np.ndarray, sides: np.ndarray, occurrence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How far each anchor's repeats of earlier text reach before and after it; 0 and 0 without any.

    ``around`` are the bytes around the anchors in order of occurrence, ``sides`` how many of them are text.
    """
    after_order, after_common = _suffix_array(around[:, BEFORE:])
    before_order, before_common = _suffix_array(around[:, BEFORE - 1 :: -1] if BEFORE else around[:, :0])
    n = len(around)
    low, high = np.zeros((2, n), np.int64)
    followed, led = np.empty((2, n), np.uint64)
    for before in range(BEFORE + 1):
        followed[after_order] = np.cumsum(after_common < LENGTH - before)
        led[before_order] = np.cumsum(before_common < before) if before else 0
        some = np.flatnonzero((sides[:, 0] >= before) & (sides[:, 1] >= LENGTH - before))
        again = some[_not_first(followed[some] * np.uint64(n + 1) + led[some], occurrence[some])]
        low[again] = before
        high[again] = np.maximum(high[again], LENGTH - before)
    return low, high


def _mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Byte ranges that repeat earlier text, from all anchors of a part."""
    table = pa.Table.from_batches(list(batches), None) if (batches := [b for b in batches if b.num_rows]) else None
    if table is None:
        return
    ids, place, before, after = (table.column(c).to_numpy() for c in (1, 2, 4, 5))
    texts = table.column(3).combine_chunks()
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    open_rows = texts.is_valid().to_numpy(False) & (pa.compute.binary_length(texts).to_numpy(False) > 0)
    low, high = before.copy(), after.copy()
    if open_rows.any():
        around = np.frombuffer(b"".join(texts.filter(pa.array(open_rows)).to_pylist()), np.uint8).reshape(-1, BEFORE + LENGTH)
        at = np.flatnonzero(open_rows)
        order, occurrence = _occurrences(ids[at], place[at])
        at, around = at[order], around[order]
        low[at], high[at] = repeat_reach(around, np.column_stack([before[at], after[at]]), occurrence)
    some = high > 0
    ranges = [ids[some], (place - low)[some], (place + high)[some]]
    yield pa.RecordBatch.from_arrays([pa.array(x) for x in ranges], ["doc_id", "start", "end"])


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Which bytes of each document repeat earlier text of the corpus.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Texts are UTF-8 bytes, and repeats don't cross
    documents. A byte is covered if it lies in a string of ``LENGTH`` bytes that also starts earlier: in a document
    with a smaller ``doc_id``, or earlier in the same one; overlaps count. Returns ``doc_id`` and ``spans``, all maximal
    covered ranges in order as ``start`` and ``end`` (exclusive), for documents that have any.

    Null, empty and shorter texts have no repeats. Rows without a ``doc_id`` are ignored, and rows that repeat one
    count as the same text, not as an earlier one.
    """
    workspace = Workspace(docs.sparkSession, "substrings")
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    lists = _with_repeats(docs, workspace)
    n = lists.agg(F.sum(F.size("repeated"))).first()[0] or 0
    placed = docs.join(_sent_if_short(lists, "repeated"), "doc_id").mapInArrow(_send_anchors, _PLACED)
    marked = placed.repartition(max(12, -(-n // PART)), "anchor").mapInArrow(_mark, "doc_id long, start long, end long")
    ranges = marked.groupBy("doc_id").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("ranges"))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("ranges").value_lengths().to_numpy()
            start, end = (x.to_numpy() for x in batch.column("ranges").flatten().flatten())
            row = np.repeat(np.arange(len(sizes)), sizes)
            apart = np.int64(end.max(initial=0) + 1) * row  # keeps the ranges of documents apart
            reached = np.maximum.accumulate(end + apart)
            new = np.append(True, (start + apart)[1:] > reached[:-1])[: len(start)]
            new[1:] |= row[1:] != row[:-1]
            first = np.flatnonzero(new)
            last = np.append(first[1:], len(start)) - 1
            spans = pa.StructArray.from_arrays([pa.array(start[first]), pa.array((reached - apart)[last])], ["start", "end"])
            offsets = pa.array(np.append(0, np.cumsum(np.bincount(row[first], minlength=len(sizes)))).astype(np.int32))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.ListArray.from_arrays(offsets, spans)], ["doc_id", "spans"])

    return workspace.store(ranges.mapInArrow(merge, "doc_id long, spans array<struct<start: long, end: long>>"))


def remaining_text_digests(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document in ``documents`` without repeats of earlier text.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256``, the SHA-256 of the remaining bytes.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    spans = repeated_spans(docs)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, ranges in zip(batch.column("text"), batch.column("spans")):
                data, ranges = (text.as_py() or "").encode(), ranges.as_py() or []
                kept, at = hashlib.sha256(), 0
                for span in ranges:
                    kept.update(data[at : span["start"]])
                    at = span["end"]
                kept.update(data[at:])
                rows.append((len(data), sum(s["end"] - s["start"] for s in ranges), len(ranges), kept.hexdigest()))
            columns = [pa.array(x, t) for x, t in zip(zip(*rows), [pa.int64()] * 3 + [pa.string()])]
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    joined = docs.join(_sent_if_short(spans, "spans"), "doc_id", "left")
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    return joined.select("doc_id", "text", "spans").mapInArrow(digest, schema)
