"""Counts of many keys, exchanged in blocks: one row holds all keys of one range instead of one key.

Keys are 64-bit hashes, so equal ranges of numbers hold about as many of them, however often one key occurs: every
sender counts its own occurrences first. The number of ranges follows the size of the corpus, and so the
keys of one range fit into a task at any size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of text for each range of keys, or part of the corpus.
PART_BYTES = 16 << 20

#: Marks are kept in a table of two to the power of this many bits (32 MB), whatever the size of the corpus.
TABLE_BITS = 28

BLOCK = "block int, keys array<bigint>, counts array<bigint>"


def parts_of(docs: DataFrame, part_bytes: int = PART_BYTES) -> int:
    """Into how many parts of about ``part_bytes`` the column ``text`` falls."""
    return (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // part_bytes + 1


def ranges(keys: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """Number of each range that some of the sorted ``keys`` lie in, and where its keys begin (and all end)."""
    number = ((keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int32)
    begins = np.flatnonzero(np.append(True, number[1:] != number[:-1])[: len(keys)])
    return number[begins], np.append(begins, len(keys)).astype(np.int32)


def lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Consecutive stretches of ``values`` as Arrow lists."""
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(values.view(np.int64)))


def blocks(keys: np.ndarray, counts: np.ndarray, parts: int) -> pa.RecordBatch:
    """The sorted ``keys`` and their ``counts``, one row for each range."""
    number, bounds = ranges(keys, parts)
    return pa.RecordBatch.from_arrays(
        [pa.array(number), lists(keys, bounds), lists(counts, bounds)], ["block", "keys", "counts"]
    )


def flat(column: pa.ChunkedArray) -> np.ndarray:
    """All numbers of a column of lists, one after the other."""
    parts = [chunk.flatten().to_numpy(zero_copy_only=False) for chunk in column.chunks]
    return np.concatenate([np.empty(0, np.int64), *parts])


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct values in order, a place at which each stands, and the number of each value among them.

    Takes a third of the memory of ``np.unique``, which matters where a task holds millions of keys.
    """
    order = np.argsort(values)
    ordered = values[order]
    new = np.append(True, ordered[1:] != ordered[:-1])[: len(values)]
    number = np.empty(len(values), np.int32)
    number[order] = np.cumsum(new, dtype=np.int32) - np.int32(1)
    return ordered[new], order[new], number


def add_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct keys, the exact sum of the counts of each, and the number of each given key among them."""
    found, _, place = distinct(keys)
    totals = np.zeros(len(found), np.int64)
    np.add.at(totals, place, counts)
    return found, totals, place


def marks(hashes: np.ndarray) -> pa.Table:
    """The bits of the table that stand for these 64-bit hashes, as rows for ``bit_table``."""
    bits = np.unique(hashes >> np.uint64(64 - TABLE_BITS))
    return pa.table({"place": (bits >> np.uint64(6)).astype(np.int64), "bit": (bits & np.uint64(63)).astype(np.int32)})


MARKS = "place long, bit int"


def bit_table(marked: DataFrame) -> np.ndarray:
    """The table with all bits of ``marked`` set. Hashes that share a bit can't be told apart, so a mark says maybe."""
    words = marked.groupBy("place").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")).toArrow()
    table = np.zeros(1 << (TABLE_BITS - 6), np.int64)
    table[words["place"].to_numpy()] = words["bits"].to_numpy()
    return table.view(np.uint8)


def is_marked(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = hashes >> np.uint64(64 - TABLE_BITS)
    return (table[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
