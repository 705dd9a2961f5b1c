"""Documents that contain benchmark items, also in edited copies.

The benchmark is a stated query set, small beside the corpus. It is taken in blocks of bounded size, and
each block is held against every document. Every run of three words that an item and a document share leads to
an alignment of the item with the passage around it by Smith-Waterman, so exchanged, missing and additional
words cost little. Everyday runs are looked up too: an edited copy may have kept no others. Documents are not
shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotstream.llm.alignment import local_scores
from lotstream.llm.tables import Workspace, read_table
from lotstream.llm.words import LETTER_CODES, PUNCTUATION, run_hashes, texts_of, word_bounds, word_hashes

#: Words of a seed.
SEED = 3

#: Share of a perfect copy's alignment score from which a passage counts as a copy of the item.
LEAST_SCORE = 0.5

#: Characters of benchmark text in one block.
BLOCK = 8_000_000

#: Places in items looked at together, so that everyday runs in many items don't fill the memory.
PLACES = 1 << 20

_FILTER_BITS = np.uint64(2**20 - 1)


@dataclass
class Index:
    """The word runs of a block of items: where each run stands in which item."""

    ids: list[int] = field(default_factory=list)
    words: list[np.ndarray] = field(default_factory=list)

    def build(self) -> Index:
        runs = [run_hashes(words, min(SEED, len(words))) for words in self.words]
        flat = np.concatenate([np.empty(0, np.uint64), *runs])
        order = np.argsort(flat, kind="stable")
        self.runs, first = np.unique(flat[order], return_index=True)
        self.first = np.append(first, len(flat))
        self.item = np.repeat(np.arange(len(runs)), [len(r) for r in runs])[order]
        self.place = np.concatenate([np.arange(len(r)) for r in runs] or [np.empty(0, int)])[order]
        self.filter = np.zeros(int(_FILTER_BITS) + 1, bool)
        self.filter[self.runs & _FILTER_BITS] = True
        return self

    def hits(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``runs`` are known, and their numbers in ``self.runs``."""
        at = np.flatnonzero(self.filter[runs & _FILTER_BITS])
        number = np.minimum(np.searchsorted(self.runs, runs[at]), max(len(self.runs) - 1, 0))
        known = self.runs[number] == runs[at] if len(self.runs) else np.zeros(len(at), bool)
        return at[known], number[known]


def _words(texts) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, first = word_bounds(texts, PUNCTUATION)
    return word_hashes(texts, starts, ends, LETTER_CODES), first


def _blocks(benchmark: DataFrame) -> Iterator[Index]:
    index, size = Index(), 0
    for row in benchmark.select("item_id", "text").where("item_id is not null").toLocalIterator():
        for texts in texts_of(pa.array([row["text"]], pa.string())):
            words = _words(texts)[0]
            if len(words):
                index.ids.append(row["item_id"])
                index.words.append(words)
                size += len(row["text"])
        if size >= BLOCK:
            yield index.build()
            index, size = Index(), 0
    if index.ids:
        yield index.build()


def _passages(index: Index, words: np.ndarray, first: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, list[np.ndarray]]]:
    """Text, item and surrounding words of each place to align: one for runs that suggest the same place."""
    found = [index.hits(run_hashes(words, SEED))]
    if any(len(w) < SEED for w in index.words):  # items of one or two words are looked up as they are
        found += [index.hits(run_hashes(words, size)) for size in range(1, SEED)]
    at, number = (np.concatenate(x) for x in zip(*found))
    row = np.searchsorted(first, at, "right") - 1
    order = np.argsort(row, kind="stable")
    at, number, row = at[order], number[order], row[order]
    before = np.cumsum(index.first[number + 1] - index.first[number])
    part = before[np.searchsorted(row, row)] // PLACES if len(row) else row  # a text is never split
    for hits in np.split(np.arange(len(row)), np.flatnonzero(np.diff(part)) + 1):
        if len(hits):
            yield _around(index, words, first, at[hits], number[hits])


def _around(
    index: Index, words: np.ndarray, first: np.ndarray, at: np.ndarray, number: np.ndarray
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    sizes = np.array([len(w) for w in index.words])
    n = index.first[number + 1] - index.first[number]
    place = np.repeat(index.first[number] - np.cumsum(n) + n, n) + np.arange(n.sum())
    at = np.repeat(at, n)
    item, row = index.item[place], np.searchsorted(first, at, "right") - 1
    start = at - index.place[place]
    order = np.lexsort((start, item, row))
    row, item, start = row[order], item[order], start[order]
    new = np.ones(len(row), bool)
    new[1:] = (np.diff(row) != 0) | (np.diff(item) != 0) | (np.diff(start) > np.maximum(sizes[item[1:]] // 4, 2))
    begins = np.flatnonzero(new)
    ends = np.append(begins[1:], len(row)) - 1
    row, item = row[begins], item[begins]
    slack = sizes[item] // 4 + 2
    low = np.maximum(start[begins] - slack, first[row])
    high = np.minimum(start[ends] + sizes[item] + slack, first[row + 1])
    return row, item, [words[a:b] for a, b in zip(low, high)]


def find_benchmark_copies(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents with a passage that copies a benchmark item.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and ``text``; other columns are
    ignored. Words are letters and digits, with A-Z in lower case. Returns one row per ``doc_id`` and ``item_id``
    with the best ``score`` (0.5 to 1; 1 for a whole exact copy). Documents without a copy have no row.

    Null and empty texts, items without words and items without an ``item_id`` match nothing. Repeated
    items and documents give one row.
    """
    workspace = Workspace(docs.sparkSession, "benchmark")
    schema = "doc_id long, item_id long, score double"
    docs = docs.select(F.col("doc_id").cast("long"), "text")

    def search(index: Index) -> DataFrame:
        ids = np.array(index.ids)

        def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for texts in texts_of(batch.column("text")):
                    for row, item, passages in _passages(index, *_words(texts)):
                        scores = local_scores([index.words[i] for i in item], passages)
                        good = scores >= LEAST_SCORE
                        doc_ids = batch.column("doc_id").take(pa.array(row[good] + texts.first_row))
                        yield pa.RecordBatch.from_arrays(
                            [doc_ids, pa.array(ids[item[good]]), pa.array(scores[good])], ["doc_id", "item_id", "score"]
                        )

        return workspace.store(docs.mapInArrow(align, schema).groupBy("doc_id", "item_id").agg(F.max("score").alias("score")))

    found = [search(index) for index in _blocks(benchmark)]
    if not found:
        return docs.sparkSession.createDataFrame([], schema)
    return reduce(DataFrame.unionByName, found).groupBy("doc_id", "item_id").agg(F.max("score").alias("score"))


def benchmark_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in ``documents`` that copies an item of ``benchmark``, with the item and the score."""
    return find_benchmark_copies(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
