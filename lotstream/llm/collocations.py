"""Phrases whose words stand together far more often than the parts of the phrase elsewhere.

A phrase of two to four words is scored by how often it occurs, against how often its two parts do, at the cut that
speaks least for it. All counts are exact and cover every text.

Phrases are counted as sorted streams. The stream in order of first parts meets the stream of all counts for the
left counts, the one in order of last parts meets it for the right counts, and the one in order of phrases
without their first or last word gives the counts of extensions. Spark sorts both streams of such a join and merges them in
step, so no table of phrases is held in memory.

Most words and phrases are rare. So shorter phrases are first counted by their hashes, and the frequent ones are marked in a
bit table of fixed size. Texts are only spelled out and counted where all parts of a phrase are marked. What is marked by
mistake costs time but changes no result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotstream.llm.blocks import BLOCK, MARKS, add_up, bit_table, blocks, flat, is_marked, marks, parts_of
from lotstream.llm.tables import Workspace, read_table
from lotstream.llm.words import BYTE_CODES, SPACE, Texts, mix, texts_of, word_bounds, word_hashes

#: Most words of a phrase.
LONGEST = 4

#: Occurrences from which a phrase is a candidate.
LEAST_COUNT = 30

#: Phrases of each language in the report.
REPORTED = 2000

#: What ends a piece of text, apart from its end; no phrase goes beyond.
_PIECE_ENDS = np.zeros(256, bool)
_PIECE_ENDS[[*b".,;:!?", *range(10, 14)]] = True
_SEPARATORS = SPACE | _PIECE_ENDS
_CODES = np.where(_SEPARATORS, np.uint64(0), BYTE_CODES)

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class _Phrases:
    """The words of some texts and which of them follow each other in one piece of text."""

    def __init__(self, texts: Texts, languages: np.ndarray):
        self.texts = texts
        self.starts, self.ends, first = word_bounds(texts, _SEPARATORS)
        self.row = np.repeat(np.arange(len(texts)), np.diff(first))
        self.words = mix(word_hashes(texts, self.starts, self.ends, _CODES) ^ languages[self.row])
        piece = np.cumsum(_PIECE_ENDS[texts.data], dtype=np.int32)[self.starts]
        self.goes_on = (piece[1:] == piece[:-1]) & (self.row[1:] == self.row[:-1])

    def hashes(self, at: np.ndarray, size: int) -> np.ndarray:
        """A hash of the phrases of ``size`` words that begin at the given words."""
        out = self.words[at]
        for ahead in range(1, size):
            out = mix(out * _FACTOR + self.words[at + ahead])
        return out

    def spelled(self, at: np.ndarray, size: int) -> pa.Array:
        """These phrases in small letters (A-Z only), with single spaces between their words."""
        lengths = np.stack([self.ends[at + i] - self.starts[at + i] + 1 for i in range(size)], axis=1).ravel()
        from_ = np.stack([self.starts[at + i] for i in range(size)], axis=1).ravel()
        ends = np.cumsum(lengths)
        source = np.arange(ends[-1] if len(ends) else 0) + np.repeat(from_ - (ends - lengths), lengths)
        letters = np.append(self.texts.data, np.uint8(32))[source]
        letters[(letters >= 65) & (letters <= 90)] += 32
        letters[ends - 1] = 32
        stops = ends[size - 1 :: size]
        letters = np.delete(letters, stops - 1)
        offsets = np.append(0, stops - np.arange(1, len(stops) + 1)).astype(np.int32)
        return pa.StringArray.from_buffers(len(at), pa.py_buffer(offsets), pa.py_buffer(letters))


def _phrases(batch: pa.RecordBatch) -> Iterator[tuple[_Phrases, pa.Array]]:
    """The phrases of some texts at a time, and the language of each of these texts."""
    encoded = batch.column("lang").dictionary_encode()
    digests = [hashlib.blake2b(name.encode(), digest_size=8).digest() for name in encoded.dictionary.to_pylist()]
    languages = np.frombuffer(b"".join(digests), np.uint64)[encoded.indices.to_numpy()]
    for texts in texts_of(batch.column("text")):
        rows = slice(texts.first_row, texts.first_row + len(texts))
        yield _Phrases(texts, languages[rows]), batch.column("lang").slice(rows.start, len(texts))


def _candidates(phrases: _Phrases, table: np.ndarray, longest: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each size up to ``longest``, the words at which a phrase begins that may be frequent.

    All parts of a frequent phrase are frequent, so both phrases of one word less must be marked, and the phrase itself
    too unless it is one of the longest.
    """
    held = np.zeros(len(phrases.words) + 1, bool)
    for size in range(1, longest + 1):
        if size == 1:
            at = np.arange(len(phrases.words))
        else:
            at = np.flatnonzero(phrases.goes_on if size == 2 else held[:-1] & held[1:])
        if size < longest:
            at = at[is_marked(table, phrases.hashes(at, size))]
        yield size, at
        held[:] = False
        held[at] = True


def frequent_parts(docs: DataFrame, least: int, longest: int) -> np.ndarray:
    """A bit table in which all words and phrases of fewer than ``longest`` words that occur ``least`` times are marked.

    Each size is counted in a pass of its own, from pairs on, among the phrases that the passes before leave.
    """
    parts = parts_of(docs)

    def mark(block: pa.Table) -> pa.Table:
        keys, totals, _ = add_up(flat(block["keys"]).view(np.uint64), flat(block["counts"]))
        return marks(keys[totals >= least])

    def pass_over(size: int, sent: Broadcast | None) -> np.ndarray:
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [np.empty(0, np.uint64)]
                for phrases, _ in _phrases(batch):
                    if sent is None:
                        found += [phrases.words, phrases.hashes(np.flatnonzero(phrases.goes_on), 2)]
                    else:
                        *_, (_, at) = _candidates(phrases, sent.value, size)
                        found.append(phrases.hashes(at, size))
                yield blocks(*np.unique(np.concatenate(found), return_counts=True), parts)

        return bit_table(docs.mapInArrow(count, BLOCK).groupBy("block").applyInArrow(mark, MARKS))

    table = pass_over(2, None)
    for size in range(3, longest):
        table |= pass_over(size, docs.sparkSession.sparkContext.broadcast(table))
    return table


def phrase_counts(docs: DataFrame, least: int = LEAST_COUNT, longest: int = LONGEST) -> DataFrame:
    """How often each phrase, or single word, that occurs ``least`` times occurs: ``lang``, ``size``, ``phrase``, ``n``.

    ``docs`` needs ``text`` and ``lang``, neither null. All occurrences count, overlapping ones too. The empty phrase of
    size 0 has the number of all words of a language.
    """
    marked = docs.sparkSession.sparkContext.broadcast(frequent_parts(docs, least, longest))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = marked.value
        for batch in batches:
            for phrases, languages in _phrases(batch):
                n_words = np.bincount(phrases.row, minlength=len(languages))
                none = [pa.array(np.zeros(len(n_words), np.int32)), pa.array([""] * len(n_words), pa.string())]
                yield pa.RecordBatch.from_arrays([languages, *none, pa.array(n_words)], ["lang", "size", "phrase", "n"])
                for size, at in _candidates(phrases, table, longest):
                    _, which, n = np.unique(phrases.hashes(at, size), return_index=True, return_counts=True)
                    one = at[which]
                    columns = [languages.take(pa.array(phrases.row[one])), pa.array(np.full(len(n), size, np.int32))]
                    yield pa.RecordBatch.from_arrays(
                        [*columns, phrases.spelled(one, size), pa.array(n)], ["lang", "size", "phrase", "n"]
                    )

    counted = docs.mapInArrow(count, "lang string, size int, phrase string, n long")
    return counted.groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n")).where((F.col("size") == 0) | (F.col("n") >= least))


def _joined(words: Column) -> Column:
    return F.array_join(words, " ")


def collocations(
    docs: DataFrame, reported: int = REPORTED, least: int = LEAST_COUNT, longest: int = LONGEST
) -> DataFrame:
    """The first ``reported`` phrases of each language by score, then count, then text.

    A phrase of two to ``longest`` words that occurs ``a`` >= ``least`` times scores ``2000000 * a / (l + r)``, rounded down,
    where ``l`` and ``r`` count the two parts at the cut with the lowest score (of several, the first). A phrase that
    stands within longer ones at least four times out of five is left out. Returns ``lang``, ``rank`` (from 1), ``phrase``,
    ``a``, ``l``, ``r``, ``n`` (all words of the language) and ``score``.

    Capitals of ASCII count as small letters. Words end at spaces and tabs, phrases also at line ends and any of ``.,;:!?``.
    A null text is empty, and a null ``lang`` is ``und``. Repeated rows count each time; other columns don't matter.
    """
    workspace = Workspace(docs.sparkSession, "collocations")
    docs = docs.select(F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit("und")).alias("lang"))
    counts = workspace.store(phrase_counts(docs, least, longest))
    words = counts.where("size = 0").select("lang", "n")
    frequent = counts.where("size > 0")

    split = F.split("phrase", " ")
    phrases = frequent.where("size > 1").select("lang", "size", "phrase", F.col("n").alias("a"), split.alias("words"))
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k",
        _joined(F.slice("words", 1, F.col("k"))).alias("first_part"),
        _joined(F.slice("words", F.col("k") + 1, F.col("size") - F.col("k"))).alias("last_part"),
    )
    count_of = lambda part, name: frequent.select("lang", F.col("phrase").alias(part), F.col("n").alias(name)).hint("merge")
    cuts = cuts.join(count_of("first_part", "l"), ["lang", "first_part"]).join(count_of("last_part", "r"), ["lang", "last_part"])
    score = F.expr("CAST(a AS DECIMAL(19, 0)) * 2000000 div (l + r)")
    weakest = cuts.withColumn("score", score).groupBy("lang", "phrase", "a").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut")
    )

    # A longer phrase that often holds a phrase has one in between that has just one word more and is as frequent.
    shorter = F.array(_joined(F.slice("words", 1, F.col("size") - 1)), _joined(F.slice("words", 2, F.col("size") - 1)))
    extended = phrases.where("size > 2").select("lang", F.explode(shorter).alias("phrase"), "a")
    extended = extended.groupBy("lang", "phrase").agg(F.max("a").alias("most"))
    alone = weakest.join(extended.hint("merge"), ["lang", "phrase"], "left").where("most IS NULL OR 5 * most < 4 * a")

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = alone.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= reported)
    return best.join(words, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )


def collocation_report(spark: SparkSession, folder: str) -> DataFrame:
    """The best 2,000 collocations of each language in ``documents``."""
    return collocations(read_table(spark, folder, "documents"))
