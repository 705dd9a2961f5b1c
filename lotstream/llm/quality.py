"""A quality score for documents, learned from labelled ones.

A document is described by a dozen statistics of its whole text (how long words are, how many are
repeated, how much of it is capitals, digits or symbols). Random Fourier features of these statistics
approximate a Gaussian kernel, so a linear model on them separates classes of any shape. The model is a
ridge regression: every partition sums up its part of the normal equations, and only these sums, whose
size doesn't depend on the corpus, reach the driver. Isotonic regression on other labelled documents
turns the linear output into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotstream.llm.tables import Workspace, read_table
from lotstream.llm.words import SPACE, mix, release_memory, texts_of, word_bounds, word_hashes

#: Random features; the normal equations have the square of this many numbers.
FEATURES = 256

#: Partitions that sum up normal equations, at most; each sends half a megabyte to the driver.
PARTS = 32

RIDGE = 1.0

#: Steps of the scores' range in which the calibration counts labels.
STEPS = 400

STATISTICS = (
    "words", "word_length", "distinct_words", "capitals", "digits", "symbols", "stops",
    "spaces", "lines", "not_ascii", "long_words", "distinct_lines",
)

_KINDS = {
    "capitals": range(65, 91),
    "digits": range(48, 58),
    "symbols": [*range(33, 39), *range(40, 44), 47, *range(58, 63), 64, *range(91, 97), *range(123, 127)],
    "stops": [39, 44, 45, 46, 63],
    "spaces": [9, 11, 12, 13, 32],
    "lines": [10],
    "not_ascii": range(128, 256),
}
_KIND_OF = np.zeros(256, np.uint8)
for _number, _bytes in enumerate(_KINDS.values(), 1):
    _KIND_OF[list(_bytes)] = _number
_LINE_END = np.zeros(256, bool)
_LINE_END[10] = True


def _distinct_share(texts, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of pieces in each text, the share of distinct ones, and the bytes of all pieces."""
    starts, ends, first = word_bounds(texts, separators)
    row = np.repeat(np.arange(len(texts)), np.diff(first))
    tagged = mix(word_hashes(texts, starts, ends) + row.astype(np.uint64))
    _, at = np.unique(tagged, return_index=True)
    counts = np.diff(first)
    length = np.bincount(row, ends - starts, len(texts))
    return counts, np.bincount(row[at], minlength=len(texts)) / np.maximum(counts, 1), length


def text_statistics(texts) -> np.ndarray:
    """One row of ``STATISTICS`` for each text; a text without words has only zeros."""
    n = len(texts)
    size = np.diff(texts.offsets)
    row = np.repeat(np.arange(n), size)
    kinds = len(_KINDS) + 1
    shares = np.bincount(row * kinds + _KIND_OF[texts.data], minlength=n * kinds).reshape(n, kinds) / np.maximum(size, 1)[:, None]
    words, distinct, letters = _distinct_share(texts, SPACE)
    lines, distinct_lines, _ = _distinct_share(texts, _LINE_END)
    starts, ends, first = word_bounds(texts, SPACE)
    long_words = np.add.reduceat(np.append(ends - starts > 15, 0), np.minimum(first[:-1], len(starts))) * (words > 0)
    per_word = np.maximum(words, 1)
    columns = [np.log1p(words), np.log1p(letters / per_word), distinct, *shares[:, 1:].T, long_words / per_word, distinct_lines]
    return np.where((words > 0)[:, None], np.column_stack(columns), 0.0)


def document_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``stats``, the array of ``STATISTICS`` of each whole text."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in texts_of(batch.column("text")):
                stats = text_statistics(texts)
                offsets = pa.array(np.arange(len(stats) + 1, dtype=np.int32) * np.int32(stats.shape[1]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(texts.first_row, len(texts)), pa.ListArray.from_arrays(offsets, pa.array(stats.reshape(-1)))],
                    ["doc_id", "stats"],
                )
        release_memory()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(measure, "doc_id long, stats array<double>")


@dataclass
class QualityModel:
    """Scores statistics; its size doesn't depend on what it learned from."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    outputs: np.ndarray
    probabilities: np.ndarray

    def features(self, stats: np.ndarray) -> np.ndarray:
        rng = np.random.default_rng(8)
        directions = rng.normal(size=(len(STATISTICS), FEATURES - 1)) / np.sqrt(len(STATISTICS))
        phases = rng.uniform(0, 2 * np.pi, FEATURES - 1)
        scaled = np.clip((stats - self.mean) / self.scale, -6, 6)
        waves = np.cos(scaled @ directions + phases) * np.sqrt(2 / FEATURES)
        return np.column_stack([waves, np.ones(len(stats))])

    def output(self, stats: np.ndarray) -> np.ndarray:
        return self.features(stats) @ self.weights

    def probability(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(self.output(stats), self.outputs, self.probabilities)

    def score(self, stats: Column) -> Column:
        """The calibrated probability of label 1."""

        @F.pandas_udf("double")
        def probability(rows: pd.Series) -> pd.Series:
            return pd.Series(self.probability(np.stack(rows.to_numpy()))) if len(rows) else pd.Series([], dtype=float)

        return probability(stats)

    def keep_good(self, docs: DataFrame) -> DataFrame:
        """The rows of ``docs`` whose text scores 0.5 or more, with all their columns."""

        def good(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                scores = [self.probability(text_statistics(texts)) for texts in texts_of(batch.column("text"))]
                if scores:
                    yield batch.filter(pa.array(np.concatenate(scores) >= 0.5))
            release_memory()

        return docs.mapInArrow(good, docs.schema)


def fit_quality(labelled: DataFrame) -> QualityModel:
    """Learns from ``stats`` and ``label`` (0 to 1), over all rows of ``labelled``, which should be a stored table.

    Three quarters of the rows, chosen by a hash of the statistics, fit the regression and the others the
    calibration. Without any labelled rows every score is 0.5.
    """
    n = len(STATISTICS)
    moments = labelled.agg(
        *(F.avg(F.col("stats")[i]) for i in range(n)), *(F.stddev_pop(F.col("stats")[i]) for i in range(n))
    ).first()
    known = np.array([x if x is not None else 0.0 for x in moments])
    scale = np.where(known[n:] > 1e-9, known[n:], 1.0)
    model = QualityModel(known[:n], scale, np.zeros(FEATURES), np.array([0.0]), np.array([0.5]))
    split = F.pmod(F.xxhash64("stats"), F.lit(4))

    def equations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((FEATURES, FEATURES + 1))
        for rows in batches:
            if len(rows):
                features = model.features(np.stack(rows["stats"].to_numpy()))
                total += features.T @ np.column_stack([features, rows["label"].to_numpy()])
        yield pd.DataFrame({"total": [total.tobytes()]})

    parts = labelled.where(split != 0).select("stats", "label").coalesce(PARTS).mapInPandas(equations, "total binary")
    total = sum(
        (np.frombuffer(row["total"]).reshape(FEATURES, FEATURES + 1) for row in parts.collect()),
        np.zeros((FEATURES, FEATURES + 1)),
    )
    model.weights = np.linalg.solve(total[:, :FEATURES] + RIDGE * np.eye(FEATURES), total[:, FEATURES])

    @F.pandas_udf("double")
    def output(rows: pd.Series) -> pd.Series:
        return pd.Series(model.output(np.stack(rows.to_numpy()))) if len(rows) else pd.Series([], dtype=float)

    step = F.round(F.least(F.greatest(output("stats"), F.lit(-0.5)), F.lit(1.5)) * (STEPS / 2))
    counts = labelled.where(split == 0).groupBy(step.alias("step")).agg(F.count("*"), F.sum("label")).orderBy("step").collect()
    if counts:
        steps, rows, good = np.array([tuple(map(float, row)) for row in counts]).T
        model.outputs, model.probabilities = isotonic(steps / (STEPS / 2), rows, good)
    return model


def isotonic(at: np.ndarray, rows: np.ndarray, good: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least-squares fit of a rising function: merges neighbours whose shares of good rows fall."""
    blocks: list[list[float]] = []
    for block in zip(at * rows, rows, good):
        blocks.append(list(block))
        while len(blocks) > 1 and blocks[-2][2] * blocks[-1][1] >= blocks[-1][2] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    middle, rows, good = np.array(blocks).T
    return middle / rows, good / rows


def learn_quality(stats: DataFrame, labels: DataFrame, workspace: Workspace) -> QualityModel:
    """Fits ``labels`` (``doc_id``, ``quality``) to ``stats``; the mean counts where labels of a document differ."""
    known = labels.where("quality is not null").groupBy("doc_id").agg(F.avg("quality").alias("label"))
    return fit_quality(workspace.store(stats.join(known, "doc_id").select("stats", "label")))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document in ``documents``.

    Labels are learned only from rows outside the held-out third, which a checksum of ``doc_id`` marks.
    Returns ``doc_id``, ``held_out``, ``score`` (0 to 1, higher for better) and ``predicted`` (1 from 0.5 on).
    Null and empty texts are scored like others; a row without a ``doc_id`` is not held out.
    """
    workspace = Workspace(spark, "quality")
    stats = workspace.store(document_statistics(read_table(spark, folder, "documents")))
    held_out = lambda doc_id: F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))
    model = learn_quality(stats, read_table(spark, folder, "labels").where(~held_out("doc_id")), workspace)
    scored = stats.select("doc_id", held_out("doc_id").alias("held_out"), model.score(F.col("stats")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
