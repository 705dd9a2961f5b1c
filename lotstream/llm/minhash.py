"""Near-duplicate documents by b-bit MinHash.

A document is the set of its runs of ``SHINGLE`` words. Of each of 256 hash functions a document keeps
the least value over its set. Groups of four minima are the keys of 28 bands: two documents of
similarity 0.75 share at least one band with a probability above 0.9999. Of each minimum only one bit of
its hash is stored; the share of equal ones, corrected for chance, estimates the similarity of a candidate
pair before the full sets confirm it. The minimum's own lowest bit would not do: the hash functions
multiply by odd numbers, so it says the same of a run under all of them.

Skew: equal sets are one class and are compared once, and ``link_in_buckets`` keeps groups of near copies
from being compared pair by pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotstream.llm.components import link_in_buckets, sharing_buckets
from lotstream.llm.tables import Workspace, read_table, sent_if_small
from lotstream.llm.words import mix, run_hashes, texts_of, word_bounds, word_hashes

SHINGLE = 5

#: Pairs are linked from this similarity on: shared runs over all runs, in per cent.
LEAST_PERCENT = 75

BANDS, ROWS = 28, 4

#: Minima kept of every document, and of those that need a closer look.
MINIMA, MANY_MINIMA = 256, 2048

#: An estimate may be this many standard deviations lower than the true similarity.
DEVIATIONS = 4

_random = np.random.default_rng(9)
_FACTORS = _random.integers(0, 2**31, MANY_MINIMA, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _random.integers(0, 2**32, MANY_MINIMA, dtype=np.uint32)


def packed_columns(minima: int) -> list[str]:
    """Names of the columns that hold a bit of each minimum, 64 in each."""
    return [f"packed_{part}" for part in range(minima // 64)]


def shingle_sets(texts) -> tuple[np.ndarray, np.ndarray]:
    """The distinct word runs of each text, sorted, one after the other; and where each set starts."""
    starts, ends, first = word_bounds(texts)
    words = word_hashes(texts, starts, ends)
    runs, sets, sizes = run_hashes(words, SHINGLE), [], np.zeros(len(texts) + 1, np.int64)
    for row in range(len(texts)):
        begin, end = first[row], first[row + 1]
        if end - begin >= SHINGLE:
            sets.append(np.unique(runs[begin : end - SHINGLE + 1]))
        elif end > begin:
            sets.append(run_hashes(words[begin:end], int(end - begin)) + np.uint64(end - begin))
        else:
            continue
        sizes[row + 1] = len(sets[-1])
    return np.concatenate(sets) if sets else np.empty(0, np.uint64), np.cumsum(sizes)


def _lists(values: np.ndarray) -> pa.Array:
    """A list column with one row of ``values`` each."""
    offsets = np.arange(len(values) + 1, dtype=np.int32) * np.int32(values.shape[1])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.reshape(-1).view(np.int64)))


def _signatures(runs: np.ndarray, bounds: np.ndarray, n_minima: int) -> list[pa.Array]:
    sizes = np.diff(bounds)
    some = np.flatnonzero(sizes)
    at = bounds[:-1][some]
    total_a, total_b = np.zeros((2, len(sizes)), np.uint64)
    minima = np.zeros((len(sizes), BANDS * ROWS), np.uint32)
    bits = np.zeros((len(sizes), n_minima), bool)
    if len(some):
        total_a[some] = np.add.reduceat(runs, at)
        total_b[some] = np.add.reduceat(mix(runs), at)
        short = (runs >> np.uint64(32)).astype(np.uint32)
        for k in range(n_minima):
            least = np.minimum.reduceat(short * _FACTORS[k] + _SHIFTS[k], at)
            bits[some, k] = mix(least.astype(np.uint64)) & np.uint64(1)
            if k < BANDS * ROWS:
                minima[some, k] = least
    bands = np.zeros((len(sizes), BANDS), np.uint64)
    for row in range(ROWS):
        bands = mix(bands + minima[:, row::ROWS] + np.arange(BANDS, dtype=np.uint64) * np.uint64(row == 0))
    packed = np.packbits(bits, axis=1).view(np.uint64)
    longs = lambda columns: [pa.array(np.ascontiguousarray(c).view(np.int64)) for c in columns]
    return [pa.array(sizes), *longs((total_a, total_b)), _lists(bands), *longs(packed.T)]


def signatures(docs: DataFrame, minima: int = MINIMA) -> DataFrame:
    """``doc_id``, the size and two hashes of the set of runs, its bands and a bit of each of its minima."""
    names = ["doc_id", "n_shingles", "set_a", "set_b", "bands", *packed_columns(minima)]
    schema = ", ".join(f"{name} {'array<long>' if name == 'bands' else 'long'}" for name in names)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in texts_of(batch.column("text")):
                ids = batch.column("doc_id").slice(texts.first_row, len(texts))
                yield pa.RecordBatch.from_arrays([ids, *_signatures(*shingle_sets(texts), minima)], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sign, schema)


def full_sets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``runs``, the hashes of all distinct word runs, sorted."""

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in texts_of(batch.column("text")):
                runs, bounds = shingle_sets(texts)
                lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(runs.view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(texts.first_row, len(texts)), lists], ["doc_id", "runs"]
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(shingles, "doc_id long, runs array<long>")


def estimated_similarity(a: Callable[[str], Column], b: Callable[[str], Column], minima: int = MINIMA) -> Column:
    """The similarity that the packed columns of two documents suggest, from the number of equal minima.

    Two different minima still have equal bits every other time, which is taken off.
    """
    differing = sum((F.bit_count(a(name).bitwiseXOR(b(name))) for name in packed_columns(minima)), F.lit(0))
    return 1 - 2 * differing / minima


def _likely(minima: int) -> Callable[[Callable[[str], Column], Callable[[str], Column]], Column]:
    """Whether the set sizes and the estimated similarity of two documents allow a link."""
    limit = LEAST_PERCENT / 100
    margin = DEVIATIONS * ((1 - limit**2) / minima) ** 0.5

    def likely(a: Callable[[str], Column], b: Callable[[str], Column]) -> Column:
        least, most = F.least(a("n_shingles"), b("n_shingles")), F.greatest(a("n_shingles"), b("n_shingles"))
        return (least * 100 >= most * LEAST_PERCENT) & (estimated_similarity(a, b, minima) >= limit - margin)

    return likely


def _confirmed(pairs: DataFrame, docs: DataFrame, workspace: Workspace) -> DataFrame:
    """The pairs whose full sets are similar enough. Only documents that occur in pairs are shuffled."""
    ids = workspace.store(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
    sets = full_sets(docs.join(sent_if_small(ids), "doc_id", "left_semi"))
    side = lambda name: sets.select(F.col("doc_id").alias(name), F.col("runs").alias(f"runs_{name}"))
    both = pairs.join(side("b"), "b").join(side("a"), "a")
    shared = F.size(F.array_intersect("runs_a", "runs_b"))
    union = F.size("runs_a") + F.size("runs_b") - shared
    return both.where(shared * 100 >= union * LEAST_PERCENT).select("a", "b")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """The near-duplicate group of each document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Words are what stands between white
    space, with A-Z in lower case. A text of fewer than five words is one run; a text without words has no
    runs and no duplicates. Two documents are linked when the runs they share are at least 75 % of all
    runs of both. Returns ``doc_id``, ``n_shingles`` (size of the set), ``component_id`` (the smallest
    ``doc_id`` that links lead to, itself included) and ``kept`` (whether that is the document itself).

    Ties and repeated texts go to the smallest ``doc_id``. Rows that repeat a ``doc_id`` each return a row.
    A row without a ``doc_id`` can't be named by others: it gets no component and is kept.
    """
    workspace = Workspace(docs.sparkSession, "minhash")
    signed = workspace.store(signatures(docs))
    same_set = ["n_shingles", "set_a", "set_b"]
    class_of = signed.where("n_shingles > 0 and doc_id is not null").groupBy(same_set).agg(
        F.min("doc_id").alias("class_id")
    )
    class_of = workspace.store(class_of)
    classes = workspace.store(
        signed.join(class_of, same_set).where("doc_id = class_id").drop("class_id").dropDuplicates(["doc_id"])
    )


    def closer_look(ids: DataFrame) -> DataFrame:
        chosen = docs.join(sent_if_small(ids.withColumnRenamed("id", "doc_id")), "doc_id", "left_semi")
        columns = ["n_shingles", *packed_columns(MANY_MINIMA)]
        return signatures(chosen, MANY_MINIMA).select(F.col("doc_id").alias("id"), *columns)

    components = link_in_buckets(
        sharing_buckets(classes.select(F.col("doc_id").alias("id"), F.explode("bands").alias("bucket")), workspace),
        classes.select(F.col("doc_id").alias("id"), "n_shingles", *packed_columns(MINIMA)),
        _likely(MINIMA),
        lambda pairs: _confirmed(pairs, docs, workspace),
        workspace,
        (closer_look, _likely(MANY_MINIMA)),
    )
    found = class_of.join(components, F.col("class_id") == F.col("id"), "left").select(
        *same_set, F.coalesce("component_id", "class_id").alias("component_id")
    )
    return signed.join(found, same_set, "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document in ``documents``."""
    return near_duplicates(read_table(spark, folder, "documents"))
