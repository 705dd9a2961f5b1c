"""A training corpus from raw documents, in five stages.

Each stage takes the session, the documents that the stage before kept and the folder of the other tables, and
returns a table. ``run`` writes each stage's result as Parquet to shared storage and reads it back, so that no
stage repeats the work of another and a lost executor costs no finished stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotstream.llm.decontamination import find_benchmark_copies
from lotstream.llm.lines import dedup_lines
from lotstream.llm.minhash import near_duplicates
from lotstream.llm.quality import document_statistics, learn_quality
from lotstream.llm.segmentation import MODEL, sample_segmentations
from lotstream.llm.tables import Workspace, read_table, sent_if_small


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from all of ``labels``."""
    workspace = Workspace(spark, "quality")
    stats = workspace.store(document_statistics(docs))
    return learn_quality(stats, read_table(spark, folder, "labels"), workspace).keep_good(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that repeat earlier ones. Those of which nothing is left go."""
    count = max(docs.columns, key=len) + "_removed"  # a name that no column has
    kept = dedup_lines(docs, count).where((F.col(count) == 0) | (F.trim("text") != ""))
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest ``doc_id``."""
    workspace = Workspace(spark, "kept")
    dropped = workspace.store(near_duplicates(docs).where("not kept").select("doc_id").distinct())
    return docs.join(sent_if_small(dropped), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without copies of benchmark items."""
    workspace = Workspace(spark, "clean")
    found = find_benchmark_copies(docs, read_table(spark, folder, "benchmark"))
    found = workspace.store(found.select("doc_id").distinct())
    return docs.join(sent_if_small(found), "doc_id", "left_anti").select(docs.columns)


def segment_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sampled segmentations of each text into pieces, by the model in the folder ``TOKENIZER_DIR`` names."""
    return sample_segmentations(docs, os.path.join(os.environ["TOKENIZER_DIR"], MODEL))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_copies),
    ("segmentation", segment_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to ``documents`` and returns the last one's table."""
    workspace = Workspace(spark, "corpus")
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = workspace.store(stage(spark, docs, folder))
    return docs
