"""Quality classifier, benchmark copies, sampled segmentation and the whole pipeline."""

from __future__ import annotations

import math
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lotstream.llm.decontamination import find_benchmark_copies
from lotstream.llm.quality import isotonic, quality_scores
from lotstream.llm.segmentation import MODEL, Pieces, decode_segmentations, sample_segmentations


def model_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL)


def test_quality_on_held_out_labels(spark, sf_medium):
    scores = quality_scores(spark, sf_medium)
    labels = spark.read.parquet(f"{sf_medium}/labels.parquet")
    right = scores.where("held_out").join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")))
    assert right.first()[0] > 0.95
    assert scores.where("score is null or score < 0 or score > 1").isEmpty()
    assert scores.count() == spark.read.parquet(f"{sf_medium}/documents.parquet").count()


def test_isotonic_merges_falling_shares():
    at, shares = isotonic(np.array([0.0, 1.0, 2.0, 3.0]), np.array([2.0, 2.0, 2.0, 2.0]), np.array([0.0, 2.0, 1.0, 2.0]))
    assert (np.diff(shares) >= 0).all()
    assert np.allclose(shares, [0, 0.75, 1])


def test_benchmark_copies(spark):
    rng = np.random.default_rng(3)
    word = lambda n: " ".join("".join(rng.choice(list("abcdefgh"), 5)) for _ in range(n))
    items = [(i, word(30)) for i in range(20)] + [(98, None), (99, "!")]
    edited = items[1][1].split(" ")
    edited[7], edited[20] = "changed", "too"
    del edited[12]
    docs = [
        (1, f"{word(200)} {items[0][1].upper()}. {word(50)}", "en"),
        (2, f"{word(20)}, {' '.join(edited)}", "en"),
        (3, word(400), "en"),
        (4, None, "en"),
        (5, items[3][1][:60], "en"),
    ]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    documents = spark.createDataFrame(docs, "doc_id long, text string, lang string")
    found = {(row["doc_id"], row["item_id"]): row["score"] for row in find_benchmark_copies(documents, benchmark).collect()}
    assert set(found) == {(1, 0), (2, 1)}
    assert found[1, 0] == 1 and 0.7 < found[2, 1] < 1
    assert find_benchmark_copies(documents, benchmark.limit(0)).count() == 0
    assert find_benchmark_copies(documents.limit(0), benchmark).count() == 0


@pytest.mark.parametrize("every", [4, 5])
def test_benchmark_copies_with_few_words_in_a_row(spark, every):
    rng = np.random.default_rng(every)
    words = [str(word) for word in rng.integers(10**6, 10**7, 38)]
    edited = ["changed" if i % every == every - 1 else word for i, word in enumerate(words)]
    benchmark = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    docs = spark.createDataFrame([(1, " ".join(edited)), (2, " ".join(words)), (3, "changed " * 40)], "doc_id long, text string")
    found = {row["doc_id"]: row["score"] for row in find_benchmark_copies(docs, benchmark).collect()}
    assert set(found) == {1, 2}
    assert 0.5 < found[1] < found[2] == 1


def test_segmentations_decode_and_differ(spark):
    texts = ["the cat sat", "", None, "  two  spaces\n\nñandú ▁ 日本語", "x" * 300, "a"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    encoded = sample_segmentations(docs, model_file(), samples=3)
    rows = encoded.collect()
    assert len({(row["doc_id"], tuple(row["pieces"])) for row in rows}) == len(rows)
    assert {row["doc_id"] for row in rows} == set(range(len(texts)))
    assert all(row["log_inclusion"] <= 0 for row in rows)
    for row in decode_segmentations(encoded, model_file()).collect():
        assert row["text"] == (texts[row["doc_id"]] or "")
    again = sample_segmentations(docs.repartition(3), model_file(), samples=3)
    assert {tuple(map(str, row)) for row in again.collect()} == {tuple(map(str, row)) for row in rows}


def test_very_long_words_and_long_pieces(spark):
    """A word of 200,000 letters without a space, and every piece of the model as a text of its own."""
    letters = "".join(map(chr, np.random.default_rng(4).integers(97, 123, 200_000)))
    vocabulary = Pieces.load(model_file())
    whole = [text[1:].decode() for text in vocabulary.texts if text[:1] == b" " and len(text) > 12]
    texts = [letters, *whole]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    encoded = sample_segmentations(docs, model_file(), samples=2).cache()
    assert all(row["text"] == texts[row["doc_id"]] for row in decode_segmentations(encoded, model_file()).collect())
    used = {row["pieces"][0] for row in encoded.where("size(pieces) = 1").collect()}
    assert max(len(vocabulary.texts[i]) for i in used) > 16
    alone = sample_segmentations(docs.where("doc_id = 0"), model_file(), samples=2)
    assert {tuple(row["pieces"]) for row in alone.collect()} == {tuple(row["pieces"]) for row in encoded.where("doc_id = 0").collect()}


def test_segmentation_probabilities_match_brute_force(spark):
    """All ways to cut short texts, weighed one by one."""
    vocabulary = Pieces.load(model_file())
    weight = {text: vocabulary.weights[i] for i, text in enumerate(vocabulary.texts) if text}
    ways = lambda text: [[text[:n], *rest] for n in range(1, len(text) + 1) if text[:n] in weight for rest in ways(text[n:])] if text else [[]]
    texts = ["thesis", "ñandú", "\x07\x07"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in sample_segmentations(docs, model_file(), samples=4).collect():
        every = {tuple(way): math.exp(sum(weight[piece] for piece in way)) for way in ways(b" " + texts[row["doc_id"]].encode())}
        share = every[tuple(vocabulary.texts[i] for i in row["pieces"])] / sum(every.values())
        assert row["log_probability"] == pytest.approx(math.log(share), abs=1e-4)


def test_first_segmentation_follows_its_probability(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit(" the").alias("text"))
    rows = sample_segmentations(docs, model_file(), samples=1).collect()
    share = Counter(tuple(row["pieces"]) for row in rows)
    chance = {tuple(row["pieces"]): math.exp(row["log_probability"]) for row in rows}
    for pieces, n in share.most_common(2):
        assert abs(n / 4000 - chance[pieces]) < 0.03


def test_inclusion_weights_samples_without_bias(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("the thesis").alias("text"))
    rows = sample_segmentations(docs, model_file(), samples=3).collect()
    chance = {tuple(row["pieces"]): math.exp(row["log_probability"]) for row in rows}
    estimates = Counter()
    for row in rows:
        estimates[tuple(row["pieces"])] += math.exp(row["log_probability"] - row["log_inclusion"]) / 4000
    assert abs(sum(estimates.values()) - 1) < 0.05
    for pieces in sorted(chance, key=chance.get)[-4:]:
        assert abs(estimates[pieces] - chance[pieces]) < 0.05


def test_pipeline_keeps_whole_documents(spark, sf_small):
    documents = spark.read.parquet(f"{sf_small}/documents.parquet")
    kept = corpus_pipeline.run(spark, sf_small)
    ids = kept.select("doc_id").distinct()
    assert 0.5 * documents.count() < ids.count() < documents.count()
    assert ids.join(documents, "doc_id", "left_anti").isEmpty()
