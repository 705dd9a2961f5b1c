"""The language model against a slow one that looks every n-gram up in dictionaries."""

from __future__ import annotations

import math
import os
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lotstream.llm import language_model
from lotstream.llm.language_model import PRIOR, corpus_scores, score_texts


def slow_scores(texts: list[str | None], learn: list[bool], order: int) -> list[tuple]:
    tokens = [[*(text or "").lower().split(), None] for text in texts]
    counts = Counter(
        tuple(row[i : i + n]) for row, used in zip(tokens, learn) if used for n in range(1, order + 1) for i in range(len(row) - n + 1)
    )
    total = sum(n for ngram, n in counts.items() if len(ngram) == 1)
    distinct = sum(len(ngram) == 1 for ngram in counts)

    def probability(ngram: tuple) -> float:
        if len(ngram) == 1:
            return (counts[ngram] + 1) / (total + distinct + 1)
        return (counts[ngram] + PRIOR * probability(ngram[1:])) / (counts[ngram[:-1]] + PRIOR)

    return [
        (
            len(row),
            sum(counts[(word,)] > 0 for word in row),
            total,
            sum(math.log10(probability((word,))) for word in row),
            sum(math.log10(probability(tuple(row[max(0, i - order + 1) : i + 1]))) for i in range(len(row))),
        )
        for row in tokens
    ]


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores(spark, order, monkeypatch):
    rng = np.random.default_rng(order)
    words = np.array([f"W{i}" for i in range(40)])
    texts: list[str | None] = [None, "", " \n", "never seen", "a " * 3000]
    texts += [" ".join(words[(40 * rng.random(rng.integers(0, 900)) ** 3).astype(int)]) for _ in range(80)]
    texts += texts[-3:]
    learn = [i % 5 != 3 for i in range(len(texts))]
    monkeypatch.setattr(language_model, "parts_of", lambda docs: 5)
    rows = [(i, text, used, "x") for i, (text, used) in enumerate(zip(texts, learn))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, used boolean, part string")
    found = sorted(map(tuple, score_texts(docs, F.col("used"), order).collect()))
    assert [row[:2] for row in found] == list(enumerate(learn))
    for row, expected in zip(found, slow_scores(texts, learn, order), strict=True):
        assert row[2:] == pytest.approx(expected, rel=1e-9)


def test_memory_of_numbering_ngrams():
    """Two million tokens take 16 MB; numbering their pairs takes no more than thirteen times that."""
    tokens = np.random.default_rng(1).integers(0, 2**63, 2_000_000, dtype=np.uint64)
    first = np.arange(0, len(tokens) + 1, 1000)
    tracemalloc.start()
    for ngrams in language_model.ngrams_of(tokens, first, 2):
        assert (ngrams.keys[ngrams.at[ngrams.ends]] == ngrams.keys).all()
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 13 * tokens.nbytes


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, "a b"), (1, None)], "doc_id int, text string")
    found = score_texts(docs, F.lit(None).cast("boolean")).collect()
    assert sorted(row.n_tokens for row in found) == [1, 3, 3]
    assert {(row.train_tokens, row.base_score, row.score) for row in found} == {(0, 0.0, 0.0)}
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_held_out_documents_are_likelier_than_by_single_words(spark):
    scores = corpus_scores(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
    held_out = scores.where("held_out").agg(F.sum("score"), F.sum("base_score"), F.sum("n_tokens")).first()
    assert held_out[0] / held_out[2] > held_out[1] / held_out[2] + 0.1
