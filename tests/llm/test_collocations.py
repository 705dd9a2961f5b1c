"""Phrase collocations against a brute-force count."""

from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np
import pytest

from lotstream.llm.collocations import collocations
from lotstream.llm.tables import read_table

SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows: list[tuple[str | None, str | None]], reported: int, least: int) -> list[tuple]:
    counts: dict[str, Counter] = {}
    for text, lang in rows:
        found = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").translate(SMALL)):
            words = re.findall(r"[^ \t]+", piece)
            found.update(tuple(words[i : i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    out = []
    for lang, found in counts.items():
        total = sum(n for phrase, n in found.items() if len(phrase) == 1)
        common = {phrase: n for phrase, n in found.items() if n >= least and len(phrase) > 1}
        held = Counter()
        for phrase, n in common.items():
            for size in range(2, len(phrase)):
                for i in range(len(phrase) - size + 1):
                    held[phrase[i : i + size]] = max(held[phrase[i : i + size]], n)
        scored = []
        for phrase, a in common.items():
            if 100 * held[phrase] < 80 * a:
                cuts = [(found[phrase[:k]], found[phrase[k:]]) for k in range(1, len(phrase))]
                score, _, l, r = min((2_000_000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(cuts))
                scored.append((-score, -a, " ".join(phrase).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:reported], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, total, -score))
    return sorted(out)


@pytest.fixture(scope="module")
def made_up() -> list[tuple[str | None, str | None]]:
    rng = np.random.default_rng(3)
    words = np.array(["New", "york", "CITY", "été", "a", "b", "c", "d", "über", "x-y"])
    marks = np.array([" ", "  ", "\t", ", ", "\n", ".", "! "])
    rows: list[tuple[str | None, str | None]] = [(None, "en"), ("", None), ("one", "xx"), (" .,; ", "en")]
    for i in range(120):
        text = ""
        for _ in range(rng.integers(1, 80)):
            text += str(rng.choice(["new york city hall", rng.choice(words)], p=[0.1, 0.9]))
            text += str(rng.choice(marks, p=[0.6, 0.1, 0.1, 0.05, 0.05, 0.05, 0.05]))
        rows += [(text, ["en", "de", None, "und"][i % 4])] * (1 + i % 3)
    return rows


@pytest.mark.parametrize("reported,least", [(2000, 30), (7, 3)])
def test_collocations_of_made_up_texts(spark, made_up, reported, least):
    docs = spark.createDataFrame([(*row, 1) for row in made_up], "text string, lang string, n int")
    found = sorted(map(tuple, collocations(docs, reported, least).collect()))
    assert found == expected(made_up, reported, least)
    assert len(found) > 20


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_collocations_of_documents(spark, folder):
    docs = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], folder), "documents")
    rows = [tuple(row) for row in docs.select("text", "lang").collect()]
    assert sorted(map(tuple, collocations(docs).collect())) == expected(rows, 2000, 30)


def test_no_texts_and_a_very_long_one(spark):
    docs = spark.createDataFrame([("so it goes " * 200_000 + "z" * 500_000, "en")], "text string, lang string")
    assert collocations(docs.limit(0)).count() == 0
    found = {row.phrase: (row.a, row.l, row.r, row.n) for row in collocations(docs).collect()}
    assert found["so it goes so"] == (199_999, 200_000, 200_000, 600_001)
