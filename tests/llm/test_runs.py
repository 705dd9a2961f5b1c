"""Periodic runs against a brute-force search on small texts."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from lotstream.llm.runs import find_runs, periodic_run_report, periodic_runs


def all_runs(words: list, shortest: int, fewest: int) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of each run, by trying every period at every word."""
    found = {}
    for period in range(1, len(words) // fewest + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if length >= max(shortest, fewest * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


@pytest.mark.parametrize("shortest", [3, 8, 24])
def test_runs_of_random_words(shortest):
    rng = np.random.default_rng(shortest)
    texts = []
    for _ in range(300):
        text: list[int] = []
        while len(text) < rng.integers(0, 200):
            part = rng.integers(0, rng.integers(2, 5), rng.integers(1, 20)).tolist()
            text += (part * 9)[: int(rng.integers(1, 9 * len(part) + 1))]
        texts.append(text)
    words = np.array([w for text in texts for w in text], np.uint64) * np.uint64(0x12345678ABCDEF01)
    found = find_runs(words, np.cumsum([0, *map(len, texts)]), shortest, 3)
    expected = [(i, *run) for i, text in enumerate(texts) for run in all_runs(text, shortest, 3)]
    assert found.tolist() == [list(run) for run in expected]
    assert len(expected) > 50


def test_runs_and_collapsed_texts(spark):
    rows = [
        (1, "a  b\n" * 12 + "c", "x"),
        (1, "a  b\n" * 12 + "c", "x"),
        (None, None, "x"),
        (3, " \t ", "x"),
        (4, "one two three", None),
        (5, "A a " * 6, "x"),
        (6, "Été été été " * 20 + " end ", "x"),
        (7, "é " * 300_000, "x"),
        (8, "q" * 1_000_000, "x"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = sorted(periodic_runs(docs).collect(), key=lambda r: (r.doc_id is None, r.doc_id))
    assert periodic_runs(docs).columns == ["doc_id", "text", "runs", "collapsed"]
    assert [[tuple(run) for run in r.runs] for r in found] == [
        [(0, 24, 2)], [(0, 24, 2)], [], [], [], [(0, 60, 3)], [(0, 300_000, 1)], [], [],
    ]
    assert [r.collapsed for r in found] == [
        "a b c", "a b c", "", "one two three", "A a A a A a A a A a A a", "Été été été end", "é", "q" * 1_000_000, "",
    ]
    assert periodic_runs(docs.limit(0)).count() == 0


def test_report_names_the_run_with_most_periods(spark):
    text = "x y z " * 10 + "stop " + "p q r s " * 20 + "t " + "k l m n " * 20
    docs = spark.createDataFrame([(1, text), (2, "")], "doc_id long, text string")
    first, second = sorted(periodic_run_report(docs).collect(), key=lambda r: r.doc_id)
    assert (first.n_runs, first.start, first.length, first.period, first.exponent_milli) == (3, 31, 80, 4, 20000)
    assert first.runs_sha256 == hashlib.sha256(b"0,30,3\n31,80,4\n112,80,4\n").hexdigest()
    assert first.collapsed_sha256 == hashlib.sha256(b"x y z stop p q r s t k l m n").hexdigest()
    assert tuple(second)[1:6] == (0, None, None, None, None)
    assert second.runs_sha256 == second.collapsed_sha256 == hashlib.sha256(b"").hexdigest()
