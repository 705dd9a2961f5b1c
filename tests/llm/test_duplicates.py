"""Near-duplicate documents, lines, passages and vectors, against brute force on small rows."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from lotstream.llm import embeddings
from lotstream.llm.components import pairs_across_components, sharing_buckets
from lotstream.llm.embeddings import similar_vectors
from lotstream.llm.minhash import DEVIATIONS, MANY_MINIMA, MINIMA, _signatures, near_duplicates
from lotstream.llm.substrings import LENGTH, repeated_spans
from lotstream.llm.tables import Workspace

DOCS = "doc_id long, text string, runs int"


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Random texts, edited copies in chains, exact copies, and odd ones."""
    rng = np.random.default_rng(1)
    words = np.array([f"w{i}é" for i in range(3000)])
    out: list[str | None] = [None, "", "  ", "one two", "One  two", "same word " * 400]
    for _ in range(12):
        copy = rng.choice(words, 120)
        for _ in range(6):
            out.append(" ".join(copy))
            copy = copy.copy()
            copy[rng.integers(0, 120, 3)] = rng.choice(words, 3)
        out.append(out[-1])
    return out


def smallest_reachable(n: int, linked) -> list[int]:
    group = list(range(n))
    for a in range(n):
        for b in range(a):
            if linked(a, b) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return group


@pytest.fixture(scope="module")
def short_texts() -> list[str]:
    """Texts of 5 to 20 words, each with copies that lack the last words."""
    rng = np.random.default_rng(4)
    out = []
    for size in [8] * 60 + [*range(5, 21)] * 4:
        words = [f"w{i}" for i in rng.integers(0, 10**6, size)]
        out += [" ".join(words[: size - less]) for less in range(min(4, size - 4))]
    return out


@pytest.mark.parametrize("kind", ["texts", "short_texts"])
def test_near_duplicates(spark, kind, request):
    texts = request.getfixturevalue(kind)
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    close = lambda a, b: sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    docs = spark.createDataFrame([(i, text, 0) for i, text in enumerate(texts)], DOCS)
    found = {row["doc_id"]: row for row in near_duplicates(docs).collect()}
    expected = smallest_reachable(len(texts), close)
    assert [found[i]["component_id"] for i in range(len(texts))] == expected
    assert [found[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]
    assert [found[i]["kept"] for i in range(len(texts))] == [i == c for i, c in enumerate(expected)]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_estimate_of_few_runs():
    """Sets that share 3 of 4 runs: estimates lie around 0.75 and within the margin for more minima too."""
    runs = np.random.default_rng(5).integers(0, 2**63, (500, 4), dtype=np.uint64)
    for minima in (MINIMA, MANY_MINIMA):
        packed = []
        for size in (4, 3):
            columns = _signatures(runs[:, :size].ravel(), np.arange(501) * size, minima)[4:]
            packed.append(np.stack([column.to_numpy() for column in columns]))
        estimates = 1 - 2 * np.bitwise_count((packed[0] ^ packed[1]).view(np.uint64)).sum(axis=0) / minima
        assert abs(estimates.mean() - 0.75) < 0.01
        assert (estimates >= 0.75 - DEVIATIONS * ((1 - 0.75**2) / minima) ** 0.5).mean() > 0.99


def test_null_ids_are_kept(spark):
    rows = near_duplicates(spark.createDataFrame([(None, "a b c", 0), (5, "a b c", 0)], DOCS)).collect()
    assert {(row["doc_id"], row["component_id"], row["kept"]) for row in rows} == {(None, None, True), (5, 5, True)}


def test_repeated_spans(spark, texts):
    texts = [*texts, "x" * 350, "ab" * 80 + "é" * 60]
    seen, expected = set(), {}
    for doc_id, text in enumerate(texts):
        data = (text or "").encode()
        covered = bytearray(len(data))
        for start in range(len(data) - LENGTH + 1):
            if data[start : start + LENGTH] in seen:
                covered[start : start + LENGTH] = b"\1" * LENGTH
            seen.add(data[start : start + LENGTH])
        edges = np.flatnonzero(np.diff(np.frombuffer(b"\0" + bytes(covered) + b"\0", np.int8)))
        if len(edges):
            expected[doc_id] = list(zip(edges[::2].tolist(), edges[1::2].tolist()))
    docs = spark.createDataFrame([(i, text, 0) for i, text in enumerate(texts)], DOCS)
    found = {row["doc_id"]: [tuple(span) for span in row["spans"]] for row in repeated_spans(docs).collect()}
    assert found == expected
    assert repeated_spans(docs.limit(0)).count() == 0


def test_buckets_with_the_same_members_are_compared_once(spark):
    members = [(i, b) for b in range(10) for i in (1, 2, 3)] + [(i, 10) for i in (1, 2)] + [(4, 11)]
    found = sharing_buckets(spark.createDataFrame(members, "id long, bucket long"), Workspace(spark, "buckets"))
    assert sorted((r.bucket, r.id) for r in found.collect()) == [(0, 1), (0, 2), (0, 3), (10, 1), (10, 2)]


def test_pairs_that_share_many_buckets_are_formed_once(spark):
    rows = [(i, i % 9, [b for b in range(20) if b != i]) for i in range(10)]
    members = spark.createDataFrame(rows, "id long, component_id long, buckets array<long>")
    found = pairs_across_components(members, lambda a, b: a("id") + b("id") < 12).collect()
    expected = [(a, b) for b in range(10) for a in range(b) if a % 9 != b % 9 and a + b < 12]
    assert sorted(map(tuple, found)) == sorted(expected)


def test_similar_vectors(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(40, 16))
    vectors = np.concatenate([base, base + 0.2 * rng.normal(size=base.shape), base[:5]])
    rows = [(i, [float(np.float32(x)) for x in v], i % 40 % 3) for i, v in enumerate(vectors)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, rows[0][1], None), (904, [], 1)]
    schema = "vec_id long, embedding array<float>, label int"
    found = {row["vec_id"]: row for row in similar_vectors(spark.createDataFrame(rows + odd, schema)).collect()}
    exact = np.array([row[1] for row in rows])
    exact /= np.linalg.norm(exact, axis=1)[:, None]
    labels = np.array([row[2] for row in rows])
    linked = (exact @ exact.T >= 0.93) & (labels[:, None] == labels) & ~np.eye(len(rows), dtype=bool)
    links = sum(found[i]["n_links"] for i in range(len(rows)))
    assert 0.9 * linked.sum() <= links <= linked.sum()
    assert all(found[i]["n_links"] <= linked[i].sum() for i in range(len(rows)))
    assert all(found[i]["kept"] and found[i]["n_links"] == 0 for i, *_ in odd)
    assert all(found[80 + i]["component_id"] == i for i in range(5))
    assert similar_vectors(spark.createDataFrame([], schema)).count() == 0


def test_nearest_cells_are_those_of_a_full_search():
    rows = np.random.default_rng(3).normal(size=(300, 6))
    index = embeddings.MultiIndex(rows[:20, :3], rows[20:50, 3:], visits=25)
    left, right = index.distances(rows)
    every = (left[:, :, None] + right[:, None, :]).reshape(len(rows), -1)
    assert (index.nearest_cells(rows) == every.argsort(axis=1)[:, :25]).all()
    others = rows[::-1]
    cell = index.nearest_cells(others)[:, 0]
    nearer = (every < every[np.arange(300), cell][:, None]).sum(axis=1)
    assert np.abs(index.nearer_cells(rows, others) - nearer).max() <= 1  # rounding may count the cell itself


def test_lists_visited_stay_few_as_vectors_grow():
    rows = np.random.default_rng(5).normal(size=(20_000, 64))
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    for most in (20_000, 200_000, 20_000_000):
        index = embeddings.fit_index(rows, most)
        lists = index.lists(index.nearest_cells(rows[:1000]))
        assert np.mean([len(set(row)) for row in lists]) < 40
        assert len(index.left) * index.parts * embeddings.LIST_SIZE >= 0.99 * most


@pytest.mark.parametrize("list_size", [20, 1000])
def test_groups_of_similar_vectors_match_brute_force(spark, monkeypatch, list_size):
    """Chains of vectors, each near the one before it, two labels and a crowded group that is cut into chunks."""
    monkeypatch.setattr(embeddings, "LIST_SIZE", list_size)
    monkeypatch.setattr(embeddings, "CHUNK", 50)
    rng = np.random.default_rng(8)
    rows = rng.normal(size=(400, 16))
    rows[200:400] = rows[0] + 0.05 * rng.normal(size=(200, 16))
    for i in range(20, 120):
        if i % 5:
            rows[i] = rows[i - 1] + 0.2 * rng.normal(size=16)
    rows, labels = rows.astype(np.float32).astype(float), rng.integers(0, 2, 400)
    units = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    linked = (units @ units.T >= 0.93) & (labels[:, None] == labels)
    leader = np.arange(400)
    for _ in range(400):
        leader = np.where(linked, leader, 400).min(axis=1)
    data = [(i, row.tolist(), int(label), "x") for i, (row, label) in enumerate(zip(rows, labels))]
    table = spark.createDataFrame(data, "vec_id long, embedding array<float>, label int, list string")
    found = sorted(similar_vectors(table).collect())
    assert [(r.n_links, r.component_id) for r in found] == list(zip((linked.sum(axis=1) - 1).tolist(), leader.tolist()))
