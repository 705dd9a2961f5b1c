"""Near-duplicate vectors found with an inverted multi-index.

Each half of a vector has its own codebook, and the product of both codebooks is a fine grid of cells at the
cost of two short lists. A vector lies in one cell and looks for partners in the cells nearest to it, found by a
multi-sequence traversal: both halves' codes are sorted by distance, and only combinations near the front of both can
be among the nearest. How many cells a vector visits is set by trial: sample vectors are turned away to the least
similarity that counts, and in ``TARGET_RECALL`` of the trials one of both must visit the other's cell. Every pair that
meets in a cell is verified by its exact cosine.

Scale: cells are gathered into lists that are compared together. Their number grows with the vectors, so that a vector is
sent to about as many lists, and compared with about as many vectors in each, whatever the size of the table.

Skew: equal vectors are one class and are compared once. The vectors of a crowded list are cut into chunks, and
each pair of chunks is a task of its own of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotstream.llm.components import connected_components
from lotstream.llm.tables import Workspace, read_table

LEAST_COSINE = 0.93
TARGET_RECALL = 0.99

#: Vectors with one label that a list holds, about.
LIST_SIZE = 1_000

#: Entries of each half's codebook, at least and at most; the grid has the square of it.
CODES = (16, 512)

#: Vectors that the codebooks and the number of visits are fitted on, at most. All vectors are indexed.
SAMPLE = 20_000

#: Vectors of the sample that are turned away to set the number of visits, at most.
TRIALS = 4_000

#: Vectors of one side of a comparison task, about.
CHUNK = 2_000


def unit(vectors: pd.Series) -> np.ndarray:
    """The vectors as rows of length 1, in double precision."""
    rows = np.stack(vectors.to_numpy()).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # keeps the squares of extreme values finite
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _nearest(rows: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Squared distance of each row to each code, up to a constant per row."""
    return (codes**2).sum(axis=1) - 2 * rows @ codes.T


def fit_codes(rows: np.ndarray, count: int, rng: np.random.Generator) -> np.ndarray:
    """Up to ``count`` distinct centres by Lloyd's algorithm."""
    codes = rows[rng.choice(len(rows), min(count, len(rows)), replace=False)]
    for _ in range(10):
        cell = _nearest(rows, codes).argmin(axis=1)
        order = np.argsort(cell, kind="stable")
        used, first, sizes = np.unique(cell[order], return_index=True, return_counts=True)
        codes[used] = np.add.reduceat(rows[order], first) / sizes[:, None]
    return np.unique(codes, axis=0)


@dataclass
class MultiIndex:
    """Codebooks of both halves, the cells each vector visits, and how many lists share the cells of one left code."""

    left: np.ndarray
    right: np.ndarray
    visits: int = 1
    parts: int = 1

    def distances(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        half = self.left.shape[1]
        return _nearest(rows[:, :half], self.left), _nearest(rows[:, half:], self.right)

    def nearest_cells(self, rows: np.ndarray) -> np.ndarray:
        """The ``visits`` cells nearest to each row, nearest first.

        All combinations of codes that are as near in both halves come before a cell. So the cell of the i-th and the j-th
        nearest code can be among the first n only if i * j is at most n.
        """
        left, right = self.distances(rows)
        left_order, right_order = left.argsort(axis=1, kind="stable"), right.argsort(axis=1, kind="stable")
        i, j = np.nonzero(np.outer(np.arange(1, len(self.left) + 1), np.arange(1, len(self.right) + 1)) <= self.visits)
        i, j = left_order[:, i], right_order[:, j]
        sums = np.take_along_axis(left, i, axis=1) + np.take_along_axis(right, j, axis=1)
        nearest = sums.argsort(axis=1, kind="stable")[:, : self.visits]
        return np.take_along_axis(i * len(self.right) + j, nearest, axis=1)

    def lists(self, cells: np.ndarray) -> np.ndarray:
        left, right = np.divmod(cells, len(self.right))
        return left * self.parts + right % self.parts

    def nearer_cells(self, rows: np.ndarray, others: np.ndarray) -> np.ndarray:
        """How many cells are nearer to each row than that of the other row beside it."""
        left, right = self.distances(rows)
        other_left, other_right = (d.argmin(axis=1) for d in self.distances(others))
        each = np.arange(len(rows))
        limits = (left[each, other_left] + right[each, other_right])[:, None] - left
        return np.array([np.searchsorted(row, limit).sum() for row, limit in zip(np.sort(right, axis=1), limits)])


def fit_index(sample: np.ndarray, most: int) -> MultiIndex:
    """An index fitted on ``sample`` for up to ``most`` vectors with one label."""
    rng = np.random.default_rng(4)
    half, lists = sample.shape[1] // 2, -(-most // LIST_SIZE)
    codes = min(max(lists, CODES[0]), CODES[1])
    index = MultiIndex(fit_codes(sample[:, :half], codes, rng), fit_codes(sample[:, half:], codes, rng))
    index.parts = min(-(-lists // len(index.left)), len(index.right))
    trials = sample[:TRIALS]
    aside = rng.normal(size=trials.shape)
    aside -= (aside * trials).sum(axis=1, keepdims=True) * trials
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
    moved = LEAST_COSINE * trials + np.sqrt(1 - LEAST_COSINE**2) * aside
    nearer = np.minimum(index.nearer_cells(trials, moved), index.nearer_cells(moved, trials))
    index.visits = min(int(np.quantile(nearer, TARGET_RECALL, method="higher")) + 1, len(index.left) * len(index.right))
    return index


def _visiting(visitors: pd.DataFrame, hosts: pd.DataFrame) -> np.ndarray:
    """Which of ``visitors`` (rows) visit the cells of which ``hosts`` (columns)."""
    cells, place = np.unique(hosts["cell"], return_inverse=True)
    visits = np.stack(visitors["visits"].to_numpy())
    at = np.minimum(np.searchsorted(cells, visits), len(cells) - 1)
    row, number = np.nonzero(cells[at] == visits)
    visited = np.zeros((len(visitors), len(cells)), bool)
    visited[row, at[row, number]] = True
    return visited[:, place]


def _compare(group: pd.DataFrame) -> pd.DataFrame:
    """Links between the vectors that lie in a list and those that visit it.

    A pair that only one of both finds is credited to both. Returns, for each vector with a link, how many
    vectors it is linked to and the smallest ``id`` of those connected to it here.
    """
    base, probes = group[group["lies_here"]], group[~group["lies_here"]]
    size = len(base) + len(probes)
    if not len(base) or not len(probes):
        return pd.DataFrame({"id": [], "links": [], "leader": []}).astype("int64")
    a, b = unit(probes["vector"]), unit(base["vector"])
    finds, found = _visiting(probes, base), _visiting(base, probes).T
    ids_a, ids_b = probes["id"].to_numpy(), base["id"].to_numpy()
    linked = finds & (a @ b.T >= LEAST_COSINE) & (ids_a[:, None] != ids_b)
    credit = np.concatenate([linked @ base["n"].to_numpy(), (linked & ~found).T @ probes["n"].to_numpy()])
    ids, place = np.unique(np.concatenate([ids_a, ids_b]), return_inverse=True)
    links = np.bincount(place, credit, len(ids)).astype(np.int64)
    x, y = np.nonzero(linked)
    x, y = place[x], place[len(ids_a) + y]
    leader = np.arange(len(ids))
    for _ in range(size):
        before = leader.copy()
        np.minimum.at(leader, x, before[y])
        np.minimum.at(leader, y, before[x])
        leader = leader[leader]
        if (leader == before).all():
            break
    some = np.zeros(len(ids), bool)
    some[x] = some[y] = True
    return pd.DataFrame({"id": ids[some], "links": links[some], "leader": ids[leader[some]]})


def similar_vectors(vectors: DataFrame) -> DataFrame:
    """Links and groups of near-duplicate vectors with the same label.

    ``vectors`` needs ``vec_id``, ``embedding`` and ``label``; other columns are ignored. Returns one row per row:
    ``vec_id``, ``n_links`` (other vectors with a cosine of 0.93 or more that were found), ``component_id`` (the
    smallest ``vec_id`` that links lead to, itself included) and ``kept`` (whether that is the vector itself).

    Vectors link with nothing if their label or id is null or they are null, empty, zero or hold a null or
    non-finite number; they are kept. Vectors of different length are never compared.
    """
    workspace = Workspace(vectors.sparkSession, "vectors")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = finite & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    rows = vectors.select("vec_id", "label", F.when(usable, F.col("embedding")).alias("vector"))
    classes = workspace.store(
        rows.where("vector is not null").groupBy("label", "vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("n"))
    )
    sizes = [row[0] for row in classes.select(F.size("vector")).distinct().collect()]  # vectors of a table have few lengths
    found = None
    for size in sizes:
        part = _links(classes.where(F.size("vector") == size), workspace)
        found = part if found is None else found.unionByName(part)
    if found is None:
        found = vectors.sparkSession.createDataFrame([], "id long, links long, leader long")
    found = workspace.store(found)
    components = connected_components(found.select(F.col("id").alias("a"), F.col("leader").alias("b")), workspace)
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    placed = classes.join(links, "id", "left").join(components, "id", "left").select(
        "label",
        "vector",
        (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
    )
    return rows.join(placed, ["label", "vector"], "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").cast("long").alias("component_id"),
        (F.coalesce("component_id", "vec_id").eqNullSafe(F.col("vec_id"))).alias("kept"),
    )


def _links(classes: DataFrame, workspace: Workspace) -> DataFrame:
    """``_compare`` over all classes, which have vectors of one length."""
    most = classes.groupBy("label").count().agg(F.max("count")).first()[0]
    sample = classes.select("vector").orderBy(F.xxhash64("id")).limit(SAMPLE).toPandas()
    index = fit_index(unit(sample["vector"]), most)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for start in range(0, len(rows), 1000):
                some = rows.iloc[start : start + 1000]
                cells = index.nearest_cells(unit(some["vector"])).astype(np.int32)
                lists = index.lists(cells)
                yield some.assign(cell=cells[:, 0], visits=list(cells), list=lists[:, 0], lists=[np.unique(row) for row in lists])

    types = dict(classes.dtypes)
    schema = f"label {types['label']}, vector {types['vector']}, id long, n long, cell int, visits array<int>, list int, lists array<int>"
    placed = workspace.store(classes.mapInPandas(place, schema))
    base = placed.drop("lists")
    probes = placed.withColumn("list", F.explode("lists")).drop("lists")
    chunks = lambda rows, name: rows.groupBy("label", "list").agg(F.ceil(F.count("*") / CHUNK).cast("int").alias(name))
    grid = workspace.store(chunks(base, "of_base").join(chunks(probes, "of_probes"), ["label", "list"]))
    own = lambda count: F.pmod(F.xxhash64("id"), F.col(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    base = base.join(grid, ["label", "list"]).withColumn("x", own("of_base")).withColumn("y", every("of_probes"))
    probes = probes.join(grid, ["label", "list"]).withColumn("x", every("of_base")).withColumn("y", own("of_probes"))
    both = base.withColumn("lies_here", F.lit(True)).unionByName(probes.withColumn("lies_here", F.lit(False)))
    return both.groupBy("label", "list", "x", "y").applyInPandas(_compare, "id long, links long, leader long")


def similar_vector_report(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of all vectors in ``embeddings``."""
    return similar_vectors(read_table(spark, folder, "embeddings"))
