"""Groups of similar items: candidate pairs from shared buckets, and connected components.

``connected_components`` alternates two steps that connect each node's neighbours to the smallest of them, first the larger
neighbours and then the smaller ones. Every step keeps the components as they are and brings the
edges closer to one star per component, so few rounds are needed even for long chains. Each round is
stored, so a lost executor costs no earlier round, and only two sums reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotstream.llm.tables import Workspace


#: Earlier buckets that each member knows of, at most. Pairs that share none of these may come from several later ones.
EARLIER = 32


def connected_components(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """The component of every node in ``edges`` (``a``, ``b``) that isn't the smallest of its component.

    Returns ``id`` and ``component_id``, the smallest id reachable. Edges may repeat and may point either
    way; loops are ignored.
    """
    larger, smaller = F.greatest("a", "b"), F.least("a", "b")
    stars = workspace.store(edges.where("a <> b").select(larger.alias("a"), smaller.alias("b")).distinct())
    seen = None
    while (state := _state(stars)) != seen:
        seen, last = state, stars
        stars = workspace.store(_connect_smaller(_connect_larger(stars)))
        workspace.drop(last)
    return stars.select(F.col("a").alias("id"), F.col("b").alias("component_id"))


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b", "a") % 2**31)).first())


def _connect_larger(edges: DataFrame) -> DataFrame:
    """Connects the larger neighbours of each node to the smallest node around it."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    # A node without a smaller neighbour is itself the smallest node around it.
    around = edges.alias("e").join(least.withColumnRenamed("a", "node"), F.col("b") == F.col("node"), "left")
    return around.select("a", F.coalesce("least", "b").alias("b")).unionByName(
        least.select("a", F.col("least").alias("b"))
    ).distinct()


def _connect_smaller(edges: DataFrame) -> DataFrame:
    """Connects the smaller neighbours of each node, and the node, to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.select("a", F.col("least").alias("b"))).distinct()


def sharing_buckets(members: DataFrame, workspace: Workspace) -> DataFrame:
    """The rows of ``members`` (``id``, ``bucket``) whose bucket has others too, with up to three ``pivots`` of the bucket.

    Similar items share many buckets. Of buckets with the same members, one is returned.
    """
    turned = F.lit(0x5555555555555555)  # gives the ids another order, and back
    middle = F.min(F.col("id").bitwiseXOR(turned)).bitwiseXOR(turned)
    buckets = members.groupBy("bucket").agg(
        F.count("*").alias("n"),
        F.bit_xor(F.xxhash64("id")).alias("all"),
        F.array_distinct(F.array(F.min("id"), middle, F.max("id"))).alias("pivots"),
    )
    pivots = buckets.where("n > 1").groupBy("n", "all", "pivots").agg(F.min("bucket").alias("bucket")).select("bucket", "pivots")
    return workspace.store(members.join(pivots, "bucket"))


def _side(name: str) -> Callable[[str], Column]:
    return lambda column: F.col(f"{name}.{column}")


def pairs_across_components(members: DataFrame, likely: Callable[[Callable[[str], Column], Callable[[str], Column]], Column]) -> DataFrame:
    """The ``likely`` pairs (``a`` < ``b``) of ``members`` that share a bucket and lie in different components.

    ``members`` has ``id``, ``component_id``, its sorted ``buckets`` and what ``likely`` needs. Similar items share many
    buckets; a pair comes from the first of them only.
    """
    placed = members.select("*", F.posexplode("buckets").alias("place", "bucket"))
    placed = placed.withColumn("earlier", F.slice("buckets", 1, F.least("place", F.lit(EARLIER)))).drop("buckets", "place")
    apart = (
        (F.col("a.bucket") == F.col("b.bucket"))
        & (F.col("a.id") < F.col("b.id"))
        & (F.col("a.component_id") != F.col("b.component_id"))
        & likely(_side("a"), _side("b"))
        & ~F.arrays_overlap("a.earlier", "b.earlier")
    )
    return placed.alias("a").join(placed.alias("b"), apart).select(F.col("a.id").alias("a"), F.col("b.id").alias("b"))


def link_in_buckets(
    crowded: DataFrame,
    items: DataFrame,
    likely: Callable[[Callable[[str], Column], Callable[[str], Column]], Column],
    confirm: Callable[[DataFrame], DataFrame],
    workspace: Workspace,
    finer: tuple[Callable[[DataFrame], DataFrame], Callable] | None = None,
) -> DataFrame:
    """Connected components of the items that are linked and share a bucket.

    ``crowded``, from ``sharing_buckets``, says which items are candidates for each other, ``items`` (``id``
    and any other columns) what ``likely`` needs to rule pairs out cheaply: it is given two functions from a
    column's name to that column of either item. ``confirm`` returns those of the pairs (``a`` < ``b``) that are
    truly linked. Returns ``id`` and ``component_id`` as ``connected_components`` does.

    A bucket can hold a large group of similar items, so its pairs are never all formed. Each member is
    first compared with three pivots of its bucket. Members that then lie in one component need no more
    comparisons, nor do pivots; only other members of different components are compared with each other, so no component
    is missed. ``finer`` may hold costlier replacements of ``items`` and ``likely`` for this step; the first is
    a function from a stored table of ids.
    """
    ordered = [F.least("id", "pivot").alias("a"), F.greatest("id", "pivot").alias("b")]
    starred = crowded.select("id", F.explode("pivots").alias("pivot")).where("id <> pivot").select(ordered).distinct()
    x, y = items.alias("x"), items.alias("y")
    both = starred.join(x, F.col("a") == F.col("x.id")).join(y, F.col("b") == F.col("y.id"))
    tried = workspace.store(both.where(likely(_side("x"), _side("y"))).select("a", "b"))
    links = workspace.store(confirm(tried))
    components = connected_components(links, workspace)

    others = crowded.where(~F.array_contains("pivots", F.col("id")))
    placed = others.join(components, "id", "left").select(
        "bucket", "id", F.coalesce("component_id", "id").alias("component_id")
    )
    spread = placed.groupBy("bucket").agg(F.min("component_id").alias("low"), F.max("component_id").alias("high"))
    placed = placed.join(spread.where("low <> high").select("bucket"), "bucket")
    members = placed.groupBy("id").agg(
        F.first("component_id").alias("component_id"), F.sort_array(F.collect_set("bucket")).alias("buckets")
    )
    members = workspace.store(members)
    if finer:
        items, likely = finer[0](workspace.store(members.select("id"))), finer[1]
    described = workspace.store(members.join(items, "id"))
    rest = pairs_across_components(described, likely).distinct()
    rest = workspace.store(rest.join(tried, ["a", "b"], "left_anti"))
    more = workspace.store(confirm(rest))
    workspace.drop(crowded, members, described)
    return components if more.isEmpty() else connected_components(links.unionByName(more), workspace)
