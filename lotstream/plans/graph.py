"""The recommendation graph: vehicle and family nodes and the FAMILY_TYPE edges between them.

A vehicle node's identity is (manufacturer, model, site token, price, year), so a repriced ad
adds a second node. Text compares exactly. A graph store rejects nodes with null properties, so an ad
with a null in its identity or family adds neither node; its edge row is still listed. Node ids are SHA-256 digests
of a length-prefixed encoding of label and identity, so they are stable across runs and
machines and cannot collide through separators or nulls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotstream.plans.ads import marketplace_full_ads
from lotstream.sources.tables import Marketplace

VERTEX_COLUMNS = ["vertex_id", "label", "manufacturer", "model", "token", "price", "year", "family"]
EDGE_COLUMNS = ["manufacturer", "model", "token", "price", "year", "family", "relationship"]
IDENTITY = ["manufacturer", "model", "token", "price", "year", "family"]


def _encode(c: Column) -> Column:
    text = c.cast("string")
    return F.coalesce(F.concat(F.lit("V"), F.length(text).cast("string"), F.lit(":"), text), F.lit("N"))


def vertex_id(label: Column, *identity: Column) -> Column:
    return F.sha2(F.concat(_encode(label), *[_encode(c) for c in identity]), 256)


def _vehicle_identity(ads: DataFrame) -> DataFrame:
    return ads.select(
        F.col("manufacturer_text").alias("manufacturer"),
        F.col("model_text").alias("model"),
        F.col("site_token").alias("token"),
        F.col("price"),
        F.col("year"),
        F.col("family_type_text").alias("family"),
    )


def graph_vertices(ads: DataFrame) -> DataFrame:
    """One vehicle node per distinct ad identity and one family node per family label.

    Each ad row yields its vehicle node and its family node in one ``explode``, and a single
    distinct dedups both kinds: the ads are joined and shuffled once. Ads with a null in their identity or
    family add no node.
    """
    rows = _vehicle_identity(ads).dropna()
    null_text = F.lit(None).cast("string")
    null_int = F.lit(None).cast("int")
    vehicle = F.struct(
        F.lit("Vehicle").alias("label"), "manufacturer", "model", "token", "price", "year", null_text.alias("family")
    )
    family = F.struct(
        F.lit("Family").alias("label"),
        null_text.alias("manufacturer"),
        null_text.alias("model"),
        null_text.alias("token"),
        null_int.alias("price"),
        null_int.alias("year"),
        "family",
    )
    nodes = rows.select(F.explode(F.array(vehicle, family)).alias("n")).select("n.*").distinct()
    return nodes.select(vertex_id(F.col("label"), *[F.col(c) for c in IDENTITY]).alias("vertex_id"), *VERTEX_COLUMNS[1:])


def graph_edges(ads: DataFrame) -> DataFrame:
    """One FAMILY_TYPE edge per distinct (vehicle identity, family) pair."""
    return _vehicle_identity(ads).distinct().select(*IDENTITY, F.lit("FAMILY_TYPE").alias("relationship"))


def graph_vertices_job(spark: SparkSession, folder: str) -> DataFrame:
    """Recommendation graph nodes: one per distinct vehicle identity and one per family label."""
    return graph_vertices(marketplace_full_ads(Marketplace(spark, folder)))


def graph_edges_job(spark: SparkSession, folder: str) -> DataFrame:
    """FAMILY_TYPE edges from each vehicle node to its family node."""
    return graph_edges(marketplace_full_ads(Marketplace(spark, folder)))


# Reference SQL (DuckDB, over views named like the tables) stating what each job returns.

def _full_ads_identity_sql() -> str:
    from lotstream.plans.ads import FULL_ADS_SQL

    return f"""
SELECT DISTINCT manufacturer_text AS manufacturer, model_text AS model, site_token AS token,
       price, year, family_type_text AS family
FROM ({FULL_ADS_SQL})
"""


def _enc(c: str) -> str:
    return f"coalesce('V' || length(CAST({c} AS VARCHAR)) || ':' || CAST({c} AS VARCHAR), 'N')"


_ID_SQL = "sha256(" + " || ".join(_enc(c) for c in ["label", *IDENTITY]) + ")"

GRAPH_EDGES_SQL = f"""
SELECT *, 'FAMILY_TYPE' AS relationship FROM ({_full_ads_identity_sql()})
"""

GRAPH_VERTICES_SQL = f"""
WITH e AS MATERIALIZED (
  SELECT * FROM ({_full_ads_identity_sql()})
  WHERE {" AND ".join(f"{c} IS NOT NULL" for c in IDENTITY)}),
n AS (
  SELECT DISTINCT 'Vehicle' AS label, manufacturer, model, token, price, year,
         CAST(NULL AS VARCHAR) AS family FROM e
  UNION ALL
  SELECT DISTINCT 'Family', NULL, NULL, NULL, CAST(NULL AS INTEGER), CAST(NULL AS INTEGER), family FROM e)
SELECT {_ID_SQL} AS vertex_id, * FROM n
"""
