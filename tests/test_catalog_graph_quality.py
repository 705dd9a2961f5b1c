"""Catalog, graph, quality and routing jobs."""

import pytest

from lotstream.functions.text import letter_sum
from lotstream.plans import graph, quality
from tests.oracle import assert_same_rows


def test_letter_sum_worked_cases(spark):
    names = ["Acura", "Saab9-3", "BMW3 Series", "ChryslerTown & Country", "Tesla", "Porsche", "Citroën", None, ""]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = [r.code for r in df.select(letter_sum(df["name"]).alias("code")).collect()]
    assert got == [395, 116, 854, 3294, 336, 336, None, None, 0]


def test_route_keeps_listed_topics_and_strips_prefix(spark, sf_small):
    out = quality.route_change_log_job(spark, sf_small)
    topics = {r.topic for r in out.select("topic").distinct().collect()}
    assert topics == {"Orders", "Images"}
