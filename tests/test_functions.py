"""Column functions on rows built here."""

import datetime as dt

from pyspark.sql import functions as F
from lotstream.functions.dates import parse_unpadded_date
from lotstream.functions.text import full_name


def test_parse_unpadded_date(spark):
    df = spark.createDataFrame([("2024-1-5",), ("2023-11-28",), ("2020-02-03",), ("not a date",), (None,)], "t string")
    got = [r.d for r in df.select(parse_unpadded_date(F.col("t")).alias("d")).collect()]
    assert got == [dt.date(2024, 1, 5), dt.date(2023, 11, 28), dt.date(2020, 2, 3), None, None]


def test_full_name_keeps_text_as_stored(spark):
    # Made-up names with padding and accents.
    df = spark.createDataFrame([(" Ana ", "ÖZ"), (None, "x")], "f string, l string")
    assert [r.n for r in df.select(full_name(F.col("f"), F.col("l")).alias("n")).collect()] == [" Ana _ÖZ", None]
