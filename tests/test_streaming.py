"""Streams: their final state equals the batch answer, however the logs are cut, stopped and run again."""

import os

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotstream import schemas
from lotstream.plans import listings
from lotstream.plans.ads import AD_KEYS
from lotstream.sources.tables import Marketplace
from lotstream.streaming import jobs
from lotstream.streaming.ads import AdMaintainer, combined_changes
from lotstream.streaming.images import ImageRollupMaintainer
from lotstream.streaming.listings import PriceDropMaintainer, newest_changes, stored_listings
from lotstream.streaming.runner import run_available
from lotstream.streaming.tables import BatchTable
from tests.oracle import assert_same_rows

CASES = [
    (jobs.orders_state_resumable_job, jobs.ORDERS_STATE_RESUMABLE_SQL),
    (jobs.stream_price_drop_job, jobs.STREAM_PRICE_DROP_SQL),
    (jobs.stream_image_rollup_job, jobs.STREAM_IMAGE_ROLLUP_SQL),
    (jobs.stream_full_ads_job, jobs.STREAM_FULL_ADS_SQL),
    (jobs.full_ads_all_sources_job, jobs.FULL_ADS_ALL_SOURCES_SQL),
    (jobs.order_versions_with_vehicles_job, jobs.ORDER_VERSIONS_WITH_VEHICLES_SQL),
    (jobs.stream_search_documents_job, jobs.STREAM_SEARCH_DOCUMENTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_final_state_matches_reference_sql(spark, oracle, request, job, sql, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), oracle(folder), sql)


def land(df: DataFrame, folder: str, files: int) -> None:
    """The rows of ``df`` as so many files, which a stream with one file for each trigger takes as batches."""
    df.repartition(files).write.mode("append").parquet(folder)


def test_listings_survive_a_restart_and_a_batch_run_again(spark, sf_small, tmp_path):
    """A crash after the sink write but before the commit makes Spark run that batch again."""
    m, checkpoint, landing = Marketplace(spark, sf_small), f"{tmp_path}/checkpoint", f"{tmp_path}/log"
    newest = None

    def run():
        nonlocal newest
        stream = spark.readStream.schema(schemas.ORDER_CHANGES).option("maxFilesPerTrigger", 1).parquet(landing)
        newest = newest_changes(stream)
        upserts = BatchTable(spark, f"{tmp_path}/upserts", newest.schema)
        run_available(newest, checkpoint, upserts.write, output_mode="update")
        return upserts

    for part in m.order_changes.randomSplit([0.5, 0.5], seed=3):
        land(part, landing, 2)
        upserts = run()
    rows, commits = upserts.read().count(), sorted(int(n) for n in os.listdir(f"{checkpoint}/commits") if n.isdigit())
    for name in (str(commits[-1]), f".{commits[-1]}.crc"):
        os.remove(f"{checkpoint}/commits/{name}")
    assert run().read().count() == rows
    assert sorted(int(n) for n in os.listdir(f"{checkpoint}/commits") if n.isdigit()) == commits and len(commits) >= 4
    expected = listings.current_listings(m.ad_orders, m.order_changes)
    assert sorted(stored_listings(m.ad_orders, checkpoint).collect()) == sorted(expected.collect())


def test_batch_table_reads_earlier_batches_only(spark, tmp_path):
    table = BatchTable(spark, f"{tmp_path}/t", schemas.STATUSES)
    assert table.read().count() == 0
    rows = spark.createDataFrame([(1, "a"), (2, "b")], schemas.STATUSES)
    table.write(rows, 0)
    table.write(rows.where("StatusId = 2"), 1)
    table.write(rows.where("StatusId = 2"), 1)
    assert table.read().count() == 3
    assert table.read(before=1).count() == 2
    assert table.batch_rows(1).count() == 1


def test_batch_cuts_do_not_change_full_ads(spark, sf_small, oracle, tmp_path, batches=4):
    """All seven logs, cut at random, so that many changes arrive batches late; the last batch runs twice."""
    m = Marketplace(spark, sf_small)
    ads = AdMaintainer(m, str(tmp_path), list(schemas.CHANGE_LOGS))
    logs = combined_changes({table: m.table(log) for table, log in schemas.CHANGE_LOGS.items()})
    parts = logs.randomSplit([1.0] * batches, seed=batches)
    for i, part in enumerate([*parts, parts[-1]]):
        ads.on_batch(part, min(i, batches - 1))
    assert_same_rows(ads.full_ads(), oracle(sf_small), jobs.FULL_ADS_ALL_SOURCES_SQL)


def test_image_rollup_in_batches(spark, sf_small, oracle, tmp_path):
    m = Marketplace(spark, sf_small)
    rollup = ImageRollupMaintainer(spark, m.ad_images, str(tmp_path))
    parts = m.image_topic.randomSplit([1.0, 1.0, 1.0], seed=1)
    for i in (0, 1, 1, 2):
        rollup.on_batch(parts[i], i)
    assert_same_rows(rollup.rollup(), oracle(sf_small), jobs.STREAM_IMAGE_ROLLUP_SQL)


def test_one_changed_row_updates_just_its_ads(spark, sf_small, tmp_path):
    m = Marketplace(spark, sf_small)
    ads = AdMaintainer(m, str(tmp_path), list(schemas.CHANGE_LOGS))
    ads.full_ads().write.parquet(f"{tmp_path}/at_start")
    start = spark.read.parquet(f"{tmp_path}/at_start")
    seller, gone = [r[0] for r in start.groupBy("customer_id").count().orderBy(F.desc("count"), "customer_id").limit(2).collect()]
    model = start.where(~F.col("customer_id").isin(seller, gone)).first()["market_info_id"]

    def change(table: str, op: str, key, **values):
        row = m.table(table).where(F.col(schemas.KEYS[table]) == key)
        after = F.struct(*[F.lit(values[c]).cast(t).alias(c) if c in values else F.col(c) for c, t in row.dtypes])
        before = F.struct(*row.columns)
        empty = F.lit(None).cast(m.table(table).schema)
        return row.select(
            F.lit(op).alias("op"), before.alias("before"), (empty if op == "d" else after).alias("after"), F.lit(1).cast("long").alias("seq")
        )

    def upserts(batch_id: int, table: str, log: DataFrame):
        ads.on_batch(combined_changes({t: log if t == table else change(t, "u", None) for t in schemas.CHANGE_LOGS}), batch_id)
        return ads.ads.batch_rows(batch_id)

    pairs = lambda df: sorted(map(tuple, df.select(*AD_KEYS).collect()))
    renamed = upserts(0, "sellers", change("sellers", "u", seller, LastName="Made-up"))
    assert pairs(renamed) == pairs(start.where(F.col("customer_id") == seller))
    assert {(r.last_name, r.is_delete) for r in renamed.collect()} == {("Made-up", False)}
    removed = upserts(1, "sellers", change("sellers", "d", gone))
    assert pairs(removed.where("is_delete")) == pairs(removed) == pairs(start.where(F.col("customer_id") == gone))
    dearer = upserts(2, "market_info", change("market_info", "u", model, MarketPrice=1_234_567))
    assert pairs(dearer) == pairs(start.where((F.col("market_info_id") == model) & (F.col("customer_id") != gone)))
    assert {r.market_price for r in dearer.collect()} == {1_234_567}


def test_price_alerts_are_withdrawn(spark, tmp_path):
    alerts = PriceDropMaintainer(spark, str(tmp_path))
    columns = "order_id string, first_price int, last_price int, prev_price int, price_drop_percentage long, is_alert boolean"
    alerts.on_batch(spark.createDataFrame([("a", 10, 5, 8, 50, True), ("b", 10, 5, 8, 50, True)], columns), 0)
    alerts.on_batch(spark.createDataFrame([("a", 10, 9, 10, 10, False)], columns), 1)
    assert [r.order_id for r in alerts.alerts().collect()] == ["b"]
    assert alerts.state().count() == 2
