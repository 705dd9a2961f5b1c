"""Similar ads, change log breaks, days to sell and daily stock against their reference SQL and small brute-force versions."""

import datetime as dt

import numpy as np
import pytest

from lotstream import schemas
from lotstream.plans import audit, recommendations, sales
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("which", ["sf_small", "odd_dir", "sf_medium"])
@pytest.mark.parametrize(
    "job,sql",
    [
        (recommendations.similar_ads_job, recommendations.SIMILAR_ADS_SQL),
        (audit.change_log_breaks_job, audit.CHANGE_LOG_BREAKS_SQL),
        (sales.days_to_sell_job, sales.DAYS_TO_SELL_SQL),
        (sales.daily_market_stock_job, sales.DAILY_MARKET_STOCK_SQL),
    ],
    ids=["similar_ads", "change_log_breaks", "days_to_sell", "daily_market_stock"],
)
def test_matches_reference_sql(spark, oracle, request, job, sql, which):
    folder = request.getfixturevalue(which)
    assert assert_same_rows(job(spark, folder), oracle(folder), sql) > 0


@pytest.mark.parametrize("block_prices", [5, 1000])
def test_a_crowded_family_with_many_equal_prices(spark, block_prices):
    rng = np.random.default_rng(block_prices)
    rows = [(f"o{i:03}", f"v{i}{car}", int(price), "sport" if i % 10 else "mini")
            for i, price in enumerate(rng.choice([5, 100, 100, 100, *range(200, 290)], 300)) for car in range(1 + (i % 7 == 0) * 6)]
    rows += [("o900", "v", None, "sport"), ("o901", "v", 5, None), ("o902", "v", 5, "alone")]
    ads = spark.createDataFrame(rows, "order_id string, vehicle_id string, price int, family_type_text string")
    found = sorted(map(tuple, recommendations.similar_ads(ads, 5, block_prices).collect()))
    expected = []
    for order_id, vehicle_id, price, family in rows:
        if price is not None and family is not None:
            others = sorted((abs(r[2] - price), r[0], r[1], r[2] - price) for r in rows if r[3] == family and r[2] is not None and r[0] != order_id)
            expected += [(order_id, vehicle_id, rank, *other[1:]) for rank, other in enumerate(others[:5], 1)]
    assert found == sorted(expected)


def test_breaks_of_a_busy_listing(spark, monkeypatch):
    """A made-up log in which one listing has most changes, some of which don't go on from the one before."""
    from lotstream.operators import prefix

    monkeypatch.setattr(prefix.running_non_null, "__defaults__", (*prefix.running_non_null.__defaults__[:-1], 20))
    row = lambda price: ("hot", "t", price, 1, 7)
    log = [("u", row(i if i % 9 else -i), row(i + 1), 10 * i, None) for i in range(1, 200)]
    log += [("d", row(200), None, 5000, None), ("c", None, row(1), 5001, None), ("c", None, row(1), 5002, None), ("u", None, None, 5003, None)]
    start = spark.createDataFrame([row(1)], schemas.AD_ORDERS)
    found = audit.change_log_breaks({"ad_orders": (start, spark.createDataFrame(log + log[:50], schemas.ORDER_CHANGES))}).collect()
    assert sorted(r.seq for r in found) == [10 * i for i in range(9, 200, 9)] + [5002]
    assert {(r.table_name, r.record_key) for r in found} == {("ad_orders", "hot")}


def test_daily_stock_of_few_listings(spark):
    """Made-up changes: one listing is sold and returns, one is deleted, and one change has the time of an earlier day."""
    row = lambda order_id, price, status: (order_id, "t", price, status, 7)
    at = lambda day: dt.datetime(2026, 3, day, 12)
    log = [
        ("u", row("a", 10, 1), row("a", 30, 1), 1, at(2)), ("u", row("a", 30, 1), row("a", 30, 5), 2, at(3)),
        ("u", row("a", 30, 5), row("a", 20, 1), 3, at(5)), ("d", row("b", 50, 1), None, 5, at(3)), ("u", row("b", 50, 1), row("b", 60, 1), 4, at(4)),
    ]
    start = spark.createDataFrame([row("a", 10, 1), row("b", 50, 1)], schemas.AD_ORDERS)
    vehicles = spark.createDataFrame([("a", 1), ("b", 1)], "OrderId string, MarketInfoId int")
    makes = spark.createDataFrame([(1, "Make")], "MarketInfoId int, ManufacturerText string")
    states = sales.daily_listing_states(start, spark.createDataFrame(log + log[:2], schemas.ORDER_CHANGES))
    found = sales.daily_market_stock(states, vehicles, makes).orderBy("day").collect()
    assert [(r.day.day, r.active_ads, r.new_ads, r.gone_ads, r.median_price) for r in found] == [
        (2, 2, 0, 0, 40.0), (3, 0, 0, 2, None), (5, 1, 1, 0, 20.0)
    ]
