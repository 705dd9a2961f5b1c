"""The enrichment chain against its reference SQL."""

import pytest

from lotstream.plans import ads
from tests.oracle import assert_same_rows

CASES = [
    (ads.image_rollup_job, ads.IMAGE_ROLLUP_SQL),
    (ads.orders_with_images_job, ads.ORDERS_WITH_IMAGES_SQL),
    (ads.full_orders_job, ads.FULL_ORDERS_SQL),
    (ads.full_vehicles_job, ads.FULL_VEHICLES_SQL),
    (ads.full_ads_job, ads.FULL_ADS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_reference_sql(spark, oracle, request, job, sql, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), oracle(folder), sql)


def test_full_ads_has_56_columns(spark, sf_small):
    assert len(ads.full_ads_job(spark, sf_small).columns) == 56


def test_image_rollup_orders_by_priority_then_url(spark):
    images = spark.createDataFrame(
        [("i1", "o1", 2, "b"), ("i2", "o1", 10, "a"), ("i3", "o1", 3, None), ("i4", "o2", None, "x"),
         ("i5", None, 1, "y")],
        "ImageId string, OrderId string, Priority int, Url string",
    )
    rows = {r.images_order_id: r for r in ads.image_rollup(images).collect()}
    assert rows["o1"].images_count == 2 and rows["o1"].images_urls == "b_2,a_10"
    assert rows["o2"].images_count == 0 and rows["o2"].images_urls is None
    assert set(rows) == {"o1", "o2"}


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_full_ad_upserts(spark, oracle, request, which):
    from lotstream.plans import current

    folder = request.getfixturevalue(which)
    assert_same_rows(current.full_ad_upserts_job(spark, folder), oracle(folder), current.FULL_AD_UPSERTS_SQL)


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_seller_inventory(spark, oracle, request, which):
    from lotstream.plans import current

    folder = request.getfixturevalue(which)
    assert_same_rows(current.seller_inventory_job(spark, folder), oracle(folder), current.SELLER_INVENTORY_SQL)


def test_sellers_are_sent_unless_they_are_very_many(spark, monkeypatch):
    from lotstream.plans import ads

    planned = lambda: ads.sent_if_few(spark.range(3).toDF("CustomerId"))._jdf.queryExecution().logical().toString()
    assert "broadcast" in planned()
    monkeypatch.setattr(ads, "MOST_SENT", 2)
    assert "broadcast" not in planned()
