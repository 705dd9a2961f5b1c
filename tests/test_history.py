"""Ad versions against a plain replay of both logs, one position after the other."""

from collections import defaultdict

import pytest

from lotstream.plans import history
from lotstream.plans.ads import FULL_VEHICLES_SQL
from lotstream.plans.images import IMAGE_TOPIC_PARSE_SQL
from tests.oracle import DuckOracle

CHECKED = ["order_id", "vehicle_id", "seq", "until_seq", "price", "status_id", "images_urls", "images_count", "last_name", "year"]


def replay(folder: str) -> list[tuple]:
    """Applies the changes in order and lists the ads of each listing that a change concerns."""
    tables = DuckOracle(folder)
    rows = lambda sql: tables.rows(sql)[1]
    cars = defaultdict(list)
    for order_id, *car in rows(f"SELECT vehicle_order_id, vehicle_id, year FROM ({FULL_VEHICLES_SQL})"):
        cars[order_id].append(car)
    names = dict(rows("SELECT CustomerId, LastName FROM sellers"))
    listings = {row[0]: row[1:] for row in rows("SELECT OrderId, Price, StatusId, CustomerId FROM ad_orders")}
    images = {row[0]: row[1:] for row in rows("SELECT ImageId, OrderId, Priority, Url FROM ad_images")}
    held = defaultdict(dict)
    for image_id, (order_id, *image) in images.items():
        held[order_id][image_id] = image

    def ads(order_id):
        if order_id not in listings or not held[order_id] or listings[order_id][2] not in names:
            return []
        price, status, seller = listings[order_id]
        tags = [(priority, url.encode(), f"{url}_{priority}") for priority, url in held[order_id].values() if priority is not None and url is not None]
        text = ",".join(tag for *_, tag in sorted(tags)) if tags else None
        return [(car, price, status, text, len(tags), names[seller], year) for car, year in cars[order_id]]

    log = [(seq, "listing", op, b and b["OrderId"], a and (a["OrderId"], a["Price"], a["StatusId"], a["CustomerId"]))
           for seq, op, b, a in rows('SELECT DISTINCT ON (seq) seq, op, "before", "after" FROM order_changes')]
    log += [(seq, "image", op, b and b["ImageId"], a and (a["ImageId"], a["OrderId"], a["Priority"], a["Url"]))
            for seq, op, b, a in rows(f'SELECT DISTINCT ON (seq) seq, op, "before", "after" FROM ({IMAGE_TOPIC_PARSE_SQL})')]
    versions = defaultdict(list)
    for order_id in listings:
        versions[order_id].append((None, ads(order_id)))
    for seq, kind, op, old_key, after in sorted(log, key=lambda change: change[0]):
        key = after[0] if after is not None else old_key
        if key is None:
            continue
        if kind == "listing":
            listings.pop(key, None)
            if op != "d" and after is not None:
                listings[key] = after[1:]
            concerned = {key}
        else:
            before = images.pop(key, (None,))[0]
            held[before].pop(key, None)
            concerned = {before}
            if op != "d" and after is not None:
                images[key] = after[1:]
                held[after[1]][key] = after[2:]
                concerned.add(after[1])
        for order_id in concerned - {None}:
            versions[order_id].append((seq, ads(order_id)))
    out = []
    for order_id, states in versions.items():
        for (seq, found), (until, _) in zip(states, states[1:] + [(None, None)]):
            out += [(order_id, car, seq, until, *rest) for car, *rest in found]
    return out


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_versions_match_a_replay(spark, request, which):
    folder = request.getfixturevalue(which)
    versions = history.ad_version_history_job(spark, folder)
    assert versions.columns == history.HISTORY_COLUMNS and len(versions.columns) == 58
    found = sorted(map(tuple, versions.select(*CHECKED).collect()), key=repr)
    assert found == sorted(replay(folder), key=repr)


def test_cutting_busy_keys_changes_nothing(spark, sf_small, monkeypatch):
    from lotstream.operators import prefix

    whole = history.ad_version_history_job(spark, sf_small)
    monkeypatch.setattr(prefix.running_non_null, "__defaults__", (*prefix.running_non_null.__defaults__[:-1], 3))
    cut = history.ad_version_history_job(spark, sf_small)
    assert cut.exceptAll(whole).isEmpty() and whole.exceptAll(cut).isEmpty()


def test_graph_keeps_every_price_and_only_whole_rows(spark):
    columns = "manufacturer_text string, model_text string, site_token string, price int, year int, family_type_text string"
    rows = [("Kia", "Rio", "t", 10, 2020, "mini"), ("Kia", "Rio", "t", 9, 2020, "mini"), ("Kia", "Rio", "t", 10, 2020, "mini"),
            ("kia", "Rio", "t", 10, 2020, "mini"), ("Kia", None, "t", 8, 2020, "mini"), ("Kia", "Rio", "t", 7, 2020, None)]
    found = history.price_history_graph(spark.createDataFrame(rows, columns)).collect()
    assert sorted(map(tuple, found)) == sorted({row for row in rows if None not in row})


def test_merging_versions_again_adds_nothing(spark, sf_small):
    graph = history.graph_merge_job(spark, sf_small)
    elements = graph.drop("added_in_batch")
    whole = history.graph_elements(history.price_history_graph_job(spark, sf_small))
    assert graph.select("added_in_batch").distinct().count() == 2
    assert elements.exceptAll(whole).isEmpty() and whole.exceptAll(elements).isEmpty()


def test_closed_sellers_are_erased_and_no_others(spark, sf_small):
    tables = DuckOracle(sf_small)
    newest = """SELECT arg_max(op = 'd' OR "after" IS NULL, seq) AS gone, k FROM (
        SELECT *, CASE WHEN "after" IS NOT NULL THEN "after".CustomerId ELSE "before".CustomerId END AS k FROM seller_changes) GROUP BY k"""
    closed = {row[0] for row in tables.rows(f"SELECT k FROM ({newest}) WHERE gone AND k IS NOT NULL")[1]}
    whole, erased = history.ad_version_history_job(spark, sf_small), history.archive_erasure_job(spark, sf_small)
    personal = {"first_name", "last_name", "email", "profile_image"}
    expected = [
        tuple(None if name in personal and row.customer_id in closed else row[name] for name in whole.columns) for row in whole.collect()
    ]
    assert sorted(map(tuple, erased.collect()), key=repr) == sorted(expected, key=repr)
    assert closed & {row.customer_id for row in whole.collect()}


def test_versions_are_not_shuffled_again_for_sellers_and_vehicles(spark, sf_small, monkeypatch):
    monkeypatch.setattr(history, "_stored", lambda df, purpose: df)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = history.archive_erasure_job(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "Exchange hashpartitioning(order_id" in plan and "Exchange hashpartitioning(customer_id" not in plan
