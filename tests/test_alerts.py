"""Price-drop alerts: reference SQL on the tables and worked cases on rows built here."""

import datetime as dt

import pytest

from lotstream.plans import alerts
from tests.oracle import assert_same_rows

CASES = [
    (alerts.price_changes_job, alerts.PRICE_CHANGES_SQL),
    (alerts.price_trajectory_job, alerts.PRICE_TRAJECTORY_SQL),
    (alerts.price_drop_alerts_job, alerts.PRICE_DROP_ALERTS_SQL),
    (alerts.price_drop_alerts_strict_job, alerts.PRICE_DROP_ALERTS_STRICT_SQL),
    (alerts.alert_revisions_job, alerts.ALERT_REVISIONS_SQL),
    (alerts.cumulative_alert_windows_job, alerts.CUMULATIVE_ALERT_WINDOWS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_reference_sql(spark, oracle, request, job, sql, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), oracle(folder), sql)


def _changes(spark, prices_by_order, start=dt.datetime(2026, 3, 1)):
    """Price changes of listings whose successive prices are given (first one is the start)."""
    rows, seq = [], 0
    for order, prices in prices_by_order.items():
        for old, new in zip(prices, prices[1:]):
            seq += 1
            rows.append((order, old, new, seq, start + dt.timedelta(minutes=seq)))
    return spark.createDataFrame(rows, "order_id string, prev_price int, after_price int, seq bigint, ts timestamp")


WORKED = {
    "two_drops": ([100, 80, 60], True, True, 40),
    "ignored_second_rule": ([100, 80, 120], True, False, -20),
    "strict_second_drop": ([100, 80, 72], True, False, 28),
    "unchanged_update": ([100, 80, 80], True, False, 20),
    "truncation": ([300, 200, 100], True, True, 66),
    "strict_first_drop": ([100, 90, 50], False, False, None),
    "single_update": ([100, 50], False, False, None),
}


def test_worked_cases(spark):
    df = _changes(spark, {k: v[0] for k, v in WORKED.items()})
    traj = alerts.price_trajectory(df)
    loose = {r.order_id: r for r in alerts.price_drop_alerts(traj).collect()}
    strict = {r.order_id for r in alerts.price_drop_alerts(traj, strict=True).collect()}
    for name, (_, is_alert, is_strict, pct) in WORKED.items():
        assert (name in loose) == is_alert, name
        assert (name in strict) == is_strict, name
        if is_alert:
            assert loose[name].price_drop_percentage == pct, name


def test_revisions_withdraw_when_the_rule_stops_holding(spark):
    df = _changes(spark, {"o": [100, 80, 95, 94]})
    revs = alerts.alert_revisions(df).orderBy("seq").collect()
    # After 100->80 the old price 100 is not yet below 90; after 80->95 the old price 80 is.
    assert [(r.seq, r.last_price, r.price_drop_percentage) for r in revs] == [(2, 95, 5)]


def test_revisions_split_a_hot_listing_across_segments(spark):
    prices = [1000 - i for i in range(400)]
    df = _changes(spark, {"hot": prices, "cold": [100, 50, 40]})
    got = {(r.order_id, r.seq): r for r in alerts.alert_revisions(df).collect()}
    # Brute force over the same rows.
    rows = sorted(df.collect(), key=lambda r: r.seq)
    expected = {}
    for r in rows:
        seen = [x for x in rows if x.order_id == r.order_id and x.seq <= r.seq]
        first, prev, last = seen[0].prev_price, seen[-1].prev_price, seen[-1].after_price
        if prev < 0.9 * first:
            expected[(r.order_id, r.seq)] = (first, last, prev, int((first - last) * 100 / first))
    assert {k: (v.first_price, v.last_price, v.prev_price, v.price_drop_percentage) for k, v in got.items()} == expected


def test_cumulative_windows_worked_cases(spark):
    day = dt.datetime(2026, 3, 2)
    cases = {
        "a": [day + dt.timedelta(hours=1, minutes=30), day + dt.timedelta(hours=4, minutes=10)],
        "b": [day + dt.timedelta(hours=22)],
        "c": [day + dt.timedelta(hours=1, minutes=10), day + dt.timedelta(hours=1, minutes=50)],
        "d": [day + dt.timedelta(hours=23, minutes=30), day + dt.timedelta(days=1, minutes=30)],
    }
    rows = [(k, 1, 1, 1, t) for k, ts in cases.items() for t in ts]
    df = spark.createDataFrame(
        rows, "order_id string, last_price int, prev_price int, price_drop_percentage bigint, ts timestamp"
    )
    out = alerts.cumulative_alert_windows(df).collect()
    ends = {}
    for r in out:
        ends.setdefault(r.order_id, []).append(r.window_end)
    hours = {k: sorted((e - day).total_seconds() / 3600 for e in v) for k, v in ends.items()}
    assert hours["a"] == [2, 3, 4]
    assert hours["b"] == [23, 24]
    assert "c" not in hours
    assert hours["d"] == [24] + [24 + h for h in range(1, 25)]


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_price_drops_by_family(spark, oracle, request, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(alerts.price_drops_by_family_job(spark, folder), oracle(folder), alerts.PRICE_DROPS_BY_FAMILY_SQL)


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_alert_withdrawals(spark, oracle, request, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(alerts.alert_withdrawals_job(spark, folder), oracle(folder), alerts.ALERT_WITHDRAWALS_SQL)


def test_listing_id_comes_from_the_new_row_alone(spark):
    envelope = "op string, before struct<OrderId:string,Price:int>, after struct<OrderId:string,Price:int>, seq bigint, ts timestamp"
    log = spark.createDataFrame(
        [("u", ("a", 10), ("a", 8), 1, None), ("u", ("a", 8), (None, 7), 2, None), ("u", ("a", 8), None, 3, None), ("c", None, ("b", 5), 4, None)],
        envelope,
    )
    found = sorted(alerts.price_changes(log).collect(), key=lambda r: r.seq)
    assert [(r.order_id, r.prev_price, r.after_price) for r in found] == [("a", 10, 8), (None, 8, 7), (None, 8, None)]
