"""Generic operators against brute-force versions on generated rows (hot keys, nulls, replays)."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lotstream import schemas
from lotstream.operators import changes
from lotstream.operators.cumulative import cumulative_windows
from lotstream.operators.prefix import SEGMENT, SEGMENTS, running_non_null, segment_rows
from pyspark.sql import functions as F

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
KEYS = st.sampled_from(["hot", "hot", "hot", "a", "b", None])


@st.composite
def change_logs(draw):
    """Made-up listing change logs: ops c/u/d, unique positions, replays, arbitrary file order."""
    n = draw(st.integers(1, 40))
    rows = []
    for seq in range(1, n + 1):
        key = draw(KEYS)
        op = draw(st.sampled_from(["c", "u", "u", "d"]))
        price = draw(st.one_of(st.none(), st.integers(1, 500)))
        image = None if key is None else (key, "tok", price, 1, 7)
        before = image if op in ("u", "d") and draw(st.booleans()) else None
        after = image if op in ("c", "u") and draw(st.integers(0, 9)) else None
        rows.append((op, before, after, seq, None))
    replays = draw(st.lists(st.sampled_from(rows), max_size=6))
    return draw(st.permutations(rows + replays))


def brute_latest(snapshot, log):
    state = {r[0]: r for r in snapshot}
    best = {}
    for op, before, after, seq, _ in log:
        key = after[0] if after is not None else (before[0] if before is not None else None)
        if key is None:
            continue
        if key not in best or seq > best[key][0]:
            best[key] = (seq, op, after)
    for key, (_, op, after) in best.items():
        if op == "d" or after is None:
            state.pop(key, None)
        else:
            state[key] = after
    return sorted(state.values(), key=repr)


@SETTINGS
@given(log=change_logs(), snapshot_keys=st.lists(st.sampled_from(["hot", "a", "c"]), unique=True))
def test_latest_state_matches_brute_force(spark, log, snapshot_keys):
    snapshot = [(k, "start", 1, 1, 1) for k in snapshot_keys]
    snap_df = spark.createDataFrame(snapshot, schemas.AD_ORDERS)
    log_df = spark.createDataFrame(log, schemas.ORDER_CHANGES)
    got = changes.latest_state(snap_df, log_df, "OrderId", schemas.AD_ORDERS.fieldNames()).collect()
    assert sorted((tuple(r) for r in got), key=repr) == brute_latest(snapshot, log)


@st.composite
def keyed_series(draw):
    n = draw(st.integers(1, 60))
    rows = []
    for seq in draw(st.permutations(list(range(n)))):
        rows.append((draw(st.sampled_from(["hot", "hot", "x", "y"])), seq,
                     draw(st.one_of(st.none(), st.integers(0, 9))), draw(st.one_of(st.none(), st.integers(0, 9)))))
    return rows


@SETTINGS
@given(rows=keyed_series(), most=st.integers(1, 30))
def test_running_non_null_matches_brute_force(spark, rows, most):
    df = spark.createDataFrame(rows, "k string, seq int, a int, b int")
    running = running_non_null(df, "k", "seq", ["a"], ["a", "b"], ["b"], following="next", number="i", rows=most)
    got = {(r.k, r.seq): (r.first_a, r.last_a, r.last_b, r.previous_b, r.next, r.i) for r in running.collect()}
    expected = {}
    for k, seq, _, _ in rows:
        seen = sorted((r for r in rows if r[0] == k and r[1] <= seq), key=lambda r: r[1])
        a = [r[2] for r in seen if r[2] is not None]
        b = [r[3] for r in seen if r[3] is not None]
        later = [r[1] for r in rows if r[0] == k and r[1] > seq]
        expected[(k, seq)] = (
            a[0] if a else None, a[-1] if a else None, b[-1] if b else None, seen[-2][3] if len(seen) > 1 else None, min(later, default=None), len(seen)
        )
    assert got == expected


@SETTINGS
@given(
    events=st.lists(
        st.tuples(st.sampled_from(["hot", "hot", "p", "q"]), st.integers(0, 3 * 24 * 60 - 1),
                  st.one_of(st.none(), st.integers(-5, 5))),
        min_size=1, max_size=40,
    )
)
def test_cumulative_windows_match_brute_force(spark, events):
    start = dt.datetime(2026, 3, 1)
    rows = [(k, start + dt.timedelta(minutes=m), v) for k, m, v in events]
    df = spark.createDataFrame(rows, "k string, ts timestamp, v int")
    got = {
        (r.k, r.window_end): (r.v, r.n)
        for r in cumulative_windows(df.withColumn("n", F.lit(1)), ["k"], "ts", ["v", "n"], 3600, 86400).collect()
    }
    expected = {}
    for k, ts, _ in rows:
        day = dt.datetime(ts.year, ts.month, ts.day)
        first_step = int((ts - day).total_seconds() // 3600)
        for step in range(first_step + 1, 25):
            end = day + dt.timedelta(hours=step)
            inside = [r for r in rows if r[0] == k and day <= r[1] < end]
            values = [r[2] for r in inside if r[2] is not None]
            expected[(k, end)] = (sum(values) if values else None, len(inside))
    assert got == expected


def test_segments_of_a_hot_key_are_bounded(spark):
    # Positions far apart, as log positions are, and most of them in one burst.
    hot = [("hot", i * 10**9 if i < 500 else 10**15 + i) for i in range(3000)]
    rows = hot + [(f"k{i % 500}", i) for i in range(6000)]
    staged = segment_rows(spark.createDataFrame(rows, "k string, seq long"), "k", "seq", rows=400)
    sizes = {(r.k, r[SEGMENT]): r["count"] for r in staged.groupBy("k", SEGMENT).count().collect()}
    assert sum(sizes.values()) == len(rows)
    assert max(size for (key, _), size in sizes.items() if key == "hot") <= 2 * len(hot) / SEGMENTS
    assert all(segment is None for key, segment in sizes if key != "hot")


def test_rows_of_small_keys_are_shuffled_once(spark):
    df = spark.createDataFrame([("a", 1, 5), ("a", 2, None), ("b", 1, 7)], "k string, seq long, v int")
    running = running_non_null(df, "k", "seq", last=["v"], following="next")
    plan = running._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Join" not in plan
