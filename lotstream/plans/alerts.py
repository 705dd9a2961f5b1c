"""Price-drop alerts over the listings change log.

price_changes -> price_trajectory -> price_drop_alerts (strict variant)
             \\-> alert_revisions -> cumulative_alert_windows

Order is always the log position ``seq``, never arrival order or commit time, so late and
replayed deliveries give the same answers. Rule of an alert: the last old price fell below nine
tenths of the first old price, compared exactly in decimal. The strict rule also requires the
last new price to be below nine tenths of the last old price. The drop percentage is
``(first - last) * 100 / first`` in 64-bit integers, truncated toward zero; it may be negative.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotstream.operators import changes
from lotstream.operators.cumulative import cumulative_windows
from lotstream.operators.prefix import running_non_null
from lotstream.plans.ads import FULL_ADS_SQL, full_ads_of
from lotstream.sources.tables import Marketplace

RATIO = Decimal("0.9")
HOUR = 3600
DAY = 24 * HOUR

ALERT_COLUMNS = ["order_id", "first_price", "last_price", "prev_price", "price_drop_percentage"]


def price_updates(order_changes: DataFrame) -> DataFrame:
    """Every delivered update's listing id, old price and new price, with its position and time.

    An update without a new row, or whose new row has no id, has none. Replayed deliveries stay in; the
    per-listing aggregates below are unaffected by them.
    """
    return order_changes.where(F.col("op") == "u").select(
        F.col("after.OrderId").alias("order_id"),
        F.col("before.Price").alias("prev_price"),
        F.col("after.Price").alias("after_price"),
        "seq",
        "ts",
    )


def price_changes(order_changes: DataFrame) -> DataFrame:
    """Each distinct update's listing id, old price and new price, with its position and time.

    Updates are narrowed to five flat columns before the replays are dropped, so the dedup
    shuffles only those columns and aggregates by hash.
    """
    return changes.dedup_changes(price_updates(order_changes))


def price_trajectory(changes_df: DataFrame) -> DataFrame:
    """Per listing: first old price, last old price and last new price over its updates.

    ``min_by``/``max_by`` skip rows whose ordering is null, so ordering by ``seq`` only where
    the value is present picks the first and last non-null values. Both aggregate map-side.
    """
    def where_present(c: str) -> Column:
        return F.when(F.col(c).isNotNull(), F.col("seq"))

    return (
        changes_df.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.min_by("prev_price", where_present("prev_price")).alias("first_price"),
            F.max_by("after_price", where_present("after_price")).alias("last_price"),
            F.max_by("prev_price", where_present("prev_price")).alias("prev_price"),
        )
    )


def drop_percentage(first: str, last: str) -> Column:
    """``(first - last) * 100`` divided by ``first`` in 64-bit integers, truncated toward zero.

    Null when ``first`` is 0 or either price is null.
    """
    return F.expr(
        f"(CAST({first} AS BIGINT) - CAST({last} AS BIGINT)) * 100 div NULLIF(CAST({first} AS BIGINT), 0)"
    )


def is_alert(first: Column, prev: Column) -> Column:
    """The effective rule: the last old price fell below nine tenths of the first."""
    return F.coalesce(prev < F.lit(RATIO) * first, F.lit(False))


def is_strict_alert(first: Column, last: Column, prev: Column) -> Column:
    """The two-part rule: also a further drop of the new price below nine tenths of the old."""
    return is_alert(first, prev) & F.coalesce(last < F.lit(RATIO) * prev, F.lit(False))


def with_alert_values(trajectory: DataFrame) -> DataFrame:
    return trajectory.withColumn(
        "price_drop_percentage", drop_percentage("first_price", "last_price")
    )


def price_drop_alerts(trajectory: DataFrame, strict: bool = False) -> DataFrame:
    rule = (
        is_strict_alert(F.col("first_price"), F.col("last_price"), F.col("prev_price"))
        if strict
        else is_alert(F.col("first_price"), F.col("prev_price"))
    )
    return with_alert_values(trajectory).where(rule).select(*ALERT_COLUMNS)


def alert_revisions(changes_df: DataFrame) -> DataFrame:
    """Every state of the alert as updates arrive: the trajectory as of each update, if alerting.

    The running first and last values come from :func:`running_non_null`, which splits a hot
    listing across balanced segments instead of sorting it in one task.
    """
    running = running_non_null(
        changes_df.where(F.col("order_id").isNotNull()),
        key="order_id",
        order="seq",
        first=["prev_price"],
        last=["prev_price", "after_price"],
    )
    states = running.select(
        "order_id",
        "seq",
        "ts",
        F.col("first_prev_price").alias("first_price"),
        F.col("last_after_price").alias("last_price"),
        F.col("last_prev_price").alias("prev_price"),
    )
    return (
        with_alert_values(states)
        .where(is_alert(F.col("first_price"), F.col("prev_price")))
        .select("order_id", "seq", "ts", *ALERT_COLUMNS[1:])
    )


WINDOW_MEASURES = ["last_price", "prev_price", "price_drop_percentage"]


def cumulative_alert_windows(revisions: DataFrame, step_seconds: int = HOUR, size_seconds: int = DAY) -> DataFrame:
    """Per listing, sums of alert revisions over day windows growing by ``step_seconds``.

    Keeps the windows in which exactly one revision has a non-null last price.
    """
    return cumulative_windows(
        revisions,
        keys=["order_id"],
        ts="ts",
        measures=WINDOW_MEASURES,
        step_seconds=step_seconds,
        size_seconds=size_seconds,
        keep=F.col("n_last_price") == 1,
    )


def price_drops_by_family(alerts: DataFrame, ads: DataFrame) -> DataFrame:
    """Current alerts per vehicle family: distinct alerting listings and their mean drop."""
    families = ads.select("order_id", "family_type_text").distinct()
    per_listing = alerts.select("order_id", "price_drop_percentage").join(families, "order_id")
    return per_listing.groupBy("family_type_text").agg(
        F.count_distinct("order_id").alias("alerts"),
        F.avg("price_drop_percentage").alias("mean_drop"),
    )


def alert_withdrawals(revisions: DataFrame, trajectory: DataFrame) -> DataFrame:
    """Listings that alerted at some revision but whose trajectory over the whole log does not.

    Carries the position and time of the last alerting revision and the final prices.
    """
    last_alert = revisions.groupBy("order_id").agg(
        F.max("seq").alias("last_alert_seq"), F.max_by("ts", "seq").alias("last_alert_ts")
    )
    final = with_alert_values(trajectory).where(~is_alert(F.col("first_price"), F.col("prev_price")))
    return last_alert.join(final, "order_id").select(
        "order_id", "last_alert_seq", "last_alert_ts", *ALERT_COLUMNS[1:]
    )


# Jobs over a folder of marketplace tables.

def _changes(spark: SparkSession, folder: str) -> DataFrame:
    return price_changes(Marketplace(spark, folder).order_changes)


def _updates(spark: SparkSession, folder: str) -> DataFrame:
    return price_updates(Marketplace(spark, folder).order_changes)


def price_changes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct listing update's old and new price."""
    return _changes(spark, folder)


def price_trajectory_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per listing, the first old price, last old price and last new price over its updates."""
    return price_trajectory(_updates(spark, folder))


def price_drop_alerts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Listings whose last old price fell below nine tenths of the first."""
    return price_drop_alerts(price_trajectory(_updates(spark, folder)))


def price_drop_alerts_strict_job(spark: SparkSession, folder: str) -> DataFrame:
    """Price-drop alerts under the two-part rule."""
    return price_drop_alerts(price_trajectory(_updates(spark, folder)), strict=True)


def alert_revisions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every state of a listing's price-drop alert as its updates arrive, when it alerts."""
    return alert_revisions(_changes(spark, folder))


def cumulative_alert_windows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per listing, alert sums over day windows growing hour by hour, where exactly one alert falls."""
    return cumulative_alert_windows(alert_revisions(_changes(spark, folder)))


def alert_withdrawals_job(spark: SparkSession, folder: str) -> DataFrame:
    """Listings whose alert held at some update but not over the whole change log."""
    return alert_withdrawals(alert_revisions(_changes(spark, folder)), price_trajectory(_updates(spark, folder)))


def price_drops_by_family_job(spark: SparkSession, folder: str) -> DataFrame:
    """Current price-drop alerts and their mean drop per vehicle family."""
    alerts = price_drop_alerts(price_trajectory(_updates(spark, folder)))
    ads = full_ads_of(Marketplace(spark, folder), alerts.select("order_id"))
    return price_drops_by_family(alerts, ads)


# Reference SQL (DuckDB, over views named like the tables) stating what each job returns.

PRICE_CHANGES_SQL = """
WITH ch AS MATERIALIZED (SELECT DISTINCT ON (seq) * FROM order_changes)
SELECT "after".OrderId AS order_id, "before".Price AS prev_price,
       "after".Price AS after_price, seq, ts
FROM ch WHERE op = 'u'
"""

PRICE_TRAJECTORY_SQL = f"""
WITH pc AS MATERIALIZED ({PRICE_CHANGES_SQL})
SELECT order_id,
       arg_min(prev_price, seq) FILTER (WHERE prev_price IS NOT NULL) AS first_price,
       arg_max(after_price, seq) FILTER (WHERE after_price IS NOT NULL) AS last_price,
       arg_max(prev_price, seq) FILTER (WHERE prev_price IS NOT NULL) AS prev_price
FROM pc WHERE order_id IS NOT NULL GROUP BY order_id
"""

_PERCENTAGE = "(CAST(first_price AS BIGINT) - last_price) * 100 // NULLIF(CAST(first_price AS BIGINT), 0)"

PRICE_DROP_ALERTS_SQL = f"""
WITH t AS MATERIALIZED ({PRICE_TRAJECTORY_SQL})
SELECT order_id, first_price, last_price, prev_price, {_PERCENTAGE} AS price_drop_percentage
FROM t WHERE prev_price < 0.9 * first_price
"""

PRICE_DROP_ALERTS_STRICT_SQL = f"""
WITH a AS MATERIALIZED ({PRICE_DROP_ALERTS_SQL})
SELECT * FROM a WHERE last_price < 0.9 * prev_price
"""

ALERT_REVISIONS_SQL = f"""
WITH pc AS MATERIALIZED ({PRICE_CHANGES_SQL}),
r AS MATERIALIZED (
  SELECT order_id, seq, ts,
    first_value(prev_price IGNORE NULLS) OVER w AS first_price,
    last_value(after_price IGNORE NULLS) OVER w AS last_price,
    last_value(prev_price IGNORE NULLS) OVER w AS prev_price
  FROM pc WHERE order_id IS NOT NULL
  WINDOW w AS (PARTITION BY order_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT order_id, seq, ts, first_price, last_price, prev_price, {_PERCENTAGE} AS price_drop_percentage
FROM r WHERE prev_price < 0.9 * first_price
"""

# Brute force: every (revision, window) pair, then the windows holding exactly one last price.
CUMULATIVE_ALERT_WINDOWS_SQL = f"""
WITH a AS MATERIALIZED ({ALERT_REVISIONS_SQL}),
u AS MATERIALIZED (SELECT *, ts AT TIME ZONE 'UTC' AS ts_utc FROM a),
d AS MATERIALIZED (
  SELECT *, date_trunc('day', ts_utc) AS day_start,
         CAST(floor(epoch_us(ts_utc - date_trunc('day', ts_utc)) / 3600000000) AS INTEGER) AS h FROM u),
k AS (SELECT range AS k FROM range(1, 25)),
pairs AS MATERIALIZED (SELECT d.*, k.k FROM d JOIN k ON d.h < k.k)
SELECT order_id,
       CAST(sum(last_price) AS BIGINT) AS last_price,
       CAST(sum(prev_price) AS BIGINT) AS prev_price,
       CAST(sum(price_drop_percentage) AS BIGINT) AS price_drop_percentage,
       day_start AT TIME ZONE 'UTC' AS window_start,
       (day_start + k * INTERVAL 1 HOUR) AT TIME ZONE 'UTC' AS window_end
FROM pairs
GROUP BY order_id, day_start, k
HAVING count(last_price) = 1
"""

PRICE_DROPS_BY_FAMILY_SQL = f"""
WITH a AS MATERIALIZED ({PRICE_DROP_ALERTS_SQL}),
f AS MATERIALIZED (SELECT DISTINCT order_id, family_type_text FROM ({FULL_ADS_SQL}))
SELECT f.family_type_text, count(DISTINCT a.order_id) AS alerts,
       avg(a.price_drop_percentage) AS mean_drop
FROM a JOIN f ON a.order_id = f.order_id
GROUP BY f.family_type_text
"""

ALERT_WITHDRAWALS_SQL = f"""
WITH r AS MATERIALIZED ({ALERT_REVISIONS_SQL}),
t AS MATERIALIZED ({PRICE_TRAJECTORY_SQL}),
last_alert AS (SELECT order_id, max(seq) AS last_alert_seq, arg_max(ts, seq) AS last_alert_ts
               FROM r GROUP BY order_id)
SELECT l.order_id, l.last_alert_seq, l.last_alert_ts, t.first_price, t.last_price, t.prev_price,
       (CAST(t.first_price AS BIGINT) - t.last_price) * 100 // NULLIF(CAST(t.first_price AS BIGINT), 0)
         AS price_drop_percentage
FROM last_alert l JOIN t ON l.order_id = t.order_id
WHERE NOT coalesce(t.prev_price < 0.9 * t.first_price, false)
"""
