"""How long ads take to sell, and how the stock of ads changes from day to day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotstream.functions.labels import ACTIVE_STATUS
from lotstream.operators import changes
from lotstream.operators.prefix import running_non_null
from lotstream.session import new_work_folder
from lotstream.sources.tables import Marketplace

SOLD_STATUS = 5


def active_stretches(orders: DataFrame, log: DataFrame) -> DataFrame:
    """Each stretch of time in which a listing was active, from the change that made it so: ``OrderId``, ``days``, ``is_sold``.

    ``days`` are whole days until the change that ended the stretch, or until the last change of the log if none did.
    Listings that were active before the log have no stretch until they become active again.
    """
    status = F.when(F.col("op") != "d", F.col("after.StatusId"))
    active = lambda column: F.coalesce(column == ACTIVE_STATUS, F.lit(False)).alias("active")
    changed = log.select(changes.change_key("OrderId").alias("OrderId"), "seq", "ts", status.alias("status"), active(status))
    start = orders.select(
        "OrderId", F.lit(-1).cast("long").alias("seq"), F.lit(None).cast("timestamp").alias("ts"),
        F.lit(None).cast("int").alias("status"), active(F.col("StatusId")),
    )
    states = start.unionByName(changed.dropDuplicates(["seq"])).where("OrderId is not null")
    turns = running_non_null(states, "OrderId", "seq", previous=["active"]).where(
        (F.col("seq") != -1) & (F.col("active") != F.coalesce("previous_active", F.lit(False)))
    )
    path = new_work_folder(log.sparkSession, "activity") + "/turns"
    turns.drop("previous_active").write.parquet(path)
    turns = running_non_null(log.sparkSession.read.parquet(path), "OrderId", "seq", previous=["ts"], following="next")
    # Turns of one listing alternate, so what a change ends began with the turn before it.
    ended = turns.where("not active and previous_ts is not null").select(
        "OrderId", F.col("previous_ts").alias("begin"), F.col("ts").alias("end"), F.coalesce(F.col("status") == SOLD_STATUS, F.lit(False)).alias("is_sold")
    )
    open_ = turns.where("active and next is null").crossJoin(F.broadcast(log.agg(F.max("ts").alias("end")))).select(
        "OrderId", F.col("ts").alias("begin"), "end", F.lit(False).alias("is_sold")
    )
    days = F.floor((F.unix_micros("end") - F.unix_micros("begin")) / F.lit(86_400_000_000)).cast("int")
    return ended.unionByName(open_).select("OrderId", days.alias("days"), "is_sold")


def days_to_sell(stretches: DataFrame, vehicles: DataFrame, market_info: DataFrame) -> DataFrame:
    """Per vehicle family and number of days after which something sold, the share still unsold then.

    Stretches that ended otherwise, or still last, count as unsold for as long as they were seen (the Kaplan-Meier estimate).
    Stretches are counted by family and days first, so later steps hold one row for each.
    """
    cars = vehicles.select("OrderId", "MarketInfoId").join(market_info.select("MarketInfoId", "FamilyTypeId"), "MarketInfoId")
    counted = stretches.join(cars, "OrderId").groupBy(F.col("FamilyTypeId").alias("family_type_id"), "days").agg(
        F.count("*").alias("n"), F.count_if("is_sold").alias("sold")
    )
    by_days = Window.partitionBy("family_type_id").orderBy("days")
    at_risk = F.sum("n").over(by_days.rowsBetween(0, Window.unboundedFollowing))
    sold = counted.withColumn("at_risk", at_risk).where("sold > 0")
    share = F.product(1 - F.col("sold") / F.col("at_risk")).over(by_days.rowsBetween(Window.unboundedPreceding, 0))
    return sold.select("family_type_id", "days", "at_risk", "sold", share.alias("unsold_share"))


def days_to_sell_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per vehicle family, how many ads are still unsold after so many days, fair to those that haven't sold yet."""
    m = Marketplace(spark, folder)
    return days_to_sell(active_stretches(m.ad_orders, m.order_changes), m.vehicles, m.market_info)


def daily_listing_states(orders: DataFrame, log: DataFrame) -> DataFrame:
    """The state in which each listing ended a day, for days that changed it: ``OrderId``, ``day``, ``until``, ``price``, ``active``, ``was_active``.

    The state lasts up to the day before ``until``. That of the start table stands on the day before the first change of the log. A
    change counts from the day of its time on, unless a later one of the log was made on an earlier day. Changes without a time don't count.
    """
    day = F.to_date("ts")
    days = log.agg(F.min(day).alias("first"), F.max(day).alias("last")).where("first is not null")
    state = lambda row, exists: F.struct(
        F.coalesce(exists & (row("StatusId") == ACTIVE_STATUS), F.lit(False)).alias("active"), row("Price").alias("price")
    ).alias("state")
    start = orders.crossJoin(F.broadcast(days)).select(
        "OrderId", F.date_sub("first", 1).alias("day"), F.lit(-(2**63)).alias("seq"), state(F.col, F.lit(True))
    )
    changed = log.where("ts is not null").select(
        changes.change_key("OrderId").alias("OrderId"), day.alias("day"), "seq", state(lambda name: F.col(f"after.{name}"), F.col("op") != "d")
    )
    # Once each day has one row, a listing has no more rows than the log has days, however often it changed.
    ends = start.unionByName(changed).where("OrderId is not null").groupBy("OrderId", "day").agg(
        F.max("seq").alias("seq"), F.max_by("state", "seq").alias("state")
    )
    by_day = Window.partitionBy("OrderId").orderBy("day")
    latest = F.max("seq").over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    lasting = ends.withColumn("latest", latest).where("latest is null or seq > latest")
    return lasting.crossJoin(F.broadcast(days)).select(
        "OrderId", "day", F.coalesce(F.lead("day").over(by_day), F.date_add("last", 1)).alias("until"), "state.price", "state.active",
        F.coalesce(F.lag("state.active").over(by_day), F.lit(False)).alias("was_active"), "first",
    )


def daily_market_stock(states: DataFrame, vehicles: DataFrame, market_info: DataFrame) -> DataFrame:
    """Per day and manufacturer, the active ads, those that came and went since the day before, and the median price.

    Each vehicle of a listing is an ad. Ads that have the same price over the same days are counted before they are spread over days.
    """
    cars = vehicles.select("OrderId", "MarketInfoId").join(
        market_info.select("MarketInfoId", F.col("ManufacturerText").alias("manufacturer")), "MarketInfoId"
    )
    ads = states.join(cars, "OrderId")
    none = F.lit(0).cast("long")
    stretches = ads.where("active").groupBy("manufacturer", "price", F.greatest("day", "first").alias("begin"), "until").agg(F.count("*").alias("n"))
    stock = stretches.where("begin < until").select(
        F.explode(F.sequence("begin", F.date_sub("until", 1))).alias("day"), "manufacturer", "price", "n", none.alias("came"), none.alias("went")
    )
    turns = ads.where("day >= first and active != was_active").groupBy("day", "manufacturer").agg(
        F.count_if("active").alias("came"), F.count_if("was_active").alias("went")
    ).select("day", "manufacturer", F.lit(None).cast("int").alias("price"), none.alias("n"), "came", "went")
    return stock.unionByName(turns).groupBy("day", "manufacturer").agg(
        F.sum("n").alias("active_ads"), F.sum("came").alias("new_ads"), F.sum("went").alias("gone_ads"),
        F.percentile("price", 0.5, F.col("n")).alias("median_price"),
    )


def daily_market_stock_job(spark: SparkSession, folder: str) -> DataFrame:
    """For each day of the change log and each make: how many ads were active, how many came and went, and the typical price."""
    m = Marketplace(spark, folder)
    return daily_market_stock(daily_listing_states(m.ad_orders, m.order_changes), m.vehicles, m.market_info)


# Reference SQL (DuckDB, over views named like the tables) stating what the jobs return.

DAYS_TO_SELL_SQL = """
WITH s AS (
  SELECT OrderId, -1 AS seq, NULL AS ts, StatusId AS status FROM ad_orders
  UNION ALL
  SELECT CASE WHEN "after" IS NOT NULL THEN "after".OrderId ELSE "before".OrderId END, seq, ts,
         CASE WHEN op <> 'd' THEN "after".StatusId END
  FROM (SELECT DISTINCT ON (seq) * FROM order_changes)),
p AS (
  SELECT *, coalesce(status = 1, false) AS active,
         coalesce(lag(status) OVER (PARTITION BY OrderId ORDER BY seq) = 1, false) AS was_active
  FROM s WHERE OrderId IS NOT NULL),
t AS (
  SELECT *, lead(ts) OVER w AS end_ts, lead(status) OVER w AS end_status
  FROM p WHERE seq <> -1 AND active <> was_active WINDOW w AS (PARTITION BY OrderId ORDER BY seq)),
d AS MATERIALIZED (
  SELECT OrderId, coalesce(end_status = 5, false) AS is_sold,
         CAST(floor(epoch_us(coalesce(end_ts, (SELECT max(ts) FROM order_changes)) - ts) / 86400000000) AS INTEGER) AS days
  FROM t WHERE active),
f AS MATERIALIZED (
  SELECT m.FamilyTypeId AS family_type_id, days, is_sold
  FROM d JOIN vehicles v ON d.OrderId = v.OrderId JOIN market_info m ON v.MarketInfoId = m.MarketInfoId),
c AS (
  SELECT family_type_id, days, count(*) AS n, count(*) FILTER (WHERE is_sold) AS sold FROM f GROUP BY family_type_id, days),
g AS (
  SELECT *, CAST(sum(n) OVER (PARTITION BY family_type_id ORDER BY days DESC) AS BIGINT) AS at_risk FROM c)
SELECT family_type_id, days, at_risk, sold,
       product(1 - sold / at_risk) OVER (PARTITION BY family_type_id ORDER BY days) AS unsold_share
FROM g WHERE sold > 0
"""

DAILY_MARKET_STOCK_SQL = """
WITH b AS (SELECT CAST(min(ts) AS DATE) AS first, CAST(max(ts) AS DATE) AS last FROM order_changes),
d AS (SELECT CAST(unnest(generate_series(first - 1, last, INTERVAL 1 DAY)) AS DATE) AS day FROM b),
c AS (
  SELECT CASE WHEN "after" IS NOT NULL THEN "after".OrderId ELSE "before".OrderId END AS OrderId, seq, CAST(ts AS DATE) AS since,
         coalesce(op <> 'd' AND "after".StatusId = 1, false) AS active, "after".Price AS price
  FROM (SELECT DISTINCT ON (seq) * FROM order_changes) WHERE ts IS NOT NULL
  UNION ALL
  SELECT OrderId, -1, DATE '0001-01-01', coalesce(StatusId = 1, false), Price FROM ad_orders),
s AS (
  SELECT day, OrderId, arg_max(active, seq) AS active, arg_max({'p': price}, seq).p AS price
  FROM d JOIN c ON since <= day WHERE OrderId IS NOT NULL GROUP BY day, OrderId),
a AS (
  SELECT s.day, m.ManufacturerText AS manufacturer, s.active, coalesce(y.active, false) AS was_active, s.price
  FROM s LEFT JOIN s y ON y.OrderId = s.OrderId AND y.day = s.day - 1
  JOIN vehicles v ON v.OrderId = s.OrderId JOIN market_info m ON m.MarketInfoId = v.MarketInfoId)
SELECT day, manufacturer, count(*) FILTER (WHERE active) AS active_ads, count(*) FILTER (WHERE active AND NOT was_active) AS new_ads,
       count(*) FILTER (WHERE was_active AND NOT active) AS gone_ads, median(price) FILTER (WHERE active) AS median_price
FROM a WHERE (active OR was_active) AND day >= (SELECT first FROM b) GROUP BY day, manufacturer
"""
