"""Orders across sessions and sources: what users have yet to pay for, and which ads their orders follow."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.times import clock_seconds, valid_time
from shoplens.operators.ads import decode_lines
from shoplens.schemas import ACTION_COLUMNS

# An order can be credited to a click at most this long before it.
CREDIT_MS = 24 * 3_600_000
# Clicks and orders of a user meet within parts of the credit time, so that a busy user's are spread over many tasks.
CREDIT_PARTS = 4


def unpaid_orders(tracked: DataFrame, products: DataFrame) -> DataFrame:
    """Per user and product, the orders since the last payment for it, whatever their sessions.

    Actions delivered twice count once.  A product missing from the catalogue
    has a null name.
    """
    place = F.struct("action_time", "session_id", "action_seq")
    bought = (tracked.where(F.col("action").isin("order", "pay") & F.col("product_id").isNotNull())
              .dropDuplicates(["session_id", "action_seq"])
              .select("user_id", "product_id", "action", "action_time", place.alias("place")))
    of_product = Window.partitionBy("user_id", "product_id")
    paid = F.max(F.when(F.col("action") == "pay", F.col("place"))).over(of_product)
    open_orders = (bought.withColumn("paid", paid)
                   .where((F.col("action") == "order") & (F.col("paid").isNull() | (F.col("place") > F.col("paid"))))
                   .groupBy("user_id", "product_id")
                   .agg(F.max("action_time").alias("last_order_time"), F.count(F.lit(1)).alias("orders")))
    names = products.groupBy("product_id").agg(F.min("product_name").alias("product_name"))
    return open_orders.join(names, "product_id", "left").select(
        "user_id", "product_id", "last_order_time", "orders", "product_name")


def _ad_clicks(lines: DataFrame) -> DataFrame:
    """Clicks by known users on known ads; lines with the same value are one click."""
    return decode_lines(lines.select("value").distinct()).where("user_id is not null and ads_id is not null").select(
        "user_id", "ads_id", "ts")


def _order_times(actions: DataFrame, zone: str) -> DataFrame:
    """User and epoch milliseconds of each distinct order whose clock time, kept in ``zone``, is valid."""
    orders = actions.where(F.col("order_category_ids").isNotNull() & F.col("user_id").isNotNull()
                           & (F.coalesce("click_category_id", F.lit(-1)) == -1) & valid_time("action_time"))
    at = F.unix_millis(F.to_utc_timestamp(F.timestamp_seconds(clock_seconds("action_time")), zone))
    return orders.select(*ACTION_COLUMNS).distinct().select(F.col("user_id").cast("string").alias("user_id"), at.alias("ts"))


def ads_order_attribution(lines: DataFrame, actions: DataFrame, zone: str = "UTC") -> DataFrame:
    """Clicks per ad, and the orders whose user clicked it last in the 24 hours before.

    Of clicks in the same millisecond the smallest ad id as text counts.  An
    order looks first among the clicks in its own part of the day; failing
    that, it takes the latest click of the parts before, of which only one row
    for each user and part is kept.
    """
    clicks = _ad_clicks(lines)
    part_ms = CREDIT_MS // CREDIT_PARTS
    part = F.floor(F.col("ts") / part_ms)
    # At one time of one user, only the smallest ad id can be credited.
    latest = (clicks.where("ts is not null").groupBy("user_id", "ts").agg(F.min("ads_id").alias("ads_id"))
              .withColumn("part", part))
    orders = _order_times(actions, zone).withColumn("part", part)
    before = (latest.groupBy("user_id", "part").agg(F.max(F.struct("ts", "ads_id")).alias("click"))
              .select("user_id", F.explode(F.sequence(F.col("part") + 1, F.col("part") + CREDIT_PARTS)).alias("part"), "click")
              .groupBy("user_id", "part").agg(F.max("click").alias("earlier")))
    events = latest.select("user_id", "part", "ts", F.struct("ts", "ads_id").alias("click")).unionByName(
        orders, allowMissingColumns=True)
    so_far = Window.partitionBy("user_id", "part").orderBy("ts").rangeBetween(Window.unboundedPreceding, 0)
    credited = (events.withColumn("own", F.max("click").over(so_far)).where("click is null")
                .join(before, ["user_id", "part"], "left")
                .select("ts", F.coalesce("own", "earlier").alias("click"))
                .where(F.col("ts") - F.col("click.ts") <= CREDIT_MS)
                .groupBy("click.ads_id").agg(F.count(F.lit(1)).alias("orders")))
    counts = clicks.groupBy("ads_id").agg(F.count(F.lit(1)).alias("clicks"))
    found = F.coalesce("orders", F.lit(0))
    return counts.join(credited, "ads_id", "left").select(
        "ads_id", "clicks", found.alias("orders"), (found / F.col("clicks")).alias("order_rate"))


UNPAID_ORDERS_SQL = """
WITH actions AS (
  SELECT DISTINCT ON (session_id, action_seq) * FROM tracked_actions WHERE product_id IS NOT NULL),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY action_time, session_id, action_seq) AS n FROM actions),
names AS (SELECT product_id, min(product_name) AS product_name FROM product_info GROUP BY product_id)
SELECT o.user_id, o.product_id, max(o.action_time) AS last_order_time, count(*) AS orders,
       any_value(names.product_name) AS product_name
FROM numbered o LEFT JOIN names ON names.product_id = o.product_id
WHERE o.action = 'order' AND NOT EXISTS (
  SELECT 1 FROM numbered p WHERE p.action = 'pay' AND p.user_id IS NOT DISTINCT FROM o.user_id
    AND p.product_id = o.product_id AND p.n > o.n)
GROUP BY o.user_id, o.product_id
"""

ADS_ORDER_ATTRIBUTION_SQL = """
WITH lines AS (
  SELECT DISTINCT value, string_split(value, ',') AS f FROM ad_lines),
clicks AS (
  SELECT TRY_CAST(f[1] AS BIGINT) AS ts, f[4] AS user_id, f[5] AS ads_id FROM lines
  WHERE len(f) = 5 AND regexp_full_match(f[1], '-?[0-9]+') AND f[4] <> '' AND f[5] <> ''),
orders AS (
  SELECT row_number() OVER () AS n, CAST(user_id AS VARCHAR) AS user_id,
         epoch_ms(try_strptime(action_time, '%Y-%m-%d %H:%M:%S')) AS ts
  FROM (SELECT DISTINCT * FROM user_visit_action)
  WHERE order_category_ids IS NOT NULL AND coalesce(click_category_id, -1) = -1
    AND regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(action_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL),
credited AS (
  SELECT ads_id, count(*) AS orders FROM (
    SELECT n, c.ads_id, row_number() OVER (PARTITION BY n ORDER BY c.ts DESC, c.ads_id) AS place
    FROM orders o JOIN clicks c ON c.user_id = o.user_id AND c.ts BETWEEN o.ts - 86400000 AND o.ts)
  WHERE place = 1 GROUP BY ads_id)
SELECT ads_id, count(*) AS clicks, coalesce(any_value(orders), 0) AS orders,
       coalesce(any_value(orders), 0) / count(*) AS order_rate
FROM clicks LEFT JOIN credited USING (ads_id) GROUP BY ads_id
"""
