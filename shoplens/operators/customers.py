"""Who uses the shop: paying customers by how recently and how often they pay, and crawlers by their pace."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.actions import PAY, action_kind
from shoplens.functions.times import clock_seconds, valid_time
from shoplens.operators.running import ranked
from shoplens.schemas import ACTION_COLUMNS

PACE_SECONDS = 3600


def payments(actions: DataFrame, tracked: DataFrame, zone: str = "UTC") -> DataFrame:
    """(user_id, paid_at) of each payment on the web and in the app, ones delivered twice counted once.

    The web log's clock times are those of ``zone``; invalid ones are left out.
    """
    web = (actions.where((action_kind() == PAY) & valid_time("action_time")).select(*ACTION_COLUMNS).distinct()
           .select("user_id", F.to_utc_timestamp(F.timestamp_seconds(clock_seconds("action_time")), zone).alias("paid_at")))
    app = tracked.where(F.col("action") == PAY).dropDuplicates(["session_id", "action_seq"])
    return web.union(app.select("user_id", "action_time")).where("user_id is not null")


def customer_scores(actions: DataFrame, tracked: DataFrame, zone: str = "UTC", scores: int = 5) -> DataFrame:
    """Score every paying user from 1 to ``scores`` (best) by last payment and by number of payments.

    A score is the fifth of all customers that one is in: 1 plus the whole part
    of ``scores`` times the customers strictly behind, divided by all of them.
    Equal values score equally.
    """
    customers = payments(actions, tracked, zone).groupBy("user_id").agg(
        F.max("paid_at").alias("last_pay_time"), F.count(F.lit(1)).alias("payments"))
    n = F.lit(customers.count())

    def score(behind: str) -> Column:
        return (1 + F.call_function("div", scores * (F.col(behind) - 1), n)).cast("int")

    placed = ranked(ranked(customers, [], "last_pay_time", False, "later_than"), [], "payments", False, "more_than")
    return placed.select("user_id", "last_pay_time", "payments", score("later_than").alias("recency_score"),
                         score("more_than").alias("frequency_score"))


def crawlers(actions: DataFrame, limit: int) -> DataFrame:
    """Users with more than ``limit`` actions in some hour, with the first such time, their highest pace and all their rows.

    The pace at an action counts its user's actions in the hour that ends with
    its second.  Rows delivered twice are one action; invalid times have no pace.
    A busy user's actions spread over tasks by the hour, each of which also gets
    the hour before.
    """
    second = clock_seconds("action_time")
    per_second = (actions.where(valid_time("action_time") & F.col("user_id").isNotNull()).select(*ACTION_COLUMNS).distinct()
                  .groupBy("user_id", second.alias("second"), "action_time").agg(F.count(F.lit(1)).alias("n")))
    hour = F.floor(F.col("second") / PACE_SECONDS)
    dealt = per_second.withColumn("part", F.explode(F.array(hour, hour + 1)))
    last_hour = Window.partitionBy("user_id", "part").orderBy("second").rangeBetween(1 - PACE_SECONDS, 0)
    pace = dealt.withColumn("pace", F.sum("n").over(last_hour)).where(F.col("part") == hour)
    found = pace.groupBy("user_id").agg(
        F.min(F.when(F.col("pace") > limit, F.col("action_time"))).alias("first_time"),
        F.max("pace").alias("max_pace")).where("first_time is not null")
    rows = actions.groupBy("user_id").agg(F.count(F.lit(1)).alias("removed_rows"))
    return found.join(rows, "user_id")


_SECOND_SQL = "CAST(epoch(CAST(action_time AS TIMESTAMP)) AS BIGINT)"
_VALID_SQL = """(regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
  AND TRY_CAST(action_time AS TIMESTAMP) IS NOT NULL)"""

CUSTOMER_SCORES_SQL = f"""
WITH web AS (
  SELECT DISTINCT * FROM user_visit_action
  WHERE coalesce(click_category_id, -1) = -1 AND order_category_ids IS NULL AND pay_category_ids IS NOT NULL AND {_VALID_SQL}),
app AS (SELECT DISTINCT session_id, action_seq, user_id, action_time FROM tracked_actions WHERE action = 'pay'),
paid AS (
  SELECT user_id, CAST(action_time AS TIMESTAMP) AS paid_at FROM web
  UNION ALL SELECT user_id, action_time AT TIME ZONE 'UTC' FROM app),
customers AS (SELECT user_id, max(paid_at) AS last_pay_time, count(*) AS payments FROM paid GROUP BY user_id),
behind AS (
  SELECT *, rank() OVER (ORDER BY last_pay_time) - 1 AS earlier, rank() OVER (ORDER BY payments) - 1 AS fewer, count(*) OVER () AS n
  FROM customers)
SELECT user_id, last_pay_time, payments, CAST(1 + 5 * earlier // n AS INTEGER) AS recency_score,
       CAST(1 + 5 * fewer // n AS INTEGER) AS frequency_score
FROM behind
"""

CRAWLER_CLEANUP_RUN_SQL = f"""
WITH timed AS (
  SELECT user_id, action_time, {_SECOND_SQL} AS second FROM (SELECT DISTINCT * FROM user_visit_action WHERE {_VALID_SQL})),
paced AS (
  SELECT *, count(*) OVER (PARTITION BY user_id ORDER BY second RANGE BETWEEN 3599 PRECEDING AND CURRENT ROW) AS pace FROM timed),
crawlers AS (
  SELECT user_id, min(action_time) FILTER (pace > 360) AS first_time, max(pace) AS max_pace FROM paced
  GROUP BY user_id HAVING max(pace) > 360)
SELECT user_id, first_time, max_pace, count(*) AS removed_rows
FROM crawlers JOIN user_visit_action USING (user_id) GROUP BY ALL
"""
