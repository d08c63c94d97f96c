"""Activity of sessions, users and days: summaries, distinct counts, quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.actions import CLICK, ORDER, PAY, SEARCH, action_kind
from shoplens.functions.times import clock_seconds, valid_time
from shoplens.operators.common import top_k


def _kind_counts(kind) -> list:
    return [
        F.count_if(kind == CLICK).alias("clicks"),
        F.count_if(kind == ORDER).alias("orders"),
        F.count_if(kind == PAY).alias("pays"),
    ]


def session_summary(actions: DataFrame) -> DataFrame:
    """One row per session: user, time span, action counts by kind, pages."""
    kind = action_kind(with_search=True)
    per_session = actions.groupBy("session_id").agg(
        F.min("user_id").alias("user_id"),
        F.min("action_time").alias("first_time"),
        F.max("action_time").alias("last_time"),
        F.count(F.lit(1)).alias("actions"),
        *_kind_counts(kind),
        F.count_if(kind == SEARCH).alias("searches"),
        F.countDistinct("page_id").alias("pages"),
    )
    duration = clock_seconds("last_time") - clock_seconds("first_time")
    return per_session.select(
        "session_id", "user_id", "first_time", "last_time", duration.alias("duration_seconds"),
        "actions", "clicks", "orders", "pays", "searches", "pages")


def session_length_quantiles(actions: DataFrame, percentiles=(0.5, 0.9, 0.99),
                             accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles of actions per session.

    Session lengths come from one aggregation; ``percentile_approx`` then
    merges per-partition sketches, so no task sorts all sessions.  The rank
    error is at most ``1 / accuracy`` of the number of sessions.
    """
    lengths = actions.groupBy("session_id").agg(F.count(F.lit(1)).alias("n"))
    qs = lengths.agg(F.percentile_approx("n", list(percentiles), accuracy).alias("q"))
    pairs = ", ".join(f"CAST({p} AS DOUBLE), q[{i}]" for i, p in enumerate(percentiles))
    return qs.select(F.expr(f"stack({len(percentiles)}, {pairs}) AS (percentile, actions)")).select(
        "percentile", F.col("actions").cast("long"))


def user_activity_summary(actions: DataFrame, users: DataFrame) -> DataFrame:
    """One row per user of the log: counts, first and last times, and whether known."""
    kind = action_kind()
    per_user = actions.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("actions"),
        F.countDistinct("session_id").alias("sessions"),
        F.min("action_time").alias("first_time"),
        F.max("action_time").alias("last_time"),
        *_kind_counts(kind),
    )
    # Both sides are one row per user before they meet.
    known = users.select("user_id").distinct().withColumn("known", F.lit(True))
    return per_user.join(known, "user_id", "left").select(
        "user_id", "actions", "sessions", "first_time", "last_time", "clicks", "orders", "pays",
        F.coalesce(F.col("known"), F.lit(False)).alias("known"))


def top_users_by_actions(actions: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` users with most actions (then lowest id), with their sessions."""
    per_user = actions.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("actions"), F.countDistinct("session_id").alias("sessions"))
    return top_k(per_user, [F.desc("actions"), F.asc("user_id")], k).select(
        "user_id", "actions", "sessions", F.col("rank").cast("int"))


def daily_active_users(actions: DataFrame, approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """Distinct users and sessions and all actions per filing date."""
    if approximate:
        users, sessions = F.approx_count_distinct("user_id", rsd), F.approx_count_distinct("session_id", rsd)
    else:
        users, sessions = F.countDistinct("user_id"), F.countDistinct("session_id")
    return actions.groupBy("date").agg(
        users.alias("users"), sessions.alias("sessions"), F.count(F.lit(1)).alias("actions"))


def hourly_action_counts(actions: DataFrame) -> DataFrame:
    """Actions per calendar day, hour and kind, by the action's own clock time."""
    valid = actions.where(valid_time("action_time"))
    return valid.groupBy(
        F.substring("action_time", 1, 10).alias("day"),
        F.substring("action_time", 12, 2).cast("int").alias("hour"),
        action_kind(with_search=True).alias("kind"),
    ).agg(F.count(F.lit(1)).alias("actions"))


def new_users_per_day(actions: DataFrame) -> DataFrame:
    """How many users act for the first time on each calendar day."""
    first = (actions.where(valid_time("action_time") & F.col("user_id").isNotNull())
             .groupBy("user_id").agg(F.min("action_time").alias("first_time")))
    return (first.groupBy(F.substring("first_time", 1, 10).alias("day"))
            .agg(F.count(F.lit(1)).alias("new_users")))


def user_retention(actions: DataFrame) -> DataFrame:
    """Per day of first action, how many of its users act again so many days later.

    The log shrinks to one row per user and day before anything is compared,
    and a cohort's size is the number of its users on day 0.
    """
    days = (actions.where(valid_time("action_time") & F.col("user_id").isNotNull())
            .select("user_id", F.substring("action_time", 1, 10).alias("day")).distinct())
    first = days.withColumn("cohort_day", F.min("day").over(Window.partitionBy("user_id")))
    offset = F.datediff(F.to_date("day"), F.to_date("cohort_day"))
    active = first.groupBy("cohort_day", offset.alias("day_offset")).agg(F.count(F.lit(1)).alias("active_users"))
    size = F.max("active_users").over(Window.partitionBy("cohort_day"))
    return active.select("cohort_day", "day_offset", size.alias("cohort_size"), "active_users",
                         (F.col("active_users") / size).alias("retention"))


_KIND_SQL = """CASE WHEN click_category_id IS NOT NULL AND click_category_id <> -1 THEN 'click'
                 WHEN order_category_ids IS NOT NULL THEN 'order'
                 WHEN pay_category_ids IS NOT NULL THEN 'pay'
                 WHEN search_keyword IS NOT NULL THEN 'search' ELSE 'other' END"""

_VALID_TIME_SQL = """regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(action_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL"""

SESSION_SUMMARY_SQL = f"""
WITH k AS (SELECT *, {_KIND_SQL} AS kind FROM user_visit_action)
SELECT session_id, min(user_id) AS user_id, min(action_time) AS first_time, max(action_time) AS last_time,
       CAST(epoch(try_strptime(max(action_time), '%Y-%m-%d %H:%M:%S'))
            - epoch(try_strptime(min(action_time), '%Y-%m-%d %H:%M:%S')) AS BIGINT) AS duration_seconds,
       count(*) AS actions, count_if(kind = 'click') AS clicks, count_if(kind = 'order') AS orders,
       count_if(kind = 'pay') AS pays, count_if(kind = 'search') AS searches,
       count(DISTINCT page_id) AS pages
FROM k GROUP BY session_id
"""

USER_ACTIVITY_SUMMARY_SQL = f"""
WITH k AS (SELECT *, {_KIND_SQL} AS kind FROM user_visit_action),
per_user AS (
  SELECT user_id, count(*) AS actions, count(DISTINCT session_id) AS sessions,
         min(action_time) AS first_time, max(action_time) AS last_time,
         count_if(kind = 'click') AS clicks, count_if(kind = 'order') AS orders, count_if(kind = 'pay') AS pays
  FROM k GROUP BY user_id)
SELECT p.*, p.user_id IN (SELECT user_id FROM user_info) AS known FROM per_user p
"""

TOP_USERS_BY_ACTIONS_SQL = """
SELECT user_id, count(*) AS actions, count(DISTINCT session_id) AS sessions,
       CAST(row_number() OVER (ORDER BY count(*) DESC, user_id) AS INTEGER) AS rank
FROM user_visit_action GROUP BY user_id ORDER BY actions DESC, user_id LIMIT 10
"""

DAILY_ACTIVE_USERS_SQL = """
SELECT date, count(DISTINCT user_id) AS users, count(DISTINCT session_id) AS sessions, count(*) AS actions
FROM user_visit_action GROUP BY date
"""

HOURLY_ACTION_COUNTS_SQL = f"""
SELECT substr(action_time, 1, 10) AS day, CAST(substr(action_time, 12, 2) AS INTEGER) AS hour,
       {_KIND_SQL} AS kind, count(*) AS actions
FROM user_visit_action WHERE {_VALID_TIME_SQL}
GROUP BY 1, 2, 3
"""

NEW_USERS_PER_DAY_SQL = f"""
SELECT substr(first_time, 1, 10) AS day, count(*) AS new_users FROM (
  SELECT user_id, min(action_time) AS first_time FROM user_visit_action
  WHERE user_id IS NOT NULL AND {_VALID_TIME_SQL}
  GROUP BY user_id) GROUP BY 1
"""

USER_RETENTION_SQL = f"""
WITH days AS (
  SELECT DISTINCT user_id, CAST(substr(action_time, 1, 10) AS DATE) AS day FROM user_visit_action
  WHERE user_id IS NOT NULL AND {_VALID_TIME_SQL}),
cohorts AS (SELECT user_id, min(day) AS cohort_day FROM days GROUP BY user_id),
sizes AS (SELECT cohort_day, count(*) AS cohort_size FROM cohorts GROUP BY cohort_day)
SELECT CAST(cohort_day AS VARCHAR) AS cohort_day, CAST(day - cohort_day AS INTEGER) AS day_offset, cohort_size,
       count(*) AS active_users, count(*) / cohort_size AS retention
FROM days JOIN cohorts USING (user_id) JOIN sizes USING (cohort_day) GROUP BY cohort_day, day, cohort_size
"""

SESSION_LENGTH_QUANTILES_SQL = """
WITH lengths AS (SELECT count(*) AS n FROM user_visit_action GROUP BY session_id),
ranked AS (SELECT n, row_number() OVER (ORDER BY n) AS r, count(*) OVER () AS total FROM lengths),
ps AS (SELECT * FROM (VALUES (0.5), (0.9), (0.99)) p(p))
SELECT CAST(p AS DOUBLE) AS percentile,
       CAST((SELECT min(n) FROM ranked WHERE r >= p * total) AS BIGINT) AS actions
FROM ps
"""
