"""Category reports: action counts, leading categories, their busiest sessions.

Counting rule shared by all of them: each action row counts once, for the
first kind that applies -- a click for its category id (as text), else an
order for each token of ``order_category_ids``, else a payment for each token
of ``pay_category_ids``.  Tokens are untrimmed, empty ones dropped, repeats
counted.  The exploded rows are aggregated with ``count_if`` per kind in one
hash aggregate, whose partial (map-side) step collapses hot categories before
the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.actions import (
    action_kind,
    category_tokens,
    is_click,
    is_ranked_click,
    kind_counts,
    trimmed_id_set,
)
from shoplens.operators.common import bounded_broadcast, top_k, top_k_per_group

def rank_order() -> list:
    """Clicks, orders and payments, all descending, then the id ascending as text."""
    return [F.desc("click_count"), F.desc("order_count"), F.desc("pay_count"), F.asc("category_id")]


def category_events(actions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """One row per (row, counted category): ``keys``, ``kind``, ``category_id``."""
    kind = action_kind()
    tagged = actions.select(*keys, kind.alias("kind"), "click_category_id",
                            "order_category_ids", "pay_category_ids")
    return tagged.select(
        *keys, "kind", F.explode(category_tokens(F.col("kind"))).alias("category_id")
    )


def category_counts(actions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Click, order and pay counts per ``keys`` and category (text id)."""
    events = category_events(actions, keys)
    return events.groupBy(*keys, "category_id").agg(*kind_counts(F.col("kind")))


def category_action_counts_daily(actions: DataFrame) -> DataFrame:
    """Counts per filing date and category over the whole log."""
    return category_counts(actions, ["date"]).select(
        "date", "category_id", "click_count", "order_count", "pay_count")


def category_top10(log: DataFrame, task_id: str, k: int = 10) -> DataFrame:
    """The ``k`` leading categories of a (conditioned) log, stamped with ``task_id``.

    Ordered by clicks, orders and payments, all descending, then by the id
    ascending as text, so ties are cut the same way on every run.
    """
    counts = category_counts(log)
    best = top_k(counts, rank_order(), k, rank_col=None)
    return best.select(F.lit(task_id).alias("task_id"), "category_id",
                       "click_count", "order_count", "pay_count")


def category_top_sessions(log: DataFrame, top: DataFrame, task_id: str, k: int = 10) -> DataFrame:
    """For each category of ``top``, the ``k`` sessions with most clicks on it.

    A session's clicks on a category are the log rows whose
    ``click_category_id``, as text, equals it.  ``top`` holds at most a
    handful of ids, so it is broadcast into a semi join; the per-session
    counts are cut to ``k`` per category with ties broken by session id.
    """
    ids = F.broadcast(top.select("category_id").distinct())
    clicks = log.select("session_id", F.col("click_category_id").cast("string").alias("category_id"))
    counts = (clicks.join(ids, "category_id", "left_semi")
              .groupBy("category_id", "session_id").agg(F.count(F.lit(1)).alias("click_count")))
    best = top_k_per_group(counts, ["category_id"],
                           [F.desc("click_count"), F.asc("session_id")], k)
    return best.select(F.lit(task_id).alias("task_id"), "category_id", "session_id", "click_count")


def daily_category_top10(actions: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` leading categories of each filing day, numbered 1..k."""
    counts = category_counts(actions, ["date"])
    return top_k_per_group(counts, ["date"], rank_order(), k).select(
        "date", "category_id", "click_count", "order_count", "pay_count", "rank")


def with_area(actions: DataFrame, cities: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Actions joined to their city's area; null or unknown cities drop.

    The city table is a small dimension: it is broadcast once its size is
    proven, so the (possibly skewed) action side is never shuffled for it.
    """
    areas = bounded_broadcast(cities.select("city_id", "area", *extra))
    return actions.join(areas, "city_id", "inner")


def area_category_top10(actions: DataFrame, cities: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` leading categories of each area, numbered 1..k."""
    counts = category_counts(with_area(actions, cities), ["area"])
    return top_k_per_group(counts, ["area"], rank_order(), k).select(
        "area", "category_id", "click_count", "order_count", "pay_count", "rank")


def category_order_pay_rates(actions: DataFrame) -> DataFrame:
    """Per category: the three counts, orders per click and payments per order."""
    counts = category_counts(actions)
    return counts.select(
        "category_id", "click_count", "order_count", "pay_count",
        F.try_divide(F.col("order_count"), F.col("click_count")).cast("double").alias("order_per_click"),
        F.try_divide(F.col("pay_count"), F.col("order_count")).cast("double").alias("pay_per_order"),
    )


def id_pairs(ids) -> F.Column:
    """All unordered pairs (a, b) with a < b as text from an array of distinct ids."""
    return F.flatten(F.transform(
        ids, lambda a: F.transform(F.filter(ids, lambda b: b > a),
                                   lambda b: F.struct(a.alias("a"), b.alias("b")))))


def pairs_in_orders(actions: DataFrame, list_column: str, first: str, second: str) -> DataFrame:
    """How many order rows hold each pair of ids of ``list_column`` together.

    Each row's list becomes a set (tokens trimmed, empty ones dropped,
    repeats removed) and yields its own pairs; the pair counts are then
    aggregated with a map-side combine.  Work per row is bounded by its own
    list, and no pairs are formed across rows.
    """
    sets = actions.where(F.col(list_column).isNotNull())
    pairs = sets.select(F.explode(id_pairs(trimmed_id_set(list_column))).alias("p"))
    return (pairs.groupBy(F.col("p.a").alias(first), F.col("p.b").alias(second))
            .agg(F.count(F.lit(1)).alias("orders")))


def category_pairs_in_orders(actions: DataFrame) -> DataFrame:
    """How often two categories are ordered together in one order row."""
    return pairs_in_orders(actions, "order_category_ids", "category_a", "category_b")


def clicks(actions: DataFrame) -> DataFrame:
    """Click rows: ``click_category_id`` neither null nor -1."""
    return actions.where(is_click())


def category_distinct_users(actions: DataFrame, approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """Per clicked category: clicks, and distinct sessions and users clicking it.

    The exact form plans Spark's distinct-aggregate rewrite (an expand and a
    two-level aggregation); ``approximate`` uses HyperLogLog++ sketches with
    relative standard deviation ``rsd`` instead, merged map-side.
    """
    if approximate:
        sessions = F.approx_count_distinct("session_id", rsd)
        users = F.approx_count_distinct("user_id", rsd)
    else:
        sessions = F.countDistinct("session_id")
        users = F.countDistinct("user_id")
    return (clicks(actions).groupBy(F.col("click_category_id").alias("category_id"))
            .agg(F.count(F.lit(1)).alias("click_count"), sessions.alias("sessions"), users.alias("users")))


def _user_click_counts(actions: DataFrame) -> DataFrame:
    """Clicks pre-aggregated per (user, category) before any user join."""
    return (clicks(actions)
            .groupBy("user_id", F.col("click_category_id").alias("category_id"))
            .agg(F.count(F.lit(1)).alias("n")))


def age_band_category_clicks(actions: DataFrame, users: DataFrame) -> DataFrame:
    """Clicks per category for each ten-year age band of the clicking users.

    Clicks are first reduced to counts per (user, category), so the join with
    the user table moves one row per pair instead of one per click, and a
    crawler's millions of clicks become a few rows.  Every user row of a user
    multiplies its counts (a user listed twice counts twice).
    """
    per_user = _user_click_counts(actions)
    band = (F.floor(F.col("age") / F.lit(10)) * F.lit(10)).cast("int")
    joined = per_user.join(users.select("user_id", band.alias("age_band")), "user_id", "inner")
    return (joined.groupBy("age_band", "category_id")
            .agg(F.sum("n").cast("long").alias("click_count")))


def profession_gender_clicks(actions: DataFrame, users: DataFrame) -> DataFrame:
    """Clicks per category for each profession and gender, as written."""
    per_user = _user_click_counts(actions)
    joined = per_user.join(users.select("user_id", "professional", "gender"), "user_id", "inner")
    return (joined.groupBy("professional", "gender", "category_id")
            .agg(F.sum("n").cast("long").alias("click_count")))


def user_top_categories(actions: DataFrame, k: int = 3) -> DataFrame:
    """Each user's ``k`` most clicked categories, ties broken by category id."""
    counts = _user_click_counts(actions).withColumnRenamed("n", "click_count")
    return top_k_per_group(counts, ["user_id"], [F.desc("click_count"), F.asc("category_id")], k).select(
        "user_id", "category_id", "click_count", "rank")


def area_top_categories(actions: DataFrame, cities: DataFrame, k: int = 3) -> DataFrame:
    """Per area, categories of click rank ``k`` or better, ties kept."""
    ranked_clicks = actions.where(is_ranked_click())
    counts = (with_area(ranked_clicks, cities)
              .groupBy("area", F.col("click_category_id").alias("category_id"))
              .agg(F.count(F.lit(1)).alias("click_count")))
    return top_k_per_group(counts, ["area"], [F.desc("click_count")], k, ties=True).select(
        "area", "category_id", "click_count", "rank")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the reports return over the shop tables.
# The conditioned reports use ages 20 to 50, no date bounds and task id
# 'standard-run', the parameters of the standard run.
# ---------------------------------------------------------------------------

_EVENTS_SQL = """
kinds AS (
  SELECT *, CASE WHEN click_category_id IS NOT NULL AND click_category_id <> -1 THEN 'click'
                 WHEN order_category_ids IS NOT NULL THEN 'order'
                 WHEN pay_category_ids IS NOT NULL THEN 'pay' END AS kind
  FROM {source}),
events AS (
  SELECT *, unnest(CASE kind
      WHEN 'click' THEN [CAST(click_category_id AS VARCHAR)]
      WHEN 'order' THEN list_filter(string_split(order_category_ids, ','), lambda x: x <> '')
      WHEN 'pay' THEN list_filter(string_split(pay_category_ids, ','), lambda x: x <> '') END) AS category_id
  FROM kinds WHERE kind IS NOT NULL)"""

_COUNTS = """CAST(count_if(kind = 'click') AS BIGINT) AS click_count,
       CAST(count_if(kind = 'order') AS BIGINT) AS order_count,
       CAST(count_if(kind = 'pay') AS BIGINT) AS pay_count"""

_CONDITIONED_SQL = """
conditioned AS (
  SELECT a.* FROM user_visit_action a JOIN user_info u
    ON a.user_id = u.user_id AND u.age >= 20 AND u.age <= 50)"""

CATEGORY_ACTION_COUNTS_DAILY_SQL = f"""
WITH {_EVENTS_SQL.format(source='user_visit_action')}
SELECT date, category_id, {_COUNTS}
FROM events GROUP BY date, category_id
"""

CATEGORY_TOP10_SQL = f"""
WITH {_CONDITIONED_SQL.strip()}, {_EVENTS_SQL.format(source='conditioned').strip()},
counts AS (SELECT category_id, {_COUNTS} FROM events GROUP BY category_id)
SELECT 'standard-run' AS task_id, category_id, click_count, order_count, pay_count
FROM counts ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id LIMIT 10
"""

CATEGORY_TOP_SESSIONS_SQL = f"""
WITH {_CONDITIONED_SQL.strip()}, {_EVENTS_SQL.format(source='conditioned').strip()},
counts AS (SELECT category_id, {_COUNTS} FROM events GROUP BY category_id),
top AS (SELECT category_id FROM counts
        ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id LIMIT 10),
per_session AS (
  SELECT CAST(c.click_category_id AS VARCHAR) AS category_id, c.session_id, count(*) AS click_count
  FROM conditioned c WHERE CAST(c.click_category_id AS VARCHAR) IN (SELECT category_id FROM top)
  GROUP BY 1, 2),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY category_id ORDER BY click_count DESC, session_id) AS rn
  FROM per_session)
SELECT 'standard-run' AS task_id, category_id, session_id, CAST(click_count AS BIGINT) AS click_count
FROM ranked WHERE rn <= 10
"""

DAILY_CATEGORY_TOP10_SQL = f"""
WITH {_EVENTS_SQL.format(source='user_visit_action').strip()},
counts AS (SELECT date, category_id, {_COUNTS} FROM events GROUP BY date, category_id)
SELECT date, category_id, click_count, order_count, pay_count, CAST(rn AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY date ORDER BY click_count DESC, order_count DESC,
                                                         pay_count DESC, category_id) AS rn
  FROM counts) WHERE rn <= 10
"""

AREA_CATEGORY_TOP10_SQL = f"""
WITH located AS (SELECT a.*, c.area FROM user_visit_action a JOIN city_info c ON a.city_id = c.city_id),
{_EVENTS_SQL.format(source='located').strip()},
counts AS (SELECT area, category_id, {_COUNTS} FROM events GROUP BY area, category_id)
SELECT area, category_id, click_count, order_count, pay_count, CAST(rn AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY area ORDER BY click_count DESC, order_count DESC,
                                                         pay_count DESC, category_id) AS rn
  FROM counts) WHERE rn <= 10
"""

CATEGORY_ORDER_PAY_RATES_SQL = f"""
WITH {_EVENTS_SQL.format(source='user_visit_action').strip()},
counts AS (SELECT category_id, {_COUNTS} FROM events GROUP BY category_id)
SELECT category_id, click_count, order_count, pay_count,
       CASE WHEN click_count = 0 THEN NULL ELSE order_count / click_count END AS order_per_click,
       CASE WHEN order_count = 0 THEN NULL ELSE pay_count / order_count END AS pay_per_order
FROM counts
"""


def pairs_in_orders_sql(list_column: str, first: str, second: str) -> str:
    return f"""
WITH sets AS (
  SELECT list_distinct(list_filter(
           list_transform(string_split({list_column}, ','),
                          lambda t: regexp_replace(t, '^\\s+|\\s+$', '', 'g')),
           lambda t: t <> '')) AS s
  FROM user_visit_action WHERE {list_column} IS NOT NULL),
ids AS (SELECT row_number() OVER () AS r, s FROM sets),
tokens AS (SELECT r, unnest(s) AS t FROM ids)
SELECT x.t AS {first}, y.t AS {second}, CAST(count(*) AS BIGINT) AS orders
FROM tokens x JOIN tokens y ON x.r = y.r AND x.t < y.t
GROUP BY 1, 2
"""


CATEGORY_PAIRS_IN_ORDERS_SQL = pairs_in_orders_sql("order_category_ids", "category_a", "category_b")

CATEGORY_DISTINCT_USERS_SQL = """
SELECT click_category_id AS category_id, count(*) AS click_count,
       count(DISTINCT session_id) AS sessions, count(DISTINCT user_id) AS users
FROM user_visit_action WHERE click_category_id IS NOT NULL AND click_category_id <> -1
GROUP BY 1
"""

AGE_BAND_CATEGORY_CLICKS_SQL = """
SELECT CAST(floor(u.age / 10) * 10 AS INTEGER) AS age_band, a.click_category_id AS category_id,
       count(*) AS click_count
FROM user_visit_action a JOIN user_info u ON a.user_id = u.user_id
WHERE a.click_category_id IS NOT NULL AND a.click_category_id <> -1
GROUP BY 1, 2
"""

PROFESSION_GENDER_CLICKS_SQL = """
SELECT u.professional, u.gender, a.click_category_id AS category_id, count(*) AS click_count
FROM user_visit_action a JOIN user_info u ON a.user_id = u.user_id
WHERE a.click_category_id IS NOT NULL AND a.click_category_id <> -1
GROUP BY 1, 2, 3
"""

USER_TOP_CATEGORIES_SQL = """
SELECT user_id, category_id, click_count, CAST(rn AS INTEGER) AS rank FROM (
  SELECT user_id, click_category_id AS category_id, count(*) AS click_count,
         row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, click_category_id) AS rn
  FROM user_visit_action WHERE click_category_id IS NOT NULL AND click_category_id <> -1
  GROUP BY 1, 2) WHERE rn <= 3
"""

AREA_TOP_CATEGORIES_SQL = """
SELECT area, category_id, click_count, CAST(rk AS INTEGER) AS rank FROM (
  SELECT c.area, a.click_category_id AS category_id, count(*) AS click_count,
         rank() OVER (PARTITION BY c.area ORDER BY count(*) DESC) AS rk
  FROM user_visit_action a JOIN city_info c ON a.city_id = c.city_id
  WHERE a.click_category_id > -1
  GROUP BY 1, 2) WHERE rk <= 3
"""

ACTIONS_STREAM_CATEGORY_COUNTS_SQL = f"""
WITH {_EVENTS_SQL.format(source='user_visit_action').strip()}
SELECT category_id, {_COUNTS}
FROM events GROUP BY category_id
"""


def category_session_funnel(actions: DataFrame) -> DataFrame:
    """Per category: sessions that click it, then order it, then pay for it.

    A session *clicks* a category when it has a click row for it; it
    *orders* it when an order row listing the category (tokens trimmed,
    repeats ignored) is not earlier, as text, than its first click on it;
    it *pays* for it when a payment row listing the category is not earlier
    than the first such order.  Each step is a min-time aggregate per
    (session, category) joined on that key to the next step's rows, so no
    session is ever ordered as a whole.
    """
    def listed(column: str) -> DataFrame:
        return (actions.where(F.col(column).isNotNull())
                .select("session_id", "action_time", F.explode(trimmed_id_set(column)).alias("category_id")))

    keys = ["session_id", "category_id"]
    first_click = (clicks(actions)
                   .groupBy("session_id", F.col("click_category_id").cast("string").alias("category_id"))
                   .agg(F.min("action_time").alias("first_click")))
    first_order = (listed("order_category_ids").join(first_click, keys, "inner")
                   .where(F.col("action_time") >= F.col("first_click"))
                   .groupBy(*keys).agg(F.min("action_time").alias("first_order")))
    paid = (listed("pay_category_ids").join(first_order, keys, "inner")
            .where(F.col("action_time") >= F.col("first_order"))
            .select(*keys).distinct().withColumn("paid", F.lit(True)))
    steps = (first_click.join(first_order, keys, "left").join(paid, keys, "left"))
    return (steps.groupBy("category_id").agg(
        F.count(F.lit(1)).alias("click_sessions"),
        F.count("first_order").alias("order_sessions"),
        F.count("paid").alias("pay_sessions"))
        .withColumn("click_to_order", (F.col("order_sessions") / F.col("click_sessions")).cast("double"))
        .withColumn("order_to_pay", F.try_divide(F.col("pay_sessions"), F.col("order_sessions")).cast("double")))


CATEGORY_SESSION_FUNNEL_SQL = """
WITH clicks AS (
  SELECT session_id, CAST(click_category_id AS VARCHAR) AS category_id, min(action_time) AS first_click
  FROM user_visit_action WHERE click_category_id IS NOT NULL AND click_category_id <> -1 GROUP BY 1, 2),
orders AS (
  SELECT session_id, action_time, unnest(list_distinct(list_filter(list_transform(string_split(order_category_ids, ','),
           lambda t: regexp_replace(t, '^\\s+|\\s+$', '', 'g')), lambda t: t <> ''))) AS category_id
  FROM user_visit_action WHERE order_category_ids IS NOT NULL),
pays AS (
  SELECT session_id, action_time, unnest(list_distinct(list_filter(list_transform(string_split(pay_category_ids, ','),
           lambda t: regexp_replace(t, '^\\s+|\\s+$', '', 'g')), lambda t: t <> ''))) AS category_id
  FROM user_visit_action WHERE pay_category_ids IS NOT NULL),
first_order AS (
  SELECT c.session_id, c.category_id, min(o.action_time) AS first_order
  FROM clicks c JOIN orders o ON c.session_id = o.session_id AND c.category_id = o.category_id
  WHERE o.action_time >= c.first_click GROUP BY 1, 2),
paid AS (
  SELECT DISTINCT f.session_id, f.category_id
  FROM first_order f JOIN pays p ON f.session_id = p.session_id AND f.category_id = p.category_id
  WHERE p.action_time >= f.first_order)
SELECT c.category_id, count(*) AS click_sessions, count(f.first_order) AS order_sessions,
       count(p.session_id) AS pay_sessions, count(f.first_order) / count(*) AS click_to_order,
       CASE WHEN count(f.first_order) = 0 THEN NULL ELSE count(p.session_id) / count(f.first_order) END AS order_to_pay
FROM clicks c
LEFT JOIN first_order f ON c.session_id = f.session_id AND c.category_id = f.category_id
LEFT JOIN paid p ON c.session_id = p.session_id AND c.category_id = p.category_id
GROUP BY c.category_id
"""
