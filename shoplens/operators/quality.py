"""Data-quality checks on the action log and the user table.

Each check keeps rows whole (repeats included) and names the first problem
found, so clean rows can flow on while the rest are quarantined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.times import valid_date, valid_time
from shoplens.operators.common import bounded_broadcast
from shoplens.schemas import ACTION_COLUMNS, USER_INFO
from shoplens.session import ensure_checkpoint_dir

LIST_COLUMNS = ("order_category_ids", "order_product_ids", "pay_category_ids", "pay_product_ids")

# White space anywhere in a value (Unicode-aware Java regex class).
_ANY_BLANK = r"(?U)\s"
# ASCII-digit ids joined by single commas.
_WELL_FORMED_LIST = r"^[0-9]+(,[0-9]+)*\z"


def actions_dedup(actions: DataFrame, by_date: bool = False) -> DataFrame:
    """One copy of every distinct row (all 13 columns; nulls equal nulls).

    With ``by_date`` each task gets a range of dates and sessions.  All copies of
    a row meet there, and the result can be written to a folder per date without
    a second shuffle.
    """
    rows = actions.select(*ACTION_COLUMNS)
    if not by_date:
        return rows.distinct()
    # Sessions tell most rows apart, so sorting by them first takes few comparisons.
    copies = Window.partitionBy("session_id", *(c for c in ACTION_COLUMNS if c != "session_id")).orderBy("date")
    ranges = rows.repartitionByRange("date", "session_id", "action_time")
    return ranges.withColumn("_again", F.lag(F.lit(True)).over(copies)).where("_again is null").drop("_again")


def _has_repeat(c: Column) -> Column:
    tokens = F.split(c, ",", -1)
    return F.size(F.array_distinct(tokens)) < F.size(tokens)


def list_problem(c: Column) -> Column:
    """First problem of a non-null id list, else null."""
    tokens = F.split(c, ",", -1)
    return (
        F.when(c == "", F.lit("empty"))
        .when(c.rlike(_ANY_BLANK), F.lit("blank"))
        .when(F.array_contains(tokens, ""), F.lit("empty_token"))
        .when(F.exists(tokens, lambda t: t.rlike("[^0-9]")), F.lit("non_digit"))
        .when(_has_repeat(c), F.lit("repeat"))
    )


def malformed_id_lists(actions: DataFrame) -> DataFrame:
    """Every malformed order or payment id list, with what is wrong with it."""
    pairs = ", ".join(f"'{name}', {name}" for name in LIST_COLUMNS)
    unpivoted = actions.select(
        "session_id", "action_time",
        F.expr(f"stack({len(LIST_COLUMNS)}, {pairs}) AS (list_column, list_value)"))
    flagged = unpivoted.where(F.col("list_value").isNotNull()).withColumn(
        "problem", list_problem(F.col("list_value")))
    return flagged.where(F.col("problem").isNotNull()).select(
        "session_id", "action_time", "list_column", "list_value", "problem")


def unknown_user_ids(actions: DataFrame, users: DataFrame) -> DataFrame:
    """User ids of the log that no ``user_info`` row has.

    Both sides are reduced to distinct ids (map-side) before the anti join,
    so the log itself is never shuffled by user: a crawler's millions of
    rows become one id.  The result is usually tiny and is broadcast back
    onto the log behind a size check.
    """
    log_ids = actions.select("user_id").distinct()
    return log_ids.join(users.select("user_id").distinct(), "user_id", "left_anti")


def _unknown_users(actions: DataFrame, users: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(actions.sparkSession)
    found = unknown_user_ids(actions, users).checkpoint()
    return bounded_broadcast(found.withColumn("_unknown_user", F.lit(True)))


def _known_cities(cities: DataFrame) -> DataFrame:
    return bounded_broadcast(cities.select("city_id").distinct().withColumn("_known_city", F.lit(True)))


def validate_actions(actions: DataFrame, users: DataFrame, cities: DataFrame, log: DataFrame | None = None) -> DataFrame:
    """Every row with ``problem``: the first of bad_time, bad_list, unknown_user,
    unknown_city that applies, else null.

    User ids are looked up in ``log`` if given: rows with the same ids as
    ``actions`` that are cheaper to read.
    """
    flagged = (actions.join(_unknown_users(actions if log is None else log, users), "user_id", "left")
               .join(_known_cities(cities), "city_id", "left"))
    bad_list = F.lit(False)
    for name in LIST_COLUMNS:
        c = F.col(name)
        bad_list = bad_list | F.coalesce(c.isNotNull() & (~c.rlike(_WELL_FORMED_LIST) | _has_repeat(c)),
                                         F.lit(False))
    problem = (
        F.when(~(valid_time("action_time") & valid_date("date")), F.lit("bad_time"))
        .when(bad_list, F.lit("bad_list"))
        .when(F.col("_unknown_user").isNotNull(), F.lit("unknown_user"))
        .when(F.col("_known_city").isNull(), F.lit("unknown_city"))
    )
    return flagged.select(*ACTION_COLUMNS, problem.alias("problem"))


def late_actions(actions: DataFrame) -> DataFrame:
    """Rows filed under a day other than their action's day, with the lag in days."""
    ok = valid_date("date") & valid_time("action_time")
    action_day = F.substring("action_time", 1, 10)
    late = actions.where(ok & (F.col("date") != action_day))
    lag = F.datediff(F.to_date("date", "yyyy-MM-dd"), F.to_date(action_day, "yyyy-MM-dd"))
    return late.select("session_id", "user_id", "page_id", "date", "action_time",
                       lag.cast("int").alias("lag_days"))


def orphan_actions(actions: DataFrame, users: DataFrame, cities: DataFrame) -> DataFrame:
    """Rows whose user or city is missing from the dimension tables."""
    flagged = (actions.join(_unknown_users(actions, users), "user_id", "left")
               .join(_known_cities(cities), "city_id", "left"))
    unknown_user = F.col("_unknown_user").isNotNull()
    unknown_city = F.col("city_id").isNull() | F.col("_known_city").isNull()
    return flagged.where(unknown_user | unknown_city).select(
        "session_id", "user_id", "city_id", "action_time",
        unknown_user.alias("unknown_user"), unknown_city.alias("unknown_city"))


def user_info_conflicts(users: DataFrame) -> DataFrame:
    """Users listed more than once with differing values."""
    version = F.struct(*USER_INFO.fieldNames())
    return (users.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("row_count"), F.countDistinct(version).alias("versions"))
            .where(F.col("versions") >= 2))


ACTIONS_DEDUP_SQL = "SELECT DISTINCT * FROM user_visit_action"

_VALID_SQL = """(regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(action_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
    AND regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND try_strptime(date, '%Y-%m-%d') IS NOT NULL)"""


def _bad_list_sql(name: str) -> str:
    return (f"({name} IS NOT NULL AND (NOT regexp_full_match({name}, '[0-9]+(,[0-9]+)*') "
            f"OR len(list_distinct(string_split({name}, ','))) < len(string_split({name}, ','))))")


VALIDATE_ACTIONS_SQL = f"""
SELECT a.*, CASE
  WHEN NOT {_VALID_SQL} THEN 'bad_time'
  WHEN {' OR '.join(_bad_list_sql(n) for n in LIST_COLUMNS)} THEN 'bad_list'
  WHEN a.user_id NOT IN (SELECT user_id FROM user_info) THEN 'unknown_user'
  WHEN a.city_id IS NULL OR a.city_id NOT IN (SELECT city_id FROM city_info) THEN 'unknown_city'
  END AS problem
FROM user_visit_action a
"""

LATE_ACTIONS_SQL = f"""
SELECT session_id, user_id, page_id, date, action_time,
       CAST(date_diff('day', CAST(substr(action_time, 1, 10) AS DATE), CAST(date AS DATE)) AS INTEGER) AS lag_days
FROM user_visit_action WHERE {_VALID_SQL} AND date <> substr(action_time, 1, 10)
"""

ORPHAN_ACTIONS_SQL = """
SELECT session_id, user_id, city_id, action_time,
       user_id NOT IN (SELECT user_id FROM user_info) AS unknown_user,
       (city_id IS NULL OR city_id NOT IN (SELECT city_id FROM city_info)) AS unknown_city
FROM user_visit_action
WHERE user_id NOT IN (SELECT user_id FROM user_info)
   OR city_id IS NULL OR city_id NOT IN (SELECT city_id FROM city_info)
"""

USER_INFO_CONFLICTS_SQL = """
SELECT user_id, count(*) AS row_count,
       count(DISTINCT (user_id, username, name, age, professional, gender)) AS versions
FROM user_info GROUP BY user_id HAVING versions >= 2
"""

MALFORMED_ID_LISTS_SQL = """
WITH lists AS (
  SELECT session_id, action_time, 'order_category_ids' AS list_column, order_category_ids AS list_value
  FROM user_visit_action
  UNION ALL SELECT session_id, action_time, 'order_product_ids', order_product_ids FROM user_visit_action
  UNION ALL SELECT session_id, action_time, 'pay_category_ids', pay_category_ids FROM user_visit_action
  UNION ALL SELECT session_id, action_time, 'pay_product_ids', pay_product_ids FROM user_visit_action),
flagged AS (
  SELECT *, CASE
    WHEN list_value = '' THEN 'empty'
    WHEN regexp_matches(list_value, '\\s') THEN 'blank'
    WHEN list_contains(string_split(list_value, ','), '') THEN 'empty_token'
    WHEN regexp_matches(list_value, '[^0-9,]') THEN 'non_digit'
    WHEN len(list_distinct(string_split(list_value, ','))) < len(string_split(list_value, ',')) THEN 'repeat'
    END AS problem
  FROM lists WHERE list_value IS NOT NULL)
SELECT session_id, action_time, list_column, list_value, problem FROM flagged WHERE problem IS NOT NULL
"""
