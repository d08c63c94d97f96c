"""The app tracker's actions in the form of the shop's action log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.actions import CLICK, ORDER, PAY, SEARCH, is_click
from shoplens.schemas import USER_VISIT_ACTION

NONE = -1


def product_categories(actions: DataFrame) -> DataFrame:
    """The category that each product is clicked under most often, the smallest of equals."""
    counts = (actions.where(is_click() & F.col("click_product_id").isNotNull())
              .groupBy(F.col("click_product_id").alias("product_id"), F.col("click_category_id").alias("category_id"))
              .agg(F.count(F.lit(1)).alias("n")))
    return counts.groupBy("product_id").agg(F.max_by("category_id", F.struct("n", -F.col("category_id"))).alias("category_id"))


def with_categories(tracked: DataFrame, actions: DataFrame) -> DataFrame:
    """Each tracked action once, with its product's ``category_id``, null where none is known."""
    once = tracked.dropDuplicates(["session_id", "action_seq"])
    return once.join(product_categories(actions), "product_id", "left")


def lacks_category() -> Column:
    """Clicks, orders and payments that no category report could count."""
    return (F.col("action") != SEARCH) & F.col("category_id").isNull()


def as_log_rows(tracked: DataFrame, zone: str = "UTC") -> DataFrame:
    """Tracked actions with categories as rows of the action log, with clock times of ``zone``.

    The tracker keeps neither keywords nor cities: a search has an empty
    keyword, and ``city_id`` is null.
    """
    seconds = F.unix_seconds(F.from_utc_timestamp("action_time", zone))
    clock = (F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds.cast("decimal(18, 6)"))).cast("string")

    def only(action: str, column: str, otherwise: int | None = None) -> Column:
        return F.when(F.col("action") == action, F.col(column)).otherwise(F.lit(otherwise))

    values = {
        "date": F.substring(clock, 1, 10), "user_id": F.col("user_id"), "session_id": F.col("session_id"), "page_id": F.col("page_id"),
        "action_time": clock, "search_keyword": F.when(F.col("action") == SEARCH, ""),
        "click_category_id": only(CLICK, "category_id", NONE), "click_product_id": only(CLICK, "product_id", NONE),
        "order_category_ids": only(ORDER, "category_id"), "order_product_ids": only(ORDER, "product_id"),
        "pay_category_ids": only(PAY, "category_id"), "pay_product_ids": only(PAY, "product_id"), "city_id": F.lit(None)}
    return tracked.select(*(values[f.name].cast(f.dataType).alias(f.name) for f in USER_VISIT_ACTION))


TRACKED_ACTIONS_IMPORT_SQL = """
WITH counts AS (
  SELECT click_product_id AS product_id, click_category_id AS category_id, count(*) AS n FROM user_visit_action
  WHERE click_category_id <> -1 AND click_product_id IS NOT NULL GROUP BY ALL),
categories AS (SELECT product_id, category_id FROM counts
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY n DESC, category_id) = 1),
once AS (SELECT * FROM tracked_actions QUALIFY row_number() OVER (PARTITION BY session_id, action_seq) = 1),
placed AS (
  SELECT o.*, category_id AS c, strftime(action_time AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS clock
  FROM once o LEFT JOIN categories USING (product_id) WHERE action = 'search' OR category_id IS NOT NULL)
SELECT substr(clock, 1, 10) AS date, user_id, CAST(session_id AS VARCHAR) AS session_id, page_id, clock AS action_time,
       CASE WHEN action = 'search' THEN '' END AS search_keyword,
       CASE WHEN action = 'click' THEN c ELSE -1 END AS click_category_id,
       CASE WHEN action = 'click' THEN product_id ELSE -1 END AS click_product_id,
       CAST(CASE WHEN action = 'order' THEN c END AS VARCHAR) AS order_category_ids,
       CAST(CASE WHEN action = 'order' THEN product_id END AS VARCHAR) AS order_product_ids,
       CAST(CASE WHEN action = 'pay' THEN c END AS VARCHAR) AS pay_category_ids,
       CAST(CASE WHEN action = 'pay' THEN product_id END AS VARCHAR) AS pay_product_ids, CAST(NULL AS BIGINT) AS city_id
FROM placed
"""
