"""The building blocks of the shop reports, each run on its own over whole tables.

Every function takes a session and the folder of parquet tables and returns
one intermediate of the reports -- the classified log, the exploded category
ids, the session moves, the per-city counts behind a remark -- so each step
can be inspected, tested and reused on its own.  Parameters are those of the
standard run (``shoplens.plans.jobs``).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.actions import action_kind, is_ranked_click
from shoplens.functions.text import percent_text
from shoplens.operators import ads, areas, categories, pages
from shoplens.operators.ads import _DECODE_SQL
from shoplens.operators.areas import AREA_TOP_PRODUCTS_SQL
from shoplens.operators.pages import PAGE_TRANSITION_MATRIX_SQL
from shoplens.operators.categories import category_events, with_area
from shoplens.operators.common import top_k
from shoplens.operators.common import top_k_per_group as cut_per_group
from shoplens.operators.conditions import Condition, conditioned_log
from shoplens.operators.running import ranked
from shoplens.plans.jobs import STANDARD_CONDITION, STANDARD_FLOW, STANDARD_TASK_ID, ad_line_stream, stream_paths, report_sink
from shoplens.schemas import ACTION_COLUMNS
from shoplens.sources import ShopTables
from shoplens.sources.sinks import ReportSink, replace_table
from shoplens.streaming import jobs as streams

# Filing-day window of the date-range step (inclusive, compared as text).
STANDARD_DATE_RANGE = ("2026-03-03", "2026-03-14")
# Embedded, in-memory JDBC database used when no JDBC URL is configured.
DERBY_DRIVER = "org.apache.derby.jdbc.EmbeddedDriver"


def _t(spark: SparkSession, base: str) -> ShopTables:
    return ShopTables(spark, base)


def scan_actions(spark, base):
    """The action log bound by name to its fixed schema."""
    return _t(spark, base).actions()


def table_replace(spark, base):
    """Drop and recreate a warehouse table from the action log; read it back."""
    sink = report_sink(spark)
    replace_table(_t(spark, base).actions(), f"{sink.database}.user_visit_action_copy")
    return spark.table(f"{sink.database}.user_visit_action_copy")


def _jdbc_sink(spark) -> ReportSink:
    url = spark.conf.get("spark.shoplens.jdbc.url", None)
    if url:
        return ReportSink(jdbc_url=url)
    name = f"shop{uuid.uuid4().hex[:12]}"
    return ReportSink(jdbc_url=f"jdbc:derby:memory:{name};create=true",
                      jdbc_properties={"driver": DERBY_DRIVER})


def jdbc_overwrite(spark, base):
    """Recreate a JDBC table from the per-area product report; read it back."""
    t = _t(spark, base)
    sink = _jdbc_sink(spark)
    sink.replace(areas.area_top_products(t.actions(), t.cities()), "AREA_CLICK_TOP10")
    return sink.read(spark, "AREA_CLICK_TOP10")


def jdbc_truncate_load(spark, base):
    """Truncate-load the category top 10 into a JDBC table twice; only the last load stays."""
    t = _t(spark, base)
    sink = _jdbc_sink(spark)
    log = conditioned_log(t.actions(), t.users(), STANDARD_CONDITION)
    sink.truncate_load(categories.category_top10(log, "earlier-run"), "CATEGORY_TOP10")
    sink.truncate_load(categories.category_top10(log, STANDARD_TASK_ID), "CATEGORY_TOP10")
    return sink.read(spark, "CATEGORY_TOP10")


def ads_stream_source(spark, base):
    """The ad topic read as a stream from its first record, drained and read back."""
    paths = stream_paths(spark, "ads_stream_source", _t(spark, base).location("ad_lines"))
    lines = ad_line_stream(spark, base)
    query = streams.run_append(lines, paths.output, paths.checkpoint)
    streams.drain(query)
    return spark.read.schema(lines.schema).parquet(paths.output)


def filtered_actions(spark, base):
    """The conditioned action log of the standard run."""
    t = _t(spark, base)
    return conditioned_log(t.actions(), t.users(), STANDARD_CONDITION)


def filter_date_range(spark, base):
    """Actions whose filing date lies in the standard date range."""
    lo, hi = STANDARD_DATE_RANGE
    return _t(spark, base).actions().where(Condition(start_date=lo, end_date=hi).date_predicate())


def filter_age_range(spark, base):
    """Actions paired with their user rows aged 20 to 50."""
    t = _t(spark, base)
    return conditioned_log(t.actions(), t.users(), Condition(start_age=20, end_age=50))


def classify_actions(spark, base):
    """Every action with its kind: click, order, pay, or null for other rows."""
    return _t(spark, base).actions().withColumn("kind", action_kind())


def filter_clicks(spark, base):
    """Rows counted as clicks by the per-area rankings (category id above -1)."""
    return _t(spark, base).actions().where(is_ranked_click())


def _moves(spark, base) -> DataFrame:
    return pages.session_moves(_t(spark, base).actions(), carry=("session_id",))


def session_page_transitions(spark, base):
    """Every move of every session: session, from page, to page."""
    return _moves(spark, base).select("session_id", "from_page", "to_page")


def filter_flow_transitions(spark, base):
    """Moves that are an adjacent pair of the standard page flow."""
    pairs = pages.flow_pairs(STANDARD_FLOW)
    moves = _moves(spark, base)
    return moves.where(pages.flow_pair_predicate(pairs, F.col("from_page"), F.col("to_page"))).select(
        "session_id", "from_page", "to_page")


def filter_flow_pages(spark, base):
    """Actions on a page of the standard flow other than its last."""
    return _t(spark, base).actions().where(F.col("page_id").isin(list(STANDARD_FLOW[:-1])))


def tag_task_id(spark, base):
    """The per-area product report with the run's task id in front of every row."""
    t = _t(spark, base)
    report = areas.area_top_products(t.actions(), t.cities())
    return report.select(F.lit(STANDARD_TASK_ID).alias("task_id"), *report.columns)


def join_actions_users(spark, base):
    """Actions joined to every user row of their user; unknown users drop."""
    t = _t(spark, base)
    return t.actions().join(t.users().select("user_id"), "user_id", "inner").select(*ACTION_COLUMNS)


def join_clicks_cities(spark, base):
    """Clicks with their city name and area; null or unknown cities drop."""
    t = _t(spark, base)
    return with_area(t.actions().where(is_ranked_click()), t.cities(), ("city_name",)).select(
        "city_id", "city_name", "area", "click_product_id")


def semi_join_top_categories(spark, base):
    """Conditioned actions whose click category, as text, is one of the top 10."""
    t = _t(spark, base)
    log = conditioned_log(t.actions(), t.users(), STANDARD_CONDITION)
    top = F.broadcast(categories.category_top10(log, STANDARD_TASK_ID).select("category_id"))
    keyed = log.withColumn("category_id", F.col("click_category_id").cast("string"))
    return keyed.join(top, "category_id", "left_semi").drop("category_id")


def join_transitions_visits(spark, base):
    """Each flow pair's moves beside its first page's visits, and their ratio."""
    counts = pages.flow_counts(_t(spark, base).actions(), STANDARD_FLOW, [])
    return counts.withColumn("rate", (F.col("moves") / F.col("visits")).cast("double"))


def category_action_counts(spark, base):
    """Counted rows per (category, kind) over the whole log."""
    events = category_events(_t(spark, base).actions())
    return events.groupBy("category_id", "kind").agg(F.count(F.lit(1)).alias("n"))


def category_action_pivot(spark, base):
    """One row per category with its click, order and pay counts."""
    return categories.category_counts(_t(spark, base).actions())


def category_session_clicks(spark, base):
    """Clicks per (category, session) over the whole log."""
    clicks = categories.clicks(_t(spark, base).actions())
    return clicks.groupBy(F.col("click_category_id").cast("string").alias("category_id"), "session_id").agg(
        F.count(F.lit(1)).alias("click_count"))


def page_visit_counts(spark, base):
    """Rows per page on the pages of the standard flow other than its last."""
    return filter_flow_pages(spark, base).groupBy("page_id").agg(F.count(F.lit(1)).alias("visits"))


def page_transition_counts(spark, base):
    """Moves per adjacent pair of the standard flow."""
    return (filter_flow_transitions(spark, base).groupBy("from_page", "to_page")
            .agg(F.count(F.lit(1)).alias("moves")))


def area_product_clicks(spark, base):
    """Clicks per (area, product)."""
    clicks = join_clicks_cities(spark, base)
    return clicks.groupBy("area", "click_product_id").agg(F.count(F.lit(1)).alias("click_count"))


def area_product_rank(spark, base):
    """Every product of every area with its competition rank by clicks, no task holding a whole area."""
    return ranked(area_product_clicks(spark, base), ["area"], "click_count").withColumn("rank", F.col("rank").cast("int"))


def top_k_global(spark, base):
    """The ten leading categories of the whole log (clicks, orders, payments, id)."""
    counts = categories.category_counts(_t(spark, base).actions())
    return top_k(counts, categories.rank_order(), 10)


def top_k_per_group(spark, base):
    """The ten sessions with most clicks on each category, ties cut by session id."""
    counts = category_session_clicks(spark, base)
    return cut_per_group(counts, ["category_id"], [F.desc("click_count"), F.asc("session_id")], 10)


def top_k_with_ties(spark, base):
    """Products of click rank three or better per area, ties kept."""
    best = cut_per_group(area_product_clicks(spark, base), ["area"], [F.desc("click_count")], 3, ties=True)
    return best.withColumn("rank", F.col("rank").cast("int"))


def explode_category_ids(spark, base):
    """One row per counted category of each action row, with its kind."""
    return category_events(_t(spark, base).actions(), ["session_id", "action_time"])


def page_jump_label(spark, base):
    """Every move with its ``a->b`` label."""
    moves = _moves(spark, base)
    return moves.select("session_id", "from_page", "to_page",
                        F.concat_ws("->", F.col("from_page").cast("string"),
                                    F.col("to_page").cast("string")).alias("page_jump"))


def format_percent(spark, base):
    """Every page-to-page share of the transition matrix printed as a percentage."""
    matrix = pages.page_transition_matrix(_t(spark, base).actions())
    return matrix.withColumn("share_text", percent_text(F.col("share")))


def ads_day(spark, base):
    """Each decoded ad record's epoch time and its UTC day."""
    return ads.decode_lines(_t(spark, base).ad_lines()).select("ts", "day")


def ads_key(spark, base):
    """Each decoded ad record's counting key ``day:area:city:ad``."""
    return ads.decode_lines(_t(spark, base).ad_lines()).select("day", "area", "city", "ads_id", "ads_key")


def city_remark(spark, base):
    """The city remark of every (area, product), before any ranking cut."""
    t = _t(spark, base)
    return areas.city_remarks(t.actions(), t.cities())


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) of the steps, with the standard parameters.
# ---------------------------------------------------------------------------

_KIND = """CASE WHEN click_category_id IS NOT NULL AND click_category_id <> -1 THEN 'click'
                 WHEN order_category_ids IS NOT NULL THEN 'order'
                 WHEN pay_category_ids IS NOT NULL THEN 'pay' END"""

_MOVES = """ordered AS (
  SELECT session_id, page_id AS from_page,
         lead(page_id) OVER (PARTITION BY session_id ORDER BY action_time, page_id, date) AS to_page
  FROM user_visit_action),
moves AS (SELECT * FROM ordered WHERE to_page IS NOT NULL)"""

_FLOW_PAIRS = "((from_page = 1 AND to_page = 2) OR (from_page = 2 AND to_page = 3) OR (from_page = 3 AND to_page = 4) " \
              "OR (from_page = 4 AND to_page = 5) OR (from_page = 5 AND to_page = 6) OR (from_page = 6 AND to_page = 7))"

_EVENTS = f"""kinds AS (SELECT *, {_KIND} AS kind FROM user_visit_action),
events AS (
  SELECT session_id, action_time, kind, unnest(CASE kind
      WHEN 'click' THEN [CAST(click_category_id AS VARCHAR)]
      WHEN 'order' THEN list_filter(string_split(order_category_ids, ','), lambda x: x <> '')
      WHEN 'pay' THEN list_filter(string_split(pay_category_ids, ','), lambda x: x <> '') END) AS category_id
  FROM kinds WHERE kind IS NOT NULL)"""

_AREA_CLICKS = """clicks AS (
  SELECT a.city_id, c.city_name, c.area, a.click_product_id
  FROM user_visit_action a JOIN city_info c ON a.city_id = c.city_id WHERE a.click_category_id > -1)"""

SCAN_ACTIONS_SQL = "SELECT * FROM user_visit_action"
TABLE_REPLACE_SQL = SCAN_ACTIONS_SQL
ADS_STREAM_SOURCE_SQL = "SELECT * FROM ad_lines"
FILTER_DATE_RANGE_SQL = "SELECT * FROM user_visit_action WHERE date >= '2026-03-03' AND date <= '2026-03-14'"
CLASSIFY_ACTIONS_SQL = f"SELECT *, {_KIND} AS kind FROM user_visit_action"
FILTER_CLICKS_SQL = "SELECT * FROM user_visit_action WHERE click_category_id > -1"
SESSION_PAGE_TRANSITIONS_SQL = f"WITH {_MOVES} SELECT session_id, from_page, to_page FROM moves"
FILTER_FLOW_TRANSITIONS_SQL = f"WITH {_MOVES} SELECT session_id, from_page, to_page FROM moves WHERE {_FLOW_PAIRS}"
FILTER_FLOW_PAGES_SQL = "SELECT * FROM user_visit_action WHERE page_id IN (1, 2, 3, 4, 5, 6)"
JOIN_ACTIONS_USERS_SQL = "SELECT a.* FROM user_visit_action a JOIN user_info u ON a.user_id = u.user_id"
JOIN_CLICKS_CITIES_SQL = f"WITH {_AREA_CLICKS} SELECT * FROM clicks"
SEMI_JOIN_TOP_CATEGORIES_SQL = """
WITH conditioned AS (
  SELECT a.* FROM user_visit_action a JOIN user_info u ON a.user_id = u.user_id AND u.age >= 20 AND u.age <= 50),
kinds AS (SELECT *, CASE WHEN click_category_id IS NOT NULL AND click_category_id <> -1 THEN 'click'
                         WHEN order_category_ids IS NOT NULL THEN 'order'
                         WHEN pay_category_ids IS NOT NULL THEN 'pay' END AS kind FROM conditioned),
events AS (
  SELECT kind, unnest(CASE kind
      WHEN 'click' THEN [CAST(click_category_id AS VARCHAR)]
      WHEN 'order' THEN list_filter(string_split(order_category_ids, ','), lambda x: x <> '')
      WHEN 'pay' THEN list_filter(string_split(pay_category_ids, ','), lambda x: x <> '') END) AS category_id
  FROM kinds WHERE kind IS NOT NULL),
top AS (
  SELECT category_id FROM events GROUP BY category_id
  ORDER BY count_if(kind = 'click') DESC, count_if(kind = 'order') DESC, count_if(kind = 'pay') DESC, category_id
  LIMIT 10)
SELECT * FROM conditioned WHERE CAST(click_category_id AS VARCHAR) IN (SELECT category_id FROM top)
"""
JOIN_TRANSITIONS_VISITS_SQL = f"""
WITH {_MOVES},
hits AS (SELECT from_page, to_page, count(*) AS moves FROM moves WHERE {_FLOW_PAIRS} GROUP BY 1, 2),
visits AS (SELECT page_id, count(*) AS visits FROM user_visit_action GROUP BY 1)
SELECT CAST(from_page AS VARCHAR) || '->' || CAST(to_page AS VARCHAR) AS page_jump, moves, visits,
       moves / visits AS rate
FROM hits JOIN visits ON hits.from_page = visits.page_id
"""
CATEGORY_ACTION_COUNTS_SQL = f"WITH {_EVENTS} SELECT category_id, kind, count(*) AS n FROM events GROUP BY 1, 2"
CATEGORY_ACTION_PIVOT_SQL = f"""
WITH {_EVENTS}
SELECT category_id, CAST(count_if(kind = 'click') AS BIGINT) AS click_count,
       CAST(count_if(kind = 'order') AS BIGINT) AS order_count,
       CAST(count_if(kind = 'pay') AS BIGINT) AS pay_count
FROM events GROUP BY 1
"""
CATEGORY_SESSION_CLICKS_SQL = """
SELECT CAST(click_category_id AS VARCHAR) AS category_id, session_id, count(*) AS click_count
FROM user_visit_action WHERE click_category_id IS NOT NULL AND click_category_id <> -1 GROUP BY 1, 2
"""
PAGE_VISIT_COUNTS_SQL = """
SELECT page_id, count(*) AS visits FROM user_visit_action WHERE page_id IN (1, 2, 3, 4, 5, 6) GROUP BY 1
"""
PAGE_TRANSITION_COUNTS_SQL = f"""
WITH {_MOVES} SELECT from_page, to_page, count(*) AS moves FROM moves WHERE {_FLOW_PAIRS} GROUP BY 1, 2
"""
AREA_PRODUCT_CLICKS_SQL = f"""
WITH {_AREA_CLICKS} SELECT area, click_product_id, count(*) AS click_count FROM clicks GROUP BY 1, 2
"""
AREA_PRODUCT_RANK_SQL = f"""
WITH {_AREA_CLICKS},
counts AS (SELECT area, click_product_id, count(*) AS click_count FROM clicks GROUP BY 1, 2)
SELECT *, CAST(rank() OVER (PARTITION BY area ORDER BY click_count DESC) AS INTEGER) AS rank FROM counts
"""
TOP_K_WITH_TIES_SQL = f"SELECT * FROM ({AREA_PRODUCT_RANK_SQL}) WHERE rank <= 3"
TOP_K_GLOBAL_SQL = f"""
WITH {_EVENTS},
counts AS (
  SELECT category_id, CAST(count_if(kind = 'click') AS BIGINT) AS click_count,
         CAST(count_if(kind = 'order') AS BIGINT) AS order_count,
         CAST(count_if(kind = 'pay') AS BIGINT) AS pay_count
  FROM events GROUP BY 1)
SELECT *, CAST(row_number() OVER (ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id)
               AS INTEGER) AS rank
FROM counts ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id LIMIT 10
"""
TOP_K_PER_GROUP_SQL = f"""
SELECT category_id, session_id, click_count, CAST(rn AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY category_id ORDER BY click_count DESC, session_id) AS rn
  FROM ({CATEGORY_SESSION_CLICKS_SQL})) WHERE rn <= 10
"""
EXPLODE_CATEGORY_IDS_SQL = f"WITH {_EVENTS} SELECT session_id, action_time, kind, category_id FROM events"
PAGE_JUMP_LABEL_SQL = f"""
WITH {_MOVES}
SELECT session_id, from_page, to_page, CAST(from_page AS VARCHAR) || '->' || CAST(to_page AS VARCHAR) AS page_jump
FROM moves
"""

FORMAT_PERCENT_SQL = f"""
SELECT *, printf('%.2f%%', share * 100) AS share_text FROM ({PAGE_TRANSITION_MATRIX_SQL})
"""
ADS_DAY_SQL = f"WITH {_DECODE_SQL.strip()} SELECT ts, day FROM decoded"
ADS_KEY_SQL = f"""
WITH {_DECODE_SQL.strip()}
SELECT day, area, city, ads_id,
       concat_ws(':', coalesce(day, ''), coalesce(area, ''), coalesce(city, ''), coalesce(ads_id, '')) AS ads_key
FROM decoded
"""
TAG_TASK_ID_SQL = f"SELECT 'standard-run' AS task_id, * FROM ({AREA_TOP_PRODUCTS_SQL})"
CITY_REMARK_SQL = AREA_TOP_PRODUCTS_SQL.replace(
    "SELECT area, click_product_id, click_count, remark, CAST(rk AS INTEGER) AS rank\nFROM remarks WHERE rk <= 3",
    "SELECT area, click_product_id, click_count, remark FROM remarks")
