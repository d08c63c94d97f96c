"""Runnable jobs: each takes a session and the folder holding the shop's
parquet tables, runs one report or check end to end and returns its result.

Jobs that write tables put them under the session's shared work folder
(``spark.checkpoint.dir``): report tables in the catalog database
``shop_reports``, streaming checkpoints and outputs in a folder per job and
source, so that a job called again goes on where it stopped.
The standard parameters below are those of the daily run.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import (
    activity, ads, areas, categories, customers, orders, pages, products, quality, search, tracked,
)
from shoplens.operators.conditions import Condition, conditioned_log, filter_attributes
from shoplens.plans import ad_reports, ingest, offline, warehouse
from shoplens.schemas import ACTION_COLUMNS
from shoplens.session import file_time, fresh_path, shared_work_dir
from shoplens.sources import ShopTables
from shoplens.sources.tables import register_tables
from shoplens.sources.interim import keep
from shoplens.sources.sinks import ReportSink, ensure_database, replace_table, truncate_load, write_split
from shoplens.streaming import jobs as streams
from shoplens.streaming.sinks import KeyedTable
from shoplens.streaming.sources import StreamSettings, file_actions

STANDARD_CONDITION = Condition(start_age=20, end_age=50)
STANDARD_TASK_ID = "standard-run"
STANDARD_FLOW = (1, 2, 3, 4, 5, 6, 7)
# Clicks by one user on one ad in one day above which the user is blacklisted.
STANDARD_CLICK_LIMIT = 10
# Actions of one user in an hour above which it is a crawler: one every ten seconds.
STANDARD_PACE_LIMIT = 360
# Publication delay above which an ad record counts as late (one minute).
STANDARD_MAX_DELAY_MS = 60_000
REPORT_DATABASE = "shop_reports"
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _tables(spark: SparkSession, base: str) -> ShopTables:
    """The shop tables under ``base``."""
    return ShopTables(spark, base)


def _database(spark: SparkSession, name: str) -> str:
    """Use catalog database ``name``, creating it in a new folder of the shared work folder.

    A catalog that already knows the database (a shared metastore) keeps
    its location; a new one gets an unused folder, so files of an earlier
    catalog can never collide with its managed tables.
    """
    ensure_database(spark, name, f"{fresh_path(spark, 'shoplens', 'warehouse')}/{name}.db")
    return name


def report_sink(spark: SparkSession, jdbc_url: str | None = None, jdbc_properties: dict[str, str] | None = None) -> ReportSink:
    """Where the report tables go: a relational database if an address is given, else the catalog.

    ``jdbc_properties`` are those of the connection: ``driver``, ``user``, ``password`` and whatever else it takes.
    """
    if jdbc_url:
        return ReportSink(jdbc_url=jdbc_url, jdbc_properties=jdbc_properties or {})
    return ReportSink(database=_database(spark, REPORT_DATABASE))


SOURCE_DATABASE = "shop_source"


def _catalog_tables(spark: SparkSession, base: str) -> ShopTables:
    """The action, user and city tables named in the source database, read through the catalog."""
    return register_tables(spark, base, _database(spark, SOURCE_DATABASE),
                           ("user_visit_action", "user_info", "city_info"))


def _log(t: ShopTables, condition: Condition) -> DataFrame:
    return conditioned_log(t.actions(), t.users(), condition)


# --- conditioned reports, written to their report tables ---------------------

def category_top10(spark: SparkSession, base: str, condition: Condition = STANDARD_CONDITION,
                   task_id: str = STANDARD_TASK_ID, jdbc_url: str | None = None,
                        jdbc_properties: dict[str, str] | None = None) -> DataFrame:
    """Ten leading categories of the conditioned log, truncate-loaded into category_top10."""
    t = _catalog_tables(spark, base)
    sink = report_sink(spark, jdbc_url, jdbc_properties)
    sink.truncate_load(categories.category_top10(_log(t, condition), task_id), "category_top10")
    return sink.read(spark, "category_top10")


def category_top_sessions(spark: SparkSession, base: str, condition: Condition = STANDARD_CONDITION,
                          task_id: str = STANDARD_TASK_ID, jdbc_url: str | None = None,
                        jdbc_properties: dict[str, str] | None = None) -> DataFrame:
    """Ten busiest sessions of each top category, truncate-loaded into category_top10_session_count."""
    t = _catalog_tables(spark, base)
    sink = report_sink(spark, jdbc_url, jdbc_properties)
    log = _log(t, condition)
    top = categories.category_top10(log, task_id)
    sink.truncate_load(categories.category_top_sessions(log, top, task_id),
                       "category_top10_session_count")
    return sink.read(spark, "category_top10_session_count")


def page_conversion_rate(spark: SparkSession, base: str, condition: Condition = STANDARD_CONDITION,
                         task_id: str = STANDARD_TASK_ID, jdbc_url: str | None = None,
                        jdbc_properties: dict[str, str] | None = None) -> DataFrame:
    """Flow-pair conversion rates of the conditioned log, truncate-loaded into page_conversion_rate."""
    t = _catalog_tables(spark, base)
    sink = report_sink(spark, jdbc_url, jdbc_properties)
    sink.truncate_load(pages.page_conversion_rate(_log(t, condition), condition.page_flow, task_id),
                       "page_conversion_rate")
    return sink.read(spark, "page_conversion_rate")


def area_top_products(spark: SparkSession, base: str, jdbc_url: str | None = None,
                        jdbc_properties: dict[str, str] | None = None) -> DataFrame:
    """Top-3 products per area with a city remark, replacing table area_click_top10."""
    t = _catalog_tables(spark, base)
    sink = report_sink(spark, jdbc_url, jdbc_properties)
    sink.replace(areas.area_top_products(t.actions(), t.cities()), "area_click_top10")
    return sink.read(spark, "area_click_top10")


def offline_reports_run(spark: SparkSession, base: str, condition: Condition = STANDARD_CONDITION,
                        task_id: str = STANDARD_TASK_ID, jdbc_url: str | None = None,
                        jdbc_properties: dict[str, str] | None = None) -> DataFrame:
    """The four shop reports as one run with one task id; row counts of the written tables."""
    return offline.offline_reports_run(_catalog_tables(spark, base), condition, task_id,
                                       report_sink(spark, jdbc_url, jdbc_properties))


def filter_attributes_job(spark: SparkSession, base: str) -> DataFrame:
    """The standard condition with every attribute list off."""
    t = _tables(spark, base)
    return filter_attributes(t.actions(), t.users(), STANDARD_CONDITION)


def warehouse_load(spark: SparkSession, base: str) -> DataFrame:
    """Replace the warehouse's action, user, city and product tables; row counts read back."""
    return warehouse.warehouse_load(_tables(spark, base), _database(spark, "shop_warehouse"))


def actions_partition_overwrite(spark: SparkSession, base: str) -> DataFrame:
    """Write the log into a date-partitioned table, replacing only its dates; counts per date."""
    return warehouse.actions_partition_overwrite(
        _tables(spark, base).actions(), fresh_path(spark, "shoplens", "actions_by_date"))


# --- whole-log reports --------------------------------------------------------

def _actions(spark: SparkSession, base: str) -> DataFrame:
    return _tables(spark, base).actions()


def category_action_counts_daily(spark, base):
    """Click, order and pay counts per filing date and category."""
    return categories.category_action_counts_daily(_actions(spark, base))


def daily_category_top10(spark, base):
    """Ten leading categories of each filing day."""
    return categories.daily_category_top10(_actions(spark, base))


def area_category_top10(spark, base):
    """Ten leading categories of each area."""
    t = _tables(spark, base)
    return categories.area_category_top10(t.actions(), t.cities())


def category_order_pay_rates(spark, base):
    """Orders per click and payments per order of each category."""
    return categories.category_order_pay_rates(_actions(spark, base))


def category_pairs_in_orders(spark, base):
    """How often two categories are ordered together in one order row."""
    return categories.category_pairs_in_orders(_actions(spark, base))


def category_session_funnel(spark, base):
    """Per category, sessions that click it, then order it, then pay for it."""
    return categories.category_session_funnel(_actions(spark, base))


def category_distinct_users(spark, base):
    """Clicks and exact distinct sessions and users per clicked category."""
    return categories.category_distinct_users(_actions(spark, base))


def category_distinct_users_approx(spark, base):
    """Clicks and estimated distinct sessions and users per clicked category."""
    return categories.category_distinct_users(_actions(spark, base), approximate=True)


def age_band_category_clicks(spark, base):
    """Clicks per category for each ten-year age band of the clicking users."""
    t = _tables(spark, base)
    return categories.age_band_category_clicks(t.actions(), t.users())


def profession_gender_clicks(spark, base):
    """Clicks per category for each profession and gender."""
    t = _tables(spark, base)
    return categories.profession_gender_clicks(t.actions(), t.users())


def user_top_categories(spark, base):
    """Each user's three most clicked categories."""
    return categories.user_top_categories(_actions(spark, base))


def area_top_categories(spark, base):
    """Categories of click rank three or better per area, ties kept."""
    t = _tables(spark, base)
    return categories.area_top_categories(t.actions(), t.cities())


def product_action_counts(spark, base):
    """Click, order and pay counts per product."""
    return products.product_action_counts(_actions(spark, base))


def product_top10(spark, base):
    """Ten leading products by clicks, orders and payments."""
    return products.product_top10(_actions(spark, base))


def product_click_to_order_rate(spark, base):
    """Order rows naming each clicked product relative to its clicks."""
    return products.product_click_to_order_rate(_actions(spark, base))


def product_pairs_in_orders(spark, base):
    """How often two products are ordered together in one order row."""
    return products.product_pairs_in_orders(_actions(spark, base))


def product_distinct_buyers(spark, base):
    """Payment rows and distinct paying users per paid product."""
    return products.product_distinct_buyers(_actions(spark, base))


def product_label_area_clicks(spark, base):
    """Clicks per area and catalogue label."""
    t = _tables(spark, base)
    return products.product_label_area_clicks(t.actions(), t.cities(), t.products())


def city_product_clicks(spark, base):
    """Clicks per city and product, with the city's name where known."""
    t = _tables(spark, base)
    return products.city_product_clicks(t.actions(), t.cities())


def daily_area_top_products(spark, base):
    """Products of click rank three or better per filing day and area, ties kept."""
    t = _tables(spark, base)
    return areas.daily_area_top_products(t.actions(), t.cities())


def page_transition_matrix(spark, base):
    """Counts and shares of every page-to-next-page move."""
    return pages.page_transition_matrix(_actions(spark, base))


def page_next_top3(spark, base):
    """The three pages most often visited right after each page."""
    return pages.page_next_top3(_actions(spark, base))


def page_conversion_rate_by_day(spark, base):
    """Flow-pair conversion per filing day over the whole log, with counts."""
    return pages.page_conversion_rate_by_day(_actions(spark, base), STANDARD_FLOW)


def page_dwell_time(spark, base):
    """Views, mean and longest stay per page before the next action."""
    return pages.page_dwell_time(_actions(spark, base))


def page_flow_funnel(spark, base):
    """Sessions following each growing prefix of the page flow as consecutive actions."""
    return pages.page_flow_funnel(_actions(spark, base), STANDARD_FLOW)


def landing_page_counts(spark, base):
    """Sessions starting on each page."""
    return pages.landing_page_counts(_actions(spark, base))


def exit_page_counts(spark, base):
    """Sessions ending on each page."""
    return pages.exit_page_counts(_actions(spark, base))


def session_bounce_rate(spark, base):
    """Per landing page, sessions, single-action sessions and their share."""
    return pages.session_bounce_rate(_actions(spark, base))


def page_rank(spark, base):
    """PageRank of pages in the graph of session moves."""
    return pages.page_rank(_actions(spark, base))


def session_summary(spark, base):
    """One summary row per session: user, time span, counts by kind, pages."""
    return activity.session_summary(_actions(spark, base))


def session_length_quantiles(spark, base):
    """Approximate median, 90th and 99th percentile of actions per session."""
    return activity.session_length_quantiles(_actions(spark, base))


def user_activity_summary(spark, base):
    """One row per user of the log with activity counts, first and last times."""
    t = _tables(spark, base)
    return activity.user_activity_summary(t.actions(), t.users())


def top_users_by_actions(spark, base):
    """The ten users with most actions."""
    return activity.top_users_by_actions(_actions(spark, base))


def daily_active_users(spark, base):
    """Exact distinct users, sessions and actions per filing day."""
    return activity.daily_active_users(_actions(spark, base))


def daily_active_users_approx(spark, base):
    """Estimated distinct users and sessions and exact actions per filing day."""
    return activity.daily_active_users(_actions(spark, base), approximate=True)


def hourly_action_counts(spark, base):
    """Actions per day, hour and kind by the action's own time."""
    return activity.hourly_action_counts(_actions(spark, base))


def new_users_per_day(spark, base):
    """Users acting for the first time on each day."""
    return activity.new_users_per_day(_actions(spark, base))


def user_retention(spark, base):
    """Share of each day's new users who come back one, two and more days later."""
    return activity.user_retention(_actions(spark, base))


def unpaid_orders(spark, base):
    """Products that users ordered and have not paid for since, for payment reminders."""
    t = _tables(spark, base)
    return orders.unpaid_orders(t.tracked_actions(), t.products())


def customer_scores(spark: SparkSession, base: str, zone: str = "UTC", jdbc_url: str | None = None,
                    jdbc_properties: dict[str, str] | None = None) -> DataFrame:
    """Paying users scored by how recently and how often they paid; replaces table customer_scores."""
    t = _tables(spark, base)
    sink = report_sink(spark, jdbc_url, jdbc_properties)
    sink.truncate_load(customers.customer_scores(t.actions(), t.tracked_actions(), zone), "customer_scores")
    return sink.read(spark, "customer_scores")


def crawler_cleanup_run(spark: SparkSession, base: str, limit: int = STANDARD_PACE_LIMIT) -> DataFrame:
    """Users acting faster than people can; the log without them goes to table human_actions, for reports to read."""
    actions = _tables(spark, base).actions()
    found = keep(customers.crawlers(actions, limit))
    replace_table(actions.join(found, "user_id", "left_anti").select(*actions.columns),
                  f"{_database(spark, 'shop_warehouse')}.human_actions")
    return found


def tracked_actions_import(spark: SparkSession, base: str, zone: str = "UTC") -> DataFrame:
    """The app's actions as rows of the action log, which reports on database shop_log then cover too.

    There, ``user_visit_action`` shows the web log and the imported rows as one
    log, without copying the former.  Actions without a category go to
    ``app_actions_quarantine``.  Each import replaces the one before.
    """
    t = _tables(spark, base)
    database = _database(spark, "shop_log")
    found = keep(tracked.with_categories(t.tracked_actions(), t.actions()))
    replace_table(found.where(tracked.lacks_category()).drop("category_id"), f"{database}.app_actions_quarantine")
    replace_table(tracked.as_log_rows(found.where(~tracked.lacks_category()), zone), f"{database}.app_actions")
    register_tables(spark, base, database, ("user_info", "city_info"))
    spark.sql(f"DROP TABLE IF EXISTS {database}.web_actions")
    spark.catalog.createTable(f"{database}.web_actions", path=t.location("user_visit_action"), source="parquet")
    columns = ", ".join(ACTION_COLUMNS)
    spark.sql(f"CREATE OR REPLACE VIEW {database}.user_visit_action AS SELECT {columns} FROM {database}.web_actions "
              f"UNION ALL SELECT {columns} FROM {database}.app_actions")
    return spark.table(f"{database}.app_actions")


def ads_order_attribution(spark, base):
    """Shop orders credited to the ad that their user clicked last in the day before."""
    t = _tables(spark, base)
    return orders.ads_order_attribution(t.ad_lines(), t.actions())


def search_keyword_top10(spark, base):
    """Ten most searched normalised keywords."""
    return search.search_keyword_top10(_actions(spark, base))


def area_search_keyword_top3(spark, base):
    """Normalised keywords of search rank three or better per area, ties kept."""
    t = _tables(spark, base)
    return search.area_search_keyword_top3(t.actions(), t.cities())


def search_to_order_sessions(spark, base):
    """Per keyword, sessions that searched it and those that ordered afterwards."""
    return search.search_to_order_sessions(_actions(spark, base))


def actions_dedup(spark, base):
    """The log with rows delivered more than once reduced to one copy."""
    return quality.actions_dedup(_actions(spark, base))


def late_actions(spark, base):
    """Rows filed under a day other than their action's day, with the lag."""
    return quality.late_actions(_actions(spark, base))


def malformed_id_lists(spark, base):
    """Every malformed order or payment id list with its problem."""
    return quality.malformed_id_lists(_actions(spark, base))


def orphan_actions(spark, base):
    """Rows whose user or city is missing from the dimensions."""
    t = _tables(spark, base)
    return quality.orphan_actions(t.actions(), t.users(), t.cities())


def user_info_conflicts(spark, base):
    """Users listed more than once with differing values."""
    return quality.user_info_conflicts(_tables(spark, base).users())


def validate_actions(spark, base):
    """Check every row; write clean rows to table ``clean_actions`` and the rest to ``quarantined_actions``.

    One pass over the log and one write, split by status; both tables of
    database ``shop_checked`` stand on the files of their status.  Returns
    the rows of both tables.
    """
    t = _tables(spark, base)
    checked = quality.validate_actions(t.actions(), t.users(), t.cities())
    root = fresh_path(spark, "shoplens", "validated")
    status = F.when(F.col("problem").isNull(), F.lit("clean")).otherwise(F.lit("quarantined"))
    write_split(checked.withColumn("status", status), "status", 2, root)
    database = _database(spark, "shop_checked")
    for name in ("clean", "quarantined"):
        spark.sql(f"DROP TABLE IF EXISTS {database}.{name}_actions")
        spark.catalog.createTable(f"{database}.{name}_actions", path=f"{root}/status={name}", source="parquet",
                                  schema=checked.schema)
    return spark.table(f"{database}.clean_actions").union(spark.table(f"{database}.quarantined_actions"))


def actions_ingest_run(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Load the action log as one delivery; tables loaded_actions and faulty_actions of shop_warehouse show all deliveries."""
    t = _tables(spark, base)
    store = store or f"{shared_work_dir(spark)}/shoplens/ingested_actions"
    counts = keep(ingest.ingest_actions(t.actions(), t.users(), t.cities(), store))
    ingest.name_tables(spark, store, _database(spark, "shop_warehouse"))
    return counts


def blacklist_add(spark, base):
    """Merge the blacklist requests into a blacklist table, twice; the second merge changes nothing."""
    t = _tables(spark, base)
    database = _database(spark, "shop_ads")
    table = f"{database}.blacklist"
    replace_table(t.blacklist(), table)
    warehouse.merge_into_blacklist(t.blacklist_requests(), table)
    return warehouse.merge_into_blacklist(t.blacklist_requests(), table)


# --- streaming jobs, drained with availableNow and read back ------------------

def stream_paths(spark: SparkSession, name: str, source: str, settings: StreamSettings = StreamSettings()) -> streams.StreamPaths:
    """Where streaming job ``name`` keeps its checkpoint and results between runs.

    By default that is a folder of its own for each ``source``: calling the job
    again reads only what is new there.  A single file that was written anew is
    another source; a folder may grow.
    """
    if settings.root:
        return streams.StreamPaths(f"{settings.root.rstrip('/')}/{name}")
    known = f"{settings.servers}/{settings.topic}" if settings.servers else f"{source} {file_time(spark, source)}"
    return streams.StreamPaths(
        f"{shared_work_dir(spark)}/shoplens/streams/{name}/{hashlib.sha256(known.encode()).hexdigest()[:32]}")


def stream_session(spark: SparkSession) -> SparkSession:
    """A child session for starting streams, with state partitions sized to the cluster.

    A streaming aggregate keeps as many state partitions as
    ``spark.sql.shuffle.partitions`` says when it first starts, and adaptive
    execution does not shrink them, so the child session sets that to the
    cluster's default parallelism.  State is kept on disk rather than in the
    executors' memory.  The caller's session and its settings are left alone;
    results are read back through the caller's session.
    """
    child = spark.newSession()
    child.conf.set("spark.sql.shuffle.partitions", str(spark.sparkContext.defaultParallelism))
    child.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    return child


def ad_line_stream(spark: SparkSession, base: str, settings: StreamSettings = StreamSettings()) -> DataFrame:
    """The ad topic as a stream from its first record: the one that ``settings`` name, or that under ``base``."""
    return settings.ad_lines(spark, _tables(spark, base).location("ad_lines"))


def _topic(base: str) -> str:
    return f"{base.rstrip('/')}/ad_lines.parquet"


def _append_result(spark, query, paths, like: DataFrame) -> DataFrame:
    streams.drain(query)
    return spark.read.schema(like.schema).parquet(paths.output)


def ads_stream_decode(spark, base, settings=StreamSettings()):
    """Decode the ad topic as a stream into typed records; corrupt lines dropped."""
    paths = stream_paths(spark, "ads_stream_decode", _topic(base), settings)
    lines = ad_line_stream(stream_session(spark), base, settings)
    return _append_result(spark, streams.start_decode(lines, paths), paths, ads.decode_lines(lines))


def ads_corrupt_lines(spark, base, settings=StreamSettings()):
    """Quarantine every undecodable ad-topic record with its reason."""
    paths = stream_paths(spark, "ads_corrupt_lines", _topic(base), settings)
    lines = ad_line_stream(stream_session(spark), base, settings)
    return _append_result(spark, streams.start_corrupt_lines(lines, paths), paths, ads.corrupt_lines(lines))


def ads_blacklist_filter(spark, base, settings=StreamSettings()):
    """Decoded ad clicks without those of blacklisted users."""
    paths = stream_paths(spark, "ads_blacklist_filter", _topic(base), settings)
    lines = ad_line_stream(stream_session(spark), base, settings)
    blacklist = _tables(lines.sparkSession, base).blacklist()
    like = ads.decode_lines(lines).drop("ads_key")
    return _append_result(spark, streams.start_blacklist_filter(lines, blacklist, paths), paths, like)


def ads_late_records(spark, base, settings=StreamSettings()):
    """Ad records published more than a minute after their click."""
    paths = stream_paths(spark, "ads_late_records", _topic(base), settings)
    lines = ad_line_stream(stream_session(spark), base, settings)
    like = ads.late_records(lines, STANDARD_MAX_DELAY_MS)
    return _append_result(spark, streams.start_late_records(lines, STANDARD_MAX_DELAY_MS, paths), paths, like)


def ads_city_area_mismatch(spark, base, settings=StreamSettings()):
    """Ad records whose area disagrees with the area the city table gives their city."""
    paths = stream_paths(spark, "ads_city_area_mismatch", _topic(base), settings)
    lines = ad_line_stream(stream_session(spark), base, settings)
    cities = _tables(lines.sparkSession, base).cities()
    like = ads.city_area_mismatches(lines, cities)
    return _append_result(spark, streams.start_city_area_mismatches(lines, cities, paths), paths, like)


def ads_stream_publish(spark, base, settings=StreamSettings()):
    """Re-publish the decoded records as lines to topic ads_log, on Kafka if servers are named, else as files.

    Returns the lines of the files, or those that went to Kafka.
    """
    paths = stream_paths(spark, "ads_stream_publish", _topic(base), StreamSettings(root=settings.root))
    lines = ad_line_stream(stream_session(spark), base)
    records = ads.decode_lines(lines, keep=("partition_no", "record_offset"))
    streams.drain(streams.start_publish(records, paths, kafka_servers=settings.servers, topic=settings.topic))
    if settings.servers:
        return ads.to_lines(ads.decode_lines(_tables(spark, base).ad_lines()))
    return spark.read.schema(ads.to_messages(records).schema).parquet(paths.table(settings.topic)).select("value")


def ads_archive_run(spark, base, settings=StreamSettings()):
    """Archive each record of the topic once, in tables ad_clicks and ad_clicks_quarantine; progress per partition."""
    paths = stream_paths(spark, "ads_archive_run", _topic(base), settings)
    streams.drain(streams.start_archive(ad_line_stream(stream_session(spark), base, settings), paths))
    database = _database(spark, "shop_ads")
    for table, name in (("ad_clicks", "clicks"), ("ad_clicks_quarantine", "corrupt")):
        spark.sql(f"DROP TABLE IF EXISTS {database}.{table}")
        columns = streams.read_archive(spark, paths, name)
        days = "PARTITIONED BY (day)" if name == "clicks" else ""
        fields = ", ".join(f"{c} {t}" for c, t in columns.dtypes)
        spark.sql(f"CREATE TABLE {database}.{table} ({fields}) USING parquet {days} LOCATION '{paths.table(name)}'")
        if days:
            spark.sql(f"MSCK REPAIR TABLE {database}.{table}")
    return ads.archive_progress(spark.table(f"{database}.ad_clicks"), spark.table(f"{database}.ad_clicks_quarantine"))


def _keyed_result(spark, query, paths) -> DataFrame:
    streams.drain(query)
    KeyedTable(paths.output).merge(spark)
    return streams.read_output(spark, paths, keyed=True)


def ads_daily_counts(spark, base, settings=StreamSettings()):
    """Streaming clicks per day, area, city and ad."""
    paths = stream_paths(spark, "ads_daily_counts", _topic(base), settings)
    return _keyed_result(spark, streams.start_daily_counts(ad_line_stream(stream_session(spark), base, settings), paths), paths).select(
        "day", "area", "city", "ads_id", "clicks")


def ads_clean_daily_counts(spark, base, settings=StreamSettings()):
    """Streaming clicks per day, area, city and ad, leaving out blacklisted users' clicks."""
    paths = stream_paths(spark, "ads_clean_daily_counts", _topic(base), settings)
    lines = ad_line_stream(stream_session(spark), base, settings)
    blacklist = _tables(lines.sparkSession, base).blacklist()
    query = streams.start_clean_daily_counts(lines, blacklist, paths)
    return _keyed_result(spark, query, paths).select("day", "area", "city", "ads_id", "clicks")


def ads_user_daily_counts(spark, base, settings=StreamSettings()):
    """Streaming clicks per day, user and ad."""
    paths = stream_paths(spark, "ads_user_daily_counts", _topic(base), settings)
    return _keyed_result(spark, streams.start_user_daily_counts(ad_line_stream(stream_session(spark), base, settings), paths), paths).select(
        "day", "user_id", "ads_id", "clicks")


def ads_hourly_counts(spark, base, settings=StreamSettings()):
    """Streaming clicks per ad and event-time hour."""
    paths = stream_paths(spark, "ads_hourly_counts", _topic(base), settings)
    return _keyed_result(spark, streams.start_hourly_counts(ad_line_stream(stream_session(spark), base, settings), paths), paths).select(
        "window_start", "ads_id", "clicks")


def ads_daily_area_top3(spark, base, settings=StreamSettings()):
    """Three most clicked ads per day and area, from streaming counts."""
    paths = stream_paths(spark, "ads_daily_area_top3", _topic(base), settings)
    counts = _keyed_result(spark, streams.start_area_ad_counts(ad_line_stream(stream_session(spark), base, settings), paths), paths)
    return ads.daily_area_top3(counts)


def ads_distinct_users_approx(spark, base, settings=StreamSettings()):
    """Streaming clicks and estimated distinct users per day and ad."""
    paths = stream_paths(spark, "ads_distinct_users_approx", _topic(base), settings)
    return _keyed_result(spark, streams.start_distinct_users_approx(ad_line_stream(stream_session(spark), base, settings), paths),
                         paths).select("day", "ads_id", "clicks", "users")


def ads_stream_dedup(spark, base, settings=StreamSettings()):
    """Streaming deduplication of republished ad records with first publication and copies."""
    paths = stream_paths(spark, "ads_stream_dedup", _topic(base), settings)
    return _keyed_result(spark, streams.start_dedup(ad_line_stream(stream_session(spark), base, settings), paths), paths).select(
        "value", "ts", "area", "city", "user_id", "ads_id", "first_publish_ts", "copies")


def ads_reports_run(spark: SparkSession, base: str, limit: int = STANDARD_CLICK_LIMIT,
                    settings: StreamSettings = StreamSettings(), jdbc_url: str | None = None,
                    jdbc_properties: dict[str, str] | None = None) -> DataFrame:
    """All ad reports in one run: quarantine, blacklist, daily and hourly clicks, and area leaders."""
    return ad_reports.ads_reports_run(
        spark, ad_line_stream(stream_session(spark), base, settings), _tables(spark, base).blacklist(), limit,
        report_sink(spark, jdbc_url, jdbc_properties), stream_paths(spark, "ads_reports_run", _topic(base), settings).root)


def ads_blacklist_detect(spark, base, settings=StreamSettings()):
    """Users clicking one ad more than ten times a day; merged into table blacklist of database shop_ads."""
    paths = stream_paths(spark, "ads_blacklist_detect", _topic(base), settings)
    lines = ad_line_stream(stream_session(spark), base, settings)
    blacklist = _tables(lines.sparkSession, base).blacklist()
    counts = _keyed_result(
        spark, streams.start_blacklist_detect(lines, blacklist, STANDARD_CLICK_LIMIT, paths), paths)
    found = keep(ads.detect_blacklist(counts, STANDARD_CLICK_LIMIT))
    table = f"{_database(spark, 'shop_ads')}.blacklist"
    barred = _tables(spark, base).blacklist().union(found.select("user_id"))
    if spark.catalog.tableExists(table):
        barred = barred.union(spark.table(table).select("user_id"))
    truncate_load(barred.distinct(), table)
    return found


def actions_stream_category_counts(spark, base, settings=StreamSettings()):
    """Running category counts over the action log read as a stream of files."""
    log = _tables(spark, base).location("user_visit_action")
    paths = stream_paths(spark, "actions_stream_category_counts", log, StreamSettings(root=settings.root))
    stream = file_actions(stream_session(spark), log)
    return _keyed_result(spark, streams.start_action_category_counts(stream, paths), paths).select(
        "category_id", "click_count", "order_count", "pay_count")


# --- learned models -------------------------------------------------------------

def product_recommendations(spark, base):
    """Ten products per user from a category-propensity model (last 3 days held out for training labels)."""
    from shoplens.operators import models
    t = _tables(spark, base)
    return models.product_recommendations(t.actions(), t.products())


def session_pay_prediction(spark, base):
    """Payment predictions for the sessions of the last 3 start days, from a model trained on earlier ones."""
    from shoplens.operators import models
    t = _tables(spark, base)
    return models.session_pay_prediction(t.actions(), t.users())
