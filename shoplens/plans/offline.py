"""The offline run: the four shop reports as one job with one task id.

The conditioned action log is built once -- projected to the seven columns
the three conditioned reports use and checkpointed in the shared folder, so
it survives the loss of executors and costs no executor memory -- and feeds
the category top 10, the busiest sessions of those categories and the page
conversion rates; the per-area product ranking reads the whole
unconditioned log.  The
first three tables are truncate-loaded (their definitions stay, earlier
runs' rows go) and stamped with the task id; the area table is replaced.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.areas import area_top_products
from shoplens.operators.categories import category_top10, category_top_sessions
from shoplens.operators.conditions import Condition, conditioned_log
from shoplens.operators.pages import page_conversion_rate
from shoplens.sources import ShopTables
from shoplens.session import ensure_checkpoint_dir
from shoplens.sources.sinks import ReportSink

# Columns of the conditioned log that the three conditioned reports read.
LOG_COLUMNS = ("date", "session_id", "page_id", "action_time", "click_category_id",
               "order_category_ids", "pay_category_ids")
REPORT_TABLES = ("category_top10", "category_top10_session_count", "page_conversion_rate", "area_click_top10")


def offline_reports_run(tables: ShopTables, condition: Condition, task_id: str, sink: ReportSink,
                        top_categories: int = 10, top_sessions: int = 10, top_products: int = 3) -> DataFrame:
    """Run and write the four reports; return each table's row count after the run."""
    spark = tables.spark
    actions, users, cities = tables.actions(), tables.users(), tables.cities()
    ensure_checkpoint_dir(spark)
    log = conditioned_log(actions, users, condition).select(*LOG_COLUMNS).checkpoint()
    top = category_top10(log, task_id, top_categories)
    sink.truncate_load(top, "category_top10")
    # The sessions report ranks within the same ten categories, recomputed from
    # the checkpointed log (cheap) rather than read back, so any sink will do.
    sink.truncate_load(category_top_sessions(log, top, task_id, top_sessions),
                       "category_top10_session_count")
    sink.truncate_load(page_conversion_rate(log, condition.page_flow, task_id), "page_conversion_rate")
    sink.replace(area_top_products(actions, cities, top_products), "area_click_top10")
    counts = [sink.read(spark, name).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("table_name"), "row_count") for name in REPORT_TABLES]
    return reduce(DataFrame.unionByName, counts)
