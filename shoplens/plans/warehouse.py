"""Loading the warehouse tables and date-partitioned action batches."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens import schemas
from shoplens.operators.ads import blacklist_add
from shoplens.sources import ShopTables
from shoplens.sources.by_date import replace_dates
from shoplens.sources.sinks import ensure_database, replace_table, truncate_load

WAREHOUSE_TABLES = ("user_visit_action", "user_info", "city_info", "product_info")


def _row_counts(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    counts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    return reduce(DataFrame.unionByName, counts)


def warehouse_load(tables: ShopTables, database: str, location: str | None = None) -> DataFrame:
    """Replace the action, user, city and product tables of ``database``.

    Each input is bound by name to its fixed schema (a missing column
    fails), then the table is recreated with the input's rows
    unchanged -- repeats and dirty values stay.  Returns one row per table
    with the row count read back from the written table.
    """
    spark = tables.spark
    ensure_database(spark, database, location)
    for name in WAREHOUSE_TABLES:
        replace_table(tables.read(name), f"{database}.{name}")
    written = {name: spark.table(f"{database}.{name}") for name in WAREHOUSE_TABLES}
    return _row_counts(spark, written)


def actions_partition_overwrite(actions: DataFrame, path: str) -> DataFrame:
    """Write a batch of actions into the table at ``path``, which is partitioned by date.

    Only the dates present in the batch are replaced; other dates keep their
    rows.  Writing the same batch twice gives the same table.  Returns per
    batch date the row count read back from the table.
    """
    return (replace_dates(actions.select(*schemas.ACTION_COLUMNS), path)
            .groupBy("date").agg(F.count(F.lit(1)).alias("row_count")))


WAREHOUSE_LOAD_SQL = """
SELECT 'user_visit_action' AS table_name, count(*) AS row_count FROM user_visit_action
UNION ALL SELECT 'user_info', count(*) FROM user_info
UNION ALL SELECT 'city_info', count(*) FROM city_info
UNION ALL SELECT 'product_info', count(*) FROM product_info
"""

ACTIONS_PARTITION_OVERWRITE_SQL = """
SELECT date, count(*) AS row_count FROM user_visit_action GROUP BY date
"""


def merge_into_blacklist(requests: DataFrame, table: str) -> DataFrame:
    """Merge accepted request ids into catalog table ``table`` (one ``user_id`` column).

    Ids are only added, so running it again with the same requests leaves the
    table as it is.  A merge that fails leaves the earlier ids in place.
    Returns the table as written.
    """
    spark = requests.sparkSession
    truncate_load(blacklist_add(spark.table(table), requests), table)
    return spark.table(table)
