"""Loading deliveries of raw actions into the warehouse, with every row accounted for."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shoplens import schemas
from shoplens.operators import quality
from shoplens.session import setting
from shoplens.sources.by_date import DAY, read_dates, replace_dates


CHECKED_ACTION = StructType([*schemas.USER_VISIT_ACTION.fields, StructField("problem", StringType())])
FINER = 2


def ingest_actions(actions: DataFrame, users: DataFrame, cities: DataFrame, path: str) -> DataFrame:
    """Put a delivery into the store at ``path``, replacing exactly the dates that it holds.

    Repeated rows are dropped; every other action is stored once, with its
    ``problem`` if it has one.  Clean and faulty actions of a date share a
    partition, so that one write replaces both, even when all of a date's
    actions have become faulty.  :func:`clean_actions` and
    :func:`quarantined_actions` read them apart, as do the tables of
    :func:`name_tables`.

    Returns per ``date`` of the delivery, whatever its text, the rows
    ``delivered``, and how many of them were ``repeats``, ``quarantined`` and
    ``loaded``.  Loading a delivery again changes nothing.
    """
    spark = actions.sparkSession
    # A task sorts its whole range, so ranges are cut finer than usual; Spark merges those that turn out small.
    with setting(spark, "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
                 FINER * int(spark.conf.get("spark.sql.shuffle.partitions"))):
        distinct = quality.actions_dedup(actions, by_date=True)
        checked = quality.validate_actions(distinct, users, cities, log=actions)
        stored = replace_dates(checked.select(*CHECKED_ACTION.fieldNames()), path, dates=actions.select("date"))
    fate = F.when(F.col("problem").isNull(), "loaded").otherwise("quarantined")
    rows = actions.select("date", F.lit("delivered").alias("fate")).union(stored.select("date", fate))
    counts = rows.groupBy("date").agg(*(F.count_if(F.col("fate") == f).alias(f) for f in ("delivered", "quarantined", "loaded")))
    return counts.select(
        "date", "delivered", (F.col("delivered") - F.col("quarantined") - F.col("loaded")).alias("repeats"),
        "quarantined", "loaded")


def clean_actions(spark: SparkSession, path: str) -> DataFrame:
    """The loaded actions of all deliveries; filter on ``filed_on`` to read only some dates."""
    return read_dates(spark, path, CHECKED_ACTION).where("problem is null").drop("problem")


def quarantined_actions(spark: SparkSession, path: str) -> DataFrame:
    """The faulty actions of all deliveries, each with its problem."""
    return read_dates(spark, path, CHECKED_ACTION).where("problem is not null")


def name_tables(spark: SparkSession, path: str, database: str) -> None:
    """Show the store as ``loaded_actions`` and ``faulty_actions`` of ``database``, for jobs that read the catalog."""
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in CHECKED_ACTION)
    spark.sql(f"DROP TABLE IF EXISTS {database}.ingested_actions")
    spark.sql(f"CREATE TABLE {database}.ingested_actions ({fields}, {DAY} string) USING parquet "
              f"PARTITIONED BY ({DAY}) LOCATION '{path}'")
    spark.sql(f"MSCK REPAIR TABLE {database}.ingested_actions")
    columns = ", ".join(f"`{c}`" for c in (*schemas.ACTION_COLUMNS, DAY))
    for name, rows in (("loaded_actions", f"{columns} FROM {database}.ingested_actions WHERE problem IS NULL"),
                       ("faulty_actions", f"{columns}, problem FROM {database}.ingested_actions WHERE problem IS NOT NULL")):
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS SELECT {rows}")


ACTIONS_INGEST_RUN_SQL = f"""
WITH distinct_rows AS (SELECT DISTINCT * FROM ({quality.VALIDATE_ACTIONS_SQL})),
kept AS (
  SELECT date, count_if(problem IS NOT NULL) AS quarantined, count_if(problem IS NULL) AS loaded FROM distinct_rows GROUP BY date),
delivered AS (SELECT date, count(*) AS delivered FROM user_visit_action GROUP BY date)
SELECT d.date, delivered, delivered - quarantined - loaded AS repeats, quarantined, loaded
FROM delivered d JOIN kept k ON d.date IS NOT DISTINCT FROM k.date
"""
