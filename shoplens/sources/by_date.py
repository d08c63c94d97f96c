"""A store of rows by filing date, in which a delivery replaces exactly the dates that it holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shoplens.functions.times import valid_date
from shoplens.session import path_exists, setting
from shoplens.sources.interim import keep
from shoplens.sources.sinks import OPEN_FILES

# The folder of a row: its ``date``, or one that all texts share which are no dates.
DAY, OTHER = "filed_on", "other"
# A task with a range of rows seldom holds more dates.
DATES_AT_ONCE = 8


def read_dates(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All rows of the store; filter on ``filed_on`` to read only some dates."""
    return spark.read.schema(StructType([*schema.fields, StructField(DAY, StringType())])).parquet(path)


def replace_dates(rows: DataFrame, path: str, dates: DataFrame | None = None) -> DataFrame:
    """Store ``rows`` in place of what the store has for their dates, and return what it now has for these.

    Dates compare as text, whether or not they are valid, and null is one of
    them.  Storing the same rows again changes nothing.

    Rows are gathered by date before they are written.  Where the tasks of
    ``rows`` hold ranges of dates already, give their ``dates``, read from where
    that is cheap, and the rows are written as they lie.
    """
    spark, schema = rows.sparkSession, rows.schema
    folder = F.when(valid_date("date"), F.col("date")).otherwise(OTHER)
    found = rows if dates is None else dates
    delivered = keep(found.select(F.col("date").alias("_date"), folder.alias("_folder")).distinct())
    same = F.col("date").eqNullSafe(F.col("_date"))
    dealt = rows.withColumn(DAY, folder)
    if path_exists(spark, path):
        # These share a folder with dates that are to stay.
        others = read_dates(spark, path, schema).where(F.col(DAY) == OTHER).join(delivered, same, "left_anti")
        dealt = dealt.unionByName(keep(others.select(*dealt.columns)))
    def write(df: DataFrame) -> None:
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(DAY).parquet(path)

    if dates is None:
        write(dealt.hint("rebalance", DAY))
    else:
        with setting(spark, OPEN_FILES, DATES_AT_ONCE):
            write(dealt)
    # Only the folders of these dates are read.
    folders = delivered.select("_folder").distinct()
    stored = read_dates(spark, path, schema).join(folders, F.col(DAY) == F.col("_folder"), "left_semi")
    return stored.join(delivered, same, "left_semi")
