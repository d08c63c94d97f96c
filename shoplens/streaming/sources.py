"""Streaming sources: the ad-click topic and the action log as files.

The ad topic is read from Kafka in production (``kafka_ad_lines``) or from a
folder of parquet files holding the same record layout (``file_ad_lines``),
which is also how a topic archive is replayed.  Both give the columns of
``schemas.AD_LINES``: ``value``, ``partition_no``, ``record_offset`` and
``publish_ts``.  Offsets are tracked by the query's checkpoint.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens import schemas


def _glob(path: str) -> str:
    """A single-file path as a one-file glob (file streams need a folder or a glob)."""
    if any(ch in path for ch in "*?[{"):
        return path
    head, _, tail = path.rstrip("/").rpartition("/")
    return f"{head}/{tail[:-1]}[{tail[-1]}]" if tail else path


def file_ad_lines(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The ad topic replayed from parquet files under ``path``."""
    reader = spark.readStream.schema(schemas.AD_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(_glob(path)).to(schemas.AD_LINES)


def kafka_ad_lines(spark: SparkSession, bootstrap_servers: str, topic: str = "ads_log",
                   starting_offsets: str = "latest", options: dict[str, str] | None = None) -> DataFrame:
    """The ad topic read from Kafka (needs the spark-sql-kafka connector on the classpath).

    New queries start at ``starting_offsets``; a restarted query resumes
    from the offsets in its checkpoint.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return topic_records(reader.load())


def topic_records(messages: DataFrame) -> DataFrame:
    """Kafka's messages in the columns of an ad topic; keys and headers are left out."""
    return messages.select(
        F.col("value").cast("string").alias("value"),
        F.col("partition").cast("int").alias("partition_no"),
        F.col("offset").cast("long").alias("record_offset"),
        F.col("timestamp").alias("publish_ts"))


@dataclass(frozen=True)
class StreamSettings:
    """What all streaming jobs share: where the ad topic is, and where a job keeps its progress and results.

    With ``servers`` the jobs read, and publish to, Kafka topic ``topic``;
    ``options`` are handed to its reader.  Otherwise they read the topic's files.
    Jobs given the same ``root`` again go on where they stopped.
    """

    servers: str | None = None
    topic: str = "ads_log"
    options: dict[str, str] = field(default_factory=dict)
    root: str | None = None

    def ad_lines(self, spark: SparkSession, path: str) -> DataFrame:
        """The ad topic from its first record, or from where the job's checkpoint stands."""
        if self.servers:
            return kafka_ad_lines(spark, self.servers, self.topic, "earliest", self.options)
        return file_ad_lines(spark, path)


def file_actions(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The action log as a stream of parquet files under ``path``."""
    reader = spark.readStream.schema(schemas.USER_VISIT_ACTION)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(_glob(path)).to(schemas.USER_VISIT_ACTION)
