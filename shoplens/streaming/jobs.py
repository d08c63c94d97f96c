"""Streaming jobs over the ad-click topic and the action log.

Each ``start_*`` function wires a source stream through the batch operators
of :mod:`shoplens.operators.ads` (the same code decodes batch and stream)
into a sink, with a checkpoint so a stopped job resumes where it left off.
``available_now=True`` drains what is there and stops, which is how a
scheduled job (and a test) runs it; ``False`` keeps it running.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens import schemas
from shoplens.operators import ads
from shoplens.operators.categories import category_counts
from shoplens.session import path_exists
from shoplens.streaming.sinks import KeyedTable, run_append, run_upsert


@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming job keeps its checkpoint and writes its output."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def output(self) -> str:
        return f"{self.root}/output"

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"


def start_decode(lines: DataFrame, paths: StreamPaths, available_now: bool = True) -> StreamingQuery:
    """Decoded ad records, corrupt lines dropped, into an exactly-once file sink."""
    return run_append(ads.decode_lines(lines), paths.output, paths.checkpoint, available_now)


def start_corrupt_lines(lines: DataFrame, paths: StreamPaths, available_now: bool = True) -> StreamingQuery:
    """Undecodable records with their reason, appended to a quarantine table."""
    return run_append(ads.corrupt_lines(lines), paths.output, paths.checkpoint, available_now)


def start_blacklist_filter(lines: DataFrame, blacklist: DataFrame, paths: StreamPaths,
                           available_now: bool = True) -> StreamingQuery:
    """Decoded records without clicks of blacklisted users (a stream-static anti join)."""
    records = ads.decode_lines(lines).drop("ads_key")
    return run_append(ads.without_blacklisted(records, blacklist), paths.output, paths.checkpoint,
                      available_now)


def start_late_records(lines: DataFrame, max_delay_ms: int, paths: StreamPaths,
                       available_now: bool = True) -> StreamingQuery:
    """Records published more than ``max_delay_ms`` after their click."""
    return run_append(ads.late_records(lines, max_delay_ms), paths.output, paths.checkpoint, available_now)


def start_city_area_mismatches(lines: DataFrame, cities: DataFrame, paths: StreamPaths,
                               available_now: bool = True) -> StreamingQuery:
    """Records whose area disagrees with the shop's city table (a stream-static join)."""
    return run_append(ads.city_area_mismatches(lines, cities), paths.output, paths.checkpoint, available_now)


def start_publish(records: DataFrame, paths: StreamPaths, available_now: bool = True,
                  kafka_servers: str | None = None, topic: str = "ads_log") -> StreamingQuery:
    """Publish records, with their partition and offset, as keyless comma-separated lines to the ad topic.

    With ``kafka_servers`` the lines go to Kafka topic ``topic``; otherwise
    they are appended to a parquet archive of the topic at
    ``paths.table(topic)``.  Records with a null field or a comma, CR or LF
    in a field are refused.
    """
    lines = ads.to_messages(records)
    if kafka_servers:
        return run_append(lines, "", paths.checkpoint, available_now, fmt="kafka",
                          options={"kafka.bootstrap.servers": kafka_servers, "topic": topic})
    return run_append(lines, paths.table(topic), paths.checkpoint, available_now)


def _keyed(paths: StreamPaths, keys: list[str]) -> KeyedTable:
    """The job's result table."""
    return KeyedTable(paths.output, keys)


def start_daily_counts(lines: DataFrame, paths: StreamPaths, available_now: bool = True) -> StreamingQuery:
    """Clicks per (day, area, city, ad), kept up to date per key."""
    counts = ads.daily_counts(ads.decode_lines(lines))
    return run_upsert(counts, _keyed(paths, ["day", "area", "city", "ads_id"]), paths.checkpoint,
                      available_now)


def start_clean_daily_counts(lines: DataFrame, blacklist: DataFrame, paths: StreamPaths,
                             available_now: bool = True) -> StreamingQuery:
    """Clicks per (day, area, city, ad) without blacklisted users' clicks, kept up to date per key."""
    records = ads.without_blacklisted(ads.decode_lines(lines), blacklist)
    counts = ads.daily_counts(records)
    return run_upsert(counts, _keyed(paths, ["day", "area", "city", "ads_id"]), paths.checkpoint,
                      available_now)


def start_user_daily_counts(lines: DataFrame, paths: StreamPaths, available_now: bool = True) -> StreamingQuery:
    """Clicks per (day, user, ad), kept up to date per key."""
    counts = ads.user_daily_counts(ads.decode_lines(lines))
    return run_upsert(counts, _keyed(paths, ["day", "user_id", "ads_id"]), paths.checkpoint,
                      available_now)


def start_hourly_counts(lines: DataFrame, paths: StreamPaths, available_now: bool = True) -> StreamingQuery:
    """Clicks per ad and event-time hour; late records still count in their hour."""
    counts = ads.hourly_counts(ads.decode_lines(lines))
    return run_upsert(counts, _keyed(paths, ["window_start", "ads_id"]), paths.checkpoint, available_now)


def start_area_ad_counts(lines: DataFrame, paths: StreamPaths, available_now: bool = True) -> StreamingQuery:
    """Clicks per (day, area, ad), the input of the per-area top 3."""
    counts = ads.area_ad_counts(ads.decode_lines(lines))
    return run_upsert(counts, _keyed(paths, ["day", "area", "ads_id"]), paths.checkpoint,
                      available_now)


def start_distinct_users_approx(lines: DataFrame, paths: StreamPaths, available_now: bool = True) -> StreamingQuery:
    """Per (day, ad): clicks and a HyperLogLog++ estimate of distinct users."""
    counts = ads.distinct_users_approx(ads.decode_lines(lines))
    return run_upsert(counts, _keyed(paths, ["day", "ads_id"]), paths.checkpoint, available_now)


def start_dedup(lines: DataFrame, paths: StreamPaths, available_now: bool = True) -> StreamingQuery:
    """One row per distinct valid line with its first publication time and copies.

    The state holds one row per distinct line; a micro-batch writes only the
    lines it has seen, however large the table grows.
    """
    firsts = (lines.where(ads.is_valid_line()).groupBy("value")
              .agg(F.min("publish_ts").alias("first_publish_ts"), F.count(F.lit(1)).alias("copies")))
    return run_upsert(ads.decode_dedup(firsts), _keyed(paths, ["value"]),
                      paths.checkpoint, available_now)


def start_distinct_clicks(lines: DataFrame, paths: StreamPaths, available_now: bool = True) -> StreamingQuery:
    """Decoded records, of those with the same line only the first to arrive."""
    return run_append(ads.decode_lines(lines.select("value").dropDuplicates(["value"])), paths.output, paths.checkpoint,
                      available_now)


def start_blacklist_detect(lines: DataFrame, blacklist: DataFrame, limit: int, paths: StreamPaths,
                           available_now: bool = True) -> StreamingQuery:
    """Count clicks per (day, user, ad) of users not yet blacklisted; blacklist heavy clickers.

    After each micro-batch the users whose updated counts exceed ``limit``
    are merged into the blacklist table at ``paths.table('blacklist')``
    (seeded with the current blacklist; ids are only ever added).
    """
    counts = ads.blacklist_candidates(ads.decode_lines(lines), blacklist)
    merged = KeyedTable(paths.table("blacklist"), ["user_id"])
    merged.upsert(blacklist.select("user_id").distinct(), 0)

    def add_detected(batch: DataFrame, batch_id: int) -> None:
        flagged = batch.where(F.col("clicks") > F.lit(limit)).select("user_id").distinct()
        merged.upsert(flagged, batch_id + 1)

    return run_upsert(counts, _keyed(paths, ["day", "user_id", "ads_id"]), paths.checkpoint,
                      available_now, after=add_detected)


def start_archive(lines: DataFrame, paths: StreamPaths, available_now: bool = True) -> StreamingQuery:
    """Every record once in ``clicks``, by day, or with its problem in ``corrupt``, however often it is delivered.

    A micro-batch adds only records that are not there yet, so that one whose
    write was cut short can run again.  Copies of a record have the same day,
    and only the days at hand are searched for them.
    """
    position = ["partition_no", "record_offset"]

    def add(batch: DataFrame, _: int) -> None:
        once = batch.dropDuplicates(position).persist()
        for name, rows in (("clicks", ads.archived_clicks(once)), ("corrupt", ads.corrupt_lines(once, ("publish_ts",)))):
            held = read_archive(batch.sparkSession, paths, name)
            if name == "clicks":
                days = rows.select(F.coalesce("day", F.lit("")).alias("of")).distinct()
                held = held.join(days, F.coalesce("day", F.lit("")) == F.col("of"), "left_semi")
            new = rows.join(held.select(*position), position, "left_anti").select(*rows.columns)
            writer = new.write.mode("append")
            (writer.partitionBy("day") if name == "clicks" else writer).parquet(paths.table(name))
        once.unpersist()

    writer = lines.writeStream.option("checkpointLocation", paths.checkpoint).foreachBatch(add)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")).start()


def read_archive(spark: SparkSession, paths: StreamPaths, name: str) -> DataFrame:
    """Table ``clicks`` or ``corrupt`` of an archive, empty before its first record."""
    schema = schemas.AD_CLICKS if name == "clicks" else schemas.AD_QUARANTINE
    if not path_exists(spark, paths.table(name)):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(paths.table(name)).select(*schema.fieldNames())


def start_action_category_counts(actions: DataFrame, paths: StreamPaths,
                                  available_now: bool = True) -> StreamingQuery:
    """Running click, order and pay counts per category over action files."""
    counts = category_counts(actions)
    return run_upsert(counts, _keyed(paths, ["category_id"]), paths.checkpoint, available_now)


def drain(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish, re-raising its failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def read_output(spark: SparkSession, paths: StreamPaths, keyed: bool) -> DataFrame:
    """The job's result as a batch DataFrame."""
    if keyed:
        return KeyedTable(paths.output).read(spark)
    return spark.read.parquet(paths.output)
