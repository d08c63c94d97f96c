"""The ad-click topic as one job: quarantine, blacklist, and counts without barred users."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import ads
from shoplens.sources.sinks import ReportSink
from shoplens.streaming import jobs as streams


def ads_reports_run(spark: SparkSession, lines: DataFrame, blacklist: DataFrame, limit: int, sink: ReportSink,
                    root: str) -> DataFrame:
    """Take in what is new on the topic, then renew five report tables.

    Two streams under ``root`` keep the corrupt records and each distinct
    click; run again with the same ``root``, they go on where they stopped.  A
    user may be barred for clicks that arrive last, and then no click of theirs
    counts, so the counts are made anew from all clicks kept.

    Writes ``ad_quarantine``, ``ad_blacklist`` (the given one and every user
    with more than ``limit`` clicks on one ad in a day), ``ad_daily_clicks``,
    ``ad_hourly_clicks`` and ``ad_area_top3``; returns the rows and clicks in
    each.
    """
    corrupt, clicks = (streams.StreamPaths(f"{root}/{name}") for name in ("corrupt", "clicks"))
    streams.drain(streams.start_corrupt_lines(lines, corrupt))
    streams.drain(streams.start_distinct_clicks(lines, clicks))

    quarantine = spark.read.schema(ads.corrupt_lines(lines).schema).parquet(corrupt.output)
    sink.truncate_load(quarantine, "ad_quarantine")
    records = spark.read.schema(ads.decode_lines(lines).schema).parquet(clicks.output)
    heavy = ads.user_daily_counts(records).where(F.col("clicks") > limit).select("user_id")
    barred = blacklist.select("user_id").union(heavy).where("user_id is not null").distinct()
    sink.truncate_load(barred, "ad_blacklist")
    counted = ads.without_blacklisted(records, sink.read(spark, "ad_blacklist"))
    sink.truncate_load(ads.daily_counts(counted), "ad_daily_clicks")
    sink.truncate_load(ads.hourly_counts(counted), "ad_hourly_clicks")
    by_area = sink.read(spark, "ad_daily_clicks").groupBy("day", "area", "ads_id").agg(F.sum("clicks").alias("clicks"))
    sink.truncate_load(ads.daily_area_top3(by_area), "ad_area_top3")

    none = F.lit(None).cast("long")
    sums = {"ad_quarantine": none, "ad_blacklist": none} | dict.fromkeys(
        ("ad_daily_clicks", "ad_hourly_clicks", "ad_area_top3"), F.coalesce(F.sum("clicks"), F.lit(0)))
    return reduce(DataFrame.union, (
        sink.read(spark, name).agg(F.count(F.lit(1)).alias("row_count"), total.alias("clicks"))
        .select(F.lit(name).alias("table_name"), "row_count", "clicks") for name, total in sums.items()))


ADS_REPORTS_RUN_SQL = """
WITH clicks AS (
  SELECT CAST(f[1] AS BIGINT) AS ts, nullif(f[2], '') AS area, nullif(f[3], '') AS city, nullif(f[4], '') AS user_id,
         nullif(f[5], '') AS ads_id, CAST(floor(CAST(f[1] AS BIGINT) / 86400000) AS BIGINT) AS day
  FROM (SELECT DISTINCT value, string_split(value, ',') AS f FROM ad_lines)
  WHERE len(f) = 5 AND regexp_full_match(f[1], '-?[0-9]+')),
barred AS (
  SELECT user_id FROM blacklist
  UNION SELECT user_id FROM clicks WHERE user_id IS NOT NULL GROUP BY user_id, ads_id, day HAVING count(*) > 10),
counted AS (SELECT * FROM clicks WHERE user_id IS NULL OR user_id NOT IN (SELECT user_id FROM barred)),
daily AS (SELECT day, area, city, ads_id, count(*) AS clicks FROM counted GROUP BY ALL),
hourly AS (SELECT floor(ts / 3600000) AS hour, ads_id, count(*) AS clicks FROM counted GROUP BY ALL),
by_area AS (SELECT day, area, ads_id, count(*) AS clicks FROM counted GROUP BY ALL),
top3 AS (
  SELECT * FROM by_area
  QUALIFY row_number() OVER (PARTITION BY day, area ORDER BY clicks DESC, ads_id NULLS FIRST) <= 3)
SELECT 'ad_quarantine' AS table_name, count(*) AS row_count, CAST(NULL AS BIGINT) AS clicks FROM ad_lines
WHERE NOT (len(string_split(value, ',')) = 5 AND regexp_full_match(string_split(value, ',')[1], '-?[0-9]+'))
UNION ALL SELECT 'ad_blacklist', count(*), NULL FROM barred
UNION ALL SELECT 'ad_daily_clicks', count(*), CAST(coalesce(sum(clicks), 0) AS BIGINT) FROM daily
UNION ALL SELECT 'ad_hourly_clicks', count(*), CAST(coalesce(sum(clicks), 0) AS BIGINT) FROM hourly
UNION ALL SELECT 'ad_area_top3', count(*), CAST(coalesce(sum(clicks), 0) AS BIGINT) FROM top3
"""
