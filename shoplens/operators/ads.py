"""The ad-click topic: decoding its lines and counting clicks.

A topic line is ``ts,area,city,user_id,ads_id``.  It is valid when it splits
on commas into exactly five fields and the first is an optional minus sign
followed by ASCII digits (epoch milliseconds, UTC).  Empty fields become
null.  Every function here is a plain DataFrame transformation, so the same
code decodes a batch table and a Structured Streaming source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.times import epoch_ms_day, epoch_ms_hour_start
from shoplens.operators.common import top_k_per_group

TS_SHAPE = r"^-?[0-9]+\z"
FIELD_COUNT = 5
RECORD_FIELDS = ("ts", "area", "city", "user_id", "ads_id")


def _fields(value: Column) -> Column:
    return F.split(value, ",", -1)


def is_valid_line() -> Column:
    f = _fields(F.col("value"))
    return F.coalesce((F.size(f) == FIELD_COUNT) & F.get(f, 0).rlike(TS_SHAPE), F.lit(False))


def line_problem() -> Column:
    """Why a line cannot be decoded (first that applies), else null; a null line is an empty one."""
    value = F.coalesce("value", F.lit(""))
    f = _fields(value)
    return (F.when(value == "", F.lit("empty"))
            .when(F.size(f) != FIELD_COUNT, F.lit("field_count"))
            .when(~F.get(f, 0).rlike(TS_SHAPE), F.lit("bad_ts")))


def decode_lines(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid lines as typed ad records with ``day`` and the counting key ``ads_key``.

    ``keep`` names columns of ``lines`` to carry along (e.g. offsets).
    """
    f = _fields(F.col("value"))
    text = [F.nullif(F.get(f, i), F.lit("")).alias(name)
            for i, name in enumerate(RECORD_FIELDS) if i > 0]
    records = lines.where(is_valid_line()).select(
        *keep, F.get(f, 0).try_cast("long").alias("ts"), *text)
    day = epoch_ms_day(F.col("ts"))
    key = F.concat_ws(":", *[F.coalesce(c, F.lit("")) for c in
                             (day, F.col("area"), F.col("city"), F.col("ads_id"))])
    return records.select(*keep, *RECORD_FIELDS, day.alias("day"), key.alias("ads_key"))


def corrupt_lines(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every record that cannot be decoded, with the reason, for quarantine."""
    return (lines.withColumn("problem", line_problem()).where(F.col("problem").isNotNull())
            .select("partition_no", "record_offset", *keep, "value", "problem"))


def archived_clicks(lines: DataFrame) -> DataFrame:
    """Decoded records with their place in the topic and the time they reached it."""
    return decode_lines(lines, keep=("partition_no", "record_offset", "publish_ts")).drop("ads_key")


def archive_progress(clicks: DataFrame, corrupt: DataFrame) -> DataFrame:
    """Per topic partition, the records archived, the last offset, and how many offsets up to there are missing."""
    n = F.count(F.lit(1))
    counts = [df.groupBy("partition_no").agg(
        (n if good else F.lit(0)).cast("long").alias("loaded"), (F.lit(0) if good else n).cast("long").alias("quarantined"),
        F.min("record_offset").alias("first"), F.max("record_offset").alias("last")) for df, good in ((clicks, True), (corrupt, False))]
    records = F.sum("loaded") + F.sum("quarantined")
    return counts[0].union(counts[1]).groupBy("partition_no").agg(
        records.alias("records"), F.sum("loaded").alias("loaded"), F.sum("quarantined").alias("quarantined"),
        F.max("last").alias("last_offset"), (F.max("last") - F.min("first") + 1 - records).alias("missing"))


def without_blacklisted(records: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Records whose ``user_id`` is not on the blacklist; null users stay.

    The blacklist is joined as an anti join.  It stays a join (not a
    collected list), so it works at any size; Spark broadcasts it on its own
    when its statistics show it is small.
    """
    return records.join(blacklist.select("user_id").distinct(), "user_id", "left_anti").select(
        *records.columns)


def daily_counts(records: DataFrame) -> DataFrame:
    """Clicks per (day, area, city, ads_id), nulls being values of their own."""
    return records.groupBy("day", "area", "city", "ads_id").agg(F.count(F.lit(1)).alias("clicks"))


def user_daily_counts(records: DataFrame) -> DataFrame:
    """Clicks per (day, user_id, ads_id)."""
    return records.groupBy("day", "user_id", "ads_id").agg(F.count(F.lit(1)).alias("clicks"))


def hourly_counts(records: DataFrame) -> DataFrame:
    """Clicks per ad in each whole UTC hour of event time, however late published."""
    return (records.groupBy(epoch_ms_hour_start(F.col("ts")).alias("window_start"), "ads_id")
            .agg(F.count(F.lit(1)).alias("clicks")))


def area_ad_counts(records: DataFrame) -> DataFrame:
    """Clicks per (day, area, ads_id)."""
    return records.groupBy("day", "area", "ads_id").agg(F.count(F.lit(1)).alias("clicks"))


def daily_area_top3(counts: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most clicked ads per (day, area), ties by ``ads_id`` as text."""
    return top_k_per_group(counts, ["day", "area"], [F.desc("clicks"), F.asc("ads_id")], k).select(
        "day", "area", "ads_id", "clicks", F.col("rank").cast("int"))


def distinct_users_approx(records: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Per (day, ads_id): exact clicks and a HyperLogLog++ estimate of distinct users."""
    return records.groupBy("day", "ads_id").agg(
        F.count(F.lit(1)).alias("clicks"), F.approx_count_distinct("user_id", rsd).alias("users"))


def blacklist_candidates(records: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Counts per (day, user, ad) of records by users not yet blacklisted."""
    known = records.where(F.col("user_id").isNotNull())
    return user_daily_counts(without_blacklisted(known, blacklist))


def detect_blacklist(counts: DataFrame, limit: int) -> DataFrame:
    """Users with more than ``limit`` clicks on one ad in one day.

    ``first_day`` is the earliest such day and ``max_clicks`` the largest
    such count.
    """
    over = counts.where(F.col("clicks") > F.lit(limit))
    return over.groupBy("user_id").agg(F.min("day").alias("first_day"),
                                       F.max("clicks").cast("long").alias("max_clicks"))


def dedup_records(lines: DataFrame) -> DataFrame:
    """One row per distinct valid line: decoded fields, first publication, copies."""
    firsts = (lines.where(is_valid_line()).groupBy("value")
              .agg(F.min("publish_ts").alias("first_publish_ts"), F.count(F.lit(1)).alias("copies")))
    return decode_dedup(firsts)


def decode_dedup(firsts: DataFrame) -> DataFrame:
    """Add the decoded fields to per-line (value, first_publish_ts, copies) rows."""
    f = _fields(F.col("value"))
    text = [F.nullif(F.get(f, i), F.lit("")).alias(name) for i, name in enumerate(RECORD_FIELDS) if i > 0]
    return firsts.select("value", F.get(f, 0).try_cast("long").alias("ts"), *text,
                         "first_publish_ts", "copies")


def late_records(lines: DataFrame, max_delay_ms: int) -> DataFrame:
    """Records published more than ``max_delay_ms`` after their click time."""
    records = decode_lines(lines, keep=("partition_no", "record_offset", "publish_ts"))
    delay = F.try_subtract(F.unix_millis(F.col("publish_ts")), F.col("ts"))
    return (records.withColumn("delay_ms", delay).where(F.col("delay_ms") > F.lit(max_delay_ms))
            .select("partition_no", "record_offset", "ts", "publish_ts", "delay_ms"))


def city_area_mismatches(lines: DataFrame, cities: DataFrame) -> DataFrame:
    """Records whose area is none of those that the shop's city table gives their city.

    ``expected_area`` is the city's area, the first by code points if it has
    several.  Records without an area, and those of cities without one, agree.
    """
    known = cities.where("area is not null").groupBy(F.col("city_name").alias("city")).agg(
        F.min("area").alias("expected_area"), F.collect_set("area").alias("_areas"))
    records = decode_lines(lines, keep=("partition_no", "record_offset"))
    return records.join(known, "city").where(~F.array_contains("_areas", F.col("area"))).select(
        "partition_no", "record_offset", "ts", "city", "area", "expected_area")


def publishable(records: DataFrame) -> DataFrame:
    """Records the line format can carry: no null field, no comma, CR or LF."""
    fields = [F.col(c).cast("string") for c in RECORD_FIELDS]
    ok = F.lit(True)
    for c in fields:
        ok = ok & c.isNotNull() & ~c.rlike("[,\r\n]")
    return records.where(F.coalesce(ok, F.lit(False)))


def to_lines(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Keyless topic messages: ``value`` is ts, area, city, user_id, ads_id joined by commas."""
    return publishable(records).select(
        F.concat_ws(",", *[F.col(c).cast("string") for c in RECORD_FIELDS]).alias("value"), *keep)


def to_messages(records: DataFrame) -> DataFrame:
    """Topic messages that say where each record came from, in a header ``source`` of partition and offset.

    A restarted publisher can send a message again.  Readers that drop
    repeats of equal ``headers`` then still get every record once.
    """
    source = F.concat_ws(":", F.col("partition_no"), F.col("record_offset")).cast("binary")
    headers = F.array(F.struct(F.lit("source").alias("key"), source.alias("value")))
    return to_lines(records.withColumn("headers", headers), ("headers",))


def blacklist_add(current: DataFrame, requests: DataFrame) -> DataFrame:
    """The current blacklist merged with accepted request ids, each id once.

    A request id is its ``user_id`` trimmed of white space; requests whose id
    is then null, empty or not all ASCII digits are rejected.  Ids compare as
    text, no current id is removed, and re-running on the output with the
    same requests changes nothing.
    """
    requested = F.regexp_replace(F.col("user_id"), r"(?U)^\s+|\s+$", "")
    accepted = (requests.select(requested.alias("user_id"))
                .where(F.coalesce(F.col("user_id").rlike("^[0-9]+$"), F.lit(False))))
    return current.select("user_id").unionByName(accepted).distinct()


_DECODE_SQL = """
split AS (SELECT *, string_split(value, ',') AS f FROM ad_lines),
records AS (
  SELECT *, CAST(f[1] AS BIGINT) AS ts, nullif(f[2], '') AS area, nullif(f[3], '') AS city,
         nullif(f[4], '') AS user_id, nullif(f[5], '') AS ads_id
  FROM split WHERE len(f) = 5 AND regexp_full_match(f[1], '-?[0-9]+')),
decoded AS (
  SELECT *, strftime(make_timestamp(CAST((ts - (((ts % 86400000) + 86400000) % 86400000)) AS BIGINT) * 1000),
                     '%Y-%m-%d') AS day FROM records)"""

ADS_STREAM_DECODE_SQL = f"""
WITH {_DECODE_SQL.strip()}
SELECT ts, area, city, user_id, ads_id, day,
       concat_ws(':', coalesce(day, ''), coalesce(area, ''), coalesce(city, ''), coalesce(ads_id, '')) AS ads_key
FROM decoded
"""

ADS_CORRUPT_LINES_SQL = """
SELECT partition_no, record_offset, value, problem FROM (
  SELECT *, CASE WHEN value = '' THEN 'empty'
                 WHEN len(string_split(value, ',')) <> 5 THEN 'field_count'
                 WHEN NOT regexp_full_match(string_split(value, ',')[1], '-?[0-9]+') THEN 'bad_ts' END AS problem
  FROM ad_lines) WHERE problem IS NOT NULL
"""

ADS_DAILY_COUNTS_SQL = f"""
WITH {_DECODE_SQL.strip()}
SELECT day, area, city, ads_id, count(*) AS clicks FROM decoded GROUP BY ALL
"""

ADS_USER_DAILY_COUNTS_SQL = f"""
WITH {_DECODE_SQL.strip()}
SELECT day, user_id, ads_id, count(*) AS clicks FROM decoded GROUP BY ALL
"""

ADS_HOURLY_COUNTS_SQL = f"""
WITH {_DECODE_SQL.strip()}
SELECT make_timestamp((ts - (((ts % 3600000) + 3600000) % 3600000)) * 1000) AS window_start, ads_id,
       count(*) AS clicks
FROM decoded GROUP BY ALL
"""

ADS_DAILY_AREA_TOP3_SQL = f"""
WITH {_DECODE_SQL.strip()},
counts AS (SELECT day, area, ads_id, count(*) AS clicks FROM decoded GROUP BY ALL)
SELECT day, area, ads_id, clicks, CAST(rn AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY day, area ORDER BY clicks DESC, ads_id) AS rn FROM counts)
WHERE rn <= 3
"""

ADS_BLACKLIST_FILTER_SQL = f"""
WITH {_DECODE_SQL.strip()}
SELECT ts, area, city, user_id, ads_id, day FROM decoded
WHERE user_id IS NULL OR user_id NOT IN (SELECT user_id FROM blacklist)
"""

ADS_STREAM_DEDUP_SQL = f"""
WITH {_DECODE_SQL.strip()}
SELECT value, any_value(ts) AS ts, any_value(area) AS area, any_value(city) AS city,
       any_value(user_id) AS user_id, any_value(ads_id) AS ads_id,
       min(publish_ts) AS first_publish_ts, count(*) AS copies
FROM decoded GROUP BY value
"""

BLACKLIST_ADD_SQL = """
SELECT DISTINCT user_id FROM (
  SELECT user_id FROM blacklist
  UNION ALL
  SELECT regexp_replace(user_id, '^\\s+|\\s+$', '', 'g') FROM blacklist_requests
  WHERE regexp_full_match(regexp_replace(user_id, '^\\s+|\\s+$', '', 'g'), '[0-9]+'))
"""

ADS_LATE_RECORDS_SQL = f"""
WITH {_DECODE_SQL.strip()}
SELECT partition_no, record_offset, ts, publish_ts, epoch_us(publish_ts) // 1000 - ts AS delay_ms
FROM decoded WHERE epoch_us(publish_ts) // 1000 - ts > 60000
"""

ADS_BLACKLIST_DETECT_SQL = f"""
WITH {_DECODE_SQL.strip()},
counts AS (
  SELECT day, user_id, ads_id, count(*) AS clicks FROM decoded
  WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM blacklist) GROUP BY ALL)
SELECT user_id, min(day) AS first_day, max(clicks) AS max_clicks FROM counts WHERE clicks > 10 GROUP BY user_id
"""

ADS_STREAM_PUBLISH_SQL = f"""
WITH {_DECODE_SQL.strip()}
SELECT concat_ws(',', CAST(ts AS VARCHAR), area, city, user_id, ads_id) AS value FROM decoded
WHERE area IS NOT NULL AND city IS NOT NULL AND user_id IS NOT NULL AND ads_id IS NOT NULL
  AND NOT regexp_matches(area || city || user_id || ads_id, '[,\\r\\n]')
"""

ADS_CLEAN_DAILY_COUNTS_SQL = f"""
WITH {_DECODE_SQL.strip()}
SELECT day, area, city, ads_id, count(*) AS clicks FROM decoded
WHERE user_id IS NULL OR user_id NOT IN (SELECT user_id FROM blacklist)
GROUP BY ALL
"""

ADS_CITY_AREA_MISMATCH_SQL = f"""
WITH {_DECODE_SQL.strip()},
known AS (
  SELECT city_name, min(area) AS expected_area, list(area) AS areas FROM city_info WHERE area IS NOT NULL GROUP BY city_name)
SELECT partition_no, record_offset, ts, city, area, expected_area
FROM decoded JOIN known ON city_name = city WHERE NOT list_contains(areas, area)
"""

ADS_ARCHIVE_RUN_SQL = """
WITH records AS (
  SELECT partition_no, record_offset, any_value(len(string_split(value, ',')) = 5
         AND regexp_full_match(string_split(value, ',')[1], '-?[0-9]+')) AS good
  FROM ad_lines GROUP BY ALL)
SELECT partition_no, count(*) AS records, count_if(good) AS loaded, count_if(NOT good) AS quarantined,
       max(record_offset) AS last_offset, max(record_offset) - min(record_offset) + 1 - count(*) AS missing
FROM records GROUP BY partition_no
"""
