"""Streams equal their batch form, and a restart from the checkpoint repeats nothing."""

import datetime
import uuid

import pytest

from pyspark.sql import functions as F

from shoplens import schemas
from shoplens.operators import ads
from shoplens.plans import jobs
from shoplens.streaming import jobs as streams
from shoplens.streaming.sinks import KeyedTable
from shoplens.streaming.sources import StreamSettings, file_ad_lines, topic_records
from tests.conftest import data_dir
from tests.helpers import rows_of


def _topic_in_two_files(spark, work_dir):
    """Split the sample topic into two parquet files under a fresh folder."""
    lines = spark.read.parquet(f"{data_dir()}/sf0.001/ad_lines.parquet")
    folder = f"{work_dir}/topic-{uuid.uuid4().hex}"
    lines.where(F.col("record_offset") % 2 == 0).coalesce(1).write.parquet(f"{folder}/a")
    lines.where(F.col("record_offset") % 2 == 1).coalesce(1).write.parquet(f"{folder}/b")
    return lines, folder


def test_decode_resumes_without_repeats(spark, work_dir):
    lines, folder = _topic_in_two_files(spark, work_dir)
    paths = streams.StreamPaths(f"{work_dir}/decode-{uuid.uuid4().hex}")
    first = file_ad_lines(spark, f"{folder}/*/*.parquet", max_files_per_trigger=1)
    query = streams.start_decode(first, paths)
    streams.drain(query)
    # A second run on the same checkpoint finds nothing new and writes nothing twice.
    streams.drain(streams.start_decode(file_ad_lines(spark, f"{folder}/*/*.parquet"), paths))
    got = spark.read.parquet(paths.output)
    assert rows_of(got.collect()) == rows_of(ads.decode_lines(lines).collect())


def test_counts_resume_without_double_counting(spark, work_dir):
    lines, folder = _topic_in_two_files(spark, work_dir)
    paths = streams.StreamPaths(f"{work_dir}/counts-{uuid.uuid4().hex}")
    streams.drain(streams.start_daily_counts(file_ad_lines(spark, f"{folder}/a/*.parquet"), paths))
    # Restart over the full topic: only the new file is read.
    streams.drain(streams.start_daily_counts(file_ad_lines(spark, f"{folder}/*/*.parquet"), paths))
    got = streams.read_output(spark, paths, keyed=True).select("day", "area", "city", "ads_id", "clicks")
    want = ads.daily_counts(ads.decode_lines(lines))
    assert rows_of(got.collect()) == rows_of(want.collect())


def test_keyed_upsert_is_idempotent_and_null_safe(spark, work_dir):
    table = KeyedTable(f"{work_dir}/keyed-{uuid.uuid4().hex}", ["k"])
    first = spark.createDataFrame([("a", 1), (None, 2), ("b", 3)], "k string, v long")
    table.upsert(first, 0)
    update = spark.createDataFrame([(None, 5), ("c", 6)], "k string, v long")
    table.upsert(update, 1)
    table.upsert(update, 1)  # a replayed micro-batch changes nothing
    assert rows_of(table.read(spark).select("k", "v").collect()) == rows_of(
        [("a", 1), (None, 5), ("b", 3), ("c", 6)])


def test_blacklist_detect_merges_into_blacklist(spark, work_dir):
    # Made-up clicks: user 7 clicks ad 1 three times in a day, user 8 once.
    rows = [(f"1553126400000,North,Alder,{u},1", 0, i, None) for i, u in enumerate([7, 7, 7, 8])]
    folder = f"{work_dir}/bl-{uuid.uuid4().hex}"
    spark.createDataFrame(rows, schemas.AD_LINES).write.parquet(folder)
    blacklist = spark.createDataFrame([("5",)], schemas.BLACKLIST)
    paths = streams.StreamPaths(f"{work_dir}/bl-run-{uuid.uuid4().hex}")
    streams.drain(streams.start_blacklist_detect(file_ad_lines(spark, folder), blacklist, 2, paths))
    merged = KeyedTable(paths.table("blacklist"), ["user_id"]).read(spark)
    assert sorted(r.user_id for r in merged.collect()) == ["5", "7"]
    counts = streams.read_output(spark, paths, keyed=True)
    assert [tuple(r) for r in ads.detect_blacklist(counts, 2).collect()] == [("7", "2019-03-21", 3)]


def test_keyed_table_survives_an_interrupted_write(spark, work_dir):
    import glob

    path = f"{work_dir}/keyed-{uuid.uuid4().hex}"
    table = KeyedTable(path, ["day", "k"])
    schema = "day string, k string, n long"
    table.upsert(spark.createDataFrame([("2026-03-01", "a", 1), ("2026-03-02", "a", 2), ("2026-03-02", "b", 3)], schema), 0)
    earlier = {f: open(f, "rb").read() for f in glob.glob(f"{path}/_batch=0/*.parquet")}
    fail = F.when(F.col("k") == "a", F.raise_error(F.lit("stopped"))).otherwise(F.col("n")).cast("long")
    update = spark.createDataFrame([("2026-03-02", "a", 7)], schema)
    with pytest.raises(Exception, match="stopped"):
        table.upsert(update.withColumn("n", fail), 1)
    table.upsert(update, 1)
    want = rows_of([("2026-03-01", "a", 1), ("2026-03-02", "a", 7), ("2026-03-02", "b", 3)])
    assert rows_of(table.read(spark).select("day", "k", "n").collect()) == want
    assert {f: open(f, "rb").read() for f in glob.glob(f"{path}/_batch=0/*.parquet")} == earlier
    table.merge(spark, after=2)
    # Micro-batches that the merged rows cover are no longer read.
    table.upsert(spark.createDataFrame([("2026-03-01", "a", 99)], schema), 0)
    assert rows_of(table.read(spark).select("day", "k", "n").collect()) == want
    table.upsert(spark.createDataFrame([("2026-03-01", "a", 5)], schema), 2)
    assert sorted(r.n for r in table.read(spark).collect()) == [3, 5, 7]


# The messages and records below are made up for the tests.

def _deliver(spark, base, *records):
    """Add records (partition, offset, value) to the topic's folder under ``base``."""
    at = datetime.datetime(2026, 3, 2)
    spark.createDataFrame([(v, p, o, at) for p, o, v in records], schemas.AD_LINES).coalesce(1).write.mode("append").parquet(
        f"{base}/ad_lines.parquet")


def test_jobs_called_again_count_each_record_once(spark, work_dir):
    base = f"{work_dir}/growing-{uuid.uuid4().hex}"
    _deliver(spark, base, (0, 0, "1000,North,Alder,1,a"), (0, 1, "2000,North,Alder,2,a"))
    count = lambda: [tuple(r) for r in jobs.ads_daily_counts(spark, base).collect()]
    assert count() == count() == [("1970-01-01", "North", "Alder", "a", 2)]
    _deliver(spark, base, (0, 2, "3000,North,Alder,1,a"))
    assert count() == [("1970-01-01", "North", "Alder", "a", 3)]
    assert jobs.ads_stream_decode(spark, base).count() == 3


def test_archive_holds_each_record_once_over_several_runs(spark, work_dir):
    base = f"{work_dir}/archived-{uuid.uuid4().hex}"
    settings = StreamSettings(root=f"{work_dir}/archive-{uuid.uuid4().hex}")
    run = lambda: sorted(tuple(r) for r in jobs.ads_archive_run(spark, base, settings).collect())
    _deliver(spark, base, (0, 5, "1000,North,Alder,1,a"), (0, 5, "1000,North,Alder,1,a"), (0, 7, "x"), (1, 0, "99999999999999999,,,,"))
    assert run() == [(0, 2, 1, 1, 7, 1), (1, 1, 1, 0, 0, 0)]
    # Delivered again, with what was missing, and the same click under another offset.
    _deliver(spark, base, (0, 7, "x"), (0, 6, "1000,North,Alder,1,a"), (1, 0, "99999999999999999,,,,"), (0, 5, "1000,North,Alder,1,a"))
    assert run() == run() == [(0, 3, 2, 1, 7, 0), (1, 1, 1, 0, 0, 0)]
    assert spark.table("shop_ads.ad_clicks").where("day = '1970-01-01'").count() == 2
    assert [r.problem for r in spark.table("shop_ads.ad_clicks_quarantine").collect()] == ["field_count"]


def test_kafka_messages_have_the_topics_columns(spark):
    at = datetime.datetime(2026, 3, 2)
    messages = spark.createDataFrame([(None, bytearray(b"1000,North,Alder,1,a"), "ads_log", 3, 41, at, 0)],
                                     "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int")
    lines = topic_records(messages)
    assert lines.schema == schemas.AD_LINES and [tuple(r) for r in lines.collect()] == [("1000,North,Alder,1,a", 3, 41, at)]


def test_repeated_messages_can_be_told_by_their_headers(spark):
    lines = spark.createDataFrame([("1000,North,Alder,1,a", 3, 41, None), ("1000,North,Alder,1,a", 3, 42, None), ("1,2", 3, 43, None)],
                                  schemas.AD_LINES)
    messages = ads.to_messages(ads.decode_lines(lines, keep=("partition_no", "record_offset")))
    assert messages.columns == ["value", "headers"]
    sent = [(r.value, r.headers[0].key, bytes(r.headers[0].value)) for r in messages.collect()]
    assert sent == [("1000,North,Alder,1,a", "source", b"3:41"), ("1000,North,Alder,1,a", "source", b"3:42")]
    assert messages.union(messages).dropDuplicates(["headers"]).count() == 2


def test_null_messages_are_quarantined(spark):
    lines = spark.createDataFrame([(None, 0, 1, None)], schemas.AD_LINES)
    assert [tuple(r) for r in ads.corrupt_lines(lines).collect()] == [(0, 1, None, "empty")]


def test_command_line_names_topic_run_and_database(monkeypatch):
    from argparse import Namespace

    from shoplens.__main__ import job_settings

    monkeypatch.setenv("JDBC_PASSWORD", "made up")
    none = dict.fromkeys(("jdbc_url", "jdbc_driver", "jdbc_user", "kafka_servers", "run_dir"))
    assert not any(job_settings(Namespace(**none, topic="ads_log")).values())
    found = job_settings(Namespace(jdbc_url="jdbc:x", jdbc_driver="a.B", jdbc_user="u", kafka_servers="h:9092", topic="t", run_dir="/r"))
    assert found == {"jdbc_url": "jdbc:x", "jdbc_properties": {"driver": "a.B", "user": "u", "password": "made up"},
                     "settings": StreamSettings("h:9092", "t", root="/r")}
