"""Hand-checked results of the four shop reports and their building blocks."""

import pytest
from pyspark.sql import functions as F

from shoplens import schemas
from shoplens.functions.actions import id_tokens
from shoplens.functions.times import epoch_ms_day
from shoplens.operators import activity, ads, categories
from tests.golden import frames
FLOW = (1, 2, 3, 4)


def test_id_tokens(spark):
    df = spark.createDataFrame([("1,1",), ("1,2,",), ("1,,2",), ("",)], "ids string")
    got = [r.t for r in df.select(id_tokens("ids").alias("t")).collect()]
    assert got == [["1", "1"], ["1", "2"], ["1", "2"], []]


def test_top10_ties_cut_by_text_id(spark):
    rows = [("2019-03-20", 1, "s", 1, "2019-03-20 10:00:00", None, c, 1, None, None, None, None, 1)
            for c in range(1, 12)]
    actions = spark.createDataFrame(rows, schemas.USER_VISIT_ACTION)
    kept = {r.category_id for r in categories.category_top10(actions, "t").collect()}
    assert "9" not in kept and len(kept) == 10


def test_top_sessions_ties_cut_by_session(spark):
    rows = [("2019-03-20", 1, f"s{i:02d}", 1, "2019-03-20 10:00:00", None, 1, 1, None, None, None, None, 1)
            for i in range(1, 12)]
    actions = spark.createDataFrame(rows, schemas.USER_VISIT_ACTION)
    top = categories.category_top10(actions, "t")
    kept = {r.session_id for r in categories.category_top_sessions(actions, top, "t").collect()}
    assert "s11" not in kept and len(kept) == 10


def test_epoch_day_in_utc(spark):
    df = spark.createDataFrame([(1553126399999,), (1553126400000,), (-1,)], "ts long")
    assert [r.d for r in df.select(epoch_ms_day("ts").alias("d")).collect()] == [
        "2019-03-20", "2019-03-21", "1969-12-31"]


def test_decode_and_corrupt_lines(spark):
    # Made-up topic lines for the test; the last three are deliberately corrupt.
    lines = spark.createDataFrame([
        ("1553126400000,North,Alder,100,1", 0, 0),
        ("1553126400000,,Alder,,1", 0, 1),
        ("x553126400000,North,Alder,100,1", 0, 2),
        ("1553126400000,North,Alder,100", 0, 3),
        ("1553126400000,North,Alder,100,1,9", 0, 4),
        ("", 0, 5),
    ], "value string, partition_no int, record_offset long")
    decoded = ads.decode_lines(lines).collect()
    assert [r.ads_key for r in decoded] == ["2019-03-21:North:Alder:1", "2019-03-21::Alder:1"]
    assert decoded[1].area is None and decoded[1].user_id is None
    problems = {r.record_offset: r.problem for r in ads.corrupt_lines(lines).collect()}
    assert problems == {2: "bad_ts", 3: "field_count", 4: "field_count", 5: "empty"}


def test_publish_round_trip(spark):
    records = spark.createDataFrame([
        (1553126400000, "North", "Alder", "100", "1"),
        (1553126400001, "North", None, "100", "1"),      # null field: refused
        (1553126400002, "No,rth", "Alder", "100", "1"),  # comma: refused
    ], schemas.AD_RECORD)
    lines = ads.to_lines(records).withColumn("partition_no", F.lit(0)).withColumn("record_offset", F.lit(0))
    back = ads.decode_lines(lines).select("ts", "area", "city", "user_id", "ads_id").collect()
    assert [tuple(r) for r in back] == [(1553126400000, "North", "Alder", "100", "1")]


def test_blacklist_add_idempotent(spark):
    current = spark.createDataFrame([("101",)], schemas.BLACKLIST)
    requests = spark.createDataFrame(
        [(" 101 ", None, None), ("102", None, None), ("102", None, None), ("n/a", None, None),
         (None, None, None), ("007", None, None)], schemas.BLACKLIST_REQUESTS)
    once = ads.blacklist_add(current, requests)
    assert sorted(r.user_id for r in once.collect()) == ["007", "101", "102"]
    twice = ads.blacklist_add(once, requests)
    assert sorted(r.user_id for r in twice.collect()) == ["007", "101", "102"]


def test_users_without_id_are_not_new(spark):
    actions, _, _ = frames(spark)
    nobody = actions.limit(1).withColumn("user_id", F.lit(None).cast("long"))
    count = lambda df: {r.day: r.new_users for r in activity.new_users_per_day(df).collect()}
    assert count(actions.union(nobody)) == count(actions)
