"""Runs that load or report again: what they replace, what they keep and where they go on.

All actions and ad lines here are made up for the tests.
"""

import datetime

from pyspark.sql import functions as F

from shoplens import schemas
from shoplens.operators import quality
from shoplens.plans import ad_reports, ingest
from shoplens.session import fresh_path
from shoplens.sources.sinks import ReportSink, ensure_database
from shoplens.streaming.sources import file_ad_lines
from tests.golden import frames


def test_a_delivery_replaces_only_its_dates(spark):
    actions, users, cities = frames(spark)
    path = fresh_path(spark, "ingested")
    odd = actions.limit(1).withColumn("date", F.lit("no date")).union(actions.limit(1).withColumn("date", F.lit(None).cast("string")))
    first = actions.union(actions.where("session_id = 's1'")).union(odd)
    want = [(None, 1, 0, 1, 0), ("2019-03-20", 10, 5, 0, 5), ("2019-03-21", 2, 0, 1, 1), ("2019-03-24", 4, 0, 0, 4),
            ("2019-03-25", 2, 0, 1, 1), ("no date", 1, 0, 1, 0)]
    for _ in range(2):
        got = ingest.ingest_actions(first, users, cities, path).collect()
        assert sorted(map(tuple, got), key=lambda r: r[0] or "") == want
        assert ingest.clean_actions(spark, path).count() == 11
        assert ingest.quarantined_actions(spark, path).count() == 4

    # Every action of the day is now by an unknown user.
    faulty = actions.where("date = '2019-03-24'").withColumn("user_id", F.lit(77).cast("long"))
    assert [tuple(r) for r in ingest.ingest_actions(faulty, users, cities, path).collect()] == [("2019-03-24", 4, 0, 4, 0)]
    clean = ingest.clean_actions(spark, path)
    assert {r.date: r["count"] for r in clean.groupBy("date").count().collect()} == {
        "2019-03-20": 5, "2019-03-21": 1, "2019-03-25": 1}
    assert ingest.quarantined_actions(spark, path).where("problem = 'unknown_user'").count() == 5


def test_dropping_repeats_by_date_shuffles_once(spark):
    actions, _, _ = frames(spark)
    odd = spark.createDataFrame([(None,) * 13, ("", 1, "", 1, "", "", *[None] * 7), ("no date", 1, "S1", 1, "", None, *[None] * 7)],
                                schemas.USER_VISIT_ACTION)
    rows = actions.union(actions.where("session_id = 's1'")).union(odd).union(odd)
    found = quality.actions_dedup(rows, by_date=True)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == plan.count("Exchange rangepartitioning(date") == 1
    assert sorted(map(repr, found.collect())) == sorted(map(repr, quality.actions_dedup(rows).collect()))


def test_ad_reports_go_on_and_bar_users_afterwards(spark):
    folder, root = fresh_path(spark, "topic"), fresh_path(spark, "ad-reports")
    ensure_database(spark, "ad_report_test", fresh_path(spark, "ad_report_test.db"))
    sink = ReportSink(database="ad_report_test")
    blacklist = spark.createDataFrame([("9",)], schemas.BLACKLIST)

    def deliver(offset, *values):
        at = datetime.datetime(2026, 3, 2)
        spark.createDataFrame([(v, 0, offset + k, at) for k, v in enumerate(values)], schemas.AD_LINES).write.mode(
            "append").parquet(folder)

    def run():
        found = ad_reports.ads_reports_run(spark, file_ad_lines(spark, folder), blacklist, 2, sink, root)
        return {r.table_name: (r.row_count, r.clicks) for r in found.collect()}

    deliver(0, "1000,North,Alder,1,a", "1000,North,Alder,1,a", "2000,North,Alder,1,a", "3000,North,Alder,9,a", "4000,,,,b", "x")
    assert run() == {"ad_quarantine": (1, None), "ad_blacklist": (1, None), "ad_daily_clicks": (2, 3),
                     "ad_hourly_clicks": (2, 3), "ad_area_top3": (2, 3)}
    deliver(6, "2000,North,Alder,1,a", "5000,South,Dune,1,a", "3600000,North,Alder,2,a", "1,2")
    assert run() == {"ad_quarantine": (2, None), "ad_blacklist": (2, None), "ad_daily_clicks": (2, 2),
                     "ad_hourly_clicks": (2, 2), "ad_area_top3": (2, 2)}
