"""Report tables: truncate-load keeps the definition, replace recreates; JDBC on embedded Derby."""

import glob
import time
import uuid

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shoplens import schemas
from shoplens.plans import jobs, offline
from shoplens.plans.jobs import STANDARD_CONDITION
from shoplens.plans.warehouse import merge_into_blacklist
from shoplens.sources import ShopTables
from shoplens.sources.sinks import ReportSink, ensure_database, write_split
from tests.conftest import data_dir
from tests.helpers import rows_of

DERBY_DRIVER = "org.apache.derby.jdbc.EmbeddedDriver"


def test_catalog_truncate_load_drops_earlier_rows(spark, work_dir):
    ensure_database(spark, "sink_test", f"{work_dir}/sink_test.db")
    sink = ReportSink(database="sink_test")
    first = spark.createDataFrame([("t1", "1", 5, 1, 0)], schemas.CATEGORY_TOP10)
    second = spark.createDataFrame([("t2", "2", 3, 0, 0)], schemas.CATEGORY_TOP10)
    sink.truncate_load(first, "category_top10")
    sink.truncate_load(second.select("category_id", "task_id", "click_count", "order_count", "pay_count"),
                       "category_top10")
    assert [tuple(r) for r in sink.read(spark, "category_top10").collect()] == [("t2", "2", 3, 0, 0)]


def test_jdbc_truncate_load_and_replace(spark):
    url = f"jdbc:derby:memory:shop{uuid.uuid4().hex[:8]};create=true"
    sink = ReportSink(jdbc_url=url, jdbc_properties={"driver": DERBY_DRIVER})
    first = spark.createDataFrame([("t1", "1", 5, 1, 0)], schemas.CATEGORY_TOP10)
    second = spark.createDataFrame([("t2", "2", 3, 0, 0), ("t2", "3", 1, 0, 0)], schemas.CATEGORY_TOP10)
    sink.truncate_load(first, "CATEGORY_TOP10")
    sink.truncate_load(second, "CATEGORY_TOP10")
    got = sorted(tuple(r) for r in sink.read(spark, "CATEGORY_TOP10").collect())
    assert got == [("t2", "2", 3, 0, 0), ("t2", "3", 1, 0, 0)]
    sink.replace(second.limit(1), "CATEGORY_TOP10")
    assert sink.read(spark, "CATEGORY_TOP10").count() == 1


def test_failed_loads_leave_the_earlier_rows(spark, work_dir):
    ensure_database(spark, "sink_test", f"{work_dir}/sink_test.db")
    url = f"jdbc:derby:memory:shop{uuid.uuid4().hex[:8]};create=true"
    first = spark.createDataFrame([("t1", "1", 5, 1, 0), ("t1", "2", 4, 1, 0)], schemas.CATEGORY_TOP10)
    stop = F.when(F.col("category_id") == "2", F.raise_error(F.lit("stopped"))).otherwise(F.col("task_id"))
    for sink in (ReportSink(database="sink_test"), ReportSink(jdbc_url=url, jdbc_properties={"driver": DERBY_DRIVER})):
        for load in (sink.truncate_load, sink.replace):
            load(first, "LOADED")
            with pytest.raises(Exception, match="stopped"):
                load(first.withColumn("task_id", stop), "LOADED")
            assert rows_of(sink.read(spark, "LOADED").collect()) == rows_of(first.collect())


def test_a_report_may_read_the_table_it_replaces(spark, work_dir):
    ensure_database(spark, "sink_test", f"{work_dir}/sink_test.db")
    sink = ReportSink(database="sink_test")
    sink.replace(spark.createDataFrame([("5",)], schemas.BLACKLIST), "barred")
    requests = spark.createDataFrame([(" 7 ", None, None), ("n/a", None, None)], schemas.BLACKLIST_REQUESTS)
    for _ in range(2):
        assert sorted(r.user_id for r in merge_into_blacklist(requests, "sink_test.barred").collect()) == ["5", "7"]


def test_replace_takes_new_columns(spark, work_dir):
    ensure_database(spark, "sink_test", f"{work_dir}/sink_test.db")
    url = f"jdbc:derby:memory:shop{uuid.uuid4().hex[:8]};create=true"
    for sink in (ReportSink(database="sink_test"), ReportSink(jdbc_url=url, jdbc_properties={"driver": DERBY_DRIVER})):
        sink.replace(spark.createDataFrame([(1, "x")], "A long, B string"), "CHANGED")
        sink.replace(spark.createDataFrame([("y", 2.5)], "B string, C double"), "CHANGED")
        assert [tuple(r) for r in sink.read(spark, "CHANGED").collect()] == [("y", 2.5)]


def test_offline_run_twice_leaves_only_its_rows(spark, work_dir):
    ensure_database(spark, "offline_test", f"{work_dir}/offline_test.db")
    sink = ReportSink(database="offline_test")
    tables = ShopTables(spark, f"{data_dir()}/sf0.001")
    first = {r.table_name: r.row_count for r in
             offline.offline_reports_run(tables, STANDARD_CONDITION, "run-1", sink).collect()}
    second = {r.table_name: r.row_count for r in
              offline.offline_reports_run(tables, STANDARD_CONDITION, "run-2", sink).collect()}
    assert first == second
    assert first["category_top10"] == 10
    tasks = sink.read(spark, "category_top10").select("task_id").distinct().collect()
    assert [r.task_id for r in tasks] == ["run-2"]


def test_partition_overwrite_keeps_other_dates(spark, work_dir):
    from pyspark.sql import functions as F
    from shoplens.plans.warehouse import actions_partition_overwrite

    actions = ShopTables(spark, f"{data_dir()}/sf0.001").actions()
    path = f"{work_dir}/by-date-{uuid.uuid4().hex}"
    dates = sorted(r.date for r in actions.select("date").distinct().collect())
    actions_partition_overwrite(actions, path)
    one_day = actions.where(F.col("date") == dates[0])
    result = actions_partition_overwrite(one_day, path).collect()
    assert [(r.date, r.row_count) for r in result] == [(dates[0], one_day.count())]
    total = spark.read.schema(schemas.USER_VISIT_ACTION).parquet(path).count()
    assert total == actions.count()


def test_dates_that_are_none_are_replaced_apart(spark, work_dir):
    from shoplens.plans.warehouse import actions_partition_overwrite

    one = ShopTables(spark, f"{data_dir()}/sf0.001").actions().limit(3)
    filed = lambda date, n: one.limit(n).withColumn("date", F.lit(date).cast("string"))
    path = f"{work_dir}/by-date-{uuid.uuid4().hex}"
    write = lambda df: {r.date: r.row_count for r in actions_partition_overwrite(df, path).collect()}
    assert write(filed(None, 1).union(filed("", 2)).union(filed("a/b", 3))) == {None: 1, "": 2, "a/b": 3}
    assert write(filed("", 1).union(filed("2026-03-02", 2))) == {"": 1, "2026-03-02": 2}
    assert spark.read.schema(schemas.USER_VISIT_ACTION).parquet(path).count() == 1 + 1 + 3 + 2


def test_warehouse_load_fails_on_missing_column(spark, work_dir):
    import pytest

    from shoplens.sources.tables import MissingColumnsError

    broken = f"{work_dir}/broken-{uuid.uuid4().hex}"
    spark.createDataFrame([(1, "x")], "city_id long, city_name string").write.parquet(f"{broken}/city_info.parquet")
    with pytest.raises(MissingColumnsError):
        ShopTables(spark, broken).cities().collect()


def test_report_jobs_rerun_same_tables(spark):
    base = f"{data_dir()}/sf0.001"
    first = rows_of(jobs.area_top_products(spark, base).collect())
    second = rows_of(jobs.area_top_products(spark, base).collect())
    assert first == second


def test_register_tables_reads_in_place(spark, work_dir):
    import os

    from shoplens.sources.tables import register_tables

    base = f"{data_dir()}/sf0.001"
    ensure_database(spark, "source_test", f"{work_dir}/source_test.db")
    tables = register_tables(spark, base, "source_test", ("user_visit_action", "city_info"))
    direct = ShopTables(spark, base)
    assert tables.actions().count() == direct.actions().count()
    # Registering again re-points the tables and never touches the files.
    register_tables(spark, base, "source_test", ("user_visit_action", "city_info"))
    assert os.path.exists(f"{base}/user_visit_action.parquet")
    assert rows_of(tables.cities().collect()) == rows_of(direct.cities().collect())


def test_offline_run_into_jdbc_tables(spark):
    url = f"jdbc:derby:memory:offline{uuid.uuid4().hex[:8]};create=true"
    sink = ReportSink(jdbc_url=url, jdbc_properties={"driver": DERBY_DRIVER})
    tables = ShopTables(spark, f"{data_dir()}/sf0.001")
    first = {r.table_name: r.row_count for r in
             offline.offline_reports_run(tables, STANDARD_CONDITION, "run-1", sink).collect()}
    second = {r.table_name: r.row_count for r in
              offline.offline_reports_run(tables, STANDARD_CONDITION, "run-2", sink).collect()}
    assert first == second and first["category_top10"] == 10
    tasks = {r.task_id for r in sink.read(spark, "category_top10").collect()}
    assert tasks == {"run-2"}


def test_registered_tables_show_files_added_later(spark, work_dir):
    from shoplens.sources.tables import register_tables

    base = f"{work_dir}/growing-{uuid.uuid4().hex}"
    rows = ShopTables(spark, f"{data_dir()}/sf0.001").cities()
    rows.write.parquet(f"{base}/city_info.parquet")
    ensure_database(spark, "source_test", f"{work_dir}/source_test.db")
    before = register_tables(spark, base, "source_test", ("city_info",)).cities().count()
    rows.write.mode("append").parquet(f"{base}/city_info.parquet")
    assert register_tables(spark, base, "source_test", ("city_info",)).cities().count() == 2 * before


def test_split_write_starts_before_all_rows_are_there(spark, tmp_path):
    path = str(tmp_path / "split")

    def late_last_row(batches):
        yield pa.record_batch({"way": ["a", "b"] * 50_000, "n": list(range(100_000))})
        end = time.time() + 10
        while not (begun := glob.glob(f"{path}/**/way=b", recursive=True)) and time.time() < end:
            time.sleep(0.1)
        yield pa.record_batch({"way": ["b"], "n": [-1 if begun else -2]})

    before = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    write_split(spark.range(1, numPartitions=1).mapInArrow(late_last_row, "way string, n long"), "way", 2, path)
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == before
    found = spark.read.parquet(path)
    assert {r.way: (r.rows, r.least) for r in found.groupBy("way").agg(
        F.count("*").alias("rows"), F.min("n").alias("least")).collect()} == {"a": (50_000, 0), "b": (50_001, -1)}
