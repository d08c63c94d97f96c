"""Running totals and ranks against plain loops, with groups that spread over several tasks."""

import random

import pytest
from pyspark.sql import functions as F

from shoplens.operators.running import ranked, running_totals


@pytest.fixture(autouse=True)
def many_tasks(spark):
    """Small tasks stay apart, so that groups do spread."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


@pytest.fixture(scope="module")
def rows(spark):
    """One group holds half of all rows, half of these tied; some keys and values are null."""
    rng = random.Random(5)
    data = [(rng.choice(["hot", "hot", "hot", "a", "b", None]), rng.choice([1, 1, 1, *range(40), None]), i)
            for i in range(3000)]
    return spark.createDataFrame(data, "area string, clicks int, id long").repartition(5), data


def test_running_totals_equal_a_plain_loop(rows):
    df, data = rows
    found = running_totals(df, [F.col("id")], {"n": F.lit(1), "total": F.col("id")}, ["area"], {"mixed": F.col("id") * 7})
    expected, state = {}, {}
    for area, _, i in sorted(data, key=lambda r: r[2]):
        n, total, mixed = state.get(area, (0, 0, 0))
        state[area] = expected[i] = (n + 1, total + i, mixed ^ i * 7)
    assert {r.id: (r.n, r.total, r.mixed) for r in found.collect()} == expected


def test_running_totals_without_keys(rows):
    df, data = rows
    found = running_totals(df, [F.desc("id")], {"n": F.lit(1)})
    assert sorted((r.id, r.n) for r in found.collect()) == [(i, len(data) - i) for i in range(len(data))]


@pytest.mark.parametrize("descending", [True, False])
def test_ties_share_a_rank_across_tasks(rows, descending):
    df, data = rows
    size = lambda clicks: -1 if clicks is None else clicks
    found = {r.id: r.rank for r in ranked(df, ["area"], "clicks", descending).collect()}
    for area, clicks, i in random.Random(1).sample(data, 200):
        ahead = sum(1 for a, c, _ in data if a == area and (size(c) > size(clicks) if descending else size(c) < size(clicks)))
        assert found[i] == ahead + 1


def test_no_rows(spark):
    assert ranked(spark.createDataFrame([], "area string, clicks int"), ["area"], "clicks").count() == 0
