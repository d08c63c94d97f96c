"""Properties: order and partitioning independence, brute-force agreement, error bounds, plans."""

import unicodedata

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shoplens.operators import activity, ads, categories, pages, search
from shoplens.plans import jobs
from shoplens.sources import ShopTables
from tests.conftest import data_dir
from tests.helpers import rows_of


@pytest.fixture(scope="module")
def tables(spark):
    return ShopTables(spark, f"{data_dir()}/sf0.01")


def _plain_moves(actions):
    w = Window.partitionBy("session_id").orderBy("action_time", "page_id", "date")
    nxt = actions.select("page_id", F.lead("page_id").over(w).alias("to_page"))
    return nxt.where(F.col("to_page").isNotNull()).groupBy("page_id", "to_page").count()


def test_lookahead_matches_plain_window(tables):
    actions = tables.actions()
    rows = actions.select("session_id", "action_time", "page_id", "date")
    split = pages.session_lookahead(rows, 1)
    moves = (split.where(F.size("ahead") == 1)
             .groupBy("page_id", F.col("ahead")[0]["page_id"].alias("to_page")).count())
    assert rows_of(moves.collect()) == rows_of(_plain_moves(actions).collect())


def test_lookahead_window_of_three_matches_leads(tables):
    rows = tables.actions().select("session_id", "action_time", "page_id", "date")
    split = pages.session_lookahead(rows, 3).select(
        "session_id", "action_time", "page_id", "date",
        F.transform("ahead", lambda s: s["page_id"]).alias("nxt"))
    w = Window.partitionBy("session_id").orderBy("action_time", "page_id", "date")
    leads = rows.select("session_id", "action_time", "page_id", "date", F.array_compact(F.array(
        *[F.lead("page_id", i).over(w) for i in (1, 2, 3)])).alias("nxt"))
    assert rows_of(split.collect()) == rows_of(leads.collect())


def test_page_rank_matches_power_iteration(tables):
    actions = tables.actions()
    got = {r.page_id: r.rank for r in pages.page_rank(actions).collect()}
    nodes = sorted(r.page_id for r in actions.select("page_id").distinct().collect())
    index = {p: i for i, p in enumerate(nodes)}
    n = len(nodes)
    weights = np.zeros((n, n))
    for r in _plain_moves(actions).collect():
        weights[index[r.page_id], index[r.to_page]] += r["count"]
    out = weights.sum(axis=1)
    rank = np.full(n, 1.0 / n)
    for _ in range(500):
        spread = np.where(out > 0, 0.0, rank).sum() / n
        flow = (rank[out > 0] / out[out > 0]) @ weights[out > 0]
        rank = 0.15 / n + 0.85 * (flow + spread)
    for p, i in index.items():
        assert got[p] == pytest.approx(rank[i], abs=1e-9)
    assert sum(got.values()) == pytest.approx(1.0)


def test_approximate_distinct_counts_within_bounds(spark, tables):
    actions = tables.actions()
    for approx_df, exact_df, keys, cols in [
        (categories.category_distinct_users(actions, approximate=True),
         categories.category_distinct_users(actions), ["category_id"], ["sessions", "users"]),
        (activity.daily_active_users(actions, approximate=True),
         activity.daily_active_users(actions), ["date"], ["sessions", "users"]),
    ]:
        pa, pe = approx_df.toPandas().set_index(keys), exact_df.toPandas().set_index(keys)
        assert len(pa) == len(pe)
        assert (pa.click_count if "click_count" in pa else pa.actions).equals(
            (pe.click_count if "click_count" in pe else pe.actions).loc[pa.index])
        for col in cols:
            ratio = (pa[col] - pe[col]).abs() / pe[col]
            assert (ratio <= 0.05).mean() >= 0.95 and (ratio <= 0.15).all()


def test_ads_distinct_users_within_bounds(spark):
    base = f"{data_dir()}/sf0.001"
    est = jobs.ads_distinct_users_approx(spark, base).toPandas()
    lines = ShopTables(spark, base).ad_lines()
    exact = (ads.decode_lines(lines).groupBy("day", "ads_id")
             .agg(F.count(F.lit(1)).alias("clicks"), F.countDistinct("user_id").alias("users")).toPandas())
    merged = est.merge(exact, on=["day", "ads_id"], suffixes=("_est", "_exact"))
    assert len(merged) == len(exact) == len(est)
    assert (merged.clicks_est == merged.clicks_exact).all()
    ratio = (merged.users_est - merged.users_exact).abs() / merged.users_exact.clip(lower=1)
    assert (ratio <= 0.05).mean() >= 0.95 and (ratio <= 0.15).all()


def _norm(text):
    return unicodedata.normalize("NFKC", text).strip().lower()


def test_search_reports_match_pandas(tables):
    actions, cities = tables.actions(), tables.cities()
    log = actions.select("session_id", "action_time", "search_keyword", "order_category_ids", "city_id").toPandas()
    searches = log[log.search_keyword.notna()].copy()
    searches["keyword"] = searches.search_keyword.map(_norm)
    searches = searches[searches.keyword != ""]
    counts = searches.groupby("keyword").size().reset_index(name="searches")
    counts = counts.sort_values(["searches", "keyword"], ascending=[False, True]).head(10)
    got = [(r.keyword, r.searches) for r in search.search_keyword_top10(actions).collect()]
    assert got == list(zip(counts.keyword, counts.searches))

    firsts = searches.groupby(["session_id", "keyword"]).action_time.min().reset_index()
    orders = log[log.order_category_ids.notna()].groupby("session_id").action_time.max().rename("last_order")
    firsts = firsts.join(orders, on="session_id")
    firsts["ordered"] = firsts.last_order.fillna("") >= firsts.action_time
    firsts.loc[firsts.last_order.isna(), "ordered"] = False
    expected = firsts.groupby("keyword").agg(sessions=("session_id", "count"), ordering=("ordered", "sum"))
    got = {r.keyword: (r.sessions, r.ordering_sessions) for r in search.search_to_order_sessions(actions).collect()}
    assert got == {k: (int(v.sessions), int(v.ordering)) for k, v in expected.iterrows()}

    city = cities.toPandas()
    located = searches.merge(city, on="city_id")
    per_area = located.groupby(["area", "keyword"], dropna=False).size().reset_index(name="searches")
    per_area["rank"] = per_area.groupby("area", dropna=False).searches.rank(method="min", ascending=False)
    want = {(a if isinstance(a, str) else None, k, int(s), int(r))
            for a, k, s, r in per_area[per_area["rank"] <= 3].itertuples(index=False)}
    got = {tuple(r) for r in search.area_search_keyword_top3(actions, cities).collect()}
    assert got == want


def test_session_length_quantiles_within_rank_bounds(tables):
    lengths = sorted(r["count"] for r in tables.actions().groupBy("session_id").count().collect())
    n = len(lengths)
    for r in activity.session_length_quantiles(tables.actions()).collect():
        at_or_below = sum(1 for x in lengths if x <= r.actions)
        below = sum(1 for x in lengths if x < r.actions)
        assert below - 0.01 * n <= r.percentile * n <= at_or_below + 0.01 * n


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_prunes_columns_and_pushes_filters(tables):
    actions = tables.actions()
    df = categories.category_distinct_users(actions)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<user_id:bigint,session_id:string,click_category_id:bigint>" in plan
    assert "PushedFilters: [IsNotNull(click_category_id)" in plan


def test_page_rank_without_convergence_is_an_error(spark):
    with pytest.raises(RuntimeError, match="after 2 iterations"):
        pages.page_rank(ShopTables(spark, f"{data_dir()}/sf0.001").actions(), max_iterations=2)
