"""Search keyword reports over normalised keywords.

A keyword is ``search_keyword`` under Unicode NFKC, trimmed and lower-cased;
empty results are left out.  Normalisation is the only Python step, so every
report first aggregates by the raw keyword text (a map-side combine that
shrinks millions of searches to the distinct strings), normalises those few
rows in Arrow batches, and aggregates again by the normalised keyword.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.text import normalised_keyword
from shoplens.operators.categories import with_area
from shoplens.operators.common import top_k, top_k_per_group


def _searches(actions: DataFrame, keys=()) -> DataFrame:
    raw = (actions.where(F.col("search_keyword").isNotNull())
           .groupBy(*keys, "search_keyword").agg(F.count(F.lit(1)).alias("n")))
    normed = raw.withColumn("keyword", normalised_keyword("search_keyword")).where(F.col("keyword") != "")
    return normed.groupBy(*keys, "keyword").agg(F.sum("n").cast("long").alias("searches"))


def search_keyword_top10(actions: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most searched keywords, ties by keyword code points."""
    return top_k(_searches(actions), [F.desc("searches"), F.asc("keyword")], k).select(
        "keyword", "searches", F.col("rank").cast("int"))


def area_search_keyword_top3(actions: DataFrame, cities: DataFrame, k: int = 3) -> DataFrame:
    """Per area, keywords of search rank ``k`` or better, ties kept."""
    located = with_area(actions.where(F.col("search_keyword").isNotNull()), cities)
    counts = _searches(located, ["area"])
    return top_k_per_group(counts, ["area"], [F.desc("searches")], k, ties=True).select(
        "area", "keyword", "searches", F.col("rank").cast("int"))


def search_to_order_sessions(actions: DataFrame) -> DataFrame:
    """Per keyword: sessions that searched it and those that ordered afterwards.

    A session ordered after a keyword when it holds an order row whose time
    (as text) is not before its first search for the keyword -- that is,
    when its latest order time is at least that first search time.  Both
    sides are reduced to one row per session (and keyword) before the join.
    """
    searches = actions.where(F.col("search_keyword").isNotNull())
    keywords = (searches.select("search_keyword").distinct()
                .withColumn("keyword", normalised_keyword("search_keyword")).where(F.col("keyword") != ""))
    firsts = (searches.groupBy("session_id", "search_keyword").agg(F.min("action_time").alias("t"))
              .join(keywords, "search_keyword")
              .groupBy("session_id", "keyword").agg(F.min("t").alias("first_search")))
    last_order = (actions.where(F.col("order_category_ids").isNotNull())
                  .groupBy("session_id").agg(F.max("action_time").alias("last_order")))
    joined = firsts.join(last_order, "session_id", "left")
    ordered = F.coalesce(F.col("last_order") >= F.col("first_search"), F.lit(False))
    return (joined.groupBy("keyword")
            .agg(F.count(F.lit(1)).alias("sessions"), F.count_if(ordered).alias("ordering_sessions"))
            .withColumn("order_rate", (F.col("ordering_sessions") / F.col("sessions")).cast("double")))
