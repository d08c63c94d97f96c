"""Building blocks shared by the reports: checked broadcasts and top-k cuts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest dimension that may be shipped whole to every task.
DEFAULT_BROADCAST_ROWS = 1_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast of ``df`` only after proving it has at most ``max_rows`` rows.

    A larger side is left to the planner, which picks a shuffle join (and AQE
    may still broadcast it at run time if its real size turns out small).
    """
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df


def ordered(columns: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in columns]


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str | None = "rank") -> DataFrame:
    """The first ``k`` rows of ``df`` by ``order``; ``rank_col`` numbers them 1..k.

    Planned as ``TakeOrderedAndProject``: each task keeps its own best ``k``
    and only those reach the final merge, so no full sort happens.
    """
    best = df.orderBy(*order).limit(k)
    if rank_col:
        # At most k rows remain, so numbering them in one window is cheap.
        best = best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    return best


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int,
    rank_col: str = "rank", ties: bool = False,
) -> DataFrame:
    """At most ``k`` rows per group by ``order``, numbered in ``rank_col``.

    With ``ties`` the standard competition rank is used (``rank()``: 1 plus
    the number of rows strictly ahead), so tied rows all stay.  Spark inserts
    a ``WindowGroupLimit`` below the shuffle, so each map task forwards only
    its local top ``k`` per group; a hot group costs no more than a cold one.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    ranking = F.rank() if ties else F.row_number()
    return df.withColumn(rank_col, ranking.over(w)).where(F.col(rank_col) <= k)
