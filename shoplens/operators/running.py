"""Running totals and ranks over groups of any size, without gathering a group in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.sources.interim import keep

TASK = "_task"


def running_totals(df: DataFrame, order: Sequence[Column], sums: Mapping[str, Column], keys: Sequence[str] = (),
                   xors: Mapping[str, Column] | None = None) -> DataFrame:
    """Add a total over each row and all rows before it, among those with the same ``keys``.

    ``sums`` and ``xors`` give each new column's name and what it adds up, or
    combines bit by bit.  Rows tied in ``order`` are taken in any one order.

    Rows are dealt out by range, so a task holds a stretch of the whole order
    and a large group spreads over several tasks.  Each task totals its own
    stretch.  What earlier tasks hold of a group that goes on is at most one row
    per task, small enough for every task to get.
    """
    totals = [(name, F.sum, value, Column.__add__) for name, value in sums.items()]
    totals += [(name, F.bit_xor, value, Column.bitwiseXOR) for name, value in (xors or {}).items()]
    ranges = df.select("*", *(value.alias(f"_{name}") for name, _, value, _ in totals))
    placed = keep(ranges.repartitionByRange(*(F.col(k) for k in keys), *order).withColumn(TASK, F.spark_partition_id()))

    before = Window.partitionBy(*keys).orderBy(TASK).rowsBetween(Window.unboundedPreceding, -1)
    earlier = (placed.groupBy(*keys, TASK).agg(*(add(f"_{name}").alias(f"_{name}") for name, add, _, _ in totals))
               .select(*(F.col(k).alias(f"_of_{k}") for k in keys), F.col(TASK).alias("_at"),
                       F.count(F.lit(1)).over(before).alias("_tasks"),
                       *(add(f"_{name}").over(before).alias(f"_before_{name}") for name, add, _, _ in totals))
               .where("_tasks > 0").drop("_tasks"))
    here = Window.partitionBy(TASK, *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = placed.select("*", *(add(f"_{name}").over(here).alias(f"_here_{name}") for name, add, _, _ in totals))
    same = reduce(Column.__and__, (F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys), F.col(TASK) == F.col("_at"))
    return local.join(F.broadcast(earlier), same, "left").select(*df.columns, *(
        join(F.col(f"_here_{name}"), F.coalesce(f"_before_{name}", F.lit(0))).alias(name) for name, _, _, join in totals))


def ranked(df: DataFrame, keys: Sequence[str], value: str, descending: bool = True, name: str = "rank") -> DataFrame:
    """Rank every row by ``value`` among those with the same ``keys``: 1 plus the number of rows strictly ahead.

    Ties share a rank.  Rows are counted per distinct value first, and only
    these counts are put in order, so a group may hold any part of the table.
    Nulls come last when descending, first otherwise.
    """
    order = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_first()
    counts = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_rows"))
    places = running_totals(counts, [order], {"_reached": F.col("_rows")}, keys).select(
        *(F.col(c).alias(f"_of_{c}") for c in (*keys, value)), (F.col("_reached") - F.col("_rows") + 1).alias(name))
    same = reduce(Column.__and__, (F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in (*keys, value)))
    return df.join(places, same).select(*df.columns, name)
