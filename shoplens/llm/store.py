"""Results kept in the shared work folder between the steps of an operator."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shoplens.session import fresh_path


def keep(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    What follows starts from files that every executor reaches, so a lost
    executor costs no more than its running tasks, and nothing is computed
    twice.  Readers open only the columns they use.
    """
    path = fresh_path(df.sparkSession, "llm")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
