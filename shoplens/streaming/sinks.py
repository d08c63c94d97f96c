"""Streaming sinks: exactly-once file output and a keyed result table.

*Append outputs* (decoded records, quarantined lines) use Spark's file sink,
whose commit log in the output folder makes each micro-batch visible exactly
once, also after a restart.

*Aggregates* run in update mode and land in a :class:`KeyedTable`: each
micro-batch writes the full new value of every changed key to a folder of its
own, and readers take the latest row of each key.  Nothing already written is
ever touched, so a stop in the middle of a write loses no key, and replaying
the micro-batch writes the same rows to the same folder again.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.session import folder_names, path_exists

BATCH, KEYS = "_batch", "_keys"
# Micro-batches after which a table's latest rows are written together.
MERGE_AFTER = 50


class KeyedTable:
    """A parquet table at ``path`` from which readers see one row per ``keys`` value.

    Keys compare null-safely (a null key is a value of its own).  Their names
    are stored with the rows, so a reader need not know them.
    """

    def __init__(self, path: str, keys: Sequence[str] = ()):
        self.path = path
        self.keys = list(keys)

    def upsert(self, changed: DataFrame, batch_id: int) -> DataFrame:
        """Store the rows of the changed keys as micro-batch ``batch_id``; later batches win.

        Returns the rows as stored, so callers can use them again without
        recomputing the micro-batch.
        """
        folder = f"{self.path}/{BATCH}={batch_id}"
        changed.withColumn(KEYS, F.lit(",".join(self.keys))).write.mode("overwrite").parquet(folder)
        return changed.sparkSession.read.schema(changed.schema).parquet(folder)

    def read(self, spark: SparkSession) -> DataFrame:
        """The latest row of every key."""
        return self._latest(spark).drop(BATCH, KEYS)

    def _merged(self, spark: SparkSession) -> int:
        """The last micro-batch that merged rows cover, or -1."""
        found = [int(name) for name in folder_names(spark, f"{self.path}-merged")]
        return max((n for n in found if path_exists(spark, f"{self.path}-merged/{n}/_SUCCESS")), default=-1)

    def _latest(self, spark: SparkSession) -> DataFrame:
        upto = self._merged(spark)
        rows = spark.read.parquet(self.path).where(F.col(BATCH) > upto)
        if upto >= 0:
            rows = rows.unionByName(spark.read.parquet(f"{self.path}-merged/{upto}"))
        named = rows.select(KEYS).first()
        keys = named[0].split(",") if named else self.keys
        latest = Window.partitionBy(*keys).orderBy(F.desc(BATCH))
        return rows.withColumn("_age", F.row_number().over(latest)).where("_age = 1").drop("_age")

    def merge(self, spark: SparkSession, after: int = MERGE_AFTER) -> None:
        """Once ``after`` micro-batches have come since the last time, write the latest rows together.

        Readers then start from these and skip the micro-batches before, which
        stay as they are, so a merge that fails changes nothing.
        """
        upto = self._merged(spark)
        new = [n for n in (int(name.partition("=")[2]) for name in folder_names(spark, self.path) if name.startswith(BATCH)) if n > upto]
        if len(new) >= after:
            self._latest(spark).write.mode("overwrite").parquet(f"{self.path}-merged/{max(new)}")

    def writer(self, after: Callable[[DataFrame, int], None] | None = None):
        """A ``foreachBatch`` function storing each micro-batch (then calling ``after``)."""
        def write(batch: DataFrame, batch_id: int) -> None:
            written = self.upsert(batch, batch_id)
            if after is not None:
                after(written, batch_id)
        return write


def run_upsert(aggregated: DataFrame, table: KeyedTable, checkpoint: str,
               available_now: bool = True, after: Callable[[DataFrame, int], None] | None = None,
               name: str | None = None) -> StreamingQuery:
    """Run a streaming aggregate in update mode into ``table``."""
    writer = (aggregated.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(table.writer(after)))
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def run_append(rows: DataFrame, output: str, checkpoint: str, available_now: bool = True,
               fmt: str = "parquet", options: dict[str, str] | None = None) -> StreamingQuery:
    """Run a stateless stream into an exactly-once file (or other) sink."""
    writer = (rows.writeStream.outputMode("append").format(fmt)
              .option("checkpointLocation", checkpoint))
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start(output) if output else writer.start()
