"""Read the shop's tables from a parquet folder or a catalog database.

Either way each table is bound by column name to its fixed schema, so a
missing column fails early and later operators can rely on names and types.
Reads stay lazy: Catalyst pushes filters and column pruning into the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shoplens import schemas


class MissingColumnsError(ValueError):
    """An input lacks columns of its fixed schema."""


def bind(df: DataFrame, schema: StructType) -> DataFrame:
    """Select ``schema``'s columns by name, cast to its types, in its order.

    A missing column fails instead of turning into nulls.
    """
    present = set(df.columns)
    missing = [name for name in schema.fieldNames() if name not in present]
    if missing:
        raise MissingColumnsError(f"input lacks columns {missing}")
    return df.to(schema)


@dataclass(frozen=True)
class ShopTables:
    """Where the shop's tables live.

    ``base`` is a folder holding ``<name>.parquet`` files or folders; when
    ``database`` is given instead the tables are read from the catalog.
    """

    spark: SparkSession
    base: str | None = None
    database: str | None = None

    def read(self, name: str) -> DataFrame:
        schema = schemas.TABLES[name]
        if self.database:
            raw = self.spark.table(f"{self.database}.{name}")
        elif self.base:
            raw = self.spark.read.parquet(f"{self.base.rstrip('/')}/{name}.parquet")
        else:
            raise ValueError("ShopTables needs a base folder or a database")
        return bind(raw, schema)

    def location(self, name: str) -> str:
        """Path of a table file, for file-stream sources."""
        if not self.base:
            raise ValueError("streaming reads need a base folder")
        return f"{self.base.rstrip('/')}/{name}.parquet"

    def actions(self) -> DataFrame:
        return self.read("user_visit_action")

    def users(self) -> DataFrame:
        return self.read("user_info")

    def cities(self) -> DataFrame:
        return self.read("city_info")

    def products(self) -> DataFrame:
        return self.read("product_info")

    def ad_lines(self) -> DataFrame:
        return self.read("ad_lines")

    def blacklist(self) -> DataFrame:
        return self.read("blacklist")

    def blacklist_requests(self) -> DataFrame:
        return self.read("blacklist_requests")

    def tracked_actions(self) -> DataFrame:
        return self.read("tracked_actions")


def register_tables(spark: SparkSession, base: str, database: str, names=tuple(schemas.TABLES)) -> ShopTables:
    """Name the parquet tables under ``base`` in catalog ``database``, without copying.

    Each ``<name>.parquet`` becomes an external table of the same name, made
    anew on every call so that files added since the last one are seen
    (dropping an external table leaves its files alone).  Jobs can thus read
    "from the database" while the data stays where it is.  Returns a
    ``ShopTables`` reading through the catalog.
    """
    for name in names:
        spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{name}`")
        spark.catalog.createTable(f"{database}.{name}", path=f"{base.rstrip('/')}/{name}.parquet", source="parquet")
        spark.catalog.refreshTable(f"{database}.{name}")
    return ShopTables(spark, database=database)
