"""Table sinks for reports: catalog tables and JDBC tables.

Two write disciplines are offered, matching how report tables are managed:

- *truncate-load* keeps an existing table's definition and replaces its rows;
- *replace* recreates the table from the DataFrame's columns.

Either way the new rows are complete before the table changes, so a load that
fails leaves the earlier rows in place, and a report may read the table that it
replaces.  A catalog table gets its rows in a new folder and is then pointed
there; a JDBC table gets them from a staging table in one transaction.

Rows are written from the executors; nothing passes through the driver.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from shoplens.session import setting

# Files that a task keeps open when it writes to a folder per value.  By default, and from
# the next value on, Spark sorts a task's rows by value first, which takes memory for all of them.
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create ``database`` if it is missing, optionally at ``location``."""
    if spark.catalog.databaseExists(database):
        return
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")


def _new_version(df: DataFrame, table: str) -> str:
    """Write ``df`` to a new folder beside the table's earlier ones."""
    catalog = df.sparkSession.catalog
    database, _, name = table.rpartition(".")
    home = catalog.getDatabase(database or catalog.currentDatabase()).locationUri.rstrip("/")
    folder = f"{home}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return folder


def write_split(df: DataFrame, column: str, ways: int, path: str) -> None:
    """Write ``df`` to a folder per value of ``column``, which has at most ``ways`` values."""
    with setting(df.sparkSession, OPEN_FILES, ways):
        df.write.partitionBy(column).parquet(path)


def truncate_load(df: DataFrame, table: str) -> None:
    """Replace the rows of catalog ``table``, keeping its definition.

    Columns are matched by name against the existing table, so a report
    whose columns are in another order still lands correctly.  A missing
    table is created from the DataFrame.

    The folder of the earlier rows stays; whoever looks after the database
    removes it once no reader needs it.
    """
    spark = df.sparkSession
    if not spark.catalog.tableExists(table):
        replace_table(df, table)
        return
    folder = _new_version(df.to(spark.table(table).schema), table)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
    spark.catalog.refreshTable(table)


def replace_table(df: DataFrame, table: str) -> None:
    """Recreate catalog ``table`` from ``df``'s columns and rows, once all of them are written."""
    spark = df.sparkSession
    folder = _new_version(df, table)
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.catalog.createTable(table, path=folder, source="parquet", schema=df.schema)


def _run_sql(spark: SparkSession, url: str, properties: dict[str, str], statements: list[str]) -> None:
    """Run statements on a JDBC database in one transaction."""
    jvm = spark._jvm
    if "driver" in properties:
        jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(properties["driver"])
    login = jvm.java.util.Properties()
    for name, value in properties.items():
        login.setProperty(name, value)
    connection = jvm.java.sql.DriverManager.getConnection(url, login)
    try:
        connection.setAutoCommit(False)
        for sql in statements:
            connection.createStatement().executeUpdate(sql)
        connection.commit()
    except BaseException:
        connection.rollback()
        raise
    finally:
        connection.close()


def jdbc_load(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
              column_types: str | None = None, batch_size: int = 10_000, keep_definition: bool = True) -> None:
    """Put exactly ``df``'s rows into a JDBC table; a missing table is created.

    The rows go to a staging table first.  One transaction then empties the
    target and fills it from there, so readers see the earlier rows or the new
    ones.  With ``keep_definition`` off, a target with other columns is
    recreated, which many databases cannot do within a transaction; its rows
    then are in the staging table until the target has them.
    """
    spark, properties = df.sparkSession, properties or {}

    def write(rows: DataFrame, name: str) -> None:
        writer = rows.write.mode("overwrite").option("batchsize", str(batch_size))
        if column_types:
            writer = writer.option("createTableColumnTypes", column_types)
        writer.jdbc(url, name, properties=properties)

    staging = f"{table}_{uuid.uuid4().hex[:12]}"
    write(df, staging)
    held = spark.read.jdbc(url, staging, properties=properties)
    target = _jdbc_schema(spark, url, table, properties)
    if target is None or not keep_definition and target != [(f.name, f.dataType) for f in held.schema]:
        write(df.limit(0), table)
    quote = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url).quoteIdentifier
    columns = ", ".join(quote(c) for c in held.columns)
    _run_sql(spark, url, properties, [f"DELETE FROM {table}", f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging}"])
    _run_sql(spark, url, properties, [f"DROP TABLE {staging}"])


def _jdbc_schema(spark: SparkSession, url: str, table: str, properties: dict[str, str]) -> list[tuple] | None:
    """Names and types of a JDBC table's columns, or None if there is no such table."""
    jvm = spark._jvm
    options = jvm.PythonUtils.toScalaMap({"url": url, "dbtable": table, **properties})
    jdbc = jvm.org.apache.spark.sql.execution.datasources.jdbc
    settings = jdbc.JdbcOptionsInWrite(options)
    connection = jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url).createConnectionFactory(settings).apply(-1)
    try:
        if not jdbc.JdbcUtils.tableExists(connection, settings):
            return None
    finally:
        connection.close()
    return [(f.name, f.dataType) for f in spark.read.jdbc(url, table, properties=properties).schema]


@dataclass(frozen=True)
class ReportSink:
    """Where the offline reports go: a catalog database or a JDBC database.

    ``string_type``, when set, is the JDBC column type given to text columns
    when a table is created; by default the database dialect's own text type
    is used, which is also the type Spark binds null text values as.
    """

    database: str | None = None
    jdbc_url: str | None = None
    jdbc_properties: dict[str, str] = field(default_factory=dict)
    string_type: str | None = None

    def _name(self, table: str) -> str:
        return f"{self.database}.{table}" if self.database else table

    def _column_types(self, df: DataFrame) -> str | None:
        if not self.string_type:
            return None
        text = [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
        return ", ".join(f"{name} {self.string_type}" for name in text) or None

    def truncate_load(self, df: DataFrame, table: str) -> None:
        if self.jdbc_url:
            jdbc_load(df, self.jdbc_url, table, self.jdbc_properties, self._column_types(df))
        else:
            truncate_load(df, self._name(table))

    def replace(self, df: DataFrame, table: str) -> None:
        if self.jdbc_url:
            jdbc_load(df, self.jdbc_url, table, self.jdbc_properties, self._column_types(df), keep_definition=False)
        else:
            replace_table(df, self._name(table))

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        if self.jdbc_url:
            return spark.read.jdbc(self.jdbc_url, table, properties=self.jdbc_properties)
        return spark.table(self._name(table))
