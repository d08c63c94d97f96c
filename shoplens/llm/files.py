"""Binary files in the shared work folder, written by tasks and read back by Spark."""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession


def write_file(folder: str, suffix: str, *parts: bytes) -> str:
    """Write one new file under ``folder``, a path or address that all machines share; returns its name.

    Every call takes a name of its own, so a task that runs twice leaves an
    extra file rather than a damaged one; only names that reach the task's
    result count.
    """
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    name = uuid.uuid4().hex + suffix
    with store.open_output_stream(f"{path}/{name}", compression=None) as out:
        for part in parts:
            out.write(part)
    return name


def read_file(folder: str, name: str) -> bytes:
    """The content of a file that :func:`write_file` wrote."""
    store, path = fs.FileSystem.from_uri(folder)
    with store.open_input_stream(f"{path}/{name}", compression=None) as data:
        return data.read()


def read_files(spark: SparkSession, folder: str, names: DataFrame) -> DataFrame:
    """(name, content) of the files under ``folder`` that ``names`` lists in its column ``name``."""
    found = spark.read.format("binaryFile").load(folder).selectExpr("element_at(split(path, '/'), -1) AS name", "content")
    return found.join(names.select("name"), "name", "left_semi")
