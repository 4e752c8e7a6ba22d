"""Named Parquet tables in a folder, ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def stream_source_path(path: str) -> str:
    """A path the file stream source accepts for ``path``.

    The file stream source treats a plain path as a folder to watch. A path to a single
    stored file is turned into a one-file glob, which the source lists like a folder.
    """
    path = path.rstrip("/")
    if path.endswith(".parquet") or path.endswith(".json"):
        return f"{path[:-1]}[{path[-1]}]"
    return path
