"""Loading listing snapshots of which some files may be damaged."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listing_risk.schemas import LISTING_RECORD
from listing_risk.sources.files import write_file
from listing_risk.sources.snapshots import decoded_file_name, source_file_name


def _is_whole(content: bytes) -> bool:
    """Whether a file is one complete JSON array of records."""
    try:
        records = json.loads(content)
    except ValueError:
        return False
    return isinstance(records, list) and all(isinstance(record, dict) for record in records)


def is_whole_snapshot(content: Column) -> Column:
    """Whether the bytes of each file are one complete JSON array of records, without anything before or after."""

    @F.arrow_udf("boolean")
    def check(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for files in batches:
            yield pa.array([_is_whole(file.as_py()) for file in files], pa.bool_())

    return check.asNondeterministic()(content)


def load_snapshots(
    spark: SparkSession, path: str, records_path: str, quarantine_path: str | None = None, schema: T.StructType = LISTING_RECORD
) -> DataFrame:
    """Store the records of all whole snapshot files under ``path``, and report on every file.

    The report has ``file_name``, ``damaged`` and ``loaded_records``. Nothing of a damaged file is
    loaded, not even records before the damage; its bytes are copied to ``quarantine_path`` under its
    name. Without ``quarantine_path``, a damaged file is an error that names it. ``path`` itself isn't
    changed. Read the records with :func:`read_loaded`. File names should be unique.
    """
    files = spark.read.format("binaryFile").load(path).select(source_file_name().alias("file_name"), "content")
    checked = files.withColumn("damaged", ~is_whole_snapshot(F.col("content")))
    text = F.when(~F.col("damaged"), F.decode("content", "UTF-8"))
    loaded = checked.select(
        "file_name",
        "damaged",
        F.from_json(text, T.ArrayType(schema), {"mode": "FAILFAST"}).alias("records"),
        F.when(F.col("damaged"), F.col("content")).alias("content"),
    )
    # partitioned, so that reading the records never touches the bytes of damaged files
    loaded.write.partitionBy("damaged").parquet(records_path)
    table = spark.read.schema(T.StructType([*loaded.drop("damaged").schema, T.StructField("damaged", T.BooleanType())]))
    # Spark lists files without any content but never reads them
    listed = spark.createDataFrame([(uri,) for uri in files.inputFiles()], "uri string").select(decoded_file_name(F.substring_index("uri", "/", -1)).alias("file_name"))
    empty = listed.join(table.parquet(records_path).select("file_name"), "file_name", "left_anti")
    empty = empty.select("file_name", F.lit(None).cast(loaded.schema["records"].dataType).alias("records"), F.lit(b"").alias("content"), F.lit(True).alias("damaged"))
    empty.write.mode("append").partitionBy("damaged").parquet(records_path)
    stored = table.parquet(records_path)
    broken = stored.where("damaged")
    if quarantine_path is None:
        if first := broken.select("file_name").orderBy("file_name").first():
            raise ValueError(f"{first.file_name} in {path} is not a complete snapshot")
    else:

        def set_aside(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for name, content in zip(*batch.columns):
                    write_file(f"{quarantine_path}/{name}", content.as_py())
                yield batch.select(["file_name"])

        broken.select("file_name", "content").mapInArrow(set_aside, "file_name string").write.format("noop").mode("overwrite").save()
    return stored.select("file_name", "damaged", F.coalesce(F.size("records"), F.lit(0)).cast("long").alias("loaded_records"))


def read_loaded(spark: SparkSession, records_path: str) -> DataFrame:
    """The records that :func:`load_snapshots` stored, with the name of their file."""
    return spark.read.parquet(records_path).where("NOT damaged").select("file_name", F.inline("records"))
