"""Bringing stored gold up to date without labelling known descriptions again."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_risk.operators.flags import tag_red_flags
from listing_risk.schemas import GOLD, SILVER_COLUMNS
from listing_risk.sources.layers import read_gold, write_gold


def keep_known_flags(silver: DataFrame, gold: DataFrame, label: Callable[[DataFrame], DataFrame] = tag_red_flags) -> DataFrame:
    """Gold rows for ``silver``, with the flags that ``gold`` holds for the same description.

    Only other descriptions are labelled, each once however many listings have it, and marked as
    ``newly_labelled``. ``label`` adds ``climate_red_flags`` to a table of descriptions. If a
    description has several stored flags, the first by name counts.
    """
    known = gold.where(F.col("description_text").isNotNull()).groupBy("description_text").agg(F.min("climate_red_flags").alias("climate_red_flags"))
    new = silver.select("description_text").distinct().join(known, "description_text", "left_anti")
    flags = known.withColumn("newly_labelled", F.lit(False)).unionByName(
        label(new).select("description_text", "climate_red_flags", F.lit(True).alias("newly_labelled"))
    )
    flags = flags.withColumnRenamed("description_text", "_text")
    joined = silver.join(flags, F.col("description_text").eqNullSafe(F.col("_text")), "left")
    return joined.select(*SILVER_COLUMNS, "climate_red_flags", "newly_labelled")


def update_gold(
    spark: SparkSession, silver: DataFrame, gold_path: str, staging_path: str, label: Callable[[DataFrame], DataFrame] = tag_red_flags
) -> DataFrame:
    """Replace the gold at ``gold_path`` by one for ``silver``, keeping the flags it already holds.

    Without stored gold, every description is labelled. The updated rows are complete at ``staging_path``
    before gold is replaced, and a run that fails leaves gold as it was. Returns the new rows with
    ``newly_labelled``.
    """
    stored = read_gold(spark, gold_path)
    if stored is None:
        stored = spark.createDataFrame([], GOLD)
    keep_known_flags(silver, stored, label).write.mode("overwrite").parquet(staging_path)
    updated = spark.read.parquet(staging_path)
    write_gold(updated, gold_path)
    return updated
