"""Streaming versions of the bronze, silver and dashboard steps, and their runners."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from listing_risk.functions.flags import is_high_risk
from listing_risk.operators import climate as climate_ops
from listing_risk.operators.cards import pages_to_bronze
from listing_risk.operators.flags import clean_replies, tag_red_flags
from listing_risk.operators.listings import project_listings, with_postal_fsa, with_price
from listing_risk.operators.reports import first_in_order
from listing_risk.plans.gold import silver_to_gold
from listing_risk.schemas import SILVER, SILVER_COLUMNS
from listing_risk.sources.snapshots import read_listing_snapshots
from listing_risk.sources.tables import stream_source_path


def read_stream(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of the Parquet files arriving under ``path`` (a folder, or one stored file)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source_path(path))


def run_append(stream: DataFrame, sink: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Append the stream's rows to a Parquet table; ``once`` processes what is there and stops."""
    writer = (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    if once:
        writer = writer.trigger(availableNow=True)
    query = writer.start(sink)
    if once:
        query.awaitTermination()
    return query


def run_batches(
    stream: DataFrame, publish: Callable[[DataFrame, int], None], checkpoint: str, mode: str = "append", once: bool = True
) -> StreamingQuery:
    """Hand every micro-batch and its number to ``publish``.

    A batch that was cut short is handed over again under the same number, so ``publish`` should
    replace what it wrote for that number.
    """
    writer = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(publish)
    if once:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if once:
        query.awaitTermination()
    return query


def batch_folder(path: str, batch_id: int) -> str:
    """The folder for what one micro-batch adds to the dataset at ``path``."""
    return f"{path}/batch={batch_id}"


def land_listings(records: DataFrame, path: str) -> None:
    """Write bronze records as JSON Lines, which the silver build reads with ``multiline=False``."""
    records.write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def carry_to_gold(pages: DataFrame, batch_id: int, folder: str, area_stats: DataFrame) -> None:
    """Add one batch of pages to the bronze, silver and gold datasets in ``folder``.

    Each layer is stored before the next one reads it, so pages are parsed once.
    """
    bronze, silver, gold = (batch_folder(f"{folder}/{layer}", batch_id) for layer in ("bronze", "silver", "gold"))
    spark = pages.sparkSession
    land_listings(page_stream_to_bronze(pages), bronze)
    listings = read_listing_snapshots(spark, bronze, multiline=False)
    enrich_listing_stream(listings, area_stats).write.mode("overwrite").parquet(silver)
    silver_to_gold(spark.read.schema(SILVER).parquet(silver)).write.mode("overwrite").parquet(gold)


def run_complete(
    stream: DataFrame,
    sink: str,
    checkpoint: str,
    finish: Callable[[DataFrame], DataFrame] | None = None,
    once: bool = True,
) -> StreamingQuery:
    """Keep an aggregate's state in ``checkpoint`` and rewrite its result table per batch.

    ``finish`` turns the full aggregate into the published result (for example, a join with
    a small dimension table). Rewriting is idempotent, so a replayed batch is harmless.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        result = finish(batch) if finish else batch
        result.write.mode("overwrite").parquet(sink)

    return run_batches(stream, publish, checkpoint, "complete", once)


def tag_listing_stream(listings: DataFrame) -> DataFrame:
    """Lexicon flags on each arriving listing; a row's flag never depends on its batch."""
    return tag_red_flags(listings).select("description_text", "climate_red_flags")


def clean_reply_stream(calls: DataFrame) -> DataFrame:
    """Flag values of each arriving model call."""
    return clean_replies(calls)


def page_stream_to_bronze(pages: DataFrame) -> DataFrame:
    """Bronze listing records of each arriving page, stamped with its batch's run time."""
    return pages_to_bronze(pages, at=None)


def enrich_listing_stream(listings: DataFrame, area_stats: DataFrame) -> DataFrame:
    """Silver rows of arriving listings: clean price, postal area and its climate statistics.

    ``area_stats`` is static; store it first so micro-batches do not recompute it.
    """
    keyed = project_listings(with_price(with_postal_fsa(listings)))
    return climate_ops.join_climate(keyed, area_stats).select(*SILVER_COLUMNS)


def snapshot_count_stream(listings: DataFrame) -> DataFrame:
    """Running count of listing records per snapshot file."""
    return listings.groupBy("file_name").agg(F.count(F.lit(1)).alias("listings"))


def station_partial_stream(docs: DataFrame) -> DataFrame:
    """Running per-station sums of filled daily highs and precipitation, and record counts."""
    measured = climate_ops.project_observations(docs, ("station_id", "max_temp", "precip"))
    obs = climate_ops.fill_missing(measured)
    return obs.groupBy("station_id").agg(
        F.sum("max_temp").alias("max_temp_sum"),
        F.count("max_temp").alias("observations"),
        F.sum("precip").alias("precip_sum"),
    )


def area_stats_from_partials(partials: DataFrame, stations: DataFrame) -> DataFrame:
    """Per-area climate statistics from per-station running sums."""
    linked = partials.join(climate_ops.station_areas(stations), "station_id", "inner")
    return linked.groupBy("fsa_link").agg(
        F.try_divide(F.sum("max_temp_sum"), F.sum("observations")).alias("avg_max_temp"),
        F.sum("precip_sum").alias("total_annual_precip"),
    )


def gold_metric_stream(gold: DataFrame) -> DataFrame:
    """The headline dashboard metrics, maintained over arriving gold rows."""
    return gold.agg(
        F.count(F.lit(1)).alias("listing_count"),
        F.avg("price").alias("average_price"),
        F.count_if(is_high_risk(F.col("climate_red_flags"))).alias("high_risk_count"),
        first_in_order(F.col("avg_max_temp"), [F.col("fsa"), F.col("avg_max_temp")])
        .cast("double")
        .alias("region_temperature"),
    )
