"""Jobs that turn stored pages and climate responses into bronze, and save snapshots."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listing_risk.operators import cards as ops
from listing_risk.schemas import CLIMATE_DOCUMENT, LISTING_COLUMNS
from listing_risk.session import new_work_dir
from listing_risk.sources import snapshots
from listing_risk.sources.tables import read_table

# Run time of the landing examples, a naive local time.
RUN_TIME = datetime(2026, 1, 15, 9, 30, 0)

# Two runs in the same minute: the second replaces the first one's snapshot.
RERUN_TIMES = (datetime(2026, 1, 15, 9, 30, 10), datetime(2026, 1, 15, 9, 30, 50))


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "result_pages")


def extract_listing_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listing card of every stored page."""
    return ops.extract_listing_cards(_pages(spark, tables_dir))


def limit_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first ten cards of each page, complete or not."""
    cards = ops.extract_listing_cards(
        _pages(spark, tables_dir), card_limit=ops.DEFAULT_CARD_LIMIT
    )
    return ops.limit_cards(cards).select("page_id", "card_pos", "price_text", "address_text")


def drop_incomplete_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cards with both a price and an address element, from every page."""
    cards = ops.drop_incomplete_cards(
        ops.extract_listing_cards(_pages(spark, tables_dir))
    )
    return cards.select("page_id", "card_pos", "price_text", "address_text")


def normalize_card_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every card with stripped price and address and one-line text."""
    cards = ops.extract_listing_cards(_pages(spark, tables_dir))
    return ops.normalize_card_text(cards)


def cards_per_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of listing cards on each stored page."""
    return ops.count_page_cards(_pages(spark, tables_dir))


def land_listing_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored pages to bronze listing records, saved as the run minute's snapshot.

    Returns the records that were saved, with their page and card position.
    """
    records = ops.pages_to_bronze(_pages(spark, tables_dir), RUN_TIME)
    folder = new_work_dir(spark, "land_listing_pages")
    staged = f"{folder}/records"
    # Parse once: the records are staged, then saved as the snapshot from the staged copy.
    records.write.parquet(staged)
    landed = spark.read.parquet(staged)
    snapshots.write_listing_snapshots(landed, f"{folder}/listings", RUN_TIME)
    return landed


def land_climate_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored climate responses saved unflattened by station and minute, with their sizes."""
    docs = read_table(spark, tables_dir, "climate_snapshots")
    folder = new_work_dir(spark, "land_climate_snapshots")
    snapshots.write_climate_snapshots(docs, f"{folder}/climate")
    return docs.select(
        "file_name",
        snapshots.climate_station_id(F.col("file_name")).alias("station_id"),
        snapshots.climate_snapshot_minute(F.col("file_name")).alias("snapshot"),
        F.coalesce(F.array_size(F.col("features.id")), F.lit(0)).cast("bigint").alias("features"),
    )


def write_listing_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All listings saved twice in one minute; the folder read back holds each record once."""
    listings = read_table(spark, tables_dir, "listing_snapshots").select(*LISTING_COLUMNS)
    folder = f"{new_work_dir(spark, 'write_listing_snapshots')}/listings"
    for at in RERUN_TIMES:
        snapshots.write_listing_snapshots(listings, folder, at)
    return snapshots.read_landed_listings(spark, folder).select("snapshot", *LISTING_COLUMNS)


def write_climate_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All climate responses saved under one minute by station, read back with their sizes."""
    docs = read_table(spark, tables_dir, "climate_snapshots")
    folder = f"{new_work_dir(spark, 'write_climate_snapshots')}/climate"
    snapshots.write_climate_snapshots(docs, folder, RUN_TIME)
    schema = T.StructType([T.StructField("file_name", T.StringType())] + CLIMATE_DOCUMENT.fields)
    back = snapshots.read_landed_climate(spark, folder, schema)
    return back.select(
        "station_id",
        "snapshot",
        "file_name",
        F.coalesce(F.array_size("features"), F.lit(0)).cast("bigint").alias("features"),
    )
