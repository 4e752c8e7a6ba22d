"""Jobs over the silver and gold layers and the end-to-end refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from listing_risk.jobs.bronze import RUN_TIME
from listing_risk.plans import refresh
from listing_risk.session import new_work_dir
from listing_risk.sources import layers
from listing_risk.sources.tables import read_table


def write_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold written twice to a path whose parent does not exist yet, then read back.

    The second write replaces the first, so each row appears once.
    """
    gold = read_table(spark, tables_dir, "gold_listings")
    path = f"{new_work_dir(spark, 'write_gold')}/layers/gold"
    layers.write_gold(gold, path)
    layers.write_gold(gold, path)
    return layers.read_gold(spark, path)


def full_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land stored pages and climate responses as bronze, then rebuild silver and gold.

    Listings are keyed by postal area and climate by station area; flags come from the
    built-in lexicon. Returns the new gold.
    """
    folder = new_work_dir(spark, "full_refresh")
    paths = refresh.LayerPaths(
        listings=f"{folder}/bronze/listings",
        climate=f"{folder}/bronze/climate",
        silver=f"{folder}/silver",
        gold=f"{folder}/gold",
        staging=f"{folder}/staging",
    )
    return refresh.full_refresh(
        spark,
        read_table(spark, tables_dir, "result_pages"),
        read_table(spark, tables_dir, "climate_snapshots"),
        read_table(spark, tables_dir, "weather_stations"),
        paths,
        RUN_TIME,
    )
