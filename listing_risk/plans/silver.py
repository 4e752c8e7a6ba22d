"""Bronze to silver: clean listing prices, aggregate climate, attach area statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from listing_risk.functions.region import DEFAULT_REGION
from listing_risk.operators.climate import (
    attach_pooled_climate,
    climate_stats,
    fill_missing,
    join_climate,
    project_observations,
)
from listing_risk.operators.listings import assign_region, project_listings, with_postal_fsa, with_price
from listing_risk.schemas import SILVER_COLUMNS
from listing_risk.sources.layers import read_silver, write_silver
from listing_risk.sources.snapshots import read_climate_snapshots, read_listing_snapshots


def bronze_to_silver(
    listings: DataFrame,
    climate: DataFrame,
    stations: DataFrame | None = None,
    fill: float | None = 0,
    region: str = DEFAULT_REGION,
    strict_prices: bool = False,
) -> DataFrame:
    """Silver rows: listing columns with a clean price plus their area's climate statistics.

    Without ``stations`` every listing and every observation belongs to the one ``region``
    (all stations pooled), for a deployment covering a single town. With ``stations``
    (``station_id, fsa_link``) listings are keyed by the postal area of their address and
    observations by their station's area, and each listing gets its own area's statistics;
    listings without a postal code or without climate for their area are dropped.

    ``fill`` replaces missing measures before aggregating, so a missing temperature counts as
    ``fill`` degrees; ``None`` leaves them out of the mean instead.
    """
    listings = with_price(listings, strict=strict_prices)
    if stations is None:
        obs = project_observations(climate, ("max_temp", "precip"))
        if fill is not None:
            obs = fill_missing(obs, fill)
        silver = attach_pooled_climate(project_listings(assign_region(listings, "fsa", region)), obs)
    else:
        obs = project_observations(climate, ("station_id", "max_temp", "precip"))
        if fill is not None:
            obs = fill_missing(obs, fill)
        keyed = project_listings(with_postal_fsa(listings))
        silver = join_climate(keyed, climate_stats(obs, stations))
    return silver.select(*SILVER_COLUMNS)


def silver_from_files(
    spark: SparkSession,
    listings_path: str,
    climate_path: str,
    stations: DataFrame | None = None,
    multiline: bool = True,
    fill: float | None = 0,
) -> DataFrame:
    """Silver rows from bronze snapshot folders.

    ``multiline=True`` reads the scraper's layout (one JSON array or document per file);
    ``False`` reads JSON Lines as written by the snapshot writers here.
    """
    listings = read_listing_snapshots(spark, listings_path, multiline=multiline)
    climate = read_climate_snapshots(spark, climate_path, multiline=multiline)
    return bronze_to_silver(listings, climate, stations, fill=fill)


def build_silver(
    spark: SparkSession,
    listings_path: str,
    climate_path: str,
    silver_path: str,
    stations: DataFrame | None = None,
    multiline: bool = True,
    fill: float | None = 0,
) -> DataFrame:
    """Build silver from bronze snapshot folders, replace the silver dataset, return it.

    The result is read back from the written files, so later steps never recompute the build.
    The old silver stays when the build fails, for example on a damaged snapshot.
    """
    write_silver(silver_from_files(spark, listings_path, climate_path, stations, multiline, fill), silver_path)
    return read_silver(spark, silver_path)
