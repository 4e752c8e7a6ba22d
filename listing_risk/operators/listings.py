"""Listing-side steps of the silver build: prices, region keys and the silver projection."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listing_risk.functions.price import clean_price, clean_price_strict
from listing_risk.functions.region import DEFAULT_REGION, address_token, postal_fsa
from listing_risk.functions.text import iso_local_text, iso_text_literal


def with_price(listings: DataFrame, strict: bool = False, source: str = "price_str") -> DataFrame:
    """Add ``price``, the 32-bit integer value of the display price.

    Unparseable prices become null; with ``strict`` the job fails on the first one instead.
    """
    if not strict:
        return listings.withColumn("price", clean_price(F.col(source)))
    # The check is a filter, which Spark never prunes, so the job fails even when only
    # counting rows; the price column repeats it for the rows that pass.
    checked = listings.where(clean_price_strict(F.col(source)).isNotNull() | F.col(source).isNull())
    return checked.withColumn("price", clean_price(F.col(source)))


def with_address_token(listings: DataFrame, target: str = "fsa") -> DataFrame:
    """Set ``target`` to the scraper's region token: third-from-last token of the address."""
    return listings.withColumn(target, address_token(F.col("address")))


def with_postal_fsa(listings: DataFrame, target: str = "fsa") -> DataFrame:
    """Set ``target`` to the postal area (FSA) of the address, null when it has no postal code."""
    return listings.withColumn(target, postal_fsa(F.col("address")))


def assign_region(df: DataFrame, column: str = "fsa", region: str = DEFAULT_REGION) -> DataFrame:
    """Set the region key to one constant on every row, replacing any stored value."""
    return df.withColumn(column, F.lit(region))


def stamp_ingestion(df: DataFrame, at: datetime | Column | None = None) -> DataFrame:
    """Set ``ingested_at`` to one run time as ISO-8601 local text without zone.

    ``at`` is a naive local time, a timestamp column, or ``None`` for the query's start time.
    The fraction of a second is written as six digits, and left out when it is zero.
    """
    if isinstance(at, datetime):
        value = iso_text_literal(at)
    else:
        value = iso_local_text(F.current_timestamp() if at is None else at)
    return df.withColumn("ingested_at", value)


def project_listings(listings: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The silver listing columns: cleaned price, address, fsa, description and ingestion time."""
    if "price" not in listings.columns:
        listings = with_price(listings)
    return listings.select("price", "address", "fsa", "description_text", "ingested_at", *keep)
