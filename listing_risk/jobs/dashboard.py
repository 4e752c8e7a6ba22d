"""Dashboard jobs over stored gold: metrics, searches, charts, previews and quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from listing_risk.jobs.sqlparts import high_risk_sql, strip_sql
from listing_risk.operators import market, reports
from listing_risk.schemas import GOLD_COLUMNS, SILVER_COLUMNS
from listing_risk.sources.tables import read_table

# Search text of the explorer example.
EXPLORER_SEARCH = "basement|as-is"

# Pattern of the regex flag search example.
FLAG_PATTERN = "mou?ld|flood"

# Text of the literal flag search example.
FLAG_TEXT = "as-is"

GOLD_SELECT = ", ".join(GOLD_COLUMNS)


def _gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "gold_listings")


def dashboard_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four headline metrics over all of gold."""
    return reports.summary_metrics(_gold(spark, tables_dir))


_FIRST_TEMPERATURE_SQL = """(
    SELECT avg_max_temp FROM gold_listings
    ORDER BY fsa ASC NULLS LAST, avg_max_temp ASC NULLS LAST LIMIT 1)"""

DASHBOARD_SUMMARY_SQL = f"""
SELECT count(*) AS listing_count,
       avg(price) AS average_price,
       CAST(count_if({high_risk_sql('climate_red_flags')}) AS BIGINT) AS high_risk_count,
       {_FIRST_TEMPERATURE_SQL} AS region_temperature
FROM gold_listings
"""


def listing_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of gold rows."""
    return reports.listing_count(_gold(spark, tables_dir))


LISTING_COUNT_SQL = "SELECT count(*) AS listings FROM gold_listings"


def average_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean gold price, ignoring null prices."""
    return reports.average_price(_gold(spark, tables_dir))


AVERAGE_PRICE_SQL = "SELECT avg(price) AS average_price FROM gold_listings"


def high_risk_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of gold rows the dashboard counts as high risk."""
    return reports.high_risk_count(_gold(spark, tables_dir))


HIGH_RISK_COUNT_SQL = f"""
SELECT CAST(count_if({high_risk_sql('climate_red_flags')}) AS BIGINT) AS high_risk FROM gold_listings
"""


def region_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``avg_max_temp`` of the first gold row by area, then temperature."""
    return reports.region_temperature(_gold(spark, tables_dir))


REGION_TEMPERATURE_SQL = f"SELECT {_FIRST_TEMPERATURE_SQL} AS region_temperature"


def format_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display text of the mean price and the region temperature."""
    return reports.format_metrics(reports.summary_metrics(_gold(spark, tables_dir)))


def filter_high_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold rows the dashboard counts as high risk."""
    return reports.filter_high_risk(_gold(spark, tables_dir))


FILTER_HIGH_RISK_SQL = f"""
SELECT {GOLD_SELECT} FROM gold_listings WHERE {high_risk_sql('climate_red_flags')}
"""


def filter_high_risk_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold rows whose flag is a real label list."""
    return reports.filter_high_risk(_gold(spark, tables_dir), strict=True)


_STRIPPED = strip_sql("climate_red_flags")

FILTER_HIGH_RISK_STRICT_SQL = f"""
SELECT {GOLD_SELECT} FROM gold_listings
WHERE {_STRIPPED} <> '' AND NOT starts_with({_STRIPPED}, 'Error:')
  AND lower({_STRIPPED}) NOT IN ('clean', 'none', 'n/a')
"""


def search_flags(spark: SparkSession, tables_dir: str, pattern: str = FLAG_PATTERN) -> DataFrame:
    """Gold rows whose flags match a regular expression, ignoring case."""
    return reports.search_flags(_gold(spark, tables_dir), pattern)


SEARCH_FLAGS_SQL = f"""
SELECT {GOLD_SELECT} FROM gold_listings WHERE regexp_matches(climate_red_flags, '(?i){FLAG_PATTERN}')
"""


def search_flags_literal(spark: SparkSession, tables_dir: str, text: str = FLAG_TEXT) -> DataFrame:
    """Gold rows whose flags contain a text, ignoring case."""
    return reports.search_flags(_gold(spark, tables_dir), text, regex=False)


SEARCH_FLAGS_LITERAL_SQL = f"""
SELECT {GOLD_SELECT} FROM gold_listings WHERE contains(lower(climate_red_flags), '{FLAG_TEXT}')
"""


def dashboard_explorer(spark: SparkSession, tables_dir: str, search: str = EXPLORER_SEARCH) -> DataFrame:
    """The explorer table for a search, by default the example one."""
    return reports.explorer_view(_gold(spark, tables_dir), search)


DASHBOARD_EXPLORER_SQL = f"""
SELECT address, price, climate_red_flags, avg_max_temp FROM gold_listings
WHERE regexp_matches(climate_red_flags, '(?i){EXPLORER_SEARCH}')
"""


def dashboard_price_chart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Address and price of every gold row."""
    return reports.price_series(_gold(spark, tables_dir))


DASHBOARD_PRICE_CHART_SQL = "SELECT address, price FROM gold_listings"


def flag_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per stored flag value."""
    return reports.flag_value_counts(_gold(spark, tables_dir))


FLAG_VALUE_COUNTS_SQL = """
SELECT climate_red_flags, count(*) AS listings FROM gold_listings GROUP BY climate_red_flags
"""


def risk_label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows carrying each individual label."""
    return reports.risk_label_counts(_gold(spark, tables_dir))


RISK_LABEL_COUNTS_SQL = f"""
WITH labelled AS (
    SELECT row_number() OVER () AS row_id, climate_red_flags FROM gold_listings
    WHERE climate_red_flags IS NOT NULL AND NOT starts_with(climate_red_flags, 'Error:')
), pieces AS (
    SELECT row_id, {strip_sql('piece')} AS label
    FROM (SELECT row_id, unnest(string_split(climate_red_flags, ',')) AS piece FROM labelled)
)
SELECT label, count(DISTINCT row_id) AS listings FROM pieces WHERE label <> '' GROUP BY label
"""


def high_risk_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per area: rows, high-risk rows and mean price."""
    return reports.high_risk_by_region(_gold(spark, tables_dir))


HIGH_RISK_BY_REGION_SQL = f"""
SELECT fsa, count(*) AS listings,
       CAST(count_if({high_risk_sql('climate_red_flags')}) AS BIGINT) AS high_risk,
       avg(price) AS average_price
FROM gold_listings GROUP BY fsa
"""


def gold_integrity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row quality report on gold."""
    return reports.gold_quality(_gold(spark, tables_dir))


GOLD_INTEGRITY_CHECK_SQL = """
SELECT true AS has_required, count(*) AS rows,
       CAST(count_if(contains(climate_red_flags, 'Error')) AS BIGINT) AS error_rows,
       count(*) > 0 AND 2 * count_if(contains(climate_red_flags, 'Error')) < count(*) AS passed
FROM gold_listings
"""


def preview_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five gold rows by address, then flags: address and flags."""
    columns = ["address", "climate_red_flags"]
    return reports.preview(_gold(spark, tables_dir), columns, order_by=columns)


PREVIEW_GOLD_SQL = """
SELECT address, climate_red_flags FROM gold_listings
ORDER BY address ASC NULLS FIRST, climate_red_flags ASC NULLS FIRST LIMIT 5
"""


def preview_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five silver rows by address, price, area and temperature."""
    silver = _gold(spark, tables_dir).select(*SILVER_COLUMNS)
    return reports.preview(
        silver, ["price", "address", "fsa", "avg_max_temp"], ["address", "price", "fsa", "avg_max_temp"]
    )


PREVIEW_SILVER_SQL = """
SELECT price, address, fsa, avg_max_temp FROM gold_listings
ORDER BY address ASC NULLS FIRST, price ASC NULLS FIRST, fsa ASC NULLS FIRST, avg_max_temp ASC NULLS FIRST
LIMIT 5
"""


def comparable_price_estimates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each property's price beside those of the five nearest to it in size, to find underpriced ones."""
    return market.comparable_prices(_gold(spark, tables_dir))


COMPARABLE_PRICE_ESTIMATES_SQL = """
WITH sized AS (
    SELECT fsa, address, price,
           TRY_CAST(replace(regexp_extract(description_text, '(?i)([0-9,]*[0-9][0-9,]*) sqft', 1), ',', '') AS BIGINT) AS floor_area
    FROM gold_listings
), properties AS (
    SELECT fsa, address, min(price) FILTER (price > 0) AS price, max(floor_area) AS floor_area
    FROM sized GROUP BY fsa, address
    HAVING min(price) FILTER (price > 0) IS NOT NULL AND max(floor_area) > 0
), pairs AS (
    SELECT p.fsa, p.address, o.price, row_number() OVER (
        PARTITION BY p.fsa, p.address ORDER BY abs(o.floor_area - p.floor_area), o.address) AS place
    FROM properties p JOIN properties o ON p.fsa = o.fsa AND p.address <> o.address
), estimates AS (
    SELECT fsa, address, count(*) AS comparables, median(price) AS estimate
    FROM pairs WHERE place <= 5 GROUP BY fsa, address
)
SELECT p.fsa, p.address, p.price, p.floor_area, CAST(coalesce(e.comparables, 0) AS INTEGER) AS comparables,
       e.estimate AS estimated_price, p.price / e.estimate AS price_ratio
FROM properties p LEFT JOIN estimates e ON p.fsa = e.fsa AND p.address = e.address
"""


def risk_price_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """By how many percent each risk label changes a price within a postal area."""
    return market.risk_price_effects(_gold(spark, tables_dir))
