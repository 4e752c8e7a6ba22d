"""Jobs over bronze listing snapshots: prices, region keys and listing diagnostics."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from listing_risk.functions.text import NOT_WHITESPACE
from listing_risk.jobs.sqlparts import postal_sql, price_sql, tag_sql
from listing_risk.operators import price_index, quality, selling_time
from listing_risk.operators.flags import build_prompts as add_prompts
from listing_risk.operators.flags import gate_descriptions as add_gate
from listing_risk.operators.flags import tag_red_flags as add_flags
from listing_risk.operators.listings import (
    assign_region as set_region,
    project_listings as silver_projection,
    stamp_ingestion as set_ingestion_time,
    with_address_token,
    with_postal_fsa,
    with_price,
)
from listing_risk.sources.tables import read_table

# Run time stamped by the ingestion example.
STAMP_TIME = datetime(2026, 1, 15, 9, 30, 0, 250000)


def _listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "listing_snapshots")


def clean_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display price to a 32-bit integer price, null where it does not parse."""
    return with_price(_listings(spark, tables_dir)).select("price_str", "price")


CLEAN_PRICE_SQL = f"SELECT price_str, {price_sql('price_str')} AS price FROM listing_snapshots"


def clean_price_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price conversion that fails the job on the first non-null price that does not parse."""
    return with_price(_listings(spark, tables_dir), strict=True).select("price_str", "price")


def address_token_fsa(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scraper's region token: third-from-last token of the address, or ``Unknown``."""
    return with_address_token(_listings(spark, tables_dir), "fsa_token").select("address", "fsa_token")


ADDRESS_TOKEN_FSA_SQL = f"""
WITH t AS (
    SELECT address, regexp_extract_all(address, '{NOT_WHITESPACE}+') AS tokens
    FROM listing_snapshots
)
SELECT address,
       CASE WHEN address IS NULL THEN NULL WHEN len(tokens) > 3 THEN tokens[-3] ELSE 'Unknown' END AS fsa_token
FROM t
"""


def postal_fsa(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The postal area (FSA) of each listing's address, null without a postal code."""
    return with_postal_fsa(_listings(spark, tables_dir)).select("address", "fsa")


POSTAL_FSA_SQL = f"SELECT address, {postal_sql('address')} AS fsa FROM listing_snapshots"


def project_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The silver listing columns: cleaned price, address, fsa, description, ingestion time."""
    return silver_projection(_listings(spark, tables_dir))


PROJECT_LISTINGS_SQL = f"""
SELECT {price_sql('price_str')} AS price, address, fsa, description_text, ingested_at
FROM listing_snapshots
"""


def assign_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listing keyed to the constant region N3C, whatever its stored token."""
    return set_region(_listings(spark, tables_dir)).select(
        "price_str", "address", "fsa", "description_text", "ingested_at"
    )


ASSIGN_REGION_SQL = """
SELECT price_str, address, 'N3C' AS fsa, description_text, ingested_at FROM listing_snapshots
"""


def stamp_ingestion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listing stamped with one run time as ISO-8601 local text."""
    return set_ingestion_time(_listings(spark, tables_dir), STAMP_TIME).select(
        "price_str", "address", "fsa", "description_text", "ingested_at"
    )


STAMP_INGESTION_SQL = """
SELECT price_str, address, fsa, description_text, '2026-01-15T09:30:00.250000' AS ingested_at
FROM listing_snapshots
"""


def gate_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``N/A`` for descriptions too short for a model, null for the rest."""
    return add_gate(_listings(spark, tables_dir)).select("description_text", "climate_red_flags")


GATE_DESCRIPTIONS_SQL = """
SELECT description_text,
       CASE WHEN description_text IS NULL OR length(description_text) < 20 THEN 'N/A' END
           AS climate_red_flags
FROM listing_snapshots
"""


def tag_red_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lexicon risk flags of every listing description."""
    return add_flags(_listings(spark, tables_dir)).select("description_text", "climate_red_flags")


TAG_RED_FLAGS_SQL = f"""
SELECT description_text, {tag_sql('description_text')} AS climate_red_flags FROM listing_snapshots
"""


def build_prompts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two-message model request for every eligible description."""
    return add_prompts(_listings(spark, tables_dir)).select("description_text", "messages")


BUILD_PROMPTS_SQL = """
SELECT description_text,
       [{'role': 'system', 'content': 'List the property risks in this description as comma-separated keywords only. Answer Clean if there are none.'},
        {'role': 'user', 'content': 'Analyze this description: ' || description_text}] AS messages
FROM listing_snapshots
WHERE description_text IS NOT NULL AND length(description_text) >= 20
"""


def listings_per_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing records per snapshot file."""
    return quality.rows_per_key(_listings(spark, tables_dir), "file_name", "listings")


LISTINGS_PER_SNAPSHOT_SQL = """
SELECT file_name, count(*) AS listings FROM listing_snapshots GROUP BY file_name
"""


def duplicate_listing_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing records stored more than once, with copies and files holding them."""
    return quality.duplicate_listing_rows(_listings(spark, tables_dir))


DUPLICATE_LISTING_ROWS_SQL = """
SELECT price_str, address, fsa, description_text, ingested_at,
       count(*) AS copies, count(DISTINCT file_name) AS files
FROM listing_snapshots
GROUP BY price_str, address, fsa, description_text, ingested_at
HAVING count(*) > 1
"""


def scraped_fsa_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the stored scraper token equals the real postal area."""
    return quality.scraped_fsa_agreement(_listings(spark, tables_dir))


SCRAPED_FSA_AGREEMENT_SQL = f"""
SELECT count(*) AS listings,
       count({postal_sql('address')}) AS with_postal,
       CAST(count_if(fsa = {postal_sql('address')}) AS BIGINT) AS token_matches
FROM listing_snapshots
"""


def approx_price_quantiles_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate price quartiles per postal area."""
    keyed = with_price(with_postal_fsa(_listings(spark, tables_dir)))
    return quality.approx_price_quantiles(keyed)


def approx_distinct_addresses_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct addresses per postal area."""
    return quality.approx_distinct_addresses(with_postal_fsa(_listings(spark, tables_dir)))



def listing_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per property: relistings, first and last sighting, first, latest and lowest price."""
    return quality.listing_price_history(with_price(_listings(spark, tables_dir)))


LISTING_PRICE_HISTORY_SQL = f"""
WITH l AS (
    SELECT address, TRY_CAST(ingested_at AS TIMESTAMP) AS seen, {price_sql('price_str')} AS price
    FROM listing_snapshots
)
SELECT address, count(*) AS listings, min(seen) AS first_seen, max(seen) AS last_seen,
       arg_min(price, (seen, price)) FILTER (WHERE price IS NOT NULL AND seen IS NOT NULL) AS first_price,
       arg_max(price, (seen, price)) FILTER (WHERE price IS NOT NULL AND seen IS NOT NULL) AS latest_price,
       min(price) AS lowest_price,
       arg_max(price, (seen, price)) FILTER (WHERE price IS NOT NULL AND seen IS NOT NULL)
           - arg_min(price, (seen, price)) FILTER (WHERE price IS NOT NULL AND seen IS NOT NULL) AS price_change
FROM l GROUP BY address
"""


def snapshot_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot file: named minute, ingestion span, and minutes its newest record is late."""
    return quality.snapshot_lateness(_listings(spark, tables_dir))


SNAPSHOT_LATENESS_SQL = r"""
WITH f AS (
    SELECT file_name, count(*) AS listings,
           min(TRY_CAST(ingested_at AS TIMESTAMP)) AS first_ingested,
           max(TRY_CAST(ingested_at AS TIMESTAMP)) AS last_ingested
    FROM listing_snapshots GROUP BY file_name
), n AS (
    SELECT *, try_strptime(regexp_extract(file_name, '_([0-9]{8}_[0-9]{4})(?: \([0-9]+\))?\.json$', 1), '%Y%m%d_%H%M')
        AS named_minute
    FROM f
)
SELECT file_name, named_minute, listings, first_ingested, last_ingested,
       CAST(floor((epoch_us(named_minute) - epoch_us(last_ingested)) / 60000000) AS BIGINT) AS minutes_late
FROM n
"""


def price_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each fall of a property's parsed price from one sighting to the next."""
    return quality.price_drops(with_price(_listings(spark, tables_dir)))


PRICE_DROPS_SQL = f"""
WITH priced AS (
    SELECT address, TRY_CAST(ingested_at AS TIMESTAMP) AS seen, {price_sql('price_str')} AS price
    FROM listing_snapshots
), sighted AS (
    SELECT address, seen, price,
           lag(seen) OVER (PARTITION BY address ORDER BY seen, price) AS previous_seen,
           lag(price) OVER (PARTITION BY address ORDER BY seen, price) AS previous_price
    FROM priced WHERE address IS NOT NULL AND seen IS NOT NULL AND price IS NOT NULL
)
SELECT address, previous_seen, previous_price, seen, price, previous_price - price AS price_drop
FROM sighted WHERE price < previous_price
"""


def area_price_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per postal area and month: priced listings, mean and approximate median price."""
    return quality.area_price_trend(with_price(with_postal_fsa(_listings(spark, tables_dir))))


def repeat_sales_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing prices month by month, followed through properties seen repeatedly."""
    return price_index.repeat_sales_index(read_table(spark, tables_dir, "listing_snapshots"))


def selling_time_by_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per risk label: properties, how many are sold, and the median days until then."""
    return selling_time.selling_time_by_risk(_listings(spark, tables_dir))


SELLING_TIME_BY_RISK_SQL = f"""
WITH tagged AS (
    SELECT address, TRY_CAST(ingested_at AS TIMESTAMP) AS seen, {tag_sql('description_text')} AS flags
    FROM listing_snapshots WHERE address IS NOT NULL AND TRY_CAST(ingested_at AS TIMESTAMP) IS NOT NULL
), property AS (
    SELECT address, (epoch_us(max(seen)) - epoch_us(min(seen))) // 86400000000 AS days,
           max(seen) < (SELECT max(seen) FROM tagged) - INTERVAL 90 DAY AS sold
    FROM tagged GROUP BY address
), label_of AS (
    SELECT DISTINCT address, unnest(string_split(flags, ', ')) AS label FROM tagged
), carried AS (
    SELECT label, days, sold FROM label_of l JOIN property USING (address)
    WHERE label <> 'N/A' AND (label <> 'Clean' OR NOT EXISTS (
        SELECT 1 FROM label_of o WHERE o.address = l.address AND o.label NOT IN ('Clean', 'N/A')))
), by_day AS (
    SELECT label, days, count(*) AS n, count(*) FILTER (sold) AS gone FROM carried GROUP BY ALL
), watched AS (
    SELECT *, 1 - gone / sum(n) OVER (PARTITION BY label ORDER BY days DESC) AS unsold FROM by_day
), remaining AS (
    SELECT *, product(unsold) OVER (PARTITION BY label ORDER BY days) AS share FROM watched
)
SELECT label, CAST(sum(n) AS BIGINT) AS properties, CAST(sum(gone) AS BIGINT) AS sold,
       min(days) FILTER (share <= 0.5 + 1e-9) AS median_days
FROM remaining GROUP BY label
"""
