"""Jobs over stored climate responses and the station table, and the region join."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_risk.functions.region import DEFAULT_REGION
from listing_risk.jobs.sqlparts import AREA_STATS_CTE, OBSERVATIONS_CTE, postal_sql, price_sql
from listing_risk.operators import climate as ops
from listing_risk.operators import climate_estimates, extremes, infill, quality
from listing_risk.operators.listings import with_postal_fsa
from listing_risk.sources.tables import read_table

MEASURE_COLUMNS = ("max_temp", "min_temp", "precip")


def _docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "climate_snapshots")


def _stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "weather_stations")


def _filled_observations(spark: SparkSession, tables_dir: str, *extra: str) -> DataFrame:
    obs = ops.project_observations(_docs(spark, tables_dir), ("station_id", *extra, "max_temp", "precip"))
    return ops.fill_missing(obs)


def flatten_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per daily record inside the stored climate responses."""
    return ops.flatten_features(_docs(spark, tables_dir))


FLATTEN_FEATURES_SQL = f"""
WITH {OBSERVATIONS_CTE}
SELECT file_name, feature_id, station_id, local_date FROM obs
"""


def project_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station, year and the three measures of each daily record, measures as 32-bit floats."""
    return ops.project_observations(_docs(spark, tables_dir))


PROJECT_OBSERVATIONS_SQL = f"""
WITH {OBSERVATIONS_CTE}
SELECT station_id, year, max_temp, min_temp, precip FROM obs
"""


def fill_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily records with missing year and measures replaced by zero."""
    return ops.fill_missing(ops.project_observations(_docs(spark, tables_dir)))


FILL_MISSING_SQL = f"""
WITH {OBSERVATIONS_CTE}
SELECT station_id, coalesce(year, 0) AS year,
       CAST(CASE WHEN max_temp IS NULL OR isnan(max_temp) THEN 0 ELSE max_temp END AS FLOAT) AS max_temp,
       CAST(CASE WHEN min_temp IS NULL OR isnan(min_temp) THEN 0 ELSE min_temp END AS FLOAT) AS min_temp,
       CAST(CASE WHEN precip IS NULL OR isnan(precip) THEN 0 ELSE precip END AS FLOAT) AS precip
FROM obs
"""


def _measured(docs: DataFrame) -> DataFrame:
    return ops.project_observations(
        docs, ("station_id", "local_date", *MEASURE_COLUMNS), keep=("file_name",)
    )


def select_stations(spark: SparkSession, tables_dir: str, region: str = DEFAULT_REGION) -> DataFrame:
    """Daily records of the stations serving one postal area (N3C by default)."""
    stations = _stations(spark, tables_dir).where(F.col("fsa_link") == region)
    chosen = ops.select_stations(_measured(_docs(spark, tables_dir)), stations)
    return chosen.select("file_name", "station_id", "local_date", *MEASURE_COLUMNS)


SELECT_STATIONS_SQL = f"""
WITH {OBSERVATIONS_CTE}
SELECT file_name, station_id, local_date, max_temp, min_temp, precip
FROM obs
WHERE station_id IN (SELECT station_id FROM weather_stations WHERE fsa_link = 'N3C')
"""


def limit_observations(spark: SparkSession, tables_dir: str, n: int = 1000) -> DataFrame:
    """At most ``n`` daily records per station, earliest date first."""
    kept = ops.limit_observations(_measured(_docs(spark, tables_dir)), n=n)
    return kept.select("station_id", "local_date", "file_name", *MEASURE_COLUMNS)


LIMIT_OBSERVATIONS_SQL = f"""
WITH {OBSERVATIONS_CTE}, ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY station_id ORDER BY local_date ASC NULLS LAST, file_name ASC NULLS LAST) AS rn
    FROM obs
)
SELECT station_id, local_date, file_name, max_temp, min_temp, precip FROM ranked WHERE rn <= 1000
"""


def link_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each daily record with the postal area its station serves."""
    linked = ops.link_stations(_measured(_docs(spark, tables_dir)), _stations(spark, tables_dir))
    return linked.select("file_name", "station_id", "local_date", "fsa_link", *MEASURE_COLUMNS)


LINK_STATIONS_SQL = f"""
WITH {OBSERVATIONS_CTE}
SELECT o.file_name, o.station_id, o.local_date, s.fsa_link, o.max_temp, o.min_temp, o.precip
FROM obs o JOIN weather_stations s ON o.station_id = s.station_id
WHERE s.fsa_link IS NOT NULL
"""


def climate_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per postal area: mean daily high and total precipitation over all records."""
    return ops.climate_stats(_filled_observations(spark, tables_dir), _stations(spark, tables_dir))


CLIMATE_STATS_SQL = f"""
WITH {OBSERVATIONS_CTE}, {AREA_STATS_CTE}
SELECT fsa_link, avg_max_temp, total_annual_precip FROM area_stats
"""


def annual_climate_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per postal area and year: mean daily high and total precipitation."""
    obs = _filled_observations(spark, tables_dir, "year")
    return ops.climate_stats(obs, _stations(spark, tables_dir), by=("year",), precip_name="total_precip")


ANNUAL_CLIMATE_STATS_SQL = f"""
WITH {OBSERVATIONS_CTE}
SELECT s.fsa_link, coalesce(o.year, 0) AS year,
       avg(CAST(coalesce(o.max_temp, 0) AS DOUBLE)) AS avg_max_temp,
       sum(CAST(coalesce(o.precip, 0) AS DOUBLE)) AS total_precip
FROM obs o JOIN weather_stations s ON o.station_id = s.station_id
WHERE s.fsa_link IS NOT NULL
GROUP BY s.fsa_link, coalesce(o.year, 0)
"""


def area_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-area climate statistics, the right side of the region join."""
    return ops.climate_stats(_filled_observations(spark, tables_dir), _stations(spark, tables_dir))


def join_climate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings with their postal area's climate statistics; unmatched listings are lost."""
    listings = with_postal_fsa(read_table(spark, tables_dir, "listing_snapshots"))
    joined = ops.join_climate(listings, area_stats(spark, tables_dir))
    return joined.select(
        "price_str", "address", "fsa", "description_text", "avg_max_temp", "total_annual_precip"
    )


JOIN_CLIMATE_SQL = f"""
WITH {OBSERVATIONS_CTE}, {AREA_STATS_CTE},
l AS (SELECT price_str, address, {postal_sql('address')} AS fsa, description_text FROM listing_snapshots)
SELECT l.price_str, l.address, l.fsa, l.description_text, a.avg_max_temp, a.total_annual_precip
FROM l JOIN area_stats a ON l.fsa = a.fsa_link
"""


def unmatched_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings the region join loses, and why."""
    listings = read_table(spark, tables_dir, "listing_snapshots")
    return quality.unmatched_listings(listings, area_stats(spark, tables_dir))


UNMATCHED_LISTINGS_SQL = f"""
WITH {OBSERVATIONS_CTE}, {AREA_STATS_CTE},
l AS (SELECT address, {postal_sql('address')} AS fsa FROM listing_snapshots)
SELECT address, fsa, CASE WHEN fsa IS NULL THEN 'no postal code' ELSE 'no climate' END AS reason
FROM l WHERE fsa IS NULL OR fsa NOT IN (SELECT fsa_link FROM area_stats)
"""


def features_per_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily records per stored climate response."""
    return quality.features_per_document(_docs(spark, tables_dir))


FEATURES_PER_DOCUMENT_SQL = """
SELECT file_name, CAST(coalesce(len(features), 0) AS BIGINT) AS features FROM climate_snapshots
"""


def climate_null_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station: records, and those missing a high temperature or precipitation."""
    obs = ops.project_observations(_docs(spark, tables_dir), ("station_id", "max_temp", "precip"))
    return quality.climate_null_report(obs)


CLIMATE_NULL_REPORT_SQL = f"""
WITH {OBSERVATIONS_CTE}
SELECT station_id, count(*) AS observations,
       CAST(count_if(max_temp IS NULL) AS BIGINT) AS null_max_temp,
       CAST(count_if(precip IS NULL) AS BIGINT) AS null_precip
FROM obs GROUP BY station_id
"""


def duplicate_climate_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station-days delivered more than once across stored responses."""
    obs = ops.flatten_features(_docs(spark, tables_dir), ("station_id", "local_date"))
    return quality.duplicate_climate_days(obs)


DUPLICATE_CLIMATE_DAYS_SQL = f"""
WITH {OBSERVATIONS_CTE}
SELECT station_id, local_date, count(*) AS copies, count(DISTINCT file_name) AS documents
FROM obs GROUP BY station_id, local_date HAVING count(*) > 1
"""


def deduplicated_climate_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per postal area: statistics counting each station-day once (latest saved values)."""
    docs = _docs(spark, tables_dir).withColumn("saved", ops.save_order(F.col("file_name")))
    obs = ops.project_observations(docs, ("station_id", "local_date", "max_temp", "precip"), keep=("saved",))
    days = ops.distinct_days(obs, F.col("saved"))
    return ops.climate_stats(ops.fill_missing(days), _stations(spark, tables_dir))


DEDUPLICATED_CLIMATE_STATS_SQL = f"""
WITH {OBSERVATIONS_CTE},
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY station_id, local_date
        ORDER BY regexp_extract(file_name, '_([0-9]{{8}}_[0-9]{{4}})(?: \\([0-9]+\\))?\\.json$', 1) DESC,
                 file_name DESC) AS rn
    FROM obs
),
days AS (SELECT * FROM ranked WHERE local_date IS NULL OR rn = 1)
SELECT s.fsa_link,
       avg(CAST(coalesce(d.max_temp, 0) AS DOUBLE)) AS avg_max_temp,
       sum(CAST(coalesce(d.precip, 0) AS DOUBLE)) AS total_annual_precip
FROM days d JOIN weather_stations s ON d.station_id = s.station_id
WHERE s.fsa_link IS NOT NULL
GROUP BY s.fsa_link
"""


def station_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per postal area used by listings: listings, linked stations, their years, records."""
    obs = ops.flatten_features(_docs(spark, tables_dir), ("station_id",), keep=())
    listings = read_table(spark, tables_dir, "listing_snapshots")
    return quality.station_coverage(listings, _stations(spark, tables_dir), obs)


STATION_COVERAGE_SQL = f"""
WITH {OBSERVATIONS_CTE},
areas AS (
    SELECT {postal_sql('address')} AS fsa, count(*) AS listings FROM listing_snapshots
    WHERE {postal_sql('address')} IS NOT NULL GROUP BY 1
),
linked AS (
    SELECT * FROM weather_stations WHERE fsa_link IS NOT NULL AND regexp_matches(fsa_link, '^[A-Z][0-9][A-Z]$')
),
per_area AS (
    SELECT fsa_link AS fsa, count(*) AS stations, min(first_year) AS first_year, max(last_year) AS last_year
    FROM linked GROUP BY fsa_link
),
delivered AS (
    SELECT s.fsa_link AS fsa, count(*) AS observations FROM obs o JOIN linked s ON o.station_id = s.station_id
    GROUP BY s.fsa_link
)
SELECT a.fsa, a.listings, coalesce(p.stations, 0) AS stations, p.first_year, p.last_year,
       coalesce(d.observations, 0) AS observations
FROM areas a LEFT JOIN per_area p ON a.fsa = p.fsa LEFT JOIN delivered d ON a.fsa = d.fsa
"""


def climate_record_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and year: delivered days and the days missing between first and last."""
    obs = ops.flatten_features(_docs(spark, tables_dir), ("station_id", "local_date"), keep=())
    return quality.climate_record_gaps(obs)


CLIMATE_RECORD_GAPS_SQL = f"""
WITH {OBSERVATIONS_CTE},
days AS (
    SELECT DISTINCT station_id, TRY_CAST(substr(local_date, 1, 10) AS DATE) AS day FROM obs
    WHERE TRY_CAST(substr(local_date, 1, 10) AS DATE) IS NOT NULL
)
SELECT station_id, CAST(year(day) AS INTEGER) AS year, count(*) AS days, min(day) AS first_day, max(day) AS last_day,
       CAST(date_diff('day', min(day), max(day)) + 1 - count(*) AS BIGINT) AS missing_days
FROM days GROUP BY station_id, year(day)
"""


def seasonal_climate_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per postal area and season: mean daily high and total precipitation."""
    obs = ops.fill_missing(
        ops.project_observations(_docs(spark, tables_dir), ("station_id", "month", "max_temp", "precip"))
    )
    return ops.seasonal_climate_stats(obs, _stations(spark, tables_dir))


SEASONAL_CLIMATE_STATS_SQL = """
WITH obs AS (
    SELECT f.properties.STN_ID AS station_id,
           f.properties.LOCAL_MONTH AS month,
           coalesce(CAST(f.properties.MAX_TEMPERATURE AS FLOAT), 0) AS max_temp,
           coalesce(CAST(f.properties.TOTAL_PRECIPITATION AS FLOAT), 0) AS precip
    FROM (SELECT unnest(features) AS f FROM climate_snapshots)
), seasonal AS (
    SELECT *, CASE WHEN month IN (12, 1, 2) THEN 'winter' WHEN month IN (3, 4, 5) THEN 'spring'
                   WHEN month IN (6, 7, 8) THEN 'summer' WHEN month IN (9, 10, 11) THEN 'autumn' END AS season
    FROM obs
)
SELECT s.fsa_link, o.season,
       avg(CAST(o.max_temp AS DOUBLE)) AS avg_max_temp,
       sum(CAST(o.precip AS DOUBLE)) AS total_precip
FROM seasonal o JOIN weather_stations s ON o.station_id = s.station_id
WHERE s.fsa_link IS NOT NULL AND o.season IS NOT NULL
GROUP BY s.fsa_link, o.season
"""


def listing_climate_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each gold listing's flags next to its area's wettest and coldest season."""
    extremes = ops.season_extremes(seasonal_climate_stats(spark, tables_dir))
    return ops.climate_exposure(read_table(spark, tables_dir, "gold_listings"), extremes)


LISTING_CLIMATE_EXPOSURE_SQL = f"""
WITH seasonal AS ({SEASONAL_CLIMATE_STATS_SQL}),
placed AS (SELECT *, list_position(['winter', 'spring', 'summer', 'autumn'], season) AS place FROM seasonal),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY fsa_link ORDER BY total_precip DESC, place) AS wet,
           row_number() OVER (PARTITION BY fsa_link ORDER BY avg_max_temp, place) AS cold
    FROM placed
)
SELECT g.address, g.price, g.climate_red_flags, g.avg_max_temp,
       w.season AS wettest_season, w.total_precip AS wettest_precip,
       c.season AS coldest_season, c.avg_max_temp AS coldest_max_temp
FROM gold_listings g
LEFT JOIN ranked w ON g.fsa = w.fsa_link AND w.wet = 1
LEFT JOIN ranked c ON g.fsa = c.fsa_link AND c.cold = 1
"""


def warming_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per postal area: the trend of daily highs in degrees per decade."""
    fields = ("station_id", "year", "month", "day", "max_temp")
    return ops.warming_trend(ops.flatten_features(_docs(spark, tables_dir), fields, keep=()), _stations(spark, tables_dir))


WARMING_TREND_SQL = """
WITH obs AS (
    SELECT f.properties.STN_ID AS station_id, f.properties.LOCAL_YEAR / 10.0 AS x,
           f.properties.LOCAL_MONTH AS month, f.properties.LOCAL_DAY AS day,
           CAST(f.properties.MAX_TEMPERATURE AS DOUBLE) AS y
    FROM (SELECT unnest(features) AS f FROM climate_snapshots)
), centred AS (
    SELECT station_id, x - avg(x) OVER same_day AS x, y - avg(y) OVER same_day AS y,
           min(x) OVER same_day < max(x) OVER same_day AS recurs
    FROM obs WHERE x IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL AND y IS NOT NULL
    WINDOW same_day AS (PARTITION BY station_id, month, day)
)
SELECT s.fsa_link, count(*) AS observations,
       sum(x * y) FILTER (recurs) / sum(x * x) FILTER (recurs) AS degrees_per_decade
FROM centred o JOIN weather_stations s ON o.station_id = s.station_id
WHERE s.fsa_link IS NOT NULL GROUP BY s.fsa_link
"""


def _delivered_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    fields = ("station_id", "local_date", "max_temp", "precip")
    return infill.delivered_days(ops.flatten_features(_docs(spark, tables_dir), fields, keep=()))


def listing_climate_estimates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Climate figures for every listing with a postal area, estimated where the area has few or no records.

    The estimates' error, measured on areas whose own stations are hidden, goes to the log.
    """
    for report in climate_estimate_errors(spark, tables_dir).collect():
        logging.getLogger(__name__).info("%s: mean error %s over %d hidden areas", report.measure, report.mean_error, report.areas)
    listings = read_table(spark, tables_dir, "listing_snapshots")
    return climate_estimates.estimate_listing_climate(listings, _delivered_days(spark, tables_dir), _stations(spark, tables_dir))


DELIVERED_DAYS_CTE = """delivered AS (
    SELECT station_id, local_date, list_avg(list_distinct(list(t))) AS max_temp, list_avg(list_distinct(list(p))) AS precip
    FROM (
        SELECT f.properties.STN_ID AS station_id, f.properties.LOCAL_DATE AS local_date,
               f.properties.MAX_TEMPERATURE AS t, f.properties.TOTAL_PRECIPITATION AS p
        FROM (SELECT unnest(features) AS f FROM climate_snapshots)
    ) WHERE station_id IS NOT NULL AND local_date IS NOT NULL
    GROUP BY ALL
), area_days AS (SELECT fsa_link AS fsa, max_temp, precip FROM delivered JOIN weather_stations USING (station_id) WHERE fsa_link IS NOT NULL)"""

LISTING_CLIMATE_ESTIMATES_SQL = f"""
WITH {DELIVERED_DAYS_CTE},
l AS (SELECT *, {postal_sql('address')} AS area FROM listing_snapshots),
areas AS (SELECT DISTINCT area FROM l WHERE area IS NOT NULL),
e0 AS (SELECT avg(max_temp) AS t, avg(precip) AS p FROM area_days),
e1 AS (
    SELECT area, (coalesce(sum(max_temp), 0) + 1000 * any_value(t)) / (count(max_temp) + 1000) AS t,
           (coalesce(sum(precip), 0) + 1000 * any_value(p)) / (count(precip) + 1000) AS p
    FROM areas CROSS JOIN e0 LEFT JOIN area_days ON left(fsa, 1) = left(area, 1) GROUP BY area
), e2 AS (
    SELECT area, (coalesce(sum(max_temp), 0) + 1000 * any_value(t)) / (count(max_temp) + 1000) AS t,
           (coalesce(sum(precip), 0) + 1000 * any_value(p)) / (count(precip) + 1000) AS p
    FROM e1 LEFT JOIN area_days ON left(fsa, 2) = left(area, 2) GROUP BY area
), e3 AS (
    SELECT area, (coalesce(sum(max_temp), 0) + 1000 * any_value(t)) / (count(max_temp) + 1000) AS t,
           (coalesce(sum(precip), 0) + 1000 * any_value(p)) / (count(precip) + 1000) AS p, count(fsa) AS n
    FROM e2 LEFT JOIN area_days ON fsa = area GROUP BY area
)
SELECT {price_sql('price_str')} AS price, address, area AS fsa, description_text, ingested_at,
       t AS avg_max_temp, 365.25 * p AS avg_annual_precip, n AS area_days
FROM l JOIN e3 USING (area)
"""


def climate_estimate_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the climate estimates lie from the truth on areas whose own stations are hidden."""
    return climate_estimates.estimate_errors(_delivered_days(spark, tables_dir), _stations(spark, tables_dir))


def infill_missing_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily record of every station, gaps filled from the nearest station that reported that day."""
    fields = ("station_id", "local_date", "max_temp", "precip")
    return infill.infill_observations(ops.flatten_features(_docs(spark, tables_dir), fields, keep=()), _stations(spark, tables_dir))


def extreme_rain_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The heaviest day's precipitation to expect once in 10 and once in 50 years, per postal area."""
    return extremes.extreme_precipitation(_delivered_days(spark, tables_dir), _stations(spark, tables_dir))
