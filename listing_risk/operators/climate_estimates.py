"""Climate figures for every postal area, also for those without a weather station.

The first characters of a postal area name wider areas around it: ``N3C`` lies in ``N3`` and that in ``N``.
The figure of an area is drawn towards that of the next wider one, the more so the fewer days its own
stations reported. An area without any takes over the wider area's figure.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listing_risk.operators.climate import station_areas
from listing_risk.operators.listings import with_postal_fsa, with_price

#: Days at which an area's own mean and the wider area's estimate count the same: one full climate response.
WEIGHT_DAYS = 1000

DAYS_A_YEAR = 365.25

MEASURES = ("max_temp", "precip")

#: Lengths of the names of nested areas, the widest first; the empty name stands for all areas.
LEVELS = (0, 1, 2, 3)


def area_sums(days: DataFrame, stations: DataFrame) -> DataFrame:
    """Per postal area with a station: its station-days, and the number and sum of each measure's values."""
    sums = [column for m in MEASURES for column in (F.count(m).alias(f"{m}_n"), F.coalesce(F.sum(m), F.lit(0.0)).alias(f"{m}_sum"))]
    per_station = days.groupBy("station_id").agg(F.count("*").alias("days"), *sums)
    totals = [F.sum(column).alias(column) for column in per_station.columns if column != "station_id"]
    return per_station.join(station_areas(stations), "station_id").groupBy("fsa_link").agg(*totals)


def _shrunk(own_sum: Column, own_n: Column, wider: Column) -> Column:
    return (own_sum + WEIGHT_DAYS * wider) / (own_n + WEIGHT_DAYS)


def _level(sums: DataFrame, length: int) -> DataFrame:
    """The sums of all areas whose names begin with the same so many characters."""
    columns = [column for column in sums.columns if column.endswith(("_n", "_sum"))]
    return sums.groupBy(F.substring("fsa_link", 1, length).alias(f"area_{length}")).agg(*(F.sum(c).alias(f"{c}_{length}") for c in columns))


def estimate_listing_climate(listings: DataFrame, days: DataFrame, stations: DataFrame) -> DataFrame:
    """Silver's listing columns with ``avg_max_temp``, ``avg_annual_precip`` and ``area_days``.

    Every listing with a postal area is kept. ``days`` holds one row per station and day, as
    :func:`listing_risk.operators.infill.delivered_days` gives them. ``area_days`` tells how many the area's own
    stations reported; 0 means that the figures come from wider areas only. Without any value of a measure
    at all, its figure is null.

    There are at most 6,760 postal areas, so the sums are small; listings are neither shuffled nor lost.
    """
    sums = area_sums(days, stations)
    keyed = with_postal_fsa(with_price(listings)).where(F.col("fsa").isNotNull())
    joined = keyed.select("price", "address", "fsa", "description_text", "ingested_at")
    kept = joined.columns
    for length in LEVELS:
        joined = joined.withColumn(f"area_{length}", F.substring("fsa", 1, length)).join(F.broadcast(_level(sums, length)), f"area_{length}", "left")
    own_days = sums.select(F.col("fsa_link").alias("area_3"), F.col("days").alias("area_days"))
    joined = joined.join(F.broadcast(own_days), "area_3", "left")

    def estimate(measure: str) -> Column:
        estimate = F.try_divide(f"{measure}_sum_0", f"{measure}_n_0")
        for length in LEVELS[1:]:
            own = [F.coalesce(F.col(f"{measure}_{part}_{length}"), F.lit(0)) for part in ("sum", "n")]
            estimate = _shrunk(*own, estimate)
        return estimate

    return joined.select(
        *kept,
        estimate("max_temp").alias("avg_max_temp"),
        (DAYS_A_YEAR * estimate("precip")).alias("avg_annual_precip"),
        F.coalesce("area_days", F.lit(0)).cast("bigint").alias("area_days"),
    )


def estimate_errors(days: DataFrame, stations: DataFrame) -> DataFrame:
    """How far estimates lie from the truth where an area's own stations are hidden.

    Per measure: ``areas`` with values of their own, the ``mean_error`` of the estimates that the other
    areas give for them, and ``mean_error_of_overall_mean``, that of using one mean for all areas.
    Both are mean absolute differences, in degrees or millimetres a day.
    """
    sums = area_sums(days, stations)
    for length in LEVELS[:-1]:
        sums = sums.withColumn(f"area_{length}", F.substring("fsa_link", 1, length)).join(F.broadcast(_level(sums, length)), f"area_{length}")
    reports = []
    for m in MEASURES:

        def others(length: int) -> tuple[Column, Column]:
            return F.col(f"{m}_sum_{length}") - F.col(f"{m}_sum"), F.col(f"{m}_n_{length}") - F.col(f"{m}_n")

        overall = F.try_divide(*others(0))
        estimate = overall
        for length in LEVELS[1:-1]:
            estimate = _shrunk(*others(length), estimate)
        truth = F.col(f"{m}_sum") / F.col(f"{m}_n")
        known = sums.where(F.col(f"{m}_n") > 0)
        reports.append(
            known.agg(
                F.lit(m).alias("measure"),
                F.count("*").alias("areas"),
                F.avg(F.abs(estimate - truth)).alias("mean_error"),
                F.avg(F.abs(overall - truth)).alias("mean_error_of_overall_mean"),
            )
        )
    return reports[0].union(reports[1])
