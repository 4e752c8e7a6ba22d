"""The heaviest precipitation to expect in a postal area, from the yearly maxima of its stations."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listing_risk.operators.climate import station_areas

#: Days with a value that a year needs for its maximum to count.
DAYS_NEEDED = 300


def fit_maxima(maxima: np.ndarray) -> tuple[float, float] | None:
    """Place ``m`` and scale ``s`` of the Gumbel distribution that makes the maxima likeliest; None if all are equal.

    The distribution is ``P(maximum <= x) = exp(-exp(-(x - m) / s))``. The best scale is where the mean
    less the mean weighted by ``exp(-x / s)`` equals ``s``; it is found by halving an interval.
    """
    least = maxima.min(initial=np.inf)
    above = maxima - least
    if not above.any():
        return None
    low, high = 0.0, above.mean()
    while low < (middle := (low + high) / 2) < high:
        weights = np.exp(-above / middle)
        if above.mean() - (above * weights).sum() / weights.sum() > middle:
            low = middle
        else:
            high = middle
    return float(least - high * np.log(np.exp(-above / high).mean())), float(high)


def extreme_precipitation(days: DataFrame, stations: DataFrame, years: Sequence[int] = (10, 50)) -> DataFrame:
    """Per postal area the daily precipitation to expect once in so many years.

    ``days`` holds one row per station and day, as :func:`listing_risk.operators.infill.delivered_days` gives
    them. The maxima of all stations of an area count, each of a calendar year with at least
    ``DAYS_NEEDED`` values. ``station_years`` is their number and ``largest`` the greatest. Amounts are
    null for an area with fewer than two different maxima.
    """
    measured = days.where(F.col("precip").isNotNull()).groupBy("station_id", F.substring("local_date", 1, 4).alias("year"))
    maxima = measured.agg(F.count("*").alias("days"), F.max("precip").alias("largest")).where(F.col("days") >= DAYS_NEEDED)
    # one number a year and station: small however many days there are
    areas = maxima.join(station_areas(stations), "station_id").groupBy("fsa_link").agg(
        F.count("*").alias("station_years"), F.max("largest").alias("largest"), F.array_sort(F.collect_list("largest")).alias("maxima")
    )
    names = [f"rain_{count}_years" for count in years]
    heights = [-np.log(-np.log(1 - 1 / count)) for count in years]

    @F.arrow_udf(", ".join(f"{name} double" for name in names))
    def amounts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in batches:
            rows = []
            for area in lists:
                fit = fit_maxima(np.array(area.as_py()))
                rows.append({name: fit[0] + fit[1] * height if fit else None for name, height in zip(names, heights)})
            yield pa.array(rows, pa.struct([(name, pa.float64()) for name in names]))

    return areas.withColumn("amounts", amounts.asNondeterministic()("maxima")).select("fsa_link", "station_years", "largest", "amounts.*")
