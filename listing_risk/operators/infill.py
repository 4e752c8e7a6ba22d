"""Completing the daily weather record from neighbouring stations."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILLED = "station_id bigint, local_date string, max_temp double, max_temp_from bigint, precip double, precip_from bigint"

#: Stations whose distances to all others are held at once.
STATIONS_AT_ONCE = 256


def delivered_days(obs: DataFrame) -> DataFrame:
    """``station_id, local_date, max_temp, precip``: one row per station and day, nothing filled in.

    A day that arrived more than once counts with the mean of its different values, so copied and
    overlapping responses change nothing. Records without a station or a date are left out.
    """

    def mean(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda total, value: total + value) / F.nullif(F.size(values), F.lit(0))

    different = obs.dropna(subset=["station_id", "local_date"]).groupBy("station_id", "local_date").agg(
        *(F.array_sort(F.collect_set(F.col(c).cast("double"))).alias(c) for c in ("max_temp", "precip"))
    )
    return different.select(F.col("station_id").cast("bigint"), "local_date", mean(F.col("max_temp")).alias("max_temp"), mean(F.col("precip")).alias("precip"))


def infill_observations(obs: DataFrame, stations: DataFrame) -> DataFrame:
    """One row per station and day, each missing measure taken from the nearest station that has it.

    ``obs`` holds ``station_id, local_date, max_temp, precip``. A day that arrived more than once counts
    with the mean of its different values. ``max_temp_from`` and ``precip_from`` name the station that a
    value comes from. Of equally near stations the lower id gives, and filled values aren't passed on.
    Stations without a known position keep their own values and neither give nor receive.

    A month of days goes to Python at once, and days are filled one by one.
    """
    days = delivered_days(obs)
    positions = stations.select("station_id", F.col("latitude").cast("double"), F.col("longitude").cast("double")).dropDuplicates(["station_id"])
    at_once = STATIONS_AT_ONCE

    def fill(month: pd.DataFrame) -> pd.DataFrame:
        month = month.sort_values(["local_date", "station_id"], ignore_index=True)
        ids = month["station_id"].to_numpy()
        latitude, longitude = np.radians(month["latitude"].to_numpy(float)), np.radians(month["longitude"].to_numpy(float))
        # On a sphere, the nearest point by great circle is also the nearest in a straight line.
        points = np.column_stack([np.cos(latitude) * np.cos(longitude), np.cos(latitude) * np.sin(longitude), np.sin(latitude)])
        placed = ~np.isnan(points).any(axis=1)
        dates = month["local_date"].to_numpy()
        edges = [0, *(np.flatnonzero(dates[1:] != dates[:-1]) + 1), len(dates)]
        filled = {"station_id": ids, "local_date": dates}
        for measure in ("max_temp", "precip"):
            own = month[measure].to_numpy(float)
            value, source = own.copy(), np.where(np.isnan(own), -1, ids)
            gives, takes = placed & ~np.isnan(own), placed & np.isnan(own)
            for first, end in zip(edges, edges[1:]):
                givers, takers = first + np.flatnonzero(gives[first:end]), first + np.flatnonzero(takes[first:end])
                for start in range(0, len(takers) if len(givers) else 0, at_once):
                    some = takers[start : start + at_once]
                    nearest = givers[((points[some, None] - points[givers]) ** 2).sum(axis=2).argmin(axis=1)]
                    value[some], source[some] = own[nearest], ids[nearest]
            unknown = np.isnan(value)
            filled[measure] = pd.arrays.FloatingArray(value, unknown)
            filled[f"{measure}_from"] = pd.arrays.IntegerArray(source, unknown)
        return pd.DataFrame(filled)

    return days.join(positions, "station_id", "left").groupBy(F.substring("local_date", 1, 7)).applyInPandas(fill, FILLED)
