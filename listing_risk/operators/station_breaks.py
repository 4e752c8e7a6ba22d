"""Sudden shifts in the temperature records of weather stations, as after a move or with a new sensor."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Days with a value that a record needs, and that must lie on either side of a break.
DAYS_NEEDED = 365
DAYS_AROUND = 30

#: How many times its standard error a shift must be, and how many degrees. For a record of chance
#: differences the largest ratio seldom exceeds 4.
CLEAR = 5.0
LEAST_SHIFT = 1.0

BREAKS = "station_id bigint, break_date string, shift double"


def find_break(days: np.ndarray, values: np.ndarray) -> tuple[int, float] | None:
    """The place of the first value after the clearest shift, and the shift; None without a clear one.

    ``days`` are day numbers in order. A yearly course (two sine waves) and the shift are fitted together by
    least squares, for every possible place at once. Days that resemble the one before count less.
    """
    turn = 2 * np.pi * days / 365.2425
    course = np.column_stack([np.ones(len(days)), np.sin(turn), np.cos(turn), np.sin(2 * turn), np.cos(2 * turn)])
    base = np.linalg.svd(course, full_matrices=False)[0]
    rest = values - base @ (base.T @ values)
    # sums over all days from each place on: of the remainder, and of the part of a step that the course can't imitate
    after = rest[::-1].cumsum()[::-1]
    free = np.arange(len(days), 0, -1) - (base[::-1].cumsum(axis=0)[::-1] ** 2).sum(axis=1)
    places = np.arange(DAYS_AROUND, len(days) - DAYS_AROUND + 1)
    places = places[free[places] > 1]
    if not len(places):
        return None
    explained = after[places] ** 2 / free[places]
    best = places[explained.argmax()]
    shift = after[best] / free[best]
    step = (np.arange(len(days)) >= best).astype(float)
    noise = rest - shift * (step - base @ (base.T @ step))
    if not (noise**2).sum() > 1e-9:
        return (int(best), float(shift)) if abs(shift) >= LEAST_SHIFT else None
    alike = np.clip((noise[1:] * noise[:-1]).sum() / (noise**2).sum(), 0, 0.99)
    error = np.sqrt((noise**2).mean() / free[best] * (1 + alike) / (1 - alike))
    return (int(best), float(shift)) if abs(shift) >= max(LEAST_SHIFT, CLEAR * error) else None


def station_breaks(days: DataFrame) -> DataFrame:
    """``(station_id, break_date, shift)`` for each station whose daily highs shift suddenly.

    ``days`` holds one row per station and day, as :func:`listing_risk.operators.infill.delivered_days`
    gives them. ``break_date`` is the first day after the clearest shift, and ``shift`` by how many degrees
    it warmed the record. Stations with fewer than ``DAYS_NEEDED`` values aren't judged.

    A station's whole record goes to one task: 55,000 days in 150 years.
    """

    def search(record: pd.DataFrame) -> pd.DataFrame:
        record = record.sort_values("day", ignore_index=True)
        found = find_break(record["day"].to_numpy(float), record["max_temp"].to_numpy(float)) if len(record) >= DAYS_NEEDED else None
        rows = [(record["station_id"][0], record["local_date"][found[0]], found[1])] if found else []
        return pd.DataFrame(rows, columns=["station_id", "break_date", "shift"])

    day = F.unix_date(F.substring("local_date", 1, 10).try_cast("date")).alias("day")
    dated = days.select("station_id", "local_date", day, "max_temp").dropna()
    return dated.groupBy("station_id").applyInPandas(search, BREAKS)
