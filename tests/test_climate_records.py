"""Yearly maxima and breaks in records, on drawn data with known parameters."""

import numpy as np
import pytest

from listing_risk.operators.extremes import extreme_precipitation, fit_maxima
from listing_risk.operators.station_breaks import find_break, station_breaks


def test_the_fit_finds_the_parameters_that_data_were_drawn_with():
    drawn = np.random.default_rng(1).gumbel(40, 8, 200_000)
    assert fit_maxima(drawn) == pytest.approx((40, 8), rel=0.01)
    place, scale = fit_maxima(drawn[:50])
    assert fit_maxima(drawn[:50] * 3) == pytest.approx((3 * place, 3 * scale))


def test_no_other_parameters_are_likelier():
    drawn = np.random.default_rng(2).gumbel(40, 8, 30)

    def likelihood(place, scale):
        height = (drawn - place) / scale
        return -(np.log(scale) + height + np.exp(-height)).sum()

    place, scale = fit_maxima(drawn)
    for other in [(place + 0.01, scale), (place - 0.01, scale), (place, scale + 0.01), (place, scale - 0.01)]:
        assert likelihood(*other) < likelihood(place, scale)


def test_only_well_covered_years_count(spark):
    days = [(1, f"{year}-{n:03}", None, float(year - 2000 if n == 5 else 0)) for year in (2001, 2002, 2003) for n in range(300)]
    days += [(1, f"2004-{n:03}", None, 99.0) for n in range(299)] + [(2, f"2001-{n:03}", None, 5.0) for n in range(300)] + [(3, f"2001-{n:03}", None, 5.0) for n in range(300)]
    table = spark.createDataFrame(days, "station_id long, local_date string, max_temp double, precip double")
    found = {r.fsa_link: r for r in extreme_precipitation(table, spark.createDataFrame([(1, "N3C"), (2, "N3A"), (3, None)], "station_id long, fsa_link string")).collect()}
    assert found.keys() == {"N3C", "N3A"}
    assert (found["N3C"].station_years, found["N3C"].largest) == (3, 3.0) and found["N3C"].rain_50_years > found["N3C"].rain_10_years > 2
    assert (found["N3A"].station_years, found["N3A"].largest, found["N3A"].rain_10_years, found["N3A"].rain_50_years) == (1, 5.0, None, None)


def record(seed, n=1200, shift=0.0, at=0):
    """A made-up record: a yearly course, differences from day to day, and a shift."""
    chance = np.random.default_rng(seed)
    days = np.arange(n) + chance.integers(0, 365)
    return days, 8 - 14 * np.cos(2 * np.pi * days / 365.2425) + chance.normal(0, 3.5, n) + shift * (np.arange(n) >= at)


def test_planted_breaks_are_found_and_clean_records_give_none():
    found = [find_break(*record(seed, shift=(-3.0, 3.0)[seed % 2], at=300 + 10 * seed)) for seed in range(50)]
    near = [hit for seed, hit in enumerate(found) if hit and abs(hit[0] - 300 - 10 * seed) <= 30 and abs(hit[1] - (-3.0, 3.0)[seed % 2]) <= 1]
    assert len(near) >= 45
    assert sum(find_break(*record(seed)) is not None for seed in range(200)) <= 2


def test_one_row_for_each_station_with_a_break(spark):
    rows = []
    for station, shift in ((1, 5.0), (2, 0.0)):
        days, values = record(station, shift=shift, at=600)
        rows += [(station, str(np.datetime64("2000-01-01") + int(day)) + " 00:00:00", float(value)) for day, value in zip(days, values)]
    rows += [(3, "2000-01-01", 1.0), (1, "no date", 50.0), (1, "2001-01-01", None), (None, "2001-01-01", 1.0)]
    [found] = station_breaks(spark.createDataFrame(rows, "station_id long, local_date string, max_temp double")).collect()
    planted = [date for station, date, _ in rows if station == 1][600]
    assert found.station_id == 1 and found["shift"] == pytest.approx(5, abs=1)
    assert abs(np.datetime64(found.break_date[:10]) - np.datetime64(planted[:10])) <= np.timedelta64(5, "D")
