"""Climate figures of areas with and without stations, on made-up days with known answers."""

import pytest

from listing_risk.operators.climate_estimates import estimate_errors, estimate_listing_climate
from listing_risk.schemas import LISTING_RECORD

DAYS = "station_id long, local_date string, max_temp double, precip double"


def made_up(spark, days_of, stations):
    days = [(station, f"day {n}", temp, rain) for station, (count, temp, rain) in days_of.items() for n in range(count)]
    return spark.createDataFrame(days, DAYS), spark.createDataFrame(stations, "station_id long, fsa_link string")


def listings(spark, *areas):
    return spark.createDataFrame([("$5", f"1 A St, Town, ON {area} 1A1", "ON", area, "2026-01-01T00:00:00") for area in areas], LISTING_RECORD)


def test_estimates_are_drawn_towards_wider_areas(spark):
    days, stations = made_up(spark, {1: (1000, 10.0, None), 2: (3000, 20.0, 2.0), 3: (500, 99.0, 99.0)}, [(1, "N3C"), (2, "N4A"), (3, None)])
    found = {r.fsa: r for r in estimate_listing_climate(listings(spark, "N3C", "N3C", "N3A", "N9Z", "V1A", ""), days, stations).collect()}
    overall = (1000 * 10 + 3000 * 20) / 4000
    region = (10_000 + 60_000 + 1000 * overall) / 5000
    wider = (10_000 + 1000 * region) / 2000
    assert found["V1A"].avg_max_temp == pytest.approx(overall) and found["N9Z"].avg_max_temp == pytest.approx(region)
    assert found["N3A"].avg_max_temp == pytest.approx(wider)
    assert found["N3C"].avg_max_temp == pytest.approx((10_000 + 1000 * wider) / 2000)
    assert [found[area].area_days for area in ("N3C", "N3A")] == [1000, 0] and len(found) == 4
    assert found["N3C"].avg_annual_precip == pytest.approx(2 * 365.25)


def test_no_climate_at_all_loses_no_listing(spark):
    days, stations = made_up(spark, {}, [(1, "N3C")])
    [row] = estimate_listing_climate(listings(spark, "N3C"), days, stations).collect()
    assert (row.avg_max_temp, row.avg_annual_precip, row.area_days, row.price) == (None, None, 0, 5)


def test_errors_are_measured_without_the_areas_own_days(spark):
    """Two regions with their own climates: a hidden area is told better by its region than by the overall mean."""
    count = 50_000
    days, stations = made_up(spark, {n: (count // 10, 10.0 if n < 3 else 20.0, 1.0) for n in range(6)}, [(n, f"{'NV'[n // 3]}{n}A") for n in range(6)])
    report = {r.measure: r for r in estimate_errors(days, stations).collect()}
    assert report["max_temp"].areas == 6 and report["precip"].mean_error == pytest.approx(0)
    overall_error = 10 * 3 / 5
    assert report["max_temp"].mean_error_of_overall_mean == pytest.approx(overall_error)
    # two other areas of the region, 10,000 days, against 1,000 days of the overall mean
    assert report["max_temp"].mean_error == pytest.approx(overall_error * 1000 / 11_000)
