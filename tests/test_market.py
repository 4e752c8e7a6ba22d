"""Price comparisons, learned risk scores and climate trends, on small made-up listings."""

import math

import numpy as np
import pytest
from listing_risk.operators import climate, infill, market, quality
from listing_risk.operators.learned_risk import fit_risk_model, score_risk
from listing_risk.sources.tables import read_table
from tests.conftest import SMALL

GOLD = "fsa string, address string, price int, description_text string, climate_red_flags string"


def test_comparables_are_the_nearest_in_size(spark):
    sizes = {"a": 1000, "b": 1010, "c": 990, "d": 1000, "e": 2000, "f": 1005, "g": 5000}
    rows = [("N3C", address, 100 * place, f"Home of {size:,} SqFt", None) for place, (address, size) in enumerate(sizes.items(), 1)]
    rows += rows[:2] + [("N3C", "h", 0, "900 sqft", None), ("N3C", "i", 5, "large", None), ("N1R", "a", 70, "x,12 sqft", None)]
    found = {(r.fsa, r.address): r for r in market.comparable_prices(spark.createDataFrame(rows, GOLD)).collect()}
    assert len(found) == 8
    # a's nearest: d (0), f (5), b and c (10), e (1000), priced 400, 600, 200, 300 and 500
    assert found["N3C", "a"][2:] == (100, 1000, 5, 400.0, 0.25)
    assert found["N1R", "a"][2:] == (70, 12, 0, None, None)


def test_risk_effects_equal_a_direct_fit(spark):
    chance = np.random.default_rng(1)
    labels = ["Mold", "Flood Zone"]
    rows = []
    for i in range(300):
        area, marks = int(chance.integers(5)), chance.integers(0, 2, 2)
        price = int(300_000 * (1 + area) * 0.9 ** marks[0] * 0.8 ** marks[1] * chance.uniform(0.9, 1.1))
        rows.append((f"N{area}C", str(i), price, "", ", ".join(np.array(labels)[marks == 1]) or "Clean"))
    ignored = [("N1C", "x", 1, "", flags) for flags in (None, " ", "n/a ", "Error: Mold")] + [("N1C", "x", None, "", "Mold")]
    found = {r.label: r for r in market.risk_price_effects(spark.createDataFrame(rows + ignored, GOLD), [*labels, "As-is"]).collect()}

    x = np.array([[label in row[4] for label in labels] + [row[0] == f"N{area}C" for area in range(5)] for row in rows], float)
    slopes = np.linalg.lstsq(x, np.log([row[2] for row in rows]), rcond=None)[0]
    for place, label in enumerate(labels):
        assert found[label].listings == x[:, place].sum()
        assert found[label].price_effect_pct == pytest.approx(100 * math.expm1(slopes[place]))
    assert tuple(found["As-is"]) == ("As-is", 0, None)
    assert [r.price_effect_pct for r in market.risk_price_effects(spark.createDataFrame([], GOLD)).collect()] == [None] * 5


def test_warming_compares_each_day_with_itself(spark):
    rows = [(1, 2000, 1, 1, -5.0), (1, 2010, 1, 1, -4.0), (1, 2000, 7, 1, 25.0), (2, 2005, 7, 1, 99.0), (3, 2005, 7, 1, 20.0), (1, 2010, 7, 1, None)]
    obs = spark.createDataFrame(rows, "station_id long, year int, month int, day int, max_temp double")
    stations = spark.createDataFrame([(1, "N3C"), (2, "N3C"), (3, "N1R")], "station_id long, fsa_link string")
    assert {tuple(r) for r in climate.warming_trend(obs, stations).collect()} == {("N3C", 4, 1.0), ("N1R", 1, None)}


def test_price_history_orders_by_time_then_price(spark):
    rows = [("a", -5, "2025-03-09T02:30:00"), ("a", 7, "2025-03-09T03:15:00.000001"), ("a", 9, "2025-03-09T03:15:00.000001"), ("a", 1, None), ("b", None, "2025-01-01")]
    listings = spark.createDataFrame(rows, "address string, price int, ingested_at string")
    history = quality.listing_price_history(listings)
    found = {r.address: (r.listings, r.first_price, r.latest_price, r.lowest_price, r.price_change) for r in history.collect()}
    assert found == {"a": (4, -5, 9, -5, 14), "b": (1, None, None, None, None)}
    assert "SortAggregate" not in history._jdf.queryExecution().toString()


def test_gaps_are_filled_from_the_nearest_station(spark):
    obs = [(1, "d1", None, 1.0), (2, "d1", 5.0, None), (2, "d1", 7.0, None), (2, "d1", 7.0, None), (3, "d1", 9.0, None), (4, "d1", 8.0, 2.0), (4, "d2", None, None), (5, "d1", None, None), (None, "d1", 1.0, 1.0)]
    obs = spark.createDataFrame(obs, "station_id long, local_date string, max_temp double, precip double")
    stations = spark.createDataFrame([(1, 43.0, -80.0), (2, 43.2, -80.0), (3, 43.0, -80.25), (5, None, None)], "station_id long, latitude double, longitude double")
    found = {(r.station_id, r.local_date): tuple(r)[2:] for r in infill.infill_observations(obs, stations).collect()}
    # 0.25 degrees of longitude are shorter here than 0.2 of latitude; stations 4 and 5 have no position
    assert found == {
        (1, "d1"): (9.0, 3, 1.0, 1),
        (2, "d1"): (6.0, 2, 1.0, 1),
        (3, "d1"): (9.0, 3, 1.0, 1),
        (4, "d1"): (8.0, 4, 2.0, 4),
        (4, "d2"): (None, None, None, None),
        (5, "d1"): (None, None, None, None),
    }


def test_risk_scores_without_any_model_calls(spark):
    calls = read_table(spark, SMALL, "model_calls").limit(0)
    texts = spark.createDataFrame([("A house with mold in the cellar",), ("A house with a dry cellar",)], "description_text string")
    scores = score_risk(texts, fit_risk_model(calls)).collect()
    assert len(scores) == 2 and all(abs(r.risk_score - 0.5) < 1e-6 for r in scores)
