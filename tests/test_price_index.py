"""The repeat-sales index on made-up listings whose price movement is known."""

import random

import pytest

from listing_risk.operators.price_index import repeat_sales_index

TRUE_INDEX = {"2026-01": 100, "2026-02": 110, "2026-03": 90, "2026-04": 120}


def index(spark, rows):
    table = spark.createDataFrame([(f"${price}", address, at, 1) for price, address, at in rows], "price_str string, address string, ingested_at string, month int")
    return {r.month: (r.sightings, r.price_index) for r in repeat_sales_index(table).collect()}


def sightings():
    """Each property in two or three months, dear ones more often in later months."""
    chance = random.Random(1)
    rows = []
    for number in range(60):
        months = sorted(chance.sample([*TRUE_INDEX], k=chance.randint(2, 3)))
        value = 1_000_000 * (1 + number * (months[0] > "2026-01"))
        rows += [(value * TRUE_INDEX[month] // 100, f"{number} A St", f"{month}-05T00:00:00") for month in months]
    return rows


def test_a_changed_mix_and_repeated_rows_change_nothing(spark):
    rows = sightings()
    found = index(spark, rows)
    assert {month: value for month, (_, value) in found.items()} == pytest.approx(TRUE_INDEX)
    assert sum(count for count, _ in found.values()) == len(rows)
    more = rows * 2 + [(99_000_000, "once only", "2026-03-09T00:00:00"), (0, "free", "2026-04-01T00:00:00"), (2**31 - 1, *rows[0][1:])]
    again = index(spark, more)
    assert {month: value for month, (_, value) in again.items()} == pytest.approx(TRUE_INDEX)
    assert again["2026-03"][0] == found["2026-03"][0] + 1


def test_months_without_a_link_to_the_first(spark):
    rows = [(100, "a", "2026-01-01"), (50, "b", "2026-02-01"), (100, "b", "2026-03-01"), (7, "c", "2026-04-01")]
    assert index(spark, rows) == {"2026-01": (1, 100.0), "2026-02": (1, None), "2026-03": (1, None), "2026-04": (1, None)}
    assert index(spark, []) == {}
