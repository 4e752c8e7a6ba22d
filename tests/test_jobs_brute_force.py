"""Jobs without reference SQL, checked against plain-Python versions or exact round trips."""

import bisect
import math
import re

import duckdb
import pytest
from pyspark.sql import functions as F
from listing_risk.jobs import bronze, dashboard, listings
from listing_risk.operators.listings import with_postal_fsa, with_price
from tests.conftest import ODD, SMALL

FOLDERS = pytest.mark.parametrize("tables_dir", [SMALL, ODD], ids=["sf0.001", "odd"])


def pages(tables_dir):
    return duckdb.sql(f"SELECT page_id, html FROM '{tables_dir}/result_pages.parquet'").fetchall()


def strip(text):
    return None if text is None else text.strip()


def token(address):
    tokens = address.split()
    return tokens[-3] if len(tokens) > 3 else "Unknown"


def test_land_and_write_climate_snapshots(spark):
    docs = duckdb.sql(
        f"SELECT file_name, coalesce(len(features), 0) FROM '{SMALL}/climate_snapshots.parquet'"
    ).fetchall()
    landed = {r.file_name: (r.station_id, r.snapshot, r.features)
              for r in bronze.land_climate_snapshots(spark, SMALL).collect()}
    for name, size in docs:
        station, minute = re.match(r"climate_raw_(\d+)_(\d{8}_\d{4})", name).groups()
        assert landed[name] == (int(station), minute, size)
    written = {r.file_name: (r.station_id, r.snapshot, r.features)
               for r in bronze.write_climate_snapshots(spark, SMALL).collect()}
    assert written == {name: (landed[name][0], "20260115_0930", size) for name, size in docs}


@FOLDERS
def test_write_listing_snapshots_round_trip(spark, tables_dir):
    back = bronze.write_listing_snapshots(spark, tables_dir)
    source = spark.read.parquet(f"{tables_dir}/listing_snapshots.parquet").drop("file_name")
    assert {r.snapshot for r in back.select("snapshot").distinct().collect()} == {"20260115_0930"}
    stored = back.drop("snapshot")
    assert stored.count() == source.count()
    assert stored.exceptAll(source).count() == 0 and source.exceptAll(stored).count() == 0


def py_price(text):
    if text is None:
        return None
    m = re.fullmatch(r"[ \t]*([+-]?[0-9]+)(?:\.[0-9]*)?[ \t]*", text.replace("$", "").replace(",", ""))
    value = int(m.group(1)) if m else None
    return value if value is not None and -(2**31) <= value < 2**31 else None


def py_postal(address):
    m = re.search(r"(?<!\w)([A-Z][0-9][A-Z]) ?[0-9][A-Z][0-9](?!\w)", address.upper())
    return m.group(1) if m else None


PY_LEXICON = [
    ("Mold", r"(?<!\w)mou?ld"),
    ("Basement Leaks", r"(?<!\w)basement leak"),
    ("Flood Zone", r"(?<!\w)flood zone"),
    ("Water Damage", r"(?<!\w)water damage"),
    ("As-is", r"(?<!\w)as-is(?!\w)"),
]


def py_tag(text):
    if text is None or len(text) < 20:
        return "N/A"
    low = text.lower()
    labels = [label for label, pattern in PY_LEXICON if re.search(pattern, low)]
    return ", ".join(labels) or "Clean"


@FOLDERS
def test_approx_quantiles_are_within_rank_error(spark, tables_dir):
    rows = listings.approx_price_quantiles_by_region(spark, tables_dir).collect()
    exact = {}
    keyed = spark.read.parquet(f"{tables_dir}/listing_snapshots.parquet")
    for r in with_price(with_postal_fsa(keyed)).where("fsa is not null and price is not null").collect():
        exact.setdefault(r.fsa, []).append(r.price)
    assert {r.fsa for r in rows} == set(exact)
    for r in rows:
        prices = sorted(exact[r.fsa])
        n = len(prices)
        assert r.listings == n and r.p25 <= r.p50 <= r.p75
        for q, value in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            first, last = bisect.bisect_left(prices, value) + 1, bisect.bisect_right(prices, value)
            assert first <= last, "value is one of the area's prices"
            assert first - 0.01 * n - 1 <= q * n <= last + 0.01 * n + 1


@FOLDERS
def test_approx_distinct_within_five_percent(spark, tables_dir):
    keyed = with_postal_fsa(spark.read.parquet(f"{tables_dir}/listing_snapshots.parquet")).where("fsa is not null")
    exact = {r.fsa: (r.rows, r.addresses) for r in keyed.groupBy("fsa").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("address").alias("addresses")).collect()}
    for r in listings.approx_distinct_addresses_by_region(spark, tables_dir).collect():
        rows, addresses = exact[r.fsa]
        assert r.rows == rows and r.addresses <= rows
        assert abs(r.addresses - addresses) <= 0.05 * addresses


@FOLDERS
def test_format_metrics(spark, tables_dir):
    summary = dashboard.dashboard_summary(spark, tables_dir).collect()[0]
    text = dashboard.format_metrics(spark, tables_dir).collect()[0]
    if summary.average_price is None:
        assert text.average_price_text is None
    else:
        assert text.average_price_text == f"${summary.average_price:,.0f}" or math.isclose(
            summary.average_price % 1, 0.5)
    assert text.region_temperature_text == f"{summary.region_temperature:.1f}°C"


def within_rank(values, q, value, slack):
    values = sorted(values)
    first, last = bisect.bisect_left(values, value) + 1, bisect.bisect_right(values, value)
    return first <= last and first - slack - 1 <= q * len(values) <= last + slack + 1


@FOLDERS
def test_area_price_trend(spark, tables_dir):
    keyed = with_price(with_postal_fsa(spark.read.parquet(f"{tables_dir}/listing_snapshots.parquet")))
    groups = {}
    for r in keyed.where("fsa is not null and price is not null").collect():
        month = r.ingested_at[:7] if re.match(r"\d{4}-\d{2}-\d{2}T", r.ingested_at or "") else None
        if month:
            groups.setdefault((r.fsa, month), []).append(r.price)
    rows = listings.area_price_trend(spark, tables_dir).collect()
    assert {(r.fsa, r.month) for r in rows} == set(groups)
    for r in rows:
        prices = groups[(r.fsa, r.month)]
        assert r.listings == len(prices)
        assert abs(r.average_price - sum(prices) / len(prices)) < 1e-6
        assert within_rank(prices, 0.5, r.median_price, 0.01 * len(prices))


@FOLDERS
def test_model_latency_report(spark, tables_dir):
    from listing_risk.jobs import models

    calls = duckdb.sql(
        f"SELECT model, error IS NULL, total_duration, eval_count FROM '{tables_dir}/model_calls.parquet'"
    ).fetchall()
    for r in models.model_latency_report(spark, tables_dir).collect():
        mine = [c for c in calls if c[0] == r.model]
        ok = [c for c in mine if c[1]]
        assert r.calls == len(mine) and r.failed == len(mine) - len(ok)
        durations = [c[2] for c in ok if c[2] is not None]
        assert within_rank(durations, 0.5, r.median_duration, 0.01 * len(durations))
        assert within_rank(durations, 0.9, r.p90_duration, 0.01 * len(durations))
        counts = [c[3] for c in ok if c[3] is not None]
        assert abs(r.average_eval_count - sum(counts) / len(counts)) < 1e-6
