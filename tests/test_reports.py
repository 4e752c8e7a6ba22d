"""Dashboard reports on small, made-up gold tables built here."""

import pytest

from listing_risk.operators import reports

GOLD = "price int, address string, fsa string, avg_max_temp double, climate_red_flags string"


def gold(spark, rows):
    return spark.createDataFrame(rows, GOLD)


@pytest.mark.parametrize(
    "flags,passed",
    [
        (["Error: x", "Mold", "Clean", None], True),
        (["Error: x", "Error: y", "Clean", "N/A"], False),
        ([], False),
        (["error: lower case is not an error", "Mold"], True),
    ],
)
def test_gold_quality(spark, flags, passed):
    df = gold(spark, [(1, "a", "N3C", 1.0, f) for f in flags])
    row = reports.gold_quality(df).collect()[0]
    assert row.has_required and row.rows == len(flags) and row.passed is passed


def test_gold_quality_without_required_columns(spark):
    df = gold(spark, [(1, "a", "N3C", 1.0, "Mold")]).drop("avg_max_temp")
    row = reports.gold_quality(df).collect()[0]
    assert not row.has_required and not row.passed


def test_summary_metrics_order_and_nulls(spark):
    df = gold(
        spark,
        [
            (None, "a", None, -50.0, None),
            (100, "b", "N3C", None, "Clean"),
            (300, "c", "N3C", 7.5, "Mold"),
            (None, "d", "A1A", 9.0, "N/A "),
            (200, "d", "A1A", 9.0, "Mold cleanup"),
        ],
    )
    row = reports.summary_metrics(df).collect()[0]
    assert row.listing_count == 5
    assert row.average_price == 200.0
    assert row.high_risk_count == 2  # null and "Mold"
    assert row.region_temperature == 9.0  # first by fsa (nulls last), then temperature


def test_summary_metrics_empty_and_missing_column(spark):
    empty = reports.summary_metrics(gold(spark, [])).collect()[0]
    assert empty.listing_count == 0 and empty.average_price is None and empty.region_temperature is None
    no_temp = gold(spark, [(1, "a", "N3C", 1.0, "Mold")]).drop("avg_max_temp")
    assert reports.summary_metrics(no_temp).collect()[0].region_temperature == 0.0


def test_risk_labels_count_rows_once(spark):
    df = gold(
        spark,
        [(1, "a", "N3C", 1.0, f) for f in ["Mold, Mold", " Mold ,Flood Zone,", "Error: Mold", None, "Clean", ""]],
    )
    got = {r.label: r.listings for r in reports.risk_label_counts(df).collect()}
    assert got == {"Mold": 2, "Flood Zone": 1, "Clean": 1}


def test_preview_orders_nulls_first(spark):
    df = gold(spark, [(1, "b", "X", 1.0, "Mold"), (2, None, "X", 1.0, None), (3, "a", "X", 1.0, "Clean")] * 3)
    got = [tuple(r) for r in reports.preview(df, ["address", "climate_red_flags"], ["address", "climate_red_flags"]).collect()]
    assert got == [(None, None)] * 3 + [("a", "Clean")] * 2


def test_snapshot_counts(spark):
    from listing_risk.operators.quality import snapshot_counts

    df = spark.createDataFrame(
        [("f1", [1, 2]), ("f1", None), ("f2", []), ("f2", [3])], "file_name string, items array<int>"
    )
    rows = {r.file_name: r["count"] for r in snapshot_counts(df, "file_name").collect()}
    items = {r.file_name: r["count"] for r in snapshot_counts(df, "file_name", "items").collect()}
    assert rows == {"f1": 2, "f2": 2} and items == {"f1": 2, "f2": 1}


def test_price_drops_across_range_partitions(spark):
    import random
    from datetime import datetime, timedelta

    from listing_risk.operators.quality import price_drops

    rng = random.Random(11)
    start = datetime(2026, 1, 1)
    rows = []
    for i in range(600):
        address = "hot" if i % 3 else rng.choice(["a", "b", None])  # one address holds most rows
        seen = start + timedelta(minutes=rng.randrange(300))
        price = rng.choice([None, 100, 200, 300, 400])
        rows.append((address, seen.isoformat(), price))
    rows.append(("hot", "not a time", 50))
    df = spark.createDataFrame(rows, "address string, ingested_at string, price int")
    got = sorted(
        (r.address, r.previous_seen, r.previous_price, r.seen, r.price, r.price_drop)
        for r in price_drops(df, partitions=7).collect()
    )
    want = []
    usable = [(a, datetime.fromisoformat(t), p) for a, t, p in rows if a and p is not None and t != "not a time"]
    for address in {a for a, _, _ in usable}:
        series = sorted((t, p) for a, t, p in usable if a == address)
        for (t0, p0), (t1, p1) in zip(series, series[1:]):
            if p1 < p0:
                want.append((address, t0, p0, t1, p1, p0 - p1))
    assert got == sorted(want) and len(want) > 50


def test_price_history_ignores_unreadable_times_for_first_and_latest(spark):
    from listing_risk.operators.quality import listing_price_history

    df = spark.createDataFrame(
        [("a", "garbled", 50), ("a", "2026-01-02T00:00:00", 300), ("a", "2026-01-01T00:00:00", 200), ("a", None, None)],
        "address string, ingested_at string, price int",
    )
    row = listing_price_history(df).collect()[0]
    assert (row.listings, row.first_price, row.latest_price, row.lowest_price, row.price_change) == (4, 200, 300, 50, 100)
