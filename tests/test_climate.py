"""Climate flattening, statistics, limits and the region join on made-up rows built here."""

import random


from listing_risk.operators.climate import (
    attach_pooled_climate,
    climate_stats,
    fill_missing,
    flatten_features,
    join_climate,
    limit_observations,
    project_observations,
)
from listing_risk.plans.silver import bronze_to_silver

DOC = "file_name string, features array<struct<id string, properties struct<STN_ID bigint, LOCAL_DATE string, LOCAL_YEAR bigint, MAX_TEMPERATURE double, MIN_TEMPERATURE double, TOTAL_PRECIPITATION double>>>"


def feature(fid, station, date, year, high, low, precip):
    return (fid, (station, date, year, high, low, precip))


def docs(spark, rows):
    return spark.createDataFrame(rows, DOC)


EXAMPLE = [
    feature("a", 1, "2020-01-01", 2020, 10.0, 0.0, 1.5),
    feature("b", 1, "2020-01-02", 2020, None, None, None),
    feature("c", 1, "2021-01-01", 2021, 20.0, 5.0, 2.5),
]

STATIONS = "station_id bigint, fsa_link string"


def test_null_and_empty_features_give_no_rows(spark):
    df = docs(spark, [("f1", EXAMPLE), ("f2", []), ("f3", None)])
    assert flatten_features(df).count() == 3
    assert sorted(r.file_name for r in flatten_features(df).collect()) == ["f1"] * 3


def test_stats_fill_and_copies(spark):
    stations = spark.createDataFrame([(1, "N3C"), (2, None)], STATIONS)
    once = fill_missing(project_observations(docs(spark, [("f1", EXAMPLE)])))
    twice = fill_missing(project_observations(docs(spark, [("f1", EXAMPLE), ("f1 (1)", EXAMPLE)])))
    assert [tuple(r) for r in climate_stats(once, stations).collect()] == [("N3C", 10.0, 4.0)]
    assert [tuple(r) for r in climate_stats(twice, stations).collect()] == [("N3C", 10.0, 8.0)]
    unfilled = project_observations(docs(spark, [("f1", EXAMPLE)]))
    assert [tuple(r) for r in climate_stats(unfilled, stations).collect()] == [("N3C", 15.0, 4.0)]


def test_measures_are_32_bit(spark):
    df = docs(spark, [("f", [feature("a", 1, "d", 2020, 0.1, None, 0.1)])])
    row = project_observations(df).collect()[0]
    assert abs(row.max_temp - 0.1) < 1e-6 and row.max_temp != 0.1


def test_pooled_climate_and_no_observations(spark):
    listings = spark.createDataFrame([("a",), ("b",)], "address string")
    obs = fill_missing(project_observations(docs(spark, [("f1", EXAMPLE)]), ("max_temp", "precip")))
    got = attach_pooled_climate(listings, obs).collect()
    assert [(r.address, r.avg_max_temp, r.total_annual_precip) for r in got] == [("a", 10.0, 4.0), ("b", 10.0, 4.0)]
    empty = fill_missing(project_observations(docs(spark, [("f1", [])]), ("max_temp", "precip")))
    assert attach_pooled_climate(listings, empty).count() == 0


def test_silver_with_empty_climate_has_no_rows(spark):
    listings = spark.createDataFrame(
        [("$1", "1 A St, Town, ON N3C 1A1", "x", "d", "t")],
        "price_str string, address string, fsa string, description_text string, ingested_at string",
    )
    assert bronze_to_silver(listings, docs(spark, [("f", [])])).count() == 0


def test_join_keeps_one_row_per_matching_listing(spark):
    listings = spark.createDataFrame([("a", "N3C"), ("b", None), ("c", "K1A"), ("d", "N3C")], "address string, fsa string")
    stats = spark.createDataFrame([("N3C", 1.0, 2.0), ("Ontario", 3.0, 4.0)], "fsa_link string, avg_max_temp double, total_annual_precip double")
    got = sorted(tuple(r) for r in join_climate(listings, stats).collect())
    assert got == [("a", "N3C", 1.0, 2.0), ("d", "N3C", 1.0, 2.0)]


def test_limit_observations_matches_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        station = rng.choice([1, 1, 1, 2, 3, None])
        rows.append((f"file{rng.randrange(40)}", station, f"2020-{rng.randrange(1, 13):02d}-{rng.randrange(1, 29):02d}"))
    # Make (file, date) unique so the expected order is total, as dates repeat across files.
    rows = list({(f, d): (f, s, d) for f, s, d in rows}.values())
    df = spark.createDataFrame(rows, "file_name string, station_id bigint, local_date string")
    n = 25
    got = sorted((r.station_id or -1, r.local_date, r.file_name) for r in limit_observations(df, n=n, spread=4).collect())
    want = []
    for station in {s for _, s, _ in rows}:
        group = sorted((d, f) for f, s, d in rows if s == station)[:n]
        want.extend((station or -1, d, f) for d, f in group)
    assert got == sorted(want)


def test_distinct_days_keeps_latest_saved_values(spark):
    from listing_risk.operators.climate import distinct_days

    revised = [feature("a", 1, "2020-01-01", 2020, 12.0, 0.0, 2.0)]
    df = docs(
        spark,
        [
            ("climate_raw_1_20250101_0000.json", EXAMPLE),
            ("climate_raw_1_20250101_0000 (1).json", EXAMPLE),
            ("climate_raw_1_20250301_0000.json", revised),
        ],
    )
    obs = project_observations(df, ("station_id", "local_date", "max_temp", "precip"), keep=("file_name",))
    days = sorted((r.local_date, r.max_temp, r.file_name) for r in distinct_days(obs).collect())
    assert days == [
        ("2020-01-01", 12.0, "climate_raw_1_20250301_0000.json"),
        ("2020-01-02", None, "climate_raw_1_20250101_0000.json"),
        ("2021-01-01", 20.0, "climate_raw_1_20250101_0000.json"),
    ]
    stations = spark.createDataFrame([(1, "N3C")], STATIONS)
    stats = climate_stats(fill_missing(distinct_days(obs)), stations).collect()
    assert [tuple(r) for r in stats] == [("N3C", (12.0 + 0.0 + 20.0) / 3, 2.0 + 0.0 + 2.5)]


def test_unfilled_area_without_any_high_has_null_mean(spark):
    stations = spark.createDataFrame([(1, "N3C")], STATIONS)
    only_missing = [feature("a", 1, "2020-01-01", 2020, None, None, 1.0)]
    obs = project_observations(docs(spark, [("f", only_missing)]))
    assert [tuple(r) for r in climate_stats(obs, stations).collect()] == [("N3C", None, 1.0)]


def test_climate_record_gaps(spark):
    from datetime import date

    from listing_risk.operators.quality import climate_record_gaps

    obs = spark.createDataFrame(
        [(1, "2020-01-01 00:00:00"), (1, "2020-01-01 00:00:00"), (1, "2020-01-05 00:00:00"),
         (1, "2021-03-01 00:00:00"), (1, "not a date"), (None, "2020-02-02 00:00:00")],
        "station_id bigint, local_date string",
    )
    got = sorted((tuple(r) for r in climate_record_gaps(obs).collect()), key=str)
    assert got == sorted([
        (1, 2020, 2, date(2020, 1, 1), date(2020, 1, 5), 3),
        (1, 2021, 1, date(2021, 3, 1), date(2021, 3, 1), 0),
        (None, 2020, 1, date(2020, 2, 2), date(2020, 2, 2), 0),
    ], key=str)


def test_seasonal_climate_stats(spark):
    from listing_risk.operators.climate import seasonal_climate_stats

    obs = spark.createDataFrame(
        [(1, 1, -5.0, 1.0), (1, 12, -7.0, 2.0), (1, 7, 25.0, 3.0), (2, 7, 27.0, 0.5), (1, 13, 99.0, 9.0), (1, None, 99.0, 9.0)],
        "station_id bigint, month bigint, max_temp float, precip float",
    )
    stations = spark.createDataFrame([(1, "N3C"), (2, "N3C")], STATIONS)
    got = {(r.fsa_link, r.season): (r.avg_max_temp, r.total_precip) for r in seasonal_climate_stats(obs, stations).collect()}
    assert got == {("N3C", "winter"): (-6.0, 3.0), ("N3C", "summer"): (26.0, 3.5)}
