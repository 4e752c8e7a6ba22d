"""Physical plans: broadcasts where sizes are bounded, pruned scans, JVM-only silver."""

from listing_risk.jobs import climate, dashboard
from listing_risk.operators.climate import project_observations
from listing_risk.plans.silver import bronze_to_silver
from listing_risk.sources.tables import read_table
from tests.conftest import SMALL


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_region_join_broadcasts_the_statistics(spark):
    text = plan(climate.join_climate(spark, SMALL))
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text


def test_observation_scan_reads_only_needed_leaves(spark):
    docs = read_table(spark, SMALL, "climate_snapshots")
    text = plan(project_observations(docs, ("station_id", "max_temp")))
    assert "STN_ID" in text and "MAX_TEMPERATURE" in text
    assert "STATION_NAME" not in text and "MIN_TEMPERATURE" not in text


def test_silver_runs_without_python_or_listing_shuffle(spark):
    listings = read_table(spark, SMALL, "listing_snapshots")
    docs = read_table(spark, SMALL, "climate_snapshots")
    stations = read_table(spark, SMALL, "weather_stations")
    for silver in (bronze_to_silver(listings, docs), bronze_to_silver(listings, docs, stations)):
        text = plan(silver)
        assert "Python" not in text and "ArrowEval" not in text
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_pooled_silver_attaches_statistics_without_a_join(spark):
    listings = read_table(spark, SMALL, "listing_snapshots")
    docs = read_table(spark, SMALL, "climate_snapshots")
    text = plan(bronze_to_silver(listings, docs))
    assert "Join" not in text.split("Subquery")[0]


def test_dashboard_metrics_aggregate_partially(spark):
    text = plan(dashboard.dashboard_summary(spark, SMALL))
    assert "partial_" in text or "HashAggregate" in text or "ObjectHashAggregate" in text
    assert "Sort " not in text


def test_observation_limit_runs_inside_tasks_before_the_shuffle(spark):
    text = plan(climate.limit_observations(spark, SMALL))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_pooled_statistics_are_computed_once(spark):
    listings = read_table(spark, SMALL, "listing_snapshots")
    docs = read_table(spark, SMALL, "climate_snapshots")
    silver = bronze_to_silver(listings, docs)
    silver.collect()
    final = silver._jdf.queryExecution().executedPlan().toString()
    assert "ReusedSubquery" in final


def test_unmatched_listings_anti_join_is_broadcast(spark):
    text = plan(climate.unmatched_listings(spark, SMALL))
    assert "BroadcastHashJoin" in text and "LeftAnti" in text and "SortMergeJoin" not in text


def test_reports_aggregate_inside_tasks_before_shuffling(spark):
    from listing_risk.jobs import listings

    for df in (
        listings.duplicate_listing_rows(spark, SMALL),
        listings.approx_price_quantiles_by_region(spark, SMALL),
        listings.approx_distinct_addresses_by_region(spark, SMALL),
        listings.listing_price_history(spark, SMALL),
        climate.climate_stats(spark, SMALL),
    ):
        text = plan(df)
        assert "partial_" in text, text


def test_price_drops_never_group_a_whole_address(spark):
    from listing_risk.jobs import listings

    text = plan(listings.price_drops(spark, SMALL))
    assert "rangepartitioning(address" in text
    assert "hashpartitioning(address" not in text
