"""Streaming jobs: results over a stream equal the batch results, and restarts lose nothing."""

import os

from listing_risk.operators import quality, reports
from listing_risk.operators.flags import tag_red_flags
from listing_risk.sources.tables import read_table
from listing_risk.streaming import incremental as inc
from tests.conftest import SMALL


def split_into_files(df, folder, parts):
    """Store ``df`` as ``parts`` Parquet files arriving one by one."""
    for i, piece in enumerate(df.randomSplit([1.0] * parts, seed=3)):
        piece.write.parquet(os.path.join(folder, f"part{i}"))


def test_tagging_stream_survives_a_restart(spark, scratch):
    listings = read_table(spark, SMALL, "listing_snapshots")
    source = os.path.join(scratch, "source")
    split_into_files(listings, source, 4)
    sink, checkpoint = os.path.join(scratch, "out"), os.path.join(scratch, "checkpoint")

    def run():
        stream = inc.read_stream(spark, f"{source}/*", listings.schema, max_files_per_trigger=1)
        inc.run_append(inc.tag_listing_stream(stream), sink, checkpoint)

    run()
    run()  # a restart with nothing new adds nothing
    got = spark.read.parquet(sink)
    want = tag_red_flags(listings).select("description_text", "climate_red_flags")
    assert got.count() == listings.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_counts_stream_after_new_files_arrive(spark, scratch):
    listings = read_table(spark, SMALL, "listing_snapshots")
    first, second = listings.randomSplit([1.0, 1.0], seed=5)
    source = os.path.join(scratch, "source")
    sink, checkpoint = os.path.join(scratch, "out"), os.path.join(scratch, "checkpoint")

    def run():
        stream = inc.read_stream(spark, f"{source}/*", listings.schema)
        inc.run_complete(inc.snapshot_count_stream(stream), sink, checkpoint)

    first.write.parquet(os.path.join(source, "a"))
    run()
    second.write.parquet(os.path.join(source, "b"))
    run()
    got = sorted(tuple(r) for r in spark.read.parquet(sink).collect())
    want = sorted(tuple(r) for r in quality.rows_per_key(listings, "file_name", "listings").collect())
    assert got == want


def test_gold_metrics_stream_equals_batch(spark, scratch):
    gold = read_table(spark, SMALL, "gold_listings")
    source = os.path.join(scratch, "source")
    split_into_files(gold, source, 3)
    sink, checkpoint = os.path.join(scratch, "out"), os.path.join(scratch, "checkpoint")
    stream = inc.read_stream(spark, f"{source}/*", gold.schema, max_files_per_trigger=1)
    inc.run_complete(inc.gold_metric_stream(stream), sink, checkpoint)
    got = spark.read.parquet(sink).collect()[0]
    want = reports.summary_metrics(gold).collect()[0]
    assert got.listing_count == want.listing_count and got.high_risk_count == want.high_risk_count
    assert abs(got.average_price - want.average_price) < 1e-6
    assert got.region_temperature == want.region_temperature


def test_continuous_query_can_be_drained_and_stopped(spark, scratch):
    calls = read_table(spark, SMALL, "model_calls")
    source = os.path.join(scratch, "source")
    calls.write.parquet(os.path.join(source, "first"))
    sink, checkpoint = os.path.join(scratch, "out"), os.path.join(scratch, "checkpoint")
    stream = inc.read_stream(spark, f"{source}/*", calls.schema)
    query = inc.run_append(inc.clean_reply_stream(stream), sink, checkpoint, once=False)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    got = spark.read.parquet(sink)
    assert got.count() == calls.count()
    assert got.select("call_id").distinct().count() == calls.count()
