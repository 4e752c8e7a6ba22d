"""Damaged files, odd prices, null arrays and stopped streams; all inputs are made up here."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from listing_risk.functions.flags import LexiconEntry, lexicon_labels
from listing_risk.functions.price import clean_price
from listing_risk.operators.quality import approx_distinct_addresses, features_per_document


def test_term_with_alternatives_is_found_at_word_starts(spark):
    lexicon = [LexiconEntry("Minerals", "asbestos|vermiculite")]
    texts = ["has vermiculite inside", "ASBESTOS tiles", "nonasbestos", "nonvermiculite"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(lexicon_labels(F.col("t"), lexicon).alias("x"))
    assert [r.x for r in df.collect()] == ["Minerals", "Minerals", "Clean", "Clean"]


def test_price_with_a_final_newline_does_not_parse(spark):
    df = spark.createDataFrame([("$500,000\n",), ("$500,000 ",)], "p string").select(clean_price(F.col("p")).alias("x"))
    assert [r.x for r in df.collect()] == [None, 500_000]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_null_features_count_as_none(spark, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        docs = spark.createDataFrame([("f", None), ("g", [("1",)])], "file_name string, features array<struct<id string>>")
        assert {r.file_name: r.features for r in features_per_document(docs).collect()} == {"f": 0, "g": 1}
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_small_areas_keep_their_address_counts(spark):
    rows = spark.range(40_000).select((F.col("id") % 3000).cast("string").alias("fsa"), F.xxhash64("id").cast("string").alias("address"))
    for r in approx_distinct_addresses(rows).collect():
        assert abs(r.addresses - r["rows"]) <= 0.05 * r["rows"]
