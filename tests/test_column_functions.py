"""Column functions on small rows built here, including the awkward cases.

All prices, addresses, replies and descriptions here are made up for the tests.
"""

from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listing_risk.functions.flags import is_high_risk, is_strict_high_risk, search_mask, tag_flags
from listing_risk.functions.formatting import celsius_text, money_text
from listing_risk.functions.price import clean_price
from listing_risk.functions.region import address_token, postal_fsa
from listing_risk.functions.text import iso_local_text, strip_ws


def one_column(spark, values, expr, kind=T.StringType()):
    df = spark.createDataFrame([(v,) for v in values], T.StructType([T.StructField("x", kind)]))
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_clean_price_cases(spark):
    values = ["$500,000", "450000", None, "$1,234.56", "$2,500/Monthly", "", "$3,000,000,000",
              "Contact for price", "649 900 $", "$649,900.00", " 12 ", "-5", "+7", "1.", "1e3"]
    want = [500000, 450000, None, 1234, None, None, None, None, None, 649900, 12, -5, 7, 1, None]
    assert one_column(spark, values, clean_price) == want


def test_clean_price_does_not_depend_on_ansi_mode(spark):
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        assert one_column(spark, ["$2,500/Monthly", "$1,234.56"], clean_price) == [None, 1234]
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


ADDRESSES = [
    ("123 Main St", "Unknown", None),
    ("12 Oak Ave, Cambridge, Ontario", "Ave,", None),
    ("12 Oak Ave, Cambridge, Ontario N3C 1A1", "Ontario", "N3C"),
    ("12 Oak Ave, Cambridge, Ontario n3c1a1", "Cambridge,", "N3C"),
    ("12 Oak Ave N3C 1A1 Canada", "N3C", "N3C"),
    ("Unit 4\n12 Oak Ave Québec j4r 7w7", "Québec", "J4R"),
    ("12 Oak AveN3C 1A1", "Oak", None),
    ("X N3C 1A1B", "Unknown", None),
    ("12 Oak\u00a0Ave\tCambridge ON", "Ave", None),
    (None, None, None),
]


def test_address_token(spark):
    got = one_column(spark, [a for a, _, _ in ADDRESSES], address_token)
    assert got == [t for _, t, _ in ADDRESSES]


def test_postal_fsa(spark):
    got = one_column(spark, [a for a, _, _ in ADDRESSES], postal_fsa)
    assert got == [f for _, _, f in ADDRESSES]


def test_strip_matches_python(spark):
    values = [" a ", " b ", "\n\tc d\r\n", "", "　", None, "x​y"]
    want = [None if v is None else v.strip() for v in values]
    assert one_column(spark, values, strip_ws) == want


LEXICON_CASES = [
    (None, "N/A"),
    ("", "N/A"),
    ("Too short", "N/A"),
    ("x" * 19, "N/A"),
    (" " * 20, "Clean"),
    ("Some mold and basement leaks reported", "Mold, Basement Leaks"),
    ("Crown MOULDINGS throughout the house", "Mold"),
    ("Mold-free certificate available here", "Mold"),
    ("Riverside cottage in a flood zone area", "Flood Zone"),
    ("Sold as-is after water damage in 2020", "Water Damage, As-is"),
    ("Not water-damaged, sold AS-IS.", "As-is"),
    ("Overhaul: the house is as-isolated", "Clean"),
    ("Remold of the kitchen, no issues at all", "Clean"),
    ("éMold in the corner of the garage", "Clean"),
    ("No mold, no flood zone, just a basement leak", "Mold, Basement Leaks, Flood Zone"),
]


def test_tag_flags(spark):
    got = one_column(spark, [d for d, _ in LEXICON_CASES], tag_flags)
    assert got == [f for _, f in LEXICON_CASES]


FLAG_CASES = [
    # flag, default high risk, strict high risk
    ("Mold, Water Damage", True, True),
    ("Error: timeout", True, False),
    ("", True, False),
    (None, True, False),
    ("Clean", False, False),
    ("N/A", False, False),
    ("N/A ", False, False),
    ("none", False, False),
    ("Mold cleanup", False, True),
    ("Error: 'NoneType' object is not subscriptable", False, False),
]


def test_high_risk_predicates(spark):
    flags = [f for f, _, _ in FLAG_CASES]
    assert one_column(spark, flags, is_high_risk) == [d for _, d, _ in FLAG_CASES]
    assert one_column(spark, flags, is_strict_high_risk) == [s for _, _, s in FLAG_CASES]


@pytest.mark.parametrize(
    "pattern,regex,want",
    [("mOLD", True, 1), ("", True, 3), ("mou?ld|clean", True, 2), ("(", False, 0), ("CLE", False, 1)],
)
def test_search_mask(spark, pattern, regex, want):
    df = spark.createDataFrame([("Mold",), ("Clean",), (None,)], "f string")
    mask = search_mask(F.col("f"), pattern, regex)
    assert (df if mask is None else df.where(mask)).count() == want


def test_iso_local_text(spark):
    df = spark.createDataFrame(
        [(datetime(2026, 1, 15, 9, 30, 0, 250000),), (datetime(2026, 1, 15, 9, 30),), (None,)],
        "t timestamp_ntz",
    )
    got = [r[0] for r in df.select(iso_local_text(F.col("t"))).collect()]
    assert got == ["2026-01-15T09:30:00.250000", "2026-01-15T09:30:00", None]


def test_display_text(spark):
    df = spark.createDataFrame([(1234.4, 12.34), (None, -3.0)], "p double, t double")
    got = df.select(money_text(F.col("p")), celsius_text(F.col("t"))).collect()
    assert [tuple(r) for r in got] == [("$1,234", "12.3°C"), (None, "-3.0°C")]
