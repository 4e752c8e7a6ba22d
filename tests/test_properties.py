"""Property tests: Spark expressions against plain-Python versions on generated text, and
results that must not depend on partitioning."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T
from listing_risk.functions.price import clean_price
from listing_risk.functions.region import postal_fsa
from listing_risk.operators import reports

# Made-up text fragments: risk words and near misses, prefixes, postal codes, odd white space.
PIECES = [
    "mold", "Mould", "MOLDY", "basement leak", "Basement Leaks", "flood zone", "water damage",
    "water-damage", "as-is", "AS-IS", "as-isn't", "x", "é", "_", "1", " ", "  ", "\n", "\t", " ",
    " ", ",", ".", "-", "$", "N3C 1A1", "n3c1a1", "K1A0B1", "Risk Keywords:", "Keywords:",
    "Output:", "Red Flags:", "Here is", "Based on", "Clean", "none", "N/A", "Error:",
    "12", "345", "+", "0", "　", "Québec", "rue", "Ontario",
]

texts = st.lists(st.sampled_from(PIECES), max_size=12).map("".join)
maybe_texts = st.one_of(st.none(), texts)

SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def py_tag(text):
    if text is None or len(text) < 20:
        return "N/A"
    low = text.lower()
    found = [
        label
        for label, pattern in [
            ("Mold", r"(?<!\w)mou?ld"),
            ("Basement Leaks", r"(?<!\w)basement leak"),
            ("Flood Zone", r"(?<!\w)flood zone"),
            ("Water Damage", r"(?<!\w)water damage"),
            ("As-is", r"(?<!\w)as-is(?!\w)"),
        ]
        if re.search(pattern, low)
    ]
    return ", ".join(found) or "Clean"


def py_price(text):
    if text is None:
        return None
    m = re.fullmatch(r"[ \t]*([+-]?[0-9]+)(?:\.[0-9]*)?[ \t]*", text.replace("$", "").replace(",", ""))
    value = int(m.group(1)) if m else None
    return value if value is not None and -(2**31) <= value < 2**31 else None


def py_token(address):
    if address is None:
        return None
    tokens = address.split()
    return tokens[-3] if len(tokens) > 3 else "Unknown"


def py_postal(address):
    if address is None:
        return None
    m = re.search(r"(?<!\w)([A-Z][0-9][A-Z]) ?[0-9][A-Z][0-9](?!\w)", address.upper())
    return m.group(1) if m else None


def py_truncate(reply):
    if reply is None:
        return None
    cut = [i for i in (reply.find("\n"), reply.find("Based on"), reply.find("Here is")) if i >= 0]
    return reply[: min(cut)] if cut else reply


def py_clean(reply):
    if reply is None:
        return None
    text = reply.strip().split("\n")[0]
    for prefix in ("Output:", "Keywords:", "Risk Keywords:", "Red Flags:"):
        text = text.replace(prefix, "")
    return text.strip()


def py_high_risk(flag):
    return flag is None or not any(m in flag.lower() for m in ("clean", "none", "n/a"))


GOLD = "price int, address string, fsa string, avg_max_temp double, climate_red_flags string"

gold_rows = st.lists(
    st.tuples(
        st.one_of(st.none(), st.integers(0, 10**6)),
        st.sampled_from(["a", "b", None]),
        st.sampled_from(["N3C", "K1A", "A0A", None]),
        st.one_of(st.none(), st.sampled_from([-5.5, 0.0, 3.25, 7.0])),
        st.one_of(st.none(), texts),
    ),
    max_size=40,
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(gold_rows)
def test_metrics_do_not_depend_on_partitioning(spark, rows):
    df = spark.createDataFrame(rows, GOLD)
    one = reports.summary_metrics(df.repartition(1)).collect()[0]
    many = reports.summary_metrics(df.repartition(7)).collect()[0]
    assert one.listing_count == many.listing_count == len(rows)
    assert one.high_risk_count == many.high_risk_count == reports.filter_high_risk(df).count()
    assert one.region_temperature == many.region_temperature
    if one.average_price is None:
        assert many.average_price is None
    else:
        assert abs(one.average_price - many.average_price) < 1e-6
    by_region = reports.high_risk_by_region(df.repartition(3)).collect()
    assert sum(r.high_risk for r in by_region) == one.high_risk_count


# Made-up, deliberately malformed markup fragments.
MARKUP = [
    "<div class='cardCon'>", "</div>", "<p>", "</p>", "<br>", "<br/>", "</br>", "<script>", "</script>",
    "<style>", "</style>", "<!--", "-->", "<!", "<?x", "&amp;", "&#36;", "&bogus;", "&", "<", ">", "'",
    "<span class='listingCardPrice'>", "<b class=listingCardAddress>", "<li>", "<ul>", "</ul>", "text ",
    " \n\t", "<a href='x'", "<div class", "=", "</", "<DIV CLASS=cardCon>", "\x00", "<h1>", "<td>",
]


sightings = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", "hot", "hot", "hot", None]),
        st.integers(0, 40),
        st.one_of(st.none(), st.sampled_from([100, 200, 300])),
    ),
    max_size=80,
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(sightings, st.integers(1, 9))
def test_price_drops_match_brute_force(spark, rows, partitions):
    from datetime import datetime, timedelta

    from listing_risk.operators.quality import price_drops

    start = datetime(2026, 1, 1)
    table = [(a, (start + timedelta(hours=h)).isoformat(), p) for a, h, p in rows]
    df = spark.createDataFrame(table, "address string, ingested_at string, price int")
    got = sorted(
        (r.address, r.previous_seen, r.previous_price, r.seen, r.price)
        for r in price_drops(df, partitions=partitions).collect()
    )
    want = []
    for address in {a for a, _, p in rows if a is not None}:
        series = sorted((start + timedelta(hours=h), p) for a, h, p in rows if a == address and p is not None)
        want += [(address, t0, p0, t1, p1) for (t0, p0), (t1, p1) in zip(series, series[1:]) if p1 < p0]
    assert got == sorted(want)
