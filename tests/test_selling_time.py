"""Time on the market, on listings made up for these tests."""

from listing_risk.operators.selling_time import selling_time_by_risk, time_on_market

LISTING = "address string, ingested_at string, description_text string"
MOLD, CLEAN = "Some mold in the cellar of the house", "Bright rooms and a large garden"


def test_properties_still_listed_count_until_they_were_last_seen(spark):
    sightings = [
        ("a", "2025-01-01T00:00:00", MOLD), ("a", "2025-01-11T00:00:00", CLEAN),  # sold after 10 days
        ("b", "2025-01-01T12:00:00", MOLD), ("b", "2025-01-21T11:59:59", MOLD),  # sold after 19 full days
        ("c", "2025-12-01T00:00:00", MOLD), ("c", "2025-12-16T00:00:00", MOLD),  # still listed after 15
        ("d", "2025-12-31T00:00:00", CLEAN), ("e", "2025-12-31T00:00:00", "short"),
        (None, "2025-01-01T00:00:00", MOLD), ("f", None, MOLD), ("g", "soon", MOLD),
    ]
    listings = spark.createDataFrame(sightings * 2, LISTING)
    days = {r.address: (r.labels, r.days, r.sold) for r in time_on_market(listings).collect()}
    assert days == {
        "a": (["Mold"], 10, True), "b": (["Mold"], 19, True), "c": (["Mold"], 15, False), "d": (["Clean"], 0, False), "e": ([], 0, False)
    }
    # a third is sold after 10 days, and all that is left after 19; without c, half would be sold after 10
    assert {tuple(r) for r in selling_time_by_risk(listings).collect()} == {("Mold", 3, 2, 19), ("Clean", 1, 0, None)}


def test_no_listings(spark):
    assert selling_time_by_risk(spark.createDataFrame([], LISTING)).count() == 0
