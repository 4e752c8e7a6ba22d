"""Learning the classes of listing cards from pages made up for these tests."""

from listing_risk.functions.page_classes import class_evidence
from listing_risk.operators.card_layout import relearn_listing_cards

PAGE = "page_id bigint, html string"


def card(names, price, address, wrapped=False):
    outer, money, place = names
    parts = f'<div class="{money}">{price}</div>' if price is not None else ""
    parts += f'<p class="{place}">{address}</p>' if address is not None else ""
    html = f'<div class="{outer} wide">{parts}<span class="note">Was $5 once<br>new</span></div>'
    return f'<div class="{outer}Box">{html}</div>' if wrapped else html


def page(names):
    cards = [
        card(names, "$500,000", "1 Elm St, Town, Ontario K1A 0B1", wrapped=True),
        card(names, "Contact for price", "2 Elm St, Town, Ontario K1A 0B1"),
        card(names, "650 000 $", "3 Elm St, Town, Ontario K1A 0B2"),
        card(names, "$2,100/Monthly", "4 Elm St, Town, Ontario K1A 0B3"),
        card(names, None, "5 Elm St, Town, Ontario K1A 0B3"),
        card(names, "$1", None),
    ]
    return f'<html><div class="results"><script>var x = "<div class=q>$1";</script>{"".join(cards)}</div>'


def same_rows(a, b):
    return sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)


def test_evidence_counts_elements_with_one_price_and_one_address():
    found = {line[:3]: line[3] for line in class_evidence(page(("x", "y", "z")))}
    assert found == {("x", "y", "z"): 3, ("wide", "y", "z"): 3, ("xBox", "y", "z"): 1}
    assert class_evidence(None) == class_evidence("") == class_evidence("<div>$5") == []


def test_pages_without_cards(spark):
    assert relearn_listing_cards(spark.createDataFrame([(1, "<p>closed</p>"), (2, None)], PAGE)).count() == 0
    assert relearn_listing_cards(spark.createDataFrame([], PAGE)).count() == 0
