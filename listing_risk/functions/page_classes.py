"""Which classes of a page mark listing cards, prices and addresses: the per-row helper behind learning
a renamed page layout.

Only the page's structure and text count. An element whose whole text is a sum of money is a price, one
whose text ends in a postal code is an address, and an element that holds exactly one of each looks like
a card. Class names are never compared with known ones.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import pyarrow as pa

from listing_risk.functions.html_cards import CARD_ROWS, parse_cards
from listing_risk.functions.page_batches import in_batches, pages_of

EVIDENCE_ROWS = pa.schema(
    {
        "page_id": pa.int64(),
        "card_class": pa.string(),
        "price_class": pa.string(),
        "address_class": pa.string(),
        "cards": pa.int64(),
        "depth": pa.int64(),
    }
)

# Elements that never have content or an end tag.
VOID_ELEMENTS = frozenset("area base br col embed hr img input keygen link meta param source track wbr".split())

PRICE_TEXT = re.compile(r"\s*(?:\$\s*[0-9][0-9,.\s]*|[0-9][0-9,.\s]*\$)(?:/\s*\w+)?\s*")
ADDRESS_TEXT = re.compile(r"\s*[^$]*\w[^$]*,[^$]*\b[A-Za-z][0-9][A-Za-z] ?[0-9][A-Za-z][0-9]\s*")

#: Longer texts are neither a price nor an address.
LONGEST_TEXT = 200


class _Open:
    """An element still open: its text, and the classes of the prices and addresses inside."""

    __slots__ = ("tag", "classes", "text", "prices", "addresses")

    def __init__(self, tag: str, classes: tuple[str, ...]) -> None:
        self.tag, self.classes = tag, classes
        self.text: str | None = ""  # None once it is too long
        self.prices: list[tuple[str, ...]] = []
        self.addresses: list[tuple[str, ...]] = []


class ClassEvidence(HTMLParser):
    """Counts, for each (card class, price class, address class), the elements that look like a card."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.stack = [_Open("", ())]
        self.found: Counter = Counter()
        self.depths: Counter = Counter()

    def updatepos(self, i: int, j: int) -> int:
        return j  # source positions are never read

    def handle_starttag(self, tag, attrs):
        if tag not in VOID_ELEMENTS:
            names = (dict(attrs).get("class") or "").split()
            self.stack.append(_Open(tag, tuple(dict.fromkeys(names))))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if any(element.tag == tag for element in self.stack[1:]):
            while self._close() != tag:
                pass

    def handle_data(self, data):
        if self.stack[-1].tag not in ("script", "style"):
            self._add_text(self.stack[-1], data)

    @staticmethod
    def _add_text(element: _Open, text: str | None) -> None:
        whole = None if text is None or element.text is None else element.text + text
        element.text = whole if whole is None or len(whole) <= LONGEST_TEXT else None

    def _close(self) -> str:
        element = self.stack.pop()
        outer = self.stack[-1]
        # an element around nothing but a price is that price too, and so are its classes
        if element.text and PRICE_TEXT.fullmatch(element.text):
            element.prices = [element.classes + sum(element.prices, ())]
        elif element.text and not element.prices and ADDRESS_TEXT.fullmatch(element.text):
            element.addresses = [element.classes + sum(element.addresses, ())]
        elif len(element.prices) == 1 and len(element.addresses) == 1:
            for card in element.classes:
                for price in element.prices[0]:
                    for address in element.addresses[0]:
                        self.found[card, price, address] += 1
                        self.depths[card, price, address] += len(self.stack)
        # two are as good as many: no element around them is a single card
        outer.prices = (outer.prices + element.prices)[:2]
        outer.addresses = (outer.addresses + element.addresses)[:2]
        self._add_text(outer, element.text)
        return element.tag

    def close(self) -> None:
        super().close()
        while len(self.stack) > 1:
            self._close()


def class_evidence(html: str | None) -> list[tuple[str, str, str, int, int]]:
    """``(card class, price class, address class, elements, their summed depths)`` of one page."""
    parser = ClassEvidence()
    parser.feed(html or "")
    parser.close()
    return [(*names, count, parser.depths[names]) for names, count in parser.found.items()]


def evidence_of_pages(batches):
    """``mapInArrow`` body: the evidence of each page, one row for each combination of classes."""
    return in_batches(((page_id, *line) for page_id, html in pages_of(batches) for line in class_evidence(html)), EVIDENCE_ROWS)


def cards_by_layout(batches, layouts: list[tuple[str, str, str]]):
    """``mapInArrow`` body: each page's cards under the first layout that finds any."""
    rows = (
        (page_id, place, *card)
        for page_id, html in pages_of(batches)
        for place, card in enumerate(next(filter(None, (parse_cards(html, *layout) for layout in layouts)), []))
    )
    return in_batches(rows, CARD_ROWS)
