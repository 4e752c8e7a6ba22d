"""Extracting listing cards after the site renamed its page classes.

The names are learned from the stored pages: every page reports which classes mark elements that hold
one price and one address, and the combination with the most such elements is the layout. Pages that
don't have it may come from before or after a renaming, so the next layout is learned from those, until
what is left is too little to tell a layout from chance.
"""

from __future__ import annotations

import logging
from functools import partial
from typing import NamedTuple

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listing_risk.functions import html_cards, page_batches, page_classes
from listing_risk.schemas import CARD
from listing_risk.session import new_work_dir

EVIDENCE = "page_id bigint, card_class string, price_class string, address_class string, cards bigint, depth bigint"

log = logging.getLogger(__name__)


class CardLayout(NamedTuple):
    card_class: str
    price_class: str
    address_class: str
    cards: int  #: complete cards that speak for it


def _ship_helpers() -> None:
    """Send the parsers' code with each task, so workers need not have this package installed."""
    cloudpickle.register_pickle_by_value(html_cards)
    cloudpickle.register_pickle_by_value(page_batches)
    cloudpickle.register_pickle_by_value(page_classes)


def learn_card_layouts(pages: DataFrame, min_share: float = 0.01) -> list[CardLayout]:
    """The layouts of stored pages (``page_id, html``), the most frequent first; none without any card.

    A further layout must account for ``min_share`` of the cards that the first one has, so there are
    at most ``1 / min_share`` more. The names are also logged. Of classes that mark equally many cards,
    such as a wrapper around each, the innermost wins.
    """
    _ship_helpers()
    spark = pages.sparkSession
    path = new_work_dir(spark, "card_layouts")
    pages.select("page_id", "html").mapInArrow(page_classes.evidence_of_pages, EVIDENCE).write.parquet(path)
    evidence = spark.read.parquet(path)
    names = ["card_class", "price_class", "address_class"]
    layouts: list[CardLayout] = []
    unexplained = evidence
    while True:
        totals = unexplained.groupBy(*names).agg(F.sum("cards").alias("cards"), F.sum("depth").alias("depth"))
        best = totals.orderBy(F.desc("cards"), F.desc("depth"), *names).first()
        if best is None or (layouts and best["cards"] < min_share * layouts[0].cards):
            return layouts
        layouts.append(CardLayout(*(best[name] for name in names), best["cards"]))
        log.info("cards are marked by %s, prices by %s, addresses by %s (%d cards)", *layouts[-1])
        has_it = F.lit(True)
        for name in names:
            has_it &= F.col(name) == best[name]
        unexplained = unexplained.join(evidence.where(has_it).select("page_id").distinct(), "page_id", "left_anti")


def extract_cards_by_layout(pages: DataFrame, layouts: list[CardLayout]) -> DataFrame:
    """The cards of each page as :func:`~listing_risk.operators.cards.extract_listing_cards` gives them,
    under the first of ``layouts`` that finds any."""
    _ship_helpers()
    body = partial(page_classes.cards_by_layout, layouts=[tuple(layout[:3]) for layout in layouts])
    return pages.select("page_id", "html").mapInArrow(body, CARD)


def relearn_listing_cards(pages: DataFrame) -> DataFrame:
    """All listing cards of pages whose class names aren't known."""
    return extract_cards_by_layout(pages, learn_card_layouts(pages))
