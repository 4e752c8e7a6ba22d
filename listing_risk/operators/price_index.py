"""Following listing prices over time through properties that are seen repeatedly."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listing_risk.operators.listings import with_price

INDEX = "month string, sightings bigint, price_index double"


def linked_to_first(weights: np.ndarray) -> np.ndarray:
    """Which rows of a symmetric matrix a chain of non-zero entries links to the first one."""
    linked = np.zeros(len(weights), bool)
    linked[0] = True
    while (further := linked | (weights[linked] != 0).any(axis=0)).sum() > linked.sum():
        linked = further
    return linked


def repeat_sales_index(listings: DataFrame) -> DataFrame:
    """``(month, sightings, price_index)``: how prices moved since the earliest month, which has 100.

    The logarithm of price is fitted by least squares to one constant per property and one per month,
    so a property seen once, or only in one month, changes nothing, and neither does a changed mix. A property is
    an ``address``; seen again at the same ``ingested_at``, it counts once, with its lowest positive
    price. The index is null for months that no chain of properties links to the earliest one.

    Spark removes the properties' constants and sums up what is left for each pair of months. Only
    those sums, as many as there are pairs of months, are solved in one task.
    """
    seen = with_price(listings).where("price > 0 AND address IS NOT NULL AND ingested_at IS NOT NULL").groupBy("address", "ingested_at").agg(F.ln(F.min("price")).alias("y"))
    by_month = seen.groupBy("address", F.substring("ingested_at", 1, 7).alias("month")).agg(F.count("*").alias("n"), F.sum("y").alias("y"))
    months = F.collect_list(F.struct("month", "n", "y"))
    properties = by_month.groupBy("address").agg(months.alias("months"), F.sum("n").alias("n"), (F.sum("y") / F.sum("n")).alias("mean"))

    each = properties.select("months", "n", "mean", F.explode("months").alias("one"))
    rises = each.groupBy(F.col("one.month").alias("month")).agg(
        F.sum("one.n").alias("sightings"), F.sum(F.col("one.y") - F.col("one.n") * F.col("mean")).alias("rise")
    )
    # a property seen in one month only adds nothing here
    pairs = each.where(F.size("months") > 1).select("n", "one", F.explode("months").alias("other")).where("one.month <> other.month")
    shared = pairs.groupBy(F.col("one.month").alias("month"), F.col("other.month").alias("other")).agg(F.sum(F.col("one.n") * F.col("other.n") / F.col("n")).alias("weight"))
    links = shared.groupBy("month").agg(F.collect_list(F.struct("other", "weight")).alias("links"))
    all_months = rises.join(links, "month", "left").agg(F.array_sort(F.collect_list(F.struct("month", "sightings", "rise", "links"))).alias("months"))

    def solve(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for months in filter(len, frame["months"]):
                place = {month["month"]: number for number, month in enumerate(months)}
                weights = np.zeros((len(place), len(place)))
                for number, month in enumerate(months):
                    for link in month["links"] if month["links"] is not None else ():
                        weights[number, place[link["other"]]] = -link["weight"]
                found, linked = np.full(len(place), np.nan), linked_to_first(weights)
                found[0], linked[0] = 0, False
                normal = weights - np.diag(weights.sum(axis=1))
                found[linked] = np.linalg.solve(normal[np.ix_(linked, linked)], np.array([month["rise"] for month in months])[linked])
                index = pd.arrays.FloatingArray(100 * np.exp(found), np.isnan(found))
                yield pd.DataFrame({"month": [*place], "sightings": np.array([month["sightings"] for month in months], "int64"), "price_index": index})

    return all_months.mapInPandas(solve, INDEX)
