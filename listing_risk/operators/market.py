"""Price comparisons between the listings of a postal area."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listing_risk.functions.flags import DEFAULT_LEXICON
from listing_risk.functions.text import strip_ws

RISK_LABELS = tuple(entry.label for entry in DEFAULT_LEXICON)


def floor_area(description: Column) -> Column:
    """The first number that stands before ``sqft``, such as 2285 for ``2,285 sqft``; null without one."""
    number = F.regexp_extract(description, r"(?i)(?<![0-9,])(,*[0-9][0-9,]*+) sqft", 1)
    return F.replace(number, F.lit(","), F.lit("")).try_cast("bigint")


def comparable_prices(gold: DataFrame, neighbours: int = 5) -> DataFrame:
    """Each property's price beside the median of those nearest to it in size, in the same postal area.

    A property is a distinct area and address, with its lowest positive price and greatest floor area;
    those that lack either are left out. Of equally near ones the lower address counts.

    All properties of one size share their neighbours, so these are found once per size: only the first
    few addresses of a size can be among them, and they lie at most ``neighbours`` sizes away. A postal
    area with a large share of all listings therefore sorts its different sizes, not its listings.
    """
    properties = (
        gold.groupBy("fsa", "address")
        .agg(F.min(F.when(F.col("price") > 0, F.col("price"))).alias("price"), F.max(floor_area(F.col("description_text"))).alias("floor_area"))
        .where(F.col("price").isNotNull() & (F.col("floor_area") > 0))
    )
    by_address = Window.partitionBy("fsa", "floor_area").orderBy("address")
    first = properties.withColumn("_place", F.row_number().over(by_address)).where(F.col("_place") <= neighbours + 1)
    sizes = first.groupBy("fsa", "floor_area").agg(F.collect_list(F.struct("floor_area", "address", "price")).alias("_same"))
    around = Window.partitionBy("fsa").orderBy("floor_area").rowsBetween(-neighbours, neighbours)
    near = sizes.select("fsa", "floor_area", F.flatten(F.collect_list("_same").over(around)).alias("_near"))
    by_distance = F.transform(
        "_near", lambda other: F.struct(F.abs(other["floor_area"] - F.col("floor_area")).alias("apart"), other["address"].alias("address"), other["price"].alias("price"))
    )
    nearest = near.select("fsa", "floor_area", F.slice(F.array_sort(by_distance), 1, neighbours + 1).alias("_nearest"))

    others = F.slice(F.filter("_nearest", lambda other: other["address"] != F.col("address")), 1, neighbours)
    compared = properties.join(nearest, ["fsa", "floor_area"], "left").withColumn("_prices", F.coalesce(F.array_sort(others["price"]), F.array().cast("array<int>")))
    count = F.size("_prices")
    middle = (F.get("_prices", F.floor((count - 1) / 2).cast("int")).cast("double") + F.get("_prices", F.floor(count / 2).cast("int"))) / 2
    estimated = compared.select("fsa", "address", "price", "floor_area", count.alias("comparables"), middle.alias("estimated_price"))
    return estimated.withColumn("price_ratio", F.col("price") / F.col("estimated_price"))


def risk_price_effects(gold: DataFrame, labels: Sequence[str] = RISK_LABELS) -> DataFrame:
    """By how many percent each risk label changes a price, within a postal area and with other labels equal.

    A least-squares fit of the logarithm of price to one indicator for each label and a constant for each
    postal area. Listings without a price or without a usable flag are left out. The effect is null where
    the data don't determine it, as for a label that no listing has.

    Spark reduces all listings to one row of sums; only that row is solved in Python.
    """
    flags = strip_ws(F.col("climate_red_flags"))
    usable = (F.col("price") > 0) & (flags != "") & (F.upper(flags) != "N/A") & ~flags.startswith("Error:")
    pieces = F.transform(F.split("climate_red_flags", ","), lambda piece: F.lower(strip_ws(piece)))
    marks = [F.array_contains(pieces, label.lower()).cast("int").alias(f"x{i}") for i, label in enumerate(labels)]
    rows = gold.where(usable).select("fsa", F.ln("price").alias("y"), *marks)

    every = range(len(labels))
    pairs = [(i, j) for i in every for j in every]
    sums = rows.groupBy("fsa").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("y").alias("y"),
        *(F.sum(f"x{i}").alias(f"x{i}") for i in every),
        *(F.sum(F.col(f"x{i}") * F.col("y")).alias(f"xy{i}") for i in every),
        *(F.sum(F.col(f"x{i}") * F.col(f"x{j}")).alias(f"xx{i}_{j}") for i, j in pairs),
    )

    def total(column: Column) -> Column:
        return F.coalesce(F.sum(column), F.lit(0)).cast("double")

    def within_area(product: str, one: str, other: str) -> Column:
        return total(F.col(product) - F.col(one) * F.col(other) / F.col("n"))

    one_row = sums.agg(
        F.array(*(total(F.col(f"x{i}")) for i in every)).alias("listings"),
        F.array(*(within_area(f"xy{i}", f"x{i}", "y") for i in every)).alias("with_price"),
        F.array(*(within_area(f"xx{i}_{j}", f"x{i}", f"x{j}") for i, j in pairs)).alias("with_labels"),
    )
    names = list(labels)

    def solve(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                values, vectors = np.linalg.eigh(np.array(row.with_labels).reshape(len(names), -1))
                known = values > 1e-9 * max(1.0, values.max())
                basis = vectors[:, known]
                effects = np.expm1(basis @ (basis.T @ np.array(row.with_price) / values[known])) * 100
                determined = (basis**2).sum(axis=1) > 1 - 1e-6
                found = [float(effect) if sure else None for effect, sure in zip(effects, determined)]
                yield pd.DataFrame({"label": names, "listings": np.array(row.listings).astype("int64"), "price_effect_pct": pd.Series(found, dtype="object")})

    return one_row.mapInPandas(solve, "label string, listings bigint, price_effect_pct double")
