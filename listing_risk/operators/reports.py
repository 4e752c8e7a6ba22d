"""Dashboard queries over gold: headline metrics, filters, searches, previews and counts.

Every metric is an aggregate Spark computes partially in each task before one small shuffle;
nothing is collected to the driver. "First row" style metrics take an explicit order, so they
are deterministic on any partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listing_risk.functions.flags import flag_labels, is_high_risk, is_strict_high_risk, search_mask
from listing_risk.functions.formatting import celsius_text, money_text

def _flags() -> Column:
    return F.col("climate_red_flags")


REQUIRED_GOLD_COLUMNS = ("address", "price", "climate_red_flags", "avg_max_temp")


def filter_high_risk(gold: DataFrame, strict: bool = False) -> DataFrame:
    """Rows the dashboard counts as high risk.

    By default: null flags, or flags containing none of ``clean``, ``none``, ``n/a`` in any
    case (so errors and empty flags count, ``Mold cleanup`` does not). With ``strict``: a real
    label list, leaving out sentinels, null, empty and error rows.
    """
    return gold.where(is_strict_high_risk(_flags()) if strict else is_high_risk(_flags()))


def search_flags(gold: DataFrame, pattern: str, regex: bool = True) -> DataFrame:
    """Rows whose flags match ``pattern`` anywhere, ignoring case.

    A regex uses Java syntax with Unicode case folding; ``regex=False`` searches a plain
    substring. Null flags never match; an empty pattern keeps every row.
    """
    mask = search_mask(_flags(), pattern, regex)
    return gold if mask is None else gold.where(mask)


def explorer_view(gold: DataFrame, pattern: str = "", regex: bool = True) -> DataFrame:
    """The explorer table: searched rows as ``address, price, climate_red_flags, avg_max_temp``."""
    return search_flags(gold, pattern, regex).select("address", "price", "climate_red_flags", "avg_max_temp")


def price_series(gold: DataFrame) -> DataFrame:
    """The price chart's data: ``address, price`` of every row, unaffected by any search."""
    return gold.select("address", "price")


def first_in_order(value: Column, order: Sequence[Column]) -> Column:
    """Aggregate: ``value`` of the first row in ``order``, ascending with nulls last.

    A ``min`` over a struct of (is-null, key) pairs: partial per task, merged after one small
    shuffle, never a sort of the whole table.
    """
    parts = []
    for key in order:
        parts.extend([key.isNull(), key])
    parts.append(value)
    names = [f"_k{i}" for i in range(len(parts) - 1)] + ["value"]
    return F.min(F.struct(*[p.alias(n) for p, n in zip(parts, names)]))["value"]


def listing_count_metric() -> Column:
    """Aggregate: every row, repeats and null prices included."""
    return F.count(F.lit(1))


def average_price_metric() -> Column:
    """Aggregate: mean of non-null prices; null when there is none."""
    return F.avg("price")


def high_risk_metric(strict: bool = False) -> Column:
    """Aggregate: rows :func:`filter_high_risk` keeps."""
    return F.count_if(is_strict_high_risk(_flags()) if strict else is_high_risk(_flags()))


def region_temperature_metric(gold: DataFrame, order_by: Sequence[str] = ("fsa", "avg_max_temp")) -> Column:
    """Aggregate: ``avg_max_temp`` of the first row in ``order_by`` (not a maximum), or 0
    when the table has no such column."""
    if "avg_max_temp" not in gold.columns:
        return F.lit(0.0)
    return first_in_order(F.col("avg_max_temp"), [F.col(c) for c in order_by]).cast("double")


def listing_count(gold: DataFrame) -> DataFrame:
    """One row: ``listings``, the number of rows."""
    return gold.agg(listing_count_metric().alias("listings"))


def average_price(gold: DataFrame) -> DataFrame:
    """One row: ``average_price``, the mean non-null price."""
    return gold.agg(average_price_metric().alias("average_price"))


def high_risk_count(gold: DataFrame, strict: bool = False) -> DataFrame:
    """One row: ``high_risk``, the number of high-risk rows."""
    return gold.agg(high_risk_metric(strict).alias("high_risk"))


def region_temperature(gold: DataFrame, order_by: Sequence[str] = ("fsa", "avg_max_temp")) -> DataFrame:
    """One row: ``region_temperature`` of the first row in ``order_by``."""
    return gold.agg(region_temperature_metric(gold, order_by).alias("region_temperature"))


def summary_metrics(gold: DataFrame, order_by: Sequence[str] = ("fsa", "avg_max_temp")) -> DataFrame:
    """The four headline metrics as one row, over the whole table, in one aggregation.

    ``listing_count`` counts every row; ``average_price`` ignores null prices;
    ``high_risk_count`` counts :func:`filter_high_risk` rows; ``region_temperature`` is the
    ``avg_max_temp`` of the first row in ``order_by`` (not a maximum), or 0 when gold has no
    such column.
    """
    return gold.agg(
        listing_count_metric().alias("listing_count"),
        average_price_metric().alias("average_price"),
        high_risk_metric().alias("high_risk_count"),
        region_temperature_metric(gold, order_by).alias("region_temperature"),
    )


def format_metrics(metrics: DataFrame) -> DataFrame:
    """Display text: ``$1,234`` for the mean price and ``12.3°C`` for the temperature."""
    return metrics.select(
        money_text(F.col("average_price")).alias("average_price_text"),
        celsius_text(F.col("region_temperature")).alias("region_temperature_text"),
    )


def preview(df: DataFrame, columns: Sequence[str], order_by: Sequence[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in ``order_by`` (ascending, nulls first), as ``columns``.

    Spark runs this as a per-task top-``n`` followed by a merge of ``n`` rows per task.
    """
    order = [F.col(c).asc_nulls_first() for c in order_by]
    return df.orderBy(*order).limit(n).select(*columns)


def flag_value_counts(gold: DataFrame) -> DataFrame:
    """Rows per distinct flag value, compared exactly; null is a value of its own."""
    return gold.groupBy("climate_red_flags").agg(F.count(F.lit(1)).alias("listings"))


def risk_label_counts(gold: DataFrame) -> DataFrame:
    """Rows carrying each label, counting a row once per label.

    Error and null flags are skipped; sentinels such as ``Clean`` count as labels.
    """
    labelled = gold.where(_flags().isNotNull() & ~_flags().startswith("Error:"))
    labels = labelled.select(F.explode(F.array_distinct(flag_labels(_flags()))).alias("label"))
    return labels.groupBy("label").agg(F.count(F.lit(1)).alias("listings"))


def high_risk_by_region(gold: DataFrame) -> DataFrame:
    """Per area: rows, high-risk rows and mean price."""
    return gold.groupBy("fsa").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_if(is_high_risk(_flags())).alias("high_risk"),
        F.avg("price").alias("average_price"),
    )


def gold_quality(
    gold: DataFrame,
    required: Sequence[str] = REQUIRED_GOLD_COLUMNS,
    max_error_rate: float = 0.5,
) -> DataFrame:
    """One-row quality report: required columns present and errors strictly below the rate.

    An error is a flag containing ``Error`` (case-sensitive); an empty table fails.
    """
    has_required = all(c in gold.columns for c in required)
    errors = F.count_if(_flags().contains("Error")) if "climate_red_flags" in gold.columns else F.lit(0)
    report = gold.agg(F.count(F.lit(1)).alias("rows"), errors.cast("bigint").alias("error_rows"))
    return report.select(
        F.lit(has_required).alias("has_required"),
        "rows",
        "error_rows",
        (
            F.lit(has_required)
            & (F.col("rows") > 0)
            & (F.col("error_rows") < F.col("rows") * F.lit(max_error_rate))
        ).alias("passed"),
    )
