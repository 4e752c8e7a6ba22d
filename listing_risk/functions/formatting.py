"""Display text for dashboard metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def money_text(amount: Column) -> Column:
    """``$1,234``: rounded to a whole number with comma thousands separators; null stays null."""
    return F.concat(F.lit("$"), F.format_number(amount, 0))


def celsius_text(degrees: Column) -> Column:
    """``12.3°C``: one decimal place; null stays null."""
    return F.concat(F.format_number(degrees, 1), F.lit("°C"))
