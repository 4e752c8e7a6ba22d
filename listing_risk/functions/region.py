"""Region keys from addresses: the scraper's address token and the real postal area (FSA)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from listing_risk.functions.text import NOT_WHITESPACE, WORD_CHAR

# The region a single-town build pins listings and observations to.
DEFAULT_REGION = "N3C"

# A Canadian postal code, optionally spaced, not touching a letter, digit or underscore.
# Group 1 is its forward sortation area (FSA).
POSTAL_CODE_PATTERN = rf"(?<!{WORD_CHAR})([A-Z][0-9][A-Z]) ?[0-9][A-Z][0-9](?!{WORD_CHAR})"

# What an FSA looks like; at most 26 * 10 * 26 = 6,760 distinct values exist.
FSA_PATTERN = r"^[A-Z][0-9][A-Z]\z"

MAX_FSA_VALUES = 26 * 10 * 26


def address_token(address: Column) -> Column:
    """The third-from-last white-space token when there are more than three, else ``Unknown``."""
    tokens = F.regexp_extract_all(address, F.lit(f"{NOT_WHITESPACE}+"), F.lit(0))
    return (
        F.when(address.isNull(), F.lit(None))
        .when(F.size(tokens) > 3, F.element_at(tokens, -3))
        .otherwise(F.lit("Unknown"))
    )


def postal_fsa(address: Column) -> Column:
    """The first three characters of the first postal code in the upper-cased address, or null."""
    return F.nullif(F.regexp_extract(F.upper(address), POSTAL_CODE_PATTERN, 1), F.lit(""))


def is_fsa(col: Column) -> Column:
    """True when the value has the shape of an FSA, the only values a postal area can take."""
    return col.rlike(FSA_PATTERN)
