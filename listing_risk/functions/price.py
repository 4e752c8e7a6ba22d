"""Display price to a 32-bit integer price."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# After removing '$' and ',': optional blanks, optional sign, digits, an optional fraction,
# optional blanks. Group 1 is the whole-number part.
PRICE_PATTERN = r"^[ \t]*([+-]?[0-9]+)(?:\.[0-9]*)?[ \t]*\z"


def clean_price(price_str: Column) -> Column:
    """Integer price from display text, or null where it does not parse or fit in 32 bits.

    ``$1,234.56`` gives 1234 (the fraction is dropped, not rounded); rentals such as
    ``$2,500/Monthly``, empty text and amounts beyond the 32-bit range give null. ``try_cast``
    makes the result independent of the session's ANSI setting.
    """
    digits = F.regexp_extract(F.translate(price_str, "$,", ""), PRICE_PATTERN, 1)
    return digits.try_cast("int")


def clean_price_strict(price_str: Column) -> Column:
    """As :func:`clean_price`, but fail the job on the first non-null price that does not parse."""
    price = clean_price(price_str)
    return F.when(
        price_str.isNotNull() & price.isNull(),
        F.raise_error(F.concat(F.lit("price does not parse as a 32-bit integer: "), price_str)),
    ).otherwise(price)
