"""Text helpers with Python's notion of white space, expressed as JVM-side regexes.

Spark's ``trim`` removes only the ASCII space, and ``\\s`` in a Java regex is ASCII unless asked
otherwise, so the white-space class is spelled out. It is the set of characters for which
Python's ``str.isspace()`` is true, and it is valid in both Java and RE2 syntax.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.isspace() treats as white space.
WHITESPACE = (
    r"[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

NOT_WHITESPACE = WHITESPACE.replace("[", "[^", 1)

# Leading or trailing white space, for regexp_replace.
EDGE_WHITESPACE = rf"\A{WHITESPACE}+|{WHITESPACE}+\z"

# A letter, digit or underscore: what may not touch a word boundary.
WORD_CHAR = r"[\p{L}\p{N}_]"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space, Unicode spaces included, as ``str.strip()``."""
    return F.regexp_replace(col, EDGE_WHITESPACE, "")


def first_line(col: Column) -> Column:
    """The text before the first newline, or the whole text when it has none."""
    return F.substring_index(col, "\n", 1)


def flatten_newlines(col: Column) -> Column:
    """Replace each newline with one space, without collapsing runs or trimming ends."""
    return F.translate(col, "\n", " ")


def literal_pattern(text: str) -> str:
    """A regex matching ``text`` literally, in a form both Java and RE2 accept."""
    return "".join(ch if ch.isalnum() or ch == " " else f"\\x{{{ord(ch):X}}}" for ch in text)


def iso_local_text(ts: Column) -> Column:
    """ISO-8601 text of a local timestamp: ``yyyy-MM-ddTHH:mm:ss`` plus ``.ffffff`` unless zero.

    This is the format of Python's ``datetime.isoformat()`` for a naive time.
    """
    whole = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    fraction = F.date_format(ts, "SSSSSS")
    return F.when(ts.isNull(), F.lit(None)).otherwise(
        F.concat(whole, F.when(fraction != "000000", F.concat(F.lit("."), fraction)).otherwise(""))
    )


def iso_text_literal(at: datetime) -> Column:
    """A supplied run time as the same ISO-8601 text, computed once on the driver."""
    return F.lit(at.replace(tzinfo=None).isoformat())
