"""Risk flags: description gating, the built-in lexicon, and predicates over stored flags."""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from listing_risk.functions.text import WORD_CHAR, strip_ws

# Flag value for a description too short to judge.
NOT_APPLICABLE = "N/A"

# Flag value when no risk is found.
CLEAN = "Clean"

# Descriptions shorter than this many characters, counted untrimmed, never reach a model.
MIN_DESCRIPTION_CHARS = 20

REGEX_SYNTAX = re.compile(r"[\\^$.|?*+()\[\]{}]")


class LexiconEntry(NamedTuple):
    """A risk label, the lower-case regex term that signals it, and optionally the literal texts
    one of which every match contains."""

    label: str
    term: str
    whole_word: bool = False
    needles: tuple[str, ...] = ()

    def pattern(self) -> str:
        """Java regex: the term must start a word, and end one too when ``whole_word``."""
        end = f"(?!{WORD_CHAR})" if self.whole_word else ""
        return f"(?<!{WORD_CHAR})(?:{self.term}){end}"

    def matches(self, lowered: Column) -> Column:
        """True when the lower-cased text holds the term. If literal texts are known, a plain
        substring test runs first, so the regex only scans the few texts that contain one."""
        literal = not REGEX_SYNTAX.search(self.term)
        needles = self.needles or ((self.term,) if literal else ())
        if not needles:
            return lowered.rlike(self.pattern())
        present = F.lit(False)
        for needle in needles:
            present = present | lowered.contains(needle)
        return present & lowered.rlike(self.pattern())


# The built-in risk labels in output order, each with the lower-case term that signals it;
# "mou?ld" accepts both spellings.
DEFAULT_LEXICON = (
    LexiconEntry("Mold", "mou?ld", needles=("mold", "mould")),
    LexiconEntry("Basement Leaks", "basement leak"),
    LexiconEntry("Flood Zone", "flood zone"),
    LexiconEntry("Water Damage", "water damage"),
    LexiconEntry("As-is", "as-is", whole_word=True),
)

# Substrings that make the dashboard treat a flag as low risk, compared lower-cased.
LOW_RISK_MARKERS = ("clean", "none", "n/a")

# Stored flag values that are sentinels rather than label lists, compared lower-cased.
SENTINELS = ("clean", "none", "n/a")

ERROR_PREFIX = "Error:"


def is_gated(description: Column, min_chars: int = MIN_DESCRIPTION_CHARS) -> Column:
    """True for null descriptions and those shorter than ``min_chars`` characters."""
    return description.isNull() | (F.length(description) < min_chars)


def gate_flag(description: Column, min_chars: int = MIN_DESCRIPTION_CHARS) -> Column:
    """``N/A`` for gated descriptions, null for those a tagger should look at."""
    return F.when(is_gated(description, min_chars), F.lit(NOT_APPLICABLE))


def lexicon_labels(
    description: Column, lexicon: Sequence[LexiconEntry] = DEFAULT_LEXICON
) -> Column:
    """Matched labels joined by ``', '`` in lexicon order, or ``Clean`` when none match."""
    lowered = F.lower(description)
    hits = [F.when(entry.matches(lowered), F.lit(entry.label)) for entry in lexicon]
    return F.coalesce(F.nullif(F.concat_ws(", ", *hits), F.lit("")), F.lit(CLEAN))


def tag_flags(
    description: Column,
    lexicon: Sequence[LexiconEntry] = DEFAULT_LEXICON,
    min_chars: int = MIN_DESCRIPTION_CHARS,
) -> Column:
    """The lexicon flag of a description: ``N/A`` when gated, else its labels or ``Clean``."""
    return F.coalesce(gate_flag(description, min_chars), lexicon_labels(description, lexicon))


def is_high_risk(flags: Column, markers: Sequence[str] = LOW_RISK_MARKERS) -> Column:
    """The dashboard's test: null, or containing none of the markers in any case."""
    lowered = F.lower(flags)
    low = F.lit(False)
    for marker in markers:
        low = low | lowered.contains(marker)
    return flags.isNull() | ~low


def is_strict_high_risk(flags: Column, sentinels: Sequence[str] = SENTINELS) -> Column:
    """A real label list: not null, empty, an error, or a sentinel once white space is stripped."""
    stripped = strip_ws(flags)
    return F.coalesce(
        (stripped != "")
        & ~stripped.startswith(ERROR_PREFIX)
        & ~F.lower(stripped).isin(*sentinels),
        F.lit(False),
    )


def flag_labels(flags: Column) -> Column:
    """The comma-separated pieces of a flag, white space stripped, empty pieces dropped."""
    return F.filter(F.transform(F.split(flags, ","), strip_ws), lambda piece: piece != "")


def search_mask(flags: Column, pattern: str, regex: bool = True) -> Column | None:
    """Case-insensitive search of flags; ``None`` (no filter) for an empty pattern.

    With ``regex`` the pattern is a Java regular expression with Unicode case folding;
    otherwise it is a plain substring. Null flags never match.
    """
    if pattern == "":
        return None
    if regex:
        hit = flags.rlike(f"(?iu){pattern}")
    else:
        hit = F.lower(flags).contains(pattern.lower())
    return F.coalesce(hit, F.lit(False))
