"""Recognising one property under different spellings of its address.

Two spellings can only belong together if their postal codes and all other numbers agree, so only
such addresses are compared. What is left of them, mostly street and town, is compared by edit
distance, short forms like ``St`` counting as what they stand for.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listing_risk.functions.region import POSTAL_CODE_PATTERN

#: Street types and provinces that addresses write short.
WRITTEN_OUT = {
    "st": "street", "ave": "avenue", "rd": "road", "dr": "drive", "blvd": "boulevard", "boul": "boulevard", "crt": "court", "ct": "court",
    "cres": "crescent", "pl": "place", "ln": "lane", "hwy": "highway", "pkwy": "parkway", "sq": "square", "terr": "terrace", "cir": "circle",
    "ab": "alberta", "bc": "british columbia", "mb": "manitoba", "nb": "new brunswick", "nl": "newfoundland and labrador", "ns": "nova scotia",
    "nt": "northwest territories", "nu": "nunavut", "on": "ontario", "pe": "prince edward island", "qc": "québec", "quebec": "québec",
    "sk": "saskatchewan", "yt": "yukon",
}

#: Words that say nothing about which property is meant.
LEFT_OUT = ("unit", "apt", "suite", "canada")

#: Edits by which two spellings of one street and town may differ.
MAX_EDITS = 2


def postal_code(address: Column) -> Column:
    """The first postal code in upper case without a space, or null."""
    found = F.regexp_extract(F.upper(address), POSTAL_CODE_PATTERN, 0)
    return F.nullif(F.replace(found, F.lit(" "), F.lit("")), F.lit(""))


def address_words(address: Column) -> Column:
    """The words of street and town in small letters, without numbers and postal code."""
    plain = F.lower(F.regexp_replace(F.upper(address), POSTAL_CODE_PATTERN, " "))
    return F.array_join(F.filter(F.split(plain, r"[^\p{L}]+"), lambda word: (word != "") & ~word.isin(*LEFT_OUT)), " ")


def edits(one: str, other: str) -> int:
    """How many letters must be added, dropped or replaced to turn one text into the other."""
    row = [*range(len(other) + 1)]
    for place, letter in enumerate(one, 1):
        above, row = row, [place]
        for column, match in enumerate(other):
            row.append(min(above[column] + (letter != match), above[column + 1] + 1, row[column] + 1))
    return row[-1]


def spelling_edits(one: str, other: str) -> int:
    """The edits between two spellings, where a short form may stand for its long one.

    Word by word, the closer of the short and the long forms counts; only where the number of words
    differs are the spellings compared as a whole.
    """
    words, other_words = one.split(), other.split()
    if len(words) != len(other_words):
        return edits(*(" ".join(WRITTEN_OUT.get(word, word) for word in part) for part in (words, other_words)))
    pairs = ((a, b) for a, b in zip(words, other_words) if a != b)
    return sum(min(edits(a, b), edits(WRITTEN_OUT.get(a, a), WRITTEN_OUT.get(b, b))) for a, b in pairs)


def group_spellings(spellings: list[str], most: int) -> list[str]:
    """For each spelling, the first one of its group; a chain of small differences makes one group."""
    groups = [*range(len(spellings))]
    for place, one in enumerate(spellings):
        for other in range(place):
            if groups[place] != groups[other] and spelling_edits(one, spellings[other]) <= most:
                low, high = sorted((groups[place], groups[other]))
                groups = [low if group == high else group for group in groups]
    return [spellings[group] for group in groups]


def link_addresses(addresses: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """``(address, property_id)`` for each different non-null ``address``.

    Addresses of one property share an id. Those without a postal code are properties of their own.
    Only different spellings with the same postal code and numbers meet in a group, never repeated
    listings, so groups stay small however often a property is listed.
    """
    numbers = F.regexp_extract_all(F.regexp_replace(F.upper("address"), POSTAL_CODE_PATTERN, " "), F.lit("([0-9]+)"))
    parts = addresses.select("address").where("address IS NOT NULL").distinct().select(
        "address", postal_code(F.col("address")).alias("code"), F.array_join(numbers, " ").alias("numbers"), address_words(F.col("address")).alias("words")
    )
    coded = parts.where("code IS NOT NULL")
    alike = coded.groupBy("code", "numbers").agg(F.array_sort(F.collect_set("words")).alias("spellings"))

    @F.arrow_udf("array<string>")
    def first_of_group(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in batches:
            yield pa.array([group_spellings(spellings, max_edits) for spellings in lists.to_pylist()], pa.list_(pa.string()))

    several = alike.where(F.size("spellings") > 1)
    pairs = F.explode(F.arrays_zip("spellings", first_of_group("spellings").alias("first")))
    linked = several.select("code", "numbers", pairs.alias("pair")).select("code", "numbers", F.col("pair.spellings").alias("words"), F.col("pair.first").alias("first"))
    named = coded.join(linked, ["code", "numbers", "words"], "left")
    property_id = F.concat_ws("|", "code", "numbers", F.coalesce("first", "words"))
    alone = parts.where("code IS NULL").select("address", F.concat(F.lit("|"), "address").alias("property_id"))
    return named.select("address", property_id.alias("property_id")).union(alone)
