"""Language identification by rank-order profiles of character n-grams.

A profile is the list of a language's most frequent n-grams (one to three characters), most
frequent first. A document gets such a list of its own, and the language whose list differs
least wins: the distance adds up how far each of the document's n-grams is out of place, and
an n-gram that a profile lacks counts as far away as can be.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listing_risk.llm.samples import HASH_RANGE

UNKNOWN = "und"
PROFILE_SIZE = 300
SPACE = 32


@cache
def letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(point).isalpha() for point in range(0x110000)), bool, 0x110000)


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The different n-grams of a text's lower-cased words, packed in 64 bits, and their counts.

    Everything that isn't a letter separates words; a space stands before and after each word.
    """
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    points = np.where(letters()[points], points, SPACE).astype(np.uint64)
    points = np.concatenate([[np.uint64(SPACE)], points, [np.uint64(SPACE)]])
    points = points[np.append(True, (points[1:] != SPACE) | (points[:-1] != SPACE))]
    if len(points) < 3:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    pairs = points[:-1] << np.uint64(21) | points[1:]
    triples = pairs[:-1] << np.uint64(21) | points[2:]
    return np.unique(np.concatenate([points[points != SPACE], pairs, triples]), return_counts=True)


def profile(ngrams: np.ndarray, counts: np.ndarray, size: int = PROFILE_SIZE) -> np.ndarray:
    """The most frequent n-grams in order; equally frequent ones by their packed value."""
    return ngrams[np.lexsort((ngrams, -counts))][:size]


def fit_profiles(
    docs: DataFrame, lang_col: str = "lang", id_col: str = "doc_id", text_col: str = "text", docs_per_language: int = 1_000
) -> dict[str, np.ndarray]:
    """A profile for every language in ``lang_col``, from about ``docs_per_language`` documents each.

    The documents are picked by a hash of their id. Rows without a language, id or text are left out.
    Profiles come back to the caller; there is one of fixed size for each language.
    """
    known = docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
    # one row for each language, as there is a profile for each
    sizes = known.groupBy("lang").agg(F.count(F.lit(1)).alias("docs"))
    share = F.pmod(F.xxhash64("id"), F.lit(HASH_RANGE)) / HASH_RANGE
    sample = known.join(F.broadcast(sizes), "lang").where(share * F.col("docs") < docs_per_language)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                ngrams, counts = ngram_counts(text)
                columns = [pa.array([lang] * len(ngrams), pa.string()), pa.array(ngrams.view(np.int64)), pa.array(counts)]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "ngram", "n"])

    totals = sample.select("lang", "text").mapInArrow(count, "lang string, ngram long, n long").groupBy("lang", "ngram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "ngram"))
    top = totals.withColumn("place", place).where(F.col("place") <= PROFILE_SIZE)
    found: dict[str, list] = {}
    for row in top.orderBy("lang", "place").collect():
        found.setdefault(row.lang, []).append(row.ngram)
    return {lang: np.array(ngrams, np.int64).view(np.uint64) for lang, ngrams in found.items()}


def identify_language(text: Column, profiles: dict[str, np.ndarray]) -> Column:
    """``struct<lang, score>`` for each whole text.

    The score is 1 for a list that equals the profile's and 0 for one that shares nothing with it. Of
    equally near languages the first by name wins. A text that is null or has no letter is ``und``
    with score 0, as is every text if there are no profiles.
    """
    names = sorted(profiles)
    ngrams = np.unique(np.concatenate([np.empty(0, np.uint64), *profiles.values()]))
    places = np.full((len(names), len(ngrams) + 1), -1)
    for row, name in enumerate(names):
        places[row, np.searchsorted(ngrams, profiles[name])] = np.arange(len(profiles[name]))

    def nearest(text: str | None) -> tuple[str, float]:
        own = profile(*ngram_counts(text or "")) if names else ()
        if not len(own):
            return UNKNOWN, 0.0
        at = np.minimum(np.searchsorted(ngrams, own), len(ngrams) - 1)
        theirs = places[:, np.where(ngrams[at] == own, at, len(ngrams))]
        apart = np.where(theirs < 0, PROFILE_SIZE, np.abs(theirs - np.arange(len(own)))).sum(axis=1)
        best = int(apart.argmin())
        return names[best], 1 - float(apart[best]) / (PROFILE_SIZE * len(own))

    @F.arrow_udf("lang string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        found = [nearest(text) for text in texts.to_pylist()]
        columns = [pa.array([lang for lang, _ in found], pa.string()), pa.array([score for _, score in found], pa.float64())]
        return pa.StructArray.from_arrays(columns, ["lang", "score"])

    # so marked, Spark scores each text once however many fields are read
    return identify.asNondeterministic()(text)
