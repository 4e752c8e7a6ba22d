"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HASH_RANGE = 1 << 30


def held_out(id_col: str, parts: int, part: int) -> Column:
    """Whether a row is left out of fitting: the CRC-32 of its id as text falls in one part."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % parts == part, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, size: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """About ``size`` labelled documents as ``(place, text, label)``, all if there are fewer.

    ``labels`` has columns ``id_col`` and ``label``; null ones are ignored, and a document that is
    labelled twice counts with the higher label. Rows are picked by a hash of their id, so the
    choice doesn't depend on order or partitions. ``place`` is a second such hash, to sort by.
    """
    known = labels.select(F.col(id_col).alias("sample_id"), "label").dropna().groupBy("sample_id").agg(F.max("label").alias("label"))
    share = min(1.0, size / max(1, known.count()))
    picked = known.where(F.pmod(F.xxhash64("sample_id"), F.lit(HASH_RANGE)) < int(share * HASH_RANGE))
    texts = docs.select(F.col(id_col).alias("sample_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    # the picked ids are few by the bound above, so they go to the documents and not the reverse
    sample = texts.join(F.broadcast(picked), "sample_id")
    return sample.select(F.xxhash64(F.lit("place"), "sample_id").alias("place"), "text", "label")
