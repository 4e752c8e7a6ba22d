"""Exact duplicates by a tree merge of sorted digest runs, in DataFrame operations only.

Every input partition is a run: its documents' digests in order, one entry per text. In each
round ``fan_in`` neighbouring runs become one. Spark sorts their entries by digest, and of the
entries of one text the one with the wanted id stays, with the copies counted so far. A group
at any level thus has at most ``fan_in`` entries, however often a text occurs.

Runs are ordered by a 64-bit digest. Entries count as the same text only when their SHA-256
and byte length agree as well, which is checked at every level.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listing_risk.llm.storage import kept

TEXT_KEYS = ["digest", "sha256", "n_bytes"]


def merge_runs(entries: DataFrame, fan_in: int, keep_largest: bool = True) -> DataFrame:
    """One round: every ``fan_in`` neighbouring runs become one run with one entry per text."""
    text = Window.partitionBy("run", *TEXT_KEYS)
    best = F.col("keep_id").desc_nulls_last() if keep_largest else F.col("keep_id").asc_nulls_last()
    return (
        entries.withColumn("run", F.floor(F.col("run") / fan_in))
        .withColumn("place", F.row_number().over(text.orderBy(best)))
        .withColumn("group_size", F.sum("group_size").over(text))
        .where("place = 1")
        .drop("place")
    )


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep_largest: bool = True,
    runs: int = 512,
    fan_in: int = 8,
) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when their bytes are; a null text equals the empty one. Of equal texts the
    row with the largest id stays (the smallest with ``keep_largest=False``). A row without an
    id is kept only if no row of its group has one. An empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = kept(
        docs.select(F.col(id_col).alias("doc_id"), text.alias("text")).select(
            "doc_id",
            F.xxhash64("text").alias("digest"),
            F.unhex(F.sha2("text", 256)).alias("sha256"),
            F.octet_length("text").alias("n_bytes"),
            (F.spark_partition_id() % runs).cast("long").alias("run"),
        )
    )
    best = F.max("doc_id") if keep_largest else F.min("doc_id")
    leaves = rows.groupBy("run", *TEXT_KEYS).agg(best.alias("keep_id"), F.count("*").alias("group_size"))
    merged, left = leaves, runs
    while left > 1:
        merged, left = merge_runs(merged, fan_in, keep_largest), -(-left // fan_in)
    # Back down the tree: first to each run's own entry, then to its rows, so that no join key
    # has more rows than one run has copies.
    answers = leaves.select("run", *TEXT_KEYS).join(merged.drop("run"), TEXT_KEYS)
    return rows.join(answers, ["run", *TEXT_KEYS]).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("sha256")).alias("text_sha256"),
    )
