"""From raw documents to training tokens, one stage after the other.

Each stage takes what the one before kept, as Parquet. All but the last return the columns of
the documents table and ``row_key``. The first one gives each row a key of its own, by which the
others drop rows, since ids may be missing or occur twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_risk.llm import bpe, decontaminate, exact_dedup, jobs, quality, simhash
from listing_risk.session import new_work_dir
from listing_risk.sources.tables import read_table


def with_row_keys(docs: DataFrame) -> DataFrame:
    """Add ``row_key``, which differs for all rows. It holds once the result is stored."""
    return docs.withColumn("row_key", F.monotonically_increasing_id())


def without(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The documents whose ``row_key`` isn't among ``keys``."""
    return docs.join(keys.distinct(), "row_key", "left_anti").select(docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier finds more likely bad than good."""
    return with_row_keys(docs.where(quality.quality_score(F.col("text"), jobs.learned_quality(spark, sf_dir)) >= 0.5))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group with the same text: the one with the largest id, if any has one."""
    ranked = docs.select(F.struct("doc_id", "row_key").alias("rank"), "text")
    return without(docs, exact_dedup.exact_duplicates(ranked, id_col="rank").where("NOT kept").select("doc_id.row_key"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates; those without an id come last."""
    ranked = docs.select(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "row_key").alias("rank"), "text")
    found = simhash.near_duplicates(ranked, id_col="rank", shingle_words=3, max_distance=3)
    return without(docs, found.where("doc_id.row_key <> component_id.row_key").select("doc_id.row_key"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of benchmark items."""
    found = decontaminate.find_contamination(docs, read_table(spark, sf_dir, "benchmark"), id_col="row_key")
    return without(docs, found.select(F.col("doc_id").alias("row_key")))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text, and check that its ids decode to the same bytes."""
    encoded = docs.select("doc_id", "lang", "source", bpe.encode_checked(F.col("text"), jobs.read_vocabulary()).alias("encoded"))
    return encoded.select("doc_id", "lang", "source", "encoded.ids", F.size("encoded.ids").alias("n_tokens"), "encoded.decodes_back")


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact dedup", drop_exact_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("byte-level BPE", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each one's result is stored and read again."""
    folder = new_work_dir(spark, "corpus_pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
