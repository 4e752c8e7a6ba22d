"""Corpus operators applied to a folder of tables, in the form ``job(spark, tables_dir)``."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_risk.llm import (
    bpe,
    decontaminate,
    exact_dedup,
    hard_negatives,
    language,
    quality,
    ranked_search,
    repeats,
    samples,
    secret_scan,
    simhash,
    stream_bpe,
    toxicity,
)
from listing_risk.sources.tables import read_table

RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"


def read_vocabulary(tokenizer_dir: str | None = None) -> bytes:
    """The rank file in a folder of tokenizers, by default the one that TOKENIZER_DIR names."""
    return bpe.read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))


def encode_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of every document's ids and of the bytes decoded from them."""
    ranks = read_vocabulary(tokenizer_dir)

    @F.arrow_udf("ids_sha256 string, decoded_sha256 string")
    def digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in bpe.in_slices(batches):
            of_ids, of_text = [], []
            for ids in bpe.id_arrays(lists):
                of_ids.append(sha256(ids.astype("<u4").tobytes()).hexdigest())
                of_text.append(sha256(bpe.decode_ids(ids, ranks)).hexdigest())
            yield pa.StructArray.from_arrays([pa.array(of_ids, pa.string()), pa.array(of_text, pa.string())], ["ids_sha256", "decoded_sha256"])

    encoded = read_table(spark, tables_dir, "documents").select("doc_id", bpe.encode(F.col("text"), ranks).alias("ids"))
    digested = encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), digests.asNondeterministic()("ids").alias("digests"))
    return digested.select("doc_id", "n_tokens", "digests.*")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items, with the items."""
    return decontaminate.find_contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents have the same text, and which one of each group stays."""
    return exact_dedup.exact_duplicates(read_table(spark, tables_dir, "documents"))


def learned_quality(spark: SparkSession, tables_dir: str) -> np.ndarray:
    """Quality weights from the labelled documents, without the third that is held out."""
    labels = read_table(spark, tables_dir, "labels").where(~samples.held_out("doc_id", parts=3, part=1))
    return quality.fit_quality(read_table(spark, tables_dir, "documents"), labels.select("doc_id", F.col("quality").alias("label")))


def score_document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, learned from two thirds of the labelled ones."""
    score = quality.quality_score(F.col("text"), learned_quality(spark, tables_dir))
    held_out = samples.held_out("doc_id", parts=3, part=1)
    scored = read_table(spark, tables_dir, "documents").select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprints of all documents and the groups that near ones form."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=3, max_distance=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def score_document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = samples.held_out("doc_id", parts=4, part=2)
    labels = read_table(spark, tables_dir, "labels").where(~held_out).select("doc_id", F.col("toxic").alias("label"))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity_score(F.col("text"), toxicity.fit_toxicity(docs, labels)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def identify_document_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by profiles learned from three quarters of them."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = samples.held_out("doc_id", parts=4, part=2)
    found = language.identify_language(F.col("text"), language.fit_profiles(docs.where(~held_out)))
    guessed = docs.select("doc_id", held_out.alias("held_out"), found.alias("found"))
    return guessed.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def secrets_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document, and which of them only few sources have."""
    found = secret_scan.find_secrets(read_table(spark, tables_dir, "documents"), owner_col="source")

    def of_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return found.select(
        "doc_id",
        *(F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in secret_scan.BASE_KINDS),
        F.sha2(secret_scan.spans_text(of_kind(*secret_scan.BASE_KINDS)), 256).alias("base_sha256"),
        secret_scan.spans_text(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda span: span["live"])).cast("long").alias("n_live"),
    )


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that start earlier."""
    found = repeats.remove_repeats(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def mine_embedding_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives of every hundredth vector, ten for each of its five positives.

    One label in seven is made wrong first, so that some near neighbours count as negatives.
    """
    vectors = read_table(spark, tables_dir, "embeddings")
    mixed = vectors.withColumn("label", F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")))
    found = hard_negatives.mine_hard_negatives(mixed, F.col("vec_id") % 100 == 0, positives=5, negatives=10, percent=(30, 90))
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def search_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that best match each benchmark item."""
    index = ranked_search.build_index(read_table(spark, tables_dir, "documents"))
    return ranked_search.search(index, read_table(spark, tables_dir, "benchmark"), k=50)


def stream_encode_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of every document's ids and of the text decoded from them.

    Tokens go from the encoder through the decoder into the digests block by block, so a task never
    holds the ids of a whole long text.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        tokenizer = file.read()

    def digests(blocks: Iterable[np.ndarray], decode: Callable[[Iterable[np.ndarray]], Iterator[str]]) -> tuple[int, str, str]:
        of_ids, of_text, n_tokens = sha256(), sha256(), 0

        def counted() -> Iterator[np.ndarray]:
            nonlocal n_tokens
            for ids in blocks:
                if len(ids):
                    of_ids.update((b"," if n_tokens else b"") + ",".join(map(str, ids.tolist())).encode())
                    n_tokens += len(ids)
                    yield ids

        for text in decode(counted()):
            of_text.update(text.encode())
        return n_tokens, of_ids.hexdigest(), of_text.hexdigest()

    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = stream_bpe.encoder(tokenizer)
        for texts in bpe.in_slices(batches):
            rows = [digests(blocks, encoder.text_blocks) for blocks in encoder.stream([text or "" for text in texts.to_pylist()])]
            yield pa.StructArray.from_arrays([*map(pa.array, zip(*rows))], ["n_tokens", "ids_sha256", "decoded_sha256"])

    docs = read_table(spark, tables_dir, "documents")
    return docs.select("doc_id", encoded.asNondeterministic()("text").alias("encoded")).select("doc_id", "encoded.*")
