"""A quality classifier: logistic regression over hashed word n-grams.

The model is fitted with follow-the-regularised-leader updates, one document after the other:
each weight has its own step size and stays exactly zero until its evidence outweighs the
penalty. A score is the sparse dot product of these weights with a text's n-gram shares.

N-grams (one and two words) are taken over the words as written and over their shapes, and a
word that repeats the one before it gives a feature of its own, whatever the word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listing_risk.llm.samples import labelled_sample
from listing_risk.llm.words import ShapedWordCodes, shaped_codes

BUCKET_BITS = 20
MIX = np.uint64(0x9E3779B97F4A7C15)
SCALE = 10.0


def bucket(codes: np.ndarray) -> np.ndarray:
    return ((codes * MIX) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)


def ngram_buckets(text: str, codes: ShapedWordCodes) -> np.ndarray:
    """The buckets of all n-grams of a text; the first bucket alone if it has no words."""
    words = text.split()
    if not words:
        return np.zeros(1, np.int32)
    both = np.fromiter(map(codes.__getitem__, words), np.uint64, len(words))
    word, shape = both >> np.uint64(32), (both & np.uint64(0xFFFFFFFF)) | np.uint64(1 << 40)
    word_pair = np.where(word[1:] == word[:-1], np.uint64(3), word[1:] * MIX + word[:-1])
    shape_pair = shape[1:] * MIX + shape[:-1]
    return bucket(np.concatenate([word, shape, word_pair, shape_pair]))


def fit_ftrl(
    rows: Iterator[tuple[np.ndarray, np.ndarray, float]], alpha: float = 0.3, beta: float = 1.0, l1: float = 0.3, l2: float = 0.01
) -> np.ndarray:
    """Weights by bucket, and the bias at the end, from (buckets, values, label) rows."""
    size = (1 << BUCKET_BITS) + 1
    pull, seen = np.zeros(size), np.zeros(size)
    for at, x, label in rows:
        at, x = np.append(at, size - 1), np.append(x, 1.0)
        z, n = pull[at], seen[at]
        weight = np.where(np.abs(z) > l1, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2), 0.0)
        gradient = (1 / (1 + np.exp(-np.clip(weight @ x, -30, 30))) - label) * x
        pull[at] = z + gradient - (np.sqrt(n + gradient**2) - np.sqrt(n)) / alpha * weight
        seen[at] = n + gradient**2
    return np.where(np.abs(pull) > l1, (np.sign(pull) * l1 - pull) / ((beta + np.sqrt(seen)) / alpha + l2), 0.0)


def fit_quality(
    docs: DataFrame, labels: DataFrame, sample_rows: int = 12_000, passes: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> np.ndarray:
    """Weights learned from about ``sample_rows`` labelled documents (``labels``: id and ``label``, 0 or 1).

    The bound keeps learning in one task of known size. Without any label every score is 0.5.
    """

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = shaped_codes()
        for batch in batches:
            counted = [np.unique(ngram_buckets(text, codes), return_counts=True) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_pydict(
                {
                    "place": batch.column("place"),
                    "label": batch.column("label"),
                    "at": pa.array([at for at, _ in counted], pa.list_(pa.int32())),
                    "x": pa.array([(SCALE * n / n.sum()).astype(np.float32) for _, n in counted], pa.list_(pa.float32())),
                }
            )

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [
            row
            for batch in batches
            for row in zip(*(batch.column(c).to_numpy(zero_copy_only=False) for c in ("at", "x", "label")))
        ]
        weights = fit_ftrl(row for _ in range(passes) for row in rows)
        yield pa.RecordBatch.from_pydict({"weights": [weights.astype(np.float32).tobytes()]})

    sample = labelled_sample(docs, labels.withColumn("label", F.col("label").cast("double")), sample_rows, id_col, text_col)
    vectors = sample.mapInArrow(features, "place long, label double, at array<int>, x array<float>")
    model = vectors.repartition(1).sortWithinPartitions("place").mapInArrow(learn, "weights binary").first()
    return np.frombuffer(bytes(model.weights), np.float32) if model else np.zeros((1 << BUCKET_BITS) + 1, np.float32)


def quality_score(text: Column, weights: np.ndarray) -> Column:
    """How likely each whole text is good, from 0 to 1; a null text is scored as the empty one."""
    shared = weights.tobytes()

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        codes, w = shaped_codes(), np.frombuffer(shared, np.float32)
        sums = [w[-1] + SCALE * w[ngram_buckets(text or "", codes)].mean(dtype=np.float64) for text in (text.as_py() for text in texts)]
        return pa.array(1 / (1 + np.exp(-np.clip(np.array(sums, float), -30, 30))), pa.float64())

    return score(text)


