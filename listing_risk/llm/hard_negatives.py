"""Hard negatives for training embeddings: rows of another label that score nearly as high as a positive.

Scores are inner products of whole-number vectors, so they and all ties are exact. Every row is
stored with its angles to a few reference directions. By the triangle inequality, the angle of two
vectors lies between the difference and the sum of their angles to any reference. Times the vectors' norms,
that bounds the score of an anchor with a whole window of rows with similar angles. Only windows
whose bounds overlap the scores in question are scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listing_risk.llm.storage import stored
from listing_risk.session import new_work_dir

#: Reference directions, and how many rows they are chosen from.
REFERENCES = 16
REFERENCE_SAMPLE = 1_000

#: Rows whose scores are bounded together.
WINDOW_ROWS = 256

#: Anchors that go through the rows together; the driver holds them and their positives.
ANCHORS_AT_ONCE = 4_000

#: Added to each bound, as a share of the product of the norms: far above any rounding error of angles and norms.
MARGIN = 1e-6

#: Rows with a norm from here on take no part, since their scores might not fit into 64 bits.
NORM_LIMIT = 2.0**31

#: Found rows that may wait before the worst are dropped.
WAITING = 500_000


def whole_vectors(lists: pa.ListArray, size: int, scale: int) -> np.ndarray:
    """One row a vector, each number times ``scale`` and rounded down; shorter vectors are filled up with zeros."""
    lengths = np.diff(lists.offsets.to_numpy())
    vectors = np.zeros((len(lists), size))
    vectors[np.arange(size) < lengths[:, None]] = np.floor(scale * lists.flatten().to_numpy(zero_copy_only=False).astype(float))
    return vectors


def angles(vectors: np.ndarray, norms: np.ndarray, references: np.ndarray) -> np.ndarray:
    """The angle of each vector with each reference; zero vectors count as having none."""
    return np.arccos(np.clip(vectors @ references.T / np.maximum(norms, 1)[:, None], -1, 1))


def choose_references(sample: np.ndarray) -> np.ndarray:
    """Directions of the sample that lie far apart: each next one is the farthest from those before."""
    norms = np.linalg.norm(sample, axis=1)
    directions = sample[norms > 0] / norms[norms > 0][:, None]
    chosen: list[int] = []
    nearest = np.full(len(directions), -1.0)
    while len(chosen) < min(REFERENCES, len(directions)):
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, directions @ directions[chosen[-1]])
    return directions[chosen]


def prepare(rows: DataFrame, anchor: Column, scale: int, id_col: str, vector_col: str, label_col: str) -> tuple[DataFrame, int]:
    """The rows that take part, stored as ``(id, label, anchor, vector, norm, angles)``, and the vectors' length."""
    sound = F.forall(vector_col, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    given = rows.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & sound).select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), F.coalesce(anchor, F.lit(False)).alias("anchor"), F.col(vector_col).cast("array<double>").alias("vector")
    )
    count, size = given.agg(F.count("*"), F.max(F.size("vector"))).first()
    size = size or 0
    parts = -(-count // REFERENCE_SAMPLE) or 1
    sample = given.where(F.pmod(F.xxhash64("id"), F.lit(parts)) == 0).select("vector").toArrow().column(0).combine_chunks()
    references = choose_references(whole_vectors(sample, size, scale))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = whole_vectors(batch.column("vector"), size, scale)
            norms = np.linalg.norm(vectors, axis=1)
            columns = {
                **{name: batch.column(name) for name in ("id", "label", "anchor")},
                "vector": pa.array([row.tobytes() for row in np.where(norms < NORM_LIMIT, vectors.T, 0).T.astype(np.int32)], pa.binary()),
                "norm": norms,
                "angles": pa.array([row.tobytes() for row in angles(vectors, norms, references)], pa.binary()),
            }
            yield pa.RecordBatch.from_pydict(columns).filter(pa.array(norms < NORM_LIMIT))

    measured = given.mapInArrow(measure, "id long, label long, anchor boolean, vector binary, norm double, angles binary")
    return stored(measured, "embedding_angles"), size


class Vectors:
    """Prepared rows as arrays."""

    def __init__(self, rows: pa.Table | pa.RecordBatch, size: int):
        self.ids, self.labels, self.norms = (rows.column(name).to_numpy(zero_copy_only=False) for name in ("id", "label", "norm"))
        self.vectors = np.frombuffer(b"".join(rows.column("vector").to_pylist()), np.int32).reshape(len(self.ids), size)
        self.angles = np.frombuffer(b"".join(rows.column("angles").to_pylist())).reshape(len(self.ids), -1) if len(self.ids) else np.empty((0, 0))

    def windows(self) -> Iterator[np.ndarray]:
        """The places of rows that are close to the same reference at similar angles, in windows."""
        nearest = self.angles.argmin(axis=1) if self.angles.size else np.zeros(len(self.ids), int)
        closest = self.angles.min(axis=1) if self.angles.size else nearest
        order = np.lexsort((closest, nearest))
        return (order[start : start + WINDOW_ROWS] for start in range(0, len(order), WINDOW_ROWS))

    def score_bounds(self, others: Vectors, window: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and the greatest score that each row can have with those of a window of ``others``."""
        low, high = others.angles[window].min(axis=0), others.angles[window].max(axis=0)
        apart = np.maximum(low - self.angles, self.angles - high).max(axis=1, initial=0)
        together = np.minimum(self.angles + high, 2 * np.pi - self.angles - low).min(axis=1, initial=np.pi)
        norms = np.array([others.norms[window].min(), others.norms[window].max()])
        margin = MARGIN * self.norms * norms[1] + 1
        least = (np.cos(np.maximum(together, apart))[:, None] * norms).min(axis=1) * self.norms - margin
        greatest = (np.cos(apart)[:, None] * norms).max(axis=1) * self.norms + margin
        return least, greatest

    def scores(self, places: np.ndarray, others: Vectors, window: np.ndarray) -> np.ndarray:
        """The exact scores of some rows with a window of others, in the fastest type that holds them."""
        largest = self.norms.max() * others.norms.max()
        kind = np.float32 if largest < 2**24 else np.float64 if largest < 2**53 else np.int64
        return (self.vectors[places].astype(kind) @ others.vectors[window].astype(kind).T).astype(np.int64)


@dataclass
class Searches:
    """What to look for: each search has an anchor, by its place, and the scores from ``low`` to ``high`` that count."""

    anchors: np.ndarray
    low: np.ndarray
    high: np.ndarray
    same_label: bool
    best: int  # rows wanted for each search


class BestRows:
    """The best rows found for each search: high scores first, then small ids."""

    def __init__(self, searches: Searches):
        self.wanted = searches.best
        self.least = searches.low.copy()  # a lower score can't be among the best any more
        self.found = [np.empty((3, 0), np.int64)]
        self.waiting = 0

    def add(self, places: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        self.found.append(np.stack([places, ids, scores]))
        self.waiting += len(places)
        if self.waiting > WAITING:
            self.keep_best()

    def keep_best(self) -> np.ndarray:
        """Drop all but the best, and return them as rows of searches, ids and scores."""
        places, ids, scores = found = np.concatenate(self.found, axis=1)
        found = found[:, np.lexsort((ids, -scores, places))]
        starts = np.searchsorted(found[0], found[0])
        rank = np.arange(found.shape[1]) - starts
        last = found[:, rank == self.wanted - 1]
        self.least[last[0]] = last[2]
        self.found, self.waiting = [found[:, rank < self.wanted]], 0
        return self.found[0]


def find_rows(prepared: DataFrame, size: int, anchors: pa.Table, searches: Searches) -> DataFrame:
    """``(search, id, score)``: for each search, the best rows of the whole table. A row with the anchor's id never counts."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ours, best = Vectors(anchors, size), BestRows(searches)
        for batch in batches:
            rows = Vectors(batch, size)
            for window in rows.windows() if len(searches.anchors) else ():
                least, greatest = ours.score_bounds(rows, window)
                open_searches = np.flatnonzero((greatest[searches.anchors] >= best.least) & (least[searches.anchors] <= searches.high))
                if not len(open_searches):
                    continue
                needed, place = np.unique(searches.anchors[open_searches], return_inverse=True)
                scores = ours.scores(needed, rows, window)
                alike = ours.labels[needed][:, None] == rows.labels[window]
                usable = (alike == searches.same_label) & (ours.ids[needed][:, None] != rows.ids[window])
                scores = np.where(usable, scores, np.iinfo(np.int64).min)[place]
                hits, columns = np.nonzero((scores >= best.least[open_searches][:, None]) & (scores <= searches.high[open_searches][:, None]))
                best.add(open_searches[hits], rows.ids[window][columns], scores[hits, columns])
            best.keep_best()
        yield pa.RecordBatch.from_arrays([*best.keep_best()], ["search", "id", "score"])

    found = prepared.select("id", "label", "vector", "norm", "angles").mapInArrow(scan, "search long, id long, score long")
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("search").orderBy(F.desc("score"), "id")))
    return ranked.where(F.col("rank") <= searches.best)


def mine_hard_negatives(
    rows: DataFrame,
    anchor: Column,
    positives: int,
    negatives: int,
    percent: tuple[int, int],
    scale: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    The ``positives`` of an anchor are the other rows of its label with the highest scores. With each
    go the first ``negatives`` rows of other labels whose score is within ``percent`` of the positive's,
    both ends included. Ties go to smaller ids. Vectors are multiplied by ``scale`` and rounded down first.

    Rows without an id, a label or a vector of finite numbers take no part. Ids should be unique:
    of anchors with the same id one counts, and other repeated rows each take a place.
    """
    spark = rows.sparkSession
    prepared, size = prepare(rows, anchor, scale, id_col, vector_col, label_col)
    path = new_work_dir(spark, "hard_negatives")
    all_anchors = prepared.where("anchor").dropDuplicates(["id"])
    parts = -(-all_anchors.count() // ANCHORS_AT_ONCE) or 1
    for part in range(parts):
        anchors = all_anchors.where(F.pmod(F.xxhash64("id"), F.lit(parts)) == part).toArrow()
        every = np.arange(len(anchors))
        widest = np.full(len(anchors), 2**62)
        pairs = find_rows(prepared, size, anchors, Searches(every, -widest, widest, True, positives)).toPandas()
        low, high = (share * pairs["score"].to_numpy() for share in percent)
        # a score s is in range if low <= 100 s <= high
        negative = Searches(pairs["search"].to_numpy(), -(-low // 100), high // 100, False, negatives)
        ids = anchors.column("id").to_numpy()[pairs["search"]]
        pair_table = pa.table({"search": np.arange(len(pairs)), "anchor_id": ids, "positive_id": pairs["id"], "positive_score": pairs["score"]})
        found = find_rows(prepared, size, anchors, negative).withColumnsRenamed({"id": "negative_id", "score": "negative_score"})
        # as many pairs as anchors and positives at once, so they go to the rows found
        named = found.join(F.broadcast(spark.createDataFrame(pair_table)), "search")
        named.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score").write.mode("append").parquet(path)
    return spark.read.parquet(path)
