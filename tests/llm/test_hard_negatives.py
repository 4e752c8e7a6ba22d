"""Hard negatives against scoring all pairs, on vectors made up here."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from listing_risk.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def brute_force(rows, positives, negatives, percent):
    """All anchors (ids divisible by 5) against all rows."""
    sound = [
        (i, [math.floor(256 * x) for x in vector], label)
        for i, vector, label in rows
        if None not in (i, label, vector) and all(x is not None and math.isfinite(x) for x in vector)
    ]
    found = set()
    for anchor, ours, label in sound:
        if anchor % 5:
            continue
        ranked = sorted((-sum(a * b for a, b in zip(ours, other)), i, kind) for i, other, kind in sound if i != anchor)
        for score, positive, _ in [row for row in ranked if row[2] == label][:positives]:
            close = [row for row in ranked if row[2] != label and percent[0] * -score <= 100 * -row[0] <= percent[1] * -score]
            found |= {(anchor, positive, place, i, -score, -other) for place, (other, i, _) in enumerate(close[:negatives], 1)}
    return found


def mined(spark, rows, **options):
    table = spark.createDataFrame([(*row, "clash") for row in rows], SCHEMA)
    found = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 5 == 0, positives=3, negatives=4, percent=(30, 90), **options)
    rows = [tuple(row) for row in found.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def clustered(seed, n, size=6):
    """Vectors around a few centres, of different lengths, many of them equal."""
    chance = np.random.default_rng(seed)
    centres = chance.normal(size=(4, size))
    vectors = (centres[chance.integers(0, 4, n)] + 0.05 * chance.normal(size=(n, size))) * chance.choice([0.1, 1, 3], (n, 1))
    vectors[: n // 3] = vectors[0]
    return [(i, vector.astype(np.float32).tolist(), int(label)) for i, (vector, label) in enumerate(zip(vectors, chance.integers(0, 3, n)))]


@pytest.mark.parametrize("seed", range(3))
def test_equals_all_pairs(spark, monkeypatch, seed):
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", 25)
    rows = clustered(seed, 150)
    assert mined(spark, rows) == brute_force(rows, 3, 4, (30, 90))


def test_odd_rows(spark):
    good = clustered(7, 30)
    odd = [(100, None, 1), (101, [1.0, None, 0.0], 1), (102, [math.nan] * 6, 1), (103, [math.inf] * 6, 1), (104, [0.5] * 6, None), (None, [0.5] * 6, 1)]
    short = [(105, [0.0] * 6, 1), (106, [], 2), (110, [0.7, 0.1], 0)]
    assert mined(spark, good + odd + short) == brute_force(good + short, 3, 4, (30, 90))
    assert mined(spark, []) == set() and mined(spark, odd) == set()


def test_bounds_hold_and_leave_windows_out():
    chance = np.random.default_rng(4)
    vectors = np.floor(256 * np.repeat(chance.normal(size=(8, 16)), 64, axis=0) + chance.normal(size=(512, 16)))
    norms = np.linalg.norm(vectors, axis=1)
    rows = hard_negatives.Vectors.__new__(hard_negatives.Vectors)
    rows.ids, rows.norms, rows.vectors = np.arange(512), norms, vectors.astype(np.int32)
    rows.angles = hard_negatives.angles(vectors, norms, hard_negatives.choose_references(vectors))
    apart = 0
    for window in (np.arange(start, start + 64) for start in range(0, 512, 64)):
        least, greatest = rows.score_bounds(rows, window)
        scores = rows.scores(np.arange(512), rows, window)
        assert (scores >= least[:, None]).all() and (scores <= greatest[:, None]).all()
        apart += (greatest < 0.9 * norms * norms[window].min()).sum()
    assert apart > 2000
