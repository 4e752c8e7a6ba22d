"""Ranked search against scoring every document, on small texts made up here."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from listing_risk.llm import ranked_search as search


def brute_force(docs, items, k):
    """Score every document for every item."""

    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m.group().lower(), text or ""))

    counted = [(i, Counter(terms(text))) for i, text in docs if i is not None and terms(text)]
    words = sum(sum(c.values()) for _, c in counted)
    holding = Counter(term for _, c in counted for term in c)
    ranked = []
    for item_id, text in items:
        scored = []
        for i, c in counted:
            norm = 50 + 50 * sum(c.values()) * len(counted) // words
            score = sum(
                search.term_weight(len(counted), holding[term]) * (10**9 * c[term] // (1000 * c[term] + 20 * norm)) for term in set(terms(text)) if term in c
            )
            scored += [(-score, i)] if score else []
        ranked += [(item_id, place, i, -score) for place, (score, i) in enumerate(sorted(scored)[:k], 1)]
    return ranked


def made_up_docs(seed, n):
    chance = random.Random(seed)
    common, rare = ["the", "a", "of"], [f"w{i}" for i in range(60)]
    return [(i, " ".join(chance.choices(common, k=chance.randint(0, 9)) + chance.choices(rare, k=chance.randint(0, 30)))) for i in range(n)]


@pytest.mark.parametrize("seed", range(5))
def test_small_blocks_find_the_same_documents(seed, monkeypatch):
    """With blocks of eight documents most are skipped, and the result stays the same."""
    for name, value in {"BLOCK_DOCS": 8, "SHARD_DOCS": 64, "SHARD_BLOCKS": 8}.items():
        monkeypatch.setattr(search, name, value)
    docs = made_up_docs(seed, 64)
    shard = search.Shard()
    for doc_id, text in docs:
        shard.add(doc_id, text.encode())
    rows = [*shard.rows(0)]
    held = {row["term"]: row["n_docs"] for row in rows if row.get("term")}
    size = len(rows[0]["doc_ids"])
    found = search.ShardSearch(pa.Table.from_pylist(rows, search.INDEX), size, sum(rows[0]["lengths"]))
    items = [(0, "the w1 w2 w3"), (1, "the a of"), (2, "w5"), (3, "w7 the unseen")]
    got = []
    for item_id, text in items:
        weights = {term: search.term_weight(size, held.get(term, 0)) for term in text.split()}
        got += [(item_id, place, i, score) for place, (i, score) in enumerate(zip(*(part.tolist() for part in found.best(weights, 3))), 1)]
    assert got == brute_force(docs, items, 3)
    skipped = sum(len(blocks) for blocks in found.lists.values()) - len(found.read)
    assert skipped > 0


def test_whole_search_with_odd_rows(spark, documents):
    docs = made_up_docs(9, 40) + [(100, None), (101, ""), (102, "..."), (103, "Éa ÉA W1"), (None, "w1"), (104, "w1 " * 900_000), (105, "x" * 3_000_000 + " w2"), (5, "w1 w2"), (5, "w1 w2")]
    items = [(0, "The w1, w2!"), (1, None), (2, "Éa"), (3, "unseen"), (None, "w1"), (4, "of"), (4, "w3")]
    table = spark.createDataFrame([(*item, 0) for item in items], "item_id long, text string, score long")
    got = search.search(search.build_index(documents(*docs)), table, k=7).collect()
    assert sorted(map(tuple, got)) == sorted(brute_force(docs, [(0, items[0][1]), (2, "Éa"), (4, "of w3")], 7))


def test_more_items_than_fit_at_once(spark, documents, monkeypatch):
    monkeypatch.setattr(search, "ITEMS_AT_ONCE", 3)
    docs, items = made_up_docs(3, 30), [(i, f"w{i} w{i + 1}") for i in range(10)]
    got = search.search(search.build_index(documents(*docs)), spark.createDataFrame(items, "item_id long, text string"), k=4).collect()
    assert sorted(map(tuple, got)) == sorted(brute_force(docs, items, 4))


def test_empty_tables(spark, documents):
    none = spark.createDataFrame([], "item_id long, text string")
    assert search.search(search.build_index(documents()), spark.createDataFrame([(1, "a")], none.schema), k=3).count() == 0
    assert search.search(search.build_index(documents((1, "a"))), none, k=3).count() == 0
