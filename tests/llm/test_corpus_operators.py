"""Corpus operators against plain versions of the same rules, on small texts made up here."""

import base64
import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import corpus_pipeline
from listing_risk.llm import bpe, decontaminate, exact_dedup, jobs, language, quality, repeats, secret_scan, simhash, toxicity, url_lists

tiktoken = pytest.importorskip("tiktoken")
RANKS = jobs.read_vocabulary()
ENCODING = tiktoken.Encoding(
    "same",
    pat_str=bpe.SPLIT_PATTERN,
    mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in map(bytes.split, RANKS.splitlines())},
    special_tokens={},
)


def words(seed, n, letters="abcdefgh"):
    chance = random.Random(seed)
    return " ".join("".join(chance.choices(letters, k=chance.randint(2, 8))) for _ in range(n))


@settings(deadline=None, max_examples=200)
@given(st.text(st.characters(exclude_categories=["Cs", "Cn"]), max_size=80))
def test_merges_equal_the_tokenizer_library(text):
    ids = [i for piece in re.findall(r"\S+|\s+", text) for i in bpe.merge_bytes(piece.encode(), bpe.vocabulary(RANKS)[0].ranks)]
    assert ids == [i for piece in re.findall(r"\S+|\s+", text) for i in ENCODING._encode_single_piece(piece.encode())]


def test_encode_and_decode_whole_texts(documents):
    texts = ["", None, "Hello  world's\n\n 12 élan", "a" * 5000, "<|endoftext|>"]
    ids = bpe.encode(F.col("text"), RANKS)
    rows = documents(*enumerate(texts)).select("text", ids.alias("ids")).withColumn("back", bpe.decode(F.col("ids"), RANKS)).collect()
    for row in rows:
        assert row.ids == ENCODING.encode_ordinary(row.text or "")
        assert bytes(row.back).decode() == (row.text or "")


def test_exact_duplicates_keep_the_largest_id(documents):
    rows = [(1, "a"), (2, "b"), (3, "a"), (4, None), (5, ""), (6, "a "), (3, "a"), (None, "b")]
    found = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_dedup.exact_duplicates(documents(*rows), runs=9, fan_in=2).collect()}
    assert found == {(1, 3, 3, False), (3, 3, 3, True), (2, 2, 2, True), (None, 2, 2, False), (4, 5, 2, False), (5, 5, 2, True), (6, 6, 1, True)}
    assert exact_dedup.exact_duplicates(documents()).count() == 0


def test_every_near_pair_meets_on_a_variant():
    chance = np.random.default_rng(1)
    for _ in range(300):
        one = int(chance.integers(0, 1 << 63))
        other = one
        for bit in chance.choice(64, chance.integers(1, 4), replace=False):
            other ^= 1 << int(bit)
        one, other = simhash.signed(one), simhash.signed(other)
        assert any({one & seen ^ flip for flip in flips} & {other & seen ^ flip for flip in flips} for seen, flips in simhash.variant_masks(3))


def linked_groups(prints, links):
    """The lowest fingerprint that links lead to, for each one."""
    lowest = {p: p for p in prints}
    for _ in prints:
        for a, b in links:
            lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    return lowest


def test_links_span_each_group_in_any_row_order():
    chance = random.Random(2)
    orders = [[812, 9557, 9491, 8464, 0, 1408, 12, 1932]]
    for _ in range(300):
        chain = [0]
        for _ in range(30):
            chain.append(chain[-1] ^ sum(1 << bit for bit in chance.sample(range(21), 3)))
        orders.append(chance.sample(sorted(set(chain)), len(set(chain))))
    for prints in orders:
        near = [(a, b) for a in prints for b in prints if (a ^ b).bit_count() <= 3]
        a, b = simhash.link_meeting(np.zeros(len(prints), np.int64), np.array(prints), 3)
        assert len(a) < len(prints)
        assert linked_groups(prints, list(zip(a.tolist(), b.tolist()))) == linked_groups(prints, near)


def test_near_links_equal_all_pairs(spark):
    chance = random.Random(5)
    prints = {0, -1, -2}
    for _ in range(40):
        value = chance.getrandbits(64)
        for _ in range(4):
            prints.add(simhash.signed(value))
            value ^= 1 << chance.randrange(64) | 1 << chance.randrange(64)
    prints = sorted(prints)
    lowest = {p: p for p in prints}
    for _ in prints:
        for p in prints:
            lowest[p] = min(lowest[q] for q in prints if ((p ^ q) & (2**64 - 1)).bit_count() <= 3)
    links = simhash.near_links(spark.createDataFrame([(p,) for p in prints], "fp long"))
    found = {r.node: r.component for r in simhash.connected_components(links).collect()}
    assert {p: found.get(p, p) for p in prints} == lowest


def test_near_duplicates_of_odd_texts(documents):
    long = words(1, 400)
    rows = [(5, long), (2, long + " x"), (7, None), (9, " \n"), (4, "two words"), (4, "two words")]
    found = {r.doc_id: r.component_id for r in simhash.near_duplicates(documents(*rows)).collect()}
    assert found == {5: 2, 2: 2, 7: 7, 9: 7, 4: 4}
    assert simhash.near_duplicates(documents()).count() == 0


def repeated_bytes(texts):
    """What is left of each text by looking at every string in turn."""
    seen, left = set(), {}
    for doc, text in sorted(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for start in range(len(data) - 99):
            string = data[start : start + 100]
            if string in seen:
                gone[start : start + 100] = b"\1" * 100
            seen.add(string)
        left[doc] = bytes(b for b, cut in zip(data, gone) if not cut)
    return left


def test_repeated_passages_equal_a_plain_search(documents):
    passage, other = words(2, 40), words(3, 60)
    texts = [
        (3, f"{words(4, 30)} {passage} {words(5, 30)}"), (1, f"{passage[5:]} {other}"), (2, "ab " * 200), (4, None), (5, ""),
        (6, other[:150] + "é" + other[150:]), (7, f"{other} {words(6, 9)}"), (8, "ab " * 90), (9, "x" * 99), (10, "x" * 99), (11, words(7, 5000) * 2),
    ]
    found = {r.doc_id: r for r in repeats.remove_repeats(documents(*texts)).collect()}
    assert {doc: bytes(r.kept) for doc, r in found.items()} == repeated_bytes(texts)
    assert all(r.n_bytes == len(r.kept) + r.n_removed for r in found.values())
    assert repeats.remove_repeats(documents()).count() == 0


def test_benchmark_passages_are_found_despite_edits(spark, documents):
    item = words(8, 40)
    edited = item[:30] + "Q" + item[31:90].upper() + "  " + item[91:]
    docs = documents((1, words(9, 300)), (2, f"{words(10, 50)} {item}"), (3, f"{edited}\n{words(11, 50)}"), (4, None), (5, ""))
    bench = spark.createDataFrame([(7, item), (8, "short"), (9, None)], "item_id int, text string")
    assert {(r.doc_id, r.item_id) for r in decontaminate.find_contamination(docs, bench).collect()} == {(2, 7), (3, 7)}
    assert decontaminate.find_contamination(docs, bench.limit(0)).count() == 0


def test_excerpts_are_found_wherever_they_start():
    item = words(12, 80)[:233]
    index = decontaminate.build_index(decontaminate.cut_passages("7", item, 50))
    around = words(13, 30), words(14, 30)
    excerpts = [item[20:210], *(item[start : start + 80] for start in range(len(item) - 79))]
    assert all(decontaminate.passages_in(decontaminate.normalised(f"{around[0]} {part} {around[1]}"), index) for part in excerpts)
    assert not decontaminate.passages_in(f"{around[0]} {item[40:94]} {around[1]}", index)


def test_secrets_and_their_owners(spark):
    # these credentials are made up
    copied, own = "Zx81" * 7, "Qp47" * 7
    rows = [(n, f"key {copied} é password: 'hunter2hunter2' x", f"s{n}") for n in range(4)] + [(8, f"{own} AKIA{'B7' * 8} token=abc", "s8"), (9, None, None)]
    found = secret_scan.find_secrets(spark.createDataFrame(rows, "doc_id int, text string, source string"))
    spans = {r.doc_id: r.spans for r in found.select("doc_id", secret_scan.spans_text(F.col("spans")).alias("spans")).collect()}
    assert spans == {**{n: "assign:35:60" for n in range(4)}, 8: "bare:0:28,access:29:49", 9: ""}


def plain_spans(text):
    """The assignments, access keys and hexadecimal strings of a text, by Python's own matching."""
    patterns = [secret_scan.ASSIGNMENT, "AKIA[A-Z0-9]+", "[0-9a-f]+"]
    found = []
    for place, (kind, pattern, least) in enumerate(zip(secret_scan.BASE_KINDS, patterns, (8, 16, 32))):
        for match in re.finditer(pattern, text or "", re.ASCII):
            if len(match[2] if kind == "assign" else match[0]) >= least:
                found.append((match.start(), place, f"{kind}:{match.start()}:{match.end()}"))
    return [span for *_, span in sorted(found)]


def test_base_spans_equal_a_plain_search(spark):
    # these credentials are made up
    parts = ["token=abcdefgh", "API-key: ", "Secret = 'short'", "passwd:\"12345678", "AKIA" + "Q2" * 6, "AKIA12", "0af3" * 8, "0af3" * 7, "\n", "é😀", "=", ""]
    chance = random.Random(3)
    texts = ["".join(chance.choices(parts, k=12)) for _ in range(150)] + [None, "", " ".join(parts) * 3000]
    rows = spark.createDataFrame([(n, text, "a") for n, text in enumerate(texts)], "doc_id int, text string, source string")
    found = {r.doc_id: r.spans for r in secret_scan.find_secrets(rows).collect()}
    assert len(found) == len(texts)
    for n, text in enumerate(texts):
        assert [f"{s.kind}:{s.start}:{s.end}" for s in found[n] if s.kind != "bare"] == plain_spans(text)
    assert secret_scan.find_secrets(rows.limit(0)).count() == 0


def test_urls_are_judged_by_the_list_of_the_day(spark):
    entries = spark.createDataFrame(
        [("bad.org", "spam", "2024-01-10", True), ("bad.org", "spam", "2024-02-10", False), (None, "spam", "2024-01-01", True)],
        "domain string, list string, changed_at string, listed boolean",
    )
    urls = ["http://A.bad.org/x", "https://notbad.org", None, "no url"]
    days = ["2024-01-09", "2024-01-10", "2024-02-09", "2024-02-10", None]
    captures = spark.createDataFrame([(u, d) for u in urls for d in days], "url string, fetched_at string").withColumn("page_id", F.lit(1))
    blocked = {(r.url, r.fetched_at) for r in url_lists.filter_urls(captures, entries).where("blocked").collect()}
    assert blocked == {(urls[0], "2024-01-10"), (urls[0], "2024-02-09")}


def test_classifiers_learn_and_score_odd_texts(spark, documents):
    rows = [(n, words(n, 40) + (" grob !! !!" if n % 2 else "")) for n in range(400)]
    labels = spark.createDataFrame([(n, n % 2) for n in range(300)], "doc_id long, label int")
    docs = documents(*rows, (900, None), (901, ""))
    weights, machine = quality.fit_quality(docs, labels), toxicity.fit_toxicity(docs, labels)
    for score in (quality.quality_score(F.col("text"), weights), toxicity.toxicity_score(F.col("text"), machine)):
        found = {r.doc_id: r.score for r in docs.select("doc_id", score.alias("score")).collect()}
        assert all(0 <= value <= 1 for value in found.values()) and found[900] == found[901]
        assert sum((found[n] > 0.5) == n % 2 for n in range(300, 400)) >= 97
    nothing = labels.limit(0)
    assert docs.select(quality.quality_score(F.col("text"), quality.fit_quality(docs, nothing)).alias("s")).distinct().first().s == 0.5


def test_machine_learns_that_two_terms_matter_together():
    chance = np.random.default_rng(3)
    texts = [np.sort(np.unique(chance.integers(1, 40, 6))).astype(np.uint64) for _ in range(6000)]
    labels = np.array([float(1 in text and 2 in text) for text in texts])
    machine = toxicity.fit_machine(texts, labels, 5, passes=20)
    one, two, both = (machine.score(np.array(terms, np.uint64)) for terms in ([1], [2], [1, 2]))
    assert both > max(one, two) and machine.factors[0] @ machine.factors[1] > 0


def test_languages_by_their_ngrams(spark):
    rows = [(n, words(n, 60, "abcde"), "aa") for n in range(30)] + [(n, words(n, 60, "defgh"), "bb") for n in range(30, 60)]
    docs = spark.createDataFrame([*rows, (90, None, "aa"), (91, "12 !", None)], "doc_id long, text string, lang string")
    found = docs.select("*", language.identify_language(F.col("text"), language.fit_profiles(docs)).alias("x")).collect()
    assert all(r.x.lang == (r.lang if r.doc_id < 60 else "und") and 0 <= r.x.score <= 1 for r in found)


def test_text_digests_of_whole_tables(spark, documents):
    text = "déjà vu"
    row = exact_dedup.exact_duplicates(documents((1, text))).first()
    assert row.text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_stages_drop_rows_and_not_ids(spark, documents, tmp_path):
    item, near = words(20, 40), words(21, 400)
    one, two, three = (words(seed, 60) for seed in (22, 23, 24))
    spark.createDataFrame([(1, item)], "item_id int, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(1, one), (1, one), (None, one), (None, two), (None, two), (3, f"{three} {item}"), (3, three), (None, item), (5, near), (None, near + " x"), (5, near + " y")]
    docs = corpus_pipeline.with_row_keys(documents(*rows))
    for number, stage in enumerate([corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies, corpus_pipeline.drop_contaminated]):
        docs.write.parquet(f"{tmp_path}/{number}")
        docs = stage(spark, spark.read.parquet(f"{tmp_path}/{number}"), str(tmp_path))
    left = [(r.doc_id, r.text[: len(near)]) for r in docs.collect()]
    assert sorted(left, key=str) == sorted([(1, one), (None, two), (3, three), (5, near)], key=str)


def test_last_stage_encodes_and_checks_whole_texts(spark, documents):
    texts = ["", None, "Hello  world's\n\n 12 élan", "a" * 5000, "x y " * 30_000]
    rows = corpus_pipeline.tokenize(spark, documents(*enumerate(texts)).withColumn("lang", F.lit("en")), "").collect()
    assert [(r.doc_id, r.ids, r.n_tokens, r.decodes_back) for r in rows] == [
        (i, ids, len(ids), True) for i, ids in enumerate(ENCODING.encode_ordinary(text or "") for text in texts)
    ]


def test_first_stage_drops_what_looks_bad(spark, documents, tmp_path):
    rows = [(n, words(n, 40) + (" grob !! !!" if n % 2 else "")) for n in range(400)]
    docs = documents(*rows, (900, None))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = spark.createDataFrame([(n, 1 - n % 2) for n in range(300)], "doc_id long, quality int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    kept = {r.doc_id for r in corpus_pipeline.keep_good_quality(spark, docs, str(tmp_path)).collect()}
    assert sum((n in kept) == (n % 2 == 0) for n in range(400)) >= 388


def test_terms_that_only_matter_beside_others_are_kept():
    # term 1 is a sign of label 1, unless term 2 is there too; by itself term 2 says nothing
    texts, labels = [], []
    for n in range(1200):
        sign, softened = n % 10 == 0, n % 4 == 0
        texts.append(np.array([1] * sign + [2] * softened + [10 + n % 7], np.uint64))
        labels.append(float(sign and not softened or not sign and n % 37 == 0 and softened))
    kept = toxicity.telling_terms(texts, np.array(labels), 5)
    assert kept.tolist() == [1, 2]
    assert not len(toxicity.telling_terms([], np.empty(0), 5))


def test_words_are_known_by_their_first_letters():
    codes = toxicity.word_codes()
    terms = set(toxicity.term_hashes("Scoundrels, be gone", codes).tolist())
    assert terms == {codes[term] for term in ("scoundrels", "scoun", "scound", "scoundr", "be", "gone")}
