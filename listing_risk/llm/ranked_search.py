"""Ranked search for the documents that best match given texts, with an inverted index.

The index deals documents into shards. A posting list, the documents of a shard that hold one
term, is cut into blocks of ``BLOCK_DOCS`` neighbouring documents and compressed. Beside it are the
block's *peaks*: the pairs of a term count and a document length that no other pair of the block
beats in both. They bound what the term can add to a score in this block, for any statistics.

A search goes through the blocks of a shard (block-max MaxScore). Terms that even together can't
lift a document into the best ``k`` found so far are non-essential: only documents with an
essential term are candidates, and block peaks drop most of those before the other lists are
decompressed. The best of all shards are then merged.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from itertools import batched, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from listing_risk.llm.storage import stored

#: Documents in a block, a power of 2 up to 65,536.
BLOCK_DOCS = 4096

#: A shard is full with so many documents or words, whichever comes first.
SHARD_DOCS = 8 * BLOCK_DOCS
SHARD_WORDS = 8_000_000

#: Bytes of a text that are cut into words together.
BYTES_AT_ONCE = 1 << 20

#: Texts searched for in one pass over the index.
ITEMS_AT_ONCE = 2_000

#: Makes ASCII letters small and all other ASCII characters but digits a space.
PLAIN = bytes(byte + 32 if 65 <= byte <= 90 else byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256))

#: Blocks of a full shard.
SHARD_BLOCKS = SHARD_DOCS // BLOCK_DOCS

#: The index: a row per shard and term, and one per shard without a term, with its documents.
INDEX = pa.schema([
    ("shard", pa.int64()),
    ("term", pa.string()),
    ("n_docs", pa.int32()),  # documents that hold the term
    ("numbers", pa.list_(pa.int8())),  # which blocks of the shard hold it
    ("blocks", pa.list_(pa.binary())),
    ("peaks", pa.binary()),  # 32-bit integers: block, term count, document length
    ("doc_ids", pa.list_(pa.int64())),
    ("lengths", pa.list_(pa.int32())),
])


def words(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text in UTF-8: runs of ASCII letters, digits and any other characters, in parts."""
    start = 0
    while start < len(text):
        end = start + BYTES_AT_ONCE
        part = text[start:end].translate(PLAIN)
        if end < len(text) and b" " in part:
            # the last word may go on in the next part
            end = start + part.rindex(b" ") + 1
            part = part[: end - start]
        elif end < len(text):
            # one long word: take the text up to its end
            part, end = text[start:].translate(PLAIN), len(text)
        yield part.split()
        start = end


def pack(docs: np.ndarray, counts: np.ndarray, edges: np.ndarray) -> list[bytes]:
    """Blocks of postings that start and end at ``edges``, by their documents' places and term counts.

    A block holds the steps from place to place and the counts, each in as few bytes as its
    greatest needs; two bytes in front say in how many.
    """
    starts, ends = edges[:-1], edges[1:]
    steps = np.diff(docs, prepend=0)
    steps[starts] = docs[starts]
    step_bytes = {size: steps.astype(f"u{size}").tobytes() for size in (1, 2)}
    count_bytes = {size: counts.astype(f"u{size}").tobytes() for size in (1, 4)}
    step_sizes = np.where(np.maximum.reduceat(steps, starts) < 256, 1, 2)
    count_sizes = np.where(np.maximum.reduceat(counts, starts) < 256, 1, 4)
    return [
        bytes((step, size)) + step_bytes[step][step * start : step * end] + count_bytes[size][size * start : size * end]
        for start, end, step, size in zip(starts.tolist(), ends.tolist(), step_sizes.tolist(), count_sizes.tolist())
    ]


def unpack(block: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The places and counts of a block."""
    step_size, count_size = block[:2]
    size = (len(block) - 2) // (step_size + count_size)
    steps = np.frombuffer(block, f"u{step_size}", size, 2)
    return np.cumsum(steps, dtype=np.int64), np.frombuffer(block, f"u{count_size}", size, 2 + size * step_size).astype(np.int64)


class Shard:
    """Collects the words of documents until it is full."""

    def __init__(self):
        self.term_numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
        self.doc_ids: list[int] = []
        self.lengths: list[int] = []
        self.postings: list[np.ndarray] = []
        self.counts: list[np.ndarray] = []
        self.n_words = 0

    def add(self, doc_id: int, text: bytes) -> None:
        """Count the words of a document."""
        found = [np.fromiter(map(self.term_numbers.__getitem__, part), np.int64, len(part)) for part in words(text)]
        length = sum(map(len, found))
        if length:
            terms, counts = np.unique(np.concatenate(found), return_counts=True)
            self.postings.append(terms * SHARD_DOCS + len(self.doc_ids))
            self.counts.append(counts)
            self.doc_ids.append(doc_id)
            self.lengths.append(length)
            self.n_words += length

    def full(self) -> bool:
        return len(self.doc_ids) >= SHARD_DOCS or self.n_words >= SHARD_WORDS

    def rows(self, number: int) -> Iterator[dict]:
        """The rows of the index for this shard."""
        if not self.doc_ids:
            return
        yield {"shard": number, "doc_ids": self.doc_ids, "lengths": self.lengths}
        postings, counts = np.concatenate(self.postings), np.concatenate(self.counts)
        order = np.argsort(postings)
        postings, counts = postings[order], counts[order]
        docs, blocks = postings % SHARD_DOCS, postings // BLOCK_DOCS
        edges = np.flatnonzero(np.diff(blocks, prepend=-1, append=-1))
        packed = pack(docs % BLOCK_DOCS, counts, edges)
        terms, numbers = np.divmod(blocks[edges[:-1]], SHARD_BLOCKS)
        peaks = block_peaks(blocks, counts, np.array(self.lengths)[docs])
        first_peaks = [*np.searchsorted(peaks[:, 0], blocks[edges[:-1]]).tolist(), len(peaks)]
        peaks[:, 0] %= SHARD_BLOCKS
        peaks = peaks.astype(np.int32)
        names, edges, numbers = [*self.term_numbers], edges.tolist(), numbers.tolist()
        firsts = np.flatnonzero(np.diff(terms, prepend=-1, append=-1)).tolist()
        for term, start, end in zip(terms[firsts[:-1]].tolist(), firsts, firsts[1:]):
            yield {
                "shard": number,
                "term": names[term].decode(),
                "n_docs": edges[end] - edges[start],
                "numbers": numbers[start:end],
                "blocks": packed[start:end],
                "peaks": peaks[first_peaks[start] : first_peaks[end]].tobytes(),
            }


def block_peaks(blocks: np.ndarray, counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Rows (block, count, length): for each block, the pairs that no other beats by a higher count and a smaller length."""
    order = np.lexsort((lengths, -counts, blocks))
    blocks, counts, lengths = blocks[order], counts[order], lengths[order]
    # the least length so far in each block: later blocks lie below all earlier ones
    below = np.cumsum(np.diff(blocks, prepend=blocks[0]) > 0) * (lengths.max() + 1)
    least = np.minimum.accumulate(lengths - below)
    peak = np.diff(least, prepend=least[0] + 1) < 0
    return np.column_stack([blocks[peak], counts[peak], lengths[peak]])


def record_batches(rows: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    """Rows of the index in batches."""
    for some in batched(rows, 10_000):
        yield pa.RecordBatch.from_pylist(some, INDEX)


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The inverted index of all terms of all documents, stored in the shared folder.

    Texts are read once, where they lie, without a shuffle. Documents without an id or a term
    aren't indexed; repeated rows are documents of their own.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, number = Shard(), None
        for batch in batches:
            for row_number, doc_id, text in zip(*batch.columns):
                number = row_number.as_py() if number is None else number
                shard.add(doc_id.as_py(), text.as_py())
                if shard.full():
                    yield from record_batches(shard.rows(number))
                    shard, number = Shard(), None
        yield from record_batches(shard.rows(number))

    # a shard is numbered by the row that it starts with
    given = docs.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull())
    keyed = given.select(F.monotonically_increasing_id(), F.col(id_col).cast("long"), F.col(text_col).cast("binary"))
    return stored(keyed.mapInArrow(index, from_arrow_schema(INDEX)), "search_index")


def impacts(counts: np.ndarray, norms: np.ndarray) -> np.ndarray:
    """What a term of weight 1 adds to a document's score, by its count and the document's length norm."""
    return 1_000_000_000 * counts // (1000 * counts + 20 * norms)


class ShardSearch:
    """Finds the best documents of one shard, given its rows of the index for the terms in question."""

    def __init__(self, rows: pa.Table, all_docs: int, all_words: int):
        """``all_docs`` and ``all_words`` are the sizes of the whole collection."""
        rows = rows.to_pylist()
        docs = next(row for row in rows if row["term"] is None)
        self.doc_ids = np.array(docs["doc_ids"], np.int64)
        self.norm = lambda lengths: 50 + 50 * lengths * all_docs // all_words
        self.norms = self.norm(np.array(docs["lengths"], np.int64))
        self.lists = {row["term"]: dict(zip(row["numbers"], row["blocks"])) for row in rows if row["term"] is not None}
        #: the most that each term can add in each block
        self.bounds = {row["term"]: self.block_bounds(row["peaks"]) for row in rows if row["term"] is not None}
        self.read: dict[tuple[str, int], tuple[np.ndarray, np.ndarray]] = {}

    def block_bounds(self, peaks: bytes) -> np.ndarray:
        number, counts, lengths = np.frombuffer(peaks, np.int32).reshape(-1, 3).T.astype(np.int64)
        bounds = np.zeros(SHARD_BLOCKS, np.int64)
        np.maximum.at(bounds, number, impacts(counts, self.norm(lengths)))
        return bounds

    def block(self, term: str, number: int) -> tuple[np.ndarray, np.ndarray]:
        """The places of a block's documents and what the term adds to each; decompressed once a shard."""
        if (term, number) not in self.read:
            docs, counts = unpack(self.lists[term][number])
            self.read[term, number] = docs, impacts(counts, self.norms[number * BLOCK_DOCS + docs])
        return self.read[term, number]

    def best(self, weights: dict[str, int], k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` documents that score highest, ties by id, or of all above 0 if fewer."""
        terms = [term for term, weight in weights.items() if weight and term in self.lists]
        ids = scores = np.empty(0, np.int64)
        if not terms:
            return ids, scores
        bounds = np.array([weights[term] * self.bounds[term] for term in terms])
        order = np.argsort(bounds.max(axis=1))
        terms, bounds = [terms[place] for place in order], bounds[order]
        together = np.cumsum(bounds.max(axis=1))
        for number in range(-(-len(self.doc_ids) // BLOCK_DOCS)):
            # documents that reach the last of the best so far may still come before it by their id
            needed = scores[-1] if len(scores) == k else 1
            essential = int(np.searchsorted(together, needed))
            here = np.cumsum(bounds[:, number])
            if here[-1] < needed:
                continue
            sums = np.zeros(BLOCK_DOCS, np.int64)

            def add(place: int) -> None:
                if bounds[place, number]:
                    docs, added = self.block(terms[place], number)
                    sums[docs] += weights[terms[place]] * added

            for place in range(essential, len(terms)):
                add(place)
            candidates = np.flatnonzero(sums)
            for place in reversed(range(essential)):
                candidates = candidates[sums[candidates] + here[place] >= needed]
                if not len(candidates):
                    break
                add(place)
            candidates = candidates[sums[candidates] >= needed]
            ids = np.append(ids, self.doc_ids[number * BLOCK_DOCS + candidates])
            scores = np.append(scores, sums[candidates])
            first = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[first], scores[first]
        return ids, scores


def term_weight(all_docs: int, holding: int) -> int:
    """How much a term counts that so many of all documents hold: rare ones more."""
    return math.floor(1000 * math.log((2 * all_docs + 2) / (2 * holding + 1)))


def search(index: DataFrame, items: DataFrame, k: int, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``k`` documents of the index that score highest for each item.

    A document's score sums over the item's distinct terms. Ties go to the smaller id. Items are
    taken ``ITEMS_AT_ONCE`` at a time. Those without an id are left out, and rows with the same id
    count as one text. An item without terms, or whose terms no document holds, has no rows.
    """
    spark = index.sparkSession
    result = "item_id long, doc_id long, score long"
    sizes = index.where("term IS NULL").select(F.size("doc_ids").alias("docs"), F.aggregate("lengths", F.lit(0).cast("long"), lambda sum, n: sum + n).alias("words"))
    all_docs, all_words = sizes.agg(F.sum("docs"), F.sum("words")).first()
    texts = items.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).cast("long").alias("item_id")).agg(F.array_join(F.collect_list(text_col), " ").cast("binary").alias("text"))
    parts = -(-texts.count() // ITEMS_AT_ONCE) if all_docs else 0
    found = spark.createDataFrame([], result)
    for part in range(parts):
        some = texts.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).collect()
        item_terms = {item_id: {word.decode() for some in words(bytes(text)) for word in some} for item_id, text in some}
        # made from an Arrow table, its size is known to Spark, which broadcasts it only if it is small
        terms = spark.createDataFrame(pa.table({"term": pa.array(sorted(set().union(*item_terms.values())), pa.string())}))
        lists = index.join(terms, "term", "left_semi")
        weights = {term: term_weight(all_docs, holding) for term, holding in lists.groupBy("term").agg(F.sum("n_docs")).collect()}
        found = found.union(lists.unionByName(index.where("term IS NULL")).groupBy("shard").applyInArrow(shard_searcher(item_terms, weights, all_docs, all_words, k), result))
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")))
    return ranked.where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def shard_searcher(item_terms: dict[int, set[str]], weights: dict[str, int], all_docs: int, all_words: int, k: int):
    """A function that searches one shard for all items."""

    def search_shard(rows: pa.Table) -> pa.Table:
        shard = ShardSearch(rows, all_docs, all_words)
        ids, docs, scores = [], [], []
        for item_id, terms in item_terms.items():
            best, score = shard.best({term: weights.get(term, 0) for term in terms}, k)
            ids.append(np.full(len(best), item_id))
            docs.append(best)
            scores.append(score)
        return pa.table({"item_id": np.concatenate(ids), "doc_id": np.concatenate(docs), "score": np.concatenate(scores)})

    return search_shard
