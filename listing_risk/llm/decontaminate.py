"""Finding benchmark passages in documents, by q-gram lemma filtering.

Benchmark items are cut into adjoining passages of about 100 characters, which also find copies
with several edits. Shorter passages overlap so closely that every excerpt of 80 characters holds a
whole one, wherever it starts.

A passage of n characters that occurs in a text with at most k edits shares at least
n - q + 1 - k * q of its q-grams with it, all of them near one diagonal (text position minus
passage position). So shared q-grams are counted in overlapping diagonal bands, bands that reach
the bound are retained, and a banded alignment checks each of them.

Benchmark items are taken in blocks of bounded size, each of which passes over all documents.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Q = 12
PASSAGE = 100
#: Every verbatim excerpt of so many characters is found. Unrelated texts can share stock phrases of over 50.
EXCERPT = 80
#: Characters of the overlapping passages; one starts early enough in every excerpt to end within it.
SHORT_PASSAGE = 64
#: Edits allowed for each character of a passage.
EDIT_SHARE = 0.06
#: Characters of a text that are looked at together; very long texts are taken in overlapping parts.
CHARACTERS_AT_ONCE = 1 << 20
#: Characters of all passages in a block, which bounds what each task is sent.
BLOCK_CHARACTERS = 4_000_000
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Passage(NamedTuple):
    item: str
    text: str
    start: int  #: within the normalised item
    edits: int  #: as many are allowed


class Index(NamedTuple):
    passages: list[Passage]
    grams: np.ndarray  #: sorted q-gram hashes of all passages
    owner: np.ndarray  #: the passage of each
    offset: np.ndarray  #: where it stands in that passage
    seen: np.ndarray  #: whether any q-gram has these upper hash bits
    half_band: np.ndarray  #: for each passage, diagonals from one band's start to the next
    needed: np.ndarray  #: for each passage, the q-grams that a match must share


def normalised(text: str | None) -> str:
    """Lower-cased text with single spaces, so that layout and case don't hide a passage."""
    return " ".join((text or "").lower().split())


def gram_hashes(text: str) -> np.ndarray:
    """A hash of the q characters from each position."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    size = len(points) - Q + 1
    if size <= 0:
        return np.empty(0, np.uint64)
    hashes = points[:size].copy()
    for offset in range(1, Q):
        hashes *= MULTIPLIER
        hashes += points[offset : offset + size]
    return (hashes ^ (hashes >> np.uint64(31))) * MULTIPLIER


def cut_passages(item: str, text: str | None, min_characters: int) -> list[Passage]:
    """An item's adjoining and overlapping passages; none if the item is shorter than ``min_characters``."""
    text = normalised(text)
    if len(text) < min_characters:
        return []
    parts = max(1, round(len(text) / PASSAGE))
    cuts = [len(text) * part // parts for part in range(parts + 1)]
    spans = dict.fromkeys(zip(cuts, cuts[1:]))
    starts = range(0, len(text) - SHORT_PASSAGE + 1, EXCERPT - SHORT_PASSAGE + 1)
    spans |= dict.fromkeys((start, start + SHORT_PASSAGE) for start in starts)
    return [Passage(item, text[a:b], a, min(int(EDIT_SHARE * (b - a)), (b - a - Q) // Q)) for a, b in spans]


def build_index(passages: list[Passage]) -> Index:
    hashes = [gram_hashes(passage.text) for passage in passages]
    sizes = [len(own) for own in hashes]
    grams = np.concatenate([*hashes, np.empty(0, np.uint64)])
    order = np.argsort(grams, kind="stable")
    offset = np.concatenate([*map(np.arange, sizes), np.empty(0, np.int64)]).astype(np.int64)
    bits = max(16, (len(grams) * 64).bit_length())
    seen = np.zeros(1 << bits, bool)
    seen[grams >> np.uint64(64 - bits)] = True
    return Index(
        passages,
        grams[order],
        np.repeat(np.arange(len(passages)), sizes)[order],
        offset[order],
        seen,
        np.array([passage.edits + 1 for passage in passages], int),
        np.array([len(passage.text) - Q + 1 - passage.edits * Q for passage in passages], int),
    )


def candidate_regions(text: str, index: Index) -> Iterator[tuple[int, int]]:
    """``(passage, diagonal)`` where enough q-grams are shared; a region's true diagonal is less than two bands on."""
    hashes = gram_hashes(text)
    bits = len(index.seen).bit_length() - 1
    at = np.flatnonzero(index.seen[hashes >> np.uint64(64 - bits)])
    first = np.searchsorted(index.grams, hashes[at], "left")
    often = np.searchsorted(index.grams, hashes[at], "right") - first
    at, first, often = at[often > 0], first[often > 0], often[often > 0]
    if not len(at):
        return
    entry = np.repeat(first - np.append(0, np.cumsum(often)[:-1]), often) + np.arange(often.sum())
    owner = index.owner[entry]
    diagonal = np.repeat(at, often) - index.offset[entry]
    # a band is as wide as edits can shift a passage either way, and the next starts half a band on
    band = np.floor_divide(diagonal, index.half_band[owner]) + (1 << 30)
    regions, shared = np.unique(np.concatenate([owner << 32 | band, owner << 32 | band - 1]), return_counts=True)
    for region in regions[shared >= index.needed[regions >> 32]].tolist():
        passage = region >> 32
        yield passage, ((region & 0xFFFFFFFF) - (1 << 30)) * int(index.half_band[passage])


def fewest_edits(passage: str, text: str, most: int) -> int | None:
    """Edits between a passage and the best part of ``text``; None if over ``most``.

    Only cells on diagonals that the text's surplus length allows are worked out.
    """
    if passage in text:
        return 0
    width = len(text) - len(passage) + most
    row = {start: 0 for start in range(len(text) + 1)}
    for i, wanted in enumerate(passage, 1):
        following: dict[int, int] = {}
        for j in range(max(0, i - most), min(len(text), i + width) + 1):
            best = row.get(j, most) + 1
            if j:
                best = min(best, following.get(j - 1, most) + 1, row.get(j - 1, most + 1) + (text[j - 1] != wanted))
            following[j] = best
        row = following
        if min(row.values(), default=most + 1) > most:
            return None
    least = min(row.values())
    return least if least <= most else None


def passages_in(text: str, index: Index) -> dict[int, tuple[int, int]]:
    """The passages that occur in a normalised text, each with its fewest edits and about where."""
    found: dict[int, tuple[int, int]] = {}
    for start in range(0, len(text), CHARACTERS_AT_ONCE):
        near = text[start : start + CHARACTERS_AT_ONCE + 4 * PASSAGE]
        for number, diagonal in candidate_regions(near, index):
            passage = index.passages[number]
            low = max(0, diagonal - passage.edits)
            part = near[low : diagonal + len(passage.text) + 3 * (passage.edits + 1)]
            edits = fewest_edits(passage.text, part, passage.edits)
            if edits is not None and (edits, start + low) < found.get(number, (edits + 1, 0)):
                found[number] = edits, start + low
    return found


def benchmark_blocks(items: DataFrame, min_characters: int) -> Iterator[list[Passage]]:
    """The passages of all (id, text) rows, in blocks of bounded size; one at least, if empty."""
    block, size = [], 0
    for item, text in items.toLocalIterator():
        passages = cut_passages(item, text, min_characters)
        block += passages
        size += sum(len(passage.text) for passage in passages)
        if size >= BLOCK_CHARACTERS:
            yield block
            block, size = [], 0
    yield block


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    min_characters: int = 50,
) -> DataFrame:
    """One row for each document and benchmark item that share a passage.

    Columns: ``doc_id, item_id, n_passages`` (found), ``passages`` (that the item has), ``edits`` (summed over
    those found, which overlap) and ``start`` (about where the first stands in the normalised text).

    Every verbatim excerpt of at least 80 characters is found, wherever it starts in the item, and so is
    every whole item. Shorter excerpts of longer items may or may not be.

    Documents without such a passage have no row, nor do null or empty texts. Items shorter than
    ``min_characters``, null ones included, say too little to be evidence and match nothing.
    Repeated rows on either side give repeated results. An empty table on either side gives none.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    doc_type = rows.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {doc_type}, item_id string, n_passages int, passages int, edits int, start int"
    items = benchmark.select(F.col(item_col).cast("string"), F.col(item_text_col)).where(F.col(item_text_col).isNotNull())
    found = None
    for block in benchmark_blocks(items, min_characters):
        part = rows.mapInArrow(matcher(docs.sparkSession.sparkContext.broadcast(build_index(block))), schema)
        found = part if found is None else found.union(part)
    return found.withColumn("item_id", F.col("item_id").cast(benchmark.schema[item_col].dataType))


def matcher(shared: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function over batches of documents that looks for one block of the benchmark."""
    counts = [("n_passages", pa.int32()), ("passages", pa.int32()), ("edits", pa.int32()), ("start", pa.int32())]

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        whole = Counter(passage.item for passage in index.passages)
        for batch in batches:
            rows, out = [], []
            for row, text in enumerate(batch.column(1).to_pylist()):
                items = defaultdict(list)
                for number, hit in passages_in(normalised(text), index).items():
                    items[index.passages[number].item].append(hit)
                for item, hits in items.items():
                    rows.append(row)
                    out.append((item, len(hits), whole[item], sum(e for e, _ in hits), min(at for _, at in hits)))
            columns = [pa.array([line[c] for line in out], kind) for c, (_, kind) in enumerate([("item_id", pa.string()), *counts])]
            ids = batch.column(0).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([ids, *columns], ["doc_id", "item_id", *(name for name, _ in counts)])

    return of_batches
