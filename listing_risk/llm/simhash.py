"""SimHash near-duplicates by meet-in-the-middle ball hashing.

Two fingerprints at most ``d`` bits apart have a common variant half way: each of them reaches
it by flipping at most d/2 bits. So every fingerprint emits all its variants within half the
radius, the variants are shuffled, and fingerprints that meet on one are compared bit by bit.

An odd radius has no whole half. The 64 bits are then cut into three blocks and the variants
are made three times, each time with one block blanked out. Whichever block holds a differing
bit takes the odd one out, and an even number is left to share. For three bits this makes 131
variants a fingerprint, against 2,081 if one side flipped two bits.

Only different fingerprints are compared: all documents with one fingerprint are one node.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listing_risk.llm.components import connected_components
from listing_risk.llm.storage import kept

BITS = 64
SEED = 42

#: Shingle hashes whose bits are counted at once, which bounds memory for very long texts.
HASHES_AT_ONCE = 1 << 15


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """The fingerprint of a UTF-8 text as a signed 64-bit integer; 0 if it has no words.

    A-Z are lower-cased and words end at ASCII white space. A bit is set if it is set in over
    half of the hashes of all word shingles, repeated ones included. A text of fewer words
    than a shingle is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    shingles = zip(*(words[start:] for start in range(min(shingle_words, len(words)))))
    digest = xxhash.xxh64_digest
    hashes = [digest(shingle, SEED) for shingle in map(b" ".join, shingles)]
    counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), HASHES_AT_ONCE):
        part = np.frombuffer(b"".join(hashes[start : start + HASHES_AT_ONCE]), np.uint8)
        counts += np.unpackbits(part.reshape(-1, BITS // 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """``(doc_id, fp)`` for every row; a null text counts as empty and has fingerprint 0."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text or b"", shingle_words) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], ["doc_id", "fp"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(of_batches, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, fp long")


def signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def variant_masks(max_distance: int) -> list[tuple[int, list[int]]]:
    """For each round of variants, the bits that are looked at and the flips made among them."""
    cuts = [0, 21, 42, BITS] if max_distance % 2 else [0, 0]
    rounds = []
    for low, high in zip(cuts, cuts[1:]):
        seen = [bit for bit in range(BITS) if not low <= bit < high]
        flips = [sum(1 << bit for bit in some) for n in range(max_distance // 2 + 1) for some in combinations(seen, n)]
        rounds.append((signed(sum(1 << bit for bit in seen)), [signed(flip) for flip in flips]))
    return rounds


def link_meeting(variants: np.ndarray, prints: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links among fingerprints that share a variant and are near enough; rows come sorted by variant.

    Every pair is compared, but only links that span each connected group are returned, so
    there are fewer links than rows.
    """
    again = variants[1:] == variants[:-1]
    meets = np.zeros(len(variants), bool)
    meets[1:] |= again
    meets[:-1] |= again
    variants, prints = variants[meets], prints[meets]
    lefts, rights = [], []
    rows = np.arange(len(variants))
    step = 1
    while len(rows := rows[rows + step < len(variants)]) and len(rows := rows[variants[rows] == variants[rows + step]]):
        differing = (prints[rows] ^ prints[rows + step]).view(np.uint64)
        near = rows[np.bitwise_count(differing) <= max_distance]
        lefts.append(near)
        rights.append(near + step)
        step += 1
    group = np.arange(len(variants))
    if lefts:
        left, right = np.concatenate(lefts), np.concatenate(rights)
        while len(left):
            one, other = group[left], group[right]
            np.minimum.at(group, np.maximum(one, other), np.minimum(one, other))
            # all rows point to the first of their group again, so only those are moved and no group is parted
            while (group[group] != group).any():
                group = group[group]
            open_links = group[left] != group[right]
            left, right = left[open_links], right[open_links]
    apart = prints != prints[group]
    return prints[apart], prints[group][apart]


def near_links(prints: DataFrame, max_distance: int = 3) -> DataFrame:
    """Links ``(a, b)`` that connect all different fingerprints (column ``fp``) within the distance."""
    emitted = None
    for seen, flips in variant_masks(max_distance):
        variant = F.explode(F.transform(F.lit(flips), lambda flip: F.col("fp").bitwiseAND(F.lit(seen)).bitwiseXOR(flip)))
        part = prints.select(variant.alias("variant"), "fp")
        emitted = part if emitted is None else emitted.union(part)

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        variants = np.empty(0, np.int64)
        held = np.empty(0, np.int64)
        for batch in batches:
            variants = np.concatenate([variants, batch.column(0).to_numpy()])
            held = np.concatenate([held, batch.column(1).to_numpy()])
            if not len(variants):
                continue
            # rows of the last variant wait, as the next batch may have more of them
            whole = np.searchsorted(variants, variants[-1])
            yield links(variants[:whole], held[:whole])
            variants, held = variants[whole:], held[whole:]
        yield links(variants, held)

    def links(variants: np.ndarray, held: np.ndarray) -> pa.RecordBatch:
        a, b = link_meeting(variants, held, max_distance)
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    met = emitted.repartition("variant").sortWithinPartitions("variant")
    return met.mapInArrow(of_batches, "a long, b long").distinct()


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """One row per document: ``doc_id, fp, component_id``.

    ``component_id`` is the smallest id that links of at most ``max_distance`` differing bits
    lead to, the document's own included. Texts without words (null, empty, white space) have
    fingerprint 0 and are linked like any other. Rows without an id take part, but never name a
    component unless it has no id at all (then ``component_id`` is null). Repeated rows share
    their result. An empty table gives an empty result.
    """
    rows = kept(fingerprints(docs, id_col, text_col, shingle_words))
    nodes = kept(rows.groupBy("fp").agg(F.min("doc_id").alias("lowest")))
    found = connected_components(near_links(nodes.select("fp"), max_distance))
    grouped = nodes.join(found.withColumnRenamed("node", "fp"), "fp")
    named = grouped.groupBy("component").agg(F.min("lowest").alias("component_id"))
    linked = grouped.join(named, "component").select("fp", "component_id")
    component = nodes.join(linked, "fp", "left").select("fp", F.coalesce("component_id", "lowest").alias("component_id"))
    return rows.join(component, "fp").select("doc_id", "fp", "component_id")
