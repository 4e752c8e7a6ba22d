"""Byte-level byte-pair encoding of texts, and decoding of token ids.

A text is cut into pieces by a split pattern and each piece's UTF-8 bytes are merged on their
own. A segment tree over the byte positions of a piece holds, for every live token, the rank
of the merge with its right neighbour; its root is the leftmost pair of lowest rank. A merge
changes three leaves, so a piece of n bytes takes O(n log n) steps, however long it is.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: How the byte-level vocabularies cut a text into pieces before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Pieces whose ids a Python worker remembers (about 100 MB). When half as many are new, those not asked for since are forgotten.
REMEMBERED_PIECES = 440_000

#: Texts that are encoded or decoded together.
ROWS_AT_ONCE = 500

#: Stands for the rank of a pair that is no token; greater than any rank.
NO_RANK = 1 << 40


def read_ranks(path: str) -> bytes:
    """The content of a rank file: one line per token, its bytes in base64 and its id."""
    with open(path, "rb") as file:
        return file.read()


def merge_bytes(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The token ids of one piece: merge the leftmost pair of lowest rank until none is left."""
    if piece in ranks:
        return [ranks[piece]]
    find = ranks.get
    end = len(piece)
    bits = end.bit_length()
    mask, none = (1 << bits) - 1, NO_RANK << bits
    # a node is the rank of a pair and its start, so the least one is the leftmost of lowest rank
    tree = [none] * end + [find(piece[start : start + 2], NO_RANK) << bits | start for start in range(end - 1)] + [none]
    for node in range(end - 1, 0, -1):
        first, second = tree[2 * node], tree[2 * node + 1]
        tree[node] = first if first < second else second

    following = list(range(1, end + 1))
    previous = list(range(-1, end - 1))
    while tree[1] < none:
        left = tree[1] & mask
        right = following[left]
        stop = following[left] = following[right]
        before = previous[left]
        tree[end + right] = tree[end + left] = none
        if stop < end:
            previous[stop] = left
            tree[end + left] = find(piece[left : following[stop]], NO_RANK) << bits | left
        if before >= 0:
            tree[end + before] = find(piece[before:stop], NO_RANK) << bits | before
        for node in (right, left, before) if before >= 0 else (right, left):
            node = (end + node) >> 1
            while node:
                lowest, second = tree[2 * node], tree[2 * node + 1]
                if second < lowest:
                    lowest = second
                if tree[node] == lowest:
                    break
                tree[node] = lowest
                node >>= 1
    ids, start = [], 0
    while start < end:
        ids.append(ranks[piece[start : following[start]]])
        start = following[start]
    return ids


class PieceIds(dict):
    """Ids of pieces as packed 32-bit integers, worked out when first asked for."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks
        self.older: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= REMEMBERED_PIECES // 2:
            self.older = dict(self)
            self.clear()
        packed = self.older.get(piece)
        if packed is None:
            packed = array("i", merge_bytes(piece.encode(), self.ranks)).tobytes()
        self[piece] = packed
        return packed


@lru_cache(maxsize=2)
def vocabulary(rank_file: bytes) -> tuple[PieceIds, dict[int, bytes]]:
    """The encoder and the bytes of each id; a Python worker builds them once."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
    return PieceIds(ranks), {rank: token for token, rank in ranks.items()}


def encode_texts(texts: pa.Array, rank_file: bytes, split_pattern: str = SPLIT_PATTERN) -> pa.ListArray:
    """The token ids of some texts."""
    ids_of = vocabulary(rank_file)[0].__getitem__
    cut = regex.compile(split_pattern).findall
    packed = [b"".join(map(ids_of, cut(text or ""))) for text in texts.to_pylist()]
    ends = np.cumsum([0, *map(len, packed)]) // 4
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(packed), np.int32)))


def encode(text: Column, rank_file: bytes, split_pattern: str = SPLIT_PATTERN) -> Column:
    """Token ids of each whole text as ``array<int>``; a null text counts as empty (no ids)."""

    @F.arrow_udf("array<int>")
    def to_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in in_slices(batches):
            yield encode_texts(texts, rank_file, split_pattern)

    # so marked, Spark encodes once however many columns are derived from the ids
    return to_ids.asNondeterministic()(text)


def encode_checked(text: Column, rank_file: bytes) -> Column:
    """As :func:`encode`, with whether the ids decode to the same bytes: ``struct<ids, decodes_back>``.

    Both happen in one Python worker, so a task holds the vocabulary once.
    """

    @F.arrow_udf("ids array<int>, decodes_back boolean")
    def to_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in in_slices(batches):
            lists = encode_texts(texts, rank_file)
            same = [decode_ids(ids, rank_file) == (text or "").encode() for ids, text in zip(id_arrays(lists), texts.to_pylist())]
            yield pa.StructArray.from_arrays([lists, pa.array(same, pa.bool_())], ["ids", "decodes_back"])

    return to_ids.asNondeterministic()(text)


def decode(ids: Column, rank_file: bytes) -> Column:
    """The bytes that token ids stand for; null ids give null, an unknown id is an error."""

    @F.arrow_udf("binary")
    def to_bytes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in in_slices(batches):
            yield pa.array([decode_ids(ids, rank_file) for ids in id_arrays(lists)], pa.binary())

    return to_bytes(ids)


def decode_ids(ids: np.ndarray | None, rank_file: bytes) -> bytes | None:
    """The bytes of one text's ids."""
    return None if ids is None else b"".join(map(vocabulary(rank_file)[1].__getitem__, ids.tolist()))


def in_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Parts of each batch, so that a task never holds Python objects for a whole one."""
    for batch in batches:
        for start in range(0, len(batch), ROWS_AT_ONCE):
            yield batch.slice(start, ROWS_AT_ONCE)


def id_arrays(lists: pa.Array) -> Iterator[np.ndarray | None]:
    """Each row's ids; None for null."""
    values = lists.values.to_numpy(zero_copy_only=False)
    offsets = lists.offsets.to_pylist()
    for row, there in enumerate(lists.is_valid().to_pylist()):
        yield values[offsets[row] : offsets[row + 1]] if there else None
