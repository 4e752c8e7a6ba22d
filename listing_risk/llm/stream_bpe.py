"""Byte-pair encoding as a stream: tokens leave as soon as no later text can change them.

What follows a place in a text can only change tokens before it through a chain of merges: each
one takes in the token to the left of what changed so far, and has a lower priority than the one
before. The longest such chain of a merge list is its *sufficient lookahead*, some hundred bytes.
A token that ends this far before the end of what was read is final. So a piece of text of any
length is encoded in windows of fixed size, and decoded by a state machine that holds back only
the bytes of an unfinished character.
"""

from __future__ import annotations

import codecs
import json
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import batched, chain, groupby

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from listing_risk.llm.bpe import SPLIT_PATTERN, id_arrays, in_slices

#: Bytes that join the window at a time, besides the lookahead.
STEP = 512

#: Most bytes of a short piece. Short ones are merged side by side and remembered.
SHORT_PIECE = 32

#: Short pieces that a Python worker remembers (about 40 MB); it starts afresh when there are more.
REMEMBERED_PIECES = 250_000

#: Most characters of a text whose ids leave in one block.
SHORT_TEXT = 100_000

#: Pieces of a longer text whose ids form a block.
PIECES_AT_ONCE = 20_000

#: Greater than the rank of any merge.
NO_MERGE = 1 << 40


def byte_characters() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary file stands for.

    Printable Latin-1 characters stand for themselves, the other bytes for those from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in set(printable)]
    return {chr(byte): byte for byte in printable} | {chr(0x100 + place): byte for place, byte in enumerate(others)}


def sufficient_lookahead(merges: list[tuple[bytes, bytes]]) -> int:
    """How many bytes before the end of what was read tokens are final, for merges in order of rank.

    If merge (u, v) happens or not depending on later text, then so may a later merge (s, t) to its
    left, where t starts with u as built by earlier merges. Longest chains are summed up from the
    last merge to the first.
    """
    first_part = {u + v: u for u, v in merges}
    longest: dict[bytes, int] = {}
    for u, v in reversed(merges):
        length = len(u) + longest.get(u, 0)
        start: bytes | None = v
        while start is not None:
            longest[start] = max(length, longest.get(start, 0))
            start = first_part.get(start)
    return max(longest.values(), default=0)


class StreamEncoder(dict):
    """Encodes texts by a tokenizer file, and decodes their ids.

    As a dictionary, it holds the packed ids of short pieces and of added tokens.
    """

    def __init__(self, tokenizer_json: str):
        """Read a byte-level BPE tokenizer.

        A tokenizer that changes the text before or cuts it in its own way is an error, as are
        added tokens that take in the white space around them.
        """
        super().__init__()
        file = json.loads(tokenizer_json)
        model, cut = file["model"], file["pre_tokenizer"]
        plain = not file["normalizer"] and cut["type"] == "ByteLevel" and cut["use_regex"] and not cut["add_prefix_space"]
        added = file["added_tokens"]
        if not plain or model["type"] != "BPE" or any(token["lstrip"] or token["rstrip"] or token["single_word"] for token in added):
            raise ValueError("only plain byte-level BPE tokenizers are supported")
        of_character = byte_characters()
        ids = {bytes(map(of_character.__getitem__, token)): i for token, i in model["vocab"].items()}
        merges = [tuple(bytes(map(of_character.__getitem__, part)) for part in (pair if isinstance(pair, list) else pair.split(" "))) for pair in model["merges"]]
        self.check_order(merges)
        self.lookahead = sufficient_lookahead(merges)
        self.byte_ids = [ids[bytes([byte])] for byte in range(256)]
        self.rank_of = {(ids[u], ids[v]): rank for rank, (u, v) in enumerate(merges)}
        self.merged = [ids[u + v] for u, v in merges]
        # the same merges as arrays, by ascending pair; the last entry stands for pairs that don't merge
        pairs = np.array([left << 32 | right for left, right in self.rank_of], np.int64)
        order = np.argsort(pairs)
        self.sorted_pairs = np.append(pairs[order], np.iinfo(np.int64).max)
        self.sorted_ranks = np.append(order, NO_MERGE)
        self.token_bytes = {i: token for token, i in ids.items()} | {token["id"]: token["content"].encode() for token in added}
        self.added = {token["content"]: array("i", [token["id"]]).tobytes() for token in added}
        # added tokens aren't cut; where several start, the longest counts
        contents = sorted(self.added, key=len, reverse=True)
        self.find_added = regex.compile("|".join(map(regex.escape, contents))).finditer if contents else None
        self.cut = regex.compile(SPLIT_PATTERN)

    @staticmethod
    def check_order(merges: list[tuple[bytes, bytes]]) -> None:
        """Fail if a merge needs a token that only a later one makes."""
        made = {bytes([byte]) for byte in range(256)}
        for u, v in merges:
            if u not in made or v not in made:
                raise ValueError(f"the merge of {u!r} and {v!r} comes before its parts")
            made.add(u + v)

    def merge(self, ids: list[int]) -> list[int]:
        """Merge the pairs of lowest rank, from left to right, until no pair merges."""
        rank = self.rank_of.get
        ranks = [rank(pair, NO_MERGE) for pair in zip(ids, ids[1:])]
        while ranks and (lowest := min(ranks)) < NO_MERGE:
            at = ranks.index(lowest)
            # a merge makes no further pair of the same rank, so the others of this rank come next
            while at >= 0:
                ids[at : at + 2] = [self.merged[lowest]]
                del ranks[at]
                if at:
                    ranks[at - 1] = rank((ids[at - 1], ids[at]), NO_MERGE)
                if at < len(ranks):
                    ranks[at] = rank((ids[at], ids[at + 1]), NO_MERGE)
                at = ranks.index(lowest, at) if lowest in ranks else -1
        return ids

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of ids; -1 stands for no token."""
        pairs = left.astype(np.int64) << 32 | right
        places = np.searchsorted(self.sorted_pairs, pairs)
        return np.where(self.sorted_pairs[places] == pairs, self.sorted_ranks[places], NO_MERGE)

    def merge_together(self, pieces: list[bytes]) -> Iterator[bytes]:
        """The packed ids of short pieces. Each step merges the leftmost pair of lowest rank in all of them."""
        sizes = np.array([len(piece) for piece in pieces])
        width = int(sizes.max())
        raw = np.frombuffer(b"".join(piece.ljust(width, b"\0") for piece in pieces), np.uint8).reshape(-1, width)
        columns = np.arange(width)
        # one row a piece, with -1 behind its last token
        ids = np.where(columns < sizes[:, None], np.array(self.byte_ids, np.int32)[raw], -1)
        merged = np.array(self.merged, np.int32)
        rows, current = np.arange(len(pieces)), ids
        ranks = self.pair_ranks(current[:, :-1], current[:, 1:])
        while len(rows) and ranks.shape[1]:
            at = ranks.argmin(axis=1)
            lowest = ranks[np.arange(len(rows)), at]
            merging = lowest < NO_MERGE
            ids[rows[~merging]] = current[~merging]
            rows, current, ranks, at, lowest = rows[merging], current[merging], ranks[merging], at[merging], lowest[merging]
            every = np.arange(len(rows))
            current[every, at] = merged[lowest]
            # close the gap behind the new token
            current = np.take_along_axis(np.pad(current, ((0, 0), (0, 1)), constant_values=-1), columns + (columns > at[:, None]), axis=1)
            ranks = np.take_along_axis(np.pad(ranks, ((0, 0), (0, 1)), constant_values=NO_MERGE), columns[:-1] + (columns[:-1] > at[:, None]), axis=1)
            before, last = np.maximum(at - 1, 0), np.minimum(at, width - 2)
            ranks[every, before] = self.pair_ranks(current[every, before], current[every, before + 1])
            ranks[every, last] = self.pair_ranks(current[every, last], current[every, last + 1])
        return (row[:count].tobytes() for row, count in zip(ids, (ids >= 0).sum(axis=1).tolist()))

    def learn(self, pieces: Iterable[str]) -> None:
        """Remember the ids of all short pieces among the given ones."""
        pieces = set(pieces)
        new = pieces - self.keys()
        if len(self) + len(new) > REMEMBERED_PIECES:
            self.clear()
            new = pieces
        self.update(self.added)
        encoded = sorted(((piece.encode(), piece) for piece in new - self.added.keys()), key=lambda both: len(both[0]))
        # pieces of similar length go together
        for _, alike in groupby(encoded, key=lambda both: len(both[0]).bit_length()):
            raw, names = zip(*alike)
            if len(raw[-1]) <= SHORT_PIECE:
                self.update(zip(names, self.merge_together(raw)))

    def stream_piece(self, piece: str) -> Iterator[bytes]:
        """The packed ids of a piece of any length, window by window, as they become final."""
        window = b""
        for start in range(0, len(piece), STEP):
            window += piece[start : start + STEP].encode()
            ids = self.merge([self.byte_ids[byte] for byte in window])
            if start + STEP < len(piece):
                ends = np.cumsum([len(self.token_bytes[i]) for i in ids])
                final = int(np.searchsorted(ends, len(window) - self.lookahead, side="right"))
                ids = ids[:final]
                window = window[ends[final - 1] :] if final else window
            yield array("i", ids).tobytes()

    def __missing__(self, piece: str) -> bytes:
        """The packed ids of a piece that is too long to be remembered."""
        return b"".join(self.stream_piece(piece))

    def pieces(self, text: str) -> Iterator[str]:
        """The pieces of a text one after the other, added tokens whole."""
        done = 0
        for found in self.find_added(text) if self.find_added else ():
            yield from map(regex.Match.group, self.cut.finditer(text, done, found.start()))
            yield found.group()
            done = found.end()
        yield from map(regex.Match.group, self.cut.finditer(text, done))

    def stream_long(self, text: str) -> Iterator[np.ndarray]:
        """The ids of a text of any length, block by block."""
        for pieces in batched(self.pieces(text), PIECES_AT_ONCE):
            self.learn(piece for piece in pieces if len(piece) <= SHORT_PIECE)
            for long, group in groupby(pieces, key=lambda piece: len(piece) > STEP and piece not in self):
                blocks = chain.from_iterable(map(self.stream_piece, group)) if long else [b"".join(map(self.__getitem__, group))]
                yield from (np.frombuffer(packed, np.int32) for packed in blocks)

    def stream(self, texts: list[str]) -> Iterator[Iterable[np.ndarray]]:
        """For each text, its ids as blocks of 32-bit integers."""
        plain = self.cut.findall
        cut = [
            None if len(text) > SHORT_TEXT else [*self.pieces(text)] if any(map(text.__contains__, self.added)) else plain(text)
            for text in texts
        ]
        self.learn(chain.from_iterable(filter(None, cut)))
        for text, pieces in zip(texts, cut):
            yield self.stream_long(text) if pieces is None else [np.frombuffer(b"".join(map(self.__getitem__, pieces)), np.int32)]

    def text_blocks(self, blocks: Iterable[np.ndarray]) -> Iterator[str]:
        """The text of ids that come in blocks; a character whose bytes are spread over several waits for its last."""
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        for ids in blocks:
            yield machine.decode(b"".join(map(self.token_bytes.__getitem__, ids.tolist())))
        yield machine.decode(b"", final=True)


@lru_cache(maxsize=2)
def encoder(tokenizer_json: str) -> StreamEncoder:
    """The encoder of a tokenizer file's content; a Python worker builds it once."""
    return StreamEncoder(tokenizer_json)


def encode(text: Column, tokenizer_json: str) -> Column:
    """The token ids of each whole text as ``array<int>``; null counts as empty (no ids)."""

    @F.arrow_udf("array<int>")
    def to_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        stream = encoder(tokenizer_json).stream
        for texts in in_slices(batches):
            rows = [np.concatenate([*blocks]) for blocks in stream([text or "" for text in texts.to_pylist()])]
            ends = np.cumsum([0, *map(len, rows)])
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.empty(0, np.int32), *rows])))

    return to_ids.asNondeterministic()(text)


def decode(ids: Column, tokenizer_json: str) -> Column:
    """The text of token ids, added tokens included; null ids give null, an unknown id is an error.

    Bytes that form no character become U+FFFD.
    """

    @F.arrow_udf("string")
    def to_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        blocks = encoder(tokenizer_json).text_blocks
        for lists in in_slices(batches):
            yield pa.array([None if ids is None else "".join(blocks([ids])) for ids in id_arrays(lists)], pa.string())

    return to_text(ids)
