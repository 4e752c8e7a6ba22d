"""Words of a text as numbers, for models over hashed terms."""

from __future__ import annotations

from functools import cache
from itertools import groupby

import xxhash

#: Words whose codes a Python worker remembers (about 30 MB); it starts afresh when full.
REMEMBERED_WORDS = 150_000


class WordCodes(dict):
    """The 64-bit hash of each word, worked out when first asked for."""

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        code = self[word] = self.code(word)
        return code

    def code(self, word: str) -> int:
        return xxhash.xxh64_intdigest(word.encode())


class ShapedWordCodes(WordCodes):
    """A word's hash in the upper 32 bits and that of its shape in the lower.

    The shape keeps the kinds of characters, runs as one: ``Word,`` is ``Aa,`` and ``NOW!!`` is ``A!``.
    """

    def code(self, word: str) -> int:
        kinds = ("A" if c.isupper() else "a" if c.isalpha() else "0" if c.isdigit() else c for c in word)
        shape = "".join(kind for kind, _ in groupby(kinds))
        return (xxhash.xxh32_intdigest(word.encode()) << 32) | xxhash.xxh32_intdigest(shape.encode())


@cache
def word_codes() -> WordCodes:
    """The codes that a Python worker keeps from task to task."""
    return WordCodes()


@cache
def shaped_codes() -> ShapedWordCodes:
    """As :func:`word_codes`, with shapes."""
    return ShapedWordCodes()
