"""Streamed encoding against the tokenizer library, on texts made up here."""

import json
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from listing_risk.llm import stream_bpe

tokenizers = pytest.importorskip("tokenizers")


def tokenizer_file(merges):
    """A byte-level tokenizer with the given merges and two added tokens."""
    characters = [*stream_bpe.byte_characters()]
    vocabulary = {token: number for number, token in enumerate(dict.fromkeys([*characters, *(a + b for a, b in merges)]))}
    added = [
        {"id": len(vocabulary) + number, "content": content, "single_word": False, "lstrip": False, "rstrip": False, "normalized": False, "special": True}
        for number, content in enumerate(["<|end|>", "<|end|>!"])
    ]
    byte_level = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}
    model = {"type": "BPE", "vocab": vocabulary, "merges": [[a, b] for a, b in merges]}
    return json.dumps(
        {"version": "1.0", "truncation": None, "padding": None, "added_tokens": added, "normalizer": None,
         "pre_tokenizer": byte_level, "post_processor": None, "decoder": byte_level, "model": model}
    )


def random_merges(seed, size=40, letters="abc"):
    """Merges of tokens that earlier ones made, in random order."""
    chance = random.Random(seed)
    made, merges = [*letters], []
    while len(merges) < size:
        pair = chance.choice(made), chance.choice(made)
        if "".join(pair) not in made and len("".join(pair)) < 9:
            merges.append(pair)
            made.append("".join(pair))
    return merges


def encode_here(encoder, texts):
    return [np.concatenate([np.empty(0, np.int32), *blocks]).tolist() for blocks in encoder.stream(texts)]


@pytest.mark.parametrize("seed", range(30))
def test_windows_give_the_ids_of_the_whole_text(seed, monkeypatch):
    monkeypatch.setattr(stream_bpe, "STEP", 7)
    monkeypatch.setattr(stream_bpe, "SHORT_TEXT", 500)
    file = tokenizer_file(random_merges(seed))
    ours, library = stream_bpe.StreamEncoder(file), tokenizers.Tokenizer.from_str(file)
    chance = random.Random(seed)
    texts = ["".join(chance.choices("abc", k=chance.randint(0, 900))) for _ in range(30)]
    texts += ["ab <|end|>!" * 90 + "c" * 50, "<|end|>", ""]
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert encode_here(ours, texts) == expected
    for text, ids in zip(texts, expected):
        parts = (np.array(ids[start : start + 3]) for start in range(0, len(ids), 3))
        assert "".join(ours.text_blocks(parts)) == text


def test_no_later_text_changes_tokens_before_the_lookahead():
    for seed in range(30):
        encoder = stream_bpe.StreamEncoder(tokenizer_file(random_merges(seed)))
        chance = random.Random(seed)
        text = "".join(chance.choices("abc", k=encoder.lookahead + 30)).encode()
        final = None
        for _ in range(60):
            longer = text + "".join(chance.choices("abc", k=chance.randint(0, 12))).encode()
            ids = encoder.merge([encoder.byte_ids[byte] for byte in longer])
            ends = np.cumsum([len(encoder.token_bytes[i]) for i in ids])
            now = [i for i, end in zip(ids, ends) if end <= 30]
            final = now if final is None else final
            assert now == final


FILE = tokenizer_file([("t", "h"), ("th", "e"), ("Ã", "©"), ("Ġ", "the")])


@settings(deadline=None, max_examples=200)
@given(st.text(st.characters(exclude_categories=["Cs", "Cn"]), max_size=80))
def test_any_text_equals_the_library_and_comes_back(text):
    encoder, library = stream_bpe.encoder(FILE), tokenizers.Tokenizer.from_str(FILE)
    [ids] = encode_here(encoder, [text])
    assert ids == library.encode(text, add_special_tokens=False).ids
    assert "".join(encoder.text_blocks([np.array(ids, np.int32)])) == text


def test_columns(documents):
    texts = ["", None, " the café the", "the" * 70_000, "the<|end|>the", " the café the"]
    rows = documents(*enumerate(texts)).select("text", stream_bpe.encode(F.col("text"), FILE).alias("ids"))
    library = tokenizers.Tokenizer.from_str(FILE)
    for row in rows.withColumn("back", stream_bpe.decode(F.col("ids"), FILE)).collect():
        assert row.ids == library.encode(row.text or "", add_special_tokens=False).ids
        assert row.back == (row.text or "")
    assert documents().select(stream_bpe.encode(F.col("text"), FILE)).count() == 0


def test_bytes_that_form_no_character_are_replaced():
    encoder = stream_bpe.encoder(FILE)
    assert "".join(encoder.text_blocks([np.array([encoder.byte_ids[0xC3]]), np.array([encoder.byte_ids[0x41]])])) == "�A"


def test_merges_out_of_order_are_an_error():
    with pytest.raises(ValueError, match="comes before its parts"):
        stream_bpe.StreamEncoder(tokenizer_file([("th", "e"), ("t", "h")]))
