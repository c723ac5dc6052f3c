"""The codec agrees with the reference tokenizer library and gives back every text."""

from __future__ import annotations

import os
import random

import pytest
import tiktoken

from emporium.llm import byte_bpe

RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), byte_bpe.RANK_FILE)
pytestmark = pytest.mark.skipif(not os.path.exists(RANKS), reason="needs TOKENIZER_DIR")
# The split pattern as the tokenizer library spells it.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ODD = ["", " ", "\n\n  \t", "a", "\x1c\x85 x", "it's we'll 'S", "é" * 999, "a" * 20_001, " " * 5000, "日本語のテキスト😀👍🏽", "<|endoftext|>"]


@pytest.fixture(scope="module")
def reference():
    return tiktoken.Encoding("reference", pat_str=PATTERN, mergeable_ranks=byte_bpe.read_ranks(RANKS), special_tokens={})


def test_random_texts_encode_like_the_reference(reference):
    codec, draw = byte_bpe.Codec(byte_bpe.read_ranks(RANKS)), random.Random(7)
    alphabets = ["ab", "theiran \n", "\x1c\x85  \t\r\n a1", "éèüñß日本語😀", ".,!?-=_'", "0123456789", "abcdefghij"]
    texts = ODD + ["".join(draw.choices(draw.choice(alphabets), k=draw.choice([3, 40, 400]))) for _ in range(3000)]
    for text in texts:
        ids = codec.encode(text)
        assert list(ids) == reference.encode_ordinary(text), text[:80]
        assert codec.decode(ids) == text.encode()


def test_documents_of_any_kind(spark, reference):
    rows = [(i, text, "x") for i, text in enumerate([*ODD, None])] + [(3, "a", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")
    got = sorted((r.doc_id, r.n_tokens, list(byte_bpe.unpack(bytes(r.token_ids)))) for r in byte_bpe.tokenized(docs, RANKS).collect())
    assert got == sorted((i, len(ids), ids) for i, text, _ in rows for ids in [reference.encode_ordinary(text or "")])
    assert byte_bpe.tokenized(docs.limit(0), RANKS).count() == 0


def test_copies_side_by_side_are_encoded_once():
    done = []
    encode = byte_bpe.once_in_a_row(lambda text: done.append(text) or text.upper())
    assert [encode(text) for text in ["a", "a", None, "a", "", "", "b", "a"]] == ["A", "A", None, "A", "", "", "B", "A"]
    assert done == ["a", "", "b", "a"]


def test_pieces_in_use_stay_remembered(monkeypatch):
    monkeypatch.setattr(byte_bpe, "REMEMBERED", 8)
    encoded = []
    pieces = byte_bpe.Pieces(lambda piece: encoded.append(piece) or byte_bpe.array("I", [len(piece)]))
    for i in range(100):
        assert pieces[" often"] == byte_bpe.array("I", [6]).tobytes() and pieces[f"rare{i:02}"]
        assert len(pieces) + len(pieces.earlier) <= 8
    assert encoded.count(" often") == 1 and len(encoded) == 101
