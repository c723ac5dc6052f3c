"""Packing: ids of the tokenizer itself, whole documents, gapless sequences without padding."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from emporium.llm.packing import TOKENIZER_FILE, WordEncoder, packed

PATH = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@pytest.fixture(scope="module")
def plain():
    tokenizer = Tokenizer.from_file(PATH)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def test_ids_are_those_of_the_tokenizer(plain):
    with open(PATH, encoding="utf-8") as file:
        encode = WordEncoder(file.read())
    rng = random.Random(5)
    letters = "aAbZ'sStTéÉé́ΣσςİıßẞǅÅÅ  \u0085\x1c\x1f\t\n\r\x0b  19٣½²!<|>.中文😀‍ำﬁ"
    texts = ["", " ", "IT'S ΟΔΟΣ <|endoftext|> done", "x" * 5000, *("".join(rng.choices(letters, k=rng.randint(1, 40))) for _ in range(4000))]
    for text in texts:
        assert np.frombuffer(encode(text), "<u4").tolist() == plain(text), ascii(text)


@pytest.mark.parametrize("length", [7, 64])
def test_every_id_lies_in_one_place(spark, plain, length):
    rng = random.Random(length)
    texts = [None, "", " \n", *(" ".join(rng.choices(["one", "two", "Three!", "é"], k=int(rng.paretovariate(0.7)) % 900)) for _ in range(400))]
    rows = [(i if i != 9 else None, text, 1, "x") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, offset int, length string").repartition(3)
    found = packed(docs, PATH, length).collect()
    by_document, by_sequence = {}, {}
    for piece in found:
        by_document.setdefault(piece.doc_id, []).append(piece)
        by_sequence.setdefault(piece.sequence_id, []).append(piece)
    for doc_id, text, *_ in rows:
        pieces = sorted(by_document.pop(doc_id), key=lambda piece: piece.start)
        ids = np.frombuffer(b"".join(piece.token_ids for piece in pieces), "<u4").tolist()
        assert ids == plain(text or "") + [2] and {piece.doc_tokens for piece in pieces} == {len(ids)}
        assert [piece.start for piece in pieces] == [sum(p.length for p in pieces[:i]) for i in range(len(pieces))]
    assert not by_document
    for pieces in by_sequence.values():
        pieces.sort(key=lambda piece: piece.offset)
        assert [piece.offset for piece in pieces] == [sum(p.length for p in pieces[:i]) for i in range(len(pieces))]
        fill = sum(piece.length for piece in pieces)
        assert fill == length or fill < length and fill & (fill - 1) == 0
    assert packed(docs.limit(0), PATH).count() == 0
