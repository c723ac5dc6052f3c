"""Byte-level byte-pair encoding as a tree reduction, and its decoding.

Encodings form a monoid: the encoding of a text can be joined from those of its two halves. A sequence
of tokens is the encoding of its bytes exactly when every two neighbours are, so a join re-encodes only a
window around the seam and widens it until the tokens on both of its edges fit their outer neighbours.
Pieces of any length cost about their length, whichever way a text is cut.

Token ids travel as packed little-endian unsigned 32-bit integers, the layout of token shards.
"""

from __future__ import annotations

import base64
import os
import sys
from array import array
from collections.abc import Callable, Iterator

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.common import read_documents, text_of

# The split pattern of the rank files, with white space spelt as the Unicode property.
PIECE = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
         r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: A worker forgets its remembered pieces and pairs beyond this many, which bounds its memory.
REMEMBERED = 100_000
LONGEST_REMEMBERED = 64
#: Stretches of at most so many bytes are leaves of the reduction.
LEAF = 16


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks, from lines of base64 text and number."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class Pieces(dict):
    """Packed ids of the pieces met lately; others are encoded when they are asked for.

    When half of what may be remembered is full, it becomes the earlier half, from which pieces still in use return.
    """

    def __init__(self, encode: Callable[[str], array]):
        super().__init__()
        self.encode = encode
        self.earlier: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        ids = self.earlier.get(piece) or self.encode(piece).tobytes()
        if len(piece) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED // 2:
                self.earlier = dict(self)
                self.clear()
            self[piece] = ids
        return ids


class Codec:
    """Encode and decode texts with one table of ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.token_bytes = {rank: token for token, rank in ranks.items()}
        self.split = regex.compile(PIECE).findall
        self.pieces = Pieces(self.ids_of_piece)
        self.fitting: dict[tuple[int, int], bool] = {}

    def merge(self, data: bytes) -> list[int]:
        """Encode a window in one go: merge the pair of lowest rank, from left to right, until none is left."""
        get, none = self.ranks.get, len(self.ranks) << 1
        parts = [data[i:i + 1] for i in range(len(data))]
        pairs = [get(data[i:i + 2], none) for i in range(len(data) - 1)]
        while pairs and (lowest := min(pairs)) < none:
            token, at = self.token_bytes[lowest], pairs.index(lowest)
            pairs.append(lowest)  # where the search for further such pairs ends
            while at < len(pairs) - 1:
                parts[at] = token
                del parts[at + 1], pairs[at]
                if at:
                    pairs[at - 1] = get(parts[at - 1] + token, none)
                if at < len(pairs) - 1:
                    pairs[at] = get(token + parts[at + 1], none)
                at = pairs.index(lowest, at)
            pairs.pop()
        return [self.ranks[part] for part in parts]

    def fits(self, left: int, right: int) -> bool:
        """Whether two tokens stay as they are when they stand side by side."""
        known = self.fitting.get((left, right))
        if known is None:
            if len(self.fitting) >= REMEMBERED:
                self.fitting.clear()
            known = self.merge(self.token_bytes[left] + self.token_bytes[right]) == [left, right]
            self.fitting[left, right] = known
        return known

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """The encoding of two neighbouring stretches of bytes, from the encodings of each."""
        if not left or not right or self.fits(left[-1], right[0]):
            return left + right
        i = j = 1
        while True:
            i, j = min(i, len(left)), min(j, len(right))
            window = self.merge(self.decode(left[len(left) - i:] + right[:j]))
            holds_left = i == len(left) or self.fits(left[len(left) - i - 1], window[0])
            holds_right = j == len(right) or self.fits(window[-1], right[j])
            if holds_left and holds_right:
                return left[:len(left) - i] + window + right[j:]
            i, j = i if holds_left else 2 * i, j if holds_right else 2 * j

    def encode_piece(self, data: bytes) -> list[int]:
        """Encode one match of the split pattern: short ones in one go, others by halves that are then joined."""
        if len(data) <= LEAF:
            return self.merge(data)
        middle = len(data) // 2
        return self.join(self.encode_piece(data[:middle]), self.encode_piece(data[middle:]))

    def ids_of_piece(self, piece: str) -> array:
        data = piece.encode()
        return array("I", (self.ranks[data],) if data in self.ranks else self.encode_piece(data))

    def encode(self, text: str) -> array:
        """Token ids of a text; pieces never merge with each other, so theirs are simply lined up."""
        return array("I", b"".join(map(self.pieces.__getitem__, self.split(text))))

    def decode(self, ids) -> bytes:
        """Bytes of a sequence of ids: those of its halves, one after the other."""
        if len(ids) <= 4096:
            return b"".join(map(self.token_bytes.__getitem__, ids))
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


_current: list[Codec] = []


def _codec(ranks) -> Codec:
    """The codec of a worker, kept from task to task for as long as the ranks stay the same."""
    if not _current or _current[0].ranks != ranks.value:
        _current[:] = [Codec(ranks.value)]
    return _current[0]


def pack(ids: array) -> bytes:
    if sys.byteorder == "big":
        ids = array("I", ids)
        ids.byteswap()
    return ids.tobytes()


def unpack(data: bytes) -> array:
    ids = array("I", data)
    if sys.byteorder == "big":
        ids.byteswap()
    return ids


def once_in_a_row(work: Callable) -> Callable:
    """``work``, done once for equal values that follow each other, as copies of a text do in a mix; null gives null."""
    last = result = None

    def call(value):
        nonlocal last, result
        if value is None:
            return None
        if value != last:
            last, result = value, work(value)
        return result

    return call


def byte_bpe(spark: SparkSession, ranks: dict[bytes, int]) -> tuple[Callable[[Column], Column], Callable[[Column], Column]]:
    """Column functions that encode a text to packed ids and decode packed ids to bytes.

    Null gives null; the empty text gives no ids. The table of ranks is sent to every worker once; its size
    is that of the vocabulary, whatever the data.
    """
    shared = spark.sparkContext.broadcast(ranks)

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = _codec(shared)
        packed = once_in_a_row(lambda text: pack(codec.encode(text)))
        for texts in batches:
            yield pd.Series([packed(text) for text in texts], dtype=object)

    @F.pandas_udf("binary")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = _codec(shared)
        text_bytes = once_in_a_row(lambda ids: codec.decode(unpack(ids)))
        for packed in batches:
            yield pd.Series([text_bytes(ids) for ids in packed], dtype=object)

    return encode, decode


def tokenized(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``token_ids`` (packed) and ``decoded_sha256`` of every document; a null text has no tokens.

    The digest is that of the bytes which the ids decode to. Rows may repeat and other columns are ignored; an
    empty table gives an empty one.
    """
    encode, decode = byte_bpe(docs.sparkSession, read_ranks(ranks_path))
    encoded = docs.select("doc_id", encode(text_of("text")).alias("token_ids"))
    return encoded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids",
                          F.sha2(decode("token_ids"), 256).alias("decoded_sha256"))


def token_digests(spark: SparkSession, source_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Encode every document and decode the ids again; digests of both stand for the contents."""
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    return tokenized(read_documents(spark, source_dir), path).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), "decoded_sha256")
