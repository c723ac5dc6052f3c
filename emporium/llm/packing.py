"""Packing documents into training sequences of one length, online and by sums of squares.

Each task reads its documents once, in the order they come. It cuts off what fills whole sequences and
places the rest where the sum of squares of its level array grows least: the array counts, for every fill,
the open sequences that stand at it. Keeping these counts small and even leaves partners for documents of
every length, so few sequences stay open. At the end the emptiest open sequences are poured into the gaps
of the others, cut where needed, and the last one is cut at powers of two, which need no padding.
"""

from __future__ import annotations

import json
import os
from collections import defaultdict, deque
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from emporium.llm.common import read_documents, text_of

TOKENIZER_FILE, END_ID, LENGTH = "word_bpe_49k.json", 2, 4096
#: Open sequences that a task keeps before it closes them all, which bounds its memory.
MOST_OPEN = 4096
#: A worker forgets the words it remembers when they take so much memory, at so many bytes for each besides its text and ids.
REMEMBERED_BYTES, ENTRY_BYTES = 300 << 20, 160
FLUSH_BYTES = 8 << 20
PIECES = ("doc_id long, start long, length long, token_ids binary, doc_tokens long, sequence_id long, offset long")

Piece = tuple[tuple[int | None, int], int, np.ndarray]  # (document and its number of tokens), start, ids


def byte_letters() -> dict[int, str]:
    """The letter that byte-level vocabularies write for each byte: itself if visible, else the next from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [byte for byte in range(256) if byte not in visible]
    return {byte: chr(byte) for byte in visible} | {byte: chr(0x100 + i) for i, byte in enumerate(hidden)}


def lower(word: str) -> str:
    """Composed and lower-cased letter by letter, so without the Greek rule for the end of a word."""
    return word.lower() if word.isascii() else normalize("NFC", word).replace("\u03a3", "\u03c3").lower()


class WordEncoder:
    """Token ids of texts, for lower-case vocabularies whose tokens never cross white space.

    Repeated words are encoded once. Words and pieces are prepared here by the tokenizer's own rules, as the
    library's steps for it also track offsets, which take most of its time.
    """

    def __init__(self, definition: str):
        pattern = json.loads(definition)["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.split = regex.compile(pattern.replace(r"\s", r"\p{White_Space}")).findall
        self.merge = Tokenizer.from_str(definition).model.tokenize
        self.letters = byte_letters()
        self.parts: dict[str, bytes] = {}
        self.known: dict[str, bytes] = {}
        self.held = 0

    def __call__(self, text: str) -> bytes:
        """Ids of one text as packed unsigned 32-bit integers; markers of special tokens are ordinary text."""
        words, known = text.replace("\n", " ").split(" "), self.known
        for word in set(words).difference(known):
            known[word] = ids = b"".join(map(self.merged, self.split(lower(word))))
            self.held += ENTRY_BYTES + len(word) + len(ids)
        packed = b"".join(map(known.__getitem__, words))
        if self.held > REMEMBERED_BYTES:
            known.clear()
            self.parts.clear()
            self.held = 0
        return packed

    def merged(self, part: str) -> bytes:
        """Ids of one piece of a word; words differ in case and punctuation more often than in their pieces."""
        ids = self.parts.get(part)
        if ids is None:
            letters = part.encode().decode("latin-1").translate(self.letters)
            self.parts[part] = ids = np.array([token.id for token in self.merge(letters)], "<u4").tobytes()
            self.held += ENTRY_BYTES + len(part) + len(ids)
        return ids


@lru_cache(maxsize=1)
def encoder(definition: str) -> WordEncoder:
    """The encoder of a worker, kept from task to task."""
    return WordEncoder(definition)


def is_power_of_two(n: int) -> bool:
    return n & (n - 1) == 0


class Packer:
    """Open sequences of one task and the level array that counts them by fill."""

    def __init__(self, length: int):
        self.length = length
        self.levels = np.zeros(length + 1, np.int32)
        # Sequences that stand at a power of two need no padding, so they don't count as partly filled.
        self.counts = np.array([not is_power_of_two(fill) and fill < length for fill in range(length + 1)], np.int32)
        self.open: dict[int, list[list[Piece]]] = defaultdict(list)
        self.n_open = 0

    def level_for(self, size: int) -> int:
        """The fill whose sequence should take ``size`` tokens (0: a new one); among equals the fullest."""
        before, after = self.levels[:self.length + 1 - size], self.levels[size:]
        growth = self.counts[size:] * (2 * after + 1) - self.counts[:len(before)] * (2 * before - 1)
        growth[1:][before[1:] == 0] = np.iinfo(np.int32).max
        growth[0] = self.counts[size] * (2 * after[0] + 1)
        return len(growth) - 1 - int(growth[::-1].argmin())

    def add(self, document: tuple[int | None, int], ids: np.ndarray) -> Iterator[list[Piece]]:
        """Take one document in; yields the sequences that are full."""
        whole = len(ids) - len(ids) % self.length
        for start in range(0, whole, self.length):
            yield [(document, start, ids[start:start + self.length])]
        size = len(ids) - whole
        if not size:
            return
        fill = self.level_for(size)
        sequence = self.open[fill].pop() if fill else []
        sequence.append((document, whole, ids[whole:]))
        if fill:
            self.levels[fill] -= 1
            self.n_open -= 1
        if fill + size == self.length:
            yield sequence
            return
        self.levels[fill + size] += 1
        self.open[fill + size].append(sequence)
        self.n_open += 1
        if self.n_open >= MOST_OPEN:
            yield from self.close()

    def close(self) -> Iterator[list[Piece]]:
        """Finish all open sequences without padding."""
        partly = deque()
        for fill in sorted(self.open):
            if is_power_of_two(fill):
                yield from self.open[fill]
            else:
                partly.extend(self.open[fill])
        self.open.clear()
        self.levels[:], self.n_open = 0, 0
        while partly:
            sequence = partly.pop()  # the fullest takes from the emptiest
            fill = sum(len(ids) for _, _, ids in sequence)
            while fill < self.length and partly:
                giver = partly[0]
                document, start, ids = giver.pop()
                fits = ids[:self.length - fill]
                sequence.append((document, start, fits))
                fill += len(fits)
                if len(fits) < len(ids):
                    giver.append((document, start + len(fits), ids[len(fits):]))
                elif not giver:
                    partly.popleft()
            yield from [sequence] if fill == self.length else cut_at_powers_of_two(sequence, fill)


def cut_at_powers_of_two(sequence: list[Piece], fill: int) -> Iterator[list[Piece]]:
    """The pieces of a sequence dealt to shorter ones whose lengths are powers of two."""
    pieces = deque(sequence)
    while fill:
        room = 1 << (fill.bit_length() - 1)
        fill, part = fill - room, []
        while room:
            document, start, ids = pieces.popleft()
            part.append((document, start, ids[:room]))
            if len(ids) > room:
                pieces.appendleft((document, start + room, ids[room:]))
            room -= len(part[-1][2])
        yield part


def packed(docs: DataFrame, tokenizer_path: str, length: int = LENGTH, end_id: int = END_ID) -> DataFrame:
    """Pieces of documents, each with its place in a sequence: ``doc_id``, ``start`` (ids of the document before
    the piece), ``length``, ``token_ids`` (packed little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id``
    and ``offset`` in that sequence.

    A document's ids end with ``end_id``; a null or empty text has that id alone. Every id lies in exactly one
    piece. Sequences hold ``length`` ids or, for a few at the end of a task, a smaller power of two, so none
    needs padding. Rows may repeat or lack an id, other columns are ignored, and an empty table gives an empty
    one. Sequences depend on how the table is split into tasks, and are the same when a lost task runs again.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, packer, end = encoder(definition), Packer(length), np.array([end_id], "<u4").tobytes()
        number, rows, held = TaskContext.get().partitionId() << 40, [], 0

        def sequences() -> Iterator[list[Piece]]:
            for batch in batches:
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                    ids = np.frombuffer(encode(text.as_py()) + end, "<u4")
                    yield from packer.add((doc_id, len(ids)), ids)
            yield from packer.close()

        for sequence in sequences():
            offset = 0
            for (doc_id, doc_tokens), start, ids in sequence:
                rows.append((doc_id, start, len(ids), ids.tobytes(), doc_tokens, number, offset))
                offset += len(ids)
            number, held = number + 1, held + 4 * offset
            if held >= FLUSH_BYTES:
                yield as_batch(rows)
                rows, held = [], 0
        if rows:
            yield as_batch(rows)

    return docs.select("doc_id", text_of("text").alias("text")).mapInArrow(pack, PIECES)


def as_batch(rows: list[tuple]) -> pa.RecordBatch:
    names = [column.split()[0] for column in PIECES.split(", ")]
    types = [pa.binary() if name == "token_ids" else pa.int64() for name in names]
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), types)], names=names)


def packing_job(spark: SparkSession, source_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Pack all documents; a checksum stands for the ids of each piece."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return packed(read_documents(spark, source_dir), path).select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
