"""Personal data by patterns and by a linear-chain conditional random field.

Patterns find addresses, IP numbers, card and telephone numbers in their usual spelling. The random field reads
the shapes of words (letters, digits, signs) and their neighbours, and finds such data where the spelling is off:
"name (at) host . com", a number without its plus. It is trained on a small table of labelled sentences and
decoded by Viterbi for many stretches of text at once. All such data holds a digit, an at sign or the word "at", so
only what lies near one of them, or near the word "dot", is decoded; between such stretches every label is "other".
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.common import read_documents, text_of

KINDS = ("email", "ip", "card", "phone")
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
#: Never tried within a number, so that long ones take no longer than their length.
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
TOKEN = re.compile(r"[^\W\d_]+|[0-9]+|[^\w\s]|_")
#: Around these a stretch of text is read by the random field, with so many tokens on either side.
SIGNAL = re.compile(r"[0-9]+|@|\b(?:at|dot)\b", re.IGNORECASE)
MARGIN, LONGEST = 4, 96
FEATURES = 1 << 12


def luhn(digits: str) -> bool:
    """Whether a card number's check digit fits."""
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _valid(kind: str, found: str) -> bool:
    if kind == "ip":
        return all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in found.split("."))
    digits = re.sub("[^0-9]", "", found) if kind in ("card", "phone") else ""
    return kind == "email" or kind == "phone" and 8 <= len(digits) <= 15 or kind == "card" and 16 <= len(digits) <= 19 and luhn(digits)


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of each kind by its pattern, leftmost first and without overlap; matches that are not valid are dropped."""
    spans = []
    # An address can only begin in the run of its letters before an at sign, so the search starts there.
    at = text.find("@")
    end = 0
    while at >= 0:
        start = at
        while start > end and (text[start - 1].isascii() and text[start - 1].isalnum() or text[start - 1] in "._%+-"):
            start -= 1
        if found := EMAIL.match(text, start):
            spans.append(("email", *found.span()))
            end = found.end()
        at = text.find("@", max(end, at + 1))
    for kind, pattern in (("ip", IP), ("card", CARD), ("phone", PHONE)):
        spans += [(kind, *m.span()) for m in pattern.finditer(text) if _valid(kind, m.group())]
    return spans


def _shape(token: str) -> str:
    if token.isdigit():
        return f"{'0' * token.startswith('0')}d{min(len(token), 5)}"
    if token.isalpha():
        low = token.lower()
        return low if low in ("at", "dot", "com", "org", "net", "tel", "phone", "call", "card", "mail", "email", "ip") else "X" if token[0].isupper() else "x"
    return token


def features(tokens: list[str], gaps: list[bool]) -> np.ndarray:
    """Hashed features of each token: its shape, those of two neighbours on either side, and whether spaces are around."""
    shapes = ["^", "^", *map(_shape, tokens), "$", "$"]
    rows = []
    for i, gap in enumerate(gaps):
        a, b, c, d, e = shapes[i:i + 5]
        names = (c, f"{b}<{c}", f"{c}>{d}", f"{a}<{b}<{c}", f"{c}>{d}>{e}", f"{b}<{c}>{d}", f"{c}|{gap}", f"{b}|{gap}|{c}")
        rows.append([_bucket(k, name) for k, name in enumerate(names)])
    return np.array(rows, dtype=np.int64).reshape(-1, 8)


_buckets: dict[tuple[int, str], int] = {}


def _bucket(k: int, name: str) -> int:
    known = _buckets.get((k, name))
    if known is None:
        if len(_buckets) > 200_000:
            _buckets.clear()
        value = k + 1
        for byte in name.encode():
            value = (value * 1_000_003 ^ byte) & 0xFFFFFFFF
        known = _buckets[k, name] = (value ^ value >> 15) % FEATURES
    return known


@dataclass
class Field:
    """Weights of a feature with a label, and of a label after another; label 0 is "other"."""

    emit: np.ndarray
    move: np.ndarray


def _tokens(text: str, start: int = 0, end: int | None = None) -> tuple[list[str], list[bool], list[tuple[int, int]]]:
    found = list(TOKEN.finditer(text, start, len(text) if end is None else end))
    spans = [m.span() for m in found]
    return [m.group() for m in found], [i == 0 or spans[i][0] > spans[i - 1][1] for i in range(len(spans))], spans


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


def train(labelled: Iterable[tuple[str, list[tuple[str, str]]]], rounds: int = 60, rate: float = 0.3, penalty: float = 1e-3) -> Field:
    """Fit the field on sentences with their (kind, text) pairs, by gradient steps on the exact likelihood."""
    data = []
    for text, marked in labelled:
        tokens, gaps, spans = _tokens(text)
        labels = np.zeros(len(tokens), dtype=np.int64)
        for kind, part in marked:
            begin = text.index(part)
            labels[[i for i, (s, e) in enumerate(spans) if s >= begin and e <= begin + len(part)]] = 1 + KINDS.index(kind)
        data.append((features(tokens, gaps), labels))
    size = len(KINDS) + 1
    field = Field(np.zeros((FEATURES, size)), np.zeros((size, size)))
    seen = [np.full_like(field.emit, 1e-8), np.full_like(field.move, 1e-8)]
    for _ in range(rounds):
        emit, move = -penalty * field.emit, -penalty * field.move
        for x, y in data:
            score = field.emit[x].sum(axis=1)
            ahead, back = score.copy(), np.zeros_like(score)
            for i in range(1, len(x)):
                ahead[i] += _log_sum(ahead[i - 1][:, None] + field.move, 0)
            for i in range(len(x) - 2, -1, -1):
                back[i] = _log_sum(field.move + score[i + 1] + back[i + 1], 1)
            total = _log_sum(ahead[-1], 0)
            wrong = -np.exp(ahead + back - total)
            wrong[np.arange(len(y)), y] += 1
            np.add.at(emit, x, wrong[:, None, :])
            for i in range(1, len(x)):
                move -= np.exp(ahead[i - 1][:, None] + field.move + score[i] + back[i] - total)
                move[y[i - 1], y[i]] += 1
        for weights, step, sum_ in ((field.emit, emit, seen[0]), (field.move, move, seen[1])):
            sum_ += step ** 2
            weights += rate * step / np.sqrt(sum_)
    return field


def viterbi(field: Field, stretches: list[np.ndarray]) -> list[np.ndarray]:
    """The likeliest labels of each stretch; all stretches advance together, one token a step."""
    order = sorted(range(len(stretches)), key=lambda i: -len(stretches[i]))
    lengths = np.array([len(stretches[i]) for i in order])
    if not len(order):
        return []
    score = np.zeros((lengths[0], len(order), len(field.move)))
    for k, i in enumerate(order):
        score[:lengths[k], k] = field.emit[stretches[i]].sum(axis=1)
    best, came = score[0], np.zeros(score.shape, dtype=np.int8)
    ends = np.zeros((len(order), len(field.move)))
    for t in range(1, lengths[0]):
        live = int(np.searchsorted(-lengths, -t, side="left"))  # stretches longer than t
        ends[live:len(best)] = best[live:]
        ways = best[:live, :, None] + field.move
        came[t, :live] = ways.argmax(axis=1)
        best = ways.max(axis=1) + score[t, :live]
    ends[:len(best)] = best
    labels: list[np.ndarray] = [np.empty(0)] * len(order)
    for k, i in enumerate(order):
        path = np.empty(lengths[k], dtype=np.int8)
        path[-1] = ends[k].argmax()
        for t in range(lengths[k] - 1, 0, -1):
            path[t - 1] = came[t, k, path[t]]
        labels[i] = path
    return labels


def _stretches(text: str) -> Iterator[tuple[int, int]]:
    """Where a signal lies, with some text on both sides; stretches that touch are one, up to a length.

    Beyond that length the next one overlaps, so that what lies across the border is whole in one of them.
    """
    begin = end = None
    for signal in SIGNAL.finditer(text):
        start, stop = max(0, signal.start() - 12 * MARGIN), min(len(text), signal.end() + 12 * MARGIN)
        first, last = max(0, start - 12 * MARGIN), min(len(text), stop + 12 * MARGIN)  # some texts have no spaces
        while start > first and not text[start].isspace():
            start -= 1
        while stop < last and not text[stop].isspace():
            stop += 1
        if end is not None and start <= end and stop - begin <= 12 * LONGEST:
            end = stop
        else:
            if end is not None:
                yield begin, end
            begin, end = start, stop
    if end is not None:
        yield begin, end


def _plausible(kind: str, found: str) -> bool:
    """What the field calls personal data must hold enough of it."""
    digits = sum(c.isdigit() for c in found)
    letters = any(c.isalpha() for c in found)
    return {"email": bool(re.search(r"\w\W*(@|\bat\b)\W*\w.*(\.|\bdot\b) ?[A-Za-z]{2,}$", found, re.IGNORECASE)), "ip": 4 <= digits <= 12 and not letters,
            "card": 13 <= digits <= 19 and not letters, "phone": 8 <= digits <= 15 and not letters}[kind]


def _whole(spans: Iterable[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """The longer of any two spans that overlap: the other is what a neighbouring stretch holds of it."""
    kept: list[tuple[str, int, int]] = []
    for span in sorted(spans, key=lambda s: s[1]):
        if not kept or kept[-1][2] <= span[1]:
            kept.append(span)
        elif span[2] - span[1] > kept[-1][2] - kept[-1][1]:
            kept[-1] = span
    return kept


def find_personal_data(texts: Iterable[str], field: Field) -> list[tuple[list[tuple[str, int, int]], list[tuple[str, int, int]]]]:
    """For each text the spans by pattern, and those that the field adds where no pattern span lies."""
    texts = list(texts)
    where, inputs = [], []
    for number, text in enumerate(texts):
        for begin, end in _stretches(text):
            tokens, gaps, spans = _tokens(text, begin, end)
            if tokens:
                where.append((number, spans))
                inputs.append(features(tokens, gaps))
    base = [pattern_spans(text) for text in texts]
    added: list[list[tuple[str, int, int]]] = [[] for _ in texts]
    for (number, spans), labels in zip(where, viterbi(field, inputs)):
        cuts = [0, *np.flatnonzero(np.diff(labels)) + 1, len(labels)]
        for a, b in zip(cuts, cuts[1:]):
            if labels[a]:
                kind, start, end = KINDS[labels[a] - 1], spans[a][0], spans[b - 1][1]
                free = all(end <= s or e <= start for _, s, e in base[number])
                if free and _plausible(kind, texts[number][start:end]):
                    added[number].append((kind, start, end))
    return list(zip(base, map(_whole, added)))


def _written(spans: Iterable[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1])))


def personal_data(field: Field) -> Callable[[Column], Column]:
    """A column function: spans by pattern (``base``) and all spans (``spans``), each as ``kind:start:end`` in code points."""
    @F.pandas_udf("base string, spans string")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for at in range(0, len(texts), 500):
                rows += [(_written(base), _written(base + added)) for base, added in find_personal_data(texts.iloc[at:at + 500], field)]
            yield pd.DataFrame(rows, columns=["base", "spans"])

    return find


# Sentences invented for training, with what is personal in them.
LABELLED: list[tuple[str, list[tuple[str, str]]]] = [
    ("Write to anna.berg@mail.example.com today.", [("email", "anna.berg@mail.example.com")]),
    ("write to anna (at) mail.example.com now", [("email", "anna (at) mail.example.com")]),
    ("ask lea (at) box3.example.net first", [("email", "lea (at) box3.example.net")]),
    ("Reach joe [at] example dot com any time", [("email", "joe [at] example dot com")]),
    ("mail max_m @ example.org please", [("email", "max_m @ example.org")]),
    ("my email is kim at example dot org thanks", [("email", "kim at example dot org")]),
    ("lea at example dot com is where to write", [("email", "lea at example dot com")]),
    ("The server 10.20.30.40 is down", [("ip", "10.20.30.40")]),
    ("from 192.168.1.77 to the gate", [("ip", "192.168.1.77")]),
    ("the host 172 . 16 . 254 . 1 replied", [("ip", "172 . 16 . 254 . 1")]),
    ("Call +1 (269) 555-3296 at noon", [("phone", "+1 (269) 555-3296")]),
    ("call (269) 555-3296 at noon", [("phone", "(269) 555-3296")]),
    ("her number 269-555-0147 is new", [("phone", "269-555-0147")]),
    ("Tel 0049 30 5550123 is busy", [("phone", "0049 30 5550123")]),
    ("joignez-moi au 01 23 45 67 89 demain", [("phone", "01 23 45 67 89")]),
    ("Son numéro est le 05 61 72 83 94.", [("phone", "05 61 72 83 94")]),
    ("her number is 07 11 22 33 44", [("phone", "07 11 22 33 44")]),
    ("paid with 4349000490986231 on Monday", [("card", "4349000490986231")]),
    ("card 4349 0004 9098 6231 was used", [("card", "4349 0004 9098 6231")]),
    ("the card 4349-0004-9098-6231 expired", [("card", "4349-0004-9098-6231")]),
    ("In 2019 we sold 1200 of 3500 items, 45 % more.", []),
    ("Licensed under version 2.0 of the terms (at page 12).", []),
    ("We meet at 10:30 at the gate 14 on 2021-05-17.", []),
    ("token = 641917ea4e9feb9cda83477b57ac2654 and so on", []),
    ("password=e3b3ed3cc8548923d6 was in the text", []),
    ("key AKIAMD62HKU6VBLC is not a number to call", []),
    ("The price is 1,299.00 or 3 x 450 at most", []),
    ("look at the table of 1789 and 1848, at last", []),
    ("The numbers 12 15 22 31 40 44 were drawn at 8.", []),
    ("Stay at home. Look at that dot on the map at last.", []),
    ("ISBN 978-3-16-148410-0 is a book", []),
]


def personal_data_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts of personal data by pattern in every document, and all spans with those that the field adds."""
    found = read_documents(spark, source_dir).select("doc_id", F.explode(F.array(personal_data(train(LABELLED))(text_of("text")))).alias("f"))
    counts = [F.regexp_count("f.base", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2("f.base", 256).alias("base_sha256"), "f.spans")
