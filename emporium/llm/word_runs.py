"""Runs of words that repeat periodically: boilerplate loops, stuck generators, copied lists.

A run is a stretch of words that equals itself shifted by its period, at least three periods long, and that no
neighbouring word extends. Each stretch that can hold one goes through a suffix automaton. Every appended word
then accesses the path from its prefix to the root of the automaton's link tree and colours it with its place;
what the path was coloured with before are the last occurrences of its suffixes. A suffix no shorter than the
distance to its last occurrence makes a square, and squares are reported once they are whole runs.

As in a link-cut tree, the path consists of segments of one colour, and each access cuts and joins some of them;
as the tree is known by then, they lie in stacks on its heavy paths.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.common import WORD, text_of

#: The fewest words and the fewest periods of a run.
LEAST_WORDS, LEAST_PERIODS = 24, 3
FLUSH_CHARS = 8 << 20
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
RUNS = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
find_words = re.compile(WORD).findall


def suffix_automaton(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Longest string and suffix link of each state, and the state of each prefix."""
    longest, link, step, prefixes, last = [0], [-1], [{}], [], 0
    for word in words:
        state, at = len(longest), last
        longest.append(longest[last] + 1)
        link.append(0)
        step.append({})
        while at >= 0 and word not in step[at]:
            step[at][word] = state
            at = link[at]
        if at >= 0:
            target = step[at][word]
            if longest[target] != longest[at] + 1:
                copy = len(longest)
                longest.append(longest[at] + 1)
                link.append(link[target])
                step.append(step[target].copy())
                link[target] = copy
                while at >= 0 and step[at].get(word) == target:
                    step[at][word] = copy
                    at = link[at]
                target = copy
            link[state] = target
        prefixes.append(state)
        last = state
    return longest, link, prefixes


def heavy_paths(longest: list[int], link: list[int]) -> list[int]:
    """The top state of the heavy path that each state of the link tree lies on."""
    below, heavy = [1] * len(link), [0] * len(link)
    order = np.argsort(longest, kind="stable").tolist()
    for state in reversed(order[1:]):
        below[link[state]] += below[state]
    for state in order[1:]:
        parent = link[state]
        if not heavy[parent] or below[state] > below[heavy[parent]]:
            heavy[parent] = state
    top = list(range(len(link)))
    for state in order[1:]:
        if heavy[link[state]] == state:
            top[state] = top[link[state]]
    return top


def runs_of(words: list[int], least_words: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run, in the order of their ends."""
    longest, link, prefixes = suffix_automaton(words)
    top = heavy_paths(longest, link)
    coloured: dict[int, list[tuple[int, int]]] = {}  # by heavy path: (longest string, last end) of segments, the top one last
    runs, end = [], len(words) - 1
    for i, state in enumerate(prefixes):
        while state > 0:
            path, length, matched = coloured.setdefault(top[state], []), longest[state], 0
            while path and matched < length:
                lowest, before = path[-1]
                matched = min(lowest, length)
                period = i - before
                if matched + period >= least_words and matched >= (LEAST_PERIODS - 1) * period:
                    start = i - matched - period + 1
                    if (i == end or words[i + 1] != words[i + 1 - period]) and (
                            start == 0 or words[start - 1] != words[start - 1 + period]):
                        runs.append((start, matched + period, period))
                if lowest <= length:
                    path.pop()
            path.append((length, i))
            state = link[top[state]]
    return runs


def repeating_stretches(words: list[str], least_words: int) -> list[tuple[int, int]]:
    """Stretches that hold all runs: in them, every few words in a row occur again within a third of the stretch.

    A run is long enough for each of its grams to have a copy one period away, so a gram without one ends it.
    """
    gram = (least_words + 5) // 3
    count = len(words) - gram + 1
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    grams = np.zeros(count, np.uint64)
    for k in range(gram):
        grams = grams * np.uint64(0x9E3779B97F4A7C15) + (hashes[k:k + count] ^ (hashes[k:k + count] >> np.uint64(31)))
    order = np.argsort(grams, kind="stable")
    same = np.flatnonzero(grams[order[1:]] == grams[order[:-1]])
    if not len(same):
        return []
    nearest = np.full(count, len(words))
    first, second = order[same], order[same + 1]
    nearest[first] = second - first
    nearest[second] = np.minimum(nearest[second], second - first)
    waiting, found = [(0, count)], []
    while waiting:
        start, stop = waiting.pop()
        good = nearest[start:stop] * LEAST_PERIODS <= stop - start + gram - 1
        if good.all():
            found.append((start, stop + gram - 1))
            continue
        edges = np.flatnonzero(np.diff(np.concatenate(([False], good, [False])))) + start
        waiting += [(int(a), int(b)) for a, b in zip(edges[::2], edges[1::2]) if b - a + gram - 1 >= least_words]
    return found


def document_runs(words: list[str], least_words: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """All runs of a document by start and period."""
    if len(words) < least_words:
        return []
    runs = []
    for start, stop in repeating_stretches(words, least_words):
        number: dict[str, int] = {}
        ids = [number.setdefault(word, len(number)) for word in words[start:stop]]
        runs += [(start + at, length, period) for at, length, period in runs_of(ids, least_words)]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapse(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    """The text with only the first period of each run."""
    if not runs:
        return " ".join(words)
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period:start + length] = False
    return " ".join([words[i] for i in np.flatnonzero(kept)])


def word_runs(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``doc_id``, ``runs`` (``start``, ``length``, ``period`` in words, by start and period) and ``collapsed`` of each row.

    ``collapsed`` has the words joined by one space, without those that a run repeats after its first period. A
    null text is an empty one, and has no runs. Rows may repeat or lack an id, other columns are ignored, and an
    empty table gives an empty one. Texts are read whole; a worker needs about 0.5 kB for each word of the
    longest stretch that repeats itself.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, runs, texts, start, held = batch.column(0), [], [], 0, 0
            for row, text in enumerate(batch.column(1), 1):
                words = find_words(text.as_py())
                runs.append(document_runs(words, least_words))
                texts.append(collapse(words, runs[-1]))
                held += len(texts[-1])
                if held >= FLUSH_CHARS or row == len(ids):
                    flat = [dict(zip(("start", "length", "period"), run)) for of_text in runs for run in of_text]
                    offsets = np.cumsum([0, *map(len, runs)], dtype=np.int32)
                    lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat, RUN))
                    yield pa.RecordBatch.from_arrays([ids[start:row], lists, pa.array(texts, pa.string())],
                                                     names=["doc_id", "runs", "collapsed"])
                    runs, texts, start, held = [], [], row, 0

    return docs.select(F.col("doc_id").cast("long"), text_of("text").alias("text")).mapInArrow(find, RUNS)


def run_report(docs: DataFrame) -> DataFrame:
    """The number of runs of each document, its most repetitive one, and digests of all runs and of the collapsed text."""
    best = F.expr("array_max(transform(runs, r -> struct(r.length / r.period as exponent, -r.start as start, -r.period as period, r.length as length)))")
    lines = F.expr(r"array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')")
    return word_runs(docs).withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("best.start")).alias("start"), "best.length",
        (-F.col("best.period")).alias("period"), F.expr("1000 * best.length div -best.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
