"""Periodic runs of words against a search of all periods."""

from __future__ import annotations

import random

from emporium.llm.word_runs import document_runs, word_runs


def plain_runs(words, least_words):
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            stop = start
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            length = stop - start + period
            if stop > start and length >= max(least_words, 3 * period):
                # A multiple of a shorter period covers the same stretch and comes later.
                found.setdefault((start, length), period)
            start = stop + 1
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda run: (run[0], run[2]))


def periodic_texts(rng, count):
    for _ in range(count):
        words = []
        while len(words) < rng.choice([5, 40, 150]):
            unit = rng.choices("abcde"[:rng.randint(1, 5)], k=rng.randint(1, 14))
            words += (unit * rng.randint(1, 9))[:rng.randint(1, 90)]
        yield words


def test_runs_match_a_search_of_all_periods():
    rng, seen = random.Random(11), 0
    for least_words in (24, 6):
        for words in periodic_texts(rng, 1200):
            runs = plain_runs(words, least_words)
            assert document_runs(words, least_words) == runs, words
            seen += len(runs)
    assert seen > 1000


def test_odd_rows(spark):
    loop = "go " * 40 + "home"
    rows = [(1, None, 0), (2, "", 0), (3, loop, 0), (3, loop, 0), (None, "a\tb\n c", 0), (5, "x y " * 30000 + "é", 0), (6, "a b c " * 8, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    found = [(row.doc_id, [tuple(run) for run in row.runs], row.collapsed) for row in word_runs(docs).collect()]
    assert sorted(found, key=str) == sorted([
        (1, [], ""), (2, [], ""), (3, [(0, 40, 1)], "go home"), (3, [(0, 40, 1)], "go home"), (None, [], "a b c"),
        (5, [(0, 60000, 2)], "x y é"), (6, [(0, 24, 3)], "a b c")], key=str)
    assert word_runs(docs.limit(0)).count() == 0
