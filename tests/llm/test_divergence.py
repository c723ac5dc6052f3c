"""The divergence audit against a plain calculation with Python's whole numbers."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from emporium.llm.divergence import divergences, gallop, shares


def plain_audit(rows, least_docs, top):
    terms = lambda text: re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    groups, langs, in_docs = {}, {}, {}
    for _, text, lang, source in rows:
        found = Counter(terms(text))
        groups.setdefault((lang or "", source or ""), Counter()).update(found)
        langs.setdefault(lang or "", Counter()).update(found)
        in_docs.setdefault(lang or "", Counter()).update(found.keys())
    share = lambda counts, kept: {t: 1 + 10**9 * (counts[t] + 1) // (sum(counts[k] for k in kept) + len(kept)) for t in kept}
    out = set()
    for (lang, source), counts in groups.items():
        kept = [t for t, n in in_docs[lang].items() if n >= least_docs]
        p, q = share(counts, kept), share(langs[lang], kept)
        pairs = []
        for (other_lang, other), other_counts in groups.items():
            if other_lang == lang and other != source:
                r = share(other_counts, kept)
                pairs.append((-sum((p[t] - r[t]) ** 2 // r[t] for t in kept), other.encode(), other))
        above = [(-((p[t] - q[t]) ** 2 // q[t]), t.encode(), t) for t in kept if counts[t] and p[t] > q[t]]
        for part, found in (("pair", sorted(pairs)), ("term", sorted(above)[:top])):
            out |= {(lang, source, part, item, -value, rank) for rank, (value, _, item) in enumerate(found, 1)}
    return out


def test_audit_matches_a_plain_calculation(spark):
    rng = random.Random(3)
    words = ["Sun", "moon", "é", "É", "中文", "a1b", "--", "x_y", "Z\u0080", *(f"w{chr(97 + i)}" for i in range(26))]
    rows = [(i, None if i % 17 == 0 else " ".join(rng.choices(words, range(1, len(words) + 1), k=rng.randint(0, 30))),
             rng.choice(["en", "fr", None]), rng.choice(["a", "b", "c", None, "é"])) for i in range(150)]
    rows += [(200, "only here", "la", "a"), (201, None, "la", "b"), (None, "sun sun", "en", "a"), rows[5]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").selectExpr("*", "1 as n", "2 as term")
    for block_terms in (4, 1000):
        found = divergences(docs, top=5, block_terms=block_terms).collect()
        assert len(found) == len(set(found)) and {tuple(row) for row in found} == plain_audit(rows, 3, 5)
    assert divergences(docs.limit(0)).count() == 0


def test_gallop_finds_shared_values():
    rng = np.random.default_rng(1)
    for n, m, stride in ((0, 5, 2), (3, 900, 2), (500, 700, 16), (900, 3, 4)):
        a, b = (np.unique(rng.integers(0, 1000, size)) for size in (n, m))
        in_a, in_b = gallop(a, b, stride)
        assert (a[in_a] == np.intersect1d(a, b)).all() and (b[in_b] == a[in_a]).all()


def test_shares_of_large_counts_are_exact():
    total, terms, counts = 7 * 10**15, 10**9, np.array([0, 1, 10**12 + 7, 6 * 10**15])
    assert shares(counts, total, terms).tolist() == [1 + 10**9 * (int(c) + 1) // (total + terms) for c in counts]
