"""Each operator on small rows made for the test: odd texts, missing ids, repeated rows, clashing columns, no rows."""

from __future__ import annotations

import hashlib
import itertools
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from emporium.llm import exact_dedup, fingerprints, katz, mixing, near_dedup, pii, toxicity, url_filter, warc
from emporium.session import new_workspace

WORDS = [f"w{i}" for i in range(60)]
TEXTS = [None, "", " ", "one", "a b", "a  b", "a\tb", " ".join(WORDS), " ".join([*WORDS[:58], "x", "y"]), " ".join(WORDS[:30]), "é😀 " * 3000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, f"s{i % 2}", 1) for i, text in enumerate(TEXTS)] + [(3, "one", None, 1), (None, "one", "s0", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, kept int").withColumn("digest", F.lit("x"))


def test_exact_copies(docs):
    got = {r.doc_id: (r.keep_id, r.group_size) for r in exact_dedup.exact_copies(docs).collect()}
    assert got[5] == got[6] == (4, 3) and got[1] == (0, 2) and got[None] == (3, 3) and got[2] == (2, 1)
    assert exact_dedup.exact_copies(docs.limit(0)).count() == 0


def test_clashing_digests_do_not_join_texts(docs):
    weak = exact_dedup.exact_copies(docs, digest=lambda text: F.substring(F.unhex(F.sha2(text, 256)), 1, 0))
    assert {r.doc_id: r.keep_id for r in weak.collect()} == {r.doc_id: r.keep_id for r in exact_dedup.exact_copies(docs).collect()}


def test_near_copies(docs):
    got = {r.doc_id: r.component_id for r in near_dedup.near_copies(docs, words=2).collect()}
    assert got == {0: 0, 1: 1, 2: 2, 3: 3, 4: 4, 5: 4, 6: 4, 7: 7, 8: 7, 9: 9, 10: 10, None: None}
    assert near_dedup.near_copies(docs.limit(0)).count() == 0


def test_a_repeated_id_keeps_its_own_text(spark):
    copy, own = " ".join(WORDS), " ".join(WORDS[::-1])
    near = copy.replace("w58 w59", "x y")
    exact = spark.createDataFrame([(1, copy), (5, copy), (5, own), (5, "")], "doc_id long, text string")
    assert {tuple(row) for row in exact_dedup.without_copies(exact).collect()} == {(1, copy), (5, own), (5, "")}
    alike = spark.createDataFrame([(1, copy), (5, near), (5, own), (5, ""), (7, own)], "doc_id long, text string")
    left = {tuple(row) for row in near_dedup.without_near_copies(alike).collect()}
    assert left - {(5, near)} == {(1, copy), (5, own), (5, "")}


def test_long_numbers_take_no_longer_than_their_length():
    start = time.process_time()
    assert pii.pattern_spans("7" * 1_000_000 + " 10.0.0.1") == [("ip", 1_000_001, 1_000_009)]
    assert time.process_time() - start < 2


def test_mix_meets_its_targets(spark):
    rows = [(i, "w " * (1 + i * 7 % 90), "ab"[i % 3 == 0]) for i in range(3000)]
    made = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.balanced_copies(made, block_rows=200).toPandas()
    for _, of in got.groupby("source"):
        assert abs(of["taken"].sum() - of["target"].iloc[0]) < 20 and (of["taken"] <= 2 * of["size"]).all()
    again = mixing.balanced_copies(made, block_rows=200).toPandas()
    assert sorted(zip(got.doc_id, got.taken)) == sorted(zip(again.doc_id, again.taken))


def test_mix_of_odd_rows(docs):
    assert mixing.balanced_copies(docs).count() == docs.count() and mixing.balanced_copies(docs.limit(0)).count() == 0
    assert mixing.mixed(docs).columns == docs.columns


def test_winnowing_keeps_the_rightmost_minimum(spark):
    texts = [" ".join(map(str, np.random.default_rng(n).integers(0, 3, n))) for n in (1, 5, 6, 12, 13, 50)]
    words = F.split("t", " ")
    plain = F.transform(F.sequence(F.lit(0), F.greatest(F.size(words) - 5, F.lit(0))),
                        lambda i: F.xxhash64(F.slice(words, i + 1, F.lit(5))).bitwiseAND(F.lit(0xFFFFFFFF)))
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(fingerprints.places(fingerprints.winnow(F.col("t"))), plain)
    for found, hashes in rows.collect():
        windows = [range(a, min(a + 8, len(hashes))) for a in range(max(1, len(hashes) - 7))]
        assert found == list(dict.fromkeys(min(w, key=lambda i: (hashes[i], -i)) for w in windows))


def test_archives_round_trip(spark):
    rows = [(i % 40 if i % 11 else None, f"http://h/{i} é", [None, "", "b" * 99, "c" * i][i % 4]) for i in range(300)]
    pages, files = spark.createDataFrame(rows, "page_id long, url string, html string"), []
    for _ in range(2):
        folder = f"file://{new_workspace(spark, 'archive')}"
        read = warc.read_archives(warc.write_archives(pages, folder, file_bytes=2000, shard_bytes=3000), folder)
        digest = lambda text: hashlib.sha1((text or "").encode()).hexdigest()
        assert sorted(r[0] for r in read.select(F.octet_length("payload")).na.drop().collect()) == sorted(
            r[0] for r in read.where("record_type = 'response'").select("payload_bytes").collect())
        assert read.count() == 300 and {r[0] for r in read.select(F.sha1("payload")).na.drop().collect()} == {digest(html) for *_, html in rows}
        files.append(sorted(tuple(r) for r in read.select("file", "offset", "payload_digest").collect()))
    assert files[0] == files[1]


def test_longest_rule_decides(spark):
    pages = spark.createDataFrame(enumerate(["http://A.net/en/x", "http://a.b.net/", "http://net", "nothing", None, "http://bad.org/1?utm_x=1"]), "page_id long, url string")
    rules = url_filter.rule_table(spark, [("block", "net", "/"), ("allow", "a.net", "/en/")])
    got = url_filter.judge_urls(pages, rules, spark.createDataFrame([("https://www.bad.org/1#a",)], "url string"))
    assert {r.page_id: (r.rule, r.verdict) for r in got.collect()} == {
        0: ("a.net/en/", "allow"), 1: ("net/", "block"), 2: (None, "allow"), 3: (None, "allow"), 4: (None, "allow"), 5: (None, "block")}


def katz_by_hand(texts):
    """log10 probability of a word after another, from dictionaries of counts, and all words."""
    lines = [["\n", *text.lower().split(), "\n"] for text in texts]
    counts = Counter(word for line in lines for word in line[1:])
    pairs = Counter(pair for line in lines for pair in zip(line, line[1:]))
    factor = katz.discounts(np.bincount([n for n in pairs.values() if n <= katz.RELIABLE + 1], minlength=katz.RELIABLE + 2))
    kept = {pair: n * (factor[n] if n <= katz.RELIABLE else 1) for pair, n in pairs.items()}
    single = lambda word: (counts[word] + 0.5) / (sum(counts.values()) + 0.5 * (len(counts) + 1))

    def log_pair(before, word):
        total = counts[before] + katz.RESERVE
        if (before, word) in kept:
            return np.log10(kept[before, word] / total)
        after = [w for w in counts if (before, w) in kept]
        return np.log10((total - sum(kept[before, w] for w in after)) / total / (1 - sum(map(single, after))) * single(word))

    assert (factor[1:] < 1).any()
    return log_pair, list(counts)


@pytest.mark.parametrize("vocabulary", [1, 12, 1000])
def test_katz_probabilities_add_up_and_match_a_plain_computation(spark, vocabulary):
    random = np.random.default_rng(1)
    texts = [" ".join(f"w{min(i, 90)}" for i in random.geometric(0.05, 30)) for _ in range(60)]
    model = katz.train(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), vocabulary=vocabulary)
    log_pair, words = katz_by_hand(texts)
    for before in words:
        assert np.isclose(sum(10 ** log_pair(before, word) for word in [*words, "never-seen"]), 1)

    new = [*texts[:3], texts[0], "w1 w2 never-seen w3 w70 w1 w69 w70 é😀", None, texts[1]]
    lines = [["\n", *(text or "").split(), "\n"] for text in new]
    expected = [sum(log_pair(*pair) for pair in zip(line, line[1:])) for line in lines]
    rows = list(zip([0, 1, 2, 0, 4, None, 1], new))
    got = katz.scores(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()
    assert np.allclose(sorted(r.score for r in got), sorted(expected), rtol=1e-5)
    assert {r.doc_id: r.n_tokens - r.n_known for r in got} == {0: 0, 1: 0, 2: 0, 4: len(set(new[4].split()) - set(words)), None: 0}
    assert sorted(r.n_tokens for r in got) == sorted(len(line) - 1 for line in lines)


def test_slices_do_not_change_scores(docs, monkeypatch):
    whole = katz.scores(docs, katz.train(docs, vocabulary=9)).collect()
    monkeypatch.setattr(katz, "slices_for", lambda tokens, ranges: 3)
    sliced = katz.scores(docs, katz.train(docs, vocabulary=9)).collect()
    assert np.allclose(sorted(r.score for r in whole), sorted(r.score for r in sliced))


def test_scores_of_odd_texts(docs):
    got = katz.scores(docs, katz.train(docs, vocabulary=8)).collect()
    assert len(got) == docs.count() and all(r.n_known == r.n_tokens and r.score < 0 for r in got)
    nothing = katz.train(docs.limit(0))
    assert all(r.n_known == 0 and r.score <= 0 for r in katz.scores(docs, nothing).collect())
    assert katz.scores(docs.limit(0), nothing).count() == 0


def test_misspelt_terms_and_quotations():
    scorer = toxicity.Scorer([("worthless", 0.5, True), ("worthles", 0.0, False)])  # invented lexicon
    assert scorer.match("w0rthless") and scorer.match("worthlesss") and not scorer.match("worth") and not scorer.match("worthles")
    used, quoted = scorer.features("you worthless thing"), scorer.features('he said "worthless" once')
    assert used[0] > quoted[0] > 0 and scorer.features("") == [0.0, 0.0]


def test_varied_abuse_enters_the_lexicon(spark):
    insults = [f"{a}{b}zog{a}x" for a in "bdfgklmp" for b in "aeiou"]  # invented words, each in one toxic document of forty
    rows = [(1, f"you {insults[i % 40]} there") for i in range(1600)] + [(0, f"you {'good old dear'.split()[i % 3]} friend there") for i in range(1600)]
    terms = toxicity.learn_terms(spark.createDataFrame(rows, "toxic int, text string"))
    assert {term for term, weight, misspelt in terms if weight and misspelt} == set(insults)
    scorer = toxicity.Scorer(terms)
    assert all(scorer.match(word) and scorer.match("x" + word[1:]) for word in insults) and not scorer.match("friend")


def test_personal_data_in_usual_and_unusual_spelling():
    field = pii.train(pii.LABELLED)
    # Invented addresses and numbers.
    texts = ["", "a@b.example.org and 10.0.0.256 or 10.0.0.25", "ring (415) 555-0199 tonight", "in 1999 and 2004"]
    base, added = zip(*pii.find_personal_data(texts, field))
    assert [[s[0] for s in spans] for spans in base] == [[], ["email", "ip"], [], []]
    assert [texts[2][s:e] for _, s, e in added[2]] == ["(415) 555-0199"] and not list(itertools.chain(added[0], added[3]))


@pytest.mark.parametrize("text, found", [  # invented addresses and numbers
    ("appelez le 06 12 34 56 78.", "06 12 34 56 78"), ("06 12 34 56 78", "06 12 34 56 78"), ("the host 10 . 20 . 30 . 4 is down", "10 . 20 . 30 . 4"),
    ("my email is kim at example dot org thanks", "kim at example dot org"), ("scores of 12 14 22 31 and 45", None), ("Look at the dot. Come at noon", None)])
def test_personal_data_without_three_digits_in_a_row(text, found):
    (base, added), = pii.find_personal_data([text], pii.train(pii.LABELLED))
    assert not base and [text[s:e] for _, s, e in added] == [found] * (found is not None)


def test_personal_data_across_the_border_of_stretches():
    field = pii.train(pii.LABELLED)
    for shift in range(0, 60, 4):
        text = "in 1999 we sold 7 of them, " * 40 + "x" * shift + " and her number is 07 11 22 33 44 now, " + "in 1999 we sold 7 of them, " * 40  # invented
        for start in range(0, 27 * 40, 108):
            (_, added), = pii.find_personal_data([text[start:]], field)
            assert [text[start:][s:e] for _, s, e in added] == ["07 11 22 33 44"]


def test_key_ranges_do_not_grow_with_the_square_of_the_corpus():
    sizes = [(katz.ranges_for(tokens), tokens) for tokens in (0, 10**8, 10**9, 10**11)]
    assert all(katz.LEAST_RANGES <= ranges <= katz.MOST_RANGES <= 128 for ranges, _ in sizes)
    assert all(tokens / ranges / katz.slices_for(tokens, ranges) <= katz.SLICE_TOKENS for ranges, tokens in sizes)


def test_ranges_send_one_row_of_sums_a_block(spark):
    texts = [" ".join(f"w{(7 * i + j) % 50}" for j in range(40)) for i in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    model = katz.train(docs)
    assert 0 < katz.pair_scores(docs, model, 1).count() <= model.ranges
