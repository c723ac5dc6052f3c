"""Toxicity scores from a lexicon that tolerates misspelling and tells abuse from quotation.

The lexicon is learnt: word beginnings that labelled toxic documents use far more often than clean ones.
They form a trie, and every word of a text is matched against it by a Levenshtein automaton, which walks the
trie with the set of edits still possible, so that one walk finds all terms within reach. Each hit counts in
full or less by the words around it: inside quotation marks, after a word of saying, or alone. A logistic
regression over these counts gives the score.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.common import join_by_size, read_documents, store, text_of

#: Labelled documents that the regression is fitted on at most; the lexicon is counted over all of them.
FIT_ROWS = 20_000
#: Terms kept in the lexicon: those with the strongest evidence.
LEXICON_TERMS = 5_000
#: Lengths of the word beginnings that can become terms; longer words also count whole.
STEMS = range(4, 9)
#: A term needs so many toxic documents, and so many times the usual odds of toxic against clean,
#: and toxic use in that share of all its documents; to be looked for in misspelt form, it needs a larger share.
LEAST_DOCUMENTS, LEAST_ODDS, LEAST_SHARE, SURE_SHARE = 5, 8.0, 0.8, 0.9
#: Odds and shares are taken so many standard errors below what was counted, so rare terms need purer use than common ones.
#: The search for misspellings costs time for each term, so it asks for more certainty.
ERRORS, SURE_ERRORS = 1.0, 2.0
TOKEN = re.compile(r"[^\W_]+(?:['’@$!|+*][^\W_]+)*|[\"“”„«»‘]")
QUOTES = frozenset("\"“”„«»‘")
# Words of saying or naming, before which or after which a term is likely cited (English, French, German, Spanish).
SAYING = frozenset("said says say called calls word words quote quoted wrote term dit disait mot appelé sagte sagt wort "
                   "nannte genannt dijo dice palabra llamó".split())
# Signs that stand for letters in disguised spellings.
DISGUISE = str.maketrans("0134578@$!|+", "oieastbasiit")
#: A near match counts for less than an exact one, and a cited term for much less than one in use.
NEAR, CITED = 0.8, 0.2
#: Words that a worker remembers the matches of.
REMEMBERED = 500_000


@dataclass
class Trie:
    """Terms by their letters; ``weight`` is set where a term ends."""

    children: dict[str, Trie] = field(default_factory=dict)
    weight: float = 0.0

    @classmethod
    def of(cls, terms: Iterable[tuple[str, float]]) -> Trie:
        root = cls()
        for term, weight in terms:
            node = root
            for letter in term:
                node = node.children.setdefault(letter, cls())
            node.weight = max(node.weight, weight)
        return root


def beginning(trie: Trie, word: str) -> float:
    """Weight of the strongest term that ``word`` begins with."""
    best = 0.0
    for letter in word:
        trie = trie.children.get(letter)
        if trie is None:
            break
        best = max(best, trie.weight)
    return best


def within(trie: Trie, word: str, edits: int = 1) -> float:
    """Weight of the strongest term that at most ``edits`` insertions, losses or swaps of a letter turn into ``word``.

    The automaton's state after some letters of a term is the row of edit distances to each beginning of the
    word; a branch of the trie is left where all of them are out of reach.
    """
    best, reach = 0.0, edits + 1
    waiting = [(trie, [min(i, reach) for i in range(len(word) + 1)])]
    while waiting:
        node, before = waiting.pop()
        for letter, child in node.children.items():
            now = [min(before[0] + 1, reach)]
            for i, own in enumerate(word):
                now.append(min(before[i] + (own != letter), before[i + 1] + 1, now[i] + 1))
            if min(now) <= edits:
                waiting.append((child, now))
                if now[-1] <= edits:
                    best = max(best, child.weight)
    return best


class Scorer:
    """Weighs the terms of a text by their context. ``terms``: text, weight (0: never a match), whether misspellings count."""

    def __init__(self, terms: Iterable[tuple[str, float, bool]]):
        terms = list(terms)
        self.stems = Trie.of((term, weight) for term, weight, _ in terms)
        words = [(term, weight) for term, weight, word in terms if word and len(term) >= 5]
        self.words = Trie.of(words)
        # One edit leaves the first or the second half of a term as it was: words without either need no walk.
        near = {n: [t for t, _ in words if abs(len(t) - n) <= 1] for n in range(4, max((len(t) + 2 for t, _ in words), default=4))}
        self.heads = {n: {t[:len(t) // 2] for t in terms} for n, terms in near.items()}
        self.tails = {n: {t[(len(t) + 1) // 2:] for t in terms} for n, terms in near.items()}
        self.ordinary = {term for term, weight, _ in terms if not weight}
        self.known: dict[str, float] = {}

    def near(self, word: str) -> float:
        """Weight of the strongest term that ``word`` may be a misspelling of."""
        size = len(word)
        if size in self.heads and any(word[:k] in self.heads[size] or word[-k:] in self.tails[size] for k in ((size - 1) // 2, (size + 1) // 2)):
            return within(self.words, word)
        return 0.0

    def _match(self, word: str) -> float:
        word = word.lower()
        if word in self.ordinary:
            return 0.0
        if found := beginning(self.stems, word):
            return found
        if not word.isalpha():
            word = re.sub(r"[\W\d_]", "", word.translate(DISGUISE))
            if found := beginning(self.stems, word):
                return NEAR * found
        return NEAR * self.near(word)

    def match(self, word: str) -> float:
        """How strongly a word matches the lexicon; 0 if it doesn't."""
        known = self.known.get(word)
        if known is None:
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            known = self.known[word] = self._match(word)
        return known

    def features(self, text: str) -> list[float]:
        """Terms in use, each by its weight and context, and the strongest of them."""
        tokens = TOKEN.findall(text)
        hits = {word: weight for word in set(tokens) if (weight := self.match(word))}
        if not hits:
            return [0.0, 0.0]
        used = strongest = 0.0
        quoted = False
        for i, word in enumerate(tokens):
            if word in QUOTES:
                quoted = not quoted
            elif weight := hits.get(word):
                cited = quoted and not QUOTES.isdisjoint(tokens[i + 1:i + 12]) or any(t.lower() in SAYING for t in tokens[max(0, i - 3):i + 3])
                weight *= CITED if cited else 1
                used, strongest = used + weight, max(strongest, weight)
        return [math.log1p(used), strongest]


def least_share(part: Column, whole: Column, errors: float) -> Column:
    """Wilson's lower bound of a share: it nears the share as the counts grow."""
    share, spread = part / whole, errors ** 2 / whole
    return (share + spread / 2 - F.sqrt(spread * (share * (1 - share) + spread / 4))) / (1 + spread)


def learn_terms(labelled: DataFrame, most: int = LEXICON_TERMS) -> list[tuple[str, float, bool]]:
    """Beginnings of words, and whole words, whose documents are toxic far more often than usual.

    How sure that is depends on the number of a term's documents, not on their share of all toxic ones, so more labels
    find more terms. Returns each with a tenth of the log odds that its documents are toxic, and whether it is surely
    toxic as a word of its own, not one of many with the same beginning; only such words are looked for in misspelt form.
    Ordinary words that look like misspellings follow with weight 0.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower(text_of("text")), F.lit(r"(\p{L}{3,})")))
    forms = F.transform(words, lambda w: F.array(*[F.substring(w, 1, n) for n in STEMS], F.concat(w, F.lit(" "))))  # a space ends whole words
    counts = store(labelled.select("toxic", F.explode(F.array_distinct(F.flatten(forms))).alias("form")).groupBy("form")
                   .agg(F.sum("toxic").alias("toxic"), F.count("*").alias("all")).where(F.col("all") >= LEAST_DOCUMENTS), "word-counts")
    total = labelled.agg(F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"), F.count("*").alias("all")).first()
    usual = (total["toxic"] + 0.5) / (total["all"] - total["toxic"] + 0.5)
    odds = (F.col("toxic") + 0.5) / (F.col("all") - F.col("toxic") + 0.5) / usual
    share, sure = (least_share(F.col("toxic"), F.col("all"), errors) for errors in (ERRORS, SURE_ERRORS))
    found = {r.form: r for r in counts.withColumns({"share": share, "sure": sure})
             .where((F.col("toxic") >= LEAST_DOCUMENTS) & (F.col("share") >= LEAST_SHARE) & (F.col("share") >= LEAST_ODDS * usual * (1 - F.col("share"))))
             .orderBy(F.desc(odds), "form").limit(most).collect()}
    terms = {}
    for form, r in found.items():
        term = form.rstrip()
        stem = next((found[term[:n]] for n in STEMS if term[:n] in found), r)
        own = form != term and r["toxic"] > 0.5 * stem["toxic"] and r["sure"] >= SURE_SHARE
        terms[term] = (math.log((r["toxic"] + 0.5) / (r["all"] - r["toxic"] + 0.5)) / 10, own or terms.get(term, (0, False))[1])
    # Words that clean documents use as well are no misspellings, however near to a term.
    found_terms = [(term, weight, own) for term, (weight, own) in terms.items()]

    @F.pandas_udf("boolean")
    def near(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = Scorer(found_terms)
        for words in batches:
            yield pd.Series([scorer.near(word) > 0 for word in words], dtype=bool)

    whole = counts.where(F.col("form").endswith(" ") & (F.col("toxic") < LEAST_SHARE * F.col("all"))).select(F.rtrim("form").alias("word"))
    ordinary = whole.where(near("word")).collect() if any(own for *_, own in found_terms) else []
    return found_terms + [(r.word, 0.0, False) for r in ordinary]


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.1, rounds: int = 50) -> np.ndarray:
    """Weights, intercept last, by Newton's method with a ridge penalty."""
    x = np.hstack([x, np.ones((len(x), 1))])
    w, ridge = np.zeros(x.shape[1]), penalty * np.eye(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ w)
        w += step
        if abs(step).max() < 1e-8:
            break
    return w


@dataclass
class Model:
    terms: list[tuple[str, float, bool]]
    weights: np.ndarray


def train(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> Model:
    """Learn the lexicon from every labelled document, and the score from about ``fit_rows`` of them, drawn by hash.

    Labels other than 0 and 1 are left out; a document with several labels counts as toxic if one is 1.
    Without labels every score is one half or less.
    """
    known = store(labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic")), "labels")
    labelled = store(join_by_size(docs.select("doc_id", "text"), known, "doc_id"), "labelled")
    terms = learn_terms(labelled)

    @F.pandas_udf("array<double>")
    def features(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = Scorer(terms)
        for texts in batches:
            yield pd.Series([scorer.features(text) for text in texts], dtype=object)

    every = max(1, labelled.count() / fit_rows)
    drawn = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.lit(1_000_000 / every))
    fitted = drawn.select(features(text_of("text")).alias("x"), "toxic").toPandas()
    if fitted.empty:
        return Model(terms, np.array([1.0, 0.0, -1.0]))
    return Model(terms, fit_logistic(np.stack(fitted["x"]), fitted["toxic"].to_numpy(dtype=float)))


def toxicity(model: Model) -> Callable[[Column], Column]:
    """A column function that scores texts from 0 to 1; null and empty texts score as texts without terms do."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer, weights = Scorer(model.terms), model.weights
        for texts in batches:
            x = np.array([scorer.features(text or "") for text in texts]).reshape(-1, 2)
            yield pd.Series(1 / (1 + np.exp(-np.clip(x @ weights[:-1] + weights[-1], -30, 30))))

    return score


def held_out() -> Column:
    """Documents whose labels are never learnt from: a fifth, by the checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents that score below ``threshold``, with all their columns."""
    return docs.where(toxicity(train(docs, labels.where(~held_out())))(F.col("text")) < threshold)


def toxicity_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document with a model learnt from the labels of those not held out."""
    docs = read_documents(spark, source_dir)
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    score = toxicity(train(docs, labels.where(~held_out())))
    return (docs.select("doc_id", held_out().alias("held_out"), score(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
