"""Near-duplicate detection with circulant MinHash and exact confirmation.

Two permutations make all coordinates of a signature: the first scatters a document's shingles, the second,
shifted by one more place for each coordinate, ranks them. Documents whose signatures agree on a whole band
share a bucket. Within a bucket each document is first compared with one pivot, not with all others: whoever
links to the pivot is in its component. Those left over meet other pivots, and what still stands apart is
compared with every member of another component that a sketch does not rule out. So large groups of
copies cost a few comparisons a document, and no link between different components of a bucket goes untested.
Every link is confirmed on the full sets of shingles, as 64-bit hashes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.common import LOWER, UPPER, WORD, join_by_size, read_documents, store, text_of

#: Two documents at the similarity looked for share none of the bands with a chance of 2 in 100,000.
BANDS, ROWS = 28, 5
#: Rounds of comparisons with one pivot a bucket, before all that still stands apart is compared.
PIVOT_ROUNDS = 3
#: 64-bit parts of a document's sketch.
SKETCH_PARTS = 16
#: Words whose hashes a worker remembers.
REMEMBERED = 50_000
_WORDS = re.compile(WORD).findall
_LOWER = str.maketrans(UPPER, LOWER)


class _WordHashes(dict):
    """64-bit hashes of words in lower case (A-Z); forgets them all when there are too many."""

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word.translate(_LOWER).encode())
        return value


def shingle_hashes(text: str, words: int, hashes: _WordHashes) -> np.ndarray:
    """The distinct shingles of a text, sorted; a text of fewer words has one, of all of them."""
    found = _WORDS(text)
    each = np.fromiter(map(hashes.__getitem__, found), np.uint64, len(found))
    if not len(each):
        return each
    size = min(words, len(each))
    count = len(each) - size + 1
    mixed = np.full(count, size, np.uint64)
    for i in range(size):
        mixed = (mixed ^ each[i:i + count]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def _scatter(x: np.ndarray) -> np.ndarray:
    """A permutation of the 32-bit integers, in place."""
    x ^= x >> np.uint32(16)
    x *= np.uint32(0x85EBCA6B)
    x ^= x >> np.uint32(13)
    x *= np.uint32(0xC2B2AE35)
    x ^= x >> np.uint32(16)
    return x


def signature(shingles: np.ndarray, size: int = BANDS * ROWS) -> np.ndarray:
    """Circulant MinHash: coordinate k is the least rank of the shingles' places, shifted by k."""
    places = _scatter((shingles >> np.uint64(32)).astype(np.uint32) + np.uint32(0x51ED270B))
    shifts, least = np.arange(size, dtype=np.uint32)[:, None], np.full(size, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(places), 2048):
        np.minimum(least, _scatter(places[None, start:start + 2048] + shifts).min(axis=1), out=least)
    return least


def band_keys(sign: np.ndarray) -> np.ndarray:
    """A 64-bit key for each band; the band's number is part of it."""
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in sign.reshape(BANDS, ROWS).T.astype(np.uint64):
        keys = (keys ^ column) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(31)
    return keys.view(np.int64)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """Each shingle flips one bit, so two sketches differ in no more bits than the sets do in shingles."""
    odd = np.bincount((shingles & np.uint64(64 * SKETCH_PARTS - 1)).astype(np.int64), minlength=64 * SKETCH_PARTS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def text_key() -> Column:
    """With the id, this tells rows apart that share an id."""
    return F.xxhash64(text_of("text")).alias("text_key")


def signatures(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id``, a hash of the text, number of shingles, a digest of the set, the keys of its bands and a sketch, for every row."""
    fields = ["n", "set_key", "bands", "sketch"]

    @F.pandas_udf("n long, set_key binary, bands array<long>, sketch array<long>")
    def sign(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        hashes = _WordHashes()
        for texts in batches:
            rows = []
            for text in texts:
                shingles = shingle_hashes(text, words, hashes)
                if len(shingles):
                    key = xxhash.xxh3_128_digest(shingles.tobytes())
                    rows.append((len(shingles), key, band_keys(signature(shingles)), sketch(shingles)))
                else:
                    rows.append((0, None, None, None))
            yield pd.DataFrame(rows, columns=fields)

    return (docs.select("doc_id", text_key(), sign(text_of("text")).alias("s"))
            .select("doc_id", "text_key", *[f"s.{field}" for field in fields]))


def shingle_sets(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id`` and all shingles of every row."""
    @F.pandas_udf("array<long>")
    def sets(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        hashes = _WordHashes()
        for texts in batches:
            yield pd.Series([shingle_hashes(text, words, hashes).view(np.int64) for text in texts], dtype=object)

    return docs.select("doc_id", sets(text_of("text")).alias("shingles"))


def confirmed(docs: DataFrame, classes: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs ``(left, right)`` whose full sets are as similar as asked."""
    ids = pairs.select(F.explode(F.array("left", "right")).alias("id")).distinct()
    ids = store(ids.join(classes.select("id", "text_key"), "id").withColumnRenamed("id", "doc_id"), "compared-ids")
    texts = join_by_size(docs.select("doc_id", "text", text_key()), ids, ["doc_id", "text_key"])
    sets = store(shingle_sets(texts, words).dropDuplicates(["doc_id"]), "compared-sets")
    both = (pairs.join(sets.select(F.col("doc_id").alias("left"), F.col("shingles").alias("x")), "left")
            .join(sets.select(F.col("doc_id").alias("right"), F.col("shingles").alias("y")), "right"))
    common = F.size(F.array_intersect("x", "y"))
    return both.where(100 * common >= percent * (F.size("x") + F.size("y") - common)).select("left", "right")


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id it is linked with over any number of links.

    Each round takes the smallest label among the neighbours and then that label's own label, so even long
    chains settle in few rounds.
    """
    edges = store(links.select("left", "right").union(links.select("right", "left")).distinct(), "edges")
    labels = store(edges.groupBy(F.col("left").alias("id")).agg(F.min("right").alias("near")).select("id", F.least("id", "near").alias("component")), "labels")
    while True:
        near = edges.join(labels, F.col("right") == F.col("id")).groupBy("left").agg(F.min("component").alias("near"))
        lower = store(labels.join(near, F.col("id") == F.col("left"))
                      .select("id", F.col("component").alias("before"), F.least("component", "near").alias("component")), "labels")
        onward = lower.select(F.col("id").alias("component"), F.col("component").alias("onward"))
        after = store(lower.join(onward, "component").select("id", "before", F.col("onward").alias("component")), "labels")
        labels = after.select("id", "component")
        if after.where("before <> component").isEmpty():
            return labels


def possible(pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs of ``x`` and ``y`` (structs with ``n`` and ``sketch``) that sizes and sketches don't rule out for certain."""
    apart = sum(F.bit_count(F.col("x.sketch")[i].bitwiseXOR(F.col("y.sketch")[i])) for i in range(SKETCH_PARTS))
    least_apart = F.greatest(apart, F.abs(F.col("x.n") - F.col("y.n")))
    return pairs.where((100 + percent) * least_apart <= (100 - percent) * (F.col("x.n") + F.col("y.n")))


def near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``text_key`` (a hash of the text) of every row of ``docs``.

    Documents are linked when at least ``percent`` of their shingles of ``words`` words are common to both, and
    a component is what links connect; its smallest id stays. Null and empty texts are linked with nothing, and
    so are rows without an id. Of different texts under one id only one takes part in comparisons; the others
    stay. Other columns are ignored; an empty table gives an empty one.
    """
    signed = store(signatures(docs, words), "signatures")
    # Documents with equal sets are one class, which takes part once.
    classes = store(signed.where("n > 0 and doc_id is not null").groupBy("set_key")
                    .agg(F.min("doc_id").alias("id"), F.min_by("text_key", "doc_id").alias("text_key"), *[F.any_value(c).alias(c) for c in ("n", "sketch", "bands")]), "classes")
    repeated = store(classes.groupBy("id").agg(F.count("*").alias("texts"), F.min("set_key").alias("first")).where("texts > 1").drop("texts"), "repeated-ids")
    alone = classes.join(repeated, "id").where("first <> set_key").select("set_key", F.col("id").alias("own"))
    if not repeated.isEmpty():
        alone = store(alone, "not-compared")
        classes = store(classes.join(alone, "set_key", "left_anti"), "classes")
    x, y = (classes.select(F.col("id").alias(f"{v}_id"), F.struct("n", "sketch").alias(v)) for v in "xy")
    members = classes.select(F.explode("bands").alias("key"), "id")
    pivots = [F.min_by("id", F.xxhash64("id", F.lit(turn))).alias(f"p{turn}") for turn in range(PIVOT_ROUNDS)]
    shared = store(members.groupBy("key").agg(F.count("*").alias("size"), *pivots).where("size > 1").drop("size"), "buckets")
    buckets = store(join_by_size(members, shared, "key"), "bucket-members")

    links, labels = None, classes.select("id", F.col("id").alias("component")).limit(0)
    for turn in range(PIVOT_ROUNDS + 1):
        placed = buckets.join(labels, "id", "left").withColumn("component", F.coalesce("component", "id"))
        pivot = f"p{min(turn, PIVOT_ROUNDS - 1)}"
        main = placed.where(F.col("id") == F.col(pivot)).select("key", F.col("component").alias("main"))
        aside = store(placed.join(main, "key").where("component <> main").select("key", "id", "component", pivot), "aside")
        if turn < PIVOT_ROUNDS:
            met = aside.select(F.col("id").alias("x_id"), F.col(pivot).alias("y_id")).distinct().join(x, "x_id").join(y, "y_id")
        else:  # whoever still stands apart meets all members of other components of its buckets
            others = placed.join(aside.select("key").distinct(), "key", "left_semi").select("key", F.col("id").alias("y_id"), F.col("component").alias("y_in"))
            met = aside.select("key", F.col("id").alias("x_id"), "component").join(x, "x_id").join(others.join(y, "y_id"), "key").where("component <> y_in")
        pairs = store(possible(met, percent).select(F.least("x_id", "y_id").alias("left"), F.greatest("x_id", "y_id").alias("right")).distinct(), "pairs")
        if pairs.isEmpty():
            continue
        new = store(confirmed(docs, classes, pairs, words, percent), "links")
        if not new.isEmpty():
            links = new if links is None else links.union(new)
            labels = components(links)

    grouped = classes.select("set_key", "id").join(labels, "id", "left").select("set_key", F.coalesce("component", "id").alias("component")).union(alone)
    found = signed.select("doc_id", "text_key", "n", F.when(F.col("doc_id").isNotNull(), F.col("set_key")).alias("set_key")).join(grouped, "set_key", "left")
    component = F.coalesce("component", "doc_id")
    return found.select("doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"),
                        F.col("doc_id").eqNullSafe(component).alias("kept"), "text_key")


def without_near_copies(docs: DataFrame) -> DataFrame:
    """One document of each group of near copies, and all others, with all their columns."""
    dropped = store(near_copies(docs).where("not kept").select("doc_id", "text_key").distinct(), "near-dropped")
    same = (F.col("docs.doc_id") == F.col("dropped.doc_id")) & (F.xxhash64(text_of("docs.text")) == F.col("dropped.text_key"))
    return join_by_size(docs.alias("docs"), dropped.alias("dropped"), same, "left_anti")


def near_copies_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share most of their word pairs."""
    return near_copies(read_documents(spark, source_dir), words=2).drop("text_key")
