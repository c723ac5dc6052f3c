"""Language-model scores with Katz backoff.

Words and pairs of words are counted over all training texts. Counts of pairs are discounted by Good and Turing's
estimate; what that frees goes to the words never seen after a context, by their own frequency, with a backoff
weight that makes each context's probabilities add up to exactly one.

Every word has pairs of its own. The most frequent words have small ids, and what they need for probabilities fits
every worker; all others are known by a hash, and what they need stays in a table that is joined. Since no single
one of those is frequent, such a join has no hot keys.

The pairs grow with the corpus, so they are never held whole. They are dealt into ranges of their keys. Workers count
the pairs of a block of texts before they send them to their ranges, both to learn and to score: there the pairs of
the texts meet the learnt counts, and only the sums of each block's texts, packed into one row, and what rarer words
still lack come back.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.common import WORD, lower_ascii, read_documents, store, text_of

#: Words with a small id; with a mark for all others they fill 16 bits.
VOCABULARY = 65_535
#: Counts above this are not discounted.
RELIABLE = 5
#: Count that each context keeps for words never seen after it, besides what discounts free.
RESERVE = 0.5
#: Tokens that a worker counts at a time, and those that one range of keys should hold.
BLOCK_TOKENS, RANGE_TOKENS = 250_000, 4_000_000
#: Every block has rows for every range, and every text has sums from every range. So that these don't grow with the
#: square of the corpus, the number of ranges is bounded, and a range takes a large corpus in slices.
LEAST_RANGES, MOST_RANGES = 64, 128
#: Tokens of a slice of a range, whose pairs are sorted together.
SLICE_TOKENS = 2_000_000
#: An odd factor spreads keys evenly over the 32-bit numbers; the second undoes it, and the third is for 64 bits.
SPREAD = 0x9E3779B1
GATHER = pow(SPREAD, -1, 1 << 32)
SPREAD_LONG = np.uint64(0x9E3779B97F4A7C15)
#: The end of a text; words never hold a line feed.
END = "\n"
_WORDS = re.compile(WORD).findall
_COUNTS = "range int, keys binary, before binary, word binary, times binary"
_BLOCKS = f"{_COUNTS}, slice int, owners binary, first long, size int, texts binary"


def words_of(text: Column) -> Column:
    """Words with A-Z in lower case, then the end."""
    return F.concat(F.regexp_extract_all(lower_ascii(text), F.lit(f"({WORD})")), F.array(F.lit(END)))


def discounts(of: np.ndarray) -> np.ndarray:
    """Factor for each count from 0 to ``RELIABLE``, by Good-Turing, where ``of[r]`` pairs were seen r times.

    It is 1 where the counts of counts don't allow one.
    """
    factor = np.ones(RELIABLE + 1)
    if of[1] > 0 and (rest := (RELIABLE + 1) * of[RELIABLE + 1] / of[1]) < 1:
        for r in range(1, RELIABLE + 1):
            if of[r] > 0:
                better = ((r + 1) * of[r + 1] / (r * of[r]) - rest) / (1 - rest)
                factor[r] = better if 0 < better < 1 else 1.0
    return factor


def to_bytes(numbers: np.ndarray) -> bytes:
    """First bytes of all numbers, then all second ones and so on, compressed: small numbers take little. Their length comes first."""
    data = numbers.view(np.uint8).reshape(len(numbers), -1).T.tobytes()
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def from_bytes(data: bytes, dtype: type) -> np.ndarray:
    plain = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd")
    return np.ascontiguousarray(np.frombuffer(plain, np.uint8).reshape(np.dtype(dtype).itemsize, -1).T).view(dtype).ravel()


def keys_to_bytes(keys: np.ndarray) -> bytes:
    """Ascending keys as the steps between them."""
    return to_bytes(np.diff(keys, prepend=np.uint32(0)))


def keys_from_bytes(data: bytes) -> np.ndarray:
    return np.cumsum(from_bytes(data, np.uint32), dtype=np.uint32)


def words_of_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of the first and second word of pairs."""
    both = keys * np.uint32(GATHER)
    return (both >> np.uint32(16)).astype(np.int64), (both & np.uint32(0xFFFF)).astype(np.int64)


class Codes(dict):
    """Ids of the frequent words, and a negative hash for every other word."""

    def __missing__(self, word: str) -> int:
        return (xxhash.xxh64_intdigest(word.encode(), 42) | 1 << 63) - (1 << 64)


def code_of(word: Column) -> Column:
    """The same hash as in ``Codes``."""
    return F.xxhash64(word).bitwiseOR(F.lit(-1 << 63))


def codes_to_bytes(codes: np.ndarray) -> bytes:
    """Two bytes a word, and after them the hashes of those without an id."""
    return np.where(codes < 0, VOCABULARY, codes).astype(np.uint16).tobytes() + codes[codes < 0].tobytes()


def codes_from_bytes(data: bytes, count: int) -> np.ndarray:
    codes = np.frombuffer(data[:2 * count], np.uint16).astype(np.int64)
    codes[codes == VOCABULARY] = np.frombuffer(data[2 * count:], np.int64)
    return codes


def mixed(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """64-bit keys of pairs."""
    key = before.astype(np.uint64) * SPREAD_LONG
    key = (key ^ key >> np.uint64(29) ^ word.astype(np.uint64)) * SPREAD_LONG
    return (key ^ key >> np.uint64(32)) * SPREAD_LONG


def pairs_in_ranges(texts: DataFrame, ids: dict[str, int], ranges: int, slices: int, by_text: bool) -> DataFrame:
    """Counted pairs of ``texts`` (``key``, ``text``) a block and range of keys, for each text or for all of a block.

    Pairs of two frequent words are packed into ``keys``; those with another word are in rows of their own, which
    have ``before`` and ``word`` instead. The ``size`` texts of a block are numbered from ``first``, ``owners`` are
    places among them, and one row of each block has their keys as ``texts``.
    """
    shared = texts.sparkSession.sparkContext.broadcast(ids)
    starts = np.arange(1, ranges, dtype=np.uint64) * np.uint64((1 << 32) // ranges)

    def deal(first_text: int, keys: list[int], lines: list[np.ndarray]) -> pd.DataFrame:
        owners = np.repeat(np.arange(len(lines), dtype=np.uint64) * by_text, [len(line) - 1 for line in lines])
        before, word = np.concatenate([line[:-1] for line in lines]), np.concatenate([line[1:] for line in lines])
        keys, rows = np.array(keys, np.int64), []

        def add(cuts: list[int], owners: np.ndarray, times: np.ndarray, pairs: Callable[[slice], tuple]) -> None:
            for number, (a, b) in enumerate(zip(cuts, cuts[1:])):
                if a < b:
                    rows.append((number, *pairs(slice(a, b)), to_bytes(times[a:b].astype(np.int64)), int(keys[0] % slices),
                                 to_bytes(owners[a:b]), first_text, len(keys), None if rows else keys.tobytes()))

        frequent = (before >= 0) & (word >= 0)
        packed = (before[frequent] << 16 | word[frequent]).astype(np.uint32) * np.uint32(SPREAD)
        each, times = np.unique(packed.astype(np.uint64) << np.uint64(32) | owners[frequent], return_counts=True)
        packed = (each >> np.uint64(32)).astype(np.uint32)
        add([0, *np.searchsorted(packed, starts.astype(np.uint32)), len(packed)], each.astype(np.uint32), times,
            lambda part: (keys_to_bytes(packed[part]), None, None))

        before, word, owners = before[~frequent], word[~frequent], owners[~frequent].astype(np.uint32)
        key = mixed(before, word)
        order = np.lexsort((owners, key))
        key, before, word, owners = key[order], before[order], word[order], owners[order]
        first = np.flatnonzero(np.append(True, (key[1:] != key[:-1]) | (owners[1:] != owners[:-1]))[:len(key)])
        times, key, before, word = np.diff(first, append=len(key)), key[first], before[first], word[first]
        add([0, *np.searchsorted(key, starts << np.uint64(32)), len(key)], owners[first], times,
            lambda part: (None, codes_to_bytes(before[part]), codes_to_bytes(word[part])))
        return pd.DataFrame(rows, columns=["range", "keys", "before", "word", "times", "slice", "owners", "first", "size", "texts"])

    def count(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes, keys, lines, size, first = Codes(shared.value), [], [], 0, TaskContext.get().partitionId() << 32
        for batch in batches:
            for key, text in zip(batch["key"], batch["text"]):
                # A text begins after the end of another. As bytes, only A-Z have a lower case.
                words = [END, *_WORDS(text.encode().lower().decode()), END]
                lines.append(np.fromiter(map(codes.__getitem__, words), np.int64, len(words)))
                keys.append(key)
                size += len(words)
                if size >= BLOCK_TOKENS:
                    yield deal(first, keys, lines)
                    keys, lines, size, first = [], [], 0, first + len(keys)
        if keys:
            yield deal(first, keys, lines)

    return texts.mapInPandas(count, _BLOCKS)


def unpacked(row) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First words, second words and counts of a row of pairs that are not packed."""
    times = from_bytes(row.times, np.int64)
    return codes_from_bytes(row.before, len(times)), codes_from_bytes(row.word, len(times)), times


def add_up(group: pd.DataFrame) -> pd.DataFrame:
    """One row of all packed pairs in the rows of a range, and one of all others."""
    packed, number, rows = group["keys"].notna(), group["range"].iloc[0], []
    if packed.any():
        keys = np.concatenate([keys_from_bytes(data) for data in group["keys"][packed]])
        times = np.concatenate([from_bytes(data, np.int64) for data in group["times"][packed]])
        order = np.argsort(keys, kind="stable")
        keys, times = keys[order], times[order]
        first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
        rows.append((number, keys_to_bytes(keys[first]), None, None, to_bytes(np.add.reduceat(times, first))))
    if not packed.all():
        before, word, times = map(np.concatenate, zip(*map(unpacked, group[~packed].itertuples())))
        keys = mixed(before, word)
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
        rows.append((number, None, codes_to_bytes(before[order[first]]), codes_to_bytes(word[order[first]]),
                     to_bytes(np.add.reduceat(times[order], first))))
    return pd.DataFrame(rows, columns=["range", "keys", "before", "word", "times"])


@dataclass
class Weights:
    """What the frequent words need for their probabilities, by id, and the discounts of all pairs."""

    single: np.ndarray
    factor: np.ndarray
    total: np.ndarray
    backoff: np.ndarray

    def kept(self, seen: np.ndarray) -> np.ndarray:
        """Discounted counts."""
        return np.where(seen > RELIABLE, seen, seen * self.factor[np.minimum(seen, RELIABLE)])

    def log_pairs(self, before: np.ndarray, word: np.ndarray, seen: np.ndarray) -> np.ndarray:
        """log10 probability of each word after another, for pairs that training saw ``seen`` times."""
        return np.log10(np.where(seen > 0, self.kept(seen) / self.total[before], self.backoff[before] * self.single[word]))


@dataclass
class Model:
    """Counted pairs, the weights of frequent words, and a table (``code``, ``n``, ``backoff``) of all other words."""

    pairs: DataFrame
    others: DataFrame
    ranges: int
    ids: dict[str, int]
    tokens: int
    types: int
    weights: Weights

    @property
    def scale(self) -> float:
        """What a word's count and one half are divided by; all words never seen count as one."""
        return float(self.tokens + 0.5 * (self.types + 1))


def ranges_for(tokens: int) -> int:
    """A power of two, so that a range holds about ``RANGE_TOKENS`` of the tokens."""
    return min(max(1 << (tokens // RANGE_TOKENS).bit_length(), LEAST_RANGES), MOST_RANGES)


def slices_for(tokens: int, ranges: int) -> int:
    """Parts of the texts that each range takes separately, so that it has about ``SLICE_TOKENS`` at a time."""
    return 1 + tokens // (SLICE_TOKENS * ranges)


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Texts, and a hash of id and text that finds a row again."""
    return docs.select(F.xxhash64("doc_id", text_of("text")).alias("key"), text_of("text").alias("text"))


def train(docs: DataFrame, vocabulary: int = VOCABULARY) -> Model:
    """Count words and pairs of all rows of ``docs``; null texts count as empty ones, which have an end only.

    ``vocabulary`` is the number of words with a small id; probabilities do not depend on it.
    """
    words = store(docs.select(F.explode(words_of(text_of("text"))).alias("word")).groupBy("word").agg(F.count("*").alias("n")), "word-counts")
    tokens, types = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count("*").alias("types")).first()
    known = words.orderBy(F.col("word") != END, F.desc("n"), "word").limit(max(vocabulary, 1)).toArrow()  # the end always has an id
    ids = {word: i for i, word in enumerate(known["word"].to_pylist())}
    counts, scale = known["n"].to_numpy().astype(np.int64), tokens + 0.5 * (types + 1)
    single = (counts + 0.5) / scale
    rest = F.col("word") != END
    if len(ids) > 1:  # those that come after the last one with an id
        last, least = known["word"][-1].as_py(), int(counts[-1])
        rest &= (F.col("n") < least) | (F.col("n") == least) & (F.col("word") > last)
    others = words.where(rest).select(code_of(F.col("word")).alias("code"), "n")

    ranges = ranges_for(tokens)
    slices = slices_for(tokens, ranges)
    pairs = pairs_in_ranges(keyed_texts(docs), ids, ranges, slices, by_text=False).drop("owners", "first", "size", "texts")
    if slices > 1:
        pairs = pairs.groupBy("range", "slice").applyInPandas(add_up, _COUNTS)
    pairs = store(pairs.groupBy("range").applyInPandas(add_up, _COUNTS), "pair-counts")

    def counts_of_counts(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        of = np.zeros(RELIABLE + 2, np.int64)
        for batch in batches:
            for times in batch["times"]:
                seen = from_bytes(times, np.int64)
                of += np.bincount(seen[seen < len(of)], minlength=len(of))
        yield pd.DataFrame({"r": np.arange(len(of)), "n": of})

    of = np.zeros(RELIABLE + 2)
    for row in pairs.select("times").mapInPandas(counts_of_counts, "r int, n long").groupBy("r").agg(F.sum("n").alias("n")).collect():
        of[row.r] = row.n
    factor = discounts(of)

    def freed_by(seen: np.ndarray) -> np.ndarray:
        return np.where(seen > RELIABLE, 0, seen * (1 - factor[np.minimum(seen, RELIABLE)]))

    def among_frequent(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        freed, covered = np.zeros(len(single)), np.zeros(len(single))
        for batch in batches:
            for keys, times in zip(batch["keys"], batch["times"]):
                before, word = words_of_keys(keys_from_bytes(keys))
                freed += np.bincount(before, freed_by(from_bytes(times, np.int64)), minlength=len(single))
                covered += np.bincount(before, single[word], minlength=len(single))
        yield pd.DataFrame({"before": np.arange(len(single)), "freed": freed, "covered": covered})[covered > 0]

    def with_others(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                before, word, seen = unpacked(row)
                covered = np.zeros(len(word))
                covered[word >= 0] = single[word[word >= 0]]
                yield pd.DataFrame({"before": before, "code": word, "freed": freed_by(seen), "covered": covered})

    sums = [F.sum("freed").alias("freed"), F.sum("covered").alias("covered")]
    rows = pairs.where("keys is null").mapInPandas(with_others, "before long, code long, freed double, covered double")
    after = rows.where("code < 0").join(others, "code").select("before", "freed", ((F.col("n") + 0.5) / F.lit(scale)).alias("covered"))
    contexts = store(pairs.where("keys is not null").mapInPandas(among_frequent, "before long, freed double, covered double")
                     .union(rows.where("code >= 0").drop("code")).union(after).groupBy("before").agg(*sums), "contexts")
    found = contexts.where("before >= 0").toArrow()
    freed, covered = np.zeros(len(single)), np.zeros(len(single))
    freed[found["before"].to_numpy()], covered[found["before"].to_numpy()] = found["freed"].to_numpy(), found["covered"].to_numpy()
    # Words never seen at all follow no context, so something is always left to back off to.
    total, unseen = counts + RESERVE, 0.5 / scale
    weights = Weights(single, factor, total, (freed + RESERVE) / total / np.maximum(1 - covered, unseen))
    backoff = (F.col("freed") + RESERVE) / (F.col("n") + RESERVE) / F.greatest(1 - F.col("covered"), F.lit(unseen))
    others = store(others.join(contexts.withColumnRenamed("before", "code"), "code").select("code", "n", backoff.alias("backoff")), "other-words")
    return Model(pairs, others, ranges, ids, tokens, types, weights)


def pair_scores(docs: DataFrame, model: Model, slices: int) -> DataFrame:
    """Sums of the texts of a block (from number ``text``) over their pairs in a range, and rows with the ``code`` of a word whose weights a text still lacks.

    There ``role`` says what for: the first word of a pair that training saw (1) or did not (2), or the second word
    of one that it did not see (3). With role 0, ``sums`` has tokens, known ones, base and score of each text.
    """
    # A task that runs again must number the same texts alike, in whatever order they come.
    asked = pairs_in_ranges(keyed_texts(docs).sortWithinPartitions("key"), model.ids, model.ranges, slices, by_text=True)
    learnt = model.pairs.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))))
    weights = model.weights

    def counted(keys: np.ndarray, counts: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(keys, pairs), len(keys) - 1)
        return np.where(keys[at] == pairs, counts[at], 0)

    def look_up(group: pd.DataFrame) -> pd.DataFrame:
        table, log_single = group["first"].isna(), np.log10(weights.single)
        packed = keys, counts = np.zeros(1, np.uint32), np.zeros(1, np.int64)
        others = np.zeros(1, np.uint64), np.zeros(1, np.int64)
        for row in group[table].itertuples():
            if row.keys is not None:
                packed = keys_from_bytes(row.keys), from_bytes(row.times, np.int64)
            else:
                before, word, counts = unpacked(row)
                others = mixed(before, word), counts
        sums, texts, parts = {}, {}, []
        asking = group[~table].astype({"first": np.int64, "size": np.int64})
        for row, first, size in zip(asking.itertuples(), asking["first"], asking["size"]):
            owners = from_bytes(row.owners, np.uint32)
            if row.keys is not None:
                pairs, times = keys_from_bytes(row.keys), from_bytes(row.times, np.int64)
                before, word = words_of_keys(pairs)
                each, base, known = weights.log_pairs(before, word, counted(*packed, pairs)), log_single[before], times
            else:
                before, word, times = unpacked(row)
                seen = counted(*others, mixed(before, word))
                each, base, known = np.log10(np.where(seen > 0, weights.kept(seen), 1)), np.zeros(len(seen)), times * (before >= 0)
                a, b = before >= 0, (seen == 0) & (word >= 0)
                each[a] += np.log10(np.where(seen[a] > 0, 1 / weights.total[before[a]], weights.backoff[before[a]]))
                each[b] += log_single[word[b]]
                base[a] = log_single[before[a]]
                for lacking, code, role in ((~a, before, np.where(seen > 0, 1, 2)), ((seen == 0) & (word < 0), word, np.full(len(seen), 3))):
                    parts.append(pd.DataFrame({"text": first + owners[lacking].astype(np.int64), "code": code[lacking], "role": role[lacking],
                                               "tokens": times[lacking], "sums": None, "texts": None}))
            sums[first] = sums.get(first, 0) + np.stack([np.bincount(owners, x, minlength=size) for x in (times, known, base * times, each * times)])
            if row.texts is not None:
                texts[first] = row.texts
        parts.append(pd.DataFrame([(first, 0, 0, 0, to_bytes(x.ravel()), texts.get(first)) for first, x in sums.items()],
                                  columns=["text", "code", "role", "tokens", "sums", "texts"]))
        return pd.concat(part for part in parts if len(part)) if sums else parts[0]

    return (asked.unionByName(learnt, allowMissingColumns=True).groupBy("range", "slice")
            .applyInPandas(look_up, "text long, code long, role int, tokens long, sums binary, texts binary"))


def add_ranges(group: pd.DataFrame) -> pd.DataFrame:
    """The texts of a block, with their sums over all ranges."""
    keys = np.frombuffer(group["texts"].dropna().iloc[0], np.int64)
    tokens, known, base, score = sum(from_bytes(data, np.float64) for data in group["sums"]).reshape(4, -1)
    return pd.DataFrame({"text": group["text"].iloc[0] + np.arange(len(keys)), "key": keys, "tokens": tokens.astype(np.int64), "known": known.astype(np.int64),
                         "base": base, "score": score})


def scores(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` (log10) of every row of ``docs``.

    ``base_score`` adds up the words' own probabilities, ``score`` those of Katz's model. A null or empty text
    is its end alone. Rows may repeat; other columns are ignored, and an empty table gives an empty one.
    """
    # The number of slices follows from the size of the texts, at about six bytes a token. As scoring
    # leaves pairs packed, a slice can hold twice as many as in training.
    size = docs.agg(F.coalesce(F.sum(F.octet_length(text_of("text"))), F.lit(0))).first()[0]
    found = store(pair_scores(docs, model, slices_for(size // 12, model.ranges)), "pair-scores")
    # Each word of a text is the first of one pair, so its own probability is added there.
    n, times, role = F.coalesce("n", F.lit(0)), F.col("tokens"), F.col("role")
    single = F.log10((n + 0.5) / F.lit(model.scale))
    score = F.when(role == 1, -F.log10(n + RESERVE)).when(role == 2, F.log10(F.coalesce("backoff", F.lit(1.0)))).otherwise(single)
    lacking = (found.where("role > 0").join(model.others, "code", "left")
               .select("text", F.lit(None).cast("long").alias("key"), F.lit(0).cast("long").alias("tokens"),
                       F.when((role < 3) & (n > 0), times).otherwise(0).alias("known"),
                       F.when(role < 3, times * single).otherwise(0.0).alias("base"), (times * score).alias("score")))
    sums = (found.where("role = 0").select("text", "sums", "texts").groupBy("text")
            .applyInPandas(add_ranges, "text long, key long, tokens long, known long, base double, score double").unionByName(lacking)
            .groupBy("text").agg(F.max("key").alias("key"), *[F.sum(c).alias(c) for c in ("tokens", "known", "base", "score")]))
    # Rows that repeat both id and text share a key, and each of them has the same sums.
    rows = docs.select("doc_id", F.xxhash64("doc_id", text_of("text")).alias("key"))
    return rows.join(sums.dropDuplicates(["key"]), "key").select("doc_id", F.col("tokens").alias("n_tokens"), F.col("known").alias("n_known"),
                                                                 F.col("base").alias("base_score"), "score")


def held_out() -> Column:
    """Documents that the model never learns from: a fifth, by the checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))


def score_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document with a model learnt from those not held out."""
    docs = read_documents(spark, source_dir)
    model = train(docs.where(~held_out()))
    return scores(docs, model).select("doc_id", held_out().alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
                                      "base_score", "score")
