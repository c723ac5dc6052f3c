"""Document fingerprints by winnowing.

Every run of ``GRAM`` words gets a hash, and of every ``WINDOW`` hashes in a row the smallest is chosen, the
rightmost of equal ones. Two texts that share a run of ``GRAM + WINDOW - 1`` words therefore share a chosen
hash, wherever the run stands in each. Hashes are kept with their positions. Everything is a column expression.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.llm.common import SPACES, read_documents, store, text_of

GRAM, WINDOW = 5, 8
#: A hash and its position share one long: 32 bits of hash, then 31 of the position counted from the end of all
#: possible ones, so that the smallest long is the smallest hash at its rightmost position.
PLACES = (1 << 31) - 1
#: Text bytes of a shard, and ids looked at for each border between shards.
SHARD_BYTES, IDS_PER_SHARD = 32 << 20, 64


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), then)[0]


def winnow(text: Column, gram: int = GRAM, window: int = WINDOW) -> Column:
    """Chosen hashes of a text in order, each with its position in one long; see ``places`` and ``hashes``.

    A text of fewer than ``gram`` words has one hash, of all its words; without words there are none.
    """
    def grams(words: Column) -> Column:
        count = F.greatest(F.size(words) - gram + 1, F.lit(1))
        each = lambda i: F.shiftleft(F.xxhash64(F.slice(words, i + 1, F.lit(gram))).bitwiseAND(F.lit(0xFFFFFFFF)), 31) + (F.lit(PLACES) - i)
        return F.when(F.size(words) > 0, F.transform(F.sequence(F.lit(0), count - 1), each)).otherwise(F.array().cast("array<bigint>"))

    def wider(step: int) -> Callable[[Column], Column]:
        """From minima of windows to those of windows longer by ``step``; what is shorter has one minimum."""
        def least(m: Column) -> Column:
            rest = F.size(m) - step
            pairs = F.zip_with(F.slice(m, F.lit(1), rest), F.slice(m, F.lit(step + 1), rest), lambda a, b: F.least(a, b))
            return F.when(rest > 0, pairs).when(F.size(m) > 0, F.array(F.array_min(m))).otherwise(m)

        return least

    words = F.filter(F.split(text, SPACES), lambda w: w != "")
    chosen, reach = _let(words, grams), 1
    while reach < window:
        step = min(reach, window - reach)
        chosen, reach = _let(chosen, wider(step)), reach + step
    return F.array_distinct(chosen)


def places(chosen: Column) -> Column:
    """Positions of the chosen hashes, in words from the start."""
    return F.transform(chosen, lambda x: (F.lit(PLACES) - x.bitwiseAND(F.lit(PLACES))).cast("int"))


def hashes(chosen: Column) -> Column:
    return F.transform(chosen, lambda x: F.shiftright(x, 31))


def spelt(chosen: Column) -> Column:
    """The fingerprint as text: ``position:hash`` in hexadecimal, joined by commas."""
    return F.array_join(F.transform(chosen, lambda x: F.concat(
        F.lower(F.hex(F.lit(PLACES) - x.bitwiseAND(F.lit(PLACES)))), F.lit(":"), F.lower(F.hex(F.shiftright(x, 31))))), ",")


def likeness(a: Column, b: Column) -> Column:
    """Share of the chosen hashes of two texts that both have; two texts without words are alike."""
    return _let(F.struct(F.array_distinct(hashes(a)).alias("a"), F.array_distinct(hashes(b)).alias("b")), lambda s: _let(
        F.size(F.array_intersect(s["a"], s["b"])),
        lambda common: F.coalesce(F.try_divide(common, F.size(s["a"]) + F.size(s["b"]) - common), F.lit(1.0))))


def followed(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Each row of ``docs`` (``doc_id``, ``text`` and more) with the ``next`` one by id, as a struct; the first follows the last.

    Rows are cut into shards at ids of their own, and the first row of each shard also goes to the end of the
    shard before it, so the texts move once and no task gets more than a shard. A missing id comes first, and
    rows that share an id are in the order of their texts.
    """
    ids = store(docs.select("doc_id", F.octet_length("text").cast("long").alias("bytes")), "document-ids")
    total = ids.agg(F.sum("bytes").alias("bytes"), F.min(F.coalesce("doc_id", F.lit(-1 << 63))).alias("first")).first()
    shards = max(1, -(-(total["bytes"] or 0) // shard_bytes))
    drawn = [] if shards == 1 else [r.doc_id for r in ids.where("doc_id is not null").select("doc_id", F.xxhash64("doc_id").alias("h")).distinct()
                                    .orderBy("h", "doc_id").limit(IDS_PER_SHARD * shards).collect()]
    drawn.sort()
    starts = sorted({total["first"] or 0, *(drawn[k * len(drawn) // shards] for k in range(1, shards) if drawn)})
    table, key = F.array(*[F.lit(s).cast("long") for s in starts]), F.coalesce(F.col("doc_id"), F.lit(-1 << 63))

    def halve(s: Column, _: Column) -> Column:
        middle = F.floor((s["low"] + s["high"] + 1) / 2).cast("int")
        return F.when(F.get(table, middle) <= key, F.struct(middle.alias("low"), s["high"].alias("high"))).otherwise(
            F.struct(s["low"].alias("low"), F.greatest(middle - 1, s["low"]).alias("high")))

    search = F.aggregate(F.sequence(F.lit(1), F.lit(len(starts).bit_length() + 1)),
                         F.struct(F.lit(0).alias("low"), F.lit(len(starts) - 1).alias("high")), halve, lambda s: s["low"])
    placed = docs.withColumn("shard", search)
    begins = F.get(table, F.col("shard")) == key
    before = F.pmod(F.col("shard") - 1, F.lit(len(starts)))
    both = placed.withColumn("at", F.explode(F.when(begins, F.array(F.struct(F.col("shard").alias("shard"), F.lit(False).alias("ahead")),
                                                                   F.struct(before.alias("shard"), F.lit(True).alias("ahead"))))
                                             .otherwise(F.array(F.struct(F.col("shard").alias("shard"), F.lit(False).alias("ahead"))))))
    order = Window.partitionBy("at.shard").orderBy("at.ahead", F.col("doc_id").asc_nulls_first(), "text")
    return both.withColumn("next", F.lead(F.struct(*docs.columns)).over(order)).where("not at.ahead").select(*docs.columns, "next")


def fingerprint_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of every document and of its text with the second half taken over from the next document."""
    text = text_of("text")
    docs = read_documents(spark, source_dir).select("doc_id", text.alias("text"), winnow(text).alias("own"))
    size = F.char_length("text")
    half = F.floor(size / 2).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), size - half), F.substring(F.col("next.text"), F.lit(1), half))
    rows = followed(docs).select("doc_id", size.cast("long").alias("n_chars"), edited.alias("edited"), "own", F.col("next.own").alias("following"))
    # An explode keeps the optimizer from repeating the work for each column below.
    rows = rows.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "own", "following", F.explode(F.array(winnow(F.col("edited")))).alias("changed"))
    own, changed, following = F.col("own"), F.col("changed"), F.col("following")
    return rows.select("doc_id", "n_chars", "edited_sha256", spelt(own).alias("fingerprint"), spelt(changed).alias("edited_fingerprint"),
                       likeness(own, changed).alias("near_edited"), likeness(own, following).alias("near_next"))
