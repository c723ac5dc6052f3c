"""How far the sources of a language differ in their words: every source against every other, and against the language.

Terms are counted by source, and those that are rare in their language go. A term's share in a source is its
count plus one over all counts plus one for each term, in units of a billionth; the divergence of two sources
sums (p - q)^2 / q over all terms of the language, each in whole units.

Each source's counts become sorted arrays of term ids, cut into blocks of terms, so no array grows with the
corpus. A task merges the arrays of one pair of sources and one block: a galloping intersection finds the terms
that both use, and the pair is priced both ways at once. Terms that only one side uses, or neither, all have the
other side's smallest share, so they need no partner.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.llm.common import read_documents, store, text_of

UNITS = 1_000_000_000
#: Kept terms in a block, on average.
BLOCK_TERMS = 8192
#: Different terms that a worker counts before it passes them on.
COUNTED = 300_000
#: A run of letters A-Z and characters beyond ASCII, in lower-cased UTF-8.
TERM = re.compile(rb"[a-z\x80-\xff]+")
COUNTS = "lang string, source string, term binary, n long, docs long"
SHARE = f"1 + (cast({{n}} + 1 as decimal(20)) * {UNITS}) div greatest({{total}} + terms, 1)"


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by language and source; an empty term stands for the group itself."""
    groups: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def counted() -> pa.RecordBatch:
        rows = [(*group, term, n[term], docs[term]) for group, (n, docs) in groups.items() for term in docs]
        columns = zip(*rows)
        types = (pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, types)],
                                          names=["lang", "source", "term", "n", "docs"])

    held = 0
    for batch in batches:
        for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
            n, docs = groups.setdefault((lang, source), (Counter(), Counter()))
            held -= len(docs)
            found = Counter(TERM.findall(text.lower()))
            n.update(found)
            docs.update(found.keys())
            docs[b""] = 1
            held += len(docs)
            if held >= COUNTED:
                yield counted()
                groups.clear()
                held = 0
    if groups:
        yield counted()


def gallop(needles: np.ndarray, hay: np.ndarray, stride: int = 256) -> tuple[np.ndarray, np.ndarray]:
    """Places of the values that two sorted arrays share. Stretches of the shorter one leap through the longer one."""
    if len(needles) > len(hay):
        return gallop(hay, needles, stride)[::-1]
    places, low = np.empty(len(needles), np.int64), 0
    for start in range(0, len(needles), stride):
        part, leap = needles[start:start + stride], stride
        while low + leap < len(hay) and hay[low + leap] < part[-1]:
            leap *= 2
        places[start:start + stride] = low + np.searchsorted(hay[low:low + leap + 1], part)
        low = int(places[start + len(part) - 1])
    hit = places < len(hay)
    hit[hit] = hay[places[hit]] == needles[hit]
    return np.flatnonzero(hit), places[hit]


def shares(counts: np.ndarray, total: int, terms: int) -> np.ndarray:
    """The share of terms with these counts, in whole units; by long division, so no product outgrows 64 bits."""
    rest, whole, below = counts.astype(np.int64) + 1, 0, max(total + terms, 1)
    for _ in range(3):
        whole, rest = whole * 1000 + rest // below * 1000, rest % below * 1000
        whole, rest = whole + rest // below, rest % below
    return whole + 1


def price(p: np.ndarray | int, q: np.ndarray | int):
    return (p - q) * (p - q) // q


def divergence_of(a: tuple[np.ndarray, np.ndarray, int], b: tuple[np.ndarray, np.ndarray, int], terms: int
                  ) -> tuple[int, int, int]:
    """Both divergences over the terms that either of two (ids, counts, total) uses, and how many those are."""
    (a_ids, a_counts, a_total), (b_ids, b_counts, b_total) = a, b
    a_all, b_all = shares(a_counts, a_total, terms), shares(b_counts, b_total, terms)
    a_none, b_none = (int(shares(np.zeros(1), total, terms)[0]) for total in (a_total, b_total))
    in_a, in_b = gallop(a_ids, b_ids)
    a_only, b_only = np.delete(a_all, in_a), np.delete(b_all, in_b)
    both_a, both_b = a_all[in_a], b_all[in_b]
    there = price(both_a, both_b).sum() + price(a_only, b_none).sum() + price(a_none, b_only).sum()
    back = price(both_b, both_a).sum() + price(b_only, a_none).sum() + price(b_none, a_only).sum()
    return int(there), int(back), len(a_only) + len(b_ids)


def merge_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for i in range(batch.num_rows):
            lang, a_source, b_source, a_total, b_total, terms = (batch.column(k)[i].as_py() for k in range(6))
            a_ids, a_counts, b_ids, b_counts = (batch.column(k)[i].values.to_numpy(zero_copy_only=False) for k in range(6, 10))
            there, back, used = divergence_of((a_ids, a_counts, a_total), (b_ids, b_counts, b_total), terms)
            rows += [(lang, a_source, b_source, there, used), (lang, b_source, a_source, back, used)]
        names = ["lang", "source", "item", "value", "used"]
        yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in rows], schema=pa.schema(
            [(name, pa.string() if k < 3 else pa.int64()) for k, name in enumerate(names)]))


def divergences(docs: DataFrame, least_docs: int = 3, top: int = 200, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """Rows of ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.

    Part ``pair`` has every other source of the language with the divergence of this source from it. Part ``term``
    has the ``top`` terms that this source uses more than the whole language does, with what each adds to the
    divergence from it. Terms are runs of letters A-Z, lower-cased, and of characters beyond ASCII; those in fewer
    than ``least_docs`` rows of a language don't count. A null text, language or source is an empty one, rows may
    repeat, and a source without any term still has its pairs. Other columns are ignored; an empty table gives an
    empty one.
    """
    term = Window.partitionBy("lang", "term")
    counted = (docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source")],
                           text_of("text").cast("binary").alias("text"))
               .mapInArrow(count_terms, COUNTS).repartition("lang", "term")
               .groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
               .withColumns({"in_docs": F.sum("docs").over(term), "lang_n": F.sum("n").over(term)})
               .where((F.col("in_docs") >= least_docs) | (F.octet_length("term") == 0))
               .select("lang", "source", "term", "n", "lang_n", (F.min("source").over(term) == F.col("source")).alias("first")))
    counted = store(counted, "term-counts")
    kept, is_first = counted.where("octet_length(term) > 0"), F.when(F.col("first") & (F.octet_length("term") > 0), F.col("lang_n"))
    languages = counted.groupBy("lang").agg(F.coalesce(F.sum(is_first), F.lit(0)).alias("lang_total"), F.count(is_first).alias("terms"))
    groups = store(counted.groupBy("lang", "source").agg(F.sum("n").alias("total")).join(languages, "lang"), "term-totals")

    # Part "term": only the leading rows of each task take part in the ranking.
    priced = (kept.join(groups, ["lang", "source"])
              .withColumns({"p": F.expr(SHARE.format(n="n", total="total")), "q": F.expr(SHARE.format(n="lang_n", total="lang_total"))})
              .where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").cast("string").alias("item"),
                                     F.expr("(p - q) * (p - q) div q").alias("value")))
    best_first = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    terms = priced.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= top)

    # Part "pair": every group has a row in each block of its language, as another group may use terms there.
    blocks = F.ceil(F.col("terms") / block_terms)
    numbered = (kept.join(groups.select("lang", "source", "terms"), ["lang", "source"])
                .withColumn("block", F.pmod(F.xxhash64("term"), F.greatest(blocks, F.lit(1))))
                .withColumn("id", F.dense_rank().over(Window.partitionBy("lang", "block").orderBy("term"))))
    markers = groups.select("lang", "source", F.explode(F.sequence(F.lit(0), F.greatest(blocks - 1, F.lit(0)))).alias("block"))
    arrays = (numbered.select("lang", "block", "source", F.struct("id", "n").alias("entry"))
              .unionByName(markers.withColumn("entry", F.lit(None).cast("struct<id: int, n: bigint>")))
              .groupBy("lang", "block", "source").agg(F.sort_array(F.collect_list("entry")).alias("entries"))
              .join(groups, ["lang", "source"])
              .select("lang", "block", "source", "total", "terms", F.col("entries.id").alias("ids"), F.col("entries.n").alias("counts")))
    arrays = store(arrays, "term-arrays")
    a, b = arrays.alias("a"), arrays.alias("b")
    pairs = a.join(b, F.expr("a.lang = b.lang and a.block = b.block and a.source < b.source")).select(
        "a.lang", F.col("a.source").alias("a_source"), F.col("b.source").alias("b_source"), "a.total", F.col("b.total").alias("b_total"),
        "a.terms", "a.ids", "a.counts", F.col("b.ids").alias("b_ids"), F.col("b.counts").alias("b_counts"))
    merged = (pairs.mapInArrow(merge_pairs, "lang string, source string, item string, value long, used long")
              .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"), F.sum("used").alias("used")))
    sides = merged.join(groups.select("lang", "source", "total", "terms"), ["lang", "source"]).join(
        groups.select("lang", F.col("source").alias("item"), F.col("total").alias("other_total")), ["lang", "item"])
    # Terms that neither side uses all cost the same.
    unused = sides.withColumns({"p": F.expr(SHARE.format(n="0L", total="total")), "q": F.expr(SHARE.format(n="0L", total="other_total"))})
    others = unused.select("lang", "source", F.lit("pair").alias("part"), "item",
                           F.expr("value + (terms - used) * ((p - q) * (p - q) div q)").alias("value"))
    return others.withColumn("rank", F.row_number().over(best_first)).unionByName(terms)


def divergence_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The audit over all documents."""
    return divergences(read_documents(spark, source_dir))
