"""URL filtering by host and path rules and by a list of URLs, behind a blocked Bloom filter.

Rules and listed URLs become keys: a host with the beginning of a path, and a canonical URL. A page's URL gives
the keys it could match: each of its parent domains with each beginning of its path as long as some rule's.
A Bloom filter of all keys, in blocks of eight 32-bit lanes with one bit in each, lets through those that may
be listed. An exact join then removes the false positives, and the longest rule decides. Few candidates of
unlisted pages ever reach the join, whatever the length of the list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.common import join_by_size, lower_ascii, store, text_of

#: Blocks of the filter at most (8 lanes each, 40 MB as a table); more keys only raise its false positives.
MOST_BLOCKS = 1 << 20
KEYS_PER_BLOCK = 16
LANES = range(8)
# Query parameters that mark where a visitor came from, not what the page shows.
TRACKING = r"(?:utm_[a-z]+|ref|fbclid|gclid)=[^&#]*"


def after_scheme(url: Column) -> Column:
    """What follows the first ``://``; empty without one."""
    return F.when(F.instr(url, "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")


def url_parts(pages: DataFrame) -> DataFrame:
    """Add ``host`` (A-Z in lower case) and ``path`` of ``url``; both are empty for null and for URLs without ``://``."""
    rest = after_scheme(F.col("url"))
    return (pages.withColumn("host", F.coalesce(lower_ascii(F.regexp_extract(rest, r"\A([^/?#]*)", 1)), F.lit("")))
            .withColumn("path", F.coalesce(F.regexp_extract(rest, r"\A[^/?#]*([^?#]*)", 1), F.lit(""))))


def canonical_url(host: Column, path: Column, url: Column) -> Column:
    """One spelling for a page: no scheme, ``www.``, default port, tracking parameters, fragment or last slash."""
    query = F.regexp_replace(F.regexp_extract(text_of(url), r"\A[^?#]*\?([^#]*)", 1), rf"(?<![^&]){TRACKING}(&|$)", "")
    query = F.regexp_replace(query, "&$", "")
    plain = F.concat(F.regexp_replace(F.regexp_replace(host, r"\Awww\.", ""), r":(80|443)\z", ""), F.regexp_replace(path, r"/\z", ""))
    return F.when(query == "", plain).otherwise(F.concat(plain, F.lit("?"), query))


def _lane_bit(key: Column, lane: int) -> Column:
    return F.call_function("shiftleft", F.lit(1), F.pmod(F.xxhash64(key, F.lit(lane)), F.lit(32)).cast("int"))


def blocked_bloom(keys: DataFrame, most_blocks: int = MOST_BLOCKS) -> tuple[DataFrame, int]:
    """The filter of a column ``key`` as a table with a row for each block in use, and the number of blocks."""
    blocks = max(1, min(most_blocks, -(-keys.count() // KEYS_PER_BLOCK)))
    table = (keys.groupBy(F.pmod(F.xxhash64("key"), F.lit(blocks)).alias("block"))
             .agg(*[F.bit_or(_lane_bit(F.col("key"), lane)).alias(f"lane{lane}") for lane in LANES]))
    return store(table, "bloom-filter"), blocks


def maybe_listed(rows: DataFrame, bloom: DataFrame, blocks: int) -> DataFrame:
    """The rows whose ``key`` the filter doesn't rule out. The filter is broadcast: its blocks are bounded."""
    hit = F.lit(True)
    for lane in LANES:
        hit = hit & (F.col(f"lane{lane}").bitwiseAND(_lane_bit(F.col("key"), lane)) != 0)
    return (rows.withColumn("block", F.pmod(F.xxhash64("key"), F.lit(blocks))).join(F.broadcast(bloom), "block")
            .where(hit).drop("block", *[f"lane{lane}" for lane in LANES]))


def judge_urls(pages: DataFrame, rules: DataFrame, listed: DataFrame) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``listed`` of every row of ``pages``.

    ``rules`` (``verdict``, ``host``, ``path``) fit their host and its subdomains where the path begins with
    theirs; the longest decides, and of equally long ones ``allow``. A page that no rule fits is blocked if its
    canonical URL is among those of ``listed`` (``url``), and else allowed. URLs that are null or have no
    ``://`` have an empty host, fit no rule and are allowed. Rows may repeat; other columns are ignored.
    """
    spark = pages.sparkSession
    canonical = canonical_url(F.col("host"), F.col("path"), F.col("url"))
    rules = rules.select(F.concat(F.lit("rule "), "host", "path").alias("key"), F.concat("host", "path").alias("rule"), "verdict", F.length("path").alias("size"))
    exact = url_parts(listed.select("url").where("url is not null")).where("host <> ''").select(F.concat(F.lit("page "), canonical).alias("key"))
    keys = store(rules.groupBy("key").agg(F.min("rule").alias("rule"), F.min("verdict").alias("verdict"), F.min("size").alias("size"))
                 .unionByName(exact.distinct(), allowMissingColumns=True), "listed-keys")
    bloom, blocks = blocked_bloom(keys.select("key"))
    # Rules' paths have few lengths, at most as many as a URL has characters.
    sizes = sorted(r.size for r in keys.where("size is not null").select("size").distinct().collect())

    rows = store(url_parts(pages.select("page_id", "url")).withColumn("row", F.monotonically_increasing_id()), "url-parts")
    hosts = F.expr("transform(sequence(1, size(split(host, '[.]'))), n -> substring_index(host, '.', -n))")
    starts = F.array(*[F.when(F.length("path") >= size, F.substring("path", 1, size)) for size in sizes]) if sizes else F.array().cast("array<string>")
    fits = F.flatten(F.transform(hosts, lambda host: F.transform(starts, lambda start: F.concat(F.lit("rule "), host, start))))
    found = F.when(F.col("host") != "", F.array_compact(F.concat(fits, F.array(F.concat(F.lit("page "), canonical))))).otherwise(F.array().cast("array<string>"))
    candidates = maybe_listed(rows.select("row", F.explode(F.array_distinct(found)).alias("key")), bloom, blocks)
    hits = join_by_size(candidates, keys, "key", row_bytes=256).select("row", "rule", "verdict")

    best = F.max_by(F.struct("rule", "verdict"), F.struct(F.length("rule"), F.col("verdict") == "allow", F.col("rule")))
    # Pages and their hits meet in one aggregate, which merges on the map side.
    both = rows.select("row", F.struct("page_id", "host", "path").alias("page")).unionByName(hits, allowMissingColumns=True)
    judged = both.groupBy("row").agg(F.max("page").alias("page"), best.alias("best"),
                                     F.coalesce(F.bool_or(F.col("page").isNull() & F.col("rule").isNull()), F.lit(False)).alias("listed"))
    verdict = F.coalesce("best.verdict", F.when(F.col("listed"), "block").otherwise("allow"))
    return judged.select("page.*", F.col("best.rule").alias("rule"), verdict.alias("verdict"), "listed")


def rule_table(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Rules given as (verdict, host, path)."""
    return spark.createDataFrame(rules, "verdict string, host string, path string")
