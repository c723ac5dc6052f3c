"""Cities by one name: spellings that differ in case, accents, spacing or a repeated state code are merged."""

from __future__ import annotations

import sys
import unicodedata
from functools import cache, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.sources.tables import Tables

COUNTS = ("points", "customers", "sellers")


@cache
def _accented() -> tuple[str, str]:
    """Every character that Unicode composes of a letter and combining marks, and the bare letters in the same order."""
    pairs = []
    for char in map(chr, range(sys.maxunicode + 1)):
        bare = [c for c in unicodedata.normalize("NFD", char) if not unicodedata.category(c).startswith("M")]
        if len(bare) == 1 and bare[0] != char:
            pairs.append((char, bare[0]))
    return "".join(a for a, _ in pairs), "".join(b for _, b in pairs)


def clean_city(name: Column) -> Column:
    """Single spaces, none at the ends, and no state code after a final slash."""
    spaced = F.trim(F.regexp_replace(name, r"\p{IsWhite_Space}+", " "))
    return F.regexp_replace(spaced, r" ?/ ?\p{L}{2}$", "")


def without_case_and_accents(name: Column) -> Column:
    accented, bare = _accented()
    return F.lower(F.upper(F.regexp_replace(F.translate(name, accented, bare), r"\p{M}", "")))


def city_dimension(points: DataFrame, buyers: DataFrame, merchants: DataFrame) -> DataFrame:
    """One row per state and city, under the spelling that most rows use, with its places, customers and sellers.

    Names are cleaned and compared only after rows are counted by their stored spelling, so the work on text is bounded
    by the number of spellings, and a city with a large share of the rows is merged before it is shuffled.
    """
    def counted(df: DataFrame, prefix: str, name: str, count: Column) -> DataFrame:
        return (df.groupBy(F.col(f"{prefix}_state").alias("state"), F.col(f"{prefix}_city").alias("stored"))
                .agg(F.count("*").alias("n_rows"), count.alias(name)))

    parts = [counted(points, "geolocation", "points", F.count("*")),
             counted(buyers, "customer", "customers", F.count_distinct("customer_id")),
             counted(merchants, "seller", "sellers", F.count_distinct("seller_id"))]
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    sums = [F.sum(c).alias(c) for c in ("n_rows", *COUNTS)]
    spellings = together.groupBy("state", "stored").agg(*sums).withColumn("city", clean_city(F.col("stored"))).where("city <> ''")
    names = spellings.groupBy("state", "city").agg(F.count("*").alias("spellings"), *sums)
    merged = names.groupBy("state", without_case_and_accents(F.col("city")).alias("same")).agg(
        F.min_by("city", F.struct(-F.col("n_rows"), "city")).alias("city"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("spellings", *COUNTS)])
    return merged.drop("same")


def city_dimension_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return city_dimension(t.geo_points, t.buyers, t.merchants)


CITY_DIMENSION_SQL = r"""
WITH stored AS (
  SELECT geolocation_state AS state, geolocation_city AS stored, 1 AS points, NULL AS customer, NULL AS seller FROM geo_points
  UNION ALL SELECT customer_state, customer_city, 0, customer_id, NULL FROM buyers
  UNION ALL SELECT seller_state, seller_city, 0, NULL, seller_id FROM merchants),
spaced AS (SELECT *, trim(regexp_replace(stored, '[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+',
                                         ' ', 'g')) AS spaced FROM stored),
named AS (SELECT *, regexp_replace(spaced, ' ?/ ?\p{L}{2}$', '') AS name FROM spaced),
same AS (SELECT *, lower(strip_accents(name)) AS same FROM named WHERE name <> ''),
ranked AS (SELECT state, same, name, row_number() OVER (PARTITION BY state, same ORDER BY count(*) DESC, name) AS place
           FROM same GROUP BY state, same, name)
SELECT s.state, r.name AS city, count(DISTINCT stored) AS spellings, CAST(sum(points) AS BIGINT) AS points,
       count(DISTINCT customer) AS customers, count(DISTINCT seller) AS sellers
FROM same s JOIN ranked r ON s.state IS NOT DISTINCT FROM r.state AND s.same = r.same AND r.place = 1
GROUP BY s.state, r.name
"""
