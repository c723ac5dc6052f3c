"""CSV exports and reads under declared schemas.

Exports write a header, quote text that needs it, keep padding spaces and
leading zeros (text is never re-typed), and write timestamps with their
fractions. Reads take an explicit schema (no inference, which would strip
leading zeros of zip prefixes), accept quoted line breaks, a byte-order mark
and CRLF line ends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporium.functions.cleaning import parse_timestamp

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", line_sep: str | None = None,
              single_file: bool = False) -> None:
    """Export ``df`` as CSV files with a header under ``path``."""
    out = df.coalesce(1) if single_file else df
    writer = out.write.mode(mode).options(**_COMMON)
    if line_sep:
        writer = writer.option("lineSep", line_sep)
    writer.csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV files with a header under a declared schema; a missing path is an error."""
    return (spark.read.options(**_COMMON).option("multiLine", "true").option("mode", "FAILFAST")
            .schema(schema).csv(path))


def _read_text(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """CSV files with every field as text, by name: a header that lacks or renames a declared column is an error."""
    text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    return (spark.read.options(**_COMMON).option("multiLine", "true").option("enforceSchema", "false")
            .schema(text).csv(path))


def _typed(f: T.StructField) -> Column:
    """A text field under its declared type; timestamps accept the same layouts as the message stream."""
    if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
        return parse_timestamp(F.col(f.name)).cast(f.dataType)
    return F.col(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name).try_cast(f.dataType)


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV files as text, then give each declared column its type; unreadable values become null."""
    return _read_text(spark, path, schema).select(*[_typed(f).alias(f.name) for f in schema.fields])


def load_csv_typed(spark: SparkSession, path: str, schema: T.StructType, target: str) -> list[tuple[str, int, int, int | None]]:
    """Write CSV files as a typed table to ``target`` and report on each column, in one pass over the files.

    Returns column name, values that are not null after the load, fields that held text but became null, and for
    text columns the characters of all values. A missing path is an error.
    """
    counts = []
    for i, f in enumerate(schema.fields):
        text, typed = F.col(f.name), _typed(f)
        counts += [F.count(typed).alias(f"values_{i}"), F.count_if(text.isNotNull() & typed.isNull()).alias(f"unreadable_{i}"),
                   F.coalesce(F.sum(F.char_length(text)), F.lit(0)).alias(f"chars_{i}")]
    found = Observation()
    read = _read_text(spark, path, schema).observe(found, *counts)
    read.select(*[_typed(f).alias(f.name) for f in schema.fields]).write.parquet(target)
    of = found.get
    return [(f.name, of[f"values_{i}"], of[f"unreadable_{i}"], of[f"chars_{i}"] if isinstance(f.dataType, T.StringType) else None)
            for i, f in enumerate(schema.fields)]
