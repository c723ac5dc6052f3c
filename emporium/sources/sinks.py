"""Writers: sorted appends and overwrites, versioned publishing, seed-if-empty and insert-if-absent.

A Parquet overwrite is not atomic. Tables that readers use while they are
rebuilt are therefore published by version: each refresh writes a new folder
and then swaps a one-line pointer file by rename, which is atomic on HDFS and
local file systems; readers resolve the pointer first.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporium.operators.rows import first_per_key
from emporium.session import new_workspace, shared_root

POINTER_FILE = "_CURRENT"


# --------------------------------------------------------------------------- file system helpers

def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def has_data_files(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists and holds at least one data file below it."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return False
    it = fs.listFiles(p, True)
    while it.hasNext():
        name = it.next().getPath().getName()
        if not name.startswith(("_", ".")):
            return True
    return False


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file by writing a sibling and renaming it over ``path`` in one atomic step."""
    fs, target = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        target.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    overwrite = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    renames = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    renames[0] = overwrite
    context.rename(tmp, target, renames)


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        return reader.readLine() or ""
    finally:
        stream.close()


# --------------------------------------------------------------------------- table writers

def write_sorted(df: DataFrame, path: str, mode: str, sort_key: Sequence[str] = (),
                 partition_by: Sequence[str] = ()) -> None:
    """Write Parquet with rows sorted by ``sort_key`` inside each file.

    With ``partition_by``, rows are first range-partitioned on the partition
    columns and the key, so each task writes few files and each file holds a
    contiguous key range.
    """
    out = df
    if partition_by:
        out = out.repartitionByRange(*[F.col(c) for c in (*partition_by, *sort_key)])
    if partition_by or sort_key:
        out = out.sortWithinPartitions(*partition_by, *sort_key)
    writer = out.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def publish_version(df: DataFrame, root: str, sort_key: Sequence[str] = (),
                    partition_by: Sequence[str] = (), version: str | None = None) -> str:
    """Write ``df`` to a new version folder under ``root`` and point ``root/_CURRENT`` at it."""
    spark = df.sparkSession
    version = version or uuid.uuid4().hex
    path = f"{root.rstrip('/')}/v={version}"
    write_sorted(df, path, "errorifexists", sort_key, partition_by)
    write_text_atomically(spark, f"{root.rstrip('/')}/{POINTER_FILE}", path)
    return path


def current_version(spark: SparkSession, root: str) -> str:
    return read_text(spark, f"{root.rstrip('/')}/{POINTER_FILE}").strip()


def read_published(spark: SparkSession, root: str) -> DataFrame:
    """Read the version of a published table that its pointer names."""
    return spark.read.parquet(current_version(spark, root))


def append_table(df: DataFrame, path: str, sort_key: Sequence[str] = ()) -> None:
    """Append rows (duplicates kept), sorted by ``sort_key`` within each new file."""
    write_sorted(df, path, "append", sort_key)


# --------------------------------------------------------------------------- keyed loads

def written_once(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back, so that later steps don't compute it again."""
    path = f"{new_workspace(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def seed_if_empty(df: DataFrame, target: str, schema: T.StructType | None = None) -> int:
    """Append ``df`` to ``target`` only when the target is absent or holds no rows.

    Returns the number of rows appended (0 when the target already has rows).
    An existing empty target is loaded, unlike ``mode("ignore")``, which would skip it.
    """
    spark = df.sparkSession
    if has_data_files(spark, target):
        existing = spark.read.schema(schema or df.schema).parquet(target)
        if not existing.isEmpty():
            return 0
    n = df.count()
    df.write.mode("append").parquet(target)
    return n


def insert_if_absent(df: DataFrame, target: str, key: Sequence[str], order: Sequence[str] | None = None,
                     sort_key: Sequence[str] = ()) -> int:
    """Insert rows whose key the target lacks; the first row per key wins; stored rows never change.

    ``order`` decides the first row per key (default: the key itself, which
    suits sources whose repeated keys are identical rows). Returns the number
    of rows inserted. A rerun with the same input inserts nothing.
    """
    spark = df.sparkSession
    candidates = first_per_key(df, key, list(order or key))
    if has_data_files(spark, target):
        stored = spark.read.schema(df.schema).parquet(target).select(*key)
        candidates = candidates.join(stored, list(key), "left_anti")
    candidates = candidates.select(*df.columns)
    # Materialise once: the count and the write must see the same rows.
    shared_root(spark)
    candidates = candidates.checkpoint(eager=True)
    n = candidates.count()
    if n:
        write_sorted(candidates, target, "append", sort_key or key)
    elif not path_exists(spark, target):
        candidates.limit(0).write.mode("append").parquet(target)
    return n


def jdbc_insert_if_absent(df: DataFrame, url: str, table: str, key: Sequence[str], properties: dict[str, str],
                          key_types: str | None = None, page_size: int = 500) -> int:
    """Insert rows whose key a relational table lacks, in pages of ``page_size`` rows per statement batch.

    The first row per key wins; keys already in the table are read back and
    anti-joined, so stored rows never change and a rerun inserts nothing.
    ``key_types`` (for example ``"order_id VARCHAR(32)"``) declares the key
    columns when the table is created by the first write; declaring the
    primary key itself is left to the table's owner.
    """
    spark = df.sparkSession
    candidates = first_per_key(df, key, list(key))
    try:
        stored = spark.read.jdbc(url, table, properties=properties).select(*key)
        candidates = candidates.join(stored, list(key), "left_anti")
    except Exception as exc:
        if "not found" not in str(exc).lower() and "does not exist" not in str(exc).lower():
            raise
    shared_root(spark)
    candidates = candidates.select(*df.columns).checkpoint(eager=True)
    n = candidates.count()
    writer = candidates.write.mode("append").option("batchsize", str(page_size))
    if key_types:
        writer = writer.option("createTableColumnTypes", key_types)
    if n:
        writer.jdbc(url, table, properties=properties)
    return n
