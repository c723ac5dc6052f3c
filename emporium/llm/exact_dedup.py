"""Exact deduplication with streaming state that never expires.

Documents first become a log of small rows: the digest of the normalised text, the document's id and the
file that holds it. A stream reads the log and keeps one state row for each digest, on disk (RocksDB) and
without expiry: the smallest id, where its content lies, and the number of copies. A later run over new log
files would go on from the same state. Where a digest is hit again, the full texts are compared, so two
texts never count as copies because of a digest alone.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.common import join_by_size, read_documents, store, text_of
from emporium.session import DISK_STATE, new_workspace, session_settings

#: Log bytes that one micro-batch takes in.
BATCH_BYTES = 16 << 30


def normalised(text: Column) -> Column:
    """The text with each run of white space as one space (runs that are one space already stay untouched)."""
    return F.regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def track_texts(log: DataFrame) -> DataFrame:
    """State of each digest in a streaming log: smallest id, the file that holds it, number of copies."""
    return log.groupBy("digest").agg(F.min("doc_id").alias("keep_id"), F.min_by("file", "doc_id").alias("keep_file"),
                                     F.count("*").alias("copies"))


def run_log(spark: SparkSession, log_path: str, schema, state_path: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Stream what is new in the log through the state under ``state_path``; return the latest state of all digests."""
    def keep(changed: DataFrame, number: int) -> None:
        changed.write.mode("overwrite").parquet(f"{state_path}/changes/batch={number}")  # a replayed batch replaces itself

    log = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes).parquet(log_path)
    with session_settings(spark, DISK_STATE):
        query = (track_texts(log).writeStream.outputMode("update").trigger(availableNow=True)
                 .option("checkpointLocation", f"{state_path}/checkpoint").foreachBatch(keep).start())
    query.awaitTermination()
    changes = spark.read.schema("digest binary, keep_id long, keep_file string, copies long, batch int").parquet(f"{state_path}/changes")
    return changes.groupBy("digest").agg(F.max_by(F.struct("keep_id", "keep_file", "copies"), "batch").alias("s")).select("digest", "s.*")


def exact_copies(docs: DataFrame, digest: Callable[[Column], Column] = sha256, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest`` and ``keep_file`` of every row of ``docs``.

    Texts are equal when they are identical after each run of white space became one space; null counts as
    the empty text. Of equal texts the smallest ``doc_id`` stays. Rows that repeat an id and a text stay
    together. A row without an id stays only if no equal text has one. ``keep_file`` holds
    the content that stays. Other columns are ignored, and an empty table gives an empty one.
    """
    spark = docs.sparkSession
    text = normalised(text_of("text"))
    found = docs.select("doc_id", digest(text).alias("digest"), F.input_file_name().alias("file"))
    folder = new_workspace(spark, "exact-copies")
    found.write.parquet(f"{folder}/log")
    log = spark.read.schema(found.schema).parquet(f"{folder}/log")
    state = store(run_log(spark, f"{folder}/log", found.schema, f"{folder}/state", batch_bytes), "text-state")

    # Every hit is checked on its bytes. Least and greatest text are found before the shuffle, so copies never meet in one task.
    texts = docs.select("doc_id", digest(text).alias("digest"), text.alias("text"), F.input_file_name().alias("file"))
    hit = join_by_size(texts.select("digest", "text"), state.where("copies > 1").select("digest"), "digest")
    clashing = store(hit.groupBy("digest").agg((F.min("text") != F.max("text")).alias("clash")).where("clash").select("digest"), "clashing-digests")

    groups = log.select("doc_id", "digest").join(state.select("digest", "keep_id", "copies", "keep_file"), "digest")
    if not clashing.isEmpty():  # different texts share a digest: there the text itself is the key
        members = store(texts.join(clashing, "digest"), "clashing-texts")
        apart = members.groupBy("digest", "text").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("copies"),
                                                      F.min_by("file", "doc_id").alias("keep_file"))
        groups = groups.join(clashing, "digest", "left_anti").unionByName(
            members.select("digest", "text", "doc_id").join(apart, ["digest", "text"]).drop("text"))
    return groups.select("doc_id", "keep_id", F.col("copies").alias("group_size"),
                         F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest", "keep_file")


def without_copies(docs: DataFrame) -> DataFrame:
    """The documents that stay, with all their columns; rows without an id always stay.

    Rows go by id and text, so an id that also has a text of its own keeps that one.
    """
    dropped = store(exact_copies(docs).where("not kept and doc_id is not null").select("doc_id", "digest").distinct(), "exact-dropped")
    same = (F.col("docs.doc_id") == F.col("dropped.doc_id")) & (sha256(normalised(text_of("docs.text"))) == F.col("dropped.digest"))
    return join_by_size(docs.alias("docs"), dropped.alias("dropped"), same, "left_anti", row_bytes=128)


def exact_copies_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents are copies of which, with the digest of each normalised text."""
    return (exact_copies(read_documents(spark, source_dir))
            .select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")))
