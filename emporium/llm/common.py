"""Text conventions and small helpers shared by the training-data operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.session import new_workspace, session_settings

# A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
#: Rows that go to a Python worker at a time, where the session doesn't say; texts are long, so Spark's 10,000 take much memory.
BATCH_SETTING, BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch", 1000
#: Shuffle files of a stored table are of no more use; Spark would keep them until the driver next collects garbage.
DROP_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def text_of(column: str | Column) -> Column:
    """The text of a column, with null read as the empty text."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def lower_ascii(column: Column) -> Column:
    """Lower-case A-Z and leave every other character alone."""
    return F.translate(column, UPPER, LOWER)


def read_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents of a folder, which Python stages of this session will take in small batches."""
    limit_batches(spark)
    return spark.read.parquet(f"{source_dir}/documents.parquet")


def limit_batches(spark: SparkSession) -> None:
    """Let Python workers take ``BATCH_ROWS`` rows at a time, unless the session has a limit of its own."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_ROWS)


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    The result no longer depends on the plan that made it, and any executor can read it.
    """
    limit_batches(df.sparkSession)
    path = f"{new_workspace(df.sparkSession, name)}/table"
    with session_settings(df.sparkSession, DROP_SHUFFLES):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_by_size(left: DataFrame, right: DataFrame, on: str | list[str] | Column, how: str = "inner",
                 broadcast_bytes: int = 32 << 20, row_bytes: int = 64) -> DataFrame:
    """Join ``left`` with a stored table: broadcast it if its counted rows fit, else shuffle both sides."""
    if right.count() * row_bytes <= broadcast_bytes:
        return left.join(F.broadcast(right), on, how)
    return left.join(right, on, how)
