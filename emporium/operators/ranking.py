"""Global ranking without a single-partition window.

``row_number()`` over an unpartitioned window pulls every row into one task.
Here the rows are range-partitioned and sorted by the ranking columns, each
row's position inside its partition comes from ``monotonically_increasing_id``
(partition index in the upper bits, position in the lower 33), and the
partition sizes become running offsets through a table with one row per
partition. The sorted rows are checkpointed so that counting and numbering
read the same partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.session import shared_root

_POS_BITS = 33


def global_rank(df: DataFrame, order: Sequence[str], rank_col: str = "rank") -> DataFrame:
    """Add ``rank_col`` = 1, 2, ... in ascending order of ``order`` over all rows.

    Ties in ``order`` get distinct consecutive ranks; pass a unique column last
    to make the ranking deterministic.
    """
    shared_root(df.sparkSession)
    sorted_df = (df.orderBy(*[F.col(c).asc_nulls_first() for c in order])
                 .withColumn("_mid", F.monotonically_increasing_id()))
    sorted_df = sorted_df.checkpoint(eager=True)
    with_part = (sorted_df.withColumn("_part", F.shiftright(F.col("_mid"), _POS_BITS))
                 .withColumn("_pos", F.col("_mid").bitwiseAND(F.lit((1 << _POS_BITS) - 1))))
    # One row per partition: bounded by the partition count, so it is broadcast.
    sizes = with_part.groupBy("_part").agg(F.count("*").alias("_n"))
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    ranked = (with_part.join(F.broadcast(offsets), "_part")
              .withColumn(rank_col, (F.col("_offset") + F.col("_pos") + 1).cast("long")))
    return ranked.drop("_mid", "_part", "_pos", "_offset")
