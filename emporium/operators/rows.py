"""Row-set operators: exact-repeat removal, first row per key, size-checked broadcast."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookup sides at or below this many rows are broadcast; larger ones are joined by shuffle,
# where adaptive execution splits hot keys. A broadcast table is built in the driver's memory,
# at some 200 bytes for a key of two ids, and several joins may run side by side.
DEFAULT_BROADCAST_ROWS = 100_000


def distinct_rows(df: DataFrame, key: Sequence[str] | None = None) -> DataFrame:
    """Rows identical in every column count once.

    A hash aggregate: copies are merged on the map side before the shuffle, so
    even a group of copies holding a large share of the rows crosses the
    network as one row per task. For tables whose rows sharing ``key`` are
    copies of each other, pass the key: the result is the same, but only the
    key and the columns a query goes on to use are read from storage.
    """
    return df.dropDuplicates(list(key)) if key else df.dropDuplicates()


def first_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The first row per ``key`` by ``order`` (ascending; later columns break ties).

    Written as a ``min_by`` aggregate rather than a ranking window so that the
    map side keeps one candidate per key before the shuffle: a key that holds
    a large share of the rows never lands in one task whole.
    """
    cols = df.columns
    picked = (df.groupBy(*key)
              .agg(F.min_by(F.struct(*[F.col(c) for c in cols]), F.struct(*[F.col(c) for c in order]))
                   .alias("_first")))
    return picked.select("_first.*")


def bounded_rows(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; stops reading after ``max_rows + 1``."""
    return df.limit(max_rows + 1).count() <= max_rows


def lookup_join(left: DataFrame, right: DataFrame, on: str | list[str], how: str = "left",
                max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS, known_small: bool = False,
                derived: bool = False) -> DataFrame:
    """Join ``left`` to a lookup table, broadcasting the lookup only when its size is proven.

    ``known_small`` marks a lookup whose size is bounded by a parameter (a
    calendar of N days, a fixed code table). A stored lookup is counted up to
    the bound first (reading stops after ``max_broadcast_rows + 1`` rows). A
    ``derived`` lookup (an aggregate, a join) is not computed twice for a
    count: the join is left to adaptive execution, which measures the
    lookup's materialised shuffle output and turns the join into a broadcast
    join only when that output is under its threshold. Beyond the bound the
    join shuffles both sides and adaptive execution splits skewed partitions
    of ``left``.
    """
    if known_small or (not derived and bounded_rows(right, max_broadcast_rows)):
        return left.join(F.broadcast(right), on, how)
    return left.join(right, on, how)
