"""Removing old versions of published tables without breaking those who still read them.

Readers and the clean-up meet in small files next to the versions. A reader first writes that it holds a version and
then looks whether that version is being removed; the clean-up first writes that it removes a version and then looks
for holds. Whichever comes second sees the other: the reader turns to a newer version, or the clean-up waits.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from emporium.sources.sinks import _fs, current_version, has_data_files, path_exists, publish_version, write_text_atomically


def _beside(path: str, kind: str) -> str:
    root, version = path.rsplit("/", 1)
    return f"{root}/{kind}/{version.removeprefix('v=')}"


def _remove(spark: SparkSession, path: str) -> None:
    fs, target = _fs(spark, path)
    fs.delete(target, True)


@contextmanager
def held_version(spark: SparkSession, root: str) -> Iterator[DataFrame]:
    """The current version of a published table, kept from clean-up until the block ends.

    The hold of a reader that dies stays, and its version with it, until someone removes the file.
    """
    while True:
        path = current_version(spark, root)
        hold = f"{_beside(path, '_held')}/{uuid.uuid4().hex}"
        write_text_atomically(spark, hold, path)
        if not path_exists(spark, _beside(path, "_expired")) and path_exists(spark, path):
            break
        _remove(spark, hold)
    try:
        yield spark.read.parquet(path)
    finally:
        _remove(spark, hold)


class Retention:
    """Publishes tables, keeps the newest ``keep`` versions of each and removes older ones from storage.

    Only versions that this object has published are ever removed, so a process cleans up after its own refreshes and
    leaves all other files alone. The version that a table's pointer names always stays, and so does one that a reader
    holds; the next clean-up after the reader is done removes it.
    """

    def __init__(self, spark: SparkSession, keep: int = 2):
        if keep < 1:
            raise ValueError("at least the newest version must stay")
        self.spark, self.keep = spark, keep
        self._published: dict[str, list[str]] = {}

    def publish(self, df: DataFrame, root: str, sort_key: Sequence[str] = (), partition_by: Sequence[str] = (),
                version: str | None = None) -> str:
        """Publish a new version, as ``publish_version`` does, and remember it for clean-up."""
        path = publish_version(df, root, sort_key, partition_by, version)
        self._published.setdefault(path.rsplit("/", 1)[0], []).append(path)
        return path

    def clean(self) -> list[str]:
        """Remove what has expired; returns the paths of the removed versions."""
        removed = []
        for root, paths in self._published.items():
            current = current_version(self.spark, root)
            gone = [p for p in paths[:-self.keep] if p != current and self._expire(p)]
            self._published[root] = [p for p in paths if p not in gone]
            removed += gone
        return removed

    def _expire(self, path: str) -> bool:
        mark = _beside(path, "_expired")
        write_text_atomically(self.spark, mark, path)
        free = not has_data_files(self.spark, _beside(path, "_held"))
        if free:
            _remove(self.spark, path)
        _remove(self.spark, mark)
        return free
