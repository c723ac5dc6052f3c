"""Stored tables leave nothing behind but themselves."""

from __future__ import annotations

import time

from emporium.llm.common import store


def shuffle_files(spark):
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString("\n")
    return {line for line in files.splitlines() if "/shuffle_" in line}


def test_a_stored_table_keeps_no_shuffle_files(spark):
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before, setting = shuffle_files(spark), spark.conf.get(key)
    counts = spark.range(1000).groupBy("id").count()  # alive, so that no collected garbage frees its files
    stored = store(counts, "shuffled")
    for _ in range(50):  # Spark removes them in the background
        if not (left := shuffle_files(spark) - before):
            break
        time.sleep(0.2)
    assert not left and spark.conf.get(key) == setting
    assert stored.count() == counts.count() == 1000
