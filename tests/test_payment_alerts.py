"""Payment alerts against SQL over all messages, for one batch and for a stream that is cut and restarted."""

from __future__ import annotations

from compare import assert_matches_sql, duck
from pyspark.sql import functions as F

from emporium.session import new_workspace
from emporium.sources.messages import file_stream
from emporium.sources.tables import Tables
from emporium.streaming.payment_alerts import (PAYMENT_ALERTS_SQL, first_messages, payment_messages, read_alerts, start_payment_alerts,
                                               stream_payment_alerts_job)


def test_one_batch(spark, small_dir):
    found = stream_payment_alerts_job(spark, small_dir)
    assert found.count() > 0
    assert_matches_sql(found, duck(small_dir), PAYMENT_ALERTS_SQL)


def test_batches_cut_within_days_and_a_restart(spark, odd_dir):
    messages, root = Tables(spark, odd_dir).topic_messages, new_workspace(spark, "cut-alerts")
    time = F.unix_micros(F.col("timestamp").cast("timestamp"))
    cuts = messages.select(F.percentile(time, F.array(*[F.lit(x / 5) for x in range(6)]))).first()[0]
    for turn, (start, end) in enumerate(zip(cuts, [*cuts[1:-1], cuts[-1] + 1])):
        messages.where((time >= start) & (time < end)).coalesce(1).write.mode("append").parquet(f"{root}/in")
        if turn in (1, 4):  # the second start goes on where the first one stopped
            start_payment_alerts(file_stream(spark, f"{root}/in", max_files_per_trigger=1), root, f"{root}/checkpoint").awaitTermination()
    assert_matches_sql(read_alerts(spark, root), duck(odd_dir), PAYMENT_ALERTS_SQL)


def test_payments_are_counted_without_a_python_call_for_each(spark, odd_dir, capsys):
    first = first_messages(payment_messages(Tables(spark, odd_dir).topic_messages))
    assert first.count() == first.select("order_id", "payment_sequential").distinct().count() > 0
    first.explain()
    assert "Python" not in capsys.readouterr().out and "Pandas" not in capsys.readouterr().out
