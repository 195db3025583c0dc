"""The streaming ingest reaches the same history as one batch ingest, whatever
the arrival split, with a restart between arrivals and redelivered rows."""

import tempfile

from pyspark.sql import functions as F

from tests.compare import rows, spark_rows
from tests.conftest import data_dir
from tests.small import day, task
from vaultweave import schemas
from vaultweave.plans.tasks import fresh_store, ingest_into
from vaultweave.sources.tables import Tables
from vaultweave.streaming.completions import run_completion_stream
from vaultweave.streaming.waiting import run_waiting_stream


def test_stream_equals_batch_across_restarts(spark):
    t = Tables(spark, data_dir("sf0.001"))
    feed = t.task_completions
    cut = feed.select(F.percentile_approx(F.unix_micros(F.col("landed_at").cast("timestamp")), 0.5)).first()[0]
    early = feed.filter(F.unix_micros(F.col("landed_at").cast("timestamp")) <= cut)
    late = feed.filter(F.unix_micros(F.col("landed_at").cast("timestamp")) > cut)

    base = tempfile.mkdtemp(prefix="stream-")
    landing, checkpoint = f"{base}/landing", f"{base}/checkpoint"
    store = fresh_store(spark, "test-stream")
    early.write.parquet(landing, mode="append")
    run_completion_stream(spark, landing, t.task_payloads, store, checkpoint)
    # Second arrival: the later rows plus a redelivery of some early ones.
    late.unionByName(early.limit(20)).write.parquet(landing, mode="append")
    streamed = run_completion_stream(spark, landing, t.task_payloads, store, checkpoint)
    # A restart with nothing new changes nothing.
    again = run_completion_stream(spark, landing, t.task_payloads, store, checkpoint)

    batch = ingest_into(fresh_store(spark, "test-stream-batch"), feed, t.task_payloads)
    assert rows(spark_rows(streamed)) == rows(spark_rows(batch))
    assert again.count() == batch.count()
    # A stream that starts over reads every file again and finds nothing new.
    anew = run_completion_stream(spark, landing, t.task_payloads, store, f"{base}/checkpoint-2")
    assert anew.count() == batch.count()
    quarantine = store.read("completion_quarantine", "vault_id long, id string, task_id string, completed_at string, issue string")
    assert quarantine.filter(F.col("issue") == "repeat").count() == 0


def test_completions_wait_for_their_task(spark):
    """Made-up feeds: tasks that land after their completion, in time and too late, with restarts in between."""
    at = lambda d: day(f"2024-01-{d:02d}")
    done = lambda key, task_id, d, when="2024-01-01T10:00:00Z": (1, key, task_id, when, at(d))
    change = lambda key, title, d: (*task(1, key, title), False, at(d), at(d))
    completions = [done("a", "known", 1), done("b", "late", 2), done("b", "late", 2), done("c", "too late", 2), done("d", "never", 3), done("e", "early", 20), done("f", "late", 4, "soon")]
    changes = [change("late", "In time", 9), change("late", "Second record", 9 + 1), change("too late", "After the limit", 10), change("early", "Long before", 11), change("known", "Renamed", 12)]
    payloads = spark.createDataFrame([task(1, "known", "As fetched")], schemas.TASK_PAYLOADS)
    for cuts in ([0, 30], [0, 2, 5, 9, 11, 30]):
        base, store = tempfile.mkdtemp(prefix="waiting-"), fresh_store(spark, "test-waiting")
        for low, high in zip(cuts, cuts[1:]):
            for name, rows_, schema in (("completions", completions, schemas.TASK_COMPLETIONS), ("changes", changes, schemas.TASK_CHANGES)):
                spark.createDataFrame([r for r in rows_ if low < r[-1].day <= high], schema).coalesce(1).write.mode("append").parquet(f"{base}/{name}")
            history = run_waiting_stream(spark, f"{base}/completions", f"{base}/changes", payloads, store, f"{base}/checkpoint")
            if high == 5:
                assert {r.id for r in store.read("waiting", schemas.WAITING).collect()} == {"b", "c", "d"}
        assert sorted((r.uid, r.content) for r in history.collect()) == [("a", "As fetched"), ("b", "In time"), ("e", "Long before")]
        aside = {r.id: r.issue for r in store.read("completion_quarantine", schemas.QUARANTINE).collect()}
        assert aside == {"c": "unknown_task", "d": "unknown_task", "f": "bad_time"}
        assert store.read("waiting", schemas.WAITING).isEmpty()
