"""Continuous ingest of completions together with the task service's changes.

A completion can arrive days before its task.  It then waits in the state store, across batches and
restarts, until a change brings the task, or until the changes have moved on by more than the time
limit; then it goes to quarantine.  Both feeds are one streaming query with one checkpoint, and each
micro-batch commits the history, the quarantine and what still waits together.

Only landing times decide whether a task came in time, so neither the cut into batches nor a
restart changes the history.  Each feed must land in order; a replayed batch adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultweave import NOW, OFFSET_MINUTES, schemas
from vaultweave.operators import tasks as T
from vaultweave.operators.common import keep_first, materialize
from vaultweave.sources.state import RunStore

WAIT_DAYS = 7


def settle_waiting(waiting: DataFrame, first_records: DataFrame, clock: str, wait_days: int = WAIT_DAYS) -> DataFrame:
    """``waiting`` completions with their ``outcome``: 'found' if the first record of their task landed no later
    than ``wait_days`` after them, 'expired' if it landed later or if by ``clock``, the latest landing time
    of any change, there is none though the time is up, else 'waiting'."""
    tasks = first_records.select("vault_id", F.col("id").alias("task_id"), F.col("landed_at").alias("__task"))
    until = F.col("landed_at") + F.make_dt_interval(F.lit(wait_days), F.lit(0), F.lit(0), F.lit(0))
    outcome = (
        F.when(F.col("__task") <= until, "found")
        .when(F.col("__task").isNotNull() | (F.lit(clock).cast("timestamp_ntz") > until), "expired")
        .otherwise("waiting")
    )
    return waiting.join(tasks, ["vault_id", "task_id"], "left").withColumn("outcome", outcome).drop("__task")


def _ingest_batch(store: RunStore, payloads: DataFrame, now: str, offset_minutes: int, wait_days: int):
    """Handler of one micro-batch with rows of both feeds."""
    name = "completed_tasks_history"
    known = payloads.select("vault_id", "id").distinct()

    def handle(batch: DataFrame, batch_id: int) -> None:
        get = lambda table, schema: store.read(table, schema)
        changes = batch.filter("change IS NOT NULL").select("change.*")
        # The first record that landed of every task the payloads lack.
        seen = get("late_tasks", schemas.TASK_CHANGES).unionByName(changes.join(known, ["vault_id", "id"], "left_anti").select(*schemas.TASK_CHANGES.fieldNames()))
        late = materialize(keep_first(seen, ["vault_id", "id"], [F.col("landed_at"), F.col("updated_at")]))
        clock = changes.select("landed_at").unionByName(get("change_clock", "landed_at timestamp_ntz")).agg(F.max("landed_at").alias("landed_at"))
        clock = materialize(clock)

        checked = materialize(T.check_completions(batch.filter("completion IS NOT NULL").select("completion.*"), payloads))
        aside = get("completion_quarantine", schemas.QUARANTINE)
        unmatched = checked.filter("issue = 'unknown_task'").select(*schemas.WAITING.fieldNames())
        fresh = unmatched.join(aside.select("vault_id", "id"), ["vault_id", "id"], "left_anti")
        waiting = keep_first(get("waiting", schemas.WAITING).unionByName(fresh), ["vault_id", "id"], [F.col("landed_at"), F.col("task_id")])
        settled = materialize(settle_waiting(waiting, late, str(clock.first().landed_at or "0001-01-01"), wait_days))

        found = settled.filter("outcome = 'found'").select(*schemas.WAITING.fieldNames())
        usable = T.enrich_completions(checked.filter("issue IS NULL"), payloads).unionByName(T.enrich_completions(found, late))
        rows = materialize(T.completions_to_history(usable, now, offset_minutes))
        # Copies of a completion share its time, so only the batch's time span can hold them.
        first, last = rows.agg(F.min("completed_at"), F.max("completed_at")).first()
        held = get(name, schemas.HISTORY).filter(F.col("completed_at").between(F.lit(first), F.lit(last)))
        broken = checked.filter("issue IN ('missing_time', 'bad_time')").unionByName(
            settled.filter("outcome = 'expired'").withColumn("issue", F.lit("unknown_task")), allowMissingColumns=True
        )
        run = store.begin()
        run.write(name, T.new_history_rows(rows, held).select(*schemas.HISTORY.fieldNames()), mode="append")
        run.write("completion_quarantine", T.new_quarantine_rows(broken.select(*schemas.QUARANTINE.fieldNames()), aside), mode="append")
        run.write("waiting", settled.filter("outcome = 'waiting'").select(*schemas.WAITING.fieldNames()))
        run.write("late_tasks", late)
        run.write("change_clock", clock)
        run.commit()

    return handle


def run_waiting_stream(
    spark: SparkSession,
    completions: str,
    changes: str,
    payloads: DataFrame,
    store: RunStore,
    checkpoint: str,
    now: str = NOW,
    offset_minutes: int = OFFSET_MINUTES,
    wait_days: int = WAIT_DAYS,
) -> DataFrame:
    """Ingest what has landed so far in the folders ``completions`` and ``changes``, from where the
    ``checkpoint`` stopped, and return the committed history."""
    feeds = []
    for folder, schema, own, other, empty in (
        (completions, schemas.TASK_COMPLETIONS, "completion", "change", schemas.TASK_CHANGES),
        (changes, schemas.TASK_CHANGES, "change", "completion", schemas.TASK_COMPLETIONS),
    ):
        rows = spark.readStream.schema(schema).parquet(folder)
        feeds.append(rows.select(F.struct(*schema.fieldNames()).alias(own), F.lit(None).cast(empty).alias(other)))
    writer = feeds[0].unionByName(feeds[1]).writeStream.foreachBatch(_ingest_batch(store, payloads, now, offset_minutes, wait_days))
    writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()
    return store.read("completed_tasks_history", schemas.HISTORY)
