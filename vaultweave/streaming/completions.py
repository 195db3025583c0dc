"""Incremental completion ingest with Structured Streaming.

The landing folder receives completion files as they arrive.  A streaming query
reads them, and each micro-batch is enriched, normalised and compared with the
history store: completions it does not hold yet are appended, unparseable and
unmatched ones are quarantined.  The streaming checkpoint replaces the hand-kept
fetch watermark: a restart resumes after the last committed micro-batch.

What the history holds decides what is new, not state kept by the stream.  So no
completion is too late, and a replayed batch, a redelivery or a stream started
anew over the same files adds nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vaultweave import NOW, OFFSET_MINUTES, schemas
from vaultweave.operators import tasks as T
from vaultweave.operators.common import materialize
from vaultweave.sources.state import RunStore


def _append_batch(store: RunStore, payloads: DataFrame, now: str, offset_minutes: int):
    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = materialize(T.check_completions(batch, payloads))
        quarantine = checked.filter(F.col("issue").isin("missing_time", "bad_time", "unknown_task")).select(
            *[f.name for f in schemas.QUARANTINE.fields]
        )
        rows = materialize(T.completions_to_history(T.checked_to_enriched(checked, payloads), now, offset_minutes))
        # Copies of a completion share its time, so only the batch's time span can hold them.
        first, last = rows.agg(F.min("completed_at"), F.max("completed_at")).first()
        held = store.read("completed_tasks_history", schemas.HISTORY).filter(F.col("completed_at").between(F.lit(first), F.lit(last)))
        aside = store.read("completion_quarantine", schemas.QUARANTINE)
        run = store.begin()
        run.write("completed_tasks_history", T.new_history_rows(rows, held).select(*schemas.HISTORY.fieldNames()), mode="append")
        run.write("completion_quarantine", T.new_quarantine_rows(quarantine, aside), mode="append")
        run.commit()

    return handle


def start_completion_stream(
    spark: SparkSession,
    landing: str,
    payloads: DataFrame,
    store: RunStore,
    checkpoint: str,
    now: str = NOW,
    offset_minutes: int = OFFSET_MINUTES,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the ingest over the Parquet files in ``landing``.

    With ``available_now`` the query processes what has landed and stops, which
    suits a scheduled job; otherwise it keeps running.
    """
    stream = spark.readStream.schema(schemas.TASK_COMPLETIONS).parquet(landing)
    writer = stream.writeStream.foreachBatch(_append_batch(store, payloads, now, offset_minutes)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_completion_stream(spark: SparkSession, landing: str, payloads: DataFrame, store: RunStore, checkpoint: str, **kw) -> DataFrame:
    """Process everything landed so far, then return the committed history."""
    q = start_completion_stream(spark, landing, payloads, store, checkpoint, available_now=True, **kw)
    q.awaitTermination()
    return store.read("completed_tasks_history", schemas.HISTORY)
