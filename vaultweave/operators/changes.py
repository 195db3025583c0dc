"""Task records kept up to date from the task service's change feed.

A change carries the whole record as it was after it.  Changes land late, in any order and
more than once, so every step here depends on ``updated_at`` alone and not on arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultweave import OFFSET_MINUTES, schemas
from vaultweave.functions.times import shift_minutes

FIELDS = schemas.TASK_PAYLOADS.fieldNames()


def merge_task_changes(payloads: DataFrame, changes: DataFrame) -> DataFrame:
    """The current record of every task in ``payloads`` (as first fetched) or ``changes``, with
    ``updated_at`` of its latest change and ``retitled_at``, when its title last became another one.

    A task whose latest change deleted it gives no row.  The first record known of a task is no
    new title; a deletion in between is one record like any other.  Copies count once.
    """
    fetched = payloads.select(*FIELDS).dropDuplicates(["vault_id", "id"]).withColumns(
        {"is_deleted": F.lit(False), "updated_at": F.lit(None).cast("timestamp_ntz")}
    )
    records = fetched.unionByName(changes.select(*fetched.columns).dropDuplicates(["vault_id", "id", "updated_at"]))
    # One sort per task serves all three: the record before, the latest new title and the last record.
    by_time = Window.partitionBy("vault_id", "id").orderBy(F.col("updated_at").asc_nulls_first())
    before = F.lag("content").over(by_time)
    retitled = F.when(F.col("content") != before, F.col("updated_at"))
    marked = records.withColumns({"retitled": retitled, "next": F.lead(F.lit(1)).over(by_time)})
    latest = marked.withColumn("retitled_at", F.max("retitled").over(by_time))
    return latest.filter("next IS NULL AND NOT is_deleted").select(*FIELDS, "updated_at", "retitled_at")


def retitled_tasks(tasks: DataFrame, offset_minutes: int = OFFSET_MINUTES) -> DataFrame:
    """Top-level tasks that got a new title, in the shape of ``task_last_modified``: dated by the edit itself."""
    top = tasks.filter("parent_id IS NULL AND retitled_at IS NOT NULL")
    return top.select("vault_id", "id", "content", shift_minutes("retitled_at", offset_minutes).alias("task_modified"))
