"""Erase what is stored about users who closed their account."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultweave import NOW, schemas
from vaultweave.functions.times import naive
from vaultweave.operators.common import materialize
from vaultweave.plans.tasks import fresh_store
from vaultweave.sources.state import RunStore, buckets_of
from vaultweave.sources.tables import Tables

STORED = ("task_completions", "task_payloads", "note_files", "note_dirs", "cold_notes", "archive_log", "prior_notes", "prior_tombstones")


def erase_vaults(store: RunStore, closed: DataFrame, names: Sequence[str] | None = None) -> list[str]:
    """Take all rows of the ``closed`` vaults (``vault_id``) out of the stored tables, by default out of
    every table of the store that has vaults: landed tables as well as the state of syncs and ingests.

    Buckets and tables without such a row keep their files.  The others are written anew, all visible
    at once, and their older versions emptied.  Returns the directories of older versions that other
    runs wrote: these still hold the erased rows until they are removed.  Erasing again changes
    nothing.  A later sync takes a vault in again if its scan or feeds still have it.
    """
    kept = {name: schema for name in (store.tables() if names is None else names) if "vault_id" in (schema := store.schema(name)).names}
    near = buckets_of(closed)
    run = store.begin()
    for name, schema in kept.items():
        by_bucket = store.committed(name)[-1][2] is not None
        read = lambda buckets: store.read(name, schema, buckets if by_bucket else None)
        touched = buckets_of(read(near).select("vault_id").join(closed, ["vault_id"], "left_semi"))
        rest = read(touched).join(closed, ["vault_id"], "left_anti")
        if touched and by_bucket:
            run.write_buckets(name, rest, touched)
        elif touched:
            run.write(name, rest)
    run.commit()
    return [path for name, schema in kept.items() for path in store.empty_superseded(name, schema)]


def erase_closed_vaults(spark: SparkSession, root: str) -> DataFrame:
    """Store the landed tables, erase the vaults closed by now, and count what is left per table and vault."""
    t = Tables(spark, root)
    store = fresh_store(spark, "vaults")
    run = store.begin()
    for name in STORED:
        run.write_buckets(name, getattr(t, name))
    run.commit()
    erase_vaults(store, materialize(t.vault_settings.filter(F.col("closed_at") <= naive(NOW)).select("vault_id").distinct()), STORED)
    counts = [
        store.read(name, schemas.INPUTS[name]).groupBy(F.lit(name).alias("table_name"), "vault_id").agg(F.count(F.lit(1)).alias("n_rows"))
        for name in STORED
    ]
    return reduce(DataFrame.unionByName, counts)
