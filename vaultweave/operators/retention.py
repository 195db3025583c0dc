"""Link-graph retention: archive idle orphan notes to a cold tier and restore
archived notes that are linked again.

The cold tier is a document table like the live one, keyed by
``(vault_id, path)``.  The archive log records one row per archived note and
task id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultweave import IDLE_DAYS, INDEX_NOTE
from vaultweave.functions import paths
from vaultweave.functions.times import naive, whole_days_between
from vaultweave.operators.common import keep_first, keep_latest_ties, materialize, near_keys, rank_within, sparse_join

LOG_COLUMNS = ["vault_id", "file", "fname", "ctime", "mtime", "todoist_id", "idle_time", "archival_timestamp"]
DOC_COLUMNS = ["vault_id", "path", "text", "ctime", "mtime"]


def _ts(now: str | Column) -> Column:
    return naive(now) if isinstance(now, str) else now


def idle_report(orphans: DataFrame, catalog: DataFrame, now: str | Column) -> DataFrame:
    """One row per catalogue row of each orphan: whole days idle since the later
    of ctime and mtime (a null is skipped), rounded down."""
    o = orphans.select("vault_id", "file", "fname")
    c = catalog.select("vault_id", F.col("path").alias("file"), "ctime", "mtime", F.col("ids").alias("todoist_id"))
    return o.join(c, ["vault_id", "file"]).select(
        "vault_id",
        "file",
        "fname",
        "ctime",
        "mtime",
        "todoist_id",
        whole_days_between(F.greatest("ctime", "mtime"), _ts(now)).alias("idle_time"),
    )


def archive_candidates(report: DataFrame, now: str | Column, idle_days: int = IDLE_DAYS) -> DataFrame:
    """Report rows idle for more than ``idle_days`` whole days, stamped for archiving."""
    return report.filter(F.col("idle_time") > idle_days).withColumn("archival_timestamp", _ts(now))


def restore_candidates(edges: DataFrame, log: DataFrame, index: str = INDEX_NOTE) -> DataFrame:
    """Logged notes whose name a live note other than the archive index links to.

    ``folder`` is the original directory ('' at the root) to restore into.
    """
    targets = edges.filter((F.col("file") != index) & F.col("outlinks").isNotNull())
    return linked_again(log, targets.select("vault_id", F.col("outlinks").alias("name")))


def linked_again(log: DataFrame, names: DataFrame) -> DataFrame:
    """``restore_candidates`` from the ``(vault_id, name)`` that live notes link to."""
    return (
        log.select("vault_id", "file", "fname")
        .distinct()
        .join(names.select("vault_id", F.col("name").alias("fname")), ["vault_id", "fname"], "left_semi")
        .select("vault_id", "file", "fname", paths.folder("file").alias("folder"))
    )


def latest_cold(cold: DataFrame) -> DataFrame:
    """The cold tier with one row per ``(vault_id, path)``: the latest mtime."""
    order = [F.col("mtime").desc_nulls_last(), F.col("ctime").desc_nulls_last(), F.col("text")]
    return keep_first(cold.select(*DOC_COLUMNS), ["vault_id", "path"], order)


def apply_tiering(
    hot: DataFrame, cold: DataFrame, archive: DataFrame, restore: DataFrame, now: str | Column
) -> tuple[DataFrame, DataFrame]:
    """Move archived notes hot -> cold, then restored notes cold -> hot.

    ``archive`` rows name files to archive (``vault_id, file``); each distinct path
    leaves the hot table and replaces any cold row of that path.  ``restore`` rows
    name files to bring back; a restore needs a cold row and a free hot path, and
    the restored document gets ``now`` as both times.  Documents are conserved.
    """
    hot = hot.select(*DOC_COLUMNS)
    cold = latest_cold(cold)
    to_archive = archive.select("vault_id", F.col("file").alias("path")).distinct()
    moving = materialize(sparse_join(hot, to_archive, ["vault_id", "path"], "left_semi"))
    hot1 = sparse_join(hot, to_archive, ["vault_id", "path"], "left_anti")
    cold1 = cold.join(to_archive, ["vault_id", "path"], "left_anti").unionByName(moving)

    wanted = restore.select("vault_id", F.col("file").alias("path")).distinct()
    occupied = hot1.select("vault_id", "path")
    back = cold1.join(wanted, ["vault_id", "path"], "left_semi").join(occupied, ["vault_id", "path"], "left_anti")
    back_paths = back.select("vault_id", "path")
    hot2 = hot1.unionByName(back.select("vault_id", "path", "text", _ts(now).alias("ctime"), _ts(now).alias("mtime")))
    cold2 = cold1.join(back_paths, ["vault_id", "path"], "left_anti")
    return hot2, cold2


def restored_documents(cold: DataFrame, hot: DataFrame, restore: DataFrame, now: str | Column) -> DataFrame:
    """The documents a restore brings back: candidates with a cold row and a free path."""
    key = ["vault_id", "path"]
    wanted = materialize(restore.select("vault_id", F.col("file").alias("path")).distinct())
    return (
        latest_cold(sparse_join(cold, wanted, key, "left_semi"))
        .join(near_keys(hot.select(*key), wanted, key), key, "left_anti")
        .select("vault_id", "path", "text", _ts(now).alias("ctime"), _ts(now).alias("mtime"))
    )


def merge_archive_log(old: DataFrame, new: DataFrame, cold: DataFrame) -> DataFrame:
    """Union both logs, keep every row of each file's latest archival (a note with
    two ids keeps two rows), then only files still in the cold tier."""
    both = old.select(*LOG_COLUMNS).unionByName(new.select(*LOG_COLUMNS))
    latest = keep_latest_ties(both, ["vault_id", "file"], "archival_timestamp")
    cold_paths = cold.select("vault_id", F.col("path").alias("file"))
    return latest.join(cold_paths, ["vault_id", "file"], "left_semi")


def rank_within_vault(df: DataFrame, order: list[str], partitions: int | None = None) -> DataFrame:
    """Add ``rank`` (1, 2, ...) within each vault in the given order (see ``rank_within``)."""
    return rank_within(df, ["vault_id"], order, partitions)


def archive_index(cold: DataFrame, index: str = INDEX_NOTE, chunk_lines: int = 5000) -> DataFrame:
    """One index note per vault with cold notes: lines ``N. [[name]]`` ordered by
    name then path, joined by '\n'.

    Lines are numbered by a distributed rank and joined in chunks of
    ``chunk_lines`` in parallel; the last step per vault only concatenates the
    chunk strings, so no task sorts or formats a whole vault.
    """
    entries = cold.select("vault_id", paths.note_name("path").alias("name"), "path")
    ranked = rank_within_vault(entries, ["name", "path"])
    lines = ranked.select(
        "vault_id",
        F.floor((F.col("rank") - 1) / F.lit(chunk_lines)).alias("chunk"),
        "rank",
        F.concat(F.col("rank").cast("string"), F.lit(". [["), F.col("name"), F.lit("]]")).alias("line"),
    )
    chunks = lines.groupBy("vault_id", "chunk").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("rank", "line"))), lambda x: x["line"]), "\n").alias("part")
    )
    notes = chunks.groupBy("vault_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("chunk", "part"))), lambda x: x["part"]), "\n").alias("text")
    )
    return notes.select("vault_id", F.lit(index).alias("path"), "text")


def stale_index_entries(index_links: DataFrame, cold: DataFrame) -> DataFrame:
    """Compare an index note's link targets with the cold tier's names.

    ``index_links`` holds ``(vault_id, outlinks)`` of each vault's index note.
    'stale': linked but not cold; 'missing': cold but not linked.
    """
    linked = index_links.filter(F.col("outlinks").isNotNull()).select("vault_id", F.col("outlinks").alias("name")).distinct()
    names = cold.select("vault_id", paths.note_name("path").alias("name")).distinct()
    stale = linked.join(names, ["vault_id", "name"], "left_anti").withColumn("kind", F.lit("stale"))
    missing = names.join(linked, ["vault_id", "name"], "left_anti").withColumn("kind", F.lit("missing"))
    return stale.unionByName(missing)


def cold_path_conflicts(files: DataFrame, cold: DataFrame) -> DataFrame:
    """Cold notes whose path is occupied by a live file, with both mtimes."""
    c = cold.groupBy("vault_id", "path").agg(F.max("mtime").alias("cold_mtime"))
    live = files.select("vault_id", "path", F.col("mtime").alias("live_mtime"))
    return live.join(c, ["vault_id", "path"]).select("vault_id", "path", "live_mtime", "cold_mtime")


def archive_forecast(report: DataFrame, now: str | Column, idle_days: int = IDLE_DAYS) -> DataFrame:
    """Orphan notes not yet archivable, one row per note, with the day their idle
    time first exceeds ``idle_days`` if nothing links to or edits them."""
    notes = report.filter(F.col("idle_time").isNotNull() & (F.col("idle_time") <= idle_days))
    last = F.greatest("ctime", "mtime")
    return (
        notes.select("vault_id", "file", "fname", "idle_time", last.alias("__last"))
        .distinct()
        .select(
            "vault_id",
            "file",
            "fname",
            "idle_time",
            F.to_date(_plus_days(F.col("__last"), idle_days + 1)).alias("archivable_on"),
        )
    )


def _plus_days(col: Column, days: int) -> Column:
    return col + F.make_dt_interval(F.lit(days), F.lit(0), F.lit(0), F.lit(0))
