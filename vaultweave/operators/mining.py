"""Document mining: which files are notes, and the ids, tags and links in them.

Inputs are document tables ``(vault_id, path, text, ctime, mtime)``.  Every
operator is a narrow projection or an explode except the deletion tracking,
which joins on ``(vault_id, ids)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultweave.functions import paths, text
from vaultweave.functions.times import truncate_to_second
from vaultweave.operators.common import keep_first, materialize, sparse_join


def scan_notes(files: DataFrame) -> DataFrame:
    """The files a vault scan reads as notes.

    A note is a ``.md`` file (case-sensitive) whose folder part has no '.'.
    Empty files and names starting with '_' are notes.  Text is read with
    universal newlines (null as ''), times at whole seconds.
    """
    folder = paths.folder("path")
    return files.filter(F.col("path").endswith(".md") & ~folder.contains(".")).select(
        "vault_id",
        "path",
        text.normalize_newlines("text").alias("text"),
        truncate_to_second("ctime").alias("ctime"),
        truncate_to_second("mtime").alias("mtime"),
    )


def folder_catalog(dirs: DataFrame) -> DataFrame:
    """Folders labels are matched to: dot-free directories, named by their last
    segment with every '+' removed and white space stripped.  Empty folders count."""
    return (
        dirs.filter(~F.col("path").contains("."))
        .select("vault_id", "path")
        .distinct()
        .select(
            "vault_id",
            text.strip_ws(F.replace(paths.basename("path"), F.lit("+"), F.lit(""))).alias("folder"),
            "path",
        )
    )


def marked_notes(notes: DataFrame, marker: str = "#todoist") -> DataFrame:
    """Notes whose text contains ``marker`` anywhere (case-sensitive substring)."""
    return notes.filter(F.col("text").contains(marker))


def note_task_ids(notes: DataFrame) -> DataFrame:
    """``(vault_id, path, ids)``: the id list of each note's first ``taskid`` line."""
    return notes.select("vault_id", "path", text.task_ids("text").alias("ids"))


def note_tags(notes: DataFrame) -> DataFrame:
    """``(vault_id, path, tags)``: every word of every tag line."""
    return notes.select("vault_id", "path", text.tags("text").alias("tags"))


def note_outlinks(notes: DataFrame) -> DataFrame:
    """One row per wiki-link occurrence ``(vault_id, file, outlinks)``; a note
    without links keeps one row with a null target."""
    return notes.select(
        "vault_id", F.col("path").alias("file"), F.explode_outer(text.wiki_links("text")).alias("outlinks")
    )


def mine_notes(notes: DataFrame) -> DataFrame:
    """``(vault_id, path, ctime, mtime, ids, tags, links)``: one row per note, so that jobs
    which need both the catalogue and the links go over each text once."""
    return notes.select(
        "vault_id", "path", "ctime", "mtime",
        text.task_ids("text").alias("ids"), text.tags("text").alias("tags"), text.wiki_links("text").alias("links"),
    )


def note_catalog(mined: DataFrame) -> DataFrame:
    """The note catalogue from mined notes: one row per (note, declared task id), a
    null-id row for a note that declares none."""
    return mined.select("vault_id", paths.basename("path").alias("title"), "path", "ctime", "mtime", F.explode_outer("ids").alias("ids"), "tags")


def changed_notes(notes: DataFrame, previous: DataFrame) -> DataFrame:
    """``(vault_id, path, change, mtime)`` of notes 'added', 'edited' (another mtime) or
    'removed' since the ``previous`` catalogue, whose latest mtime per path counts."""
    before = previous.groupBy("vault_id", "path").agg(truncate_to_second(F.max("mtime")).alias("__before"), F.lit(True).alias("__old"))
    now = notes.select("vault_id", "path", truncate_to_second("mtime").alias("mtime"), F.lit(True).alias("__new"))
    change = (
        F.when(F.col("__old").isNull(), "added")
        .when(F.col("__new").isNull(), "removed")
        .when(~F.col("mtime").eqNullSafe(F.col("__before")), "edited")
    )
    both = now.join(before, ["vault_id", "path"], "full").withColumn("change", change).filter("change IS NOT NULL")
    return both.select("vault_id", "path", "change", F.when(F.col("change") == "removed", F.col("__before")).otherwise(F.col("mtime")).alias("mtime"))


def detect_deletions(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Previous catalogue rows whose task id is in no current note of the vault.

    Keyed on the id, so moves and renames are not deletions.  Null ids are never
    reported and a null among current ids removes nothing (no ``NOT IN``).
    """
    live = current.filter(F.col("ids").isNotNull()).select("vault_id", "ids")
    before = previous.filter(F.col("ids").isNotNull())
    key = F.struct("vault_id", "ids").alias("__key")
    gone = materialize(before.select("vault_id", "ids").distinct().join(live, ["vault_id", "ids"], "left_anti").select(key))
    cols = ["vault_id", "title", "path", "ctime", "mtime", "ids", "tags"]
    return sparse_join(before.select("*", key), gone, ["__key"], "left_semi").select(*cols)


def merge_tombstones(new: DataFrame, old: DataFrame) -> DataFrame:
    """One tombstone per (vault, task id): a new deletion beats an old one, then
    the smallest path, title and earliest mtime.  Tombstones never expire."""
    cols = ["vault_id", "title", "path", "ctime", "mtime", "ids", "tags"]
    both = new.select(*cols, F.lit(0).alias("__prio")).unionByName(old.select(*cols, F.lit(1).alias("__prio")))
    both = both.filter(F.col("ids").isNotNull())
    order = [F.col("__prio"), F.col("path").asc_nulls_last(), F.col("title").asc_nulls_last(), F.col("mtime").asc_nulls_last()]
    return keep_first(both, ["vault_id", "ids"], order).select(*cols)
