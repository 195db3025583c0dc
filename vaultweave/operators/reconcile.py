"""Reconciliation: which notes to create for tasks, which to rename, and the
document table after applying those plans.

Plans are tables; applying them is a separate step, so a plan can be reviewed
or exported before anything changes.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultweave.functions import paths, text
from vaultweave.functions.times import naive
from vaultweave.operators.common import keep_first, materialize, near_keys, sparse_join

# Labels whose notes go to another folder (label -> folder name).
LABEL_ALIASES = {"mindfulness": "journal", "discipline": "journal", "obsidian": "fleeter"}
DEFAULT_LABEL = "todoist"
SKIP_LABELS = ("wait",)


def _ts(now: str | Column) -> Column:
    return naive(now) if isinstance(now, str) else now


def missing_notes(tasks: DataFrame, catalog: DataFrame, archived: DataFrame, deleted: DataFrame) -> DataFrame:
    """Top-level tasks (completed ones included) whose id has no live note, no
    archive entry and no tombstone in the vault.  Null ids on the right never
    match anything, so they remove nothing."""
    top = tasks.filter(F.col("parent_id").isNull())
    # ids alone are compared, and the tasks are looked up by those that are left
    missing = top.select("vault_id", "id").distinct()
    for df, col in ((catalog, "ids"), (archived, "todoist_id"), (deleted, "ids")):
        ids = df.filter(F.col(col).isNotNull()).select("vault_id", F.col(col).alias("id"))
        missing = missing.join(ids, ["vault_id", "id"], "left_anti")
    key = F.struct("vault_id", "id").alias("__key")
    return sparse_join(top.select("*", key), materialize(missing.select(key)), ["__key"], "left_semi").select(*tasks.columns)


def earliest_per_title(candidates: DataFrame) -> DataFrame:
    """One task per exact title: earliest creation (null first), then smallest id,
    completion time (null first) and uid (null first)."""
    order = [
        F.col("created_at").asc_nulls_first(),
        F.col("id").asc_nulls_first(),
        F.col("completed_at").asc_nulls_first(),
        F.col("uid").asc_nulls_first(),
    ]
    return keep_first(candidates, ["vault_id", "content"], order)


def expand_labels(
    tasks: DataFrame,
    aliases: Mapping[str, str] = LABEL_ALIASES,
    default: str = DEFAULT_LABEL,
    skip: Sequence[str] = SKIP_LABELS,
) -> DataFrame:
    """One row per label with its 0-based position; no labels gives ``default``.
    Rows whose label is skipped are dropped, then aliases are applied."""
    alias_map = F.create_map(*[F.lit(x) for kv in aliases.items() for x in kv]) if aliases else None
    exploded = tasks.select(
        "vault_id", "id", "content", "url", F.posexplode_outer("labels").alias("label_pos", "label")
    ).select(
        "vault_id",
        "id",
        "content",
        "url",
        F.coalesce("label", F.lit(default)).alias("label"),
        F.coalesce("label_pos", F.lit(0)).cast("int").alias("label_pos"),
    )
    if skip:
        exploded = exploded.filter(~F.col("label").isin(list(skip)))
    if alias_map is not None:
        exploded = exploded.withColumn("label", F.coalesce(F.try_element_at(alias_map, F.col("label")), F.col("label")))
    return exploded


def route_to_folders(labelled: DataFrame, folders: DataFrame) -> DataFrame:
    """Match labels to folder names and keep the first row per cleaned title:
    smallest raw title, then label position, then folder path (unmatched last).
    A first label without a folder leaves the note unrouted."""
    f = folders.select("vault_id", F.col("folder").alias("label"), F.col("path"))
    rows = labelled.join(f, ["vault_id", "label"], "left").withColumn("title", text.create_title("content"))
    order = [F.col("content").asc_nulls_first(), F.col("label_pos"), F.col("path").asc_nulls_last()]
    first = keep_first(rows, ["vault_id", "title"], order)
    return first.select(
        "vault_id",
        "id",
        "content",
        "url",
        "title",
        "label",
        "path",
        F.when(F.col("path").isNull(), "unrouted").otherwise("ok").alias("status"),
    )


def suggest_folders(labels: DataFrame, folders: DataFrame, chunk: int = 1000) -> DataFrame:
    """``(vault_id, label, folder, distance)``: for each of the ``labels`` the vault's folder name that is the
    fewest edits away, ignoring case (the first in byte order among equals), however far.

    A vault's distinct names are packed into lists of about ``chunk``, and a label is compared
    with a whole list at once: it meets each name, but no row is made per pair.
    """
    names = folders.select("vault_id", "folder").distinct()
    lists = names.groupBy("vault_id").agg(F.count(F.lit(1)).alias("n")).join(names, ["vault_id"]).groupBy(
        "vault_id", F.pmod(F.xxhash64("folder"), F.ceil(F.col("n") / chunk)).alias("part")
    ).agg(F.collect_list("folder").alias("names"))
    far = lambda name: F.levenshtein(F.lower("label"), F.lower(name)).cast("bigint")
    nearest = F.array_min(F.transform("names", lambda n: F.struct(far(n).alias("distance"), n.alias("folder"))))
    best = labels.select("vault_id", "label").join(lists, ["vault_id"], "left").groupBy("vault_id", "label").agg(F.min(nearest).alias("best"))
    return best.select("vault_id", "label", "best.folder", "best.distance")


def note_body(id_col: Column, label: Column, url: Column) -> Column:
    """The body of a new task note (no trailing newline)."""
    tag_line = F.when(label == DEFAULT_LABEL, F.lit("#todoist")).otherwise(F.concat(F.lit("#todoist #"), label))
    return F.concat_ws(
        "\n",
        F.lit("---"),
        F.concat(F.lit('taskid: "'), id_col, F.lit('"')),
        F.lit("---"),
        tag_line,
        F.concat(F.lit("[View in Todoist]("), url, F.lit(")")),
        F.lit("# Description / Objective"),
        F.lit("# Notes"),
    )


def render_notes(routed: DataFrame, existing: DataFrame) -> DataFrame:
    """Path and body of each planned note, and its status.

    ``existing`` holds the vault's note paths.  The path is ``folder/title.md``
    with '/' and '\\' in the title made spaces and '?' removed.  A plan is a
    ``conflict`` when its path exists or a smaller id (string order) has it too;
    ``unrouted`` plans keep a null path.
    """
    target = F.when(
        F.col("path").isNotNull(),
        F.concat(F.col("path"), F.lit("/"), text.safe_file_title("title"), F.lit(".md")),
    )
    plans = materialize(routed.select("vault_id", "id", "label", "title", target.alias("path"), "url", "status"))
    # The smallest id per target path wins it; a window keeps this one pass.
    # Unrouted plans (null path) are spread by id instead of forming one group.
    target = F.coalesce(F.col("path"), F.concat(F.lit("\u0000"), F.col("id")))
    winner = F.min("id").over(Window.partitionBy("vault_id", target))
    taken = near_keys(existing.select("vault_id", "path"), plans, ["vault_id", "path"]).distinct().withColumn("__exists", F.lit(True))
    out = plans.withColumn("__winner", winner).join(taken, ["vault_id", "path"], "left")
    status = (
        F.when(F.col("status") == "unrouted", "unrouted")
        .when(F.col("__exists") | (F.col("__winner") != F.col("id")), "conflict")
        .otherwise("ok")
    )
    body = note_body(F.col("id"), F.col("label"), F.col("url"))
    return out.select("vault_id", "id", "label", "title", "path", body.alias("text"), status.alias("status"))


def plan_renames(modified: DataFrame, catalog: DataFrame, existing: DataFrame) -> DataFrame:
    """Rename plan for notes whose task title changed after the note was modified.

    ``modified`` is ``task_last_modified`` output, ``catalog`` the note catalogue
    and ``existing`` the vault's note paths.  Per task id the row with the latest
    ``task_modified`` wins (ties: path, then title).  A rename is planned when the
    cleaned title differs from the note's name ignoring case and the note is not
    newer than the task.  Clashing targets and sources go to the lowest id.
    """
    notes = catalog.filter(F.col("ids").isNotNull()).select("vault_id", F.col("ids").alias("id"), "path", "mtime")
    joined = modified.join(notes, ["vault_id", "id"])
    best = keep_first(
        joined,
        ["vault_id", "id"],
        [F.col("task_modified").desc_nulls_last(), F.col("path").asc_nulls_last(), F.col("content").asc_nulls_last()],
    )
    new_title = text.rename_title("content")
    changed = best.filter(
        (F.lower(new_title) != F.lower(paths.note_name("path"))) & (F.col("mtime") <= F.col("task_modified"))
    )
    new_path = paths.join_path(paths.folder("path"), F.concat(text.safe_file_title(new_title), F.lit(".md")))
    plan = planned = materialize(changed.select("vault_id", "id", "path", new_path.alias("new_path")))
    # The smallest id claiming a target or a source wins it; windows keep this one pass.
    plan = plan.withColumns(
        {
            "__t_winner": F.min("id").over(Window.partitionBy("vault_id", "new_path")),
            "__s_winner": F.min("id").over(Window.partitionBy("vault_id", "path")),
        }
    )
    taken = near_keys(existing.select("vault_id", F.col("path").alias("new_path")), planned, ["vault_id", "new_path"])
    taken = taken.distinct().withColumn("__exists", F.lit(True))
    out = plan.join(taken, ["vault_id", "new_path"], "left")
    conflict = F.coalesce(F.col("__exists"), F.lit(False)) | (F.col("__t_winner") != F.col("id")) | (F.col("__s_winner") != F.col("id"))
    return out.select("vault_id", "id", "path", "new_path", F.when(conflict, "conflict").otherwise("ok").alias("status"))


def created_documents(docs: DataFrame, creates: DataFrame, now: str | Column) -> DataFrame:
    """The documents that ``ok`` creates add to ``docs``, with ``now`` as both times; one
    whose path became occupied is skipped."""
    made = creates.filter(F.col("status") == "ok").select("vault_id", "path", "text", _ts(now).alias("ctime"), _ts(now).alias("mtime"))
    key = ["vault_id", "path"]
    made = materialize(made)
    return made.join(near_keys(docs.select(*key), made, key), key, "left_anti")


def possible_renames(docs: DataFrame, renames: DataFrame) -> DataFrame:
    """``(vault_id, path, new_path)`` of ``ok`` renames whose source is in ``docs`` and
    whose target is free."""
    held = docs.select("vault_id", "path")
    ok = renames.filter(F.col("status") == "ok").select("vault_id", "path", "new_path")
    sources = near_keys(held, ok, ["vault_id", "path"])
    targets = near_keys(held.withColumnRenamed("path", "new_path"), ok, ["vault_id", "new_path"])
    return ok.join(sources, ["vault_id", "path"], "left_semi").join(targets, ["vault_id", "new_path"], "left_anti").select("vault_id", "path", "new_path")


def move_paths(table: DataFrame, renames: DataFrame, path: str = "path") -> DataFrame:
    """``table`` with the renamed values of its ``path`` column replaced."""
    moves = renames.select("vault_id", F.col("path").alias(path), F.col("new_path").alias("__to"))
    return sparse_join(table, moves, ["vault_id", path], "left").withColumn(path, F.coalesce("__to", path)).select(*table.columns)


def apply_plans(docs: DataFrame, creates: DataFrame, renames: DataFrame, now: str | Column) -> DataFrame:
    """The document table after the plans: new notes are added, renamed ones keep text
    and times.  Paths stay unique per vault."""
    base = docs.select("vault_id", "path", "text", "ctime", "mtime")
    grown = base.unionByName(created_documents(base, creates, now))
    return move_paths(grown, possible_renames(grown, renames))
