"""Task ingestion: completion feeds, payload enrichment, time normalisation,
history append and the all-tasks table with title collisions resolved.

Times from the task service are ISO-8601 UTC strings.  They are parsed to naive
timestamps at whole seconds; completion and creation times are then moved to the
user's clock by ``offset_minutes`` while due times are kept as given.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultweave import OFFSET_MINUTES, schemas
from vaultweave.functions.times import fetch_format, known_zone, local_time, naive, parse_iso_utc_seconds, shift_minutes
from vaultweave.operators.common import keep_first, materialize, sparse_join, split_by_keys, without_keys

HISTORY_COLUMNS = [f.name for f in schemas.HISTORY.fields]
PAYLOAD_FIELDS = ["id", "content", "parent_id", "created_at", "labels", "url", "due", "is_completed", "priority", "description"]


def _ts(now: str | Column) -> Column:
    return naive(now) if isinstance(now, str) else now


# ---- feeds ----------------------------------------------------------------------


def with_completion_time(feed: DataFrame) -> DataFrame:
    """Add ``completed_utc``: the feed's time parsed and truncated to the second."""
    return feed.withColumn("completed_utc", parse_iso_utc_seconds("completed_at"))


def distinct_payloads(payloads: DataFrame) -> DataFrame:
    """One payload per ``(vault_id, id)``; repeated payload rows are exact copies."""
    return payloads.dropDuplicates(["vault_id", "id"])


def check_completions(feed: DataFrame, payloads: DataFrame) -> DataFrame:
    """Every delivered row with ``completed_utc`` and the first issue that applies:
    ``missing_time``, ``bad_time``, ``unknown_task``, ``repeat`` (each copy of an id beyond the
    first), or null for a usable row.

    Unknown tasks and ids delivered more than once are found by keys alone, and only the rows that
    have these are shuffled.
    """
    rows = feed.select("vault_id", "id", "task_id", "completed_at", "landed_at", F.struct("vault_id", "task_id").alias("__task"))
    known = payloads.select("vault_id", F.col("id").alias("task_id"))
    unknown = rows.select("vault_id", "task_id").distinct().join(known, ["vault_id", "task_id"], "left_anti")
    unknown = materialize(unknown.select(F.struct("vault_id", "task_id").alias("__task"), F.lit(True).alias("__unknown")))
    delivery = rows.withColumn("__delivery", F.xxhash64("vault_id", "id"))
    several = materialize(delivery.groupBy("__delivery").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("__delivery"))
    copies, single = split_by_keys(delivery, several, ["__delivery"])
    copy = F.row_number().over(Window.partitionBy("vault_id", "id").orderBy("landed_at"))
    rows = copies.withColumn("__copy", copy).unionByName(single.withColumn("__copy", F.lit(1)))
    rows = with_completion_time(sparse_join(rows, unknown, ["__task"], "left"))
    issue = (
        F.when(F.col("completed_at").isNull(), "missing_time")
        .when(F.col("completed_utc").isNull(), "bad_time")
        .when(F.col("__unknown"), "unknown_task")
        .when(F.col("__copy") > 1, "repeat")
    )
    return rows.select("vault_id", "task_id", "id", "completed_at", "landed_at", "completed_utc", issue.alias("issue"))


def checked_to_enriched(checked: DataFrame, payloads: DataFrame) -> DataFrame:
    """Usable checked rows with their task payload, in the shape of ``enrich_completions`` (plus ``completed_utc``)."""
    return attach_payloads(checked.filter(F.col("issue").isNull()), payloads)


def classify_completions(feed: DataFrame, payloads: DataFrame) -> DataFrame:
    """Every delivered row with ``completed_utc`` and its first issue (see ``check_completions``)."""
    return check_completions(feed, payloads).select(
        "vault_id", "id", "task_id", "completed_at", "completed_utc", "issue", "landed_at"
    )


def high_watermark(history: DataFrame, offset_minutes: int = OFFSET_MINUTES) -> DataFrame:
    """Per vault, where the next fetch starts: the latest completion moved back to
    UTC.  ``since_ts`` is the naive UTC time and ``since`` its ``yyyy-MM-ddTHH:mm:ss``
    text."""
    latest = history.groupBy("vault_id").agg(F.max("completed_at").alias("__max"))
    since = shift_minutes("__max", -offset_minutes)
    return latest.filter(F.col("__max").isNotNull()).select(
        "vault_id", since.alias("since_ts"), fetch_format(since).alias("since")
    )


def since_watermark(feed: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Parseable feed rows at or after their vault's watermark; a vault without one
    keeps everything.  Expects ``completed_utc`` on the feed."""
    return (
        feed.filter(F.col("completed_utc").isNotNull())
        .join(watermarks.select("vault_id", "since_ts"), ["vault_id"], "left")
        .filter(F.col("since_ts").isNull() | (F.col("completed_utc") >= F.col("since_ts")))
        .drop("since_ts")
    )


def enrich_completions(events: DataFrame, payloads: DataFrame) -> DataFrame:
    """Attach each completion's task payload: ``uid`` is the completion id, the
    payload's fields become columns and the lookup key is dropped.  One row per
    ``(vault_id, uid)``; completions without a payload are left out."""
    return attach_payloads(events.dropDuplicates(["vault_id", "id"]), payloads)


def attach_payloads(events: DataFrame, payloads: DataFrame) -> DataFrame:
    """``enrich_completions`` of events that have one row per ``(vault_id, id)`` already, as usable checked rows do."""
    ev = events.select(
        "vault_id", F.col("id").alias("uid"), "task_id", "completed_at", *[c for c in ("completed_utc",) if c in events.columns]
    )
    pl = distinct_payloads(payloads).select("vault_id", F.col("id").alias("task_id"), *[F.col(c) for c in PAYLOAD_FIELDS])
    return ev.join(pl, ["vault_id", "task_id"]).drop("task_id")


def flatten_due(tasks: DataFrame) -> DataFrame:
    """Replace the ``due`` struct by ``due_date, due_is_recurring, due_string,
    due_datetime``; the time zone is dropped and a null struct gives typed nulls."""
    return tasks.withColumns(
        {
            "due_date": F.col("due.date"),
            "due_is_recurring": F.col("due.is_recurring"),
            "due_string": F.col("due.string"),
            "due_datetime": F.col("due.datetime"),
        }
    ).drop("due")


def normalize_times(tasks: DataFrame, now: str | Column, offset_minutes: int = OFFSET_MINUTES) -> DataFrame:
    """Parse times to naive whole seconds: ``completed_at`` (if present) and
    ``created_at`` moved to the user's clock, ``due_datetime`` kept as given.
    Stamps ``load_timestamp``.  The clock is that of the row's time ``zone`` where there is
    such a column and it isn't null, else ``offset_minutes`` ahead of UTC."""
    if "zone" in tasks.columns:
        local = lambda utc: local_time(utc, F.col("zone"), offset_minutes)
    else:
        local = lambda utc: shift_minutes(utc, offset_minutes)
    cols = {
        "created_at": local(parse_iso_utc_seconds("created_at")),
        "due_datetime": parse_iso_utc_seconds("due_datetime"),
        "load_timestamp": _ts(now),
    }
    if "completed_at" in tasks.columns:
        src = F.col("completed_utc") if "completed_utc" in tasks.columns else parse_iso_utc_seconds("completed_at")
        cols["completed_at"] = local(src)
    return tasks.withColumns(cols)


def conform_schema(df: DataFrame, schema=schemas.HISTORY) -> DataFrame:
    """Select the target columns in order; missing ones become typed nulls."""
    have = set(df.columns)
    return df.select(
        *[(F.col(f.name).cast(f.dataType) if f.name in have else F.lit(None).cast(f.dataType)).alias(f.name) for f in schema.fields]
    )


def completions_to_history(enriched: DataFrame, now: str | Column, offset_minutes: int = OFFSET_MINUTES, schema=schemas.HISTORY) -> DataFrame:
    """Enriched completions as history rows; unparseable completion times are dropped."""
    rows = normalize_times(flatten_due(enriched), now, offset_minutes)
    return conform_schema(rows.filter(F.col("completed_at").isNotNull()), schema)


def with_zone(rows: DataFrame, settings: DataFrame) -> DataFrame:
    """``rows`` with their vault's time ``zone`` from ``settings`` (``vault_id, time_zone``, one row per
    vault); null where it has none that is known."""
    return rows.join(settings.select("vault_id", known_zone("time_zone").alias("zone")), ["vault_id"], "left")


def conform_active_tasks(payloads: DataFrame, now: str | Column, offset_minutes: int = OFFSET_MINUTES) -> DataFrame:
    """Active payloads (``is_completed = false``) in the history's layout."""
    active = distinct_payloads(payloads.filter(F.col("is_completed") == F.lit(False)))
    return conform_schema(normalize_times(flatten_due(active), now, offset_minutes))


def append_history(old: DataFrame, batch: DataFrame, held: DataFrame | None = None) -> DataFrame:
    """``old`` plus the batch rows whose ``(vault_id, uid)`` it does not hold yet;
    on an overlap the held row wins.

    ``held`` may narrow the rows compared against (for example the history at or
    after the watermark, the only rows a fetch from the watermark can overlap), so
    the whole history is not shuffled on every run.
    """
    keys = (old if held is None else held).select("vault_id", "uid")
    return old.unionByName(batch.join(keys, ["vault_id", "uid"], "left_anti").select(*old.columns))


def new_history_rows(batch: DataFrame, held: DataFrame) -> DataFrame:
    """Batch rows whose ``(vault_id, uid)`` is not held, one per uid."""
    return batch.dropDuplicates(["vault_id", "uid"]).join(held.select("vault_id", "uid"), ["vault_id", "uid"], "left_anti")


def new_quarantine_rows(batch: DataFrame, held: DataFrame) -> DataFrame:
    """Unusable completions whose ``(vault_id, id)`` is not in quarantine yet, one per id."""
    return batch.dropDuplicates(["vault_id", "id"]).join(held.select("vault_id", "id"), ["vault_id", "id"], "left_anti").select(*batch.columns)


def habit_streaks(history: DataFrame) -> DataFrame:
    """Runs of consecutive days on which a recurring task was completed: the longest one (the
    earliest of equals) and the one that ends on the latest day."""
    days = history.filter("due_is_recurring").select("vault_id", "id", F.to_date("completed_at").alias("day")).distinct()
    # Within a run, a day minus its number among the task's days is constant.
    number = F.row_number().over(Window.partitionBy("vault_id", "id").orderBy("day"))
    runs = days.withColumn("run", F.date_sub("day", number)).groupBy("vault_id", "id", "run").agg(
        F.min("day").alias("first"), F.max("day").alias("last"), F.count(F.lit(1)).alias("n")
    )
    longest = F.max(F.struct("n", (-F.unix_date("first")).alias("earliest"), "first"))
    latest = F.max(F.struct("last", "n"))
    return runs.groupBy("vault_id", "id").agg(longest.alias("longest"), latest.alias("latest")).select(
        "vault_id",
        "id",
        F.col("longest.n").alias("longest_days"),
        F.col("longest.first").alias("longest_start"),
        F.col("latest.last").alias("last_day"),
        F.col("latest.n").alias("last_days"),
    )


# ---- all tasks ------------------------------------------------------------------


def unify_tasks(active: DataFrame, history: DataFrame) -> DataFrame:
    """Bag union of active tasks and completed history in the history's layout."""
    return conform_schema(active).unionByName(conform_schema(history))


def title_collisions(tasks: DataFrame) -> DataFrame:
    """Top-level rows whose lower-cased title occurs in more than one row of the
    vault while their ``(id, title)`` pair occurs in exactly one; recurring rows
    repeat the pair and are never reported.  Adds ``t``.

    Counts are aggregated at ``(vault_id, t, id)`` grain first (map-side), so a
    very common title is reduced before it is grouped.
    """
    with_t = tasks.withColumn("t", F.lower("content"))
    pair = with_t.groupBy("vault_id", "t", "id").agg(F.count(F.lit(1)).alias("n_pair"))
    per_t = pair.groupBy("vault_id", "t").agg(F.sum("n_pair").alias("n_t"))
    flagged = pair.filter(F.col("n_pair") == 1).join(
        per_t.filter(F.col("n_t") > 1), (pair.vault_id == per_t.vault_id) & pair.t.eqNullSafe(per_t.t), "left_semi"
    )
    top = with_t.filter(F.col("parent_id").isNull())
    key = F.struct("vault_id", "t", "id").alias("__key")
    return sparse_join(top.select("*", key), materialize(flagged.select(key)), ["__key"], "left_semi").drop("__key")


def resolve_title_collisions(tasks: DataFrame, collisions: DataFrame) -> DataFrame:
    """Drop every row whose lower-cased title is a collision title, subtasks and
    recurring rows included, then add back per title the collision row with the
    latest ``created_at`` (ties: smallest id)."""
    titles = collisions.select(F.struct("vault_id", "t")).distinct()
    kept = without_keys(tasks, F.struct("vault_id", F.lower("content").alias("t")), titles)
    winners = keep_first(
        collisions, ["vault_id", "t"], [F.col("created_at").desc_nulls_last(), F.col("id").asc_nulls_last()]
    ).drop("t")
    return kept.select(*HISTORY_COLUMNS).unionByName(winners.select(*HISTORY_COLUMNS))


def refresh_tasks(active: DataFrame, history: DataFrame) -> DataFrame:
    """The all-tasks table: active plus completed, clashing titles resolved."""
    tasks = unify_tasks(active, history)
    return resolve_title_collisions(tasks, title_collisions(tasks))


def task_last_modified(tasks: DataFrame, per_completion: bool = True) -> DataFrame:
    """Per top-level ``(vault_id, uid, id, content, created_at)``, the later of its own
    creation and its newest direct child's.  Children are aggregated by parent
    before the join, so a parent with many subtasks costs one row.  Without ``per_completion``
    there is no ``uid``, and a task completed many times costs one row too."""
    columns = ["vault_id", *(["uid"] if per_completion else []), "id", "content", "created_at"]
    top = tasks.filter(F.col("parent_id").isNull()).select(*columns).distinct()
    kids = (
        tasks.filter(F.col("parent_id").isNotNull())
        .groupBy("vault_id", F.col("parent_id").alias("id"))
        .agg(F.max("created_at").alias("__child"))
    )
    return top.join(kids, ["vault_id", "id"], "left").select(
        *columns, F.greatest("created_at", "__child").alias("task_modified")
    )


# ---- quality and reports ----------------------------------------------------------


def validate_payloads(payloads: DataFrame) -> DataFrame:
    """Flags per distinct payload: unusable creation time, null labels, a parent
    that names no task of the vault, a task that is its own parent."""
    p = distinct_payloads(payloads)
    ids = p.select("vault_id", F.col("id").alias("parent_id")).withColumn("__has_parent", F.lit(True))
    return p.join(ids, ["vault_id", "parent_id"], "left").select(
        "vault_id",
        "id",
        parse_iso_utc_seconds("created_at").isNull().alias("bad_created"),
        F.col("labels").isNull().alias("null_labels"),
        (F.col("parent_id").isNotNull() & F.col("__has_parent").isNull()).alias("dangling_parent"),
        F.coalesce(F.col("parent_id") == F.col("id"), F.lit(False)).alias("self_parent"),
    )


def task_root_ancestors(payloads: DataFrame) -> DataFrame:
    """Top-level ancestor and depth of every task, by pointer doubling.

    Each round every unresolved task jumps to its pointer's pointer, so depth
    ``d`` resolves in ``log2(d)`` rounds.  A task whose jumps exceed the size of
    its vault is on or leads into a cycle and gets nulls.  The state is
    written to the shared folder each round to keep plans short.
    """
    p = distinct_payloads(payloads).select("vault_id", "id", "parent_id")
    sizes = p.groupBy("vault_id").agg(F.count(F.lit(1)).alias("__n"))
    ids = p.select("vault_id", F.col("id").alias("parent_id")).withColumn("__ok", F.lit(True))
    init = p.join(ids, ["vault_id", "parent_id"], "left").select(
        "vault_id",
        "id",
        F.when(F.col("__ok"), F.col("parent_id")).otherwise(F.col("id")).alias("anc"),
        F.when(F.col("__ok"), F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias("depth"),
        F.col("__ok").isNull().alias("done"),
    ).join(sizes, ["vault_id"])
    rows = materialize(init)
    # Tasks that reached their root are set aside; only the others are written again.
    settled, rest = rows.filter("done"), rows.filter("NOT done")
    while not (on_way := rest.filter(F.col("depth") <= F.col("__n"))).isEmpty():
        ahead = settled.unionByName(rest).select(
            "vault_id", F.col("id").alias("anc"), F.col("anc").alias("a2"), F.col("depth").alias("d2"), F.col("done").alias("done2")
        )
        stepped = on_way.join(ahead, ["vault_id", "anc"]).select(
            "vault_id", "id", F.col("a2").alias("anc"), (F.col("depth") + F.col("d2")).alias("depth"), F.col("done2").alias("done"), "__n"
        )
        stepped = materialize(stepped.unionByName(rest.filter(F.col("depth") > F.col("__n"))))
        settled, rest = settled.unionByName(stepped.filter("done")), stepped.filter("NOT done")
    return settled.unionByName(rest).select(
        "vault_id",
        "id",
        F.when(F.col("done"), F.col("anc")).alias("root_id"),
        F.when(F.col("done"), F.col("depth")).alias("depth"),
    )


def task_tree_progress(payloads: DataFrame, ancestors: DataFrame) -> DataFrame:
    """Per top-level task, how many tasks hang below it (any depth) and how many of
    them are completed.  Tasks in parent cycles belong to no tree."""
    p = distinct_payloads(payloads).select("vault_id", "id", "is_completed")
    below = ancestors.filter(F.col("depth") > 0).select("vault_id", "id", "root_id")
    counts = below.join(p, ["vault_id", "id"]).groupBy("vault_id", "root_id").agg(
        F.count(F.lit(1)).alias("n_subtasks"),
        F.count(F.when(F.col("is_completed"), True)).alias("n_completed"),
    )
    roots = ancestors.filter(F.col("depth") == 0).select("vault_id", F.col("id").alias("root_id"))
    return roots.join(counts, ["vault_id", "root_id"], "left").select(
        "vault_id",
        "root_id",
        F.coalesce("n_subtasks", F.lit(0)).cast("bigint").alias("n_subtasks"),
        F.coalesce("n_completed", F.lit(0)).cast("bigint").alias("n_completed"),
    )
