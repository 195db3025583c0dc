"""Jobs over the task feeds: ingest, validation, the all-tasks table and reports.

Each public job takes ``(spark, root)`` with ``root`` the folder of landed
tables.  ``ingest_into`` is the stateful step: it reads the last committed
history, fetches from each vault's watermark and commits only new completions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultweave import NOW, OFFSET_MINUTES, schemas
from vaultweave.functions import text
from vaultweave.functions.times import parse_iso_utc_seconds, shift_minutes, whole_seconds_between
from vaultweave.operators import tasks as T
from vaultweave.operators.changes import merge_task_changes as merge_task_changes_of
from vaultweave.operators.common import materialize, sparse_join
from vaultweave.session import shared_dir
from vaultweave.sources.state import RunStore, buckets_of, new_run_id, vault_bucket
from vaultweave.sources.tables import Tables


class Feeds:
    """Derived views of the task tables, built once per job."""

    def __init__(self, spark: SparkSession, root: str, now: str = NOW, offset_minutes: int = OFFSET_MINUTES):
        self.spark = spark
        self.t = Tables(spark, root)
        self.now = now
        self.offset = offset_minutes
        self._cache: dict[str, DataFrame] = {}

    def _get(self, name, build) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    @property
    def payloads(self) -> DataFrame:
        return self._get("payloads", lambda: T.distinct_payloads(self.t.task_payloads))

    @property
    def feed(self) -> DataFrame:
        return self._get("feed", lambda: T.with_completion_time(self.t.task_completions))

    @property
    def enriched(self) -> DataFrame:
        return self._get("enriched", lambda: T.enrich_completions(self.feed, self.payloads))

    @property
    def history(self) -> DataFrame:
        """The history one ingest from empty state produces."""
        return self._get("history", lambda: T.completions_to_history(self.enriched, self.now, self.offset))

    @property
    def active(self) -> DataFrame:
        return self._get("active", lambda: T.conform_active_tasks(self.t.task_payloads, self.now, self.offset))

    @property
    def unified(self) -> DataFrame:
        return self._get("unified", lambda: materialize(T.unify_tasks(self.active, self.history)))

    @property
    def collisions(self) -> DataFrame:
        return self._get("collisions", lambda: materialize(T.title_collisions(self.unified)))

    @property
    def all_tasks(self) -> DataFrame:
        return self._get("all_tasks", lambda: materialize(T.resolve_title_collisions(self.unified, self.collisions)))


def fresh_store(spark: SparkSession, name: str) -> RunStore:
    """An empty state store under the shared folder."""
    return RunStore(spark, f"{shared_dir(spark)}/{name}/{new_run_id()}")


# ---- stateful ingest ------------------------------------------------------------


def ingest_into(
    store: RunStore,
    feed: DataFrame,
    payloads: DataFrame,
    now: str = NOW,
    offset_minutes: int = OFFSET_MINUTES,
    settings: DataFrame | None = None,
) -> DataFrame:
    """One incremental ingest run against ``store``; returns the committed history.

    Per vault, completions are fetched from its watermark (everything when there is none),
    enriched by a join on ``(vault_id, task_id)``, normalised and appended where their uid is
    new.  Unparseable and unmatched completions are added to a quarantine table, once per id,
    with their reason.

    Watermarks are in UTC and kept next to the history, whose times are local: ``offset_minutes``
    ahead of UTC, or with ``settings`` (``vault_id, time_zone``) on each vault's own clock.  The
    history then has the instant too.  Only rows at or after the watermark can overlap the
    batch, so only they are compared.
    """
    name, schema = "completed_tasks_history", schemas.HISTORY if settings is None else schemas.ZONED_HISTORY
    history = store.read(name, schema)
    rows = T.with_completion_time(feed)
    last = store.version(name)
    utc = F.col("completed_utc") if settings is not None else shift_minutes("completed_at", -offset_minutes)
    if last and store.version("watermarks") == last:
        marks = store.read("watermarks", schemas.WATERMARKS)
    else:  # rows came into the history by other ways than an ingest
        marks = materialize(history.groupBy("vault_id").agg(F.max(utc).alias("since_ts")))
    fetched = rows
    if last:
        fetched = rows.join(marks, ["vault_id"], "left").filter(
            F.col("since_ts").isNull() | F.col("completed_utc").isNull() | (F.col("completed_utc") >= F.col("since_ts"))
        )
    # the time as delivered is kept of unusable rows only
    checked = materialize(
        T.check_completions(fetched, payloads).filter("issue IS NULL OR issue != 'repeat'")
        .withColumn("completed_at", F.when(F.col("issue").isNotNull(), F.col("completed_at"))).drop("landed_at")
    )
    quarantine = checked.filter("issue IS NOT NULL").select(
        *[f.name for f in schemas.QUARANTINE.fields]
    )
    new = checked.filter("issue IS NULL")
    if last:
        held = history.join(marks, ["vault_id"]).filter(utc >= F.col("since_ts"))
        new = materialize(new.join(held.select("vault_id", F.col("uid").alias("id")), ["vault_id", "id"], "left_anti"))
        payloads = sparse_join(payloads, new.select("vault_id", F.col("task_id").alias("id")), ["vault_id", "id"], "left_semi")
    enriched = T.attach_payloads(new, payloads)
    if settings is not None:
        enriched = T.with_zone(enriched, settings)
    latest = new.select("vault_id", F.col("completed_utc").alias("since_ts")).unionByName(marks)
    run = store.begin()
    run.write(name, T.completions_to_history(enriched, now, offset_minutes, schema), mode="append")
    run.write("watermarks", latest.groupBy("vault_id").agg(F.max("since_ts").alias("since_ts")))
    run.write("completion_quarantine", T.new_quarantine_rows(quarantine, store.read("completion_quarantine", schemas.QUARANTINE)), mode="append")
    run.commit()
    return store.read(name, schema)


def ingest_zoned_completions(spark: SparkSession, root: str) -> DataFrame:
    """Ingest every landed completion, with times on each vault's own clock."""
    t = Tables(spark, root)
    return ingest_into(fresh_store(spark, "ingest"), t.task_completions, t.task_payloads, settings=t.vault_settings)


def ingest_completions(spark: SparkSession, root: str) -> DataFrame:
    """Ingest every landed completion into a new, empty history store."""
    t = Tables(spark, root)
    return ingest_into(fresh_store(spark, "ingest"), t.task_completions, t.task_payloads)


def backfill_into(store: RunStore, feed: DataFrame, payloads: DataFrame, now: str = NOW, offset_minutes: int = OFFSET_MINUTES) -> DataFrame:
    """Ingest every completion of ``feed`` that the history lacks, however far behind the
    watermark it lies, and retry quarantined ones; returns the committed history.

    Keys alone are compared with the whole history.  Completions that became usable
    leave the quarantine; the others stay there with their reason.
    """
    history = store.read("completed_tasks_history", schemas.HISTORY)
    checked = materialize(T.check_completions(feed, payloads))
    # keys are compared before the task texts are attached
    new = checked.join(history.select("vault_id", F.col("uid").alias("id")), ["vault_id", "id"], "left_anti")
    batch = materialize(T.completions_to_history(T.checked_to_enriched(new, payloads), now, offset_minutes))
    unusable = checked.filter(F.col("issue").isNotNull() & (F.col("issue") != "repeat")).select(*schemas.QUARANTINE.fieldNames())
    held = store.read("completion_quarantine", schemas.QUARANTINE)
    known = history.select("vault_id", F.col("uid").alias("id")).unionByName(batch.select("vault_id", F.col("uid").alias("id")))
    aside = held.unionByName(T.new_quarantine_rows(unusable, held)).join(known, ["vault_id", "id"], "left_anti")
    run = store.begin()
    run.write("completed_tasks_history", batch.select(*schemas.HISTORY.fieldNames()), mode="append")
    run.write("completion_quarantine", aside.select(*schemas.QUARANTINE.fieldNames()))
    run.commit()
    return store.read("completed_tasks_history", schemas.HISTORY)


def completion_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """The unusable completions that an ingest of everything landed sets aside, with the reason."""
    t = Tables(spark, root)
    store = fresh_store(spark, "ingest")
    ingest_into(store, t.task_completions, t.task_payloads)
    return store.read("completion_quarantine", schemas.QUARANTINE).withColumnRenamed("issue", "reason")


def habit_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Per recurring task, its longest and its latest run of days with a completion."""
    return T.habit_streaks(Feeds(spark, root).history)


def refresh_task_table(spark: SparkSession, root: str) -> DataFrame:
    """Ingest completions, then write the all-tasks table (active plus completed,
    clashing titles resolved) as a new run and return it."""
    t = Tables(spark, root)
    store = fresh_store(spark, "tasks")
    history = ingest_into(store, t.task_completions, t.task_payloads)
    unified = T.unify_tasks(materialize(T.conform_active_tasks(t.task_payloads, NOW)), history)
    run = store.begin()
    run.write("all_tasks", T.resolve_title_collisions(unified, materialize(T.title_collisions(unified))))
    run.commit()
    return store.read("all_tasks", schemas.HISTORY)


def merge_changes_into(store: RunStore, payloads: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge one delivery of the change feed into the stored task table and return it.

    The changes are kept, as a late one can still be the latest or tell when a title changed;
    only buckets of vaults in ``batch`` are read and rewritten.  A new store starts from ``payloads``.
    """
    touched = buckets_of(batch) if store.version("tasks") else None
    held = store.read("task_changes", schemas.TASK_CHANGES, touched)
    key = ["vault_id", "id", "updated_at"]
    new = materialize(batch.dropDuplicates(key).join(held.select(*key), key, "left_anti").select(*held.columns))
    known = payloads if touched is None else payloads.filter(vault_bucket().isin(touched))
    run = store.begin()
    run.write_buckets("task_changes", new, mode="append")
    run.write_buckets("tasks", merge_task_changes_of(known, held.unionByName(new)), touched)
    run.commit()
    return store.read("tasks", schemas.TASKS)


def merge_task_changes(spark: SparkSession, root: str) -> DataFrame:
    """Every task as its latest change left it, and when its title last changed."""
    t = Tables(spark, root)
    return merge_changes_into(fresh_store(spark, "tasks"), t.task_payloads, t.task_changes)


# ---- feed views -----------------------------------------------------------------


def validate_completions(spark: SparkSession, root: str) -> DataFrame:
    """Every delivered completion with its parsed time and first issue; rows with
    an issue other than a repeat are also written to a quarantine table."""
    t = Tables(spark, root)
    checked = materialize(T.classify_completions(t.task_completions, t.task_payloads).drop("landed_at"))
    run = fresh_store(spark, "quarantine").begin()
    run.write("completion_quarantine", checked.filter(F.col("issue").isNotNull()))
    run.commit()
    return checked.select("vault_id", "id", "task_id", "completed_at", "completed_utc", "issue")


def enrich_completions(spark: SparkSession, root: str) -> DataFrame:
    """Completions with their task payload lifted to columns."""
    e = Feeds(spark, root).enriched
    return e.select("vault_id", "uid", "completed_at", *T.PAYLOAD_FIELDS)


def unmatched_completions(spark: SparkSession, root: str) -> DataFrame:
    """Parseable completions whose task no payload of the vault has."""
    f = Feeds(spark, root)
    ids = f.payloads.select("vault_id", F.col("id").alias("task_id"))
    per_id = f.feed.groupBy("vault_id", "id").agg(
        F.first("task_id").alias("task_id"), F.first("completed_utc").alias("completed_utc"), F.count(F.lit(1)).alias("copies")
    )
    return (
        per_id.filter(F.col("completed_utc").isNotNull())
        .join(ids, ["vault_id", "task_id"], "left_anti")
        .select("vault_id", "id", "task_id", shift_minutes("completed_utc", OFFSET_MINUTES).alias("completed_at"), "copies")
    )


def duplicate_completion_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Completion ids delivered more than once, with their number of copies."""
    c = Tables(spark, root).task_completions
    return c.groupBy("vault_id", "id").agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)


def late_completions(spark: SparkSession, root: str) -> DataFrame:
    """Completions that landed more than a day after they happened."""
    f = Feeds(spark, root).feed.filter(F.col("completed_utc").isNotNull()).dropDuplicates(["vault_id", "id"])
    late = f.filter(F.col("landed_at") > F.col("completed_utc") + F.expr("INTERVAL 24 HOURS"))
    return late.select("vault_id", "id", whole_seconds_between("completed_utc", "landed_at").alias("lag_seconds"))


def daily_completions(spark: SparkSession, root: str) -> DataFrame:
    """Completions and distinct tasks per vault and local day."""
    h = Feeds(spark, root).history
    return h.groupBy("vault_id", F.to_date("completed_at").alias("day")).agg(
        F.count("uid").alias("n"), F.count_distinct("id").alias("n_tasks")
    )


def completion_latency(spark: SparkSession, root: str) -> DataFrame:
    """Seconds from a task's creation to its first completion."""
    h = Feeds(spark, root).history
    per = h.groupBy("vault_id", "id").agg(F.min("completed_at").alias("first"), F.min("created_at").alias("created"))
    return per.select("vault_id", "id", whole_seconds_between("created", "first").alias("seconds"))


def recurring_completion_counts(spark: SparkSession, root: str) -> DataFrame:
    """Completions per task with first and last completion."""
    h = Feeds(spark, root).history
    return h.groupBy("vault_id", "id").agg(
        F.count_distinct("uid").alias("n"),
        F.min("completed_at").alias("first_at"),
        F.max("completed_at").alias("last_at"),
        F.max("due_is_recurring").alias("is_recurring"),
    )


# ---- payload views ----------------------------------------------------------------


def validate_task_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Flags of payloads later steps cannot use as given."""
    return T.validate_payloads(Tables(spark, root).task_payloads)


def flatten_due(spark: SparkSession, root: str) -> DataFrame:
    """Each task's due struct as flat columns."""
    p = T.flatten_due(Feeds(spark, root).payloads)
    return p.select("vault_id", "id", "due_date", "due_is_recurring", "due_string", "due_datetime")


def normalize_task_times(spark: SparkSession, root: str) -> DataFrame:
    """Creation and due times parsed to naive whole seconds."""
    p = Feeds(spark, root).payloads
    return p.select(
        "vault_id",
        "id",
        shift_minutes(parse_iso_utc_seconds("created_at"), OFFSET_MINUTES).alias("created_at"),
        parse_iso_utc_seconds(F.col("due.datetime")).alias("due_datetime"),
    )


def clean_task_titles(spark: SparkSession, root: str) -> DataFrame:
    """Note titles derived from task titles, for creating and for renaming."""
    p = Feeds(spark, root).payloads
    return p.select("vault_id", "id", text.create_title("content").alias("create_title"), text.rename_title("content").alias("rename_title"))


def conform_active_tasks(spark: SparkSession, root: str) -> DataFrame:
    """Active tasks in the history's layout."""
    return Feeds(spark, root).active


def task_root_ancestors(spark: SparkSession, root: str) -> DataFrame:
    """Top-level ancestor and depth of every task."""
    return T.task_root_ancestors(Tables(spark, root).task_payloads)


# ---- all-tasks views --------------------------------------------------------------


def unify_tasks(spark: SparkSession, root: str) -> DataFrame:
    """Active tasks and completed history in one table."""
    return Feeds(spark, root).unified


def title_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Top-level tasks whose title clashes, ignoring case."""
    return Feeds(spark, root).collisions


def resolve_title_collisions(spark: SparkSession, root: str) -> DataFrame:
    """The unified tasks with each clashing title resolved to one task."""
    return Feeds(spark, root).all_tasks


def task_last_modified(spark: SparkSession, root: str) -> DataFrame:
    """Last modification of each top-level task through its direct subtasks."""
    return T.task_last_modified(Feeds(spark, root).all_tasks)


def task_tree_progress(spark: SparkSession, root: str) -> DataFrame:
    """Subtasks and completed subtasks under every top-level task."""
    p = Tables(spark, root).task_payloads
    return T.task_tree_progress(p, materialize(T.task_root_ancestors(p)))
