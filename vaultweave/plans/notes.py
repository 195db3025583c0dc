"""Jobs that reconcile tasks with notes: which notes to create and rename, and
the document table after the plans are applied."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultweave import NOW, schemas
from vaultweave.operators import mining, reconcile
from vaultweave.operators import tasks as T
from vaultweave.plans.tasks import Feeds, fresh_store
from vaultweave.plans.vault import Vault
from vaultweave.sources.files import export_documents
from vaultweave.sources.tables import Tables


class Reconcile:
    """Feeds and vault views of one set of tables, plus the plan steps."""

    def __init__(self, spark: SparkSession, root: str, now: str = NOW):
        self.f = Feeds(spark, root, now)
        self.v = Vault(spark, root, now)
        self.now = now
        self._cache: dict[str, DataFrame] = {}

    def _get(self, name, build) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    @property
    def missing(self) -> DataFrame:
        return self._get(
            "missing",
            lambda: reconcile.missing_notes(self.f.all_tasks, self.v.catalog, self.v.t.archive_log, self.v.tombstones),
        )

    @property
    def earliest(self) -> DataFrame:
        return self._get("earliest", lambda: reconcile.earliest_per_title(self.missing))

    @property
    def labelled(self) -> DataFrame:
        return self._get("labelled", lambda: reconcile.expand_labels(self.earliest))

    @property
    def routed(self) -> DataFrame:
        return self._get(
            "routed", lambda: reconcile.route_to_folders(self.labelled, mining.folder_catalog(self.v.t.note_dirs))
        )

    @property
    def create_plan(self) -> DataFrame:
        return self._get("create_plan", lambda: reconcile.render_notes(self.routed, self.v.notes))

    @property
    def rename_plan(self) -> DataFrame:
        return self._get(
            "rename_plan",
            lambda: reconcile.plan_renames(T.task_last_modified(self.f.all_tasks), self.v.catalog, self.v.notes),
        )


def tasks_missing_notes(spark: SparkSession, root: str) -> DataFrame:
    """Top-level tasks without a live, archived or deleted note."""
    return Reconcile(spark, root).missing


def earliest_task_per_title(spark: SparkSession, root: str) -> DataFrame:
    """The earliest-created candidate per exact title."""
    return Reconcile(spark, root).earliest


def expand_task_labels(spark: SparkSession, root: str) -> DataFrame:
    """One row per label of each candidate, defaults and aliases applied."""
    return Reconcile(spark, root).labelled


def route_tasks_to_folders(spark: SparkSession, root: str) -> DataFrame:
    """The folder each new note goes to, first label winning."""
    return Reconcile(spark, root).routed


def render_new_notes(spark: SparkSession, root: str) -> DataFrame:
    """Body, path and status of every planned note."""
    return Reconcile(spark, root).create_plan


def plan_note_creation(spark: SparkSession, root: str) -> DataFrame:
    """Write the create plan as a new run and return it."""
    r = Reconcile(spark, root)
    store = fresh_store(spark, "create-plan")
    run = store.begin()
    run.write("create_plan", r.create_plan)
    run.commit()
    return store.read("create_plan", schemas.CREATE_PLAN)


def plan_note_renames(spark: SparkSession, root: str) -> DataFrame:
    """Write the rename plan as a new run and return it."""
    r = Reconcile(spark, root)
    store = fresh_store(spark, "rename-plan")
    run = store.begin()
    run.write("rename_plan", r.rename_plan)
    run.commit()
    return store.read("rename_plan", schemas.RENAME_PLAN)


def apply_note_plans(spark: SparkSession, root: str) -> DataFrame:
    """Apply both plans to the document table: write the new table, export the
    created and renamed files, and rescan the result into a fresh catalogue."""
    r = Reconcile(spark, root)
    store = fresh_store(spark, "apply-plans")
    run = store.begin()
    run.write("create_plan", r.create_plan)
    run.write("rename_plan", r.rename_plan)
    run.commit()
    creates = store.read("create_plan", schemas.CREATE_PLAN)
    renames = store.read("rename_plan", schemas.RENAME_PLAN)
    docs = reconcile.apply_plans(r.v.t.note_files, creates, renames, r.now)
    run = store.begin()
    run.write("docs", docs)
    run.commit()
    written = store.read("docs", schemas.DOCS)
    changed = written.join(
        creates.filter(F.col("status") == "ok").select("vault_id", "path").unionByName(
            renames.filter(F.col("status") == "ok").select("vault_id", F.col("new_path").alias("path"))
        ),
        ["vault_id", "path"],
        "left_semi",
    )
    export_documents(changed, f"{store.root}/files")
    run = store.begin()
    run.write("notes", mining.note_catalog(mining.mine_notes(mining.scan_notes(written))))
    run.commit()
    return written


def unrouted_labels(spark: SparkSession, root: str) -> DataFrame:
    """Labels of top-level tasks that match no folder of the vault."""
    f = Feeds(spark, root)
    top = f.payloads.filter(F.col("parent_id").isNull())
    labels = reconcile.expand_labels(top)
    folders = mining.folder_catalog(f.t.note_dirs).select("vault_id", F.col("folder").alias("label"))
    return (
        labels.join(folders, ["vault_id", "label"], "left_anti")
        .groupBy("vault_id", "label")
        .agg(F.count_distinct("id").alias("n_tasks"))
    )


def suggest_label_folders(spark: SparkSession, root: str) -> DataFrame:
    """For each label without a folder, the folder with the most similar name."""
    return reconcile.suggest_folders(unrouted_labels(spark, root), mining.folder_catalog(Tables(spark, root).note_dirs))


def notes_without_tasks(spark: SparkSession, root: str) -> DataFrame:
    """Declared task ids that no task payload of the vault has."""
    r = Reconcile(spark, root)
    ids = r.f.payloads.select("vault_id", F.col("id").alias("ids"))
    return (
        r.v.catalog.filter(F.col("ids").isNotNull() & (F.col("ids") != ""))
        .select("vault_id", "path", "ids")
        .distinct()
        .join(ids, ["vault_id", "ids"], "left_anti")
        .select("vault_id", "path", "ids")
    )
