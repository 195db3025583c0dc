"""Jobs that follow what users changed in their vaults since the last scan (``vault_edits``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultweave import NOW, schemas
from vaultweave.functions import paths
from vaultweave.operators import changes, edits, links, mining, moved, reconcile, retention
from vaultweave.operators.common import materialize
from vaultweave.plans.notes import Reconcile
from vaultweave.plans.sync import mined_tables, take_in_scan
from vaultweave.plans.tasks import fresh_store
from vaultweave.sources.state import RunStore, buckets_of
from vaultweave.sources.tables import Tables


def merge_vault_edits(spark: SparkSession, root: str) -> DataFrame:
    """The documents after both the users' edits and the notes that the sync planned, meanwhile, to
    create and rename; no user's text is lost or overwritten."""
    r = Reconcile(spark, root)
    t = r.v.t
    store = fresh_store(spark, "edits")
    catalog = materialize(r.v.catalog)
    run = store.begin()
    run.write_buckets("docs", t.note_files.select(*retention.DOC_COLUMNS))
    run.write_buckets("notes", catalog)
    run.write_buckets("outlinks", r.v.outlinks)
    run.write_buckets("deleted_notes", r.v.tombstones)
    run.write_buckets("scan", t.note_files.select(*schemas.SCAN.fieldNames()))
    run.write("create_plan", r.create_plan)
    run.write("rename_plan", r.rename_plan)
    run.commit()
    known = t.note_files.select("vault_id", "path", F.lit(True).alias("known"))
    done = t.vault_edits.join(known, ["vault_id", "path"], "left").select(
        "vault_id", "path", F.col("text").isNotNull().alias("written"), F.coalesce("known", F.lit(False)).alias("known")
    )
    take_in_scan(store, edits.edited_files(t.note_files, t.vault_edits), r.now, done)
    apply_plans_to(store, r.now)
    return store.read("docs", schemas.DOCS)


def apply_plans_to(store: RunStore, now: str = NOW) -> None:
    """Create and rename notes as the stored plans say, where that is still possible, and rewrite only
    the buckets in which that changes something."""
    docs = store.read("docs", schemas.DOCS).select("vault_id", "path")
    created = materialize(reconcile.created_documents(docs, store.read("create_plan", schemas.CREATE_PLAN), now))
    renames = materialize(reconcile.possible_renames(docs.unionByName(created.select(*docs.columns)), store.read("rename_plan", schemas.RENAME_PLAN)))
    touched = buckets_of(created, renames)
    catalog, outlinks = mined_tables(created)
    run = store.begin()
    for name, new, path in (("docs", created, "path"), ("notes", catalog, "path"), ("outlinks", outlinks, "file")):
        held = store.read(name, schemas.STATE[name], touched)
        table = reconcile.move_paths(held.unionByName(new.select(*held.columns)), renames, path)
        run.write_buckets(name, table.withColumn("title", paths.basename("path")) if name == "notes" else table, touched)
    run.commit()


def start_link_counts(store: RunStore, files: DataFrame) -> DataFrame:
    """Store the links of every note and how many notes link to each name; returns the link counts."""
    lists = materialize(links.note_link_lists(mining.mine_notes(mining.scan_notes(files))))
    inlinks = materialize(links.inlinks_by_name(lists))
    run = store.begin()
    run.write_buckets("note_links", lists)
    run.write_buckets("inlinks", inlinks)
    run.write_buckets("link_counts", links.degrees_from_counts(lists, inlinks))
    run.commit()
    return store.read("link_counts", schemas.LINK_COUNTS)


def change_link_counts(store: RunStore, changed: DataFrame) -> DataFrame:
    """Bring stored link counts up to date with ``changed`` files (``vault_id, path, text``, a null text for a
    deleted one), reading the texts of these only; returns all counts.  Doing so again changes nothing."""
    touched = buckets_of(changed)
    get = lambda name, schema: store.read(name, schema, touched)
    written = changed.filter("text IS NOT NULL").withColumns({c: F.lit(None).cast("timestamp_ntz") for c in ("ctime", "mtime")})
    after = materialize(links.note_link_lists(mining.mine_notes(mining.scan_notes(written))))
    files = changed.select("vault_id", F.col("path").alias("file"))
    held = get("note_links", schemas.NOTE_LINKS)
    before = held.join(files, ["vault_id", "file"], "left_semi")
    lists = materialize(held.join(files, ["vault_id", "file"], "left_anti").unionByName(after))
    inlinks = materialize(links.changed_inlinks(get("inlinks", schemas.INLINKS), before, after))
    run = store.begin()
    run.write_buckets("note_links", lists, touched)
    run.write_buckets("inlinks", inlinks, touched)
    run.write_buckets("link_counts", links.degrees_from_counts(lists, inlinks), touched)
    run.commit()
    return store.read("link_counts", schemas.LINK_COUNTS)


def update_link_counts(spark: SparkSession, root: str) -> DataFrame:
    """Link counts of the scanned vaults, kept current through the users' edits."""
    t = Tables(spark, root)
    store = fresh_store(spark, "link-counts")
    start_link_counts(store, t.note_files)
    return change_link_counts(store, t.vault_edits)


def match_moved_notes(spark: SparkSession, root: str) -> DataFrame:
    """Notes without task ids that users moved or renamed, under their old and new path."""
    t = Tables(spark, root)
    gone = t.vault_edits.filter("text IS NULL").select("vault_id", "path")
    new = t.vault_edits.filter("text IS NOT NULL").join(t.note_files.select("vault_id", "path"), ["vault_id", "path"], "left_anti")
    as_files = new.select("vault_id", "path", "text", F.col("edited_at").alias("ctime"), F.col("edited_at").alias("mtime"))
    return moved.match_moved_notes(mining.scan_notes(t.note_files).join(gone, ["vault_id", "path"], "left_semi"), mining.scan_notes(as_files))


def follow_title_edits(spark: SparkSession, root: str) -> DataFrame:
    """Rename the notes of tasks that got a new title after the note was last changed, let links follow,
    and return every note whose path or text that changes."""
    t = Tables(spark, root)
    docs = t.note_files
    notes = mining.scan_notes(docs)
    tasks = changes.retitled_tasks(changes.merge_task_changes(t.task_payloads, t.task_changes))
    catalog = materialize(mining.note_catalog(mining.mine_notes(notes)))
    plan = materialize(reconcile.plan_renames(tasks, catalog, catalog))
    renames = plan.filter("status = 'ok'").select("vault_id", "path", "new_path")
    relinked = materialize(links.relink(docs, notes, renames))
    moved_only = docs.join(renames, ["vault_id", "path"], "left_semi").join(relinked.select("vault_id", "path"), ["vault_id", "path"], "left_anti")
    changed = relinked.unionByName(moved_only.select(*retention.DOC_COLUMNS, F.lit(0).cast("bigint").alias("n_links")))
    changed = materialize(changed.join(renames, ["vault_id", "path"], "left").withColumn("new_path", F.coalesce("new_path", "path")))
    touched = buckets_of(changed)
    store = fresh_store(spark, "titles")
    run = store.begin()
    run.write_buckets("docs", docs.select(*retention.DOC_COLUMNS))
    run.commit()
    held = store.read("docs", schemas.DOCS, touched)
    after = changed.withColumn("path", F.col("new_path")).select(*held.columns)
    run = store.begin()
    run.write_buckets("docs", held.join(changed.select("vault_id", "path"), ["vault_id", "path"], "left_anti").unionByName(after), touched)
    run.commit()
    return changed.select("vault_id", "path", "new_path", "text", "n_links")
