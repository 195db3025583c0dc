"""The whole sync for many vaults in one Spark job, and the counts it reports.

Order: ingest tasks, take in the current vault scan, create notes, rename notes, archive
and restore.  Every step sees what the one before it did.  The state store keeps the note
catalogue and the links next to the documents; a step changes all three together, so
only new and changed notes are mined again.  These tables are kept by bucket of vaults, and
a step rewrites the buckets in which it changes something.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultweave import NOW, OFFSET_MINUTES, schemas
from vaultweave.functions import paths
from vaultweave.operators import edits, links, mining, reconcile, retention
from vaultweave.operators import tasks as T
from vaultweave.operators.common import materialize, near_keys, sparse_join
from vaultweave.plans.tasks import Feeds, fresh_store, ingest_into
from vaultweave.plans.vault import Vault
from vaultweave.sources.state import RunStore, buckets_of, vault_bucket
from vaultweave.sources.tables import Tables

AFTER_EDITS = "2024-06-03 00:00:00"


def vault_sync_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per vault: notes, orphans, archivals, restores, completions and unmatched
    completions a sync over these tables reports."""
    v = Vault(spark, root)
    f = Feeds(spark, root)
    restored = retention.restored_documents(v.t.cold_notes, v.t.note_files, v.to_restore, v.now)
    unmatched = T.classify_completions(f.t.task_completions, f.t.task_payloads).filter(F.col("issue") == "unknown_task")
    parts = [
        v.notes.groupBy("vault_id").agg(F.count_distinct("path").alias("n_notes")),
        v.orphans.groupBy("vault_id").agg(F.count(F.lit(1)).alias("n_orphans")),
        v.to_archive.groupBy("vault_id").agg(F.count_distinct("file").alias("n_archived")),
        restored.groupBy("vault_id").agg(F.count(F.lit(1)).alias("n_restored")),
        f.history.groupBy("vault_id").agg(F.count(F.lit(1)).alias("n_completions")),
        unmatched.groupBy("vault_id").agg(F.count_distinct("id").alias("n_unmatched")),
    ]
    vaults = f.t.task_completions.select("vault_id").unionByName(v.t.note_files.select("vault_id")).distinct()
    out = vaults
    for p in parts:
        out = out.join(p, ["vault_id"], "left")
    counts = ["n_notes", "n_orphans", "n_archived", "n_restored", "n_completions", "n_unmatched"]
    return out.select("vault_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts])


def mined_tables(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Catalogue and link table of the notes in ``docs``."""
    mined = materialize(mining.mine_notes(mining.scan_notes(docs)))
    return mining.note_catalog(mined), links.outlinks_from_lists(links.note_link_lists(mined))


def _start(store: RunStore, t: Tables, files: DataFrame) -> None:
    """First state of a store: the current scan and the landed prior state."""
    catalog, outlinks = mined_tables(files)
    run = store.begin()
    run.write_buckets("docs", files.select(*retention.DOC_COLUMNS))
    run.write_buckets("notes", catalog)
    run.write_buckets("outlinks", outlinks)
    run.write_buckets("cold_docs", retention.latest_cold(t.cold_notes))
    run.write_buckets("archived_notes", t.archive_log.select(*retention.LOG_COLUMNS))
    run.write_buckets("deleted_notes", mining.merge_tombstones(mining.detect_deletions(t.prior_notes, catalog), t.prior_tombstones))
    run.write_buckets("scan", files.select(*schemas.SCAN.fieldNames()))
    run.commit()


def take_in_scan(store: RunStore, files: DataFrame, now: str, changes: DataFrame | None = None) -> DataFrame:
    """Merge what users did since the last scan into the stored documents, catalogue, links, cold
    tier and tombstones, and return their changes.

    Texts are read only of files that are new or have another mtime, and only buckets with such
    a file are rewritten.  A note that users edited after the sync archived it is live again; one
    that they deleted stays archived.  ``changes`` (as ``scan_changes`` gives them) may be known already.
    """
    changes = materialize(edits.scan_changes(files, store.read("scan", schemas.SCAN)) if changes is None else changes)
    touched = buckets_of(changes)
    if not touched:
        return changes

    def get(name: str) -> DataFrame:
        return store.read(name, schemas.STATE[name], touched)

    key = ["vault_id", "path"]
    docs, notes, cold, log = get("docs"), get("notes"), get("cold_docs"), get("archived_notes")
    merge = edits.merge_edits(docs, changes, get("moves"))
    placed = materialize(merge.placed)
    merge = merge._replace(placed=placed, back=materialize(merge.back), displaced=materialize(merge.displaced))
    texts = sparse_join(files, placed.filter("written").select(*key, "at"), key, "inner")
    written = materialize(texts.select("vault_id", F.col("at").alias("path"), "text", "ctime", "mtime"))
    new_notes, new_links = mined_tables(written)
    catalog = materialize(edits.apply_merge(notes, merge, new_notes).withColumn("title", paths.basename("path")))

    # A note the scan had and the documents lack was archived since; its edited text takes over.
    revived = placed.filter("written AND known").select("vault_id", F.col("at").alias("path"))
    revived = materialize(revived.join(near_keys(docs.select(*key), revived, key), key, "left_anti"))
    as_orphans = merge.displaced.select("vault_id", F.col("path").alias("file"), paths.note_name("path").alias("fname"))
    logged = retention.idle_report(as_orphans, notes, now).withColumn("archival_timestamp", F.lit(now).cast("timestamp_ntz"))
    cold_next = sparse_join(cold, revived.unionByName(merge.displaced.select(*key)), key, "left_anti").unionByName(merge.displaced)
    log_next = sparse_join(log, revived.withColumnRenamed("path", "file"), ["vault_id", "file"], "left_anti").unionByName(logged)

    # An own note that a user's file replaced wasn't deleted by anyone.
    replaced = placed.filter("written AND NOT known").select("vault_id", F.col("at").alias("path"))
    gone = mining.detect_deletions(sparse_join(notes, replaced, key, "left_anti"), catalog)
    run = store.begin()
    run.write_buckets("docs", edits.apply_merge(docs, merge, written), touched, in_place=True)
    run.write_buckets("notes", catalog, touched, in_place=True)
    run.write_buckets("outlinks", edits.apply_merge(get("outlinks"), merge, new_links, "file"), touched, in_place=True)
    run.write_buckets("cold_docs", cold_next, touched)
    run.write_buckets("archived_notes", log_next, touched)
    run.write_buckets("deleted_notes", mining.merge_tombstones(gone, get("deleted_notes")), touched)
    here = files.select(*schemas.SCAN.fieldNames()).filter(vault_bucket().isin(touched))
    run.write_buckets("scan", here, touched)
    run.write_buckets("moves", merge.moves, touched)
    run.commit()
    return changes


def current_linked_names(store: RunStore) -> DataFrame:
    """The names that stored notes link to, gathered anew only in buckets whose links changed."""
    changed = store.outdated("linked_names", "outlinks")
    if changed:
        run = store.begin()
        run.write_buckets("linked_names", links.linked_names(store.read("outlinks", schemas.OUTLINKS, changed)), changed)
        run.commit()
    return store.read("linked_names", schemas.LINKED_NAMES)


def sync(
    spark: SparkSession,
    root: str,
    store: RunStore,
    now: str = NOW,
    offset_minutes: int = OFFSET_MINUTES,
    files: DataFrame | None = None,
    dirs: DataFrame | None = None,
) -> DataFrame:
    """Run every step once against ``store`` and return per-vault counts.

    ``files`` and ``dirs`` are the current vault scan, by default the landed ``note_files`` and
    ``note_dirs``.  A new store starts from it, with ``cold_notes`` as the cold tier and the landed archive log, catalogue
    and tombstones as the prior state.  In later runs it is compared with the scan of the run
    before, and what users did in between is merged with the sync's own changes.
    """
    t = Tables(spark, root)
    files = t.note_files if files is None else files

    def get(name: str, buckets: list[int] | None = None) -> DataFrame:
        return store.read(name, schemas.STATE[name], buckets)

    # 1. Tasks: incremental completion ingest, then the all-tasks table.
    history = ingest_into(store, t.task_completions, t.task_payloads, now, offset_minutes)
    new_completions = store.read_last("completed_tasks_history", schemas.HISTORY)
    run = store.begin()
    unified = T.unify_tasks(materialize(T.conform_active_tasks(t.task_payloads, now, offset_minutes)), history)
    run.write("all_tasks", T.resolve_title_collisions(unified, materialize(T.title_collisions(unified))))
    run.write("vault_folders", mining.folder_catalog(t.note_dirs if dirs is None else dirs))
    run.commit()
    all_tasks = get("all_tasks")

    # 2. The vaults as they are now.
    if store.version("docs"):
        take_in_scan(store, files, now)
    else:
        _start(store, t, files)

    # 3. Create notes for tasks without one.
    missing = reconcile.missing_notes(all_tasks, get("notes"), get("archived_notes"), get("deleted_notes"))
    routed = reconcile.route_to_folders(reconcile.expand_labels(reconcile.earliest_per_title(missing)), get("vault_folders"))
    run = store.begin()
    run.write("create_plan", reconcile.render_notes(routed, get("notes")))
    run.commit()
    created = materialize(reconcile.created_documents(get("docs"), get("create_plan"), now))
    if not created.isEmpty():
        catalog, outlinks = mined_tables(created)
        run = store.begin()
        run.write_buckets("docs", created, mode="append")
        run.write_buckets("notes", catalog, mode="append")
        run.write_buckets("outlinks", outlinks, mode="append")
        run.commit()

    # 4. Rename notes whose task title changed.
    run = store.begin()
    run.write("rename_plan", reconcile.plan_renames(T.task_last_modified(all_tasks, per_completion=False), get("notes"), get("notes")))
    run.commit()
    renames = materialize(reconcile.possible_renames(get("docs"), get("rename_plan")))
    doc_paths, outlinks = reconcile.move_paths(get("docs").select("vault_id", "path"), renames), reconcile.move_paths(get("outlinks"), renames, "file")
    notes = reconcile.move_paths(get("notes"), renames).withColumn("title", paths.basename("path"))

    # 5. Archive idle orphans, restore linked archived notes, rebuild the index.
    cold, log = get("cold_docs"), get("archived_notes")
    linked = current_linked_names(store)
    orphans = materialize(links.unlinked_notes(outlinks, linked))
    archive = materialize(retention.archive_candidates(retention.idle_report(orphans, notes, now), now))
    restored = materialize(retention.restored_documents(cold, doc_paths, retention.linked_again(log, linked.filter("by_note")), now))
    back = restored.select("vault_id", F.col("path").alias("file"))
    gone = materialize(archive.select("vault_id", F.col("file").alias("path")).distinct())
    cold_paths = cold.select("vault_id", "path").unionByName(gone).distinct().join(restored.select("vault_id", "path"), ["vault_id", "path"], "left_anti")
    index = materialize(retention.archive_index(cold_paths).select("vault_id", "path", "text", *[F.lit(now).cast("timestamp_ntz").alias(c) for c in ("ctime", "mtime")]))
    is_index = F.col("path") == retention.INDEX_NOTE
    known = get("docs").filter(is_index).select("vault_id", F.col("text").alias("known"))
    outdated = materialize(index.join(known, ["vault_id"], "full").filter(~F.col("text").eqNullSafe(F.col("known"))).select("vault_id"))
    stale_log = log.join(cold_paths.select("vault_id", F.col("path").alias("file")), ["vault_id", "file"], "left_anti")
    touched = buckets_of(renames, gone, restored, outdated, stale_log)
    if touched:
        here = vault_bucket().isin(touched)
        new_index = index.filter(here)
        docs, outlinks, notes = reconcile.move_paths(get("docs", touched), renames), outlinks.filter(here), notes.filter(here)
        hot, cold_next = retention.apply_tiering(docs, get("cold_docs", touched), archive, back, now)
        new_catalog, new_links = mined_tables(restored.unionByName(new_index))
        stays = sparse_join(notes.filter(~is_index), gone, ["vault_id", "path"], "left_anti")
        links_stay = sparse_join(outlinks.filter(F.col("file") != retention.INDEX_NOTE), gone.withColumnRenamed("path", "file"), ["vault_id", "file"], "left_anti")
        catalog = materialize(stays.unionByName(new_catalog))
        own = reconcile.move_paths(get("moves", touched), renames, "new_path")
        scanned = get("scan", touched).select("vault_id", "path")
        first_moves = renames.join(scanned, ["vault_id", "path"], "left_semi").join(own.select("vault_id", "path"), ["vault_id", "path"], "left_anti")
        run = store.begin()
        run.write_buckets("docs", hot.filter(~is_index).unionByName(new_index), touched, in_place=True)
        run.write_buckets("cold_docs", cold_next, touched)
        run.write_buckets("archived_notes", retention.merge_archive_log(log.filter(here), archive, cold_next), touched)
        run.write_buckets("notes", catalog, touched, in_place=True)
        run.write_buckets("outlinks", links_stay.unionByName(new_links), touched, in_place=True)
        run.write_buckets("deleted_notes", mining.merge_tombstones(mining.detect_deletions(notes, catalog), get("deleted_notes", touched)), touched)
        run.write_buckets("moves", own.unionByName(first_moves).unionByName(restored.select("vault_id", F.lit(None).cast("string").alias("path"), F.col("path").alias("new_path"))), touched)
        run.commit()

    # 6. What the run reports, per vault.
    unmatched = get("completion_quarantine").filter(F.col("issue") == "unknown_task")
    rows = F.count(F.lit(1))
    parts = {
        "n_notes": (get("notes"), F.count_distinct("path")),
        "n_orphans": (orphans, rows),
        "n_archived": (archive, F.count_distinct("file")),
        "n_restored": (restored, rows),
        "n_completions": (new_completions, rows),
        "n_unmatched": (unmatched, F.count_distinct("id")),
        "n_tasks": (all_tasks, rows),
        "n_created": (created, rows),
        "n_renamed": (renames, rows),
        "n_in_archive": (get("archived_notes"), F.count_distinct("file")),
    }
    out = t.task_completions.select("vault_id")
    for table in (t.task_payloads, t.note_files, t.note_dirs, t.cold_notes, t.archive_log, t.prior_notes, t.prior_tombstones):
        out = out.unionByName(table.select("vault_id"))
    out = out.distinct()
    for name, (table, count) in parts.items():
        out = out.join(table.groupBy("vault_id").agg(count.alias(name)), ["vault_id"], "left")
    counts = out.select("vault_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in parts])
    run = store.begin()
    run.write("sync_counts", counts)
    run.commit()
    return store.read("sync_counts", counts.schema)


def sync_run(spark: SparkSession, root: str) -> DataFrame:
    """One full sync of every vault from the landed tables into a new state store."""
    return sync(spark, root, fresh_store(spark, "sync"))


def sync_rerun_counts(spark: SparkSession, root: str) -> DataFrame:
    """What a second sync over the state of a first one still does, per vault.

    ``n_completions`` and ``n_recreated`` (notes created for a task id that a live note
    already declared) show repeated work and must be 0.
    """
    store = fresh_store(spark, "sync")
    sync(spark, root, store)
    live = store.read("notes", schemas.NOTES).select("vault_id", F.trim("ids").alias("id"))
    counts = sync(spark, root, store)
    created = store.read("create_plan", schemas.CREATE_PLAN).filter(F.col("status") == "ok")
    again = created.join(live, ["vault_id", "id"], "left_semi").groupBy("vault_id").agg(F.count(F.lit(1)).alias("n_recreated"))
    return counts.join(again, ["vault_id"], "left").select(
        "vault_id", "n_completions", "n_tasks", F.coalesce("n_recreated", F.lit(0)).cast("bigint").alias("n_recreated"), "n_created", "n_renamed", "n_in_archive"
    )


def sync_edited_vaults(spark: SparkSession, root: str) -> DataFrame:
    """Sync, take in what users did to their files, sync again two days later, and report per
    edited vault whether the second run respected it.

    ``n_written`` and ``n_deleted`` count the users' edits.  The others must be 0: ``n_lost``
    written files whose text is nowhere any more, ``n_recreated`` notes made anew for a task
    whose note users deleted, ``n_stale`` documents whose catalogue or links are out of date.
    """
    t = Tables(spark, root)
    store = fresh_store(spark, "sync")
    sync(spark, root, store)
    edited = edits.edited_files(t.note_files, t.vault_edits)
    sync(spark, root, store, now=AFTER_EDITS, files=edited)
    return edit_report(store, t.note_files, t.vault_edits)


def edit_report(store: RunStore, files: DataFrame, user_edits: DataFrame) -> DataFrame:
    """The counts of ``sync_edited_vaults`` from the state a sync left, the scan before the edits and the edits."""
    get = lambda name: store.read(name, schemas.STATE[name])
    digest = F.xxhash64("text").alias("digest")
    written = user_edits.filter("text IS NOT NULL")
    held = get("docs").select("vault_id", digest).unionByName(get("cold_docs").select("vault_id", digest))
    lost = written.filter(F.col("path") != retention.INDEX_NOTE).select("vault_id", digest).join(held, ["vault_id", "digest"], "left_anti")
    deleted = user_edits.filter("text IS NULL").select("vault_id", "path")
    declared = mining.note_task_ids(mining.scan_notes(files)).join(deleted, ["vault_id", "path"], "left_semi").select("vault_id", F.explode("ids").alias("id"))
    created = get("create_plan").filter("status = 'ok'").select("vault_id", "id").join(declared, ["vault_id", "id"], "left_semi")
    rows = F.count(F.lit(1))
    parts = {
        "n_written": (written, rows), "n_deleted": (deleted, rows), "n_lost": (lost, rows), "n_recreated": (created, rows),
        "n_stale": (stale_documents(get("docs"), get("notes"), get("outlinks")), rows),
    }
    out = user_edits.select("vault_id").distinct()
    for name, (table, count) in parts.items():
        out = out.join(table.groupBy("vault_id").agg(count.alias(name)), ["vault_id"], "left")
    return out.select("vault_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in parts])


def stale_documents(docs: DataFrame, notes: DataFrame, outlinks: DataFrame) -> DataFrame:
    """``(vault_id, path)`` whose rows in the catalogue or link table differ from a fresh scan of ``docs``."""
    catalog, fresh = mined_tables(docs)
    rows = lambda table, path: table.groupBy("vault_id", F.col(path).alias("path")).agg(
        F.sort_array(F.collect_list(F.xxhash64(*[c for c in sorted(table.columns) if c != "vault_id"]))).alias("rows")
    )
    differ = []
    for stored, scanned, path in ((notes, catalog, "path"), (outlinks, fresh, "file")):
        both = rows(stored, path).join(rows(scanned, path).withColumnRenamed("rows", "now"), ["vault_id", "path"], "full")
        differ.append(both.filter(~F.col("rows").eqNullSafe(F.col("now"))).select("vault_id", "path"))
    return differ[0].unionByName(differ[1]).distinct()
