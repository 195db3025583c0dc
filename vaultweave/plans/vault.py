"""Jobs over the note vaults: scan, catalogue, link graph and retention.

Each public function takes ``(spark, root)``, where ``root`` is the folder
holding the landed tables, and returns a lazy DataFrame.  Jobs that keep state
write it under the session's shared folder before returning what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultweave import INDEX_NOTE, NOW, schemas
from vaultweave.operators import links, mining, reconcile, retention
from vaultweave.operators.common import materialize, ordered_list
from vaultweave.session import shared_dir
from vaultweave.sources.files import export_documents, scan_documents
from vaultweave.sources.state import RunStore, new_run_id
from vaultweave.sources.tables import Tables


class Vault:
    """The derived views of one set of landed tables, built once per job.

    Mined notes are stored for jobs that read them in several branches; a job with a
    single branch says so with ``one_branch`` and mines as it reads, and one that only
    follows links says ``links_only`` and stores nothing else."""

    def __init__(self, spark: SparkSession, root: str, now: str = NOW, one_branch: bool = False, links_only: bool = False):
        self.spark = spark
        self.one_branch = one_branch
        self.links_only = links_only
        self.t = Tables(spark, root)
        self.now = now
        self._cache: dict[str, DataFrame] = {}

    def _get(self, name: str, build) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    @property
    def notes(self) -> DataFrame:
        return self._get("notes", lambda: mining.scan_notes(self.t.note_files))

    @property
    def mined(self) -> DataFrame:
        """Ids, tags and links of each note."""
        mined = mining.mine_notes(self.notes)
        if self.links_only:
            mined = mined.select("vault_id", "path", "links")
        return self._get("mined", lambda: mined if self.one_branch else materialize(mined))

    @property
    def catalog(self) -> DataFrame:
        return self._get("catalog", lambda: mining.note_catalog(self.mined))

    @property
    def link_lists(self) -> DataFrame:
        return self._get("link_lists", lambda: links.note_link_lists(self.mined))

    @property
    def outlinks(self) -> DataFrame:
        return self._get("outlinks", lambda: links.outlinks_from_lists(self.link_lists))

    @property
    def edges(self) -> DataFrame:
        return self._get("edges", lambda: links.edges_from_lists(self.link_lists))

    @property
    def degrees(self) -> DataFrame:
        return self._get("degrees", lambda: links.degrees_from_lists(self.link_lists))

    @property
    def orphans(self) -> DataFrame:
        return self._get("orphans", lambda: links.orphan_notes(self.degrees))

    @property
    def idle(self) -> DataFrame:
        return self._get("idle", lambda: retention.idle_report(self.orphans, self.catalog, self.now))

    @property
    def to_archive(self) -> DataFrame:
        return self._get("to_archive", lambda: materialize(retention.archive_candidates(self.idle, self.now)))

    @property
    def to_restore(self) -> DataFrame:
        return self._get("to_restore", lambda: materialize(retention.restore_candidates(self.edges, self.t.archive_log)))

    @property
    def tiers(self) -> tuple[DataFrame, DataFrame]:
        if "tiers" not in self._cache:
            self._cache["tiers"] = retention.apply_tiering(
                self.t.note_files, self.t.cold_notes, self.to_archive, self.to_restore, self.now
            )
        return self._cache["tiers"]

    @property
    def deletions(self) -> DataFrame:
        return self._get("deletions", lambda: mining.detect_deletions(self.t.prior_notes, self.catalog))

    @property
    def tombstones(self) -> DataFrame:
        return self._get("tombstones", lambda: mining.merge_tombstones(self.deletions, self.t.prior_tombstones))


def _store(spark: SparkSession, name: str) -> RunStore:
    """A new, empty state store for one run of a job."""
    return RunStore(spark, f"{shared_dir(spark)}/{name}/{new_run_id()}")


# ---- scan and catalogue -------------------------------------------------------


def scan_note_files(spark: SparkSession, root: str) -> DataFrame:
    """Files that count as notes, with text read as the scan reads it."""
    return Vault(spark, root).notes


def note_task_ids(spark: SparkSession, root: str) -> DataFrame:
    """Task ids each note declares."""
    return mining.note_task_ids(Vault(spark, root).notes)


def note_tags(spark: SparkSession, root: str) -> DataFrame:
    """Tags of each note, every word of each tag line."""
    return mining.note_tags(Vault(spark, root).notes)


def note_outlinks(spark: SparkSession, root: str) -> DataFrame:
    """Every wiki-link occurrence, a null row for a note without links."""
    return Vault(spark, root, one_branch=True).outlinks


def note_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The note catalogue, one row per (note, task id)."""
    return Vault(spark, root, one_branch=True).catalog


def marked_notes(spark: SparkSession, root: str) -> DataFrame:
    """Notes carrying the task marker tag."""
    return mining.marked_notes(Vault(spark, root).notes).select("vault_id", "path")


def folder_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Each vault's note folders by the name labels match."""
    return mining.folder_catalog(Tables(spark, root).note_dirs)


def mine_vault_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Write the note catalogue, link table and folder table of one scan together,
    then return the committed catalogue."""
    v = Vault(spark, root)
    store = _store(spark, "snapshot")
    run = store.begin()
    run.write("notes", v.catalog)
    run.write("outlinks", v.outlinks)
    run.write("vault_folders", mining.folder_catalog(v.t.note_dirs))
    run.commit()
    return store.read("notes", schemas.NOTES)


def detect_deleted_notes(spark: SparkSession, root: str) -> DataFrame:
    """Previous catalogue rows whose task id no current note declares."""
    return Vault(spark, root, one_branch=True).deletions


def merge_tombstones(spark: SparkSession, root: str) -> DataFrame:
    """New deletions merged into the old tombstones."""
    return Vault(spark, root, one_branch=True).tombstones


def track_deleted_notes(spark: SparkSession, root: str) -> DataFrame:
    """Detect deletions against the previous catalogue, merge them into the
    tombstones and write the tombstone table as a new run."""
    v = Vault(spark, root)
    store = _store(spark, "tombstones")
    run = store.begin()
    run.write("deleted_notes", v.tombstones)
    run.commit()
    return store.read("deleted_notes", schemas.NOTES)


# ---- link graph -----------------------------------------------------------------


def link_edges(spark: SparkSession, root: str) -> DataFrame:
    """Distinct source-target edges with the source's name."""
    return Vault(spark, root, one_branch=True).edges


def link_degrees(spark: SparkSession, root: str) -> DataFrame:
    """Out- and in-degree of every note."""
    return Vault(spark, root, links_only=True).degrees


def orphan_notes(spark: SparkSession, root: str) -> DataFrame:
    """Notes with no links either way."""
    return Vault(spark, root, links_only=True).orphans


def unlinked_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Notes that mention the name of a note without links, which could link to it."""
    v = Vault(spark, root)
    return links.unlinked_mentions(v.orphans, v.notes)


def relink_renamed_notes(docs: DataFrame, renames: DataFrame) -> DataFrame:
    """Let the links in ``docs`` follow ``renames`` (``vault_id, path, new_path``), write the
    renamed and relinked document table, and return the notes whose text changed."""
    spark = docs.sparkSession
    changed = materialize(links.relink(docs, mining.scan_notes(docs), renames))
    same = docs.select(*retention.DOC_COLUMNS).join(changed.select("vault_id", "path"), ["vault_id", "path"], "left_anti")
    run = _store(spark, "relink").begin()
    run.write("docs", reconcile.move_paths(same.unionByName(changed.drop("n_links")), renames))
    run.commit()
    return reconcile.move_paths(changed, renames).select("vault_id", "path", "text", "n_links")


def backlinks(spark: SparkSession, root: str) -> DataFrame:
    """Sorted linking files of every linked note."""
    v = Vault(spark, root)
    return links.backlinks(v.edges, v.notes)


def dangling_links(spark: SparkSession, root: str) -> DataFrame:
    """Link targets naming no live or archived note."""
    v = Vault(spark, root)
    return links.dangling_links(v.outlinks, v.notes, v.t.cold_notes)


def approx_link_target_counts(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct link targets per vault."""
    return links.approx_link_target_counts(Vault(spark, root, one_branch=True).outlinks)


def tag_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Notes and uses per tag and vault."""
    tags = mining.note_tags(Vault(spark, root).notes)
    per_note = tags.select("vault_id", "path", F.explode("tags").alias("tag")).filter(F.col("tag") != "")
    return per_note.groupBy("vault_id", "tag").agg(
        F.count_distinct("path").alias("n_notes"), F.count(F.lit(1)).alias("n_uses")
    )


def duplicate_task_notes(spark: SparkSession, root: str) -> DataFrame:
    """Task ids claimed by two or more live notes."""
    cat = Vault(spark, root).catalog
    claimed = cat.filter(F.col("ids").isNotNull() & (F.col("ids") != "")).select("vault_id", F.col("ids").alias("task_id"), "path").distinct()
    multi = claimed.groupBy("vault_id", "task_id").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= 2)
    lists = ordered_list(
        claimed.join(multi.select("vault_id", "task_id"), ["vault_id", "task_id"], "left_semi"), ["vault_id", "task_id"], "path", "path", "paths"
    )
    return lists.select("vault_id", "task_id", "paths", F.size("paths").cast("bigint").alias("n"))


# ---- retention ------------------------------------------------------------------


def idle_orphan_report(spark: SparkSession, root: str) -> DataFrame:
    """Whole idle days of every orphan note, per task id."""
    return Vault(spark, root).idle


def archive_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Orphans idle for more than 60 days, stamped for archiving."""
    return Vault(spark, root).to_archive


def restore_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Archived notes linked again from a live note other than the index."""
    return Vault(spark, root, one_branch=True).to_restore


def apply_tiering(spark: SparkSession, root: str) -> DataFrame:
    """Both tiers after archiving and restoring, one row per document."""
    hot, cold = Vault(spark, root).tiers
    return hot.withColumn("tier", F.lit("hot")).unionByName(cold.withColumn("tier", F.lit("cold"))).select(
        "vault_id", "tier", "path", "text", "ctime", "mtime"
    )


def merge_archive_log(spark: SparkSession, root: str) -> DataFrame:
    """The archive log after this run's archivals and restores."""
    v = Vault(spark, root)
    return retention.merge_archive_log(v.t.archive_log, v.to_archive, v.tiers[1])


def archive_index(spark: SparkSession, root: str) -> DataFrame:
    """The rebuilt archive index note of each vault."""
    return retention.archive_index(Vault(spark, root).tiers[1])


def archive_idle_notes(spark: SparkSession, root: str) -> DataFrame:
    """Archive idle orphans: move them to the cold tier, write the new archive log,
    rewrite the index note and tombstone the ids that left with them, all as one
    committed run.  Returns the log."""
    v = Vault(spark, root)
    no_restores = spark.createDataFrame([], "vault_id long, file string")
    hot, cold = retention.apply_tiering(v.t.note_files, v.t.cold_notes, v.to_archive, no_restores, v.now)
    log = retention.merge_archive_log(v.t.archive_log, v.to_archive, cold)
    index = retention.archive_index(cold)
    docs = hot.filter(F.col("path") != INDEX_NOTE).unionByName(
        index.join(hot.select("vault_id", "path", "ctime"), ["vault_id", "path"], "left").select(
            "vault_id", "path", "text", F.coalesce("ctime", F.lit(v.now).cast("timestamp_ntz")).alias("ctime"),
            F.lit(v.now).cast("timestamp_ntz").alias("mtime"),
        )
    )
    live = v.catalog.join(v.to_archive.select("vault_id", F.col("file").alias("path")), ["vault_id", "path"], "left_anti")
    gone = mining.detect_deletions(v.catalog.unionByName(v.t.prior_notes.select(*v.catalog.columns)), live)
    store = _store(spark, "archive")
    run = store.begin()
    run.write("deleted_notes", mining.merge_tombstones(gone, v.t.prior_tombstones))
    run.write("cold_docs", cold)
    run.write("archived_notes", log)
    run.write("docs", docs)
    run.commit()
    return store.read("archived_notes", schemas.ARCHIVE_LOG)


def restore_linked_notes(spark: SparkSession, root: str) -> DataFrame:
    """Bring linked archived notes back, drop them from the cold tier and the log,
    rewrite the index note, and return the restored documents."""
    v = Vault(spark, root)
    back = retention.restored_documents(v.t.cold_notes, v.t.note_files, v.to_restore, v.now)
    cold = retention.latest_cold(v.t.cold_notes).join(back.select("vault_id", "path"), ["vault_id", "path"], "left_anti")
    log = v.t.archive_log.join(back.select("vault_id", F.col("path").alias("file")), ["vault_id", "file"], "left_anti")
    index = retention.archive_index(cold)
    docs = (
        v.t.note_files.select(*retention.DOC_COLUMNS)
        .filter(F.col("path") != INDEX_NOTE)
        .unionByName(back)
        .unionByName(index.select("vault_id", "path", "text", F.lit(v.now).cast("timestamp_ntz").alias("ctime"), F.lit(v.now).cast("timestamp_ntz").alias("mtime")))
    )
    store = _store(spark, "restore")
    run = store.begin()
    run.write("restored", back)
    run.write("cold_docs", cold)
    run.write("archived_notes", log)
    run.write("docs", docs)
    run.commit()
    return store.read("restored", schemas.DOCS)


def stale_index_entries(spark: SparkSession, root: str) -> DataFrame:
    """Entries of each vault's current index note that are stale or missing."""
    v = Vault(spark, root)
    index_links = mining.note_outlinks(v.notes.filter(F.col("path") == INDEX_NOTE))
    return retention.stale_index_entries(index_links, v.t.cold_notes)


def cold_path_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Archived notes whose path a live file occupies again."""
    t = Tables(spark, root)
    return retention.cold_path_conflicts(t.note_files, t.cold_notes)


def changed_notes(spark: SparkSession, root: str) -> DataFrame:
    """Notes added, edited or removed since the last run's catalogue."""
    t = Tables(spark, root)
    return mining.changed_notes(mining.scan_notes(t.note_files), t.prior_notes)


def export_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Write every document as a file, scan the files, and return what the scan read."""
    folder = f"{shared_dir(spark)}/export/{new_run_id()}"
    export_documents(Tables(spark, root).note_files, folder)
    return scan_documents(spark, folder).select("vault_id", "path", "text")


def export_notes(spark: SparkSession, root: str) -> DataFrame:
    """Write every document of the vault table as a file under a new export folder
    and return what was written."""
    return export_documents(Tables(spark, root).note_files, f"{shared_dir(spark)}/export/{new_run_id()}")


def link_components(spark: SparkSession, root: str) -> DataFrame:
    """Connected clusters of notes in the undirected link graph."""
    v = Vault(spark, root)
    return links.link_components(v.edges, v.notes)


def archive_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Orphan notes that will become archivable, and from which day."""
    v = Vault(spark, root)
    return retention.archive_forecast(v.idle, v.now)
