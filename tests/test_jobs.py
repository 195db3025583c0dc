"""Properties of the stateful jobs: idempotence, round trips and vault isolation."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.compare import rows, spark_rows
from tests.conftest import data_dir
from vaultweave import schemas
from vaultweave.operators import mining
from vaultweave.plans import notes, sync, vault
from vaultweave.plans.tasks import backfill_into, fresh_store, ingest_completions, ingest_into
from vaultweave.sources.files import export_documents, scan_documents
from vaultweave.sources.tables import Tables

SMALL = "sf0.001"


def test_ingest_twice_changes_nothing(spark):
    t = Tables(spark, data_dir(SMALL))
    store = fresh_store(spark, "test-ingest")
    first = ingest_into(store, t.task_completions, t.task_payloads)
    n1 = first.count()
    second = ingest_into(store, t.task_completions, t.task_payloads)
    assert second.count() == n1
    assert second.select("vault_id", "uid").distinct().count() == n1


@pytest.mark.parametrize("offset", [-300, 0, 330])
def test_reruns_add_nothing_at_any_offset(spark, offset):
    t = Tables(spark, data_dir(SMALL))
    store = fresh_store(spark, "test-offset")
    n = ingest_into(store, t.task_completions, t.task_payloads, offset_minutes=offset).count()
    for _ in range(3):
        again = ingest_into(store, t.task_completions, t.task_payloads, offset_minutes=offset)
    assert again.count() == n == again.select("vault_id", "uid").distinct().count()


ZONED = [  # made-up completions around changes of the clock: vault, id, UTC time, local time
    (1, "a", "2024-03-31T00:59:59Z", "2024-03-31 01:59:59"),
    (1, "b", "2024-03-31T01:00:00.5Z", "2024-03-31 03:00:00"),
    (1, "c", "2024-10-27T00:30:00Z", "2024-10-27 02:30:00"),
    (1, "d", "2024-10-27T01:30:00Z", "2024-10-27 02:30:00"),
    (2, "e", "2024-11-03T05:30:00Z", "2024-11-03 01:30:00"),
    (2, "f", "2024-11-03T06:30:00Z", "2024-11-03 01:30:00"),
    (3, "g", "2024-01-01T00:00:00Z", "2024-01-01 05:45:00"),
    (4, "h", "2024-01-01T00:00:00Z", "2024-01-01 05:30:00"),
    (5, "i", "2024-01-01T00:00:00Z", "2024-01-01 05:30:00"),
    (6, "j", "2024-01-01T00:00:00Z", "2024-01-01 05:30:00"),
]


def test_completions_on_each_vaults_clock(spark):
    zones = [(1, "Europe/Berlin", None), (2, "America/New_York", None), (3, "Asia/Kathmandu", None), (4, None, None), (5, "europe/berlin", None)]
    settings = spark.createDataFrame(zones, schemas.VAULT_SETTINGS)
    feed = spark.createDataFrame([(v, i, "t", utc, None) for v, i, utc, _ in ZONED], schemas.TASK_COMPLETIONS)
    task = ["t", "Title", None, "2024-07-01T00:00:00Z", None, "", None, False, 1, ""]
    payloads = spark.createDataFrame([(v, *task) for v in range(1, 7)], schemas.TASK_PAYLOADS)
    store = fresh_store(spark, "test-zones")
    want = sorted((v, i, local) for v, i, _, local in ZONED)
    for part in (feed.filter("id <= 'c'"), feed, feed):
        got = ingest_into(store, part, payloads, settings=settings)
    assert sorted((r.vault_id, r.uid, str(r.completed_at)) for r in got.collect()) == want
    created = {r.vault_id: str(r.created_at) for r in got.collect()}
    assert created[1] == "2024-07-01 02:00:00" and created[2] == "2024-06-30 20:00:00" and created[6] == "2024-07-01 05:30:00"


def test_uncommitted_run_is_ignored(spark):
    t = Tables(spark, data_dir(SMALL))
    store = fresh_store(spark, "test-partial")
    clean = ingest_into(fresh_store(spark, "test-clean"), t.task_completions, t.task_payloads)
    broken = store.begin()
    clean.limit(5).write.parquet(store.data_path("completed_tasks_history", broken.run_id))
    assert store.read("completed_tasks_history", clean.schema).count() == 0
    resumed = ingest_into(store, t.task_completions, t.task_payloads)
    assert rows(spark_rows(resumed.drop("load_timestamp"))) == rows(spark_rows(clean.drop("load_timestamp")))


def test_second_sync_repeats_no_work(spark):
    """The state kept step by step equals a full scan of the final documents, and a
    second run over it rewrites no document."""
    root = data_dir(SMALL)
    store = fresh_store(spark, "test-sync")
    first = sync.sync(spark, root, store)
    assert first.agg(F.sum("n_created")).first()[0] > 0
    get = lambda name: store.read(name, schemas.STATE[name])
    scanned = mining.scan_notes(get("docs"))
    columns = schemas.NOTES.fieldNames()
    full = mining.note_catalog(mining.mine_notes(scanned))
    assert rows(spark_rows(get("notes").select(columns))) == rows(spark_rows(full.select(columns)))
    columns = schemas.OUTLINKS.fieldNames()
    assert rows(spark_rows(get("outlinks").select(columns))) == rows(spark_rows(mining.note_outlinks(scanned).select(columns)))
    assert get("docs").groupBy("vault_id", "path").count().filter("count > 1").isEmpty()
    held = store.version("docs")
    second = sync.sync(spark, root, store)
    totals = second.agg(F.sum("n_created").alias("c"), F.sum("n_renamed").alias("r"), F.sum("n_completions").alias("n")).first()
    assert (totals["c"], totals["r"], totals["n"]) == (0, 0, 0)
    assert store.version("docs") == held


def test_export_then_scan_round_trips(spark):
    long_name = "x" * 300 + " ü.md"  # made-up name longer than a file system allows
    extra = spark.createDataFrame([(7, f"deep/{long_name}", "body\r\n", None, None)], Tables(spark, data_dir(SMALL)).note_files.schema)
    files = Tables(spark, data_dir(SMALL)).note_files.unionByName(extra)
    out = tempfile.mkdtemp(prefix="export-")
    written = export_documents(files, out)
    again = export_documents(files, out)
    assert written.count() == again.count() == files.filter(F.col("text").isNotNull()).count()
    back = scan_documents(spark, out).select("vault_id", "path", "text")
    src = files.filter(F.col("text").isNotNull()).join(written.select("vault_id", "path"), ["vault_id", "path"], "left_semi")
    assert rows(spark_rows(back)) == rows(spark_rows(src.select("vault_id", "path", "text")))
    sizes = written.join(src, ["vault_id", "path"]).filter(F.col("n_bytes") != F.octet_length("text"))
    assert sizes.count() == 0
    assert not any(p.endswith(".partial") for _, _, fs in os.walk(out) for p in fs)


def test_vaults_do_not_affect_each_other(spark):
    root = data_dir("sf0.01")
    one = 1000003
    sub = tempfile.mkdtemp(prefix="one-vault-")
    t = Tables(spark, root)
    for name in ("note_files", "note_dirs", "cold_notes", "archive_log", "prior_notes", "prior_tombstones", "task_payloads", "task_completions"):
        getattr(t, name).filter(F.col("vault_id") == one).write.parquet(f"{sub}/{name}.parquet")
    for job in (vault.archive_candidates, vault.restore_candidates, notes.plan_note_creation, notes.plan_note_renames):
        whole = job(spark, root).filter(F.col("vault_id") == one)
        alone = job(spark, sub)
        assert rows(spark_rows(alone)) == rows(spark_rows(whole)), job.__name__


def test_json_feeds_round_trip(spark):
    from vaultweave.sources.feeds import read_task_feed, write_completion_pages

    t = Tables(spark, data_dir(SMALL))
    out = tempfile.mkdtemp(prefix="feed-")
    write_completion_pages(t.task_completions, f"{out}/completions", page_size=50)
    back = read_task_feed(spark, f"{out}/completions", "completions", landed_at="2024-06-01 00:00:00")
    cols = ["vault_id", "id", "task_id", "completed_at"]
    assert rows(spark_rows(back.select(*cols))) == rows(spark_rows(t.task_completions.select(*cols)))
    t.task_payloads.write.json(f"{out}/tasks")
    tasks = read_task_feed(spark, f"{out}/tasks", "tasks")
    assert rows(spark_rows(tasks)) == rows(spark_rows(t.task_payloads))


def test_folder_scan_lists_empty_and_dotted_folders(spark):
    from vaultweave.operators import mining
    from vaultweave.sources.files import scan_folders

    out = tempfile.mkdtemp(prefix="folders-")
    for rel in ("3/+ journal", "3/.trash", "3/a.b/c", "3/work/empty"):
        os.makedirs(os.path.join(out, rel))
    got = sorted((r["vault_id"], r["path"]) for r in scan_folders(spark, out).collect())
    assert got == [(3, "+ journal"), (3, ".trash"), (3, "a.b"), (3, "a.b/c"), (3, "work"), (3, "work/empty")]
    cat = sorted(r["folder"] for r in mining.folder_catalog(scan_folders(spark, out)).collect())
    assert cat == ["empty", "journal", "work"]


def test_results_do_not_depend_on_partitioning(spark):
    root = data_dir(SMALL)
    jobs = (vault.link_degrees, vault.archive_index, notes.render_new_notes, vault.link_components)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append([rows(spark_rows(job(spark, root))) for job in jobs])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_backfill_takes_late_and_retried_completions(spark):
    """A first run that knew few tasks and few completions, then a backfill: the history of one full ingest."""
    t = Tables(spark, data_dir("sf0.001"))
    late = F.lit("2023-09-01 00:00:00").cast("timestamp_ntz")
    store = fresh_store(spark, "test-backfill")
    ingest_into(store, t.task_completions.filter(F.col("landed_at") < late), t.task_payloads.filter("not is_completed"))
    for _ in range(2):
        found = spark_rows(backfill_into(store, t.task_completions, t.task_payloads))
        assert rows(found) == rows(spark_rows(ingest_completions(spark, data_dir("sf0.001"))))
    keys = lambda df, name: {(r[0], r[1]) for r in df.select("vault_id", name).collect()}
    aside = store.read("completion_quarantine", schemas.QUARANTINE)
    everything = keys(t.task_completions, "id")
    assert keys(aside, "id") == everything - set(zip(found.vault_id, found.uid)) and aside.count() == len(keys(aside, "id"))
