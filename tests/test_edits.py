"""What users do between two runs, on small vaults with answers worked out by hand."""

import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from tests.small import day, note, tables, task
from vaultweave import schemas
from vaultweave.operators import mining, moved, reconcile
from vaultweave.plans import edits as jobs
from vaultweave.plans import erase, sync
from vaultweave.plans.tasks import fresh_store, merge_changes_into
from vaultweave.sources.files import export_documents, rescan_documents
from vaultweave.sources.state import buckets_of

NOTES = [
    note(1, "a/Old name.md", 'taskid: "1"\nfirst text'),
    note(1, "a/Idle.md", "nobody links here"),
    note(1, "a/Hub.md", "[[New name]] [[Kept]] [[Doomed]]"),
    note(1, "a/Kept.md", "kept"),
    note(1, "a/Doomed.md", 'taskid: "9"'),
    note(2, "Other.md", "[[Other]]"),
]
TASKS = [task(1, "1", "New name", created="2024-02-01T00:00:00Z"), task(1, "9", "Doomed"), task(1, "5", "fresh start")]


def state(store, name):
    return store.read(name, schemas.STATE[name])


def texts(store, name="docs"):
    return {(r.vault_id, r.path): r.text for r in state(store, name).collect()}


def test_second_sync_works_on_the_vaults_as_they_are_now(spark):
    root = tables(spark, note_files=NOTES, task_payloads=TASKS, note_dirs=[(1, "todoist"), (1, "a")])
    store = fresh_store(spark, "test-edits")
    sync.sync(spark, root, store)
    first = texts(store)
    assert set(first) == {(1, p) for p in ("a/New name.md", "a/Hub.md", "a/Kept.md", "a/Doomed.md", "todoist/Fresh Start.md", "Archived Notes.md")} | {(2, "Other.md")}
    assert set(texts(store, "cold_docs")) == {(1, "a/Idle.md")}

    # Users still see the files under their old paths.
    later = [
        note(1, "a/Old name.md", 'taskid: "1"\nsecond text', "2024-06-02"), note(1, "a/Idle.md", "taken up again", "2024-06-02"),
        NOTES[2], NOTES[3], note(1, "a/Added.md", "#new\n[[Kept]]", "2024-06-02"), NOTES[5],
    ]
    scan = spark.createDataFrame(later, schemas.DOCS)
    dirs = spark.createDataFrame([(1, "todoist"), (1, "a"), (1, "b")], schemas.DIRS)
    others = set(store.paths("docs", buckets_of(scan.filter("vault_id = 2"))))
    sync.sync(spark, root, store, now=sync.AFTER_EDITS, files=scan, dirs=dirs)
    second = texts(store)
    assert second[(1, "a/New name.md")].endswith("second text") and second[(1, "a/Idle.md")] == "taken up again"
    assert set(second) == set(first) - {(1, "a/Doomed.md"), (1, "Archived Notes.md")} | {(1, "a/Added.md"), (1, "a/Idle.md")}
    assert texts(store, "cold_docs") == {} and state(store, "archived_notes").isEmpty()
    assert [r.ids for r in state(store, "deleted_notes").filter("path = 'a/Doomed.md'").collect()] == ["9"]
    assert {r.folder for r in state(store, "vault_folders").collect()} == {"todoist", "a", "b"}
    assert [r.tags for r in state(store, "notes").filter("path = 'a/Added.md'").collect()] == [["new"]]
    assert sync.stale_documents(state(store, "docs"), state(store, "notes"), state(store, "outlinks")).isEmpty()
    assert others <= set(store.paths("docs"))  # vault 2 kept its files

    # Once the sync's changes are carried out in the vaults, the scan shows them and nothing is left to do.
    carried_out = state(store, "docs").withColumn("mtime", F.col("mtime") + F.expr("INTERVAL 1 SECOND"))
    sync.sync(spark, root, store, now=sync.AFTER_EDITS, files=spark.createDataFrame(carried_out.collect(), schemas.DOCS), dirs=dirs)
    assert texts(store) == second and state(store, "moves").isEmpty()


def test_erased_vaults_leave_the_state_of_a_sync(spark):
    done = lambda v: (v, f"{v}-c", "1", "2024-01-05T10:00:00Z", day("2024-01-05"))
    both = [note(v, p, text) for v in (1, 2) for p, text in (("Hub.md", "[[Kept]]"), ("Kept.md", 'taskid: "1"'), ("Idle.md", "alone"))]
    root = tables(spark, note_files=both, task_payloads=[task(v, k, f"t{k}") for v in (1, 2) for k in "12"], task_completions=[done(1), done(2), (1, "x", "none", "2024-01-05T10:00:00Z", day("2024-01-05"))])
    store = fresh_store(spark, "test-erase-sync")
    sync.sync(spark, root, store)
    rows = lambda: {name: sorted(map(str, store.read(name, store.schema(name)).filter("vault_id = 2").collect())) for name in store.tables() if store.schema(name).names}
    before = rows()
    assert before["docs"] and before["completed_tasks_history"] and before["archived_notes"] and before["linked_names"]
    assert erase.erase_vaults(store, spark.createDataFrame([(1,)], "vault_id long")) == []
    assert rows() == before
    for name in before:
        every = spark.read.schema("vault_id long").option("recursiveFileLookup", "true").parquet(f"{store.root}/{name}")
        assert every.filter("vault_id = 1").isEmpty(), name


def test_user_text_wins_over_planned_notes(spark):
    root = tables(
        spark, note_files=NOTES, task_payloads=TASKS, note_dirs=[(1, "todoist")],
        vault_edits=[
            (1, "a/Old name.md", 'taskid: "1"\nedited', day("2024-06-02")), (1, "todoist/Fresh Start.md", "my own", day("2024-06-02")),
            (1, "a/Kept.md", None, day("2024-06-02")), (1, "a/Never there.md", None, day("2024-06-02")), (1, "img.png", "", day("2024-06-02")),
        ],
    )
    got = {(r.vault_id, r.path): (r.text, str(r.ctime)[:10], str(r.mtime)[:10]) for r in jobs.merge_vault_edits(spark, root).collect()}
    assert got[(1, "a/New name.md")] == ('taskid: "1"\nedited', "2024-01-01", "2024-06-02")
    assert got[(1, "todoist/Fresh Start.md")] == ("my own", "2024-06-02", "2024-06-02") and got[(1, "img.png")][0] == ""
    assert set(got) == {(1, p) for p in ("a/New name.md", "todoist/Fresh Start.md", "img.png", "a/Idle.md", "a/Hub.md", "a/Doomed.md")} | {(2, "Other.md")}


def test_link_counts_follow_edits(spark):
    files = [note(1, "A.md", "[[B]] [[B]] [[C]]"), note(1, "B.md", "[[A]]"), note(1, "x/B.md", ""), note(2, "B.md", "[[B]]")]
    store = fresh_store(spark, "test-counts")
    counts = lambda df: {(r.vault_id, r.file): (r.outlink_cnt, r.inlink_cnt) for r in df.collect()}
    assert counts(jobs.start_link_counts(store, spark.createDataFrame(files, schemas.DOCS))) == {(1, "A.md"): (2, 1), (1, "B.md"): (1, 1), (1, "x/B.md"): (0, 1), (2, "B.md"): (1, 1)}
    changed = spark.createDataFrame([(1, "A.md", "[[A]]"), (1, "B.md", None), (1, "C.md", "[[Gone]] [[A]]"), (1, "no.txt", "[[A]]")], "vault_id long, path string, text string")
    for _ in range(2):
        assert counts(jobs.change_link_counts(store, changed)) == {(1, "A.md"): (1, 2), (1, "x/B.md"): (0, 0), (1, "C.md"): (2, 0), (2, "B.md"): (1, 1)}
    back = spark.createDataFrame([(1, "D.md", "[[C]] [[A]]")], "vault_id long, path string, text string")
    assert counts(jobs.change_link_counts(store, back))[(1, "C.md")] == (2, 1)


def test_moved_notes_are_paired_once(spark):
    """Made-up moves with small edits, copies, and a note that is a good match of two."""
    words = [f"w{i}" for i in range(60)]
    body, other = " ".join(words), " ".join(reversed(words))
    edited = body.replace("w30", "changed")
    old = [note(1, "a.md", body), note(1, "b.md", edited), note(1, "c.md", other), note(1, "d.md", other), note(2, "a.md", body), note(1, "t.md", "taskid: 4\n" + body), note(1, "s.md", "two words")]
    new = [note(1, "x.md", body + " more"), note(1, "y.md", other), note(1, "z.md", other), note(1, "q.md", other), note(1, "s2.md", "two words"), note(1, "u.md", "quite another text here")]
    frame = lambda rows: spark.createDataFrame(rows, schemas.DOCS)
    got = {(r.vault_id, r.old_path): (r.new_path, round(r.similarity, 4)) for r in moved.match_moved_notes(frame(old), frame(new)).collect()}
    assert got == {(1, "a.md"): ("x.md", round(58 / 59, 4)), (1, "c.md"): ("q.md", 1.0), (1, "d.md"): ("y.md", 1.0)}
    assert moved.match_moved_notes(frame(old).limit(0), frame(new)).isEmpty()


def test_labels_get_their_nearest_folder(spark):
    labels = spark.createDataFrame([(1, "Work"), (1, "jurnal"), (1, "zzz"), (2, "alone")], "vault_id long, label string")
    folders = mining.folder_catalog(spark.createDataFrame([(1, "work"), (1, "+ journal"), (1, "a/journal"), (1, "bcd"), (1, "abc")], schemas.DIRS))
    for chunk in (1000, 1):
        got = {(r.vault_id, r.label): (r.folder, r.distance) for r in reconcile.suggest_folders(labels, folders, chunk).collect()}
        assert got == {(1, "Work"): ("work", 0), (1, "jurnal"): ("journal", 1), (1, "zzz"): ("abc", 3), (2, "alone"): (None, None)}


CHANGES = [  # title, deleted, day of the change, day it landed
    ("1", "First", False, 2, 9), ("1", "first", False, 4, 5), ("1", "first", False, 6, 6), ("1", "first", False, 6, 6),
    ("2", "Gone", True, 3, 3), ("3", "Back", True, 3, 3), ("3", "Back", False, 5, 5), ("4", "New here", False, 3, 3),
]


@pytest.mark.parametrize("cuts", [[0, 99], [0, 4, 6, 99], [0, 3, 4, 5, 6, 7, 99]])
def test_changes_merge_alike_in_any_batches(spark, cuts):
    payloads = spark.createDataFrame([task(1, "1", "First"), task(1, "2", "Gone"), task(1, "3", "Before"), task(1, "9", "Untouched")], schemas.TASK_PAYLOADS)
    at = lambda d: day(f"2024-06-{d:02d}")
    rows = [(*task(1, k, title), deleted, at(d), at(landed)) for k, title, deleted, d, landed in CHANGES]
    store = fresh_store(spark, "test-changes")
    for low, high in zip(cuts, cuts[1:]):
        part = [r for r, c in zip(rows, CHANGES) if low < c[4] <= high]
        merged = merge_changes_into(store, payloads, spark.createDataFrame(part, schemas.TASK_CHANGES))
    got = {r.id: (r.content, r.updated_at and r.updated_at.day, r.retitled_at and r.retitled_at.day) for r in merged.collect()}
    assert got == {"1": ("first", 6, 4), "3": ("Back", 5, 3), "4": ("New here", 3, None), "9": ("Untouched", None, None)}


def test_notes_and_links_follow_new_titles(spark):
    change = lambda k, title, d: (*task(1, k, title), False, day(d), day(d))
    root = tables(
        spark,
        note_files=[note(1, "a/Plan.md", 'taskid: "1"\n[[Plan]]'), note(1, "b.md", "see ![[Plan#x|y]]\r\n[[Late]]"), note(1, "Late.md", 'taskid: "2"', "2024-06-09")],
        task_payloads=[task(1, "1", "Plan"), task(1, "2", "Late"), task(1, "3", "Alone")],
        task_changes=[change("1", "Plan B? @home", "2024-06-02"), change("2", "Later", "2024-06-02"), change("3", "Lone", "2024-06-02")],
    )
    got = sorted((r.path, r.new_path, r.text, r.n_links) for r in jobs.follow_title_edits(spark, root).collect())
    assert got == [("a/Plan.md", "a/Plan B.md", 'taskid: "1"\n[[Plan B]]', 1), ("b.md", "b.md", "see ![[Plan B#x|y]]\r\n[[Late]]", 1)]


def test_rescan_opens_only_changed_files(spark):
    folder, store = tempfile.mkdtemp(prefix="rescan-"), fresh_store(spark, "test-rescan")
    names = ["a.md", "A.md", "x/b.md", "x/empty.md", "gone.md"]
    export_documents(spark.createDataFrame([note(7, n, "" if "empty" in n else n) for n in names], schemas.DOCS), folder)
    scan = lambda: {r.path: (r.text, r.reread) for r in rescan_documents(store, folder).collect()}
    assert scan() == {n: ("" if "empty" in n else n, True) for n in names}
    time.sleep(0.05)
    os.remove(f"{folder}/7/gone.md")
    for name, text in (("a.md", "a.md"), ("new.txt", "new")):
        with open(f"{folder}/7/{name}", "w") as f:
            f.write(text)
    assert scan() == {"a.md": ("a.md", True), "A.md": ("A.md", False), "x/b.md": ("x/b.md", False), "x/empty.md": ("", False), "new.txt": ("new", True)}
    assert not any(reread for _, reread in scan().values())


def test_erased_vaults_leave_no_row_in_any_file(spark):
    store = fresh_store(spark, "test-erase")
    files = spark.createDataFrame([note(v, "a.md", f"text of {v}") for v in range(1, 200)] + [note(3, "a.md", "text of 3")], schemas.DOCS)
    run = store.begin()
    run.write_buckets("note_files", files)
    run.commit()
    closed = spark.createDataFrame([(3,), (500,)], "vault_id long")
    kept = [p for p in store.paths("note_files") if p not in store.paths("note_files", buckets_of(closed.limit(1)))]
    for _ in range(2):
        assert erase.erase_vaults(store, closed, ["note_files"]) == []
        assert sorted(r.vault_id for r in store.read("note_files", schemas.DOCS).collect()) == [v for v in range(1, 200) if v != 3]
        assert set(kept) <= set(store.paths("note_files"))
    everything = spark.read.schema(schemas.DOCS).option("recursiveFileLookup", "true").parquet(f"{store.root}/note_files")
    assert everything.filter("vault_id = 3").isEmpty()
