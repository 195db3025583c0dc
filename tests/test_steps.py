"""Single steps on a few made-up rows with ties and nulls, each answer worked out by hand."""

from tests.small import day, note, task
from vaultweave import schemas
from vaultweave.operators import links, mining, reconcile
from vaultweave.operators import tasks as T
from vaultweave.sources.feeds import read_task_feed, write_completion_pages

NOW = "2024-06-01 00:00:00"


def test_completions_get_their_tasks_fields(spark):
    events = spark.createDataFrame(
        [(1, "a", "t", "2024-01-01T00:00:00Z", None), (1, "a", "t", "2024-01-01T00:00:00Z", None), (1, "b", "t", None, None), (1, "c", "gone", "x", None), (2, "d", "t", "x", None)],
        schemas.TASK_COMPLETIONS,
    )
    payloads = spark.createDataFrame([task(1, "t", "Title", labels=["x"]), task(1, "t", "Title", labels=["x"]), task(2, "u", "Other")], schemas.TASK_PAYLOADS)
    got = T.enrich_completions(events, payloads)
    assert "task_id" not in got.columns
    assert sorted((r.vault_id, r.uid, r.id, r.content, r.labels, r.completed_at) for r in got.collect()) == [
        (1, "a", "t", "Title", ["x"], "2024-01-01T00:00:00Z"), (1, "b", "t", "Title", ["x"], None),
    ]


def test_missing_columns_become_typed_nulls(spark):
    rows = spark.createDataFrame([(5, "t", "more")], "priority int, id string, other string").selectExpr("*", "NULL AS labels")
    got = T.conform_schema(rows)
    assert [(f.name, f.dataType) for f in got.schema] == [(f.name, f.dataType) for f in schemas.HISTORY]
    row = got.first()
    assert (row.priority, row.id, row.labels, row.vault_id, row.completed_at) == (5, "t", None, None, None)


def test_active_and_completed_tasks_are_all_kept(spark):
    active = T.conform_active_tasks(spark.createDataFrame([task(1, "t", "Daily"), task(1, "done", "Once", completed=True)], schemas.TASK_PAYLOADS), NOW)
    history = active.selectExpr("'u1' AS uid", "vault_id", "id", "content").unionByName(active.selectExpr("'u2' AS uid", "vault_id", "id", "content"))
    got = T.unify_tasks(active, history)
    assert got.columns == schemas.HISTORY.fieldNames()
    assert sorted((r.id, r.uid or "") for r in got.collect()) == [("t", ""), ("t", "u1"), ("t", "u2")]


def test_marker_is_found_anywhere_in_its_exact_case(spark):
    rows = [note(1, "a.md", "x\n#todoist #home"), note(1, "b.md", "#Todoist"), note(1, "c.md", "pre#todoistpost"), note(1, "d.md", None), note(1, "e.md", "todoist")]
    found = mining.marked_notes(mining.scan_notes(spark.createDataFrame(rows, schemas.DOCS)))
    assert sorted(r.path for r in found.collect()) == ["a.md", "c.md"]


def test_one_tombstone_per_id(spark):
    row = lambda path, ids, d="2024-01-01", vault=1: (vault, path, path, day(d), day(d), ids, [])
    frame = lambda rows: spark.createDataFrame(rows, schemas.NOTES)
    new = frame([row("z.md", "1"), row("b.md", "2"), row("a.md", "2"), row("n.md", None)])
    old = frame([row("a.md", "1", "2025-01-01"), row("old.md", "3"), row("old.md", "3"), row("x.md", None), row("o.md", "1", vault=2)])
    got = sorted((r.vault_id, r.ids, r.path) for r in mining.merge_tombstones(new, old).collect())
    assert got == [(1, "1", "z.md"), (1, "2", "a.md"), (1, "3", "old.md"), (2, "1", "o.md")]
    assert mining.merge_tombstones(new.limit(0), old.limit(0)).isEmpty()


def test_earliest_task_of_each_exact_title(spark):
    row = lambda key, title, created, done=None, uid=None: (1, uid, done and day(done), key, title, None, created and day(created), *[None] * 10)
    rows = [
        row("3", "Gym", "2024-01-02"), row("2", "Gym", "2024-01-01"), row("1", "Gym", "2024-01-01", "2024-02-02", "u2"), row("1", "Gym", "2024-01-01", "2024-02-01", "u3"),
        row("9", "gym", "2024-05-01"), row("8", "Run", "2024-01-01"), row("7", "Run", None), row("6", None, "2024-01-01"), row("5", None, "2024-01-01"),
    ]
    got = {r.content: (r.id, r.uid) for r in reconcile.earliest_per_title(spark.createDataFrame(rows, schemas.HISTORY)).collect()}
    assert got == {"Gym": ("1", "u3"), "gym": ("9", None), "Run": ("7", None), None: ("5", None)}


def test_plans_never_overwrite_a_document(spark):
    docs = spark.createDataFrame([note(1, "a.md", "a"), note(1, "b.md", "b"), note(1, "c.md", None), note(2, "a.md", "other")], schemas.DOCS)
    create = lambda path, status="ok": (1, "1", "l", "t", path, "new", status)
    creates = spark.createDataFrame([create("n.md"), create("b.md"), create(None, "unrouted"), create("k.md", "conflict")], schemas.CREATE_PLAN)
    renames = spark.createDataFrame(
        [(1, "1", "a.md", "moved.md", "ok"), (1, "2", "b.md", "n.md", "ok"), (1, "3", "gone.md", "x.md", "ok"), (1, "4", "c.md", "y.md", "conflict")], schemas.RENAME_PLAN
    )
    got = {(r.vault_id, r.path): (r.text, str(r.mtime)) for r in reconcile.apply_plans(docs, creates, renames, NOW).collect()}
    old = "2024-01-01 00:00:00"
    assert got == {(1, "moved.md"): ("a", old), (1, "b.md"): ("b", old), (1, "c.md"): (None, old), (1, "n.md"): ("new", NOW), (2, "a.md"): ("other", old)}


def test_orphans_have_no_link_either_way(spark):
    rows = [("alone.md", "no links"), ("self.md", "[[self]]"), ("out.md", "[[nowhere]]"), ("in.md", ""), ("Archived Notes.md", "1. [[in]]"), ("x/alone.md", ""), ("case.md", ""), ("up.md", "[[Case]]")]
    notes = mining.scan_notes(spark.createDataFrame([note(1, p, t) for p, t in rows], schemas.DOCS))
    orphans = links.orphan_notes(links.link_degrees(links.link_edges(mining.note_outlinks(notes))))
    assert sorted(r.file for r in orphans.collect()) == ["alone.md", "case.md", "x/alone.md"]


def test_no_page_is_longer_than_its_limit(spark, tmp_path):
    rows = [(v, str(i), "t", None, None) for v, n in ((1, 1000), (2, 3), (3, 200)) for i in range(n)]
    write_completion_pages(spark.createDataFrame(rows, schemas.TASK_COMPLETIONS), str(tmp_path / "pages"), 50)
    sizes = spark.read.json(str(tmp_path / "pages")).selectExpr("size(items) AS n").collect()
    assert max(r.n for r in sizes) <= 50
    assert read_task_feed(spark, str(tmp_path / "pages"), "completions").select("vault_id", "id").distinct().count() == 1203
