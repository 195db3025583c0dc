"""Hand-built cases for the operators, each with the answer worked out by hand.

All rows here are made up for the tests.
"""

from datetime import datetime

from pyspark.sql import functions as F

from vaultweave import schemas
from vaultweave.operators import links, mining, reconcile, retention
from vaultweave.operators import tasks as T
from vaultweave.operators.common import sparse_join, without_keys

NOW = "2024-06-01 00:00:00"


def ts(s):
    return datetime.fromisoformat(s)


def docs(spark, rows, vault=1):
    return spark.createDataFrame(
        [(vault, p, t, ts("2024-01-01 00:00:00"), ts("2024-01-01 00:00:00")) for p, t in rows], schemas.DOCS
    )


# ---- time -----------------------------------------------------------------------


def test_watermark_moves_latest_completion_back_to_utc(spark):
    h = spark.createDataFrame([(1, ts("2024-01-02 01:30:01")), (1, ts("2023-12-01 00:00:00"))], "vault_id long, completed_at timestamp_ntz")
    assert T.high_watermark(h).collect()[0]["since"] == "2024-01-01T20:00:01"


def test_times_parse_truncate_and_shift(spark):
    p = spark.createDataFrame(
        [(1, "1", "2024-01-01T20:00:01.987654Z", {"date": None, "is_recurring": None, "string": None, "datetime": "2024-01-01T20:00:01Z", "timezone": "UTC"}),
         (1, "2", "2024-13-41T25:61:00.000000Z", None),
         (1, "3", None, None),
         (1, "4", "2024-01-01T20:00:01Z", None)],
        "vault_id long, id string, created_at string, due struct<date:string,is_recurring:boolean,string:string,datetime:string,timezone:string>",
    )
    out = {r["id"]: r for r in T.normalize_times(T.flatten_due(p), NOW).collect()}
    assert out["1"]["created_at"] == ts("2024-01-02 01:30:01")
    assert out["1"]["due_datetime"] == ts("2024-01-01 20:00:01")
    assert out["2"]["created_at"] is None and out["3"]["created_at"] is None
    assert out["4"]["created_at"] == ts("2024-01-02 01:30:01")
    assert out["2"]["due_date"] is None and "due" not in out["2"].asDict()


# ---- title collisions -------------------------------------------------------------


def _tasks(spark, rows):
    base = [(1, None, None, i, c, par, ts(cr), [], "u", None, None, None, None, False, 1, "", ts(NOW)) for i, c, par, cr in rows]
    return spark.createDataFrame(base, schemas.HISTORY)


def _resolve(spark, rows):
    t = _tasks(spark, rows)
    return sorted((r["id"], r["content"]) for r in T.resolve_title_collisions(t, T.title_collisions(t)).collect())


def test_newer_task_wins_a_title_clash(spark):
    assert _resolve(spark, [("1", "Gym", None, "2024-01-01"), ("2", "gym", None, "2024-02-01")]) == [("2", "gym")]


def test_recurring_rows_are_not_a_clash(spark):
    got = _resolve(spark, [("1", "Gym", None, "2024-01-01"), ("1", "Gym", None, "2024-01-01")])
    assert got == [("1", "Gym"), ("1", "Gym")]


def test_clash_drops_recurring_rows_and_subtasks(spark):
    rows = [("1", "Gym", None, "2024-03-01"), ("1", "Gym", None, "2024-03-01"), ("2", "gym", None, "2024-01-01"), ("3", "GYM", "2", "2024-05-01")]
    assert _resolve(spark, rows) == [("2", "gym")]


def test_last_modified_counts_only_direct_children(spark):
    t = _tasks(spark, [("1", "p", None, "2024-01-01"), ("2", "c", "1", "2024-01-05"), ("3", "g", "2", "2024-01-09")])
    out = T.task_last_modified(t).collect()
    assert [(r["id"], r["task_modified"]) for r in out] == [("1", ts("2024-01-05"))]


def test_root_ancestors_with_cycle_and_dangling_parent(spark):
    rows = [("a", None), ("b", "a"), ("c", "b"), ("d", "zz"), ("x", "y"), ("y", "x"), ("z", "x")]
    p = spark.createDataFrame([(1, i, par) for i, par in rows], "vault_id long, id string, parent_id string")
    out = {r["id"]: (r["root_id"], r["depth"]) for r in T.task_root_ancestors(p).collect()}
    assert out == {"a": ("a", 0), "b": ("a", 1), "c": ("a", 2), "d": ("d", 0), "x": (None, None), "y": (None, None), "z": (None, None)}


# ---- mining -------------------------------------------------------------------------


def test_folder_catalog_strips_plus_and_skips_dotted(spark):
    d = spark.createDataFrame([(1, "+ journal"), (1, ".trash"), (1, "a.b/c"), (1, "x/+ y +")], schemas.DIRS)
    assert sorted((r["folder"], r["path"]) for r in mining.folder_catalog(d).collect()) == [("journal", "+ journal"), ("y", "x/+ y +")]


def test_task_ids_pieces_keep_spaces(spark):
    d = docs(spark, [("a.md", 'x\ntaskid: "1, 2"\ntaskid: "9"'), ("b.md", "taskid:"), ("c.md", "no ids"), ("d.md", " taskid: 5")])
    out = {r["path"]: r["ids"] for r in mining.note_task_ids(d).collect()}
    assert out == {"a.md": ["1", " 2"], "b.md": [""], "c.md": [], "d.md": []}


def test_tags_take_every_word_of_tag_lines(spark):
    d = docs(spark, [("a.md", "#a #b\n# Title\nsee #c now\n#d C# x")])
    assert mining.note_tags(d).collect()[0]["tags"] == ["a", "b", "see", "c", "now"]


def test_links_cut_at_pipe_keep_heading_and_repeats(spark):
    d = docs(spark, [("a.md", "[[A|x]] ![[B#h]] [[A]]"), ("b.md", "no link [[broken\nover]]"), ("c.md", "")])
    out = sorted((r["file"], r["outlinks"]) for r in mining.note_outlinks(d).collect() if r["file"] == "a.md")
    assert out == [("a.md", "A"), ("a.md", "A"), ("a.md", "B#h")]
    nulls = [r["file"] for r in mining.note_outlinks(d).collect() if r["outlinks"] is None]
    assert sorted(nulls) == ["b.md", "c.md"]


def test_scan_keeps_empty_and_underscore_notes(spark):
    f = docs(spark, [("zero.md", ""), ("_u.md", "x"), ("_drafts/c.md", "y"), ("a.b/e.md", "z"), ("x.txt", "w"), ("n.md", None)])
    got = sorted(r["path"] for r in mining.scan_notes(f).collect())
    assert got == ["_drafts/c.md", "_u.md", "n.md", "zero.md"]
    assert {r["path"]: r["text"] for r in mining.scan_notes(f).collect()}["n.md"] == ""


def test_scan_reads_universal_newlines(spark):
    f = docs(spark, [("a.md", "taskid: 7\r\n#x\r#y")])
    n = mining.scan_notes(f)
    assert n.collect()[0]["text"] == "taskid: 7\n#x\n#y"
    assert mining.note_task_ids(n).collect()[0]["ids"] == ["7"]


def test_deletions_ignore_null_ids(spark):
    prev = spark.createDataFrame([(1, "t", "p", ts(NOW), ts(NOW), i, []) for i in ["1", "2", None]], schemas.NOTES)
    cur = spark.createDataFrame([(1, "t", "p", ts(NOW), ts(NOW), i, []) for i in ["2", None]], schemas.NOTES)
    assert [r["ids"] for r in mining.detect_deletions(prev, cur).collect()] == ["1"]


# ---- reconciliation -------------------------------------------------------------------


def test_missing_notes_skips_live_archived_and_tombstoned(spark):
    t = _tasks(spark, [(str(i), f"t{i}", None, "2024-01-01") for i in range(1, 5)])
    cat = spark.createDataFrame([(1, "a.md", "a.md", ts(NOW), ts(NOW), "1", []), (1, "b.md", "b.md", ts(NOW), ts(NOW), None, [])], schemas.NOTES)
    arch = spark.createDataFrame([(1, "x.md", "x", ts(NOW), ts(NOW), "2", 70, ts(NOW))], schemas.ARCHIVE_LOG)
    dead = spark.createDataFrame([(1, "c.md", "c.md", ts(NOW), ts(NOW), "3", [])], schemas.NOTES)
    assert [r["id"] for r in reconcile.missing_notes(t, cat, arch, dead).collect()] == ["4"]


def test_titles_for_create_and_rename(spark):
    from vaultweave.functions import text

    df = spark.createDataFrame([("buy MILK @home now!",), ("re-read  it ",)], "c string")
    out = df.select(text.create_title("c").alias("a"), text.rename_title("c").alias("b")).collect()
    assert (out[0]["a"], out[0]["b"]) == ("Buy Milk Now!", "buy MILK")
    assert (out[1]["a"], out[1]["b"]) == ("Re-read  It ", "re-read  it")


def test_labels_default_skip_and_alias(spark):
    t = spark.createDataFrame(
        [(1, "1", "a", "u", []), (1, "2", "b", "u", ["wait"]), (1, "3", "c", "u", ["wait", "obsidian"]), (1, "4", "d", "u", None)],
        "vault_id long, id string, content string, url string, labels array<string>",
    )
    out = sorted((r["id"], r["label"], r["label_pos"]) for r in reconcile.expand_labels(t).collect())
    assert out == [("1", "todoist", 0), ("3", "fleeter", 1), ("4", "todoist", 0)]


def test_first_label_wins_even_without_folder(spark):
    lab = spark.createDataFrame([(1, "1", "x", "u", "unknown", 0), (1, "1", "x", "u", "work", 1)], "vault_id long, id string, content string, url string, label string, label_pos int")
    folders = spark.createDataFrame([(1, "work", "work")], schemas.FOLDERS)
    r = reconcile.route_to_folders(lab, folders).collect()
    assert [(x["label"], x["path"], x["status"]) for x in r] == [("unknown", None, "unrouted")]


def test_render_path_and_body(spark):
    routed = spark.createDataFrame([(1, "9", "Why Now?", "u9", "Why Now?", "todoist", "work", "ok")], "vault_id long, id string, content string, url string, title string, label string, path string, status string")
    existing = spark.createDataFrame([], "vault_id long, path string")
    r = reconcile.render_notes(routed, existing).collect()[0]
    assert r["path"] == "work/Why Now.md" and r["status"] == "ok"
    assert r["text"] == '---\ntaskid: "9"\n---\n#todoist\n[View in Todoist](u9)\n# Description / Objective\n# Notes'


def test_rendered_note_mines_back_to_its_id(spark):
    routed = spark.createDataFrame([(1, "42", "a", "u", "A", "work", "work", "ok")], "vault_id long, id string, content string, url string, title string, label string, path string, status string")
    plan = reconcile.render_notes(routed, spark.createDataFrame([], "vault_id long, path string"))
    d = plan.select("vault_id", "path", "text", F.lit(NOW).cast("timestamp_ntz").alias("ctime"), F.lit(NOW).cast("timestamp_ntz").alias("mtime"))
    cat = mining.note_catalog(mining.mine_notes(mining.scan_notes(d))).collect()[0]
    assert cat["ids"] == "42" and cat["tags"] == ["todoist", "work"]


def test_rename_needs_note_not_newer_than_task(spark):
    mod = spark.createDataFrame(
        [(1, None, "1", "new name", ts("2024-01-01"), ts("2024-02-01 00:00:00")), (1, None, "2", "other", ts("2024-01-01"), ts("2024-02-01 00:00:00"))],
        "vault_id long, uid string, id string, content string, created_at timestamp_ntz, task_modified timestamp_ntz",
    )
    cat = spark.createDataFrame(
        [(1, "old.md", "f/old.md", ts(NOW), ts("2024-02-01 00:00:00"), "1", []), (1, "x.md", "x.md", ts(NOW), ts("2024-02-01 00:00:01"), "2", [])],
        schemas.NOTES,
    )
    existing = cat.select("vault_id", "path")
    out = [(r["id"], r["new_path"], r["status"]) for r in reconcile.plan_renames(mod, cat, existing).collect()]
    assert out == [("1", "f/new name.md", "ok")]


# ---- link graph and retention ----------------------------------------------------------


def test_degrees_of_small_graph(spark):
    o = spark.createDataFrame([(1, "A.md", "B"), (1, "A.md", "B"), (1, "A.md", "Z"), (1, "B.md", None), (1, "C.md", "C")], schemas.OUTLINKS)
    out = {r["file"]: (r["outlink_cnt"], r["inlink_cnt"]) for r in links.link_degrees(links.link_edges(o)).collect()}
    assert out == {"A.md": (2, 0), "B.md": (0, 1), "C.md": (1, 1)}


def test_idle_days_round_down(spark):
    orphans = spark.createDataFrame([(1, "a.md", "a"), (1, "b.md", "b")], "vault_id long, file string, fname string")
    cat = spark.createDataFrame(
        [(1, "a.md", "a.md", None, ts("2024-04-01 00:00:01"), None, []), (1, "b.md", "b.md", ts("2024-03-30 00:00:00"), None, "7", [])],
        schemas.NOTES,
    )
    rep = {r["file"]: r["idle_time"] for r in retention.idle_report(orphans, cat, NOW).collect()}
    assert rep == {"a.md": 60, "b.md": 63}
    arch = [r["file"] for r in retention.archive_candidates(retention.idle_report(orphans, cat, NOW), NOW).collect()]
    assert arch == ["b.md"]


def test_restore_needs_a_link_other_than_the_index(spark):
    e = links.link_edges(spark.createDataFrame([(1, "Archived Notes.md", "X"), (1, "p.md", "Y"), (1, "q/r.md", "Y")], schemas.OUTLINKS))
    log = spark.createDataFrame([(1, "d/X.md", "X", ts(NOW), ts(NOW), None, 70, ts(NOW)), (1, "e/Y.md", "Y", ts(NOW), ts(NOW), None, 70, ts(NOW))], schemas.ARCHIVE_LOG)
    assert [(r["file"], r["folder"]) for r in retention.restore_candidates(e, log).collect()] == [("e/Y.md", "e")]


def test_log_keeps_latest_archival_of_cold_files(spark):
    old = spark.createDataFrame(
        [(1, "X.md", "X", ts(NOW), ts(NOW), "1", 70, ts("2024-01-01")), (1, "X.md", "X", ts(NOW), ts(NOW), "1", 70, ts("2024-02-01")),
         (1, "Y.md", "Y", ts(NOW), ts(NOW), "2", 70, ts("2024-01-01"))],
        schemas.ARCHIVE_LOG,
    )
    cold = spark.createDataFrame([(1, "X.md", "", ts(NOW), ts(NOW))], schemas.DOCS)
    out = [(r["file"], r["archival_timestamp"]) for r in retention.merge_archive_log(old, spark.createDataFrame([], schemas.ARCHIVE_LOG), cold).collect()]
    assert out == [("X.md", ts("2024-02-01"))]


def test_index_lists_names_in_order(spark):
    cold = spark.createDataFrame([(1, "b.md", "", ts(NOW), ts(NOW)), (1, "z/a.md", "", ts(NOW), ts(NOW))], schemas.DOCS)
    assert retention.archive_index(cold).collect()[0]["text"] == "1. [[a]]\n2. [[b]]"


def test_tiering_conserves_documents(spark):
    hot = docs(spark, [("a.md", "A"), ("b.md", "B"), ("c.md", "C")])
    cold = docs(spark, [("x.md", "X"), ("c.md", "old C")])
    archive = spark.createDataFrame([(1, "a.md"), (1, "a.md")], "vault_id long, file string")
    restore = spark.createDataFrame([(1, "x.md"), (1, "c.md"), (1, "gone.md")], "vault_id long, file string")
    h, c = retention.apply_tiering(hot, cold, archive, restore, NOW)
    hp, cp = sorted(r["path"] for r in h.collect()), sorted(r["path"] for r in c.collect())
    assert hp == ["b.md", "c.md", "x.md"] and cp == ["a.md", "c.md"]
    assert len(hp) + len(cp) == 5


def test_components_match_union_find(spark):
    import random

    rnd = random.Random(7)
    names = [f"n{i}" for i in range(60)]
    rows = [(1, f"{n}.md", rnd.choice(names + ["missing"])) for n in names for _ in range(rnd.randint(0, 2))]
    rows += [(1, f"{n}.md", None) for n in names]
    o = spark.createDataFrame(rows, schemas.OUTLINKS)
    notes = docs(spark, [(f"{n}.md", "") for n in names])
    got = {r["path"]: (r["component"], r["size"]) for r in links.link_components(links.link_edges(o), notes).collect()}

    parent = {n: n for n in names}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for _, f, t in rows:
        if t in parent and t != f[:-3]:
            parent[find(f[:-3])] = find(t)
    groups = {}
    for n in names:
        groups.setdefault(find(n), []).append(f"{n}.md")
    want = {p: (min(g), len(g)) for g in groups.values() for p in g}
    assert got == want


def test_orphans_and_restores_follow_from_linked_names(spark):
    rows = [(1, "A.md", "B"), (1, "B.md", None), (1, "x/B.md", None), (1, "C.md", None), (1, "D.md", None), (2, "B.md", None), (1, "Archived Notes.md", "C"), (1, "Archived Notes.md", "Cold"), (1, "A.md", "Warm")]
    outlinks = spark.createDataFrame(rows, schemas.OUTLINKS)
    names = links.linked_names(outlinks)
    assert {(r["vault_id"], r["name"]): r["by_note"] for r in names.collect()} == {(1, "B"): True, (1, "C"): False, (1, "Cold"): False, (1, "Warm"): True}
    assert sorted((r["vault_id"], r["file"], r["fname"]) for r in links.unlinked_notes(outlinks, names).collect()) == [(1, "D.md", "D"), (2, "B.md", "B")]
    log = spark.createDataFrame([(v, f"old/{n}.md", n) for v, n in ((1, "Cold"), (1, "Warm"), (2, "Warm"))], "vault_id long, file string, fname string")
    assert [tuple(r) for r in retention.linked_again(log, names.filter("by_note")).collect()] == [(1, "old/Warm.md", "Warm", "old")]


def test_approx_targets_within_five_percent(spark):
    o = spark.createDataFrame([(v, "a.md", f"t{i % (v * 700)}") for v in (1, 2, 3) for i in range(5000)], schemas.OUTLINKS)
    for r in links.approx_link_target_counts(o).collect():
        exact = min(5000, r["vault_id"] * 700)
        assert abs(r["estimate"] - exact) <= 0.05 * exact and r["n_links"] == 5000


def test_fetch_starts_at_each_vaults_watermark(spark):
    feed = spark.createDataFrame(
        [(v, f"{v}-{i}", ts(f"2024-01-0{i} 00:00:00")) for v in (1, 2) for i in range(1, 6)],
        "vault_id long, id string, completed_utc timestamp_ntz",
    )
    wm = spark.createDataFrame([(1, ts("2024-01-04 00:00:00"))], "vault_id long, since_ts timestamp_ntz")
    got = sorted((r["vault_id"], r["id"]) for r in T.since_watermark(feed, wm).collect())
    assert got == [(1, "1-4"), (1, "1-5"), *((2, f"2-{i}") for i in range(1, 6))]


def test_rank_is_right_beyond_the_range_sample(spark):
    """With one sampled row per partition, range bounds differ each time a plan runs."""
    from vaultweave.operators.common import ordered_list, rank_within

    setting = "spark.sql.execution.rangeExchange.sampleSizePerPartition"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "1")
    try:
        df = spark.range(200).selectExpr("id % 3 as g", "(id * 37) % 200 as v")
        got = {(r.g, r.v): r["rank"] for r in rank_within(df, ["g"], ["v"], partitions=7).collect()}
        lists = {r.g: r.vs for r in ordered_list(df, ["g"], "v", "v", "vs", chunk=9).collect()}
    finally:
        spark.conf.set(setting, before)
    rows = [(i % 3, i * 37 % 200) for i in range(200)]
    want = {g: sorted(v for k, v in rows if k == g) for g in range(3)}
    assert lists == want
    assert got == {(g, v): i + 1 for g, vs in want.items() for i, v in enumerate(vs)}


def test_components_of_random_graphs(spark):
    """Many small graphs at once, one per vault, against union-find; the first is a leaf between two centres."""
    import random

    from vaultweave.operators.links import connected_components

    rng = random.Random(8)
    graphs = {0: [("c", "a"), ("c", "b")]}
    for v in range(1, 60):
        graphs[v] = [tuple(rng.sample("abcdefghij", 2)) for _ in range(rng.randint(0, 9))]
    nodes = spark.createDataFrame([(v, n) for v in graphs for n in "abcdefghij"], "vault_id long, node string")
    edges = spark.createDataFrame([(v, a, b) for v, es in graphs.items() for a, b in es], "vault_id long, u string, v string")
    want = {}
    for v, es in graphs.items():
        label = {n: n for n in "abcdefghij"}
        for _ in range(10):
            for a, b in es:
                label[a] = label[b] = min(label[a], label[b])
        want |= {(v, n): x for n, x in label.items()}
    found = connected_components(nodes, edges).collect()
    assert len(found) == len(want)
    assert {(r.vault_id, r.node): r.label for r in found} == want


def test_habit_streaks_cross_month_ends(spark):
    days = {"a": ["01-31", "02-01", "02-01", "02-02", "02-07", "02-08"], "b": ["03-01", "03-02", "03-05", "03-06"], "c": ["12-24"]}
    rows = [(1, task, ts(f"2023-{d} 23:50:00"), task != "c") for task, ds in days.items() for d in ds]
    history = spark.createDataFrame(rows, "vault_id long, id string, completed_at timestamp_ntz, due_is_recurring boolean")
    got = {r.id: (r.longest_days, str(r.longest_start), str(r.last_day), r.last_days) for r in T.habit_streaks(history).collect()}
    assert got == {"a": (3, "2023-01-31", "2023-02-08", 2), "b": (2, "2023-03-01", "2023-03-06", 2)}


def test_links_follow_renamed_notes(spark):
    d = docs(spark, [
        ("x/Plan.md", "me"), ("Two.md", "[[Two]]"), ("y/Two.md", ""), ("One.md", None),
        ("a.md", "![[Plan#May|see]]\r\n[[plan]] [[Two]] [[One]] [[Plan]] [[Plan"), ("b.md", "[[Planned]] [[broken\nPlan]]"), ("note.txt", "[[Plan]]"),
    ])
    moves = [("x/Plan.md", "x/Plan (done).md"), ("Two.md", "Two (done).md"), ("One.md", "$1\\.md")]
    renames = spark.createDataFrame([(1, a, b) for a, b in moves], "vault_id long, path string, new_path string")
    got = [(r.path, r.text, r.n_links) for r in links.relink(d, mining.scan_notes(d), renames).collect()]
    assert got == [("a.md", "![[Plan (done)#May|see]]\r\n[[plan]] [[Two]] [[$1\\]] [[Plan (done)]] [[Plan", 3)]


def test_mentions_are_whole_words(spark):
    """Against a search of every text for every name."""
    names = ["Car", "my car", "C++ (old)", "É t é", "!?", "a\\Eb", "Missing words", " ", "x-car"]
    texts = ["My CAR, sold", "card car2 2car", "use c++ (OLD)now", "use c++ (old) now: é T É", "what!?", "!?7", "A\\eB", "x-car y", "missing", None]
    d = docs(spark, [(f"{n}.md", "") for n in names] + [(f"t{i}/text.md", t) for i, t in enumerate(texts)])
    orphans = spark.createDataFrame([(1, f"{n}.md", n) for n in names], "vault_id long, file string, fname string")
    whole = lambda name, t: any(
        t.startswith(name, i) and not t[max(i - 1, 0) : i].isalnum() and not t[i + len(name) : i + len(name) + 1].isalnum() for i in range(len(t))
    )
    want = {(f"{n}.md", f"t{i}/text.md") for n in names for i, t in enumerate(texts) if whole(n.lower(), (t or "").lower())}
    found = links.unlinked_mentions(orphans, mining.scan_notes(d)).collect()
    assert len(found) == len(want) and {(r.file, r.mentioned_in) for r in found} == want


def test_common_words_alone_bring_up_no_note(spark):
    names = spark.createDataFrame([(1, "red blue green"), (1, "red blue green tea"), (1, "blue")], "vault_id long, name string")
    texts = ["green blue red", "red, blue: green", "red blue red green red blue", "green tea", "a red blue green tea"]
    notes = spark.createDataFrame([(v, str(i), t) for v in (1, 2) for i, t in enumerate(texts)], "vault_id long, path string, low string")
    got = {(r.vault_id, r.path): sorted(r.names) for r in links.possible_mentions(names, notes).collect()}
    every = ["blue", "red blue green", "red blue green tea"]
    assert got == {(1, "0"): ["blue"], (1, "1"): every[:2], (1, "2"): ["blue"], (1, "4"): every}


def test_changed_notes(spark):
    day = lambda n: datetime(2024, 1, n)
    now = spark.createDataFrame([(1, "new.md", day(1)), (1, "same.md", day(2)), (1, "older.md", day(1))], "vault_id long, path string, mtime timestamp_ntz")
    before = spark.createDataFrame(
        [(1, "same.md", day(1)), (1, "same.md", day(2)), (1, "older.md", day(3)), (1, "gone.md", day(4))], "vault_id long, path string, mtime timestamp_ntz"
    )
    got = {(r.path, r.change, r.mtime) for r in mining.changed_notes(now, before).collect()}
    assert got == {("new.md", "added", day(1)), ("older.md", "edited", day(1)), ("gone.md", "removed", day(4))}


def test_rows_without_keys(spark):
    """Many keys share a mark when there is one number of marks only; rows with such a mark are compared in full."""
    rows = spark.createDataFrame([(i % 500 if i % 7 else None, i) for i in range(1000)], "k long, n long")
    keys = spark.createDataFrame([(k,) for k in [*range(0, 500, 25), None]], "k long")
    want = sorted(i for i in range(1000) if i % 7 and i % 500 % 25)
    for slots in (1, 1 << 18):
        kept = without_keys(rows, F.col("k"), keys, slots)
        assert kept.columns == rows.columns and sorted(r.n for r in kept.collect()) == want


def test_sparse_join_equals_a_plain_join(spark):
    rows = spark.range(300).selectExpr("if(id % 50 = 0, null, id % 40) AS a", "concat('n', id % 7) AS b", "id")
    few = rows.filter("id % 11 = 0").select("a", "b").distinct().withColumn("more", F.lit(1))
    for how in ("inner", "left", "left_semi", "left_anti"):
        found, plain = sparse_join(rows, few, ["a", "b"], how), rows.join(few, ["a", "b"], how)
        assert found.columns == plain.columns
        assert sorted(map(str, found.collect())) == sorted(map(str, plain.collect()))


def test_task_completed_often_has_one_last_modification(spark):
    made = datetime(2024, 1, 1)
    rows = [(1, f"c{k}", "t", "Water plants", None, made) for k in range(5)] + [(1, None, "kid", "Fill can", "t", datetime(2024, 2, 1))]
    tasks = spark.createDataFrame(rows, "vault_id long, uid string, id string, content string, parent_id string, created_at timestamp_ntz")
    assert T.task_last_modified(tasks).count() == 5
    assert [tuple(r) for r in T.task_last_modified(tasks, per_completion=False).collect()] == [(1, "t", "Water plants", made, datetime(2024, 2, 1))]
