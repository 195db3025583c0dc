"""Physical-plan checks: operator queries stay in the JVM, never build a
cartesian product, and never run a window over a whole table."""

import re

import pytest

from tests.conftest import data_dir
from vaultweave.plans import notes, tasks, vault

PURE = {
    vault: ["note_catalog", "note_outlinks", "link_degrees", "orphan_notes", "idle_orphan_report", "archive_candidates",
            "restore_candidates", "apply_tiering", "merge_archive_log", "archive_index", "detect_deleted_notes",
            "merge_tombstones", "backlinks", "dangling_links", "tag_frequencies", "duplicate_task_notes",
            "stale_index_entries", "approx_link_target_counts"],
    tasks: ["enrich_completions", "validate_completions", "unify_tasks", "title_collisions", "resolve_title_collisions",
            "task_last_modified", "unmatched_completions", "late_completions", "daily_completions", "completion_latency",
            "recurring_completion_counts", "validate_task_payloads", "clean_task_titles", "normalize_task_times"],
    notes: ["tasks_missing_notes", "earliest_task_per_title", "expand_task_labels", "route_tasks_to_folders",
            "render_new_notes", "unrouted_labels", "notes_without_tasks"],
}
CASES = [(m, n) for m, names in PURE.items() for n in names]


@pytest.fixture
def lazy(monkeypatch):
    """Keep shared intermediates in the plan, so the whole plan is inspected."""
    import vaultweave.plans.tasks as pt
    import vaultweave.plans.vault as pv

    monkeypatch.setattr(pt, "materialize", lambda df: df)
    monkeypatch.setattr(pv, "materialize", lambda df: df)


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_plan_is_jvm_only(spark, lazy, module, name):
    df = getattr(module, name)(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
        assert bad not in plan, bad
    for spec in re.findall(r"Window \[[^\n]*", plan):
        assert not re.search(r"\], \[\], \[", spec), spec


def test_filters_and_columns_reach_the_scan(spark):
    df = vault.marked_notes(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<vault_id:bigint,path:string,text:string>" in plan or "vault_id,path,text" in plan.replace("#", "")
    p = tasks.duplicate_completion_deliveries(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "task_id" not in p and "completed_at" not in p
