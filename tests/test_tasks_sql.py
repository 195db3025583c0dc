"""The task jobs agree with their check SQL on the shared tables."""

import pytest

from tests.compare import assert_same
from tests.conftest import data_dir
from vaultweave.plans import tasks, tasks_sql

CASES = {
    "ingest_completions": tasks_sql.INGEST_COMPLETIONS_SQL,
    "enrich_completions": tasks_sql.ENRICH_COMPLETIONS_SQL,
    "conform_active_tasks": tasks_sql.CONFORM_ACTIVE_TASKS_SQL,
    "unify_tasks": tasks_sql.UNIFY_TASKS_SQL,
    "title_collisions": tasks_sql.TITLE_COLLISIONS_SQL,
    "resolve_title_collisions": tasks_sql.RESOLVE_TITLE_COLLISIONS_SQL,
    "refresh_task_table": tasks_sql.REFRESH_TASK_TABLE_SQL,
    "task_last_modified": tasks_sql.TASK_LAST_MODIFIED_SQL,
    "validate_completions": tasks_sql.VALIDATE_COMPLETIONS_SQL,
    "unmatched_completions": tasks_sql.UNMATCHED_COMPLETIONS_SQL,
    "duplicate_completion_deliveries": tasks_sql.DUPLICATE_COMPLETION_DELIVERIES_SQL,
    "late_completions": tasks_sql.LATE_COMPLETIONS_SQL,
    "daily_completions": tasks_sql.DAILY_COMPLETIONS_SQL,
    "completion_latency": tasks_sql.COMPLETION_LATENCY_SQL,
    "recurring_completion_counts": tasks_sql.RECURRING_COMPLETION_COUNTS_SQL,
    "validate_task_payloads": tasks_sql.VALIDATE_TASK_PAYLOADS_SQL,
    "flatten_due": tasks_sql.FLATTEN_DUE_SQL,
    "normalize_task_times": tasks_sql.NORMALIZE_TASK_TIMES_SQL,
    "clean_task_titles": tasks_sql.CLEAN_TASK_TITLES_SQL,
    "task_root_ancestors": tasks_sql.TASK_ROOT_ANCESTORS_SQL,
    "task_tree_progress": tasks_sql.TASK_TREE_PROGRESS_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, folder):
    root = data_dir(folder)
    assert_same(getattr(tasks, name)(spark, root), CASES[name], root)
