"""The reconciliation jobs agree with their check SQL on the shared tables."""

import pytest

from tests.compare import assert_same
from tests.conftest import data_dir
from vaultweave.plans import notes, notes_sql

CASES = {
    "tasks_missing_notes": notes_sql.TASKS_MISSING_NOTES_SQL,
    "earliest_task_per_title": notes_sql.EARLIEST_TASK_PER_TITLE_SQL,
    "expand_task_labels": notes_sql.EXPAND_TASK_LABELS_SQL,
    "route_tasks_to_folders": notes_sql.ROUTE_TASKS_TO_FOLDERS_SQL,
    "render_new_notes": notes_sql.RENDER_NEW_NOTES_SQL,
    "plan_note_creation": notes_sql.PLAN_NOTE_CREATION_SQL,
    "plan_note_renames": notes_sql.PLAN_NOTE_RENAMES_SQL,
    "apply_note_plans": notes_sql.APPLY_NOTE_PLANS_SQL,
    "unrouted_labels": notes_sql.UNROUTED_LABELS_SQL,
    "notes_without_tasks": notes_sql.NOTES_WITHOUT_TASKS_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, folder):
    root = data_dir(folder)
    assert_same(getattr(notes, name)(spark, root), CASES[name], root)
