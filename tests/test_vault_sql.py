"""The vault jobs agree with their check SQL on the shared tables."""

import pytest

from tests.compare import assert_same
from tests.conftest import data_dir
from vaultweave.plans import vault, vault_sql

CASES = {
    "scan_note_files": vault_sql.SCAN_NOTE_FILES_SQL,
    "note_task_ids": vault_sql.NOTE_TASK_IDS_SQL,
    "note_tags": vault_sql.NOTE_TAGS_SQL,
    "note_outlinks": vault_sql.NOTE_OUTLINKS_SQL,
    "note_catalog": vault_sql.NOTE_CATALOG_SQL,
    "marked_notes": vault_sql.MARKED_NOTES_SQL,
    "folder_catalog": vault_sql.FOLDER_CATALOG_SQL,
    "link_edges": vault_sql.LINK_EDGES_SQL,
    "link_degrees": vault_sql.LINK_DEGREES_SQL,
    "orphan_notes": vault_sql.ORPHAN_NOTES_SQL,
    "idle_orphan_report": vault_sql.IDLE_ORPHAN_REPORT_SQL,
    "archive_candidates": vault_sql.ARCHIVE_CANDIDATES_SQL,
    "restore_candidates": vault_sql.RESTORE_CANDIDATES_SQL,
    "apply_tiering": vault_sql.APPLY_TIERING_SQL,
    "merge_archive_log": vault_sql.MERGE_ARCHIVE_LOG_SQL,
    "archive_index": vault_sql.ARCHIVE_INDEX_SQL,
    "detect_deleted_notes": vault_sql.DETECT_DELETED_NOTES_SQL,
    "merge_tombstones": vault_sql.MERGE_TOMBSTONES_SQL,
    "track_deleted_notes": vault_sql.MERGE_TOMBSTONES_SQL,
    "backlinks": vault_sql.BACKLINKS_SQL,
    "dangling_links": vault_sql.DANGLING_LINKS_SQL,
    "tag_frequencies": vault_sql.TAG_FREQUENCIES_SQL,
    "duplicate_task_notes": vault_sql.DUPLICATE_TASK_NOTES_SQL,
    "cold_path_conflicts": vault_sql.COLD_PATH_CONFLICTS_SQL,
    "stale_index_entries": vault_sql.STALE_INDEX_ENTRIES_SQL,
    "mine_vault_snapshot": vault_sql.NOTE_CATALOG_SQL,
    "archive_forecast": vault_sql.ARCHIVE_FORECAST_SQL,
    "archive_idle_notes": vault_sql.ARCHIVE_IDLE_NOTES_SQL,
    "changed_notes": vault_sql.CHANGED_NOTES_SQL,
    "export_round_trip": vault_sql.DOCUMENT_TEXTS_SQL,
    "restore_linked_notes": vault_sql.RESTORE_LINKED_NOTES_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, folder):
    root = data_dir(folder)
    assert_same(getattr(vault, name)(spark, root), CASES[name], root)
