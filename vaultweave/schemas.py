"""Declared schemas of the input tables and of the state tables the jobs write.

Inputs are read with these schemas, never inferred, so a batch with an all-null
column still lines up with history.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
TS = T.TimestampNTZType()
B = T.BooleanType()
L = T.LongType()
STRINGS = T.ArrayType(S)

DUE = T.StructType(
    [
        T.StructField("date", S),
        T.StructField("is_recurring", B),
        T.StructField("string", S),
        T.StructField("datetime", S),
        T.StructField("timezone", S),
    ]
)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


TASK_COMPLETIONS = _struct(
    ("vault_id", L), ("id", S), ("task_id", S), ("completed_at", S), ("landed_at", TS)
)

TASK_PAYLOADS = _struct(
    ("vault_id", L), ("id", S), ("content", S), ("parent_id", S), ("created_at", S),
    ("labels", STRINGS), ("url", S), ("due", DUE), ("is_completed", B), ("priority", L),
    ("description", S),
)

DOCS = _struct(("vault_id", L), ("path", S), ("text", S), ("ctime", TS), ("mtime", TS))

DIRS = _struct(("vault_id", L), ("path", S))

ARCHIVE_LOG = _struct(
    ("vault_id", L), ("file", S), ("fname", S), ("ctime", TS), ("mtime", TS),
    ("todoist_id", S), ("idle_time", L), ("archival_timestamp", TS),
)

NOTES = _struct(
    ("vault_id", L), ("title", S), ("path", S), ("ctime", TS), ("mtime", TS), ("ids", S), ("tags", STRINGS)
)

OUTLINKS = _struct(("vault_id", L), ("file", S), ("outlinks", S))

FOLDERS = _struct(("vault_id", L), ("folder", S), ("path", S))

# The completion history and the all-tasks table share this layout.
HISTORY = _struct(
    ("vault_id", L), ("uid", S), ("completed_at", TS), ("id", S), ("content", S), ("parent_id", S),
    ("created_at", TS), ("labels", STRINGS), ("url", S), ("due_date", S), ("due_is_recurring", B),
    ("due_string", S), ("due_datetime", TS), ("is_completed", B), ("priority", L), ("description", S),
    ("load_timestamp", TS),
)

# The same with the instant next to the local time, for vaults in several time zones.
ZONED_HISTORY = T.StructType([*HISTORY.fields[:2], T.StructField("completed_utc", TS), *HISTORY.fields[2:]])

# Per vault, the latest completion ingested, in UTC.
WATERMARKS = _struct(("vault_id", L), ("since_ts", TS))

QUARANTINE = _struct(
    ("vault_id", L), ("id", S), ("task_id", S), ("completed_at", S), ("issue", S)
)

CREATE_PLAN = _struct(
    ("vault_id", L), ("id", S), ("label", S), ("title", S), ("path", S), ("text", S), ("status", S)
)

RENAME_PLAN = _struct(("vault_id", L), ("id", S), ("path", S), ("new_path", S), ("status", S))

# A listing of the last vault scan, and what a sync has done to its files since: a note it renamed
# (``path`` to ``new_path``) or restored (null to ``new_path``).
SCAN = _struct(("vault_id", L), ("path", S), ("mtime", TS))

MOVES = _struct(("vault_id", L), ("path", S), ("new_path", S))

VAULT_EDITS = _struct(("vault_id", L), ("path", S), ("text", S), ("edited_at", TS))

VAULT_SETTINGS = _struct(("vault_id", L), ("time_zone", S), ("closed_at", TS))

TASK_CHANGES = T.StructType([*TASK_PAYLOADS.fields, *_struct(("is_deleted", B), ("updated_at", TS), ("landed_at", TS)).fields])

# Links kept per note, and how many notes link to each name.
NOTE_LINKS = _struct(("vault_id", L), ("file", S), ("fname", S), ("links", STRINGS))

INLINKS = _struct(("vault_id", L), ("target", S), ("inlink_cnt", L))

LINKED_NAMES = _struct(("vault_id", L), ("name", S), ("by_note", B))

LINK_COUNTS = _struct(("vault_id", L), ("file", S), ("fname", S), ("outlink_cnt", L), ("inlink_cnt", L))

# Documents as files: where each is stored, and its size and time when it was read.
FILES = T.StructType([*DOCS.fields, *_struct(("stored", S), ("n_bytes", L), ("changed_ns", L)).fields])

# Tasks with all their changes merged in.
TASKS = T.StructType([*TASK_PAYLOADS.fields, *_struct(("updated_at", TS), ("retitled_at", TS)).fields])

# Completions of tasks not known yet.
WAITING = _struct(("vault_id", L), ("id", S), ("task_id", S), ("completed_at", S), ("completed_utc", TS), ("landed_at", TS))

# Input tables by name, as landed next to each other in one folder.
INPUTS = {
    "task_completions": TASK_COMPLETIONS,
    "task_payloads": TASK_PAYLOADS,
    "note_files": DOCS,
    "note_dirs": DIRS,
    "cold_notes": DOCS,
    "archive_log": ARCHIVE_LOG,
    "prior_notes": NOTES,
    "prior_tombstones": NOTES,
    "vault_edits": VAULT_EDITS,
    "vault_settings": VAULT_SETTINGS,
    "task_changes": TASK_CHANGES,
}

# State tables a sync keeps between runs.
STATE = {
    "completed_tasks_history": HISTORY,
    "all_tasks": HISTORY,
    "vault_folders": FOLDERS,
    "notes": NOTES,
    "outlinks": OUTLINKS,
    "linked_names": LINKED_NAMES,
    "deleted_notes": NOTES,
    "archived_notes": ARCHIVE_LOG,
    "docs": DOCS,
    "cold_docs": DOCS,
    "completion_quarantine": QUARANTINE,
    "create_plan": CREATE_PLAN,
    "rename_plan": RENAME_PLAN,
    "scan": SCAN,
    "moves": MOVES,
}
