"""Check SQL (DuckDB) for the reconciliation jobs, used by the tests as an
independent statement of what each job returns."""

from vaultweave.plans.tasks_sql import HISTORY_COLS, TASKS_CTE
from vaultweave.plans.vault_sql import NOTES_CTE

_WS = r"[\t\n\v\f\r\x{1c}-\x{1f}\x{85}\pZ]"

PLAN_CTE = rf"""
tombstones AS (
  SELECT vault_id, title, path, ctime, mtime, ids, tags FROM (
    SELECT *, row_number() OVER (PARTITION BY vault_id, ids
                                 ORDER BY prio, path NULLS LAST, title NULLS LAST, mtime NULLS LAST) AS rn
    FROM (
      SELECT p.vault_id, p.title, p.path, p.ctime, p.mtime, p.ids, p.tags, 0 AS prio
      FROM prior_notes p
      WHERE p.ids IS NOT NULL
        AND NOT EXISTS (SELECT 1 FROM catalog c WHERE c.vault_id = p.vault_id AND c.ids = p.ids)
      UNION ALL
      SELECT vault_id, title, path, ctime, mtime, ids, tags, 1 FROM prior_tombstones WHERE ids IS NOT NULL
    )
  ) WHERE rn = 1
),
missing AS (
  SELECT {HISTORY_COLS} FROM all_tasks a
  WHERE a.parent_id IS NULL
    AND NOT EXISTS (SELECT 1 FROM catalog c WHERE c.vault_id = a.vault_id AND c.ids = a.id)
    AND NOT EXISTS (SELECT 1 FROM archive_log l WHERE l.vault_id = a.vault_id AND l.todoist_id = a.id)
    AND NOT EXISTS (SELECT 1 FROM tombstones d WHERE d.vault_id = a.vault_id AND d.ids = a.id)
),
earliest AS (
  SELECT {HISTORY_COLS} FROM (
    SELECT *, row_number() OVER (PARTITION BY vault_id, content ORDER BY created_at NULLS FIRST, id NULLS FIRST,
                                 completed_at NULLS FIRST, uid NULLS FIRST) AS rn
    FROM missing) WHERE rn = 1
),
expanded AS (
  SELECT vault_id, id, content, url,
         unnest(CASE WHEN labels IS NULL OR len(labels) = 0 THEN [NULL::VARCHAR] ELSE labels END) AS raw_label,
         unnest(CASE WHEN labels IS NULL OR len(labels) = 0 THEN [0] ELSE range(len(labels)) END) AS label_pos
  FROM earliest
),
labelled AS (
  SELECT vault_id, id, content, url,
         CASE coalesce(raw_label, 'todoist') WHEN 'mindfulness' THEN 'journal' WHEN 'discipline' THEN 'journal'
              WHEN 'obsidian' THEN 'fleeter' ELSE coalesce(raw_label, 'todoist') END AS label,
         CAST(label_pos AS INTEGER) AS label_pos
  FROM expanded WHERE coalesce(raw_label, 'todoist') <> 'wait'
),
folders AS (
  SELECT DISTINCT vault_id,
         regexp_replace(replace(regexp_extract(path, '[^/]*$'), '+', ''), '^{_WS}+|{_WS}+$', '', 'g') AS folder,
         path
  FROM note_dirs WHERE strpos(path, '.') = 0
),
routed AS (
  SELECT vault_id, id, content, url, title, label, path, CASE WHEN path IS NULL THEN 'unrouted' ELSE 'ok' END AS status
  FROM (
    SELECT l.*, f.path,
           array_to_string(list_transform(string_split(array_to_string(
             list_filter(string_split(l.content, ' '), lambda w: NOT contains(w, '@')), ' '), ' '),
             lambda w: upper(w[1:1]) || lower(w[2:])), ' ') AS title
    FROM labelled l LEFT JOIN folders f ON f.vault_id = l.vault_id AND f.folder = l.label
  )
  QUALIFY row_number() OVER (PARTITION BY vault_id, title ORDER BY content, label_pos, path NULLS LAST) = 1
),
rendered AS (
  SELECT vault_id, id, label, title,
         CASE WHEN path IS NOT NULL THEN
           path || '/' || replace(regexp_replace(title, '[/\\]', ' ', 'g'), '?', '') || '.md' END AS path,
         '---' || chr(10) || 'taskid: "' || id || '"' || chr(10) || '---' || chr(10)
           || CASE WHEN label = 'todoist' THEN '#todoist' ELSE '#todoist #' || label END || chr(10)
           || '[View in Todoist](' || url || ')' || chr(10) || '# Description / Objective' || chr(10) || '# Notes'
           AS text,
         status
  FROM routed
),
create_plan AS (
  SELECT r.vault_id, r.id, r.label, r.title, r.path, r.text,
         CASE WHEN r.status = 'unrouted' THEN 'unrouted'
              WHEN EXISTS (SELECT 1 FROM notes n WHERE n.vault_id = r.vault_id AND n.path = r.path) THEN 'conflict'
              WHEN EXISTS (SELECT 1 FROM rendered o WHERE o.vault_id = r.vault_id AND o.path = r.path AND o.id < r.id)
                THEN 'conflict'
              ELSE 'ok' END AS status
  FROM rendered r
),
rename_base AS (
  SELECT m.vault_id, m.id, c.path, c.mtime, m.task_modified,
         regexp_replace(array_to_string(list_filter(string_split(m.content, ' '),
           lambda w: NOT contains(w, '@') AND NOT contains(w, '!')), ' '), '^{_WS}+|{_WS}+$', '', 'g') AS new_title
  FROM modified m JOIN catalog c ON c.vault_id = m.vault_id AND c.ids = m.id
  QUALIFY row_number() OVER (PARTITION BY m.vault_id, m.id
                             ORDER BY m.task_modified DESC NULLS LAST, c.path, m.content) = 1
),
rename_rows AS (
  SELECT vault_id, id, path,
         CASE WHEN regexp_extract(path, '(?s)^(.*)/[^/]*$', 1) = '' THEN ''
              ELSE regexp_extract(path, '(?s)^(.*)/[^/]*$', 1) || '/' END
           || replace(regexp_replace(new_title, '[/\\]', ' ', 'g'), '?', '') || '.md' AS new_path
  FROM rename_base
  WHERE lower(new_title) <> lower(regexp_replace(regexp_extract(path, '[^/]*$'), '\.md$', ''))
    AND mtime <= task_modified
),
rename_plan AS (
  SELECT r.vault_id, r.id, r.path, r.new_path,
         CASE WHEN EXISTS (SELECT 1 FROM notes n WHERE n.vault_id = r.vault_id AND n.path = r.new_path)
                OR EXISTS (SELECT 1 FROM rename_rows o WHERE o.vault_id = r.vault_id AND o.new_path = r.new_path
                           AND o.id < r.id)
                OR EXISTS (SELECT 1 FROM rename_rows o WHERE o.vault_id = r.vault_id AND o.path = r.path
                           AND o.id < r.id)
              THEN 'conflict' ELSE 'ok' END AS status
  FROM rename_rows r
)
"""


def _with(body: str) -> str:
    return f"WITH {NOTES_CTE},\n{TASKS_CTE},\n{PLAN_CTE}\n{body}"


TASKS_MISSING_NOTES_SQL = _with("SELECT * FROM missing")
EARLIEST_TASK_PER_TITLE_SQL = _with("SELECT * FROM earliest")
EXPAND_TASK_LABELS_SQL = _with("SELECT * FROM labelled")
ROUTE_TASKS_TO_FOLDERS_SQL = _with("SELECT * FROM routed")
RENDER_NEW_NOTES_SQL = _with("SELECT * FROM create_plan")
PLAN_NOTE_CREATION_SQL = RENDER_NEW_NOTES_SQL
PLAN_NOTE_RENAMES_SQL = _with("SELECT * FROM rename_plan")

APPLY_NOTE_PLANS_SQL = _with(
    """
, base AS (SELECT vault_id, path, text, ctime, mtime FROM note_files),
created AS (
  SELECT vault_id, path, text, TIMESTAMP '2024-06-01 00:00:00' AS ctime, TIMESTAMP '2024-06-01 00:00:00' AS mtime
  FROM create_plan c WHERE status = 'ok'
    AND NOT EXISTS (SELECT 1 FROM base b WHERE b.vault_id = c.vault_id AND b.path = c.path)
),
after_create AS (SELECT * FROM base UNION ALL SELECT * FROM created),
moves AS (
  SELECT vault_id, path, new_path FROM rename_plan r WHERE status = 'ok'
    AND NOT EXISTS (SELECT 1 FROM after_create a WHERE a.vault_id = r.vault_id AND a.path = r.new_path)
)
SELECT a.vault_id, coalesce(m.new_path, a.path) AS path, a.text, a.ctime, a.mtime
FROM after_create a LEFT JOIN moves m ON m.vault_id = a.vault_id AND m.path = a.path
"""
)

UNROUTED_LABELS_SQL = _with(
    """
SELECT vault_id, label, count(DISTINCT id) AS n_tasks FROM (
  SELECT vault_id, id,
         CASE coalesce(raw_label, 'todoist') WHEN 'mindfulness' THEN 'journal' WHEN 'discipline' THEN 'journal'
              WHEN 'obsidian' THEN 'fleeter' ELSE coalesce(raw_label, 'todoist') END AS label
  FROM (SELECT vault_id, id,
               unnest(CASE WHEN labels IS NULL OR len(labels) = 0 THEN [NULL::VARCHAR] ELSE labels END) AS raw_label
        FROM payloads WHERE parent_id IS NULL)
  WHERE coalesce(raw_label, 'todoist') <> 'wait'
) l
WHERE NOT EXISTS (SELECT 1 FROM folders f WHERE f.vault_id = l.vault_id AND f.folder = l.label)
GROUP BY ALL
"""
)

NOTES_WITHOUT_TASKS_SQL = _with(
    """
SELECT DISTINCT vault_id, path, ids FROM catalog c
WHERE ids IS NOT NULL AND ids <> ''
  AND NOT EXISTS (SELECT 1 FROM payloads p WHERE p.vault_id = c.vault_id AND p.id = c.ids)
"""
)
