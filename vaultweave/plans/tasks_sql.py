"""Check SQL (DuckDB) for the task jobs, used by the tests as an independent
statement of what each job returns.  Input tables are views under their names.
"""

# ISO-8601 UTC with or without a fraction, parsed at whole seconds; null otherwise.
_PARSE = "date_trunc('second', try_strptime({0}, ['%Y-%m-%dT%H:%M:%S.%fZ', '%Y-%m-%dT%H:%M:%SZ']))"


def parse(col: str) -> str:
    return _PARSE.format(col)


def local(col: str) -> str:
    return f"({parse(col)} + INTERVAL 330 MINUTE)"


HISTORY_COLS = (
    "vault_id, uid, completed_at, id, content, parent_id, created_at, labels, url, due_date, due_is_recurring, "
    "due_string, due_datetime, is_completed, priority, description, load_timestamp"
)

TASKS_CTE = f"""
payloads AS (SELECT DISTINCT * FROM task_payloads),
completions AS (SELECT DISTINCT vault_id, id, task_id, completed_at FROM task_completions),
enriched AS (
  SELECT c.vault_id, c.id AS uid, c.completed_at, p.id, p.content, p.parent_id, p.created_at, p.labels, p.url,
         p.due, p.is_completed, p.priority, p.description
  FROM completions c JOIN payloads p ON p.vault_id = c.vault_id AND p.id = c.task_id
),
history AS (
  SELECT vault_id, uid, {local('completed_at')} AS completed_at, id, content, parent_id,
         {local('created_at')} AS created_at, labels, url,
         struct_extract(due, 'date') AS due_date, struct_extract(due, 'is_recurring') AS due_is_recurring,
         struct_extract(due, 'string') AS due_string, {parse("struct_extract(due, 'datetime')")} AS due_datetime,
         is_completed, priority, description, TIMESTAMP '2024-06-01 00:00:00' AS load_timestamp
  FROM enriched WHERE {parse('completed_at')} IS NOT NULL
),
active AS (
  SELECT vault_id, NULL::VARCHAR AS uid, NULL::TIMESTAMP AS completed_at, id, content, parent_id,
         {local('created_at')} AS created_at, labels, url,
         struct_extract(due, 'date') AS due_date, struct_extract(due, 'is_recurring') AS due_is_recurring,
         struct_extract(due, 'string') AS due_string, {parse("struct_extract(due, 'datetime')")} AS due_datetime,
         is_completed, priority, description, TIMESTAMP '2024-06-01 00:00:00' AS load_timestamp
  FROM payloads WHERE is_completed = false
),
unified AS (
  SELECT {HISTORY_COLS} FROM active UNION ALL SELECT {HISTORY_COLS} FROM history
),
collisions AS (
  SELECT u.*, lower(u.content) AS t FROM unified u
  WHERE u.parent_id IS NULL
    AND (SELECT count(*) FROM unified x WHERE x.vault_id = u.vault_id
           AND lower(x.content) IS NOT DISTINCT FROM lower(u.content)) > 1
    AND (SELECT count(*) FROM unified x WHERE x.vault_id = u.vault_id AND x.id IS NOT DISTINCT FROM u.id
           AND lower(x.content) IS NOT DISTINCT FROM lower(u.content)) = 1
),
all_tasks AS (
  SELECT {HISTORY_COLS} FROM unified u
  WHERE NOT EXISTS (SELECT 1 FROM collisions c WHERE c.vault_id = u.vault_id
                    AND c.t IS NOT DISTINCT FROM lower(u.content))
  UNION ALL
  SELECT {HISTORY_COLS} FROM (
    SELECT *, row_number() OVER (PARTITION BY vault_id, t ORDER BY created_at DESC NULLS LAST, id) AS rn
    FROM collisions) WHERE rn = 1
),
modified AS (
  SELECT p.vault_id, p.uid, p.id, p.content, p.created_at,
         greatest(p.created_at, (SELECT max(k.created_at) FROM all_tasks k
                                 WHERE k.vault_id = p.vault_id AND k.parent_id = p.id)) AS task_modified
  FROM (SELECT DISTINCT vault_id, uid, id, content, created_at FROM all_tasks WHERE parent_id IS NULL) p
)
"""


def _with(body: str) -> str:
    return f"WITH {TASKS_CTE}\n{body}"


INGEST_COMPLETIONS_SQL = _with(f"SELECT {HISTORY_COLS} FROM history")
ENRICH_COMPLETIONS_SQL = _with("SELECT * FROM enriched")
CONFORM_ACTIVE_TASKS_SQL = _with(f"SELECT {HISTORY_COLS} FROM active")
UNIFY_TASKS_SQL = _with("SELECT * FROM unified")
TITLE_COLLISIONS_SQL = _with("SELECT * FROM collisions")
RESOLVE_TITLE_COLLISIONS_SQL = _with("SELECT * FROM all_tasks")
REFRESH_TASK_TABLE_SQL = RESOLVE_TITLE_COLLISIONS_SQL
TASK_LAST_MODIFIED_SQL = _with("SELECT * FROM modified")

VALIDATE_COMPLETIONS_SQL = _with(
    f"""
SELECT vault_id, id, task_id, completed_at, completed_utc,
       CASE WHEN completed_at IS NULL THEN 'missing_time'
            WHEN completed_utc IS NULL THEN 'bad_time'
            WHEN NOT EXISTS (SELECT 1 FROM payloads p WHERE p.vault_id = c.vault_id AND p.id = c.task_id)
              THEN 'unknown_task'
            WHEN row_number() OVER (PARTITION BY vault_id, id) > 1 THEN 'repeat' END AS issue
FROM (SELECT *, {parse('completed_at')} AS completed_utc FROM task_completions) c
"""
)

UNMATCHED_COMPLETIONS_SQL = _with(
    f"""
SELECT vault_id, id, any_value(task_id) AS task_id, any_value({local('completed_at')}) AS completed_at,
       count(*) AS copies
FROM task_completions c
WHERE {parse('completed_at')} IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM payloads p WHERE p.vault_id = c.vault_id AND p.id = c.task_id)
GROUP BY vault_id, id
"""
)

DUPLICATE_COMPLETION_DELIVERIES_SQL = """
SELECT vault_id, id, count(*) AS copies FROM task_completions GROUP BY ALL HAVING count(*) > 1
"""

LATE_COMPLETIONS_SQL = f"""
SELECT vault_id, id, CAST(floor(epoch(landed_at) - epoch(t)) AS BIGINT) AS lag_seconds
FROM (SELECT DISTINCT vault_id, id, landed_at, {parse('completed_at')} AS t FROM task_completions)
WHERE t IS NOT NULL AND landed_at > t + INTERVAL 24 HOUR
"""

DAILY_COMPLETIONS_SQL = _with(
    "SELECT vault_id, CAST(completed_at AS DATE) AS day, count(DISTINCT uid) AS n, count(DISTINCT id) AS n_tasks "
    "FROM history GROUP BY ALL"
)

COMPLETION_LATENCY_SQL = _with(
    """
SELECT vault_id, id, CAST(floor(epoch(min(completed_at)) - epoch(min(created_at))) AS BIGINT) AS seconds
FROM history GROUP BY ALL
"""
)

RECURRING_COMPLETION_COUNTS_SQL = _with(
    """
SELECT vault_id, id, count(DISTINCT uid) AS n, min(completed_at) AS first_at, max(completed_at) AS last_at,
       bool_or(due_is_recurring) AS is_recurring
FROM history GROUP BY ALL
"""
)

VALIDATE_TASK_PAYLOADS_SQL = _with(
    f"""
SELECT vault_id, id, {parse('created_at')} IS NULL AS bad_created, labels IS NULL AS null_labels,
       parent_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM payloads q WHERE q.vault_id = p.vault_id
                                             AND q.id = p.parent_id) AS dangling_parent,
       coalesce(parent_id = id, false) AS self_parent
FROM payloads p
"""
)

FLATTEN_DUE_SQL = _with(
    """
SELECT vault_id, id, struct_extract(due, 'date') AS due_date, struct_extract(due, 'is_recurring') AS due_is_recurring,
       struct_extract(due, 'string') AS due_string, struct_extract(due, 'datetime') AS due_datetime
FROM payloads
"""
)

NORMALIZE_TASK_TIMES_SQL = _with(
    f"SELECT vault_id, id, {local('created_at')} AS created_at, "
    f"{parse("struct_extract(due, 'datetime')")} AS due_datetime FROM payloads"
)

CLEAN_TASK_TITLES_SQL = _with(
    r"""
SELECT vault_id, id,
       array_to_string(list_transform(string_split(array_to_string(
           list_filter(string_split(content, ' '), lambda w: NOT contains(w, '@')), ' '), ' '),
           lambda w: upper(w[1:1]) || lower(w[2:])), ' ') AS create_title,
       regexp_replace(array_to_string(list_filter(string_split(content, ' '),
           lambda w: NOT contains(w, '@') AND NOT contains(w, '!')), ' '),
           '^[\t\n\v\f\r\x{1c}-\x{1f}\x{85}\pZ]+|[\t\n\v\f\r\x{1c}-\x{1f}\x{85}\pZ]+$', '', 'g') AS rename_title
FROM payloads
"""
)

TASK_ROOT_ANCESTORS_SQL = """
WITH RECURSIVE p AS (SELECT DISTINCT vault_id, id, parent_id FROM task_payloads),
n AS (SELECT vault_id, count(*) AS size FROM p GROUP BY vault_id),
walk(vault_id, id, cur, depth) AS (
  SELECT vault_id, id, id, 0 FROM p
  UNION ALL
  SELECT w.vault_id, w.id, q.id, w.depth + 1
  FROM walk w JOIN p c ON c.vault_id = w.vault_id AND c.id = w.cur
  JOIN p q ON q.vault_id = c.vault_id AND q.id = c.parent_id
  JOIN n ON n.vault_id = w.vault_id
  WHERE w.depth <= n.size
),
ends AS (
  SELECT w.vault_id, w.id, w.cur, w.depth FROM walk w JOIN p c ON c.vault_id = w.vault_id AND c.id = w.cur
  WHERE c.parent_id IS NULL OR NOT EXISTS (SELECT 1 FROM p q WHERE q.vault_id = c.vault_id AND q.id = c.parent_id)
)
SELECT p.vault_id, p.id, e.cur AS root_id, CAST(e.depth AS BIGINT) AS depth
FROM p LEFT JOIN ends e ON e.vault_id = p.vault_id AND e.id = p.id
"""

TASK_TREE_PROGRESS_SQL = (
    TASK_ROOT_ANCESTORS_SQL.replace(
        "SELECT p.vault_id, p.id, e.cur AS root_id, CAST(e.depth AS BIGINT) AS depth\nFROM p LEFT JOIN ends e ON e.vault_id = p.vault_id AND e.id = p.id",
        ", anc AS (SELECT p.vault_id, p.id, e.cur AS root_id, e.depth FROM p LEFT JOIN ends e ON e.vault_id = p.vault_id AND e.id = p.id),\n"
        "done AS (SELECT DISTINCT vault_id, id, is_completed FROM task_payloads)\n"
        "SELECT r.vault_id, r.id AS root_id,\n"
        "  (SELECT count(*) FROM anc a WHERE a.vault_id = r.vault_id AND a.root_id = r.id AND a.depth > 0) AS n_subtasks,\n"
        "  (SELECT count(*) FROM anc a JOIN done d ON d.vault_id = a.vault_id AND d.id = a.id\n"
        "   WHERE a.vault_id = r.vault_id AND a.root_id = r.id AND a.depth > 0 AND d.is_completed) AS n_completed\n"
        "FROM anc r WHERE r.depth = 0",
    )
)
