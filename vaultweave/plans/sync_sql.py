"""Check SQL (DuckDB) for the per-vault sync counts."""

from vaultweave.plans.tasks_sql import TASKS_CTE
from vaultweave.plans.vault_sql import NOTES_CTE

VAULT_SYNC_COUNTS_SQL = f"""
WITH {NOTES_CTE}, {TASKS_CTE},
restored AS (
  SELECT c.vault_id, c.path FROM cold_latest c
  SEMI JOIN (SELECT vault_id, file AS path FROM restores) r USING (vault_id, path)
  ANTI JOIN (SELECT vault_id, path FROM note_files) f USING (vault_id, path)
),
unknown AS (
  SELECT vault_id, count(DISTINCT id) AS n FROM task_completions c
  WHERE completed_at IS NOT NULL
    AND date_trunc('second', try_strptime(completed_at, ['%Y-%m-%dT%H:%M:%S.%fZ', '%Y-%m-%dT%H:%M:%SZ'])) IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM payloads p WHERE p.vault_id = c.vault_id AND p.id = c.task_id)
  GROUP BY vault_id
),
vaults AS (SELECT vault_id FROM task_completions UNION SELECT vault_id FROM note_files)
SELECT v.vault_id,
       coalesce((SELECT count(DISTINCT path) FROM notes x WHERE x.vault_id = v.vault_id), 0) AS n_notes,
       coalesce((SELECT count(*) FROM orphans x WHERE x.vault_id = v.vault_id), 0) AS n_orphans,
       coalesce((SELECT count(DISTINCT file) FROM candidates x WHERE x.vault_id = v.vault_id), 0) AS n_archived,
       coalesce((SELECT count(*) FROM restored x WHERE x.vault_id = v.vault_id), 0) AS n_restored,
       coalesce((SELECT count(*) FROM history x WHERE x.vault_id = v.vault_id), 0) AS n_completions,
       coalesce((SELECT n FROM unknown x WHERE x.vault_id = v.vault_id), 0) AS n_unmatched
FROM vaults v
"""
