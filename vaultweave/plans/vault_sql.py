"""Check SQL (DuckDB) for the vault jobs, used by the tests as an independent
statement of what each job returns.  Input tables are views under their names.
"""

# White space as Python's str.strip() sees it, as an RE2 class.
_WS = r"[\t\n\v\f\r\x{1c}-\x{1f}\x{85}\pZ]"

# The notes a vault scan reads, with their lines.
NOTES_CTE = rf"""
notes AS (
  SELECT vault_id, path,
         regexp_replace(coalesce(text, ''), '\r\n?', chr(10), 'g') AS text,
         date_trunc('second', ctime) AS ctime, date_trunc('second', mtime) AS mtime
  FROM note_files
  WHERE suffix(path, '.md')
    AND strpos(regexp_extract(path, '(?s)^(.*)/[^/]*$', 1), '.') = 0
),
note_lines AS (
  SELECT *, string_split(text, chr(10)) AS lines FROM notes
),
ids AS (
  SELECT vault_id, path,
         CASE WHEN first_line IS NULL THEN []::VARCHAR[]
              ELSE string_split(replace(regexp_replace(string_split(first_line, ':')[-1],
                                '^{_WS}+|{_WS}+$', '', 'g'), '"', ''), ',') END AS ids
  FROM (SELECT vault_id, path,
               list_filter(lines, lambda l: starts_with(l, 'taskid'))[1] AS first_line
        FROM note_lines)
),
tags AS (
  SELECT vault_id, path,
         flatten(list_transform(list_filter(lines, lambda l: contains(l, '#') AND NOT contains(l, '# ')),
                                lambda l: string_split(replace(l, '#', ''), ' '))) AS tags
  FROM note_lines
),
catalog AS (
  SELECT n.vault_id, regexp_extract(n.path, '[^/]*$') AS title, n.path, n.ctime, n.mtime,
         i.id AS ids, t.tags
  FROM notes n
  JOIN tags t USING (vault_id, path)
  JOIN (SELECT vault_id, path, unnest(CASE WHEN len(ids) = 0 THEN [NULL] ELSE ids END) AS id FROM ids) i
    USING (vault_id, path)
),
outlinks AS (
  SELECT n.vault_id, n.path AS file, l.target AS outlinks
  FROM notes n
  LEFT JOIN (
    SELECT vault_id, path, split_part(m, '|', 1) AS target
    FROM (SELECT vault_id, path, unnest(regexp_extract_all(line, '\[\[(.*?)\]\]', 1)) AS m
          FROM (SELECT vault_id, path, unnest(lines) AS line FROM note_lines))
  ) l USING (vault_id, path)
),
edges AS (
  SELECT DISTINCT vault_id, file, outlinks, regexp_replace(regexp_extract(file, '[^/]*$'), '\.md$', '') AS fname
  FROM outlinks
),
degrees AS (
  SELECT o.vault_id, o.file, o.fname, o.outlink_cnt, coalesce(i.inlink_cnt, 0) AS inlink_cnt
  FROM (SELECT vault_id, file, fname, count(DISTINCT outlinks) AS outlink_cnt FROM edges GROUP BY ALL) o
  LEFT JOIN (SELECT vault_id, outlinks, count(DISTINCT file) AS inlink_cnt FROM edges
             WHERE outlinks IS NOT NULL GROUP BY ALL) i
    ON o.vault_id = i.vault_id AND o.fname = i.outlinks
),
orphans AS (
  SELECT * FROM degrees WHERE outlink_cnt + inlink_cnt = 0
),
idle AS (
  SELECT o.vault_id, o.file, o.fname, c.ctime, c.mtime, c.ids AS todoist_id,
         CAST(floor((epoch(TIMESTAMP '2024-06-01 00:00:00') - epoch(greatest(c.ctime, c.mtime))) / 86400) AS BIGINT)
           AS idle_time
  FROM orphans o JOIN catalog c ON o.vault_id = c.vault_id AND o.file = c.path
),
candidates AS (
  SELECT *, TIMESTAMP '2024-06-01 00:00:00' AS archival_timestamp FROM idle WHERE idle_time > 60
),
restores AS (
  SELECT DISTINCT l.vault_id, l.file, l.fname, regexp_extract(l.file, '(?s)^(.*)/[^/]*$', 1) AS folder
  FROM archive_log l
  WHERE EXISTS (SELECT 1 FROM edges e WHERE e.vault_id = l.vault_id AND e.outlinks = l.fname
                AND e.file <> 'Archived Notes.md')
),
cold_latest AS (
  SELECT vault_id, path, text, ctime, mtime FROM (
    SELECT *, row_number() OVER (PARTITION BY vault_id, path ORDER BY mtime DESC NULLS LAST,
                                 ctime DESC NULLS LAST, text) AS rn
    FROM cold_notes) WHERE rn = 1
),
archived_paths AS (SELECT DISTINCT vault_id, file AS path FROM candidates),
hot1 AS (SELECT f.vault_id, f.path, f.text, f.ctime, f.mtime FROM note_files f ANTI JOIN archived_paths a USING (vault_id, path)),
cold1 AS (
  SELECT * FROM cold_latest ANTI JOIN archived_paths USING (vault_id, path)
  UNION ALL
  SELECT f.vault_id, f.path, f.text, f.ctime, f.mtime FROM note_files f SEMI JOIN archived_paths USING (vault_id, path)
),
back AS (
  SELECT c.* FROM cold1 c
  SEMI JOIN (SELECT vault_id, file AS path FROM restores) r USING (vault_id, path)
  ANTI JOIN (SELECT vault_id, path FROM hot1) h USING (vault_id, path)
),
tiers AS (
  SELECT vault_id, 'hot' AS tier, path, text, ctime, mtime FROM hot1
  UNION ALL
  SELECT vault_id, 'hot', path, text, TIMESTAMP '2024-06-01 00:00:00', TIMESTAMP '2024-06-01 00:00:00' FROM back
  UNION ALL
  SELECT vault_id, 'cold', path, text, ctime, mtime FROM cold1 ANTI JOIN back USING (vault_id, path)
)
"""


def _with(body: str) -> str:
    return f"WITH {NOTES_CTE}\n{body}"


SCAN_NOTE_FILES_SQL = _with("SELECT vault_id, path, text, ctime, mtime FROM notes")
NOTE_TASK_IDS_SQL = _with("SELECT vault_id, path, ids FROM ids")
NOTE_TAGS_SQL = _with("SELECT vault_id, path, tags FROM tags")
NOTE_OUTLINKS_SQL = _with("SELECT vault_id, file, outlinks FROM outlinks")
NOTE_CATALOG_SQL = _with("SELECT vault_id, title, path, ctime, mtime, ids, tags FROM catalog")
MARKED_NOTES_SQL = _with("SELECT vault_id, path FROM notes WHERE contains(text, '#todoist')")
LINK_EDGES_SQL = _with("SELECT vault_id, file, outlinks, fname FROM edges")
LINK_DEGREES_SQL = _with("SELECT vault_id, file, fname, outlink_cnt, inlink_cnt FROM degrees")
ORPHAN_NOTES_SQL = _with("SELECT vault_id, file, fname, outlink_cnt, inlink_cnt FROM orphans")
IDLE_ORPHAN_REPORT_SQL = _with("SELECT * FROM idle")
ARCHIVE_CANDIDATES_SQL = _with("SELECT * FROM candidates")
RESTORE_CANDIDATES_SQL = _with("SELECT * FROM restores")
APPLY_TIERING_SQL = _with("SELECT * FROM tiers")

MERGE_ARCHIVE_LOG_SQL = _with(
    """
SELECT u.* FROM (
  SELECT vault_id, file, fname, ctime, mtime, todoist_id, idle_time, archival_timestamp FROM archive_log
  UNION ALL
  SELECT vault_id, file, fname, ctime, mtime, todoist_id, idle_time, archival_timestamp FROM candidates
) u
WHERE u.archival_timestamp = (SELECT max(x.archival_timestamp) FROM (
        SELECT vault_id, file, archival_timestamp FROM archive_log
        UNION ALL SELECT vault_id, file, archival_timestamp FROM candidates) x
      WHERE x.vault_id = u.vault_id AND x.file = u.file)
  AND EXISTS (SELECT 1 FROM tiers t WHERE t.tier = 'cold' AND t.vault_id = u.vault_id AND t.path = u.file)
"""
)

ARCHIVE_INDEX_SQL = _with(
    """
SELECT vault_id, 'Archived Notes.md' AS path,
       string_agg(rn || '. [[' || name || ']]', chr(10) ORDER BY rn) AS text
FROM (
  SELECT vault_id, name,
         row_number() OVER (PARTITION BY vault_id ORDER BY name, path) AS rn
  FROM (SELECT vault_id, path, regexp_replace(regexp_extract(path, '[^/]*$'), '\\.md$', '') AS name
        FROM tiers WHERE tier = 'cold')
)
GROUP BY vault_id
"""
)

FOLDER_CATALOG_SQL = rf"""
SELECT DISTINCT vault_id,
       regexp_replace(replace(regexp_extract(path, '[^/]*$'), '+', ''), '^{_WS}+|{_WS}+$', '', 'g') AS folder,
       path
FROM note_dirs WHERE strpos(path, '.') = 0
"""

DETECT_DELETED_NOTES_SQL = _with(
    """
SELECT p.vault_id, p.title, p.path, p.ctime, p.mtime, p.ids, p.tags
FROM prior_notes p
WHERE p.ids IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM catalog c WHERE c.vault_id = p.vault_id AND c.ids = p.ids)
"""
)

MERGE_TOMBSTONES_SQL = _with(
    """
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
"""
)

BACKLINKS_SQL = _with(
    """
SELECT n.vault_id, n.path AS file, regexp_replace(regexp_extract(n.path, '[^/]*$'), '\\.md$', '') AS fname,
       s.sources, CAST(len(s.sources) AS BIGINT) AS n_sources
FROM notes n
JOIN (SELECT vault_id, outlinks, list_sort(list(DISTINCT file)) AS sources
      FROM edges WHERE outlinks IS NOT NULL GROUP BY ALL) s
  ON s.vault_id = n.vault_id AND s.outlinks = regexp_replace(regexp_extract(n.path, '[^/]*$'), '\\.md$', '')
"""
)

DANGLING_LINKS_SQL = _with(
    """
SELECT vault_id, file, name, count(*) AS n
FROM (SELECT vault_id, file, split_part(outlinks, '#', 1) AS name FROM outlinks WHERE outlinks IS NOT NULL) o
WHERE name <> ''
  AND NOT EXISTS (SELECT 1 FROM notes n WHERE n.vault_id = o.vault_id
                  AND regexp_replace(regexp_extract(n.path, '[^/]*$'), '\\.md$', '') = o.name)
  AND NOT EXISTS (SELECT 1 FROM cold_notes c WHERE c.vault_id = o.vault_id
                  AND regexp_replace(regexp_extract(c.path, '[^/]*$'), '\\.md$', '') = o.name)
GROUP BY ALL
"""
)

TAG_FREQUENCIES_SQL = _with(
    """
SELECT vault_id, tag, count(DISTINCT path) AS n_notes, count(*) AS n_uses
FROM (SELECT vault_id, path, unnest(tags) AS tag FROM tags)
WHERE tag <> ''
GROUP BY ALL
"""
)

DUPLICATE_TASK_NOTES_SQL = _with(
    """
SELECT vault_id, ids AS task_id, list_sort(list(DISTINCT path)) AS paths, count(DISTINCT path) AS n
FROM catalog WHERE ids IS NOT NULL AND ids <> ''
GROUP BY ALL HAVING count(DISTINCT path) >= 2
"""
)

COLD_PATH_CONFLICTS_SQL = """
SELECT f.vault_id, f.path, f.mtime AS live_mtime, c.cold_mtime
FROM note_files f
JOIN (SELECT vault_id, path, max(mtime) AS cold_mtime FROM cold_notes GROUP BY ALL) c USING (vault_id, path)
"""

STALE_INDEX_ENTRIES_SQL = _with(
    """
SELECT coalesce(l.vault_id, c.vault_id) AS vault_id, coalesce(l.name, c.name) AS name,
       CASE WHEN c.name IS NULL THEN 'stale' ELSE 'missing' END AS kind
FROM (SELECT DISTINCT vault_id, outlinks AS name FROM outlinks
      WHERE file = 'Archived Notes.md' AND outlinks IS NOT NULL) l
FULL OUTER JOIN (SELECT DISTINCT vault_id, regexp_replace(regexp_extract(path, '[^/]*$'), '\\.md$', '') AS name
                 FROM cold_notes) c
  ON l.vault_id = c.vault_id AND l.name = c.name
WHERE l.name IS NULL OR c.name IS NULL
"""
)

APPROX_LINK_TARGET_COUNTS_SQL = _with(
    """
SELECT vault_id, CAST(count(DISTINCT outlinks) AS DOUBLE) AS estimate, count(outlinks) AS n_links
FROM outlinks GROUP BY vault_id
"""
)

ARCHIVE_IDLE_NOTES_SQL = _with(
    """
SELECT u.* FROM (
  SELECT vault_id, file, fname, ctime, mtime, todoist_id, idle_time, archival_timestamp FROM archive_log
  UNION ALL
  SELECT vault_id, file, fname, ctime, mtime, todoist_id, idle_time, archival_timestamp FROM candidates
) u
WHERE u.archival_timestamp = (SELECT max(x.archival_timestamp) FROM (
        SELECT vault_id, file, archival_timestamp FROM archive_log
        UNION ALL SELECT vault_id, file, archival_timestamp FROM candidates) x
      WHERE x.vault_id = u.vault_id AND x.file = u.file)
  AND EXISTS (SELECT 1 FROM cold1 c WHERE c.vault_id = u.vault_id AND c.path = u.file)
"""
)

RESTORE_LINKED_NOTES_SQL = _with(
    """
SELECT c.vault_id, c.path, c.text, TIMESTAMP '2024-06-01 00:00:00' AS ctime, TIMESTAMP '2024-06-01 00:00:00' AS mtime
FROM cold_latest c
SEMI JOIN (SELECT vault_id, file AS path FROM restores) r USING (vault_id, path)
ANTI JOIN (SELECT vault_id, path FROM note_files) f USING (vault_id, path)
"""
)

ARCHIVE_FORECAST_SQL = _with(
    """
SELECT DISTINCT vault_id, file, fname, idle_time,
       CAST(greatest(ctime, mtime) + INTERVAL 61 DAY AS DATE) AS archivable_on
FROM idle WHERE idle_time IS NOT NULL AND idle_time <= 60
"""
)

DOCUMENT_TEXTS_SQL = "SELECT vault_id, path, text FROM note_files WHERE text IS NOT NULL"

CHANGED_NOTES_SQL = _with("""
SELECT vault_id, path, change, mtime FROM (
  SELECT coalesce(n.vault_id, p.vault_id) AS vault_id, coalesce(n.path, p.path) AS path,
    CASE WHEN p.path IS NULL THEN 'added' WHEN n.path IS NULL THEN 'removed'
         WHEN date_trunc('second', n.mtime) IS DISTINCT FROM p.mtime THEN 'edited' END AS change,
    CASE WHEN n.path IS NULL THEN p.mtime ELSE date_trunc('second', n.mtime) END AS mtime
  FROM notes n FULL JOIN (
    SELECT vault_id, path, date_trunc('second', max(mtime)) AS mtime FROM prior_notes GROUP BY vault_id, path
  ) p ON n.vault_id = p.vault_id AND n.path = p.path
) WHERE change IS NOT NULL""")
