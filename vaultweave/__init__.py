"""vaultweave: reconcile task feeds with vaults of linked Markdown notes on Spark.

The library ingests task completions incrementally, mines task ids, tags and wiki
links from note text, tracks deleted notes between snapshots, plans which notes to
create or rename, and uses the link graph to move idle, unlinked notes to a cold
tier and bring them back once they are linked again.  Every table carries a
``vault_id`` and every join, group and window is keyed by it first, so many vaults
are processed in one Spark job.

Layout:

* ``functions``  column expressions (time parsing, text mining, path helpers)
* ``sources``    typed table readers, run-directory state, file export and scan
* ``operators``  pure ``DataFrame -> DataFrame`` steps
* ``plans``      jobs that read the tables and compose the operators
* ``streaming``  the incremental completion ingest
"""

__all__ = ["NOW", "OFFSET_MINUTES", "IDLE_DAYS", "INDEX_NOTE"]

# Defaults shared by the jobs.  ``NOW`` is the clock a sync run is stamped with.
NOW = "2024-06-01 00:00:00"
OFFSET_MINUTES = 330
IDLE_DAYS = 60
INDEX_NOTE = "Archived Notes.md"
