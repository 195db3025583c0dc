"""Small tables made up for one test."""

import tempfile
from datetime import datetime

from vaultweave import schemas


def day(text):
    return datetime.fromisoformat(text)


def tables(spark, **rows):
    """A folder with every input table, empty unless rows are given."""
    root = tempfile.mkdtemp(prefix="small-tables-")
    for name, schema in schemas.INPUTS.items():
        spark.createDataFrame(rows.get(name, []), schema).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root


def task(vault, key, content, parent=None, created="2023-01-01T00:00:00Z", labels=None, completed=False):
    return (vault, key, content, parent, created, labels, f"https://tasks.example/{key}", None, completed, 1, "")


def note(vault, path, text, changed="2024-01-01"):
    return (vault, path, text, day(changed), day(changed))
