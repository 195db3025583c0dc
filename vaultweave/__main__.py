"""Command line: run one job over a folder of landed tables.

    python -m vaultweave sync /data/landed
    python -m vaultweave archive_candidates /data/landed --out /data/reports/archive --show 20

Without ``--out`` the first rows are printed.  The session comes from the
environment (``spark-submit`` settings) or a local one is built.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from vaultweave.plans import edits, erase, notes, sync, tasks, vault


def jobs() -> dict:
    """Every job of ``(spark, tables_folder)`` in the plans modules, by name."""
    found = {}
    for module in (vault, tasks, notes, sync, edits, erase):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and list(inspect.signature(fn).parameters) == ["spark", "root"]:
                found[name] = fn
    found["sync"] = sync.sync_run
    return found


def main(argv: list[str] | None = None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="vaultweave", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("tables", help="folder holding the landed tables (<name>.parquet)")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)

    spark = SparkSession.getActiveSession()
    if spark is None:
        from vaultweave.session import build_session

        spark = build_session()
    result = available[args.job](spark, args.tables)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=80)


if __name__ == "__main__":
    main()
