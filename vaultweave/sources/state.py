"""Durable state kept between sync runs, as Parquet run directories.

Spark cannot safely overwrite a table it is reading, so every run writes new
directories and then commits them by appending one row per table to a small
manifest table.  Readers only see committed directories: a run that stopped
half way leaves files nobody reads.

Layout under ``root``::

    <table>/run=<run_id>/part-*.parquet              data written by one run
    <table>/run=<run_id>/bucket=<b>/part-*.parquet   the same, by bucket of vaults
    _manifest/part-*.json                            (run_id, table, mode, bucket, at) per commit

``mode`` is ``replace`` (the run wrote the whole table) or ``append`` (the run
wrote only new rows).  Reading a table unions its latest ``replace`` directory
with every later committed ``append`` directory, so an append-only history never
has to be rewritten.

Tables written with ``write_buckets`` are kept by bucket, each with its own replacements
and appends.  A run that changes a few vaults replaces the buckets these are in, and all
other files stay as they are.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MANIFEST = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("table", T.StringType()),
        T.StructField("mode", T.StringType()),
        T.StructField("bucket", T.IntegerType()),
        T.StructField("at", T.StringType()),
    ]
)
# Vaults are dealt to this many buckets; a store keeps the number it was first written with.
BUCKETS = 64
# Buckets that are rewritten in place are merged to few files again once they have more than this many.
FILES = 16


def vault_bucket() -> Column:
    return F.pmod(F.xxhash64("vault_id"), F.lit(BUCKETS)).cast("int")


def buckets_of(*tables: DataFrame) -> list[int]:
    """The buckets of all vaults in the tables, at most ``BUCKETS`` numbers."""
    found = reduce(DataFrame.union, [t.select(vault_bucket().alias("b")) for t in tables])
    return sorted(r.b for r in found.distinct().collect())


def new_run_id() -> str:
    """Sortable, unique run id: nanosecond clock plus a random suffix."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


class RunStore:
    """Committed, append-friendly table state under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.own_runs: set[str] = set()

    def _manifest(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(MANIFEST).json(f"{self.root}/_manifest")
        except AnalysisException:
            return None

    def committed(self, table: str) -> list[tuple[str, str, int | None]]:
        """Committed ``(run_id, mode, bucket)`` entries of ``table``, in the order of their commits.

        The manifest holds a small row per commit and bucket, so collecting the entries of
        one table is bounded by the number of runs, not by the data.
        """
        m = self._manifest()
        if m is None:
            return []
        rows = m.filter(F.col("table") == table).select("at", "run_id", "mode", "bucket").distinct().orderBy("at", "run_id").collect()
        return [(r.run_id, r.mode, r.bucket) for r in rows]

    def tables(self) -> list[str]:
        """Names of all tables ever committed."""
        m = self._manifest()
        return [] if m is None else sorted(r.table for r in m.select("table").distinct().collect())

    def schema(self, table: str) -> T.StructType:
        """The columns ``table`` was last written with; none if it never had a row."""
        filled = [entry for entry in self.committed(table) if entry[1] != "clear"]
        if not filled:
            return T.StructType([])
        run_id, _, bucket = filled[-1]
        return self.spark.read.parquet(self.data_path(table, run_id) + ("" if bucket is None else f"/bucket={bucket}")).schema

    def outdated(self, table: str, source: str) -> list[int]:
        """Buckets of ``source`` written since ``table``, which is made from it bucket by bucket, last was."""
        m = self._manifest()
        if m is None:
            return []
        at = lambda name: F.coalesce(F.max(F.when(F.col("table") == name, F.col("at"))), F.lit(""))
        return sorted(r.bucket for r in m.groupBy("bucket").agg(at(source).alias("now"), at(table).alias("then")).filter("now > then").collect())

    def data_path(self, table: str, run_id: str) -> str:
        return f"{self.root}/{table}/run={run_id}"

    def paths(self, table: str, buckets: Sequence[int] | None = None) -> list[str]:
        """Directories making up the current state of ``table``, or of some of its buckets."""
        current: dict[int | None, list[str]] = {}
        for run_id, mode, bucket in self.committed(table):
            path = self.data_path(table, run_id) + ("" if bucket is None else f"/bucket={bucket}")
            if mode != "append":
                current[bucket] = []
            if mode != "clear":
                current.setdefault(bucket, []).append(path)
        return [p for bucket, found in current.items() if buckets is None or bucket in buckets for p in found]

    def read(self, table: str, schema: T.StructType, buckets: Sequence[int] | None = None) -> DataFrame:
        """The committed state of ``table``, or of some of its buckets; a table never written reads as empty."""
        found = self.paths(table, buckets)
        if not found:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*found)

    def version(self, table: str) -> str:
        """Id of the last committed run that wrote ``table``; '' if none did."""
        entries = self.committed(table)
        return entries[-1][0] if entries else ""

    def read_last(self, table: str, schema: T.StructType) -> DataFrame:
        """Only what the last committed run wrote to ``table``."""
        return self.spark.read.schema(schema).parquet(self.data_path(table, self.version(table)))

    def compact(self, table: str, schema: T.StructType) -> DataFrame:
        """Merge all appends of ``table`` into one run, so that its number of files follows
        from its size, and return it.  Readers switch over when the run commits; the old
        files stay valid until then.  If another run wrote the table meanwhile, nothing is
        committed and ``RuntimeError`` is raised."""
        before = self.version(table)
        run = self.begin()
        run.write(table, self.read(table, schema).hint("rebalance"))
        if self.version(table) != before:
            raise RuntimeError(f"{table} was written while it was merged; merge it again")
        run.commit()
        return self.read(table, schema)

    def superseded(self, table: str) -> list[str]:
        """Directories of ``table`` that later runs replaced; new readers no longer use them."""
        every = {self.data_path(table, run_id) + ("" if b is None else f"/bucket={b}") for run_id, mode, b in self.committed(table) if mode != "clear"}
        return sorted(every - set(self.paths(table)))

    def empty_superseded(self, table: str, schema: T.StructType) -> list[str]:
        """Empty the superseded directories that this object's own runs wrote, and return those that
        others did, for whoever keeps the storage to remove."""
        others = []
        for path in self.superseded(table):
            if path.split("/run=")[1].split("/")[0] in self.own_runs:
                self.spark.createDataFrame([], schema).write.mode("overwrite").parquet(path)
            else:
                others.append(path)
        return others

    def begin(self) -> "Run":
        run = Run(self, new_run_id())
        self.own_runs.add(run.run_id)
        return run


class Run:
    """One run: write tables, then commit them together."""

    def __init__(self, store: RunStore, run_id: str):
        self.store = store
        self.run_id = run_id
        self.written: list[tuple[str, str, int | None]] = []

    def write(self, table: str, df: DataFrame, mode: str = "replace") -> str:
        """Write ``df`` as this run's directory of ``table``; not visible until commit."""
        if mode not in ("replace", "append"):
            raise ValueError(mode)
        path = self.store.data_path(table, self.run_id)
        df.write.mode("overwrite").option("compression", "zstd").parquet(path)
        self.written.append((table, mode, None))
        return path

    def write_buckets(
        self, table: str, df: DataFrame, buckets: Sequence[int] | None = None, mode: str = "replace", in_place: bool = False
    ) -> None:
        """Write ``df`` by bucket: it replaces what the given ``buckets`` (all by default) held, or is added to them.

        ``df`` must only have rows of these buckets.  With ``in_place``, most of them come from the stored table:
        they are written where they were read, without a shuffle, until buckets have over ``FILES`` files on average."""
        path = self.store.data_path(table, self.run_id)
        dealt = df.withColumn("bucket", vault_bucket())
        if not in_place or len(self.store.read(table, df.schema, buckets).inputFiles()) > FILES * len(buckets or range(BUCKETS)):
            dealt = dealt.hint("rebalance", "bucket")
        dealt.write.partitionBy("bucket").option("compression", "zstd").parquet(path)
        filled = {r.bucket for r in df.sparkSession.read.schema("bucket int").parquet(path).distinct().collect()}
        replaced = [] if mode == "append" else range(BUCKETS) if buckets is None else buckets
        self.written += [(table, mode, b) for b in sorted(filled)] + [(table, "clear", b) for b in replaced if b not in filled]

    def commit(self) -> None:
        """Make every table written by this run visible at once."""
        at = new_run_id()
        rows = [(self.run_id, *entry, at) for entry in self.written]
        if rows:
            self.store.spark.createDataFrame(rows, MANIFEST).coalesce(1).write.mode("append").json(
                f"{self.store.root}/_manifest"
            )
