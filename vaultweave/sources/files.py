"""Documents as files: write a document table out as one text file per row, and
scan a tree of vault folders back into a document table.

Files are written, listed and read inside tasks, so neither direction passes names or
texts through the driver.  A root is a URI (``file:///``, ``hdfs://``, ``s3://``) or a
local path, on storage that all machines reach.  Layout: ``<root>/<vault_id>/<path>``.
"""

from __future__ import annotations

import errno
import hashlib
import os
import uuid
from collections.abc import Iterator
from datetime import datetime, timedelta, timezone

import pandas as pd
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultweave import OFFSET_MINUTES, schemas
from vaultweave.operators.common import materialize
from vaultweave.sources.state import RunStore, buckets_of, new_run_id

EXPORTED = "vault_id long, path string, n_bytes long, stored_path string, error string"
LISTED_AT_ONCE = 10_000
READ_BYTES = 16 << 20

# The task functions below travel to executors by value, so executors need not
# have this package installed.
cloudpickle.register_pickle_by_value(__import__(__name__, fromlist=["_"]))


def _storage(root: str) -> tuple[fs.FileSystem, str]:
    system, base = fs.FileSystem.from_uri(root)
    return system, base.rstrip("/")


def short_name(name: str) -> str:
    """A name of at most about 100 bytes for one that storage refuses: its start, a hash
    of the whole, so that it stays unique, and its extension."""
    stem, dot, ext = name.rpartition(".")
    suffix = f"~{hashlib.sha1(name.encode()).hexdigest()[:16]}" + (f".{ext}" if dot and len(ext) <= 16 else "")
    return name.encode()[:64].decode("utf-8", errors="ignore") + suffix if len(name.encode()) > 100 else name


def _safe_relative(path: str) -> bool:
    parts = path.split("/")
    return bool(path) and not path.startswith("/") and not {"", ".", ".."} & set(parts)


def _put(system: fs.FileSystem, written: str, folder: str, path: str) -> str:
    """Move a written file to ``path`` below ``folder`` and return the path it got: the
    longest names are shortened, one by one, only while storage refuses them."""
    names = path.split("/")
    while True:
        target = "/".join([folder, *names])
        try:
            system.create_dir(target.rpartition("/")[0], recursive=True)
            system.move(written, target)
            return "/".join(names)
        except OSError as e:
            longest = max(range(len(names)), key=lambda i: len(names[i].encode()))
            short = short_name(names[longest])
            if e.errno != errno.ENAMETOOLONG or short == names[longest]:
                raise
            names[longest] = short


def _write_files(root: str):
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, base = _storage(root)
        system.create_dir(f"{base}/_partial", recursive=True)
        for pdf in batches:
            out = []
            for vault_id, path, body in zip(pdf["vault_id"], pdf["path"], pdf["text"]):
                if not _safe_relative(path):
                    out.append((vault_id, path, None, None, "outside_vault"))
                    continue
                # Written under a name of its own and moved into place, so a retried
                # task or a reader never sees a half-written file.
                data, written = body.encode("utf-8"), f"{base}/_partial/{uuid.uuid4().hex}"
                with system.open_output_stream(written, compression=None) as stream:
                    stream.write(data)
                stored = _put(system, written, f"{base}/{vault_id}", path)
                out.append((vault_id, path, len(data), None if stored == path else stored, None))
            yield pd.DataFrame(out, columns=["vault_id", "path", "n_bytes", "stored_path", "error"]).astype({"n_bytes": "Int64"})

    return write


def export_documents(docs: DataFrame, root: str) -> DataFrame:
    """Write each row with a text as ``<root>/<vault_id>/<path>``, UTF-8, byte for
    byte, and return ``(vault_id, path, n_bytes)`` of the files written.

    Writing is idempotent per path, so a retried or repeated task leaves the same
    files.  Where storage refuses a name as too long, the file is stored under a
    shortened one.  The listing of every row, with the stored path of such files and
    an ``error`` for paths leaving the vault, is saved under ``<root>/_exported/`` (not
    a vault folder); it runs the export once, keeps its outcome durable and lets
    ``scan_documents`` restore the original paths.
    """
    rows = docs.filter(F.col("text").isNotNull()).select("vault_id", "path", "text")
    written = rows.mapInPandas(_write_files(root), EXPORTED)
    listing = f"{root.rstrip('/')}/_exported/{new_run_id()}"
    written.write.parquet(listing)
    done = docs.sparkSession.read.parquet(listing)
    return done.filter(F.col("error").isNull()).select("vault_id", "path", "n_bytes")


def _list_folders(root: str):
    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, base = _storage(root)
        for pdf in batches:
            for folder in pdf["path"]:
                found = system.get_file_info(fs.FileSelector(f"{base}/{folder}" if folder else base))
                for i in range(0, len(found), LISTED_AT_ONCE):
                    part = found[i : i + LISTED_AT_ONCE]
                    columns = {
                        "path": [f.path[len(base) + 1 :] for f in part],
                        "is_folder": [f.type == fs.FileType.Directory for f in part],
                        "n_bytes": [f.size for f in part],
                        "changed_ns": [f.mtime_ns for f in part],
                    }
                    yield pd.DataFrame(columns).astype({"n_bytes": "Int64", "changed_ns": "Int64"})

    return walk


def list_vaults(spark: SparkSession, root: str) -> DataFrame:
    """``(vault_id, path, is_folder, n_bytes, changed_ns)`` of everything inside the vault folders.

    Folders are listed level by level, all those of a level in parallel, so a large
    vault is spread over many tasks.
    """
    folders = spark.createDataFrame([("",)], "path string")
    levels = None
    while not folders.isEmpty():
        tasks = max(1, spark.sparkContext.defaultParallelism)
        level = folders.repartition(tasks, "path").mapInPandas(_list_folders(root), "path string, is_folder boolean, n_bytes bigint, changed_ns bigint")
        level = materialize(level.filter(F.col("path").rlike("^-?[0-9]+(/|$)")))
        levels = level if levels is None else levels.unionByName(level)
        folders = level.filter("is_folder").select("path")
    parts = F.split("path", "/", 2)
    return levels.filter(F.col("path").contains("/")).select(parts[0].cast("bigint").alias("vault_id"), parts[1].alias("path"), "is_folder", "n_bytes", "changed_ns")


def _read_files(root: str, offset_minutes: int):
    shift = timedelta(minutes=offset_minutes)

    def local_time(moment: datetime) -> datetime:
        return moment.astimezone(timezone.utc).replace(tzinfo=None, microsecond=0) + shift

    def frame(rows: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=["vault_id", "path", "text", "ctime", "mtime"]).astype({"ctime": "datetime64[us]", "mtime": "datetime64[us]"})

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, base = _storage(root)
        for pdf in batches:
            rows, size = [], 0
            for vault_id, stored, path in zip(pdf["vault_id"], pdf["stored"], pdf["path"]):
                full = f"{base}/{vault_id}/{stored}"
                with system.open_input_file(full) as stream:
                    data = stream.read()
                created = None
                if isinstance(system, fs.LocalFileSystem):
                    created = local_time(datetime.fromtimestamp(os.stat(full).st_ctime, timezone.utc))
                rows.append((vault_id, path, data.decode("utf-8", errors="replace"), created, local_time(system.get_file_info(full).mtime)))
                size += len(data)
                if size > READ_BYTES:
                    yield frame(rows)
                    rows, size = [], 0
            if rows:
                yield frame(rows)

    return read


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """``(vault_id, stored, path, n_bytes, changed_ns)`` of every file below ``<root>/<vault_id>/``: the path it is
    stored under, and the one it was exported from."""
    found = list_vaults(spark, root).filter(~F.col("is_folder")).select("vault_id", F.col("path").alias("stored"), "n_bytes", "changed_ns")
    system, base = _storage(root)
    renamed = spark.createDataFrame([], "vault_id long, stored string, path string")
    if system.get_file_info(f"{base}/_exported").type == fs.FileType.Directory:
        renamed = (
            spark.read.schema(EXPORTED).parquet(f"{root.rstrip('/')}/_exported/*")
            .filter(F.col("stored_path").isNotNull())
            .select("vault_id", F.col("stored_path").alias("stored"), "path")
            .distinct()
        )
    return found.join(renamed, ["vault_id", "stored"], "left").select(
        "vault_id", "stored", F.coalesce("path", "stored").alias("path"), "n_bytes", "changed_ns"
    )


def read_files(files: DataFrame, root: str, offset_minutes: int = OFFSET_MINUTES) -> DataFrame:
    """The listed ``files`` as documents, spread evenly over tasks, which read a few megabytes at a time."""
    spark = files.sparkSession
    tasks = max(1, spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    named = files.select("vault_id", "stored", "path")
    return named.repartition(tasks, "vault_id", "path").mapInPandas(_read_files(root, offset_minutes), schemas.DOCS)


def scan_documents(spark: SparkSession, root: str, suffix: str = "", offset_minutes: int = OFFSET_MINUTES) -> DataFrame:
    """Read every file under ``<root>/<vault_id>/`` whose name ends in ``suffix`` into a
    document table.

    Unlike Spark's file sources this keeps empty files and names starting with
    '_' or '.', which are notes to a vault.  File times are shifted from UTC by
    ``offset_minutes``, like those of tasks; storage that keeps no creation time gives a null ``ctime``.
    """
    return read_files(list_files(spark, root).filter(F.col("path").endswith(suffix)), root, offset_minutes)


def rescan_documents(store: RunStore, root: str, offset_minutes: int = OFFSET_MINUTES) -> DataFrame:
    """``scan_documents`` of all files, opening only those that are new or have another size or time than in
    the listing that the last call left in ``store``; the column ``reread`` tells which.

    The store keeps the texts next to the listing.  Buckets of vaults without a change keep their files.
    """
    spark, key = store.spark, ["vault_id", "path"]
    same = [*key, "stored", "n_bytes", "changed_ns"]
    found = materialize(list_files(spark, root))
    held = store.read("files", schemas.FILES)
    opened = materialize(found.join(held.select(*same), same, "left_anti"))
    gone = held.select(*key).join(found.select(*key), key, "left_anti")
    touched = buckets_of(opened, gone)
    if touched:
        new = read_files(opened, root, offset_minutes).join(opened, key)
        kept = store.read("files", schemas.FILES, touched).join(found.select(*same), same, "left_semi")
        run = store.begin()
        run.write_buckets("files", kept.select(*schemas.FILES.fieldNames()).unionByName(new.select(*schemas.FILES.fieldNames())), touched)
        run.commit()
    marked = opened.select(*key, F.lit(True).alias("reread"))
    documents = store.read("files", schemas.FILES).join(marked, key, "left")
    return documents.select(*schemas.DOCS.fieldNames(), F.coalesce("reread", F.lit(False)).alias("reread"))


def scan_folders(spark: SparkSession, root: str) -> DataFrame:
    """Every folder under ``<root>/<vault_id>/`` as ``(vault_id, path)``, empty and
    dotted ones included."""
    return list_vaults(spark, root).filter("is_folder").select("vault_id", "path")
