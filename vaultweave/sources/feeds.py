"""Readers for task feeds landed as JSON by the task service.

Completion feeds arrive as pages ``{"items": [...]}``, one page per line; task
feeds as one task object per line.  Both are read with declared schemas (no
inference, so an all-null field keeps its type) and come out as the typed rows
the ingest expects.  Pages are exploded on executors with ``inline``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaultweave import schemas

COMPLETION_ITEM = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("task_id", T.StringType()),
        T.StructField("completed_at", T.StringType()),
    ]
)

COMPLETION_PAGE = T.StructType(
    [T.StructField("vault_id", T.LongType()), T.StructField("items", T.ArrayType(COMPLETION_ITEM))]
)

TASK_RECORD = T.StructType([f for f in schemas.TASK_PAYLOADS.fields])


def read_task_feed(spark: SparkSession, path: str, kind: str, landed_at: str | None = None) -> DataFrame:
    """Read landed task JSON as typed rows.

    ``kind='completions'``: pages of ``items``; each item becomes a row of
    ``task_completions`` (``landed_at`` is the given time, else the file's
    modification time).  ``kind='tasks'``: one payload per line, as
    ``task_payloads``.  Unknown fields are ignored; missing ones are null.
    """
    if kind == "tasks":
        return spark.read.schema(TASK_RECORD).json(path).select(*[f.name for f in schemas.TASK_PAYLOADS.fields])
    if kind != "completions":
        raise ValueError(f"unknown feed kind {kind!r}")
    pages = spark.read.schema(COMPLETION_PAGE).json(path)
    stamp = F.lit(landed_at).cast("timestamp_ntz") if landed_at else F.col("_metadata.file_modification_time").cast("timestamp_ntz")
    return pages.select("vault_id", stamp.alias("landed_at"), F.inline("items")).select(
        "vault_id", "id", "task_id", "completed_at", "landed_at"
    )


def write_completion_pages(completions: DataFrame, path: str, page_size: int = 200) -> None:
    """Land completions as JSON pages of up to ``page_size`` items of one vault, the
    shape the task service delivers.  Used to replay a feed.

    Items are spread over a vault's pages by a hash of their id, so no page is
    built by a per-vault sort and a large vault still spreads over many tasks.
    """
    counts = completions.groupBy("vault_id").agg(F.count(F.lit(1)).alias("__n"))
    n_pages = F.greatest(F.lit(1), F.ceil(F.col("__n") / F.lit(page_size)))
    numbered = completions.join(counts, ["vault_id"]).withColumn("__page", F.pmod(F.xxhash64("id"), n_pages))
    pages = numbered.groupBy("vault_id", "__page").agg(
        F.collect_list(F.struct("id", "task_id", "completed_at")).alias("items")
    )
    # A hash deals some pages more than their share: these are cut.
    cut = F.transform(F.sequence(F.lit(1), F.size("items"), F.lit(page_size)), lambda at: F.slice("items", at, page_size))
    pages.select("vault_id", F.explode(cut).alias("items")).write.mode("overwrite").json(path)
