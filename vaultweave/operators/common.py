"""Helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the first in the given total ``order``.

    ``row_number() == 1`` lets Spark insert a partial group limit before the
    shuffle, so a hot key is cut down map-side rather than in one task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") == 1).drop("__rn")


def keep_latest_ties(df: DataFrame, keys: Sequence[str], col: str) -> DataFrame:
    """Rows whose ``col`` equals the maximum of their ``keys`` group (ties all kept)."""
    w = Window.partitionBy(*keys)
    return df.withColumn("__max", F.max(col).over(w)).filter(F.col(col) == F.col("__max")).drop("__max")


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a Parquet table in the session's shared folder and
    read it back, which cuts its lineage.  Used for intermediates that several
    branches of a plan read, so the inputs are not scanned and parsed again per
    branch.  (A reliable ``checkpoint()`` would compute the plan twice: once to
    count and once to write.)"""
    from vaultweave.session import shared_dir
    from vaultweave.sources.state import new_run_id

    path = f"{shared_dir(df.sparkSession)}/materialized/{new_run_id()}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def without_keys(rows: DataFrame, key: Column, keys: DataFrame, slots: int = 1 << 18) -> DataFrame:
    """``rows`` whose ``key`` is not among ``keys`` (one column of that type).

    Only rows that may have such a key (``split_by_keys``) are shuffled to be compared with the keys.
    """
    wanted = keys.toDF("__key")
    marked, others = split_by_keys(rows.withColumn("__key", key), wanted, ["__key"], slots)
    rest = marked.join(wanted.withColumnRenamed("__key", "__gone"), F.col("__key").eqNullSafe(F.col("__gone")), "left_anti")
    return others.unionByName(rest).select(*rows.columns)


def split_by_keys(rows: DataFrame, keys: DataFrame, on: Sequence[str], slots: int = 1 << 18) -> tuple[DataFrame, DataFrame]:
    """``rows`` whose columns ``on`` may be among ``keys``, and those where they surely aren't, without a shuffle of
    ``rows``.  Rows that agree in ``on`` stay together.

    The hashes of ``keys`` are marked in ``slots`` numbers of 64 bits, which are sent to the rows.
    """
    hashed = F.xxhash64(*on)
    slot, bit = F.pmod(hashed, F.lit(slots)).alias("__slot"), F.pmod(F.shiftright(hashed, 32), F.lit(64)).cast("int").alias("__bit")
    marks = keys.select(slot, bit).groupBy("__slot").agg(F.expr("bit_or(shiftleft(1L, __bit))").alias("__marks"))
    looked_up = rows.select("*", slot, bit).join(F.broadcast(marks), "__slot", "left")
    marked = F.coalesce(F.getbit("__marks", F.col("__bit")) == 1, F.lit(False))
    return looked_up.filter(marked).select(*rows.columns), looked_up.filter(~marked).select(*rows.columns)


def near_keys(rows: DataFrame, few: DataFrame, on: Sequence[str]) -> DataFrame:
    """The ``rows`` that ``few`` may match in the columns ``on``, for a join of ``few`` with a much larger table."""
    return split_by_keys(rows, few, on)[0]


def sparse_join(rows: DataFrame, few: DataFrame, on: Sequence[str], how: str) -> DataFrame:
    """``rows.join(few, on, how)`` ('inner', 'left', 'left_semi' or 'left_anti') where ``few`` concerns a small part
    of ``rows``: only rows that may have a match are shuffled.  ``few`` is computed twice."""
    marked, others = split_by_keys(rows, few, on)
    joined = marked.join(few, list(on), how)
    return joined if how in ("inner", "left_semi") else joined.unionByName(others, allowMissingColumns=True)


def rank_within(df: DataFrame, groups: Sequence[str], order: Sequence[str], partitions: int | None = None) -> DataFrame:
    """Add ``rank`` (1, 2, ...) within each ``groups`` key in the given order,
    without sorting a whole group in one task.

    Rows are range-partitioned on ``(*groups, *order)`` and sorted within
    partitions; a row's position in its partition comes from
    ``monotonically_increasing_id``.  Per (partition, group) counts are small (at
    most partitions + groups rows), and their running sums give each partition's
    offset within the group.  ``order`` must be a total order within a group, so
    a recomputed task numbers its rows the same way.  The partitioned rows are written
    once: range bounds are sampled anew whenever a plan runs, and the offsets hold for
    one set of bounds only.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = list(groups)
    low_bits = (1 << 33) - 1
    s = materialize(
        df.repartitionByRange(n, *keys, *order)
        .sortWithinPartitions(*keys, *order)
        .withColumn("__mid", F.monotonically_increasing_id())
        .withColumn("__part", F.shiftright("__mid", 33))
        .withColumn("__pos", F.col("__mid").bitwiseAND(F.lit(low_bits)))
    )
    stats = s.groupBy(*keys, "__part").agg(F.min("__pos").alias("__first"), F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(*keys).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("__offset", F.coalesce(F.sum("__n").over(before), F.lit(0)))
    stats = materialize(stats.select(*keys, "__part", "__first", "__offset"))
    return s.join(stats, [*keys, "__part"]).withColumn(
        "rank", (F.col("__pos") - F.col("__first") + F.col("__offset") + 1).cast("bigint")
    ).drop("__mid", "__part", "__pos", "__first", "__offset")


def ordered_list(df: DataFrame, groups: Sequence[str], order: str, value: str, name: str, chunk: int = 5000) -> DataFrame:
    """``(*groups, name)``: each group's ``value`` column as a list sorted by
    ``order`` (a total order within the group).

    Built from a distributed rank in chunks of ``chunk`` values, so no task sorts
    a whole group; the last step per group only concatenates sorted chunks.
    """
    keys = list(groups)
    ranked = rank_within(df.select(*dict.fromkeys([*keys, order, value])), keys, [order])
    parts = ranked.groupBy(*keys, F.floor((F.col("rank") - 1) / F.lit(chunk)).alias("__chunk")).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", value))), lambda x: x[value]).alias("__part")
    )
    return parts.groupBy(*keys).agg(
        F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("__chunk", "__part"))), lambda x: x["__part"])).alias(name)
    )
