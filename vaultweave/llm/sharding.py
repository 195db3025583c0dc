"""Sharding over fixed virtual slots.

Records hash into a fixed number of slots; the bytes of each slot are added up, and a
small map says which shard holds each slot.  The map is stored in versions: a
rebalance reads the last one, moves as few slots as even sizes allow, and writes the
next.  Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultweave.operators.common import materialize

SLOTS = 4096


def slot_usage(records: DataFrame, size: str, slot: str = "virtual_slot") -> DataFrame:
    """``(slot, rows, bytes)`` of the occupied slots."""
    return records.groupBy(F.col(slot).alias("slot")).agg(F.count(F.lit(1)).alias("rows"), F.sum(size).alias("bytes"))


def assign_slots(usage: DataFrame, shards: int, previous: DataFrame | None = None) -> DataFrame:
    """``(slot, shard)`` for every used slot, with near equal bytes per shard.

    Without ``previous`` the largest slots go first, each to the shard with the least
    bytes.  With it, slots stay where they are as long as their shard holds no more than
    its even share; only the rest, and slots of shards that no longer exist, are dealt.
    There is one row per slot, so the tables here never outgrow the number of slots.
    """
    if previous is None:
        placed = usage.select("slot", "bytes", F.lit(None).cast("int").alias("shard"))
    else:
        placed = usage.join(previous.select("slot", "shard"), "slot", "left").select("slot", "bytes", "shard")
    filled = Window.partitionBy("shard").orderBy("bytes", "slot")
    share = F.ceil(F.sum("bytes").over(Window.partitionBy()) / shards)
    stays = F.col("shard").isNotNull() & (F.col("shard") < shards) & (F.col("held") <= F.col("share"))
    known = placed.withColumns({"held": F.sum("bytes").over(filled), "share": share}).withColumn("stays", stays)
    rows = known.agg(
        F.collect_list(F.when(F.col("stays"), F.struct("slot", "shard", "bytes"))).alias("kept"),
        F.array_sort(F.collect_list(F.when(~F.col("stays"), F.struct((-F.col("bytes")).alias("less"), F.col("slot"))))).alias("free"),
    )
    loads = F.transform(
        F.sequence(F.lit(0), F.lit(shards - 1)),
        lambda s: F.aggregate(F.filter("kept", lambda k: k["shard"] == s), F.lit(0).cast("bigint"), lambda n, k: n + k["bytes"]),
    )

    def deal(state: Column, slot: Column) -> Column:
        least = F.array_position(state["loads"], F.array_min(state["loads"])).cast("int") - 1
        return F.struct(
            F.transform(state["loads"], lambda load, i: F.when(i == least, load - slot["less"]).otherwise(load)).alias("loads"),
            F.concat(state["dealt"], F.array(F.struct(slot["slot"].alias("slot"), least.alias("shard")))).alias("dealt"),
        )

    start = F.struct(loads.alias("loads"), F.expr("cast(array() as array<struct<slot:bigint,shard:int>>)").alias("dealt"))
    dealt = F.aggregate("free", start, deal, lambda state: state["dealt"])
    kept = F.transform("kept", lambda k: F.struct(k["slot"].alias("slot"), k["shard"].alias("shard")))
    return rows.select(F.inline(F.concat(kept, dealt)))


class SlotMap:
    """Versions of a slot-to-shard map under one folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def write(self, version: int, slots: DataFrame) -> DataFrame:
        """Store a new version; an existing one is never changed."""
        slots.coalesce(1).write.mode("error").parquet(f"{self.path}/version={version}")
        return self.read(version)

    def read(self, version: int) -> DataFrame:
        return self.spark.read.schema("slot bigint, shard int").parquet(f"{self.path}/version={version}")

    def rebalance(self, version: int, usage: DataFrame, shards: int) -> DataFrame:
        """Write version ``version + 1``: ``version`` with as few slots moved as needed."""
        return self.write(version + 1, assign_slots(usage, shards, self.read(version)))


def virtual_slot(*key: str, slots: int = SLOTS) -> Column:
    """The fixed slot of a record."""
    return F.pmod(F.xxhash64(*key), F.lit(slots))


def place(records: DataFrame, slot_map: DataFrame, order: list[str]) -> DataFrame:
    """``records`` (with ``virtual_slot``) plus ``shard`` and ``slot``, its position in the
    shard, gapless from 0.

    A position is the number of rows in the shard's earlier virtual slots plus the rank
    within the own one, so no task sorts a whole shard.
    """
    used = records.groupBy("virtual_slot").agg(F.count(F.lit(1)).alias("rows"))
    earlier = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    bases = (
        used.join(slot_map, used.virtual_slot == slot_map.slot)
        .select("virtual_slot", "shard", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("__base"))
    )
    within = Window.partitionBy("virtual_slot").orderBy(*order)
    numbered = records.withColumn("__rank", F.row_number().over(within) - 1)
    return numbered.join(F.broadcast(bases), "virtual_slot").withColumn("slot", F.col("__base") + F.col("__rank")).drop("__base", "__rank")


def shard_documents(docs: DataFrame, shards: int, map_path: str, slots: int = SLOTS, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, size, text_crc32, virtual_slot, shard, slot`` per row of ``docs``.

    ``size`` is the text's bytes in UTF-8 plus one, and shards get near equal sums of it.
    Null and empty texts have size 1.  Rows hash by id and content, so neither null ids nor
    copies of one text gather in one slot.  The map is written as version 0 under
    ``map_path``; an empty table writes an empty map.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    sized = docs.select(
        F.col(doc_id), (F.octet_length(whole) + F.lit(1)).cast("bigint").alias("size"), F.crc32(whole.cast("binary")).alias("text_crc32")
    )
    records = materialize(sized.withColumn("virtual_slot", virtual_slot(doc_id, "text_crc32", slots=slots)))
    slot_map = SlotMap(docs.sparkSession, map_path).write(0, assign_slots(slot_usage(records, "size"), shards))
    return place(records, slot_map, [doc_id, "text_crc32", "size"])
