"""Near duplicates by SimHash fingerprints and deletion-variant signatures.

A 64-bit fingerprint takes the majority of each bit over the XXH64 hashes of a
text's word shingles.  Two fingerprints within three bits of each other differ by
at most one bit in one of their two 32-bit halves, so each half is indexed once
per bit with that bit left out: 64 equality keys find every such pair.

Keys shared by very many fingerprints are not compared pairwise in one task.
Their members are keyed anew on the rest of the fingerprint, cut in two the same
way, which loses no link and leaves at most a few thousand values to a key.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaultweave.llm.bytes import slices, sums
from vaultweave.llm.groups import join_groups
from vaultweave.operators.common import materialize
from vaultweave.operators.links import connected_components

SEED = 42
BITS = 64
BUCKET = 2048
COMPARED_AT_ONCE = 16


def shingle_hashes(text: bytes, words: int) -> list[int]:
    """XXH64 of every run of ``words`` words, of all words if there are fewer."""
    tokens = text.lower().split()
    if not tokens:
        return []
    line = b" ".join(tokens)
    if len(tokens) <= words:
        return [xxhash.xxh64_intdigest(line, SEED)]
    ends = np.cumsum([len(t) + 1 for t in tokens])
    starts = np.concatenate([[0], ends[:-words]]).tolist()
    digest = xxhash.xxh64_intdigest
    return [digest(line[a:b], SEED) for a, b in zip(starts, (ends[words - 1 :] - 1).tolist())]


def _majority(hashes: list[list[int]]) -> np.ndarray:
    counts = np.array([len(h) for h in hashes])
    offsets = np.concatenate([[0], np.cumsum(counts)])
    flat = np.fromiter((x for h in hashes for x in h), "<u8", int(offsets[-1]))
    bits = np.unpackbits(flat.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    set_bits = sums(bits, offsets) * 2 > counts[:, None]
    return np.packbits(set_bits, axis=1, bitorder="little").view("<u8").ravel().astype(np.uint64)


def fingerprints(docs: DataFrame, words: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, fingerprint bigint)`` per row.  A text without words (null, empty,
    white space) has fingerprint 0."""
    rows = docs.select(doc_id, F.col(text).alias("__text"))
    schema = T.StructType([rows.schema[doc_id], T.StructField("fingerprint", T.LongType())])

    def run(batches):
        for part in slices(batches, "__text", 1 << 20):
            hashes = [shingle_hashes((t or "").encode(), words) for t in part.column("__text").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column(doc_id), pa.array(_majority(hashes).view(np.int64))], schema.names)

    return rows.mapInArrow(run, schema)


def _variants(members: DataFrame, width: int) -> DataFrame:
    """Every member under ``width`` keys: the bits from ``place`` on, ``width`` of them, are
    cut in half, and each half is taken with one of its bits left out."""
    half = width // 2
    mask = (1 << half) - 1
    return (
        members.select("fingerprint", "place", "key", F.explode(F.sequence(F.lit(0), F.lit(width - 1))).alias("bit"))
        .withColumn("own", F.expr(f"place + (bit div {half}) * {half}"))
        .select(
            "fingerprint",
            F.expr(f"xxhash64(key, bit, (shiftrightunsigned(fingerprint, cast(own as int)) & {mask}L) & ~shiftleft(1L, cast(bit % {half} as int)))").alias("key"),
            F.expr(f"cast(place + (1 - bit div {half}) * {half} as int)").alias("place"),
        )
    )


def _stars(values: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links joining all values that chains of close values connect: each to one already reached."""
    left, right, rest = [], [], values
    while len(rest):
        wave, rest = rest[:1], rest[1:]
        while len(wave) and len(rest):
            near = np.bitwise_count(rest[:, None] ^ wave[None, :COMPARED_AT_ONCE]) <= distance
            hit = near.any(axis=1)
            left.append(wave[near[hit].argmax(axis=1)])
            right.append(rest[hit])
            wave, rest = np.concatenate([wave[COMPARED_AT_ONCE:], rest[hit]]), rest[~hit]
    return (np.concatenate(left), np.concatenate(right)) if left else (values[:0], values[:0])


def _close(keys: np.ndarray, values: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within each run of equal ``keys`` (sorted)."""
    edges = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))
    size = np.repeat(np.diff(edges), np.diff(edges))
    left, right = [], []
    for step in range(1, min(COMPARED_AT_ONCE, int(size.max(initial=1)))):
        near = (keys[step:] == keys[:-step]) & (size[step:] <= COMPARED_AT_ONCE)
        near &= np.bitwise_count(values[step:] ^ values[:-step]) <= distance
        left.append(values[:-step][near])
        right.append(values[step:][near])
    for i in np.flatnonzero(np.diff(edges) > COMPARED_AT_ONCE):
        a, b = _stars(values[edges[i] : edges[i + 1]], distance)
        left.append(a)
        right.append(b)
    none = values[:0]
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def _bucket_links(keyed: DataFrame, distance: int, limit: int | None) -> DataFrame:
    """Links between members of one key.  Members of a key held by more than
    ``limit`` come back unlinked, with their key, for a finer cut."""
    schema = T.StructType(
        [T.StructField("u", T.LongType()), T.StructField("v", T.LongType()), T.StructField("key", T.LongType()), T.StructField("place", T.IntegerType())]
    )

    def links(key, value):
        a, b = _close(key, value.view(np.uint64), distance)
        a, b = a.view(np.int64), b.view(np.int64)
        n = len(a)
        return pa.RecordBatch.from_arrays(
            [pa.array(np.maximum(a, b)), pa.array(np.minimum(a, b)), pa.nulls(n, pa.int64()), pa.nulls(n, pa.int32())], schema.names
        )

    def unlinked(key, value, place):
        return pa.RecordBatch.from_arrays([pa.array(value), pa.nulls(len(value), pa.int64()), pa.array(key), pa.array(place)], schema.names)

    def run(batches):
        key, value, place, full = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int32), None
        for batch in batches:
            new = [batch.column(c).to_numpy() for c in ("key", "fingerprint", "place")]
            if full is not None:  # the key that outgrew the limit goes on
                n = int(np.searchsorted(new[0], full, side="right"))
                if n:
                    yield unlinked(new[0][:n], new[1][:n], new[2][:n])
                new = [x[n:] for x in new]
                if not len(new[0]):
                    continue
                full = None
            key, value, place = (np.concatenate(x) for x in zip((key, value, place), new))
            if not len(key):
                continue
            size = np.diff(np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1], [True]])))
            size = np.repeat(size, size)
            last = key == key[-1]
            over = size > limit if limit else np.zeros(len(key), bool)
            if over.any():
                yield unlinked(key[over], value[over], place[over])
                if over[-1]:
                    full, last = key[-1], np.zeros(len(key), bool)
            whole = ~over & ~last
            yield links(key[whole], value[whole])
            key, value, place = key[last], value[last], place[last]
        if len(key):
            yield links(key, value)

    return keyed.repartition("key").sortWithinPartitions("key").mapInArrow(run, schema)


def close_pairs(prints: DataFrame, distance: int = 3, bucket: int = BUCKET) -> DataFrame:
    """Links ``(u, v)`` between distinct values of ``prints.fingerprint`` at most
    ``distance`` (0 to 3) bits apart, enough of them that every two such values are
    joined by a chain of links."""
    if not 0 <= distance <= 3:
        raise ValueError("one-wildcard halves find pairs up to three bits apart")
    members = prints.select("fingerprint").distinct().select("fingerprint", F.lit(0).alias("place"), F.lit(0).cast("bigint").alias("key"))
    found, width = [], BITS
    while True:
        # below 16 free bits a key has at most 2^11 members, which are always compared
        last = width <= BITS // 4
        part = materialize(_bucket_links(_variants(members, width), distance, None if last else bucket))
        found.append(part.filter("key is null").select("u", "v"))
        members = part.filter("key is not null").select(F.col("u").alias("fingerprint"), "place", "key")
        if last or members.isEmpty():
            break
        width //= 2
    links = found[0]
    for more in found[1:]:
        links = links.unionByName(more)
    return links.distinct()


def near_duplicates(docs: DataFrame, words: int, distance: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` per row of ``docs``.

    Rows whose fingerprints are at most ``distance`` bits apart are linked, and
    ``component_id`` is the smallest ``doc_id`` reachable over links.  Texts without
    words share fingerprint 0 and are linked like any other.  Repeated rows each
    keep their row; an empty table gives none; other columns are ignored.
    """
    prints = materialize(fingerprints(docs, words, doc_id, text))
    firsts = materialize(prints.groupBy("fingerprint").agg(F.min(doc_id).alias("__first"), F.count(F.lit(1)).alias("__n")))
    labels = connected_components(firsts.select(F.col("fingerprint").alias("node")), close_pairs(prints, distance), keys=())
    named = labels.join(firsts, F.col("node") == F.col("fingerprint"))
    components = named.groupBy("label").agg(F.min("__first").alias("component_id"))
    by_print = materialize(named.join(components, "label").select("fingerprint", "component_id", "__n"))
    return join_groups(prints, by_print, ["fingerprint"], "__n").select(doc_id, "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, words: int, distance: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each group of near duplicates, that of the smallest
    ``doc_id``, all columns unchanged.  Null ids count as smallest."""
    own = docs.withColumn("__row", F.struct(F.col(doc_id), F.xxhash64(text)))
    groups = near_duplicates(own, words, distance, "__row", text)
    gone = groups.filter(F.col("__row") != F.col("component_id")).select(F.col("__row").alias("__gone")).distinct()
    left = own.join(gone, F.col("__row") == F.col("__gone"), "left_anti")
    repeats = Window.partitionBy("__row").orderBy(F.lit(1))
    return left.withColumn("__n", F.row_number().over(repeats)).filter("__n = 1").select(*docs.columns)
