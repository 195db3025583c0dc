"""Exact duplicates by composable polynomial fingerprints.

A text's bytes are cut into chunks; each chunk is hashed on its own as a
polynomial modulo two primes, and neighbouring hashes combine as
``H(a + b) = H(a) * x^len(b) + H(b)``, so a text of any length is hashed in parallel
pieces.  Texts whose fingerprints agree are then compared in full, chunk by
chunk, and rows the fingerprint joined wrongly are told apart by their text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaultweave.llm.bytes import slices, sums, utf8
from vaultweave.llm.groups import join_groups
from vaultweave.operators.common import materialize

PRIMES = (2147483647, 2147483629)
BASE = 1_000_003
CHUNK_BYTES = 1024
COMPARE_BYTES = 65_536
PIECES_AT_ONCE = 64


def _powers(n: int, prime: int) -> np.ndarray:
    out = np.ones(n + 1, np.int64)
    for i in range(n):
        out[i + 1] = out[i] * BASE % prime
    return out


def fingerprints(data: np.ndarray, offsets: np.ndarray, primes=PRIMES, chunk: int = CHUNK_BYTES) -> np.ndarray:
    """One 62-bit fingerprint per text, combined from its chunk hashes."""
    lengths = np.diff(offsets)
    pieces = -(-lengths // chunk)
    first_piece = np.concatenate([[0], np.cumsum(pieces)])
    text_of = np.repeat(np.arange(len(lengths)), pieces)
    number = np.arange(first_piece[-1]) - first_piece[text_of]
    starts = offsets[text_of] + number * chunk
    sizes = np.minimum(offsets[text_of + 1] - starts, chunk)
    left = np.repeat(starts + sizes, sizes) - 1 - np.arange(len(data))
    out = np.zeros(len(lengths), np.int64)
    for prime in primes:
        powers = _powers(chunk, prime)
        hashes = sums((data.astype(np.int64) + 1) * powers[left], np.concatenate([starts, [len(data)]])) % prime
        # combine neighbours pairwise until each text has one hash left
        have, size, count, at = hashes, sizes.copy(), pieces.copy(), first_piece[:-1].copy()
        shift = powers[size]
        while count.max(initial=0) > 1:
            place = np.arange(len(have)) - np.repeat(at, count)
            right = np.flatnonzero(place % 2 == 1)
            have[right - 1] = (have[right - 1] * shift[right] + have[right]) % prime
            shift[right - 1] = shift[right - 1] * shift[right] % prime
            keep = place % 2 == 0
            have, shift, count = have[keep], shift[keep], -(-count // 2)
            at = np.concatenate([[0], np.cumsum(count)])[:-1]
        one = np.zeros(len(lengths), np.int64)
        one[count > 0] = have
        out = (out << 31) | one
    return out


def with_fingerprint(docs: DataFrame, text: str = "text", primes=PRIMES) -> DataFrame:
    """``docs`` with ``text`` replaced by ``fingerprint`` and ``n_bytes`` (null text counts as empty)."""
    rest = [f for f in docs.schema.fields if f.name != text]
    schema = T.StructType([*rest, T.StructField("fingerprint", T.LongType()), T.StructField("n_bytes", T.LongType())])

    def run(batches):
        for part in slices(batches, text):
            data, offsets = utf8(part.column(text))
            columns = [part.column(f.name) for f in rest]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(fingerprints(data, offsets, primes)), pa.array(np.diff(offsets))], schema.names
            )

    return docs.mapInArrow(run, schema)


def text_chunks(rows: DataFrame, text: str, size: int = COMPARE_BYTES) -> DataFrame:
    """``rows`` with ``text`` replaced by its bytes in pieces: ``chunk`` counts them from 0, ``part`` is the piece.
    A text is cut in its buffer, so that a long one costs no more per byte than a short one."""
    rest = [f for f in rows.schema.fields if f.name != text]
    schema = T.StructType([*rest, T.StructField("chunk", T.IntegerType()), T.StructField("part", T.BinaryType())])

    def cut(batches):
        for part in slices(batches, text):
            data, offsets = utf8(part.column(text))
            pieces = -(-np.diff(offsets) // size)
            row = np.repeat(np.arange(part.num_rows), pieces)
            chunk = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            bounds = np.append(offsets[row] + chunk * size, offsets[-1])
            whole = pa.Array.from_buffers(pa.large_binary(), len(row), [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)])
            # a few pieces at a time: every one becomes a row
            for at in range(0, len(row), PIECES_AT_ONCE):
                some = slice(at, at + PIECES_AT_ONCE)
                columns = [part.column(f.name).take(pa.array(row[some])) for f in rest]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(chunk[some].astype(np.int32)), whole[some].cast(pa.binary())], schema.names)

    return rows.mapInArrow(cut, schema)


def duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", primes=PRIMES) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, text_sha256, keep_id, group_size, kept``.

    Rows with identical texts form a group (null and empty are the same text); the
    largest ``doc_id`` stays, nulls last, and one row of it if it is repeated.
    An empty table gives no rows; other columns are ignored.

    Only fingerprints are grouped over all rows.  Full texts are read again for rows
    whose fingerprint occurs twice, and compared as ``min = max`` of every chunk,
    which aggregates before the shuffle however large a group is.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(doc_id).alias("__id"), whole.alias("__text"))
    row_key = F.xxhash64("__id", "__text")
    marked = materialize(
        with_fingerprint(rows.withColumns({"__row": row_key, "text_sha256": F.sha2("__text", 256)}), "__text", primes)
        .withColumn("__uid", F.monotonically_increasing_id())
    )
    same = ["fingerprint", "n_bytes"]
    repeated = materialize(marked.groupBy(*same).agg(F.count(F.lit(1)).alias("__n")).filter("__n > 1"))
    suspects = join_groups(marked, repeated, same, "__n").filter("__n > 1").select("__row", *same).distinct()
    # Texts are cut before they are exchanged, so that no exchanged row is long.
    parts = text_chunks(rows.select(row_key.alias("__row"), "__text"), "__text").join(suspects, "__row")
    differing = (
        parts.groupBy(*same, "chunk")
        .agg((F.min("part") != F.max("part")).alias("__differs"))
        .filter("__differs")
        .select(*same)
        .distinct()
        .withColumn("__mixed", F.lit(True))
    )
    # Different texts under one fingerprint: their digest completes the group's key.
    mixed = materialize(repeated.join(differing, same, "left"))
    keyed = materialize(join_groups(marked, mixed, same, "__n").withColumn("__split", F.when(F.col("__mixed"), F.col("text_sha256")).otherwise(F.lit(""))))
    key = [*same, "__split"]
    groups = keyed.filter("__n > 1").groupBy(*key).agg(
        F.max(F.struct(F.col("__id"), F.col("__uid"))).alias("__keep"), F.count(F.lit(1)).alias("group_size")
    )
    alone = F.struct("__id", "__uid")
    found = join_groups(keyed, materialize(groups), key, "group_size").withColumn("__keep", F.coalesce("__keep", alone))
    return found.select(
        F.col("__id").alias(doc_id),
        F.col("__keep.__id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
        (F.col("__uid") == F.col("__keep.__uid")).alias("kept"),
        "text_sha256",
    )


def drop_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of every distinct text, all columns unchanged."""
    digest = F.sha2(F.coalesce(F.col(text), F.lit("")), 256)
    kept = duplicate_groups(docs, doc_id, text).filter("kept").select(F.col(doc_id).alias("__id"), F.col("text_sha256").alias("__kept"))
    found = docs.withColumn("__digest", digest).join(kept, (F.col("__digest") == F.col("__kept")) & F.col(doc_id).eqNullSafe(F.col("__id")))
    repeats = Window.partitionBy("__digest", "__id").orderBy(F.lit(1))
    return found.withColumn("__n", F.row_number().over(repeats)).filter("__n = 1").select(*docs.columns)
