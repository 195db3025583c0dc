import hashlib
import time
import tracemalloc
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from vaultweave.llm import exact_dedup, simhash
from vaultweave.llm.bytes import run_hashes, runs, slices, utf8
from vaultweave.llm.groups import join_groups

ROWS = [(1, "same text"), (2, "same text"), (3, None), (4, ""), (5, "other"), (5, "other"), (None, "same text"), (6, "x" * 200_000), (7, "x" * 200_000), (8, "x" * 199_999 + "y")]


def frame(spark, rows):
    """Rows with columns named like those the operators add."""
    return spark.createDataFrame([(*r, "k", 1) for r in rows], "doc_id bigint, text string, kept string, fingerprint int")


@pytest.mark.parametrize("primes", [exact_dedup.PRIMES, (3, 2)])
def test_exact_groups(spark, primes):
    """Also with moduli so small that different texts share fingerprints."""
    found = exact_dedup.duplicate_groups(frame(spark, ROWS), primes=primes).collect()
    texts = {}
    for doc, text in ROWS:
        texts.setdefault(hashlib.sha256((text or "").encode()).hexdigest(), []).append(doc)
    assert len(found) == len(ROWS)
    for r in found:
        ids = texts[r.text_sha256]
        assert r.group_size == len(ids) and r.keep_id == max((i for i in ids if i is not None), default=None)
    assert sum(r.kept for r in found) == len(texts)


def test_exact_drop_keeps_columns_and_one_row_each(spark):
    docs = frame(spark, ROWS)
    left = exact_dedup.drop_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [2, 4, 5, 7, 8]
    assert exact_dedup.drop_duplicates(docs.limit(0)).count() == 0


def test_long_texts_are_cut_once(spark):
    """Two equal texts of 12 MB and one that differs in its last letter."""
    long = "längere Texte " * 800_000
    docs = frame(spark, [(1, "x"), (2, "x")]).select("doc_id", F.when(F.col("doc_id") < 9, F.lit("längere Texte ")).alias("text"))
    docs = docs.unionByName(frame(spark, [(3, "x")]).select("doc_id", F.lit("längere Texte ").alias("text")))
    docs = docs.withColumn("text", F.concat(F.repeat("text", 800_000), F.when(F.col("doc_id") == 3, "?").otherwise("!")))
    begun = time.monotonic()
    found = {r.doc_id: (r.keep_id, r.group_size, r.text_sha256) for r in exact_dedup.duplicate_groups(docs).collect()}
    same, other = (hashlib.sha256((long + end).encode()).hexdigest() for end in "!?")
    assert found == {1: (2, 2, same), 2: (2, 2, same), 3: (3, 1, other)}
    assert time.monotonic() - begun < 20


def test_a_large_group_joins_like_any_other(spark):
    rows = spark.range(20_000).select("id", F.when(F.col("id") % 3 > 0, 0).otherwise(F.col("id")).alias("k"))
    groups = rows.groupBy("k").agg(F.count("*").alias("n"), F.max("id").alias("top")).filter("n > 1")
    got = join_groups(rows, groups, ["k"], "n")
    assert got.count() == 20_000
    assert got.filter("k = 0").select("n", "top").distinct().collect() == [(13334, 19999)]
    assert got.filter("k > 0 AND n IS NULL").count() == 20_000 - 13334


def test_chunk_hashes_combine_to_one_whole_hash():
    texts = ["", "a", "é" * 700, "abc" * 5000]
    data, offsets = utf8(pa.array(texts))
    whole = exact_dedup.fingerprints(data, offsets, chunk=1 << 20)
    for chunk in (1, 7, 1024):
        assert (exact_dedup.fingerprints(data, offsets, chunk=chunk) == whole).all()


def test_simhash_of_text(spark):
    text = "The quick\tBROWN  fox É jumps\nover"
    words = text.encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(len(words) - 2)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    rows = simhash.fingerprints(frame(spark, [(1, text), (2, None), (3, " \n"), (4, "One Two")]), 3).collect()
    got = {r.doc_id: r.fingerprint & (1 << 64) - 1 for r in rows}
    assert got == {1: want, 2: 0, 3: 0, 4: xxhash.xxh64_intdigest(b"one two", 42)}


@pytest.mark.parametrize("bucket", [2048, 3])
def test_close_pairs_join_what_brute_force_joins(spark, bucket):
    """Chains of values a few bits apart, some dense, also with keys that overflow."""
    rng = np.random.default_rng(5)
    values = set()
    for _ in range(12):
        base = int(rng.integers(0, 1 << 63))
        for _ in range(30):
            values.add(base)
            for bit in rng.choice(64, int(rng.integers(1, 5)), replace=False).tolist():
                base ^= 1 << bit
        values |= {base ^ (1 << int(b)) for b in rng.choice(64, 8, replace=False)}
    values = sorted(v - (1 << 64) if v >> 63 else v for v in values)

    def groups(links):
        parent = {v: v for v in values}

        def top(v):
            while parent[v] != v:
                v = parent[v]
            return v

        for a, b in links:
            parent[top(a)] = top(b)
        out = {}
        for v in values:
            out.setdefault(top(v), set()).add(v)
        return {frozenset(g) for g in out.values()}

    near = lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= 3
    prints = spark.createDataFrame([(v,) for v in values], "fingerprint bigint")
    found = [(r.u, r.v) for r in simhash.close_pairs(prints, 3, bucket).collect()]
    assert all(near(a, b) for a, b in found)
    assert groups(found) == groups((a, b) for a, b in combinations(values, 2) if near(a, b))


def test_near_duplicates_keep_one_of_each_group(spark):
    rows = [(9, "a b c d"), (3, "A  b c d"), (4, "entirely different words here"), (4, "a b c d"), (5, None), (6, "")]
    docs = frame(spark, rows)
    groups = {(r.doc_id, r.component_id) for r in simhash.near_duplicates(docs, 3, 3).collect()}
    assert {(9, 3), (3, 3), (4, 4), (4, 3), (5, 5), (6, 5)} == groups
    left = simhash.drop_near_duplicates(docs, 3, 3)
    assert left.columns == docs.columns
    assert sorted((r.doc_id, r.text) for r in left.collect()) == [(3, "A  b c d"), (4, "entirely different words here"), (5, None)]
    assert simhash.near_duplicates(docs.limit(0), 3, 3).count() == 0


def test_long_batches_take_little_memory():
    batch = pa.RecordBatch.from_arrays([pa.array(["some words of a text " * 50] * 6000)], ["text"])
    tracemalloc.start()
    for part in slices([batch], "text"):
        data, offsets = utf8(part.column("text"))
        run_hashes(data, *runs((data != 32).astype(np.uint8), offsets))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 40 << 20
