import os
import random
import zlib

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vaultweave.llm import packing, queries, sharding


def rows(n):
    rng = random.Random(4)
    odd = [None, "", "don't STOP <|endoftext|> no", "É́a Σας ΣΑΣ  x 12,5%%", "İstanbul ... \x1c!\x0b!"]
    return [(i, odd[i] if i < len(odd) else " ".join(rng.choices(["the", "Quick,", "brün", "f0x"], k=rng.randint(1, 90)))) for i in range(n)] + [(7, "again")]


def test_packing_is_an_exact_cover(spark):
    data = rows(120)
    packed = packing.pack(spark.createDataFrame(data, "doc_id bigint, text string"), queries.tokenizer(), capacity=64).collect()
    encode = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).encode
    ids = [(i, np.array([*encode(t or "", add_special_tokens=False).ids, 2], "<u4")) for i, t in data]
    want = sorted((i, a, len(x[a : a + 64]), zlib.crc32(x[a : a + 64].tobytes()), len(x)) for i, x in ids for a in range(0, len(x), 64))
    assert sorted((r.doc_id, r.start, r.length, r.ids_crc32, r.doc_tokens) for r in packed) == want
    sequences = {}
    for r in sorted(packed, key=lambda r: r.offset):
        at = sequences.get(r.sequence_id, 0)
        assert r.offset == at
        sequences[r.sequence_id] = at + r.length
    assert max(sequences.values()) <= 64 and sorted(sequences) == list(range(len(sequences)))
    assert len(sequences) <= -(-sum(len(x) for _, x in ids) // 64) + 1


def test_fullest_is_the_best_subset_sum():
    rng = random.Random(6)
    for _ in range(200):
        counts = {rng.randint(1, 30): rng.randint(1, 4) for _ in range(5)}
        room = rng.randint(0, 60)
        sums = {0}
        for n, c in counts.items():
            sums = {s + k * n for s in sums for k in range(c + 1)}
        take = packing.fullest(room, sorted(counts), counts)
        assert all(k <= counts[n] for n, k in take.items())
        assert sum(n * k for n, k in take.items()) == max(s for s in sums if s <= room)


def test_shards_are_even_and_positions_gapless(spark, tmp_path):
    docs = spark.createDataFrame(rows(400), "doc_id bigint, text string")
    placed = sharding.shard_documents(docs, 4, str(tmp_path / "map")).collect()
    load = [sum(r.size for r in placed if r.shard == s) for s in range(4)]
    assert max(load) - min(load) <= max(r.size for r in placed)
    for s in range(4):
        slots = sorted(r.slot for r in placed if r.shard == s)
        assert slots == list(range(len(slots)))
    assert sharding.shard_documents(docs.limit(0), 4, str(tmp_path / "none")).count() == 0


def test_rebalancing_moves_only_what_a_new_shard_needs(spark, tmp_path):
    usage = spark.range(512).select(F.col("id").alias("slot"), F.lit(3).alias("rows"), (F.col("id") % 7 + 20).alias("bytes"))
    slots = sharding.SlotMap(spark, str(tmp_path / "map"))
    before = {r.slot: r.shard for r in slots.write(0, sharding.assign_slots(usage, 4)).collect()}
    after = {r.slot: r.shard for r in slots.rebalance(0, usage, 5).collect()}
    moved = [s for s in before if before[s] != after[s]]
    size = {r.slot: r.bytes for r in usage.collect()}
    load = [sum(size[s] for s in after if after[s] == k) for k in range(5)]
    assert len(after) == 512 and max(load) - min(load) < 60
    # the new shard's even share moves, and at most one more slot from each old shard
    assert load[4] <= sum(size[s] for s in moved) <= sum(load) / 5 + 4 * max(size.values())
    assert {r.slot: r.shard for r in slots.read(0).collect()} == before
