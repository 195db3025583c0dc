"""Run-directory state: only committed runs are visible; replace and append."""

from pyspark.sql import functions as F

from vaultweave.plans.tasks import fresh_store
from vaultweave.sources import state
from vaultweave.sources.state import BUCKETS, buckets_of

SCHEMA = "k long, v string"


def test_state_commit_replace_and_append(spark):
    store = fresh_store(spark, "test-state")
    assert store.read("t", SCHEMA).count() == 0

    run = store.begin()
    run.write("t", spark.createDataFrame([(1, "a"), (2, "b")], SCHEMA))
    assert store.read("t", SCHEMA).count() == 0
    run.commit()
    assert store.read("t", SCHEMA).count() == 2

    run = store.begin()
    run.write("t", spark.createDataFrame([(3, "c")], SCHEMA), mode="append")
    run.commit()
    assert sorted(r.k for r in store.read("t", SCHEMA).collect()) == [1, 2, 3]

    run = store.begin()
    run.write("t", spark.createDataFrame([(9, "z")], SCHEMA))
    run.commit()
    assert [r.k for r in store.read("t", SCHEMA).collect()] == [9]

    stalled = store.begin()
    stalled.write("t", spark.createDataFrame([(7, "x")], SCHEMA))
    assert [r.k for r in store.read("t", SCHEMA).collect()] == [9]


def test_derived_buckets_are_outdated_until_made_again(spark):
    store = fresh_store(spark, "test-derived")
    vaults = spark.range(200).select(F.col("id").alias("vault_id"))

    def write(name, rows, buckets=None):
        run = store.begin()
        run.write_buckets(name, rows, buckets)
        run.commit()

    assert store.outdated("counts", "links") == []
    write("links", vaults)
    every = store.outdated("counts", "links")
    assert every == list(range(BUCKETS))
    write("counts", vaults, every)
    assert store.outdated("counts", "links") == []
    one = buckets_of(vaults.limit(1))
    write("links", vaults.limit(0), one)
    assert store.outdated("counts", "links") == one


def test_compaction_merges_appends_without_changing_rows(spark):
    store = fresh_store(spark, "test-compact")
    for k in range(4):
        run = store.begin()
        run.write("t", spark.createDataFrame([(k, "a")], SCHEMA), mode="append")
        run.commit()
    before = store.read("t", SCHEMA)
    for _ in range(2):
        after = store.compact("t", SCHEMA)
        assert len(store.paths("t")) == 1 and len(after.inputFiles()) == 1
        assert sorted(after.collect()) == sorted(before.collect())


def test_buckets_rewritten_in_place_keep_their_rows_and_stay_few_files(spark, monkeypatch):
    monkeypatch.setattr(state, "FILES", 1)
    store = fresh_store(spark, "test-in-place")
    schema = "vault_id long, v long"
    files = []
    for k in range(4):
        added = spark.range(200).select(F.col("id").alias("vault_id"), F.lit(k).cast("long").alias("v")).coalesce(1)
        run = store.begin()
        run.write_buckets("t", store.read("t", schema).unionByName(added), in_place=True)
        run.commit()
        files.append(len(store.read("t", schema).inputFiles()))
    assert store.read("t", schema).distinct().count() == store.read("t", schema).count() == 4 * 200
    assert max(files) <= 3 * BUCKETS
    assert any(later < before for before, later in zip(files, files[1:]))
