"""The jobs over landed tables, and the pipeline, on small tables made up for the test."""

import hashlib
import random
import tempfile
import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from vaultweave.llm import queries

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
BENCHMARK = " ".join(f"item{i}" for i in range(12))


def texts():
    """Good texts are plain words, bad ones full of signs; some are copies, null, empty or hold a benchmark passage."""
    rng = random.Random(6)
    words = {lang: ["".join(rng.choices(letters, k=5)) for _ in range(80)] for lang, letters in (("aa", "abcdefg"), ("bb", "mnopqrs"))}
    out = []
    for i in range(150):
        lang = "ab"[i % 2] * 2
        out.append((i, " ".join(w + "%%" * (i % 5 == 0) for w in rng.choices(words[lang], k=60)), lang))
    out += [(200, out[1][1], "bb"), (201, out[1][1] + " more", "bb"), (202, out[3][1] + " " + BENCHMARK.upper(), "bb"), (203, None, None), (204, "", "aa"), (205, " 12 \n", None)]
    return out


@pytest.fixture(scope="module")
def root(spark):
    folder = tempfile.mkdtemp(prefix="small-corpus-")
    save = lambda name, rows, schema: spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    save("documents", [(i, t, lang, "s", len(t or "")) for i, t, lang in texts()], DOCS)
    save("labels", [(i, int(i % 5 > 0), 0) for i in range(150)], "doc_id bigint, quality int, toxic int")
    save("benchmark", [("q2", BENCHMARK), ("q1", "Item3 item4 item5"), ("q3", None), ("q4", "not there at all")], "item_id string, text string")
    save("pages", [(1, "u", "<article><p>Caf&eacute; 😀 text</p></article>"), (2, "v", None)], "page_id bigint, url string, html string")
    return folder


def held_out(i):
    return zlib.crc32(str(i).encode()) % 5 == 0


def test_quality_and_language_columns(spark, root):
    quality = {r.doc_id: r for r in queries.quality_scores(spark, root).collect()}
    languages = {r.doc_id: r for r in queries.languages(spark, root).collect()}
    assert set(quality) == set(languages) == {i for i, _, _ in texts()}
    for i, text, lang in texts():
        q, found = quality[i], languages[i]
        assert q.held_out == found.held_out == held_out(i)
        assert 0 <= q.score <= 1 and 0 <= found.score <= 1 and q.predicted == int(q.score >= 0.3)
        if i < 150:
            assert q.predicted == int(i % 5 > 0) and found.lang_pred == lang
        elif i >= 203:
            assert found.lang_pred == "und"


def test_page_columns(spark, root):
    assert sorted(tuple(r) for r in queries.page_texts(spark, root).select("page_id", "url", "text", "n_chars").collect()) == [(1, "u", "Café 😀 text", 11), (2, "v", "", 0)]


def test_contamination_columns(spark, root):
    got = {r.doc_id: tuple(r)[1:] for r in queries.benchmark_contamination(spark, root).select("doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated").collect()}
    nothing = hashlib.sha256(b"").hexdigest()
    assert got[202] == (72, 12, 2, hashlib.sha256(b"q1,q2").hexdigest(), True)
    assert got[1] == (60, 0, 0, nothing, False) and got[203] == got[204] == (0, 0, 0, nothing, False) and got[205][0] == 1


def test_shard_columns(spark, root):
    rows = queries.document_shards(spark, root).collect()
    sizes = {i: len((t or "").encode()) + 1 for i, t, _ in texts()}
    assert {r.doc_id: r["size"] for r in rows} == sizes
    assert {r.doc_id: r.text_crc32 for r in rows} == {i: zlib.crc32((t or "").encode()) for i, t, _ in texts()}
    for shard in range(8):
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    assert {r.law for r in rows} == {"bytes"} and {r.grown_shard for r in rows} == {None}


def test_duplicate_columns(spark, root):
    exact = {r.doc_id: r for r in queries.exact_duplicates(spark, root).collect()}
    assert (exact[1].keep_id, exact[1].group_size, exact[1].kept) == (200, 2, False) and exact[204].keep_id == exact[203].keep_id == 204
    assert all(exact[i].text_sha256 == hashlib.sha256((t or "").encode()).hexdigest() for i, t, _ in texts())
    near = {r.doc_id: r for r in queries.near_duplicates(spark, root).collect()}
    assert all(len(r.fingerprint) == 16 and int(r.fingerprint, 16) >= 0 for r in near.values())
    assert near[200].component_id == near[1].component_id == 1 and near[203].fingerprint == near[204].fingerprint == "0" * 16


def test_every_stage_of_the_pipeline(spark, root):
    """Each stage keeps the columns it got and does its part; null, empty and repeated rows pass through."""
    docs = queries.table(spark, root, "documents")
    docs = docs.unionByName(docs.filter("doc_id IN (7, 203)"))
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, root)
        assert after.columns == docs.columns
        left[name] = sorted((r.doc_id, r.text) for r in after.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).collect())
        assert stage(spark, docs.limit(0), root).count() == 0
    ids = lambda name: [i for i, _ in left[name]]
    assert {i for i in ids("quality classifier") if i < 150} == {i for i in range(150) if i % 5}
    assert ids("quality classifier").count(7) == 2
    assert 1 not in ids("exact dedup") and ids("exact dedup").count(7) == 1 and 200 in ids("exact dedup")
    assert len({t for _, t in left["exact dedup"]}) == len(left["exact dedup"])
    assert ids("near-duplicate removal").count(7) == 1 and 200 not in ids("near-duplicate removal")
    assert sorted(set(i for i, _, _ in texts()) - set(ids("benchmark decontamination"))) == [202]


def test_pipeline_packs_what_is_left(spark, root):
    packed = corpus_pipeline.run(spark, root).collect()
    kept = {r.doc_id for r in packed}
    assert not kept & {202, 0, 5, 10} and {2, 3, 4} <= kept
    for sequence in {r.sequence_id for r in packed}:
        at = 0
        for r in sorted((r for r in packed if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= queries.SEQUENCE_TOKENS
