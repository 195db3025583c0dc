"""The corpus operators applied to the landed tables ``documents``, ``pages``,
``benchmark`` and ``labels``, as jobs of ``(spark, tables_folder)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultweave.llm import decontamination, exact_dedup, html_text, language, licenses, lm_scoring, packing, personal_data, quality, sharding, simhash
from vaultweave.session import shared_dir
from vaultweave.sources.state import new_run_id

QUALITY_CUT = 0.3
SHINGLE_WORDS = 3
MAX_BITS_APART = 3
SEQUENCE_TOKENS = 4096
END_TOKEN = 2
SHARDS = 8


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def held_out() -> Column:
    """A fifth of the documents, by id, that no model is fitted on."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def license_scan(spark: SparkSession, root: str) -> DataFrame:
    """The licence of every document that is one, and the grants named in the others."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    return licenses.scan_licenses(docs, licenses.known_licenses(spark))


def quality_model(spark: SparkSession, docs: DataFrame, root: str):
    """Quality weights from the labelled documents that are not held out."""
    labels = table(spark, root, "labels").filter(~held_out()).select("doc_id", F.col("quality").alias("label"))
    return quality.train(docs, labels)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is of good quality, and whether it passes."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    scored = quality.score(docs, quality_model(spark, docs, root))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= QUALITY_CUT).cast("int").alias("predicted"))


def domain_scores(spark: SparkSession, root: str) -> DataFrame:
    """How much each document reads like the conversations, compared with all documents."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    return lm_scoring.score(docs, table(spark, root, "conversations")).select("doc_id", "lm_score", "n_tokens")


def languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from those with a known one."""
    docs = table(spark, root, "documents")
    model = language.train(docs, docs.filter(~held_out()).select("doc_id", F.col("lang").alias("label")))
    found = language.identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "ambiguous")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    pages = table(spark, root, "pages").select("page_id", "url", "html")
    return html_text.extract_text(pages).withColumn("n_chars", F.length("text").cast("bigint"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats passages of the benchmark, and of which items."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    found = decontamination.benchmark_hits(docs, table(spark, root, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        decontamination.hit_count().alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's shard and its position there, with near equal bytes per shard."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    placed = sharding.shard_documents(docs, SHARDS, f"{shared_dir(spark)}/slot_maps/{new_run_id()}")
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "virtual_slot"
    )


def tokenizer() -> str:
    """The tokenizer in the folder that TOKENIZER_DIR names, as JSON."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents as tokens in sequences of at most 4096."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    return packing.pack(docs, tokenizer(), SEQUENCE_TOKENS, END_TOKEN)


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the one that stays of those with the same text."""
    return exact_dedup.duplicate_groups(table(spark, root, "documents"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SimHash and its group of near duplicates."""
    found = simhash.near_duplicates(table(spark, root, "documents"), SHINGLE_WORDS, MAX_BITS_APART)
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """The personal data in every document: counts of the kinds that are certain by their form, and all spans."""
    found = personal_data.personal_data(table(spark, root, "documents"))
    certain = ["email", *[kind.name for kind in personal_data.CERTAIN]]
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in certain],
        F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(certain))), 256).alias("base_sha256"),
        listed("spans").alias("spans"),
    )
