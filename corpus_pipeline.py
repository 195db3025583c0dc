"""Documents to training sequences: filter by quality, remove exact and near duplicates
and benchmark passages, and pack what is left.

``run`` applies the stages in order.  Each takes ``(spark, docs, tables_folder)`` and its
result is written as Parquet to the session's shared folder and read again, so a stage
never recomputes an earlier one.  All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultweave.llm import decontamination, exact_dedup, packing, quality, queries, simhash
from vaultweave.operators.common import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    scored = quality.score(docs, queries.quality_model(spark, docs, root), name="__score")
    return scored.filter(F.col("__score") >= queries.QUALITY_CUT).select(*docs.columns)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BITS_APART)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    found = decontamination.benchmark_hits(docs, queries.table(spark, root, "benchmark"))
    return found.filter(F.size("hit_words") == 0).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Where each piece of each document goes in the training sequences."""
    return packing.pack(docs, queries.tokenizer(), queries.SEQUENCE_TOKENS, queries.END_TOKEN)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact dedup", drop_exact_duplicates),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = queries.table(spark, root, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, root))
    return docs
