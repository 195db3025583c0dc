"""Typed readers for the landed input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vaultweave import schemas


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with its declared schema (no inference)."""
    return spark.read.schema(schemas.INPUTS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy accessors for the input tables in one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.INPUTS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
