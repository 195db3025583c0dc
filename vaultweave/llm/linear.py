"""Sparse logistic regression, trained with follow-the-regularised-leader updates."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultweave.llm.bytes import slices, utf8


def ftrl(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, size: int, alpha: float = 2.0, l1: float = 0.0, l2: float = 1.0, epochs: int = 2) -> np.ndarray:
    """Weights of ``size`` features, the last one the bias.  ``rows`` hold feature numbers and values."""
    z, n = np.zeros(size), np.zeros(size)
    order = np.random.default_rng(7).permutation(len(rows))
    weight = lambda i: np.where(np.abs(z[i]) > l1, (np.sign(z[i]) * l1 - z[i]) / ((1 + np.sqrt(n[i])) / alpha + l2), 0.0)
    for k in np.tile(order, epochs).tolist():
        i, x = rows[k]
        i, x = np.append(i.astype(np.int64), size - 1), np.append(x, 1.0)
        w = weight(i)
        slope = (1 / (1 + np.exp(-np.clip(w @ x, -35, 35))) - labels[k]) * x
        z[i] += slope - (np.sqrt(n[i] + slope * slope) - np.sqrt(n[i])) / alpha * w
        n[i] += slope * slope
    return weight(np.arange(size))


def sample_labels(labels: DataFrame, key: str, n: int, by: Sequence[str] = ()) -> DataFrame:
    """``(key, label)`` of about ``n`` rows, never more, for each value of ``by`` (or in all).

    Rows are taken in the order of a hash of ``key``.  A first count gives the range of
    hashes that holds ``n`` of them, so that only about twice as many rows are ever sorted.
    """
    known = labels.dropna(subset=[key, "label"]).select(key, "label", F.lit(0).alias("__all"))
    groups = list(by) or ["__all"]
    counts = known.groupBy(*groups).agg(F.count(F.lit(1)).alias("__count"))
    share = F.pmod(F.xxhash64(key), F.lit(1 << 30)) / F.lit(1 << 30)
    near = known.join(F.broadcast(counts), groups).filter(share * F.col("__count") < 2 * n)
    first = Window.partitionBy(*groups).orderBy(F.xxhash64(key), key)
    return near.withColumn("__n", F.row_number().over(first)).filter(F.col("__n") <= n).select(key, "label")


def fit(docs: DataFrame, sample: DataFrame, text: str, key: str, limit: int, buckets, targets, size: int, scale: float) -> dict[int, np.ndarray]:
    """Weights of one or more binary classifiers fitted on sampled documents.

    ``sample`` has ``(key, label)``, at most ``limit`` rows; it is sent to all tasks.  Tasks turn
    texts into their distinct features (``buckets`` maps bytes and text offsets to feature
    numbers and offsets), each with its share of the text's features times ``scale``.  One
    task then learns from at most ``limit`` of them, in the order of their keys, so that the same
    documents give the same weights however they are stored; ``targets`` maps their labels to a matrix
    with a 0/1 column per classifier.  Only weights reach the driver.
    """
    chosen = docs.select(key, F.col(text).alias("__text")).join(F.broadcast(sample.select(key, F.col("label").alias("__label"))), key)

    def describe(batches):
        for part in slices(batches, "__text"):
            found, offsets = buckets(*utf8(part.column("__text")))
            own = [np.unique(found[a:b], return_counts=True) for a, b in zip(offsets[:-1], offsets[1:])]
            yield pa.RecordBatch.from_arrays(
                [part.column("__order"), part.column("__label"), *(pa.array([o[k].astype("<u4").tobytes() for o in own], pa.binary()) for k in (0, 1))], ["order", "label", "feature", "count"]
            )

    def learn(batches):
        rows, labels = [], []
        for batch in batches:
            for feature, count in zip(batch.column("feature").to_pylist(), batch.column("count").to_pylist()):
                count = np.frombuffer(count, "<u4")
                rows.append((np.frombuffer(feature, "<u4"), (count * (scale / max(count.sum(), 1))).astype(np.float32)))
            labels += batch.column("label").to_pylist()
        if rows:
            for k, column in enumerate(targets(labels).T):
                weights = ftrl(rows, column, size).astype(np.float32)
                yield pa.RecordBatch.from_arrays([pa.array([k]), pa.array([weights.tobytes()], pa.binary())], ["classifier", "weights"])

    label = chosen.schema["__label"].dataType.simpleString()
    found = chosen.select(F.xxhash64(key).alias("__order"), "__label", "__text").mapInArrow(describe, f"order bigint, label {label}, feature binary, count binary")
    described = found.repartition(1).sortWithinPartitions("order", "label", "feature", "count").limit(limit)
    return {r.classifier: np.frombuffer(r.weights, np.float32) for r in described.mapInArrow(learn, "classifier bigint, weights binary").collect()}
