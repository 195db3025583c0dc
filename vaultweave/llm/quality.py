"""Text quality: logistic regression over hashed word n-grams.

Words and runs of punctuation are tokens; single tokens and pairs of neighbours hash
into a fixed number of weights.  The model is fitted with follow-the-regularised-leader
updates on a bounded sample of labelled rows; a text's score is the sparse dot product
of its n-gram shares with the weights.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaultweave.llm.bytes import mix, run_hashes, runs, slices, sums, utf8
from vaultweave.llm.linear import fit, sample_labels

FEATURE_BITS = 18
SCALE = 80.0
MAX_LABELLED = 10_000

# 0: white space and control characters, 1: letters, digits and non-ASCII, 2: punctuation.
TOKEN_KINDS = np.full(256, 1, np.uint8)
TOKEN_KINDS[:33] = 0
TOKEN_KINDS[list(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~\x7f")] = 2


def ngram_buckets(data: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all tokens and pairs, text after text, and where each text's begin."""
    starts, ends = runs(TOKEN_KINDS[data], places)
    h = run_hashes(data, starts, ends)
    offsets = np.searchsorted(starts, places)
    both = np.empty(2 * len(h), np.uint64)
    both[::2] = h
    # a text's first token has no left neighbour and is paired with the text's beginning
    before = np.concatenate([np.zeros(1, np.uint64), h[:-1]])[: len(h)]
    before[offsets[:-1][np.diff(offsets) > 0]] = 0
    both[1::2] = mix(h + before * np.uint64(3))
    return (both >> np.uint64(64 - FEATURE_BITS)).astype(np.uint32), 2 * offsets


def train(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", max_rows: int = MAX_LABELLED) -> np.ndarray:
    """Weights fitted on documents named in ``labels`` (``key``, ``label`` 0 or 1; nulls
    ignored): at most ``max_rows`` of them, picked by a hash of the key.  Without labelled
    rows all weights are 0."""
    size = (1 << FEATURE_BITS) + 1
    picked = sample_labels(labels, key, max_rows)
    fitted = fit(docs, picked, text, key, max_rows, ngram_buckets, lambda found: np.array(found, float)[:, None], size, SCALE)
    return fitted.get(0, np.zeros(size, np.float32))


def score(docs: DataFrame, weights: np.ndarray, text: str = "text", name: str = "score") -> DataFrame:
    """``docs`` plus the probability of label 1 from each whole text, replacing a column of
    that name.  Texts without tokens (null, empty, white space) get the model's bias alone."""
    out = docs.withColumn(name, F.lit(0.0))
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    columns = out.columns

    def run(batches):
        w = shared.value
        for part in slices(batches, text):
            found, offsets = ngram_buckets(*utf8(part.column(text)))
            mean = sums(w[found], offsets) / np.maximum(np.diff(offsets), 1)
            p = 1 / (1 + np.exp(-np.clip(mean * SCALE + w[-1], -35, 35)))
            yield pa.RecordBatch.from_arrays([pa.array(p) if c == name else part.column(c) for c in columns], columns)

    return out.mapInArrow(run, T.StructType([T.StructField(f.name, f.dataType) for f in out.schema]))
