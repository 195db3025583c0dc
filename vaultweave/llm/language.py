"""Language identification with error-correcting output codes.

Every language has a codeword of bits.  One binary classifier over hashed letter
trigrams predicts each bit, and a text gets the language whose codeword fits all
predictions best under the logistic loss, so single wrong bits are corrected.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaultweave.llm.bytes import slices, sums, utf8
from vaultweave.llm.linear import fit, sample_labels
from vaultweave.operators.common import materialize

FEATURE_BITS = 16
SCALE = 40.0
MAX_PER_LANGUAGE = 1_000
MARGIN = 0.9
UNKNOWN = "und"

# Letters in lower case; everything else in ASCII is a gap between words.
LETTERS = np.arange(256, dtype=np.uint8)
LETTERS[:128] = 0
LETTERS[ord("a") : ord("z") + 1] = LETTERS[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)


def trigram_buckets(data: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all runs of three bytes that hold a letter, and where each text's begin."""
    a = LETTERS[data].astype(np.uint32)
    if len(a) < 3:
        return np.empty(0, np.uint32), np.zeros(len(places), np.int64)
    joined = a[:-2] | a[1:-1] << np.uint32(8) | a[2:] << np.uint32(16)
    inside = joined != 0
    ends = places[1:]
    for back in (1, 2):
        inside[np.clip(ends - back, 0, None)[ends - back < len(inside)]] = False
    first = np.concatenate([[0], np.cumsum(inside)])[np.minimum(places, len(inside))]
    return (joined[inside] * np.uint32(0x9E3779B1)) >> np.uint32(32 - FEATURE_BITS), first


def codewords(n: int) -> np.ndarray:
    """``n`` codewords of -1 and 1 (rows).  Up to six languages get every way to split them in
    two; more get random splits, the best spread of several draws."""
    if n <= 6:
        columns = [c for c in product((1, -1), repeat=n) if c[:1] == (1,) and -1 in c]
        return np.array(columns or [(1,) * n]).T
    rng, best, spread = np.random.default_rng(3), None, -1
    for _ in range(200):
        code = rng.choice([-1, 1], (n, 8 * int(np.ceil(np.log2(n)))))
        apart = (code.shape[1] - code @ code.T)[~np.eye(n, dtype=bool)].min()
        if apart > spread:
            best, spread = code, apart
    return best


@dataclass
class LanguageModel:
    languages: list[str]
    code: np.ndarray
    weights: np.ndarray

    def decode(self, outputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The codeword of least loss for each row of outputs, and its share of the likelihood."""
        loss = np.logaddexp(0, -outputs[:, None, :] * self.code[None]).sum(axis=2)
        best = loss.argmin(axis=1)
        return best, 1 / np.exp(loss.min(axis=1)[:, None] - loss).sum(axis=1)


def train(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", per_language: int = MAX_PER_LANGUAGE) -> LanguageModel:
    """Fit on documents named in ``labels`` (``key``, ``label``: the language; nulls ignored): at
    most ``per_language`` of each language, picked by a hash of the key."""
    picked = materialize(sample_labels(labels, key, per_language, ["label"]))
    languages = sorted(r.label for r in picked.select("label").distinct().collect())
    code, size = codewords(len(languages)), (1 << FEATURE_BITS) + 1
    place = {name: i for i, name in enumerate(languages)}
    targets = lambda found: code[[place[x] for x in found]] > 0
    fitted = fit(docs, picked, text, key, len(languages) * per_language, trigram_buckets, targets, size, SCALE) if languages else {}
    if not fitted:
        return LanguageModel([], code, np.zeros((1, size), np.float32))
    return LanguageModel(languages, code, np.stack([fitted[b] for b in sorted(fitted)]))


def identify(docs: DataFrame, model: LanguageModel, text: str = "text", margin: float = MARGIN) -> DataFrame:
    """``docs`` plus ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` (score below ``margin``).

    Whole texts are read.  A null text, one without a letter, or a model without
    languages gives ``und`` with score 0, marked ambiguous.  Ties go to the language that
    sorts first; columns named like the new ones are replaced.
    """
    readable = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    out = docs.withColumns({"lang_pred": F.when(readable, F.lit("")).otherwise(F.lit(UNKNOWN)), "score": F.lit(0.0), "ambiguous": F.lit(True)})
    shared = docs.sparkSession.sparkContext.broadcast(model)
    columns = out.columns

    def run(batches):
        m = shared.value
        names = np.array([*m.languages, UNKNOWN], object)
        for part in slices(batches, text):
            found, offsets = trigram_buckets(*utf8(part.column(text)))
            n = np.maximum(np.diff(offsets), 1)
            outputs = np.stack([sums(w[found], offsets) / n * SCALE + w[-1] for w in m.weights], axis=1)
            known = np.array([x == "" for x in part.column("lang_pred").to_pylist()], bool) & bool(m.languages)
            best, score = m.decode(outputs) if m.languages else (np.zeros(len(n), int), np.zeros(len(n)))
            score = np.where(known, score, 0.0)
            new = {
                "lang_pred": pa.array(names[np.where(known, best, len(m.languages))], pa.string()),
                "score": pa.array(score),
                "ambiguous": pa.array(score < margin),
            }
            yield pa.RecordBatch.from_arrays([new[c] if c in new else part.column(c) for c in columns], columns)

    return out.mapInArrow(run, T.StructType([T.StructField(f.name, f.dataType) for f in out.schema]))
