import numpy as np
import pytest
from pyspark.sql import functions as F

from vaultweave.llm import hard_negatives

SCHEMA = "vec_id bigint, label int, embedding array<double>, id string, rank int"


def brute(rows, positives=5, negatives=3):
    """Every pair scored in plain Python."""
    whole = {}
    for key, label, vector in rows:
        if key is None or label is None or vector is None or any(x is None or not np.isfinite(x) for x in vector):
            continue
        whole.setdefault(key, (label, [int(np.floor(256 * x)) for x in vector]))
    out = []
    for a in (k for k in whole if k % 3 == 0):
        label, own = whole[a]
        scored = sorted((-sum(x * y for x, y in zip(own, v)), k, lab) for k, (lab, v) in whole.items() if k != a)
        for p, pos, _ in [s for s in scored if s[2] == label][:positives]:
            fit = [s for s in scored if s[2] != label and 50 * -p <= 100 * -s[0] <= 95 * -p][:negatives]
            out += [(a, pos, i + 1, n, -p, -s) for i, (s, n, _) in enumerate(fit)]
    return sorted(out)


@pytest.mark.parametrize("scale", [1.0, 3000.0])
def test_negatives_equal_all_pairs(spark, monkeypatch, scale):
    """Clustered vectors with ties, repeated rows, null and odd ones; also with scores beyond single precision."""
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(4, 18))
    vectors = [(centres[i % 4] + rng.normal(size=18) * 0.7) * scale for i in range(300)]
    rows = [(i, int(rng.integers(0, 4)), vectors[i if i % 5 else 10].tolist()) for i in range(300)]
    rows += [(900, 1, None), (903, None, vectors[0].tolist()), (906, 1, [None] * 18), (909, 1, [float("nan")] * 18), (912, 2, [float("inf")] * 18), (None, 1, vectors[1].tolist()), (915, 7, vectors[2].tolist()), rows[0], rows[7]]
    monkeypatch.setattr(hard_negatives, "LEAST_VALUES", 1000)
    table = spark.createDataFrame([(*r, "x", 0) for r in rows], SCHEMA)
    got = sorted(tuple(r) for r in hard_negatives.mine(table, F.col("vec_id") % 3 == 0).collect())
    assert got == brute(rows) and len(got) > 300


def test_no_vectors_no_negatives(spark):
    assert hard_negatives.mine(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 3 == 0).count() == 0


def test_segment_bounds_hold_and_rule_out_far_vectors():
    rng = np.random.default_rng(5)
    near, far = rng.normal(size=(2, 40, 32)) * 5 + np.array([30, -30])[:, None, None]
    a, b = np.floor(near), np.floor(far)
    for segments in hard_negatives.SEGMENTS:
        (ma, sa), (mb, sb) = hard_negatives.summaries(a, segments), hard_negatives.summaries(b, segments)
        middle, reach, exact = ma @ mb.T, sa @ sb.T, a @ b.T
        assert (np.abs(exact - middle) <= reach + 0.1).all() and (middle + reach).max() < (a @ a.T).min()


@pytest.mark.parametrize("rows_at_once", [5, 64, 4096])
def test_search_in_tiles_keeps_ties_in_order(monkeypatch, rows_at_once):
    monkeypatch.setattr(hard_negatives, "ROWS_AT_ONCE", rows_at_once)
    rng = np.random.default_rng(11)
    labels, vectors = rng.integers(0, 3, 500), np.floor(rng.normal(size=(500, 16)) * 2)
    share = hard_negatives.Share(np.arange(500), labels, vectors.astype(np.float32))
    asked = hard_negatives.Share(np.arange(0, 500, 9), labels[::9], vectors[::9].astype(np.float32))
    low, high = np.full((56, 2), -np.inf), np.tile([np.inf, 20.0], (56, 1))
    for same in (True, False):
        for w, (scores, ids) in enumerate(hard_negatives.search(share, asked, low, high, 4, same)):
            for i, a in enumerate(asked.ids):
                fit = [(-(vectors[a] @ vectors[b]), b) for b in range(500) if b != a and (labels[a] == labels[b]) == same and vectors[a] @ vectors[b] <= high[i, w]]
                assert [(-s, b) for s, b in zip(scores[i], ids[i])] == sorted(fit)[:4]
