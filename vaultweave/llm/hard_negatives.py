"""Hard negatives for contrastive training: vectors of another class that score almost as
high with an anchor as the anchor's own positives.

Every vector is cut into segments, and each segment's mean and deviation are stored.  The
segments' inner product lies within the product of the means plus or minus that of the
deviations, so most vectors are ruled out by a few numbers each; those left are bounded again
with finer segments before they are scored exactly.

The rows are dealt evenly over tasks and each task holds its own share of bounded size,
while all anchors stream past it.  No anchor or row passes through the driver, and one very
large class or one vector repeated many times changes nothing for a task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultweave.operators.common import materialize

SEGMENTS = (4, 16)
TASK_VALUES = 32 << 20
LEAST_VALUES = 1 << 20
ANCHORS_AT_ONCE = 64
ROWS_AT_ONCE = 4096
FOUND = "anchor_id bigint, place int, other_id bigint, score bigint"


def summaries(vectors: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean and deviation of every segment, each times the root of the segment's length, so
    that the plain product of two such rows counts every component."""
    parts = vectors.reshape(len(vectors), segments, -1)
    root = np.sqrt(parts.shape[2])
    return (parts.mean(axis=2) * root).astype(np.float32), (parts.std(axis=2) * root).astype(np.float32)


class Share:
    """Vectors of whole numbers, in the order of their ids, with their segment summaries."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.longest = float(np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1).max(initial=0)))
        self.summaries = [summaries(vectors, s) for s in SEGMENTS]


def _merge(best: tuple[np.ndarray, np.ndarray], scores: np.ndarray, ids: np.ndarray) -> None:
    """Merge new scores (a row per anchor, -inf for none) into each anchor's best, smaller ids first among equals."""
    k = best[0].shape[1]
    hit = np.flatnonzero((scores > best[0][:, -1:]).any(axis=1))
    if not len(hit):
        return
    new = scores[hit]
    cut = np.partition(new, -k, axis=1)[:, -k] if new.shape[1] > k else np.full(len(hit), -np.inf)
    at, column = np.nonzero((new >= cut[:, None]) & (new > -np.inf))
    who = np.concatenate([np.repeat(np.arange(len(hit)), k), at])
    score = np.concatenate([best[0][hit].ravel(), new[at, column]])
    other = np.concatenate([best[1][hit].ravel(), ids[column]])
    order = np.lexsort((other, -score, who))
    first = np.searchsorted(who[order], np.arange(len(hit)))
    take = order[first[:, None] + np.arange(k)]
    best[0][hit], best[1][hit] = score[take], other[take]


def search(share: Share, anchors: Share, low: np.ndarray, high: np.ndarray, k: int, same: bool) -> list[tuple[np.ndarray, np.ndarray]]:
    """For every column of ``low`` and ``high``, the ``k`` highest scores of each anchor within
    them and the ids they belong to, among rows with the ``same`` label or another one.
    Missing places have a score of -inf."""
    best = [(np.full((len(anchors.ids), k), -np.inf), np.zeros((len(anchors.ids), k), np.int64)) for _ in range(low.shape[1])]
    product = share.longest * anchors.longest
    # below 2^24 every partial sum of whole numbers is exact in single precision
    exact = np.float32 if product < 1 << 24 else np.float64
    slack = 1 + product * 1e-5
    own = anchors.vectors.astype(exact)
    for start in range(0, len(share.ids), ROWS_AT_ONCE):
        rows = np.arange(start, min(start + ROWS_AT_ONCE, len(share.ids)))
        least = np.min([np.maximum(low[:, w], best[w][0][:, -1]) for w in range(len(best))], axis=0)[:, None]
        most = high.max(axis=1)[:, None]
        fits = (anchors.labels[:, None] == share.labels[rows]) == same
        for (mean, deviation), (own_mean, own_deviation) in zip(share.summaries, anchors.summaries):
            middle, reach = own_mean @ mean[rows].T, own_deviation @ deviation[rows].T + slack
            fits &= (middle + reach >= least) & (middle - reach <= most)
            left = fits.any(axis=0)
            rows, fits = rows[left], fits[:, left]
        if not len(rows):
            continue
        scores = (own @ share.vectors[rows].astype(exact).T).astype(np.float64)
        fits &= anchors.ids[:, None] != share.ids[rows]
        for w, found in enumerate(best):
            inside = fits & (scores >= low[:, w, None]) & (scores <= high[:, w, None])
            _merge(found, np.where(inside, scores, -np.inf), share.ids[rows])
    return best


def _vectors(column: pa.Array, width: int, scale: float) -> np.ndarray:
    """Rows of whole numbers: each component times ``scale``, rounded down; short vectors end in zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    values = np.floor(scale * column.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    out = np.zeros((len(column), width), np.float32 if np.abs(values).max(initial=0) < 1 << 24 else np.float64)
    out[np.arange(width) < lengths[:, None]] = values
    return out


def _best_of_all(rows: DataFrame, anchors: DataFrame, k: int, same: bool, scale: float, parts: int, width: int) -> DataFrame:
    """``FOUND`` rows: for every place in the anchors' ``low`` and ``high``, its ``k`` best rows of all."""
    bounds = ("low", "high")
    held = rows.select(F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias("part"), F.lit(False).alias("anchor"), "id", "label", "vector", *[F.array().cast("array<double>").alias(b) for b in bounds])
    asked = anchors.select(F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), F.lit(True).alias("anchor"), "id", "label", "vector", *bounds)

    def share_of(batches: list[pa.RecordBatch]) -> Share:
        ids = np.concatenate([b.column("id").to_numpy() for b in batches])
        labels = np.concatenate([b.column("label").to_numpy() for b in batches])
        first = np.unique(ids, return_index=True)[1]
        return Share(ids[first], labels[first], np.concatenate([_vectors(b.column("vector"), width, scale) for b in batches])[first])

    def run(batches):
        held, share = [], None
        for batch in batches:
            split = int(np.searchsorted(batch.column("anchor").to_numpy(zero_copy_only=False), True))
            if split:
                held.append(batch.slice(0, split))
            if split == batch.num_rows or not held and share is None:
                continue
            if share is None:
                share, held = share_of(held), []
            asked = batch.slice(split)
            asked = asked.take(pa.array(np.argsort(asked.column("label").to_numpy(), kind="stable")))
            for start in range(0, asked.num_rows, ANCHORS_AT_ONCE):
                some = asked.slice(start, ANCHORS_AT_ONCE)
                own = Share(some.column("id").to_numpy(), some.column("label").to_numpy(), _vectors(some.column("vector"), width, scale))
                low, high = (_padded(some.column(b), value) for b, value in zip(bounds, (np.inf, -np.inf)))
                for place, (scores, others) in enumerate(search(share, own, low, high, k, same)):
                    at, column = np.nonzero(scores > -np.inf)
                    score = scores[at, column].astype(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(own.ids[at]), pa.array(np.full(len(at), place, np.int32)), pa.array(others[at, column]), pa.array(score)],
                        ["anchor_id", "place", "other_id", "score"],
                    )

    order = ["anchor", "id", "label", "vector"]
    found = held.unionByName(asked).repartitionById(parts, "part").sortWithinPartitions(*order).mapInArrow(run, FOUND)
    first = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "other_id")
    return found.withColumn("rank", F.row_number().over(first)).filter(F.col("rank") <= k)


def _padded(column: pa.Array, fill: float) -> np.ndarray:
    lengths = np.diff(column.offsets.to_numpy())
    out = np.full((len(column), max(lengths.max(initial=0), 1)), fill)
    out[np.arange(out.shape[1]) < lengths[:, None]] = column.flatten().to_numpy()
    return out


def mine(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    share: tuple[int, int] = (50, 95),
    scale: float = 256.0,
    key: str = "vec_id",
    label: str = "label",
    vector: str = "embedding",
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``: for each
    row that ``is_anchor`` and each of its ``positives`` best rows of the same label, the
    ``negatives`` best rows of other labels that score between ``share`` percent of the positive.

    A score is the inner product of the components times ``scale``, rounded down; equal scores
    are ordered by the smaller id.  Rows with a null id, label or vector, or with a component
    that is null or not finite, take no part; of rows that repeat an id, one does.  Scores are
    exact below 2^53.  A shorter vector counts as ending in zeros.  Labels are whole numbers.
    An anchor without positives, a positive without fitting negatives and an empty table give no
    rows; other columns are ignored.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    usable = vectors.filter(F.col(key).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & finite)
    renamed = usable.select(F.col(key).cast("bigint").alias("id"), F.col(label).cast("bigint").alias("label"), F.col(vector).alias("vector"), is_anchor.alias("asks"))
    count, longest = renamed.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    width = max(-(-(longest or 0) // SEGMENTS[-1]), 1) * SEGMENTS[-1]
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    parts = max(-(-count * width // TASK_VALUES), min(-(-count * width // LEAST_VALUES), cores), 1)
    rows = renamed.select("id", "label", "vector")
    anchors = renamed.filter("asks").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")

    everything = anchors.withColumns({"low": F.array(F.lit(float("-inf"))), "high": F.array(F.lit(float("inf")))})
    near = _best_of_all(rows, everything, positives, True, scale, parts, width)
    near = materialize(near.select("anchor_id", (F.col("rank") - 1).alias("place"), F.col("other_id").alias("positive_id"), F.col("score").alias("positive_score")))
    score = lambda p: p["positive_score"]
    windows = near.groupBy(F.col("anchor_id").alias("id")).agg(F.array_sort(F.collect_list(F.struct("place", "positive_score"))).alias("own")).select(
        "id",
        F.transform("own", lambda p: F.ceil(score(p) * share[0] / 100).cast("double")).alias("low"),
        F.transform("own", lambda p: F.floor(score(p) * share[1] / 100).cast("double")).alias("high"),
    )
    hard = _best_of_all(rows, anchors.join(windows, "id"), negatives, False, scale, parts, width)
    return hard.join(near, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
