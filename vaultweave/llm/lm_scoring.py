"""Domain scoring by cross-entropy difference of two n-gram language models.

A target model and a background model count the same words and word pairs, in one
shared vocabulary.  Every token of a document is charged the loss under the target
model minus the loss under the background model; the mean over its tokens scores the
document, lower meaning closer to the target.

Every n-gram has its own counts, however many there are, and no machine holds them all.
Documents are dealt to chunks.  Each chunk sends its different n-grams with their counts
once, cut into parts by ranges of their hashes; a part adds up what all chunks sent and
answers each with the totals, in the order of its n-grams.  An n-gram that is in every
text thus costs one entry per chunk.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaultweave.llm.bytes import mix, run_hashes, runs, slices, sums, utf8
from vaultweave.llm.quality import TOKEN_KINDS

PAIR_WEIGHT = 0.6
# Tokens that a chunk has on average, and how many chunks there are at least, so that small tables spread too.
CHUNK_TOKENS = 1 << 20
LEAST_CHUNKS = 64
# Text whose n-grams are counted together before they are sent on.
COUNTED_BYTES = 16 << 20
TARGET = -1


def token_ngrams(batches: Iterable[pa.RecordBatch], text: str) -> tuple[list[np.ndarray], np.ndarray]:
    """64-bit hashes of every word, of its left neighbour and of the pair, and the number of
    tokens of each text.  The left neighbour of a text's first word is the text's beginning."""
    found, lengths = [[np.empty(0, np.uint64)] * 3], [np.empty(0, np.int64)]
    for part in slices(batches, text):
        data, places = utf8(part.column(text))
        starts, ends = runs(TOKEN_KINDS[data], places)
        h = run_hashes(data, starts, ends)
        offsets = np.searchsorted(starts, places)
        before = np.concatenate([np.zeros(1, np.uint64), h[:-1]])[: len(h)]
        before[offsets[:-1][np.diff(offsets) > 0]] = 0
        found.append([h, mix(before + np.uint64(1)), mix(h + before * np.uint64(3))])
        lengths.append(np.diff(offsets))
    return [np.concatenate(kind) for kind in zip(*found, strict=True)], np.concatenate(lengths)


def pack(values: np.ndarray) -> bytes:
    """64-bit values with their first bytes together, then their second ones and so on: the many
    zero bytes of small values then compress to nothing."""
    return values.view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(8, -1).T).view(np.int64).ravel()


def counted(kinds: list[np.ndarray], chunk: int, parts: int) -> pa.RecordBatch:
    """Every different n-gram once, as its distance from the one before, with how often it
    occurs; a row per range of hashes that has any."""
    gram, n = np.unique(np.concatenate(kinds), return_counts=True)
    cuts = np.searchsorted(gram, np.arange(parts, dtype=np.uint64) * np.uint64((1 << 64) // parts)).tolist() + [len(gram)]
    full = [part for part in range(parts) if cuts[part] < cuts[part + 1]]
    grams = [pack(np.diff(gram[cuts[part] : cuts[part + 1]], prepend=np.uint64(0))) for part in full]
    counts = [pack(n[cuts[part] : cuts[part + 1]]) for part in full]
    columns = [pa.array([chunk] * len(full), pa.int32()), pa.array(full, pa.int32()), pa.array(grams, pa.binary()), pa.array(counts, pa.binary())]
    return pa.RecordBatch.from_arrays(columns, ["chunk", "part", "grams", "counts"])


def add_up(rows: pa.Table) -> pa.Table:
    """For each chunk, the counts of its n-grams of one part in the target and in all chunks."""
    chunk = rows["chunk"].to_numpy()
    grams = [np.cumsum(unpack(x).view(np.uint64)) for x in rows["grams"].to_pylist()]
    n = np.concatenate([unpack(x) for x in rows["counts"].to_pylist()])
    ends = np.cumsum([len(x) for x in grams])
    own, place = np.unique(np.concatenate(grams), return_inverse=True)
    of_target = np.repeat(chunk == TARGET, np.diff(ends, prepend=0))
    totals = []
    for chosen in (of_target, ~of_target):
        total = np.bincount(place[chosen], n[chosen], len(own)).astype(np.int64)[place]
        totals.append([pack(x) for x, asked in zip(np.split(total, ends[:-1]), chunk, strict=True) if asked != TARGET])
    asked = chunk != TARGET
    columns = [pa.array(chunk[asked]), pa.array(rows["part"].to_numpy()[asked]), *(pa.array(x, pa.binary()) for x in totals)]
    return pa.table(columns, ["chunk", "part", "target", "background"])


def corpus_size(docs: DataFrame, target: DataFrame) -> tuple[int, list[int]]:
    """How many different words both have, and the number of tokens in the target and in ``docs``."""

    def words(texts: DataFrame, column: str) -> DataFrame:
        def run(batches):
            for part in slices(batches, "__text", COUNTED_BYTES):
                word, n = np.unique(token_ngrams([part], "__text")[0][0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n)], ["word", column])

        return texts.mapInArrow(run, f"word bigint, {column} bigint")

    both = words(target, "target").unionByName(words(docs, "background"), allowMissingColumns=True)
    each = both.groupBy("word").agg(F.sum("target").alias("target"), F.sum("background").alias("background"))
    vocabulary, *tokens = each.agg(F.count("*"), F.sum("target"), F.sum("background")).first()
    return vocabulary, [n or 0 for n in tokens]


def score(docs: DataFrame, target: DataFrame, text: str = "text", target_text: str = "text", name: str = "lm_score", pair_weight: float = PAIR_WEIGHT) -> DataFrame:
    """``docs`` plus the mean loss difference per token in nats, and ``n_tokens``.

    The target model counts all texts of ``target``, the background model all of ``docs``.
    Texts without tokens score 0, and an empty side makes its model uniform.  Columns named
    like the new ones are replaced.
    """
    aim = target.select(F.col(target_text).alias("__text"))
    vocabulary, tokens = corpus_size(docs.select(F.col(text).alias("__text")), aim)
    out = docs.withColumns({name: F.lit(0.0), "n_tokens": F.lit(0).cast("bigint")})
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in out.schema])
    chunks = max(tokens[1] // CHUNK_TOKENS, LEAST_CHUNKS)
    # the chunk depends on the row alone, so a row computed again is in the same one; maps have no hash
    key = F.xxhash64(*[F.col(f.name) for f in docs.schema if "map<" not in f.dataType.simpleString()])
    dealt = out.withColumn("__chunk", F.pmod(key, F.lit(chunks)).cast("int")).groupBy("__chunk")

    def count(rows: pa.Table) -> pa.Table:
        return pa.Table.from_batches([counted(token_ngrams(rows.to_batches(), text)[0], rows["__chunk"][0].as_py(), chunks)])

    def count_target(batches):
        for part in slices(batches, "__text", COUNTED_BYTES):
            yield counted(token_ngrams([part], "__text")[0], TARGET, chunks)

    def rate(rows: pa.Table, totals: pa.Table) -> pa.Table:
        kinds, n = token_ngrams(rows.to_batches(), text)
        place = np.unique(np.concatenate(kinds), return_inverse=True)[1].reshape(3, -1)
        totals = totals.sort_by("part")
        both = [np.concatenate([np.empty(0, np.int64), *map(unpack, totals[c].to_pylist())]) for c in ("target", "background")]
        word, left, pair = ([total[kind] for total in both] for kind in place)
        loss = []
        for model in (0, 1):
            chance = (word[model] + 1) / (tokens[model] + vocabulary)
            # the background counted this very token, which must not speak for itself
            seen = left[model] - model
            follows = np.where(seen > 0, (pair[model] - model) / np.maximum(seen, 1), chance)
            loss.append(-np.log(pair_weight * follows + (1 - pair_weight) * chance))
        offsets = np.concatenate([[0], np.cumsum(n)])
        new = {name: pa.array(sums(loss[0] - loss[1], offsets) / np.maximum(n, 1)), "n_tokens": pa.array(n)}
        return pa.table([new[c] if c in new else rows[c] for c in schema.names], schema.names)

    sent = "chunk int, part int, grams binary, counts binary"
    counts = dealt.applyInArrow(count, sent).unionAll(aim.mapInArrow(count_target, sent))
    totals = counts.groupBy("part").applyInArrow(add_up, "chunk int, part int, target binary, background binary")
    return dealt.cogroup(totals.groupBy("chunk")).applyInArrow(rate, schema)
