"""Benchmark passages in documents, by Wu-Manber multi-pattern search over words.

The patterns are all windows of ten consecutive words of the benchmark texts.  A
table of two-word blocks says how far the search may jump from a position: most
blocks occur in no window, so most words are never looked at twice.  Where a block
ends some window, the windows in its bucket are compared word by word.  All texts of
a batch are searched at once, in segments that each keep their own position.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaultweave.llm.bytes import mix, run_hashes, runs, slices, utf8
from vaultweave.operators.common import materialize

WINDOW = 10
SEGMENT = 64
TABLE_BITS = 20
BENCHMARK_BYTES = 32 << 20

# A word is a run of ASCII letters, digits and non-ASCII characters, compared in lower case.
WORD_BYTES = np.zeros(256, np.uint8)
for _span in (b"0123456789", b"abcdefghijklmnopqrstuvwxyz", bytes(range(128, 256))):
    WORD_BYTES[list(_span)] = list(_span)
WORD_BYTES[ord("A") : ord("Z") + 1] = WORD_BYTES[ord("a") : ord("z") + 1]


@dataclass
class Words:
    """The words of several texts: lower-case bytes, where words lie, and whose they are."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def of(column: pa.Array) -> "Words":
        data, places = utf8(column)
        data = WORD_BYTES[data]
        starts, ends = runs((data != 0).view(np.uint8), places)
        return Words(data, starts, ends, run_hashes(data, starts, ends), np.searchsorted(starts, places))


def _blocks(hashes: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Table places of the blocks of ``size`` (1 or 2) words ending at ``ends``."""
    h = hashes[ends]
    if size == 2:
        h = mix(h + hashes[ends - 1] * np.uint64(3))
    return (h >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


class Search:
    """Tables to find windows of exactly ``length`` words, which begin at ``first`` in ``words``."""

    def __init__(self, words: Words, first: np.ndarray, items: np.ndarray, length: int):
        self.words, self.length, self.block = words, length, min(2, length)
        self.shift = np.full(1 << TABLE_BITS, length - self.block + 1, np.uint8)
        for end in range(self.block - 1, length):
            np.minimum.at(self.shift, _blocks(words.hashes, first + end, self.block), length - 1 - end)
        bucket = _blocks(words.hashes, first + length - 1, self.block)
        order = np.argsort(bucket, kind="stable")
        self.first, self.items = first[order], items[order]
        self.bucket = np.searchsorted(bucket[order], np.arange((1 << TABLE_BITS) + 1)).astype(np.int32)

    def _candidates(self, words: Words) -> np.ndarray:
        """Last words of places where some window may end."""
        reach = np.maximum(np.diff(words.offsets) - self.length + 1, 0)
        segments = -(-reach // SEGMENT)
        text = np.repeat(np.arange(len(reach)), segments)
        number = np.arange(len(text)) - np.repeat(np.cumsum(segments) - segments, segments)
        at = words.offsets[text] + self.length - 1 + number * SEGMENT
        stop = np.minimum(at + SEGMENT, words.offsets[text + 1])
        found = []
        while len(at):
            jump = self.shift[_blocks(words.hashes, at, self.block)]
            found.append(at[jump == 0])
            at = at + np.maximum(jump, 1)
            open_ = at < stop
            at, stop = at[open_], stop[open_]
        return np.concatenate(found) if found else np.empty(0, np.int64)

    def matches(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """First word and item of every occurrence of a window."""
        ends = self._candidates(words)
        place = _blocks(words.hashes, ends, self.block)
        many = self.bucket[place + 1] - self.bucket[place]
        window = np.repeat(self.bucket[place] - (np.cumsum(many) - many), many) + np.arange(many.sum())
        start = np.repeat(ends, many) - self.length + 1
        for k in range(self.length):
            same = words.hashes[start + k] == self.words.hashes[self.first[window] + k]
            start, window = start[same], window[same]
        theirs = self.first[window]
        right = np.ones(len(start), bool)
        for k in range(self.length):
            right &= _same_bytes(words, start + k, self.words, theirs + k)
        return start[right], self.items[window[right]]


def _same_bytes(a: Words, i: np.ndarray, b: Words, j: np.ndarray) -> np.ndarray:
    """Whether words ``i`` of ``a`` are spelled as words ``j`` of ``b``."""
    size = a.ends[i] - a.starts[i]
    same = size == b.ends[j] - b.starts[j]
    for k in range(int(size[same].max(initial=0))):
        left = np.flatnonzero(same & (size > k))
        same[left] = a.data[a.starts[i[left]] + k] == b.data[b.starts[j[left]] + k]
    return same


def build_searches(texts: pa.Array) -> list[Search]:
    """Searches for the windows of ``texts``: one for full windows, and one for each
    length of texts that are shorter than a window."""
    words = Words.of(texts)
    sizes = np.diff(words.offsets)
    out = []
    for length in np.unique(np.minimum(sizes, WINDOW)).tolist():
        if length:
            items = np.flatnonzero(np.minimum(sizes, WINDOW) == length)
            count = sizes[items] - length + 1
            item = np.repeat(items, count)
            first = np.repeat(words.offsets[items] - (np.cumsum(count) - count), count) + np.arange(len(item))
            out.append(Search(words, first, item, length))
    return out


def _covered(n: int, found: list[tuple[np.ndarray, int]]) -> np.ndarray:
    """Which of ``n`` words lie in an occurrence: (first words, length) each."""
    open_ = np.zeros(n + 1, np.int64)
    for first, length in found:
        np.add.at(open_, first, 1)
        np.add.at(open_, first + length, -1)
    return np.cumsum(open_)[:n] > 0


def benchmark_hits(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text", block_bytes: int = BENCHMARK_BYTES
) -> DataFrame:
    """``docs`` plus ``n_words``, ``hit_words`` (spans of word numbers ``first, last`` inside
    occurrences of benchmark windows) and ``items`` (ids, as strings, with an occurrence).

    Null and empty texts have no words and no hits; a benchmark text of fewer than ten
    words is one window; repeated items count once per id, and a null id is reported as
    an empty string.  Columns of ``docs`` named like the new ones are replaced.

    The benchmark is searched in blocks of about ``block_bytes`` of text, one after another and
    each sent to all tasks, so that no task's memory grows with its size.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("id"), F.col(item_text).alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // block_bytes + 1
    span = T.StructType([T.StructField("first", T.IntegerType()), T.StructField("last", T.IntegerType())])
    new = {"n_words": T.LongType(), "hit_words": T.ArrayType(span), "items": T.ArrayType(T.StringType())}
    out = docs.withColumns({name: F.lit(None).cast(kind) for name, kind in new.items()})
    for block in range(blocks):
        own = items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toArrow()
        searches = spark.sparkContext.broadcast((own["id"].to_pylist(), build_searches(own["text"].combine_chunks())))
        out = out.mapInArrow(_searcher(searches, text, out.columns), out.schema)
        if block < blocks - 1:
            out = materialize(out)
    return out


def _searcher(searches, text: str, columns: list[str]):
    def run(batches):
        names, tables = searches.value
        for part in slices(batches, text):
            words = Words.of(part.column(text))
            found, pairs = [], []
            for search in tables:
                first, item = search.matches(words)
                found.append((first, search.length))
                pairs.append(np.stack([np.searchsorted(words.offsets, first, side="right") - 1, item]))
            starts, ends = runs(_covered(len(words.starts), found).view(np.uint8), words.offsets)
            spans = _spans(part.column("hit_words"), words.offsets, starts, ends)
            items = part.column("items").to_pylist()
            for row, item in np.unique(np.concatenate(pairs, axis=1), axis=1).T.tolist() if pairs else []:
                items[row] = [*(items[row] or []), names[item]]
            fresh = {
                "n_words": pa.array(np.diff(words.offsets)),
                "hit_words": spans,
                "items": pa.array([sorted(set(x or [])) for x in items], pa.list_(pa.string())),
            }
            yield pa.RecordBatch.from_arrays([fresh.get(c, part.column(c) if c not in fresh else None) for c in columns], columns)

    return run


def _spans(before: pa.Array, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Hit spans per text, merged with those of earlier blocks."""
    kind = pa.struct([("first", pa.int32()), ("last", pa.int32())])
    row = np.searchsorted(offsets, starts, side="right") - 1
    out = [[] if x is None else [(s["first"], s["last"]) for s in x] for x in before.to_pylist()]
    for r, a, b in zip(row.tolist(), (starts - offsets[row]).tolist(), (ends - offsets[row] - 1).tolist()):
        out[r].append((a, b))
    merged = []
    for spans in out:
        joined: list[list[int]] = []
        for a, b in sorted(spans):
            if joined and a <= joined[-1][1] + 1:
                joined[-1][1] = max(joined[-1][1], b)
            else:
                joined.append([a, b])
        merged.append([{"first": a, "last": b} for a, b in joined])
    return pa.array(merged, pa.list_(kind))


def hit_count(spans: str = "hit_words"):
    """Number of words inside benchmark occurrences."""
    return F.aggregate(spans, F.lit(0).cast("bigint"), lambda n, s: n + (s["last"] - s["first"] + 1))
