"""Token packing by minimum bin slack.

Every document becomes token ids plus an end id, cut into full windows and a
remainder.  Only the number of remainders of each length matters for packing, so the
plan is made from at most ``capacity`` counts, however many documents there are:
subset sums over a bitset pick the lengths that fill a window closest to capacity
beside the longest one left, and the pick is repeated as often as the counts allow.
Pieces then find their place by their running number among those of their length.
"""

from __future__ import annotations

import re
import unicodedata
import zlib
from bisect import bisect_right
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from vaultweave.llm.bytes import slices
from vaultweave.operators.common import materialize

SLICE_BYTES = 8 << 20
CACHED_WORDS = 400_000


class WordEncoder:
    """Token ids of texts, for a tokenizer that drops white space and so treats the
    words between it one by one.  Each distinct word is encoded once.

    Words of letters go straight to the tokenizer's model when its own normaliser
    and pre-tokenizer leave them in one piece; all others are encoded as texts.
    """

    WORD = re.compile(r"([^\W\d_]+)([!-&(-/:-@\[-`{-~]*)")

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        self.known: dict[str, bytes] = {"": b""}
        self.letters: dict[int, str | None] = {}
        self.plain = self._pieces("plainword") == ["plainword"]

    def _pieces(self, text: str) -> list[str]:
        t = self.tokenizer
        text = t.normalizer.normalize_str(text) if t.normalizer else text
        return [p for p, _ in t.pre_tokenizer.pre_tokenize_str(text)] if t.pre_tokenizer else []

    def _text_ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _letters(self, word: str) -> str | None:
        """The word in the model's alphabet, or None if it holds a letter that needs the whole tokenizer."""
        for c in set(map(ord, word)) - self.letters.keys():
            pieces = self._pieces(chr(c))
            self.letters[c] = pieces[0] if len(pieces) == 1 and self.tokenizer.normalizer.normalize_str(chr(c)) == chr(c) else None
        return None if any(self.letters[ord(c)] is None for c in word) else word.translate(self.letters)

    def _encode(self, word: str) -> bytes:
        m = self.WORD.fullmatch(word) if self.plain else None
        if not m or not m[1].isalpha() or not m[1].lower().isalpha() or "Σ" in word or not unicodedata.is_normalized("NFC", m[1]):
            return self._text_ids(word)
        letters, rest = m[1].lower(), m[2]
        ids = self.known.get(letters)
        if ids is None:
            piece = self._letters(letters)
            ids = self._text_ids(letters) if piece is None else np.array([t.id for t in self.model.tokenize(piece)], "<u4").tobytes()
            self.known[letters] = ids
        if rest:
            if rest not in self.known:
                self.known[rest] = self._text_ids(rest)
            ids += self.known[rest]
        return ids

    def __call__(self, texts: pa.Array) -> list[bytes]:
        """Little-endian 32-bit ids of every text; null is empty."""
        words = pc.ascii_split_whitespace(pc.fill_null(texts, "").cast(pa.large_string()))
        coded = words.flatten().dictionary_encode()
        if len(self.known) > CACHED_WORDS:
            self.known = {"": b""}
        ids = []
        for word in coded.dictionary.to_numpy(zero_copy_only=False):
            found = self.known.get(word)
            if found is None:
                found = self.known[word] = self._encode(word)
            ids.append(found)
        order = coded.indices.to_numpy()
        places = words.offsets.to_numpy()
        places = places - places[0]
        return [b"".join(map(ids.__getitem__, order[a:b].tolist())) for a, b in zip(places[:-1].tolist(), places[1:].tolist())]


@lru_cache(maxsize=1)
def word_encoder(tokenizer_json: str) -> WordEncoder:
    """The encoder of this Python process, so that tasks share its known words."""
    return WordEncoder(tokenizer_json)


def token_pieces(docs: DataFrame, tokenizer_json: str, capacity: int, end_id: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Documents as pieces of at most ``capacity`` tokens: ``doc_id, start, length,
    ids_crc32, doc_tokens`` plus ``part`` and ``nth``, which number the pieces of one length."""
    rows = docs.select(doc_id, F.col(text).alias("__text"))
    names = ["start", "length", "ids_crc32", "doc_tokens", "part", "nth"]
    schema = T.StructType([rows.schema[doc_id], *(T.StructField(n, T.LongType()) for n in names)])
    end = np.array([end_id], "<u4").tobytes()

    def run(batches):
        encoder, part, seen = word_encoder(tokenizer_json), TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in slices(batches, "__text", SLICE_BYTES):
            texts = [ids + end for ids in encoder(batch.column("__text"))]
            tokens = np.array([len(t) // 4 for t in texts], np.int64)
            count = -(-tokens // capacity)
            row = np.repeat(np.arange(len(texts)), count)
            start = (np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)) * capacity
            length = np.minimum(tokens[row] - start, capacity)
            crc = [zlib.crc32(memoryview(texts[r])[4 * a : 4 * (a + n)]) for r, a, n in zip(row.tolist(), start.tolist(), length.tolist())]
            nth = np.empty(len(row), np.int64)
            order = np.argsort(length, kind="stable")
            many = np.bincount(length, minlength=capacity + 1)
            nth[order] = np.arange(len(row)) - (np.cumsum(many) - many)[length[order]] + seen[length[order]]
            seen += many
            columns = [start, length, np.array(crc, np.int64), tokens[row], np.full(len(row), part, np.int64), nth]
            yield pa.RecordBatch.from_arrays([batch.column(doc_id).take(pa.array(row)), *map(pa.array, columns)], schema.names)

    return rows.mapInArrow(run, schema)


def fullest(room: int, lengths: list[int], counts: dict[int, int]) -> dict[int, int]:
    """How many of each length to take so that their sum comes closest to ``room``
    without passing it.  ``lengths`` is sorted; longer ones are tried first."""
    sums, mask, steps = 1, (1 << (room + 1)) - 1, []
    for length in reversed(lengths[: bisect_right(lengths, room)]):
        left, batch = min(counts[length], room // length), 1
        while left and not sums >> room & 1:
            batch = min(batch, left)
            steps.append((length, batch, sums))
            sums |= sums << (length * batch) & mask
            left, batch = left - batch, batch * 2
        if sums >> room & 1:
            break
    total, taken = sums.bit_length() - 1, {}
    for length, batch, before in reversed(steps):
        if not before >> total & 1:
            total -= length * batch
            taken[length] = taken.get(length, 0) + batch
    return taken


def plan_windows(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where pieces go: rows of ``(length, first, last, sequence, per_sequence, offset)``.

    Pieces number ``first`` to ``last`` of a length go to sequences from ``sequence`` on,
    ``per_sequence`` to each, the first at ``offset``.
    """
    counts = {n: c for n, c in counts.items() if c}
    lengths, used, sequence, out = sorted(counts), dict.fromkeys(counts, 0), 0, []
    while lengths:
        longest = lengths[-1]
        counts[longest] -= 1
        take = fullest(capacity - longest, lengths, counts)
        counts[longest] += 1
        take[longest] = take.get(longest, 0) + 1
        times, offset = min(counts[n] // k for n, k in take.items()), 0
        for n, k in sorted(take.items(), reverse=True):
            out.append((n, used[n], used[n] + times * k - 1, sequence, k, offset))
            used[n] += times * k
            counts[n] -= times * k
            offset += n * k
            if not counts[n]:
                lengths.remove(n)
        sequence += times
    return out


def pack(docs: DataFrame, tokenizer_json: str, capacity: int = 4096, end_id: int = 2, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Place all documents in sequences of at most ``capacity`` tokens.

    One row per piece: ``doc_id, start`` (the document's tokens before it)``, length,
    ids_crc32, doc_tokens, sequence_id, offset``.  Null and empty texts are one end token;
    repeated rows are packed once each; an empty table gives no rows.
    """
    pieces = materialize(token_pieces(docs, tokenizer_json, capacity, end_id, doc_id, text))
    by_part = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = by_part.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    counts = {r.length: r.n for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    schema = "length bigint, first bigint, last bigint, sequence bigint, per_sequence bigint, at bigint"
    places = F.broadcast(docs.sparkSession.createDataFrame(plan_windows(counts, capacity), schema))
    numbered = pieces.join(bases, ["length", "part"]).withColumn("number", F.col("base") + F.col("nth"))
    placed = numbered.join(places, (numbered.length == places.length) & F.col("number").between(F.col("first"), F.col("last")))
    turn = F.col("number") - F.col("first")
    return placed.select(
        doc_id,
        "start",
        numbered.length,
        "ids_crc32",
        "doc_tokens",
        (F.col("sequence") + F.floor(turn / F.col("per_sequence"))).alias("sequence_id"),
        (F.col("at") + turn % F.col("per_sequence") * numbered.length).alias("offset"),
    )
