"""Spelling variants: words one edit apart, each led to its most frequent form.

Words are compared by how often each letter occurs in them.  One edit moves the vector of
letter counts by a squared distance of at most two, so the products of whole blocks of such
vectors (Gram matrices) leave few pairs, and only these are compared letter by letter.

Blocks hold words of one length with the same number of letters in each of a few classes.  An
edit changes the length by one at most and moves at most one letter between classes, so only
neighbouring blocks are multiplied.  No block holds more than ``BLOCK_WORDS`` words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultweave.llm.bytes import slices
from vaultweave.operators.common import materialize

# Latin letters with and without marks, and the two signs between them.
WORD = re.compile("[A-Za-zÀ-ÿ]+")
PIECE_CHARS = 1 << 20
WORDS_AT_ONCE = 1 << 19
CLASSES = 4
BLOCK_WORDS = 2048
COUNTED_LETTERS = 96


def lower_ascii(text: str) -> str:
    """``text`` with A-Z in lower case and every other character as it is."""
    return text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")


def pieces(text: str) -> Iterator[str]:
    """``text`` in pieces of about ``PIECE_CHARS`` that never cut a word."""
    start = 0
    while len(text) - start > PIECE_CHARS:
        word = WORD.match(text, start + PIECE_CHARS)
        end = word.end() if word else start + PIECE_CHARS
        yield text[start:end]
        start = end
    yield text[start:]


def word_counts(docs: DataFrame, text: str = "text", min_letters: int = 5, min_count: int = 3) -> DataFrame:
    """``(word, n)``: words of at least ``min_letters`` that occur ``min_count`` times or more in
    all texts, in lower case (A-Z only)."""

    def rows(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    def count(batches):
        counts = Counter()
        for part in slices(batches, "text"):
            for value in part.column("text").to_pylist():
                for piece in pieces(value):
                    counts.update(WORD.findall(lower_ascii(piece)))
            if len(counts) > WORDS_AT_ONCE:
                yield rows(counts)
                counts = Counter()
        yield rows(counts)

    counted = docs.select(F.col(text).alias("text")).filter("text IS NOT NULL").mapInArrow(count, "word string, n bigint")
    return counted.filter(F.length("word") >= min_letters).groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)


def one_edit_apart(a: str, b: str) -> bool:
    """Whether exactly one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = 0
    while i < len(a) and a[i] == b[i]:
        i += 1
    return a[i + (len(a) == len(b)) :] == b[i + 1 :]


def _letter_counts(words: list[str]) -> np.ndarray:
    """How often each letter occurs; letters that share a column only bring words closer."""
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32) % COUNTED_LETTERS
    row = np.repeat(np.arange(len(words)), [len(w) for w in words])
    return np.bincount(row * COUNTED_LETTERS + letters, minlength=len(words) * COUNTED_LETTERS).reshape(len(words), -1).astype(np.float32)


def close_words(left: list[str], right: list[str]) -> list[tuple[int, int]]:
    """Places of the words of both lists that are one edit apart."""
    a, b = _letter_counts(left), _letter_counts(right)
    squared = (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * (a @ b.T)
    return [(i, j) for i, j in np.argwhere(squared <= 2).tolist() if one_edit_apart(left[i], right[j])]


def near_words(words: DataFrame) -> DataFrame:
    """``(word, n, near, near_n)``: all pairs of distinct ``words`` (``word, n``) one edit apart, in both orders."""
    # A word's cell: its length and how many of its letters fall into each class.
    letters = F.regexp_extract_all("word", F.lit("(?s)."), F.lit(0))
    in_class = lambda c: F.size(F.filter(letters, lambda x: F.ascii(x) % CLASSES == c))
    placed = words.withColumn("cell", F.array(F.length("word"), *[in_class(c) for c in range(1, CLASSES)]))
    cells = placed.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK_WORDS).alias("blocks"))
    blocks = materialize(
        placed.join(cells, "cell")
        .groupBy("cell", F.pmod(F.xxhash64("word"), "blocks").alias("block"))
        .agg(F.sort_array(F.collect_list(F.struct("word", "n"))).alias("words"))
    )
    # Each pair of neighbouring cells once: steps of an inserted letter, and half of those of a replaced one.
    unit = lambda c: [int(c == k) for k in range(CLASSES)]
    inserted = [[1, *unit(c)[1:]] for c in range(CLASSES)]
    replaced = [[0, *np.subtract(unit(b), unit(a))[1:].tolist()] for a in range(CLASSES) for b in range(a + 1, CLASSES)]
    steps = F.array(*[F.array(*map(F.lit, s)) for s in [[0] * CLASSES, *inserted, *replaced]])
    keys = blocks.select("cell", "block")
    moved = keys.withColumn("step", F.explode(steps)).select(
        F.col("cell").alias("left_cell"), F.col("block").alias("left_block"), F.zip_with("cell", "step", lambda a, b: a + b).alias("cell")
    )
    pairs = moved.join(keys, "cell").filter((F.col("left_cell") != F.col("cell")) | (F.col("left_block") <= F.col("block")))
    left = blocks.select(F.col("cell").alias("left_cell"), F.col("block").alias("left_block"), F.col("words").alias("left"))
    both = pairs.join(left, ["left_cell", "left_block"]).join(blocks.withColumnRenamed("words", "right"), ["cell", "block"])

    def compare(batches):
        for batch in batches:
            for k in range(batch.num_rows):
                sides = [batch.column(c)[k].values for c in ("left", "right")]
                word, n = ([s.field(f) for s in sides] for f in ("word", "n"))
                found = close_words(word[0].to_pylist(), word[1].to_pylist())
                if word[0].equals(word[1]):
                    found = [(i, j) for i, j in found if i < j]
                i, j = (pa.array([p[c] for p in found], pa.int64()) for c in (0, 1))
                for a, b, first, second in ((0, 1, i, j), (1, 0, j, i)):
                    yield pa.RecordBatch.from_arrays([word[a].take(first), n[a].take(first), word[b].take(second), n[b].take(second)], ["word", "n", "near", "near_n"])

    # Few pairs of blocks make a batch, as each may bring thousands of words.
    return both.select("left", "right").mapInArrow(compare, "word string, n bigint, near string, near_n bigint")


def spelling_forms(words: DataFrame, times: float = 2) -> DataFrame:
    """``(word, n, n_near, form, form_n, root)`` for every row of ``words`` (``word, n``, words distinct).

    ``n_near`` is the number of words one edit apart.  ``form`` is the most frequent of them
    (the first in code-point order among equals) if it occurs at least ``times`` as often as
    the word, else null.  ``root`` follows the forms to the last one; it is the word itself
    where there is none.  An empty table gives no rows.
    """
    words = materialize(words)
    first = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form")))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), first.alias("first"))
    often = -F.col("first.less") >= times * F.col("n")
    forms = materialize(
        words.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
            F.when(often, F.col("first.form")).alias("form"), F.when(often, -F.col("first.less")).alias("form_n"),
        )
    )
    # A form is more frequent than its word, so there are no circles; every step doubles the way gone.
    steps = materialize(forms.filter("form IS NOT NULL").select("word", F.col("form").alias("root")))
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = materialize(steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if moved.filter("moved").isEmpty():
            break
        steps = moved.select("word", "root")
    return forms.join(steps, "word", "left").select("word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))
