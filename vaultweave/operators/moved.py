"""Notes that users moved or renamed, recognised by what they say.

Texts are compared as sets of runs of three words.  Two sets that share most runs also share one of
each one's rarest runs, so only those are joined on, and the few pairs found are measured in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultweave.functions import text
from vaultweave.operators.common import materialize

RUN_WORDS = 3


def _with_runs(notes: DataFrame) -> DataFrame:
    """``(vault_id, path, runs)``: the distinct runs of three words, as hashes, of notes without a task id line."""
    words = F.filter(F.split("text", "[ \t\r\n]+"), lambda w: w != "")
    run = lambda i: F.xxhash64(*[F.element_at("words", i + k) for k in range(RUN_WORDS)])
    plain = notes.filter(~F.exists(text.lines(text.normalize_newlines("text")), lambda l: l.startswith("taskid")))
    return (
        plain.select("vault_id", "path", words.alias("words"))
        .filter(F.size("words") >= RUN_WORDS)
        .select("vault_id", "path", F.array_distinct(F.transform(F.sequence(F.lit(1), F.size("words") - RUN_WORDS + 1), run)).alias("runs"))
    )


def _close_pairs(removed: DataFrame, added: DataFrame, least: float) -> DataFrame:
    """``(vault_id, old_path, new_path, similarity)`` of at least ``least``."""
    sides = removed.withColumn("old", F.lit(True)).unionByName(added.withColumn("old", F.lit(False)))
    each = sides.select("vault_id", "path", "old", F.size("runs").alias("n"), F.explode("runs").alias("run"))
    spread = each.groupBy("vault_id", "run").agg(F.count(F.lit(1)).alias("held"), F.count_distinct("old").alias("sides"))
    # Sets of n and m runs that are alike in a share t have t*n runs in common at least, so one of
    # the n - t*n + 1 rarest of either is common.
    ranked = each.join(spread, ["vault_id", "run"]).withColumn(
        "place", F.row_number().over(Window.partitionBy("vault_id", "path", "old").orderBy("held", "run"))
    )
    rare = materialize(ranked.filter((F.col("place") <= F.col("n") - F.ceil(F.col("n") * least - 1e-9) + 1) & (F.col("sides") == 2)).select("vault_id", "run", "path", "old", "n"))
    old = rare.filter("old").select("vault_id", "run", F.col("path").alias("old_path"), F.col("n").alias("old_n"))
    new = rare.filter("NOT old").select("vault_id", "run", F.col("path").alias("new_path"), F.col("n").alias("new_n"))
    sized = F.least("old_n", "new_n") >= F.greatest("old_n", "new_n") * least - 1e-9
    pairs = old.join(new, ["vault_id", "run"]).filter(sized).select("vault_id", "old_path", "new_path").distinct()
    both = pairs.join(removed.select("vault_id", F.col("path").alias("old_path"), F.col("runs").alias("a")), ["vault_id", "old_path"]).join(
        added.select("vault_id", F.col("path").alias("new_path"), F.col("runs").alias("b")), ["vault_id", "new_path"]
    )
    common = F.size(F.array_intersect("a", "b"))
    return both.select("vault_id", "old_path", "new_path", (common / (F.size("a") + F.size("b") - common)).alias("similarity")).filter(F.col("similarity") >= least)


def match_moved_notes(removed: DataFrame, added: DataFrame, least: float = 0.6) -> DataFrame:
    """``(vault_id, old_path, new_path, similarity)``: which of the ``removed`` notes is which of the ``added``
    ones (``vault_id, path, text``), each in one pair at most.

    Pairs are taken from the most similar down, equal ones by old and then new path.  Notes with a
    task id line are known by it and stay out, as do texts of fewer than three words.
    """
    old, new = materialize(_with_runs(removed)), materialize(_with_runs(added))
    # Notes with the same runs go together in the order of their paths, however many there are.
    number = lambda t, name: t.select("vault_id", F.sort_array("runs").alias("runs"), F.col("path").alias(name)).withColumn(
        "k", F.row_number().over(Window.partitionBy("vault_id", "runs").orderBy(name))
    )
    taken = materialize(
        number(old, "old_path").join(number(new, "new_path"), ["vault_id", "runs", "k"]).select("vault_id", "old_path", "new_path", F.lit(1.0).alias("similarity"))
    )
    left = lambda t, name: t.join(taken.select("vault_id", F.col(name).alias("path")), ["vault_id", "path"], "left_anti")
    open_pairs = materialize(_close_pairs(left(old, "old_path"), left(new, "new_path"), least))
    # A pair that is the best of both its notes is one that going down the list takes.
    rank = F.struct((-F.col("similarity")).alias("far"), "old_path", "new_path")
    while not open_pairs.isEmpty():
        best = lambda name: F.min(rank).over(Window.partitionBy("vault_id", name))
        first = materialize(open_pairs.withColumns({"o": best("old_path"), "n": best("new_path")}).filter((F.col("o") == rank) & (F.col("n") == rank)).select(*taken.columns))
        taken = taken.unionByName(first)
        for name in ("old_path", "new_path"):
            open_pairs = open_pairs.join(first.select("vault_id", name), ["vault_id", name], "left_anti")
        open_pairs = materialize(open_pairs.select(*taken.columns))
    return taken
