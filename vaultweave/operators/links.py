"""The wiki-link graph: edges, degrees, orphans, backlinks and clusters.

Edges run from a note's path to a target *name*; a note is reached through its
``fname`` (file name without '.md').  All keys lead with ``vault_id``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultweave import INDEX_NOTE
from vaultweave.functions import paths, text
from vaultweave.operators.common import materialize, ordered_list


def link_edges(outlinks: DataFrame) -> DataFrame:
    """Distinct ``(vault_id, file, outlinks)`` edges plus the source's ``fname``;
    a note without links keeps its null-target edge."""
    return (
        outlinks.select("vault_id", "file", "outlinks")
        .distinct()
        .withColumn("fname", paths.note_name("file"))
    )


def inlink_counts(edges: DataFrame) -> DataFrame:
    """``(vault_id, target, inlink_cnt)``: distinct source files per exact target name.

    Edges are distinct, so a plain count is a distinct count and aggregates map-side.
    """
    return (
        edges.filter(F.col("outlinks").isNotNull())
        .groupBy("vault_id", F.col("outlinks").alias("target"))
        .agg(F.count("file").alias("inlink_cnt"))
    )


def link_degrees(edges: DataFrame) -> DataFrame:
    """Per note, distinct outgoing targets (dangling included) and distinct files
    linking to its exact name (0 if none).  Notes sharing a name share inlinks."""
    out = edges.groupBy("vault_id", "file", "fname").agg(F.count("outlinks").alias("outlink_cnt"))
    inc = inlink_counts(edges)
    joined = out.join(
        inc, (out.vault_id == inc.vault_id) & (out.fname == inc.target), "left"
    ).select(out.vault_id, "file", "fname", "outlink_cnt", F.coalesce("inlink_cnt", F.lit(0)).cast("bigint").alias("inlink_cnt"))
    return joined


def orphan_notes(degrees: DataFrame) -> DataFrame:
    """Notes with no outgoing and no incoming link."""
    return degrees.filter((F.col("outlink_cnt") + F.col("inlink_cnt")) == 0)


def linked_names(outlinks: DataFrame, index: str = INDEX_NOTE) -> DataFrame:
    """``(vault_id, name, by_note)`` of every name that is linked to; ``by_note`` is false if only the
    archive index links to it."""
    named = outlinks.filter(F.col("outlinks").isNotNull())
    return named.groupBy("vault_id", F.col("outlinks").alias("name")).agg(F.max(F.col("file") != index).alias("by_note"))


def unlinked_notes(outlinks: DataFrame, names: DataFrame) -> DataFrame:
    """``(vault_id, file, fname)`` of the orphan notes, given the ``linked_names`` of their vaults."""
    without = link_edges(outlinks.filter(F.col("outlinks").isNull())).drop("outlinks")
    return without.join(names.select("vault_id", F.col("name").alias("fname")), ["vault_id", "fname"], "left_anti").select("vault_id", "file", "fname")


def backlinks(edges: DataFrame, notes: DataFrame) -> DataFrame:
    """For every note with an incoming edge, the sorted distinct files linking to
    its name.  The lists are built per target (sorted in bounded chunks, so a hub
    note is not sorted in one task) before being matched to notes, so notes
    sharing a name reuse one list."""
    pairs = edges.filter(F.col("outlinks").isNotNull()).select("vault_id", F.col("outlinks").alias("target"), "file").distinct()
    lists = ordered_list(pairs, ["vault_id", "target"], "file", "file", "sources")
    named = notes.select("vault_id", F.col("path").alias("file"), paths.note_name("path").alias("fname"))
    return named.join(lists, (named.vault_id == lists.vault_id) & (named.fname == lists.target)).select(
        named.vault_id, "file", "fname", "sources", F.size("sources").cast("bigint").alias("n_sources")
    )


def dangling_links(outlinks: DataFrame, notes: DataFrame, cold: DataFrame) -> DataFrame:
    """Link targets (text before the first '#') naming no live note and no cold
    note of the vault, with the number of occurrences per source file."""
    names = notes.select("vault_id", paths.note_name("path").alias("name")).unionByName(
        cold.select("vault_id", paths.note_name("path").alias("name"))
    )
    targets = (
        outlinks.filter(F.col("outlinks").isNotNull())
        .select("vault_id", "file", F.substring_index("outlinks", "#", 1).alias("name"))
        .filter(F.col("name") != "")
    )
    counted = targets.groupBy("vault_id", "file", "name").agg(F.count(F.lit(1)).alias("n"))
    return counted.join(names, ["vault_id", "name"], "left_anti").select("vault_id", "file", "name", "n")


def approx_link_target_counts(outlinks: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per vault, a HyperLogLog estimate of distinct link targets and the exact
    number of link occurrences.  One pass, partial aggregates only."""
    return outlinks.groupBy("vault_id").agg(
        F.approx_count_distinct("outlinks", rsd).cast("double").alias("estimate"),
        F.count("outlinks").alias("n_links"),
    )


def _both_ways(e: DataFrame, keys: list[str]) -> DataFrame:
    return e.unionByName(e.select(*keys, F.col("v").alias("u"), F.col("u").alias("v"))).distinct()


def _large_star(e: DataFrame, keys: list[str]) -> DataFrame:
    """Link every neighbour larger than a node to the node's smallest neighbour."""
    nb = _both_ways(e, keys)
    low = nb.groupBy(*keys, "u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (
        nb.join(low, [*keys, "u"])
        .filter(F.col("v") > F.col("u"))
        .select(*keys, F.col("v").alias("u"), F.col("m").alias("v"))
        .distinct()
    )


def _small_star(e: DataFrame, keys: list[str]) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    nb = _both_ways(e, keys).filter(F.col("v") < F.col("u"))
    low = nb.groupBy(*keys, "u").agg(F.min("v").alias("m"))
    spokes = nb.join(low, [*keys, "u"]).select(*keys, F.col("v").alias("u"), F.col("m").alias("v"))
    centre = low.select(*keys, "u", F.col("m").alias("v"))
    return spokes.unionByName(centre).filter(F.col("u") != F.col("v")).distinct()


def _open_centres(e: DataFrame, keys: list[str]) -> DataFrame:
    """Centres of the stars that are not whole components yet.

    A star is one unless a node keeps it from that: a leaf of two centres, or a leaf
    that is a centre too."""
    ends = e.select(*keys, "u", F.lit(1).alias("leaf"), F.lit(0).alias("centre")).unionByName(
        e.select(*keys, F.col("v").alias("u"), F.lit(0).alias("leaf"), F.lit(1).alias("centre"))
    )
    roles = ends.groupBy(*keys, "u").agg(F.sum("leaf").alias("leaf"), F.max("centre").alias("centre"))
    tangled = roles.filter((F.col("leaf") > 1) | ((F.col("leaf") == 1) & (F.col("centre") == 1))).select(*keys, "u")
    return e.join(tangled, [*keys, "u"], "left_semi").select(*keys, "v").unionByName(tangled.withColumnRenamed("u", "v")).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame, keys: Sequence[str] = ("vault_id",)) -> DataFrame:
    """Component label of every node of an undirected graph.

    ``nodes`` has ``(*keys, node)``, ``edges`` ``(*keys, u, v)``; edges stay within one
    value of ``keys``.  Alternates the large-star and small-star steps (Kiveris et
    al., 2014) until every node has one edge, to the centre of its star; each node's
    label is then the smallest node of its component.  Components that are such a star
    already are set aside, so a round works on the others only.  No step emits all pairs of a
    group, and the state is written to the shared folder each round so plans stay short.
    """
    keys = list(keys)
    e = materialize(
        edges.filter(F.col("u") != F.col("v"))
        .select(*keys, F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        .distinct()
    )
    finished = e.limit(0)
    while not (centres := materialize(_open_centres(e, keys))).isEmpty():
        finished = finished.unionByName(e.join(centres, [*keys, "v"], "left_anti"))
        e = materialize(_small_star(_large_star(e.join(centres, [*keys, "v"], "left_semi"), keys), keys))
    labels = finished.unionByName(e).select(*keys, F.col("u").alias("node"), F.col("v").alias("label"))
    return nodes.select(*keys, "node").distinct().join(labels, [*keys, "node"], "left").select(
        *keys, "node", F.coalesce("label", "node").alias("label")
    )


def link_components(edges: DataFrame, notes: DataFrame) -> DataFrame:
    """Clusters of notes joined by links in either direction.

    A link reaches every note with the target's name.  Rather than pairing every
    linking note with every note of that name, each linked name becomes a node
    of its own, so a popular name costs one edge per note.  ``component`` is the
    smallest note path of the cluster and ``size`` its number of notes.
    """
    named = notes.select("vault_id", "path", paths.note_name("path").alias("fname"))
    names = named.select("vault_id", F.col("fname").alias("outlinks")).distinct()
    note_key = F.concat(F.lit("n"), F.col("path"))
    to_name = (
        edges.filter(F.col("outlinks").isNotNull())
        .join(names, ["vault_id", "outlinks"], "left_semi")
        .join(named.select("vault_id", F.col("path").alias("file")), ["vault_id", "file"], "left_semi")
        .select("vault_id", F.concat(F.lit("n"), F.col("file")).alias("u"), F.concat(F.lit("t"), F.col("outlinks")).alias("v"))
    )
    has_name = named.select("vault_id", note_key.alias("u"), F.concat(F.lit("t"), F.col("fname")).alias("v")).join(
        to_name.select("vault_id", "v").distinct(), ["vault_id", "v"], "left_semi"
    )
    graph = to_name.unionByName(has_name)
    nodes = named.select("vault_id", note_key.alias("node"))
    labels = connected_components(nodes, graph)
    notes_only = labels.filter(F.col("node").startswith("n")).select(
        "vault_id", F.expr("substring(node, 2)").alias("path"), "label"
    )
    per = notes_only.groupBy("vault_id", "label").agg(F.min("path").alias("component"), F.count(F.lit(1)).alias("size"))
    return notes_only.join(per, ["vault_id", "label"]).select("vault_id", "path", "component", "size")


def note_link_lists(mined: DataFrame) -> DataFrame:
    """``(vault_id, file, fname, links)``: each mined note's link targets in order, one
    row per note.  Edges and out-degrees follow from it without a shuffle."""
    return mined.select("vault_id", F.col("path").alias("file"), paths.note_name("path").alias("fname"), "links")


def outlinks_from_lists(lists: DataFrame) -> DataFrame:
    """Link occurrences, a null row for a note without links (as ``note_outlinks``)."""
    return lists.select("vault_id", "file", F.explode_outer("links").alias("outlinks"))


def edges_from_lists(lists: DataFrame) -> DataFrame:
    """Distinct edges per note (as ``link_edges``), given one row per note."""
    return lists.select("vault_id", "file", F.explode_outer(F.array_distinct("links")).alias("outlinks"), "fname")


def degrees_from_lists(lists: DataFrame) -> DataFrame:
    """``link_degrees`` from per-note link lists: the out-degree is the size of the
    distinct list, so only the in-links are aggregated across notes."""
    return degrees_from_counts(lists, inlinks_by_name(lists))


def relink(docs: DataFrame, notes: DataFrame, renames: DataFrame) -> DataFrame:
    """Documents whose links must follow renamed notes: ``(vault_id, path, text, ctime, mtime,
    n_links)`` under their old path, with the new text and its number of changed links.

    ``notes`` are the notes before the ``renames`` (``vault_id, path, new_path``).  A name is
    replaced if every note that has it was renamed, and all to one new name; otherwise the
    links to it stay.
    """
    moves = renames.select("vault_id", "path", paths.note_name("new_path").alias("new"))
    names = (
        notes.select("vault_id", "path", paths.note_name("path").alias("name"))
        .join(moves, ["vault_id", "path"], "left")
        .groupBy("vault_id", "name")
        .agg(F.min("new").alias("new"), ((F.count("new") == F.count(F.lit(1))) & (F.min("new") == F.max("new"))).alias("all"))
        .filter(F.col("all") & (F.col("new") != F.col("name")))
    )
    linked = notes.select("vault_id", "path", F.explode(F.array_distinct(F.transform(text.wiki_links("text"), lambda t: F.substring_index(t, "#", 1)))).alias("name"))
    # one small map per note, so texts are joined once and not once per link
    maps = linked.join(names, ["vault_id", "name"]).groupBy("vault_id", "path").agg(F.map_from_entries(F.collect_list(F.struct("name", "new"))).alias("map"))
    changed = docs.join(maps, ["vault_id", "path"]).withColumn("now", text.relink("text", F.col("map")))
    return changed.select("vault_id", "path", "now.text", "ctime", "mtime", "now.n_links").filter("n_links > 0")


# A word: a run of letters and digits of any script.
IN_WORD = r"[\p{L}\p{Nd}]"
# Any other character but spaces and line ends.
BETWEEN_WORDS = r"[^\p{L}\p{Nd} \n]"
# Names are looked up by runs of up to this many of their words.
PHRASE_WORDS = 3
# The runs to look for are marked in this many 64-bit numbers, so that what is sent to the notes has a bound.
MARKS = 1 << 18


def _phrases(words: Column, *lengths: int) -> Column:
    """Hashes, with the vault, of the runs of ``lengths`` words that begin at each word; the last ones are shorter."""
    run = lambda w, n: F.transform(w, lambda _, at: F.xxhash64("vault_id", *[F.get(w, at + i) for i in range(n)]))
    runs = lambda w: F.flatten(F.array(*[run(w, n) for n in lengths]))
    # as the variable of a lambda, the words are taken from the text once and not once per run
    return F.flatten(F.transform(F.array(words), runs))


def possible_mentions(names: DataFrame, notes: DataFrame) -> DataFrame:
    """``(vault_id, path, names)``: the ``names`` (``vault_id, name``) to search each of the ``notes``
    (``vault_id, path, low``) for; notes without any give no row.

    A name is looked up by the run of up to three of its words that the fewest notes hold, or by its first
    character if it has no words.  Common words alone bring up no note, so that hardly more notes are
    searched than have the name.
    """
    every = lambda c, pattern: F.regexp_extract_all(c, F.lit(pattern), F.lit(0))
    whole_runs = F.slice(_phrases(F.col("words"), PHRASE_WORDS), F.lit(1), F.greatest(F.size("words") - PHRASE_WORDS + 1, F.lit(1)))
    first = _phrases(F.array(F.substring("name", 1, 1)), 1)
    keys = materialize(
        names.select("vault_id", "name").distinct().withColumn("words", every(F.col("name"), IN_WORD + "+"))
        .select("vault_id", "name", F.explode(F.array_distinct(F.when(F.size("words") > 0, whole_runs).otherwise(first))).alias("phrase"))
    )
    slot, bit = F.pmod("phrase", F.lit(MARKS)).alias("slot"), F.expr("cast(pmod(shiftright(phrase, 32), 64) as int)").alias("bit")
    marks = keys.select(slot, bit).groupBy("slot").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("marks"))
    words = _phrases(every(F.col("low"), IN_WORD + "+"), *range(1, PHRASE_WORDS + 1))
    # nearly every note has spaces and line ends, so every note counts as having them
    between = F.concat(F.array(F.lit(" "), F.lit("\n")), every(F.col("low"), BETWEEN_WORDS))
    in_note = F.concat(words, _phrases(between, 1))
    held = materialize(
        notes.select("vault_id", "path", F.explode(F.array_distinct(in_note)).alias("phrase"))
        .select("vault_id", "path", "phrase", slot, bit)
        .join(F.broadcast(marks), "slot").filter(F.getbit("marks", F.col("bit")) == 1)
        .select("vault_id", "path", "phrase")
    )
    spread = held.groupBy("vault_id", "phrase").agg(F.count(F.lit(1)).alias("n"))
    rarest = keys.join(spread, ["vault_id", "phrase"], "left").groupBy("vault_id", "name").agg(
        F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "phrase"))["phrase"].alias("phrase")
    )
    return rarest.join(held, ["vault_id", "phrase"]).groupBy("vault_id", "path").agg(F.collect_list("name").alias("names"))


def unlinked_mentions(orphans: DataFrame, notes: DataFrame) -> DataFrame:
    """``(vault_id, file, mentioned_in)``: notes whose text has an orphan's name as whole words,
    ignoring case."""
    named = orphans.filter("fname != ''").select("vault_id", "file", F.lower("fname").alias("name"))
    texts = notes.select("vault_id", "path", F.lower("text").alias("low"))
    quoted = lambda n: F.concat(F.lit(rf"(?<!{IN_WORD})\Q"), F.replace(n, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(rf"\E(?!{IN_WORD})"))
    found = texts.join(possible_mentions(named, texts), ["vault_id", "path"]).select(
        "vault_id", F.col("path").alias("mentioned_in"), F.explode(F.filter("names", lambda n: F.rlike("low", quoted(n)))).alias("name")
    )
    return named.join(found, ["vault_id", "name"]).filter(F.col("file") != F.col("mentioned_in")).select("vault_id", "file", "mentioned_in")


def inlinks_by_name(lists: DataFrame) -> DataFrame:
    """``(vault_id, target, inlink_cnt)`` of every linked name, that of a missing note included."""
    return inlink_counts(edges_from_lists(lists))


def changed_inlinks(inlinks: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """``inlinks`` (``inlinks_by_name``) after some notes changed, from the link lists these had ``before`` and
    have ``after``: their old links are taken off the counts and their new ones added."""
    signed = lambda lists, sign: edges_from_lists(lists).filter("outlinks IS NOT NULL").select("vault_id", F.col("outlinks").alias("target"), F.lit(sign).cast("bigint").alias("inlink_cnt"))
    steps = signed(before, -1).unionByName(signed(after, 1)).unionByName(inlinks)
    return steps.groupBy("vault_id", "target").agg(F.sum("inlink_cnt").alias("inlink_cnt")).filter("inlink_cnt != 0")


def degrees_from_counts(lists: DataFrame, inlinks: DataFrame) -> DataFrame:
    """``link_degrees`` from per-note link lists and counts that are known already."""
    out = lists.select("vault_id", "file", "fname", F.size(F.array_distinct("links")).cast("bigint").alias("outlink_cnt"))
    named = inlinks.select("vault_id", F.col("target").alias("fname"), "inlink_cnt")
    return out.join(named, ["vault_id", "fname"], "left").select(
        "vault_id", "file", "fname", "outlink_cnt", F.coalesce("inlink_cnt", F.lit(0)).cast("bigint").alias("inlink_cnt")
    )
