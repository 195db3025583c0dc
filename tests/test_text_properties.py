"""Mining of random notes and titles put together from parts, so that what has to be
found in them is known beforehand."""

from hypothesis import given, settings
from hypothesis import strategies as st

from vaultweave.functions import text

WORDS = st.text("abéß🚲x,?/", min_size=1, max_size=5)
BREAKS = st.sampled_from(["\n", "\r\n", "\r"])

# Each part is a line and what it holds: (line, tags, links).
PROSE = WORDS.map(lambda w: (f"some {w}", [], []))
TAG_LINE = st.lists(WORDS, min_size=1, max_size=3).map(lambda ws: (" ".join("#" + w for w in ws), ws, []))
HEADING = WORDS.map(lambda w: (f"# {w}", [], []))
LINKS = st.lists(st.tuples(WORDS, st.sampled_from(["", "|shown", "|a|b"])), min_size=1, max_size=3).map(
    lambda ls: (" and ".join(f"[[{name}{alias}]]" for name, alias in ls), [], [name for name, _ in ls])
)
BROKEN_LINK = st.tuples(WORDS, BREAKS).map(lambda p: (f"[[{p[0]}{p[1]}{p[0]}]]", [], []))
IDS = st.lists(st.integers(1, 10**9).map(str), min_size=1, max_size=3)
NOTES = st.tuples(st.none() | IDS, st.lists(st.tuples(st.one_of(PROSE, TAG_LINE, HEADING, LINKS, BROKEN_LINK), BREAKS), max_size=8))


@settings(max_examples=4, deadline=None)
@given(st.lists(NOTES, min_size=100, max_size=100))
def test_parts_of_notes_are_found(spark, notes):
    bodies = []
    for ids, parts in notes:
        front = "" if ids is None else 'taskid: "' + ",".join(ids) + '"\n'
        bodies.append(front + "".join(line + end for (line, _, _), end in parts))
    clean = text.normalize_newlines("raw")
    df = spark.createDataFrame(list(enumerate(bodies)), "n int, raw string").select(
        "n", text.task_ids(clean).alias("ids"), text.tags(clean).alias("tags"), text.wiki_links(clean).alias("links")
    )
    for r in df.collect():
        ids, parts = notes[r.n]
        assert r.ids == (ids or [])
        assert r.tags == [t for (_, tags, _), _ in parts for t in tags]
        assert r.links == [x for (_, _, links), _ in parts for x in links]


# A title word, as a new note's title shows it, and as a rename shows it; None: left out.
TITLE_WORDS = [("buy", "Buy", "buy"), ("MILK", "Milk", "MILK"), ("@home", None, None), ("now!", "Now!", None), ("re-read", "Re-read", "re-read"), ("éa", "Éa", "éa"), ("ßx", "SSx", "ßx")]


@settings(max_examples=4, deadline=None)
@given(st.lists(st.lists(st.sampled_from(TITLE_WORDS), max_size=6), min_size=100, max_size=100))
def test_titles_of_known_words(spark, titles):
    df = spark.createDataFrame([(i, " ".join(w for w, _, _ in t)) for i, t in enumerate(titles)], "n int, c string")
    for r in df.select("n", text.create_title("c").alias("a"), text.rename_title("c").alias("b")).collect():
        assert r.a == " ".join(new for _, new, _ in titles[r.n] if new)
        assert r.b == " ".join(kept for _, _, kept in titles[r.n] if kept)
