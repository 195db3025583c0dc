import math
import random
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from vaultweave.llm import decontamination, html_text, language, licenses, lm_scoring, quality

PARAGRAPH = "A long paragraph of the article itself, with enough words in it that nobody would take it for a menu."


def frame(spark, rows):
    return spark.createDataFrame([(*r, 0.5) for r in rows], "doc_id bigint, text string, score double")


def test_quality_on_held_out_texts(spark):
    """Made-up texts: plain sentences against words that all carry symbols."""
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(300)]
    text = lambda bad: " ".join(w + "%%" * bad for w in rng.choices(words, k=40))
    docs = frame(spark, [(i, text(i % 3 == 0)) for i in range(300)] + [(900, None), (901, "")])
    labels = spark.createDataFrame([(i, int(i % 3 != 0)) for i in range(200)] + [(900, None)], "doc_id bigint, label int")
    scored = quality.score(docs, quality.train(docs, labels))
    assert scored.columns == docs.columns
    got = {r.doc_id: r.score for r in scored.collect()}
    assert all((got[i] > 0.5) == (i % 3 != 0) for i in range(200, 300))
    assert got[900] == got[901] and 0 <= got[900] <= 1
    untrained = quality.train(docs, labels.limit(0))
    assert not untrained.any()


def test_models_do_not_depend_on_row_order(spark):
    """Made-up texts, stored in two orders and numbers of partitions."""
    rng = random.Random(2)
    rows = [(i, " ".join("".join(rng.choices("abcdef"[i % 2 :], k=4)) for _ in range(30))) for i in range(200)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id bigint, label int")
    models = []
    for seed, parts in ((1, 2), (2, 7)):
        random.Random(seed).shuffle(rows)
        docs = frame(spark, rows).repartition(parts)
        models.append((quality.train(docs, labels), language.train(docs, labels.select("doc_id", F.concat(F.lit("l"), "label").alias("label")))))
    assert (models[0][0] == models[1][0]).all()
    texts = frame(spark, rows)
    found = [sorted(tuple(r) for r in language.identify(texts, m).collect()) for _, m in models]
    assert found[0] == found[1]


def test_language_codes_correct_a_wrong_bit():
    for n in (2, 3, 4, 6, 9):
        code = language.codewords(n)
        assert len({tuple(c) for c in code}) == n
    code = language.codewords(4)
    model = language.LanguageModel(list("abcd"), code, None)
    outputs = 3.0 * code
    outputs[:, 2] *= -1
    assert model.decode(outputs)[0].tolist() == [0, 1, 2, 3]


def test_language_of_texts(spark):
    alphabets = {"xx": "abcde", "yy": "fghij", "zz": "klmno"}
    rng = random.Random(2)
    text = lambda a: " ".join("".join(rng.choices(a, k=5)) for _ in range(30))
    rows = [(i, text(alphabets[name])) for i, name in enumerate(list(alphabets) * 30)]
    docs = frame(spark, rows + [(100, None), (101, "12 %%"), (102, "")])
    labels = spark.createDataFrame([(i, (list(alphabets) * 30)[i]) for i in range(60)] + [(61, None)], "doc_id bigint, label string")
    found = {r.doc_id: (r.lang_pred, r.score) for r in language.identify(docs, language.train(docs, labels)).collect()}
    assert all(found[i][0] == (list(alphabets) * 30)[i] for i in range(90))
    assert found[100] == found[101] == found[102] == ("und", 0.0)
    none = language.identify(docs, language.train(docs, labels.limit(0)))
    assert {r.lang_pred for r in none.collect()} == {"und"}


def test_domain_score_prefers_the_target(spark):
    docs = frame(spark, [(1, "red green blue red green blue"), (2, "one two three one two three"), (3, None)] + [(i, "one two three four") for i in range(4, 20)])
    target = spark.createDataFrame([("red green blue",)] * 20, "text string")
    got = {r.doc_id: r.lm_score for r in lm_scoring.score(docs, target).collect()}
    assert got[1] < 0 < got[2] and got[3] == 0
    assert lm_scoring.score(docs.limit(0), target).count() == 0


def test_domain_score_counts_every_ngram_apart(spark):
    """Against a plain count, with more different words and pairs than any small table has room for."""
    rng = random.Random(4)
    rare = [f"w{i}" for i in range(200_000)]
    texts = [" ".join(rare[i : i + 1000]) for i in range(0, len(rare), 1000)] + [" ".join(rng.choices(rare[:50], k=30)) for _ in range(100)]
    aim = [" ".join(rng.choices(rare[:80], k=40)) for _ in range(50)]
    counts = []
    for corpus in (aim, texts):
        split = [["", *t.split()] for t in corpus]
        counts.append([Counter(w for t in split for w in t[1:]), Counter(w for t in split for w in t[:-1]), Counter(p for t in split for p in pairwise(t))])
    vocabulary = len(counts[0][0] | counts[1][0])
    sizes = [words.total() + vocabulary for words, _, _ in counts]

    def loss(model, left, word):
        words, lefts, pairs = counts[model]
        chance = (words[word] + 1) / sizes[model]
        seen = lefts[left] - model
        return -math.log(0.6 * ((pairs[left, word] - model) / seen if seen > 0 else chance) + 0.4 * chance)

    got = lm_scoring.score(frame(spark, list(enumerate(texts))), spark.createDataFrame([(t,) for t in aim], "text string")).collect()
    assert len(got) == len(texts)
    for r in got:
        tokens = ["", *texts[r.doc_id].split()]
        assert r.n_tokens == len(tokens) - 1
        assert r.lm_score == pytest.approx(sum(loss(0, *p) - loss(1, *p) for p in pairwise(tokens)) / r.n_tokens)


@pytest.mark.parametrize("block_bytes", [1 << 20, 40])
def test_benchmark_windows_against_brute_force(spark, block_bytes):
    """Texts over a few words, so that windows overlap and nearly match; also with the benchmark in blocks."""
    rng = random.Random(3)
    words = ["the", "of", "café", "Über", "x9", "a"]
    text = lambda n: "".join(rng.choice(words) + rng.choice([" ", ", ", "\n"]) for _ in range(n))
    items = [("a", text(25)), ("b", text(10)), ("c", "the of"), ("d", None), ("e", "..."), ("e2", text(14))]
    docs = [(i, text(60)) for i in range(30)] + [(40, "x " + items[0][1]), (41, items[1][1].upper().replace("É", "é").replace("Ü", "ü")), (42, None), (43, "of"), (44, "")]
    split = lambda t: "".join(c.lower() if c.isascii() else c for c in t or "").replace(",", " ").replace(".", " ").split()
    windows = {}
    for name, t in items:
        w = split(t)
        for i in range(max(len(w) - 9, min(len(w), 1))):
            windows.setdefault(tuple(w[i : i + 10]), set()).add(name)
    found = decontamination.benchmark_hits(frame(spark, docs), spark.createDataFrame(items, "item_id string, text string"), block_bytes=block_bytes)
    for r in found.select("*", decontamination.hit_count().alias("n_hit")).collect():
        w, hit, names = split(r.text), set(), set()
        for window, own in windows.items():
            for i in range(len(w) - len(window) + 1):
                if tuple(w[i : i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    names |= own
        assert (r.n_words, r.n_hit, r["items"]) == (len(w), len(hit), sorted(names))


def test_page_text(spark):
    page = (
        f'<title>t</title><div class="top-menu"><a href="/">Home</a> <a href="/n">News</a></div><div class="cookie-notice">{PARAGRAPH}</div>'
        f'<script>var a = "<p>{PARAGRAPH}</p>";</script><article><h1>Caf&eacute;</h1><p>{PARAGRAPH}\n Short &amp; sweet<p>Yes.<div class="advert">{PARAGRAPH}</div></article>'
        f'<section id="comments"><p>{PARAGRAPH}</p></section><form>{PARAGRAPH}</form><footer>{PARAGRAPH}</footer>'
    )
    rows = [(1, page, "x"), (2, None, "x"), (3, "", "x"), (4, "<nav><a href=x>a</a></nav>", None), (5, "<p>" * 3000 + "<a" * 3000, "x")]
    pages = spark.createDataFrame(rows, "page_id bigint, html string, text string")
    got = {r.page_id: r.text for r in html_text.extract_text(pages).collect()}
    assert got[1] == f"Café {PARAGRAPH} Short & sweet Yes."
    assert got[2] == got[3] == got[4] == ""


@pytest.mark.parametrize(
    "page",
    [
        "<form id=main><div>{}</div><footer>{beside}</footer></form>",
        "<div class='content has-sidebar'><p>{}</p><div class=sidebar>Short note</div></div>",
        "<div class='content has-sidebar'><article><p>{}</p></article></div><section id=comments><p>{beside}</p><p>{beside}</p></section>",
        "<form><div class='page with-header'><main><p>{}</p></main><aside>{beside}</aside></div></form>",
        "<article><div class='text share-target'><p>{}</p></div></article><div class=comments><article>{beside}</article></div>",
        "<div><p>{}</p></div><div class=comments><article>A comment, shorter than the text.</article></div>",
    ],
)
def test_page_text_in_a_wrapper(page):
    """Forms and containers named after something beside the text, around all of it."""
    assert html_text.main_texts([page.format(f"{PARAGRAPH} {PARAGRAPH}", beside=PARAGRAPH)]) == [f"{PARAGRAPH} {PARAGRAPH}"]


WORDS = "Twenty words of made-up text stand in this paragraph so that it looks like a usual one of an article here."


@pytest.mark.parametrize(
    "page, text",
    [
        (f"<article class='post category-social'><p>{WORDS}</p></article><div id=comments><p>{WORDS}</p><p>{WORDS}</p><p>{WORDS}</p></div>", WORDS),
        (f"<article><header class='entry-header'><h1>The title</h1></header><p>{WORDS}</p></article>", f"The title {WORDS}"),
        (f"<nav><a>Home</a></nav><article><p>{WORDS}</p><p><a href=x>All of this is a link</a></p><ul><li><a>one</a></li></ul><p>{WORDS}</p></article>", f"{WORDS} All of this is a link one {WORDS}"),
        (f"<article><p>{WORDS}</p><div class='search-results-table'><p>Rows of a table</p></div></article>", f"{WORDS} Rows of a table"),
        ("<h1>Opening hours</h1><p>We open at nine.</p><p>We close at five.</p>", "Opening hours We open at nine. We close at five."),
        (f"<header class='site-header'>Site</header><div class=siteSearch>find</div><main><p>{WORDS}</p><div class='cookie-banner'>We use cookies</div></main>", WORDS),
    ],
)
def test_page_text_of_common_layouts(page, text):
    assert html_text.main_texts([page]) == [text]


def test_no_pages_no_texts(spark):
    assert html_text.extract_text(spark.createDataFrame([], "page_id bigint, html string")).count() == 0


def test_licenses(spark):
    known = licenses.known_licenses(spark)
    whole = {f.name: f.read_text() for f in licenses.files("vaultweave.llm").joinpath("license_texts").iterdir()}
    mit = whole["MIT.txt"].replace("Copyright (c) <year> <copyright holders>", "(C) 2021 Ann Example\nAll rights reserved.").upper().replace("LICENSE", "LICENCE")
    rows = [(1, mit), (2, "Some text.\nReleased under the MIT licence!\nmore"), (3, None), (4, ""), (5, whole["MIT.txt"] + " extra")]
    got = {r.doc_id: (r.license, r.grants) for r in licenses.scan_licenses(frame(spark, rows), known).collect()}
    assert got == {1: ("MIT", []), 2: (None, ["MIT"]), 3: (None, []), 4: (None, []), 5: (None, [])}


def test_common_licenses_and_file_notices(spark):
    texts = {f.name.removesuffix(".txt"): f.read_text() for f in licenses.files("vaultweave.llm").joinpath("license_texts").iterdir()}
    names = ["Apache-2.0", "CC0-1.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0"]
    moved = texts["GPL-2.0"].replace("51 Franklin Street, Fifth Floor, Boston, MA 02110-1301", "59 Temple Place, Suite 330, Boston, MA  02111-1307")
    gpl = " * under the terms of the GNU {}General Public\n * License as published by the Free Software Foundation, either\n * version {} of the License, or (at your option) any later version."
    wanted = [(texts[name], name, None) for name in names] + [
        (moved, "GPL-2.0", None),
        (texts["Apache-2.0"].split("   APPENDIX")[0], "Apache-2.0", None),
        ('x = 1\n# Licensed under the Apache License, Version 2.0 (the "License");\n# you may not', None, ["Apache-2.0"]),
        (gpl.format("", 3), None, ["GPL-3.0"]),
        (gpl.format("Lesser ", "2.1"), None, ["LGPL-2.1"]),
        ("// SPDX-License-Identifier: GPL-2.0-or-later\nint x;", None, ["GPL-2.0"]),
        ("A license of some kind", None, []),
    ]
    docs = frame(spark, [(i, text) for i, (text, _, _) in enumerate(wanted)])
    got = {r.doc_id: r for r in licenses.scan_licenses(docs, licenses.known_licenses(spark)).collect()}
    assert len(got) == len(wanted)
    for i, (_, name, grants) in enumerate(wanted):
        assert got[i].license == name
        assert grants is None or got[i].grants == grants


def test_license_files_as_projects_have_them(spark):
    """Other headings, none at all, and holders without a year."""
    texts = {f.name.removesuffix(".txt"): f.read_text() for f in licenses.files("vaultweave.llm").joinpath("license_texts").iterdir()}
    heads = ["", "The {} License ({})\n\n", "{}\n\n", "Copyright (c) Example, Inc. and its affiliates.\n\n", "{} License\n\nCopyright Example contributors. All rights reserved.\n\n", "# LICENSE\n\n© Ann Example\n\n"]
    starts = {"MIT": "Permission is hereby", "ISC": "Permission to use", "BSD-2-Clause": "Redistribution and use", "BSD-3-Clause": "Redistribution and use"}
    wanted = [(head.format(name, name) + texts[name][texts[name].index(start) :], name) for name, start in starts.items() for head in heads]
    wanted += [(texts["MIT"].split("\n\n", 2)[2].replace("\n", " "), "MIT"), ("MIT License\n", None), ("license\n" * 3, None)]
    docs = frame(spark, [(i, text) for i, (text, _) in enumerate(wanted)])
    got = {r.doc_id: r.license for r in licenses.scan_licenses(docs, licenses.known_licenses(spark)).collect()}
    assert [got[i] for i in range(len(wanted))] == [name for _, name in wanted]
    assert licenses.scan_licenses(docs.limit(0), licenses.known_licenses(spark)).count() == 0


def test_license_tags_name_all_their_licenses(spark):
    tags = {
        "SPDX-License-Identifier: MIT OR Apache-2.0": ["Apache-2.0", "MIT"],
        "/* SPDX-License-Identifier: AGPL-3.0-only */": ["AGPL-3.0"],
        "# SPDX-License-Identifier: (GPL-2.0-or-later WITH Classpath-exception-2.0) AND BSD-3-Clause\nx": ["BSD-3-Clause", "GPL-2.0"],
        "SPDX-License-Identifier:": [],
    }
    docs = frame(spark, list(enumerate(tags)))
    got = {r.doc_id: r.grants for r in licenses.scan_licenses(docs, licenses.known_licenses(spark)).collect()}
    assert [got[i] for i in range(len(tags))] == list(tags.values())
