"""Licence scan by canonical digests.

A text is brought to a canonical form (case, punctuation, white space, copyright lines
and spellings that licence texts use interchangeably), and the digest of the whole of
it is joined to those of known licences.  One-line grants inside a longer text
("Released under the MIT License.") are looked up the same way, line by line; the
notices that licences ask for at the head of a file are found however they are wrapped.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Lines that only name the holder of the rights.
COPYRIGHT_LINE = r"(?m)^[^\p{L}\p{N}\n(©]*(?:(?:(?:copyright|\(c\)|©)[ \t]*)+(?:[\d<\[{]|by\b)|copyright[ \t]*(?:\(c\)|©)|©)[^\n]*$|^[^\p{L}\n]*all rights reserved[^\p{L}\n]*$"

# Before its first sentence, a licence may have a heading or none: short lines, lines that name a licence, and holders.
HEADING = r"^(?:[ \t]*+(?:[^\s]++(?: [^\s]++){0,4}+ ?|copyright [^\n]*+|[^\n]{0,60}\blicense\b[^\n]{0,30})?\n)++"

# Licences by their short names, as tags in source files combine them: "MIT OR (GPL-2.0-only WITH Classpath-exception-2.0)".
TAGGED = r"(?i)SPDX-License-Identifier:[ \t]*([^\n]*)"
TAG_NAME = r"[A-Za-z][A-Za-z0-9.-]*[A-Za-z0-9]"

# Spellings that mean the same in a licence.
SPELLINGS = {
    "licence": "license",
    "acknowledgement": "acknowledgment",
    "favour": "favor",
    "honour": "honor",
    "judgement": "judgment",
    "merchantibility": "merchantability",
    "non infringement": "noninfringement",
    "organisation": "organization",
    "recognise": "recognize",
    "sub license": "sublicense",
    "https": "http",
}

# One-line grants and the licences they name.
GRANTS = {
    "Released under the MIT License": "MIT",
    "Licensed under the MIT License": "MIT",
    "Licensed under the Apache License, Version 2.0": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 2": "GPL-2.0",
    "This work is licensed under the GNU General Public License, version 3": "GPL-3.0",
    "Licensed under CC BY 4.0": "CC-BY-4.0",
    "Licensed under CC BY-SA 4.0": "CC-BY-SA-4.0",
    "Licensed under CC BY-NC 4.0": "CC-BY-NC-4.0",
}

# Phrases of the notices at the head of files, in canonical form, and the licences they name.
NOTICES = {
    "licensed under the apache license version 2 0 the license": "Apache-2.0",
    "subject to the mozilla public license version 1 1": "MPL-1.1",
    "subject to the terms of the mozilla public license v 2 0": "MPL-2.0",
}
for _kind, _name, _versions in (
    ("general public", "GPL", ("1.0", "2.0", "3.0")),
    ("library general public", "LGPL", ("2.0",)),
    ("lesser general public", "LGPL", ("2.0", "2.1", "3.0")),
    ("affero general public", "AGPL", ("3.0",)),
):
    for _version in _versions:
        _spoken = _version.removesuffix(".0").replace(".", " ")
        for _phrase in (
            f"gnu {_kind} license as published by the free software foundation either version {_spoken} {'or' if _spoken == '1' else 'of the license'}",
            f"gnu {_kind} license as published by the free software foundation version {_spoken} of the license",
            f"gnu {_kind} license version {_spoken} as published by the free software foundation",
        ):
            NOTICES[_phrase] = f"{_name}-{_version}"

# Where the Free Software Foundation has had its office, in canonical spelling; copies of its licences differ in it.
OFFICE = r"\b(?:675 mass ave|59 temple place|51 franklin st(?:reet)?)\s[\p{L}\p{N}\s]{0,50}?\b\d{5}(?:\s+\d{4})?\b(?:\s+usa\b)?"
# What follows in a licence is advice on using it, which many copies leave out.
END_OF_TERMS = "END OF TERMS AND CONDITIONS"


def canonical_lines(text: Column) -> Column:
    """The text in canonical spelling, one space between words, lines still apart."""
    out = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), COPYRIGHT_LINE, "")
    out = F.regexp_replace(out, r"[^\p{L}\p{N}\n]+", " ")
    for old, new in SPELLINGS.items():
        out = F.replace(out, F.lit(old), F.lit(new))
    return F.when(out.contains("free software foundation"), F.regexp_replace(out, OFFICE, "")).otherwise(out)


def known_licenses(spark: SparkSession, texts: dict[str, str] | None = None) -> DataFrame:
    """``(license, digest)`` of whole licence texts, by default those shipped with the library,
    with and without the advice after their terms, and of one-line grants."""
    if texts is None:
        shipped = [f for f in files(__package__).joinpath("license_texts").iterdir() if f.name.endswith(".txt")]
        texts = {f.name.removesuffix(".txt"): f.read_text() for f in sorted(shipped, key=lambda f: f.name)}
    rows = [(name, text) for name, text in texts.items()] + [(name, line) for line, name in GRANTS.items()]
    rows += [(name, text[: text.index(END_OF_TERMS) + len(END_OF_TERMS)]) for name, text in texts.items() if END_OF_TERMS in text]
    return spark.createDataFrame(rows, "license string, text string").select("license", digest(canonical_lines(F.col("text"))).alias("digest")).distinct()


def one_line(lines: Column) -> Column:
    return F.trim(F.regexp_replace(lines, r"\s+", " "))


def body(lines: Column) -> Column:
    """A canonical text on one line, without its heading."""
    return one_line(F.regexp_replace(lines, HEADING, ""))


def digest(lines: Column) -> Column:
    """Digest of a canonical text without its heading, its line ends counting as spaces."""
    return F.sha2(body(lines), 256)


def tagged(text: Column) -> Column:
    """Licences that tags in the raw text name, all those of an expression, without exceptions and '-only' or '-or-later'."""
    plain = lambda e: F.regexp_replace(e, r"(?i)\bWITH\s+[\w.-]+|(?<![\w-])(?:AND|OR)(?![\w-])", " ")
    names = F.flatten(F.transform(F.regexp_extract_all(text, F.lit(TAGGED), F.lit(1)), lambda e: F.regexp_extract_all(plain(e), F.lit(TAG_NAME), F.lit(0))))
    found = F.transform(names, lambda n: F.regexp_replace(n, "(?i)-(?:only|or-later)$", ""))
    return F.when(text.contains("SPDX-"), found).otherwise(F.array().cast("array<string>"))


def noticed(flat: Column) -> Column:
    """Licences whose notices a canonical text on one line holds."""
    named = F.array_compact(F.array(*[F.when(flat.contains(phrase), F.lit(name)) for phrase, name in NOTICES.items()]))
    return F.when(flat.contains(" license "), named).otherwise(F.array().cast("array<string>"))


def scan_licenses(docs: DataFrame, known: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without ``text``, plus ``text_digest``, ``license`` (the licence that the entire
    text is, or null) and ``grants`` (licences named by lines or notices in the text, sorted).

    Null and empty texts match nothing; each row of ``docs`` gives one row; columns named
    like the new ones are replaced.  ``known`` has a row per licence text, few enough for
    the driver, and is sent to all tasks.
    """
    pairs = {r.digest: r.license for r in known.orderBy(F.desc("license")).collect()}
    own = docs.withColumns({"__lines": canonical_lines(F.col(text)), "__tagged": tagged(F.col(text))}).drop(text, "text_digest", "license", "grants")
    digests = own.withColumn("__flat", one_line(F.col("__lines"))).withColumns(
        {
            "text_digest": digest(F.col("__lines")),
            "__noticed": noticed(F.concat("__flat", F.lit(" "))),
            "__found": F.filter(
                F.transform(F.filter(F.split("__lines", "\n"), lambda x: x.contains("license")), digest),
                lambda d: d.isin(*pairs),
            ),
        }
    )
    names = F.create_map(*[F.lit(x) for pair in pairs.items() for x in pair])
    one_each = F.broadcast(known.groupBy(F.col("digest").alias("text_digest")).agg(F.min("license").alias("license")))
    return (
        digests.withColumn("grants", F.array_sort(F.array_union(F.array_union(F.transform("__found", lambda d: names[d]), "__noticed"), F.coalesce("__tagged", F.array()))))
        .drop("__lines", "__flat", "__found", "__noticed", "__tagged")
        .join(one_each, "text_digest", "left")
    )
