"""Text mining expressions for note bodies and task titles.

Everything here is a built-in Spark expression (array lambdas and Java regexes),
so it runs inside the JVM with no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() sees it: Unicode white space plus the
# four ASCII separators (file, group, record, unit).
_WS = r"[\s\x1c-\x1f]"
STRIP = rf"(?U)^{_WS}+|{_WS}+$"

# A wiki link: '[[' then the shortest text and ']]'.  UNIX_LINES makes '.' stop
# only at '\n', so a link never spans two lines but may contain other breaks.
WIKI_LINK = r"(?d)\[\[(.*?)\]\]"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing white space."""
    return F.regexp_replace(_c(col), STRIP, "")


def normalize_newlines(col: Column | str) -> Column:
    """Null as '', and '\\r\\n' or a lone '\\r' as '\\n' (universal newlines)."""
    return F.regexp_replace(F.coalesce(_c(col), F.lit("")), r"\r\n?", "\n")


def lines(col: Column | str) -> Column:
    """The text split at '\\n'."""
    return F.split(_c(col), "\n", -1)


def task_ids(col: Column | str) -> Column:
    """Task ids declared by the first line starting with ``taskid``.

    The text after the line's last ':' is stripped, its '"' removed, then split
    on ','.  Pieces keep their spaces; no such line gives an empty list.
    """
    first = F.try_element_at(F.filter(lines(col), lambda l: l.startswith("taskid")), F.lit(1))
    value = F.replace(strip_ws(F.substring_index(first, ":", -1)), F.lit('"'), F.lit(""))
    return F.when(first.isNull(), F.array().cast("array<string>")).otherwise(F.split(value, ",", -1))


def tags(col: Column | str) -> Column:
    """Every word of each tag line, in line order, repeats and empty words kept.

    A tag line contains '#' but not '# '; its '#' are removed and it is split on
    single spaces.
    """
    tag_lines = F.filter(lines(col), lambda l: l.contains("#") & ~l.contains("# "))
    return F.flatten(F.transform(tag_lines, lambda l: F.split(F.replace(l, F.lit("#"), F.lit("")), " ", -1)))


def wiki_links(col: Column | str) -> Column:
    """All wiki link targets in order: the text of each link before its first '|'."""
    found = F.regexp_extract_all(_c(col), F.lit(WIKI_LINK), 1)
    return F.transform(found, lambda m: F.substring_index(m, "|", 1))


def relink(col: Column | str, new_names: Column) -> Column:
    """``(text, n_links)``: the text with the names in its wiki links replaced by those the
    map ``new_names`` gives, and how many links that changed.

    A link's name is its text before the first '|' or '#'.  Works on text as stored, whose
    links end at either kind of line break; every other character stays.
    """
    link = r"\[\[[^\r\n]*?\]\]"
    name = lambda m: F.substring_index(F.substring_index(F.substring(m, 3, F.length(m) - 4), "|", 1), "#", 1)
    renamed = lambda m: F.concat(F.lit("[["), new_names[name(m)], F.substring(m, F.length(name(m)) + 3, F.length(m)))
    found = F.regexp_extract_all(_c(col), F.lit(link), 0)
    pieces = F.zip_with(
        F.split(_c(col), link, -1), found, lambda gap, m: F.concat(gap, F.coalesce(renamed(m), m, F.lit("")))
    )
    n_links = F.size(F.filter(found, lambda m: new_names[name(m)].isNotNull()))
    return F.struct(F.array_join(pieces, "").alias("text"), n_links.cast("bigint").alias("n_links"))


def _words_without(col: Column | str, *chars: str) -> Column:
    def keep(w: Column) -> Column:
        cond = F.lit(True)
        for ch in chars:
            cond = cond & ~w.contains(ch)
        return cond

    return F.array_join(F.filter(F.split(_c(col), " ", -1), keep), " ")


def create_title(col: Column | str) -> Column:
    """Title of a new note: words with '@' dropped, then each word capitalised."""
    words = F.split(_words_without(col, "@"), " ", -1)
    return F.array_join(F.transform(words, lambda w: F.concat(F.upper(F.substring(w, 1, 1)), F.lower(F.substring(w, 2, 2147483647)))), " ")


def rename_title(col: Column | str) -> Column:
    """Title a note is renamed to: words with '@' or '!' dropped, stripped, case kept."""
    return strip_ws(_words_without(col, "@", "!"))


def safe_file_title(col: Column | str) -> Column:
    """A title usable as a file name: '/' and '\\' become spaces, '?' is removed."""
    return F.regexp_replace(F.regexp_replace(_c(col), r"[/\\]", " "), r"\?", "")
