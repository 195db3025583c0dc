"""Vault-relative path expressions ('/' separated)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def basename(col: Column | str) -> Column:
    """Last '/'-separated segment."""
    return F.substring_index(_c(col), "/", -1)


def note_name(col: Column | str) -> Column:
    """File name without its folder and without a final '.md' (the name links use)."""
    return F.regexp_replace(basename(col), r"\.md$", "")


def folder(col: Column | str) -> Column:
    """Folder part: the text before the last '/', '' at the vault root."""
    return F.regexp_extract(_c(col), r"(?s)^(.*)/[^/]*$", 1)


def join_path(folder_col: Column | str, name: Column | str) -> Column:
    """``folder/name``, or just ``name`` when the folder is empty or null."""
    f = _c(folder_col)
    n = _c(name)
    return F.when(F.coalesce(f, F.lit("")) == "", n).otherwise(F.concat(f, F.lit("/"), n))
