"""Joining rows to one summary row of their group, however large a group is."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# No more groups than this can each hold more than its share of all rows.
LARGE_GROUPS = 4096


def join_groups(rows: DataFrame, groups: DataFrame, keys: Sequence[str], size: str) -> DataFrame:
    """Left join of ``rows`` to ``groups``, which has one row per value of ``keys`` and its number of rows in ``size``.

    A group with more than one in ``LARGE_GROUPS`` of all rows would end in one task of a
    shuffle.  There are at most ``LARGE_GROUPS`` of these, so they are sent to the rows instead.
    Both tables are read more than once and should be stored.
    """
    keys = list(keys)
    total = groups.agg(F.sum(size)).first()[0] or 0
    is_large = F.col(size) > F.lit(total / LARGE_GROUPS)
    large = groups.filter(is_large)
    near = rows.join(F.broadcast(large), keys)
    rest = rows.join(F.broadcast(large.select(*keys)), keys, "left_anti")
    return near.unionByName(rest.join(groups.filter(~is_large), keys, "left"))
