"""Joins of rows with a table of their groups, however unequal the groups are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], size: str) -> DataFrame:
    """Inner join of ``rows`` with ``groups``, which has one row for each value
    of ``keys`` and the number of its rows in ``size``.

    A group with over a thousandth of all rows would fill one task of a
    shuffled join. There are fewer than 1000 such groups, so they are
    broadcast instead. Both tables are read more than once and should be
    stored or cheap to compute.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    large = groups.filter(F.col(size) * 1000 > total)
    small = groups.filter(F.col(size) * 1000 <= total)
    others = rows.join(F.broadcast(large.select(*keys)), keys, "left_anti")
    return rows.join(F.broadcast(large), keys).unionByName(others.join(small, keys))
