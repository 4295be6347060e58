"""Comparison of all members of a group in pieces of bounded size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.llm.groups import join_groups


def with_chunks(members: DataFrame, group: str, key: str, size: int) -> DataFrame:
    """Cuts each group of more than ``size`` rows into chunks by a hash of ``key``.

    Adds ``chunk`` and ``chunks``, their number in the group. ``members`` is
    read more than once; it needs no other columns than the group and the key.
    """
    sizes = members.groupBy(group).agg(F.count("*").alias("_rows"))
    return (
        join_groups(members, sizes, [group], "_rows")
        .withColumn("chunks", F.ceil(F.col("_rows") / size).cast("int"))
        .withColumn("chunk", F.pmod(F.xxhash64(key), F.col("chunks")).cast("int"))
        .drop("_rows")
    )


def in_tiles(rows: DataFrame) -> DataFrame:
    """Deals rows with ``chunk`` and ``chunks`` to tiles so that any two of a group share one.

    Each pair of a group's chunks makes a tile, so a task never holds a whole
    large group. Adds the tile's ``low`` and ``high`` chunk; rows with equal
    chunks are to be compared in the tile where low = high only.
    """
    return (
        rows.withColumn("_other", F.explode(F.expr("sequence(0, chunks - 1)")))
        .withColumns({"low": F.least("chunk", "_other"), "high": F.greatest("chunk", "_other")})
        .drop("chunks", "_other")
    )


def compared_here(chunk: np.ndarray, low: int, high: int) -> np.ndarray:
    """Which pairs of a tile's rows are this tile's to compare."""
    return (chunk[:, None] != chunk[None, :]) if low != high else ~np.eye(len(chunk), dtype=bool)


def smallest_reachable(rows: np.ndarray, others: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The smallest id that each row reaches over links, given as two arrays of
    row numbers that hold every link in both directions."""
    best = ids.copy()
    while len(rows):
        new = best.copy()
        np.minimum.at(new, rows, best[others])
        if (new == best).all():
            break
        best = new
    return best
