"""Near-duplicate embeddings, compared by exact cosine.

Every label goes through passes of sorted random projections: each draws 62
random directions, and the signs of a vector's projections on them, read as one
number, order the vectors lexicographically, so close vectors tend to stand
close together. Every vector is compared with those in its own and the next
block of the order.

How many passes a label gets follows from its size and from how crowded it is,
so that the chance of missing a pair at the threshold stays below a bound.
Links are joined by connected components.

A last step compares all members of each component with each other in tiles.
It counts every vector's links, also those that no pass's window covered, so a
cluster larger than the window loses none.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.llm.components import connected_components
from candela.llm.stored import stored
from candela.llm.tiles import compared_here, in_tiles, smallest_reachable, with_chunks
from candela.operators.running import with_total_before

DIRECTIONS = 62

#: Passes whose windows are dealt out together, which bounds the disk they take.
TOGETHER = 8

#: Vectors of a label whose cosines show how crowded it is.
SAMPLE = 500


def _unit_rows(batch: pd.DataFrame) -> tuple[np.ndarray, list[np.ndarray]]:
    """Rows whose vectors have a direction, and their double-precision unit vectors."""
    rows, units = [], []
    for i, (label, vector) in enumerate(zip(batch["label"], batch["embedding"])):
        if vector is None or pd.isna(label):
            continue
        v = np.asarray(vector, dtype=float)
        top = np.abs(v).max(initial=0)
        if np.isfinite(top) and top > 0:
            v = v / top
            rows.append(i)
            units.append(v / np.sqrt(v @ v))
    return np.array(rows, np.int64), units


def _units(batches):
    """Unit vectors of all rows that have a direction and a label."""
    for batch in batches:
        rows, units = _unit_rows(batch)
        out = batch.iloc[rows][["vec_id", "label"]].copy()
        out["size"] = [len(unit) for unit in units]
        out["unit"] = [unit.tobytes() for unit in units]
        yield out


def _matrix(rows: pd.DataFrame) -> np.ndarray:
    """The unit vectors of rows of equal length."""
    return np.frombuffer(b"".join(rows["unit"]), float).reshape(len(rows), -1)


def _codes(first: int):
    """Order codes for the passes from ``first`` on that are dealt out together."""

    def task(batches):
        for batch in batches:
            for size, rows in batch.groupby("size"):
                directions = np.random.default_rng([int(size), first]).standard_normal((int(size), TOGETHER * DIRECTIONS))
                signs = (_matrix(rows) @ directions > 0).reshape(len(rows), TOGETHER, DIRECTIONS)
                out = rows[["vec_id", "kind"]].copy()
                out["codes"] = list(signs @ (1 << np.arange(DIRECTIONS - 1, -1, -1)))
                yield out

    return task


def passes_needed(units: np.ndarray, rows: int, cosine: float, block: int, miss: float) -> int:
    """Passes after which a pair at ``cosine`` is missed with a chance of at most ``miss``.

    ``units`` is a sample of a label with ``rows`` vectors. Two vectors get the
    same sign with a chance of 1 - angle / pi. A pair is compared if it shares
    so many leading signs that no more than a block of others share them too.
    Others that link with a vector don't crowd it out: they are in its component.
    """
    near = (units @ units.T)[np.triu_indices(len(units), 1)]
    alike = 1 - np.arccos(np.clip(near[near < cosine], -1, 1)) / np.pi
    shared = 1
    while shared < DIRECTIONS and rows * (alike**shared).sum() > block / 2 * len(near):
        shared += 1
    found = (1 - np.arccos(cosine) / np.pi) ** shared
    return int(np.ceil(np.log(miss) / np.log1p(-found)))


def _passes(cosine: float, block: int, miss: float):
    def needed(sample: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"kind": sample["kind"].iloc[:1], "needed": passes_needed(_matrix(sample), int(sample["n"].iat[0]), cosine, block, miss)})

    return needed


def _linked(tile: pd.DataFrame, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    ids = tile["vec_id"].to_numpy()
    units = _matrix(tile)
    return ids, units @ units.T >= cosine


def _links(cosine: float):
    def links(rows: pd.DataFrame) -> pd.DataFrame:
        parts = []
        for _, same in rows.groupby("kind"):
            ids, linked = _linked(same, cosine)
            best = smallest_reachable(*np.nonzero(linked), ids)
            parts.append(pd.DataFrame({"a": ids, "b": best})[best != ids])
        return pd.concat(parts)

    return links


def _link_counts(cosine: float):
    def counts(tile: pd.DataFrame) -> pd.DataFrame:
        ids, linked = _linked(tile, cosine)
        linked &= compared_here(tile["chunk"].to_numpy(), tile["low"].iat[0], tile["high"].iat[0])
        return pd.DataFrame({"vec_id": ids, "n": linked.sum(1)})

    return counts


def _window_links(units: DataFrame, kinds: DataFrame, cosine: float, block: int) -> list[DataFrame]:
    """Links found in the windows of all passes."""
    found = []
    most = kinds.agg(F.max("passes")).first()[0] or TOGETHER
    for first in range(0, most, TOGETHER):
        members = units.join(kinds.filter(F.col("passes") > first).select("kind"), "kind")
        codes = members.select("vec_id", "kind", "size", "unit").mapInPandas(_codes(first), "vec_id long, kind string, codes array<long>")
        ordered = with_total_before(
            codes.select("vec_id", "kind", F.posexplode("codes").alias("pass", "code")),
            [F.col(c) for c in ("pass", "kind", "code", "vec_id")], "place",
        )
        # Each row goes to its own block and the one before, whose window reaches into this one.
        windows = ordered.groupBy("vec_id").agg(F.collect_set(F.floor(F.col("place") / block)).alias("own")).select(
            "vec_id", F.explode(F.array_union("own", F.transform("own", lambda b: b - 1))).alias("block")
        )
        found.append(stored(units.join(windows, "vec_id").groupBy("block").applyInPandas(_links(cosine), "a long, b long"), "window-links"))
    return found


def near_vectors(embeddings: DataFrame, cosine: float = 0.93, passes: int = 8, block: int = 512, miss: float = 0.001) -> DataFrame:
    """Links vectors of the same label whose cosine is at least ``cosine``.

    ``embeddings`` has vec_id, embedding (array of numbers) and label. Returns
    vec_id, n_links and component_id (smallest vec_id reachable over links).
    Vectors without label, without direction (null, empty, all zero) or with
    null or non-finite components link with nothing, and vectors of different
    lengths never link. Rows without vec_id are left out; rows that repeat a
    vec_id are one node, whose links are counted over its rows.

    Each label gets at least ``passes`` passes. A pair at the threshold is missed
    with a chance of about ``miss`` at most, and closer pairs more rarely; links
    found are always true.
    """
    vectors = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", F.col("label").cast("string").alias("label"))
    vectors = vectors.filter("vec_id is not null")
    # Only vectors of one kind, with equal label and length, are compared.
    units = stored(
        vectors.mapInPandas(_units, "vec_id long, label string, size int, unit binary")
        .select("vec_id", F.concat_ws("/", "size", "label").alias("kind"), "size", "unit"),
        "unit-vectors",
    )
    sizes = units.groupBy("kind").agg(F.count("*").alias("n"))
    sample = units.join(sizes, "kind").filter(F.pmod(F.xxhash64("vec_id"), F.col("n")) < SAMPLE)
    needed = sample.groupBy("kind").applyInPandas(_passes(cosine, block, miss), "kind string, needed long")
    # A label whose rows repeat few ids may have none in the sample.
    kinds = stored(sizes.join(needed, "kind", "left").select("kind", F.greatest("needed", F.lit(passes)).alias("passes")), "label-passes")
    links = reduce(DataFrame.unionByName, _window_links(units, kinds, cosine, block))
    groups = stored(connected_components(links).withColumnRenamed("node", "vec_id"), "vector-groups")
    tiles = in_tiles(units.join(with_chunks(groups, "component", "vec_id", 2 * block), "vec_id"))
    counts = (
        tiles.groupBy("component", "low", "high").applyInPandas(_link_counts(cosine), "vec_id long, n long")
        .groupBy("vec_id").agg(F.sum("n").alias("n_links"))
    )
    return (
        vectors.select("vec_id").join(groups.join(counts, "vec_id"), "vec_id", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
    )
