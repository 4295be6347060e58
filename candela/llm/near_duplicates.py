"""Near-duplicate documents by b-bit MinHash, confirmed on full shingle sets.

1. Each text's set of five-word shingles gives 128 minima. Four at a time make
   the keys of 32 bands; of each minimum only the low 4 bits are kept, packed
   into 64 bytes.
2. Texts with equal sets are one class from here on.
3. Classes that share a band key are compared by their packed signatures:
   equal nibbles are counted and corrected for chance (1 in 16). Pairs whose
   estimate could belong to a true similarity at the threshold are tied.
   Documents that merely share a passage collide in some bands, but are not
   alike enough to be tied, so they don't chain into large groups.
4. Connected ties are groups that hold every candidate pair. Such pairs are
   confirmed on their full sets.

A pair exactly at the threshold of 0.75 shares a band with probability
1 - (1 - 0.75**4)**32 = 0.999995; the estimate's cut lies five standard errors
below the threshold.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.llm.components import connected_components
from candela.llm.groups import join_groups
from candela.llm.rolling import Stretches, mixed, word_hashes
from candela.llm.stored import stored
from candela.llm.tables import keyed_texts
from candela.llm.tiles import compared_here, in_tiles, smallest_reachable, with_chunks
from candela.llm.words import LOWER, byte_blocks, word_bounds

HASHES, ROWS, BITS = 128, 4, 4
_SEEDS = np.random.default_rng(11).integers(0, 1 << 32, (2, HASHES), dtype=np.uint32)
_SEEDS[1] |= 1

PRINTS = pa.schema([
    ("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_a", pa.int64()), ("set_b", pa.int64()),
    ("bands", pa.list_(pa.int64())), ("bits", pa.binary()),
])
SETS = pa.schema([
    ("doc_id", pa.int64()), ("block", pa.int64()), ("bits", pa.binary()), ("chunk", pa.int32()), ("chunks", pa.int32()),
    ("shingles", pa.binary()),
])


def shingle_sets(data: np.ndarray, starts: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts, text by text in rising order, and
    each text's first (one entry more).

    A text with fewer words has its whole word sequence as one shingle, a
    text without words none.
    """
    begin, end, first = word_bounds(data, starts)
    codes = word_hashes(LOWER[data], begin, end)
    counts = np.diff(first)
    number = np.where(counts < words, np.minimum(counts, 1), counts - words + 1)
    text = np.repeat(np.arange(len(counts)), number)
    at = first[text] + np.arange(len(text)) - np.repeat(np.cumsum(number) - number, number)
    shingles = Stretches(codes).of(at, np.minimum(at + words, first[text + 1]), salt=3)
    order = np.lexsort((shingles, text))
    text, shingles = text[order], shingles[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (shingles[1:] != shingles[:-1])
    return shingles[new], np.searchsorted(text[new], np.arange(len(counts) + 1))


def minima(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Smallest value of each text's set (none may be empty) under each hash function."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(starts) - 1, HASHES), np.uint32)
    for i, (flip, factor) in enumerate(_SEEDS.T):
        out[:, i] = np.minimum.reduceat((short ^ flip) * factor, starts[:-1])
    return out


def packed(low: np.ndarray) -> np.ndarray:
    """The low 4 bits of each minimum, two to a byte."""
    nibbles = (low & np.uint32(15)).astype(np.uint8)
    return nibbles[:, ::2] << 4 | nibbles[:, 1::2]


def differing(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """In how many of 16 nibbles two 64-bit numbers differ."""
    x = x ^ y
    x |= x >> np.uint64(2)
    x |= x >> np.uint64(1)
    return np.bitwise_count(x & np.uint64(0x1111111111111111))


def most_differences(percent: int) -> float:
    """In how many minima two sets that are ``percent`` alike may differ: chance
    makes unequal minima agree in 1 of 16 cases, and the estimate may lie five
    standard errors below the threshold."""
    goal = percent / 100
    chance = 1 / (1 << BITS)
    lowest = goal - 5 * np.sqrt(goal * (1 - goal) / HASHES) / (1 - chance)
    return HASHES * (1 - chance) * (1 - lowest)


def _prints(words: int):
    def task(batches):
        for batch in batches:
            ids = batch.column(0)
            for row, end, data, starts in byte_blocks(batch.column(1)):
                shingles, first = shingle_sets(data, starts, words)
                sizes = np.diff(first)
                some = np.flatnonzero(sizes)
                n = end - row
                sums, bands, bits = np.zeros((2, n), np.uint64), [None] * n, [None] * n
                if len(some):
                    cuts = np.append(first[some], len(shingles))
                    sums[:, some] = [np.add.reduceat(mixed(shingles, salt), cuts[:-1]) for salt in (4, 5)]
                    low = minima(shingles, cuts)
                    codes = low.astype(np.uint64).reshape(len(some), -1, ROWS)
                    keys = np.zeros(codes.shape[:2], np.uint64) + np.arange(codes.shape[1], dtype=np.uint64)
                    for i in range(ROWS):
                        keys = mixed(keys ^ codes[:, :, i], i + 1)
                    for at, key, sign in zip(some, keys.view(np.int64), packed(low)):
                        bands[at], bits[at] = key, sign.tobytes()
                yield pa.record_batch(
                    [ids.slice(row, n), sizes, sums[0].view(np.int64), sums[1].view(np.int64), pa.array(bands, pa.list_(pa.int64())), pa.array(bits, pa.binary())],
                    schema=PRINTS,
                )

    return task


def _sets(words: int):
    def task(batches):
        for batch in batches:
            for row, end, data, starts in byte_blocks(batch.column(1)):
                shingles, first = shingle_sets(data, starts, words)
                sets = [shingles[a:b].tobytes() for a, b in zip(first, first[1:])]
                others = [batch.column(i).slice(row, end - row) for i in (0, 2, 3, 4, 5)]
                yield pa.record_batch([*others, pa.array(sets, pa.binary())], schema=SETS)

    return task


def _ties(percent: int):
    """Ties alike classes of a band key. Rows come sorted by key and tile; a tile
    whose rows a batch cuts in two waits for the next batch."""
    most = most_differences(percent)

    def alike(rows: pd.DataFrame) -> pd.DataFrame:
        ids, chunk = rows.doc_id.to_numpy(), rows.chunk.to_numpy()
        tile = (rows[["key", "low", "high"]].diff() != 0).any(axis=1).cumsum().to_numpy()
        across = (rows.low != rows.high).to_numpy()
        bits = np.frombuffer(b"".join(rows.bits), np.uint64).reshape(len(ids), -1)
        found, here, step = [], np.arange(len(ids) - 1), 1
        while len(here := here[here + step < len(ids)]) and len(here := here[tile[here] == tile[here + step]]):
            there = here + step
            new = ~across[here] | (chunk[here] != chunk[there])
            a, b = here[new], there[new]
            near = sum(differing(bits[a, i], bits[b, i]).astype(np.int64) for i in range(bits.shape[1])) <= most
            found.append((a[near], b[near]))
            step += 1
        a, b = (np.concatenate(side) for side in zip(*found)) if found else (np.zeros(0, np.int64),) * 2
        best = smallest_reachable(np.append(a, b), np.append(b, a), ids)
        return pd.DataFrame({"a": ids, "b": best})[best != ids].drop_duplicates()

    def task(batches):
        waiting = None
        for batch in batches:
            rows = batch if waiting is None else pd.concat([waiting, batch], ignore_index=True)
            last = (rows[["key", "low", "high"]] == rows[["key", "low", "high"]].iloc[-1]).all(axis=1)
            waiting = rows[last]
            if not last.all():
                yield alike(rows[~last])
        if waiting is not None:
            yield alike(waiting)

    return task


def _confirmed(percent: int):
    def links(tile: pd.DataFrame) -> pd.DataFrame:
        ids = tile.doc_id.to_numpy()
        bits = np.frombuffer(b"".join(tile.bits), np.uint64).reshape(len(ids), -1)
        pairs = compared_here(tile.chunk.to_numpy(), tile.low.iat[0], tile.high.iat[0])
        pairs &= sum(differing(x[:, None], x[None, :]).astype(np.int64) for x in bits.T) <= most_differences(percent)
        rows = np.flatnonzero(pairs.any(1))
        sets = [np.frombuffer(tile.shingles.iat[i], np.uint64) for i in rows]
        if not sets:
            return pd.DataFrame({"a": ids[:0], "b": ids[:0]})
        sizes = np.array([len(s) for s in sets])
        _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        owner = np.repeat(np.arange(len(rows)), sizes)
        shared = times[column] > 1
        number = np.cumsum(times > 1) - 1
        owner, column = owner[shared], number[column[shared]]
        both = np.zeros((len(rows), len(rows)), np.float64)
        order = np.argsort(column, kind="stable")
        owner, column = owner[order], column[order]
        for begin in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
            a, b = np.searchsorted(column, [begin, begin + 4096])
            has = np.zeros((len(rows), 4096), np.float32)
            has[owner[a:b], column[a:b] - begin] = 1
            both += has @ has.T
        linked = pairs[np.ix_(rows, rows)] & (100 * both >= percent * (sizes[:, None] + sizes[None, :] - both))
        best = smallest_reachable(*np.nonzero(linked), ids[rows])
        moved = best != ids[rows]
        return pd.DataFrame({"a": ids[rows][moved], "b": best[moved]})

    return links


def candidate_groups(prints: DataFrame, percent: int = 75, tile: int = 256) -> DataFrame:
    """doc_id and component of all documents that seem alike enough to another:
    both share a band key and their signatures differ in few places. ``prints``
    has doc_id, bands and bits and is read more than once."""
    keys = prints.select("doc_id", F.explode("bands").alias("key"))
    shared = stored(keys.join(keys.groupBy("key").count().filter("count > 1"), "key", "left_semi"), "shared-keys")
    dealt = in_tiles(with_chunks(shared, "key", "doc_id", tile).join(prints.select("doc_id", "bits"), "doc_id"))
    place = ["key", "low", "high"]
    ties = dealt.repartition(*place).sortWithinPartitions(*place).mapInPandas(_ties(percent), "a long, b long")
    return connected_components(ties).withColumnRenamed("node", "doc_id")


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = 75, tile: int = 256) -> DataFrame:
    """Groups documents whose shingle sets overlap by at least ``percent``.

    ``documents`` has doc_id and text. Returns doc_id, n_shingles and
    component_id, the smallest doc_id reachable over links; a document without
    words links with nothing. Rows without doc_id are left out. Rows that repeat
    a doc_id each come back, and links of either hold for both.
    """
    texts = keyed_texts(documents)
    texts = texts.filter("doc_id is not null")
    prints = stored(
        texts.mapInArrow(_prints(words), "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, bits binary"),
        "signatures",
    )
    same = ["set_a", "set_b", "n_shingles"]
    some = prints.filter("n_shingles > 0")
    classes = stored(some.groupBy(*same).agg(F.min("doc_id").alias("class_id"), F.count("*").alias("copies")), "classes")
    first = classes.select(F.col("class_id").alias("doc_id")).distinct()
    groups = stored(candidate_groups(some.join(first, "doc_id", "left_semi"), percent, tile), "candidate-groups")
    dealt = with_chunks(groups, "component", "doc_id", tile).join(some.select("doc_id", "bits"), "doc_id")
    sets = (
        texts.join(dealt, "doc_id").select("doc_id", "text", "component", "bits", "chunk", "chunks")
        .mapInArrow(_sets(words), "doc_id long, block long, bits binary, chunk int, chunks int, shingles binary")
    )
    links = in_tiles(sets).groupBy("block", "low", "high").applyInPandas(_confirmed(percent), "a long, b long")
    found = connected_components(links).withColumnRenamed("node", "class_id")
    placed = stored(
        classes.join(found, "class_id", "left").select(*same, "copies", F.coalesce("component", "class_id").alias("component_id")),
        "placed-classes",
    )
    result = ["doc_id", "n_shingles", "component_id"]
    alone = prints.filter("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return join_groups(some.select("doc_id", *same), placed, same, "copies").select(*result).unionByName(alone)
