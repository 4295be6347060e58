"""Periodic runs, byte-pair tokens and hard negatives against brute force on small made-up rows."""

import itertools
import math
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from candela.llm.byte_pairs import Encoder, decoded, encoded, merged, merged_long, merged_word
from candela.llm.hard_negatives import hard_negatives
from candela.llm.periodic_runs import collapse_runs, occurrences, runs

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _runs(words):
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            end = i
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end > i and end + q - i >= max(6, 4 * q):
                found.setdefault((i, end + q - i), q)
            i = end + 1
    return sorted((start, length, q) for (start, length), q in found.items())


def _repetitive(rng):
    letters, words = "abcdefghijklmnopqrstuvwxyz"[: rng.choice([1, 2, 3, 26])], []
    for _ in range(rng.randint(0, 8)):
        words += [rng.choice(letters) for _ in range(rng.randint(1, 12))] * rng.randint(1, 7)
    return words


def test_runs_of_texts(spark):
    rng = random.Random(1)
    texts = [_repetitive(rng) for _ in range(300)] + [["a", "b", "c"] * 4000 + ["d"] * 5000]
    # Words are split at ASCII white space only, so the first of these holds one word.
    odd = ["a a a a a a", None, "", " \n ", "é é é é é é", "a a a a a", "a\ta\na a  a a "]
    rows = [(i, " ".join(t), [1]) for i, t in enumerate(texts)] + [(1000 + i, t, None) for i, t in enumerate(odd)] + [(1004, odd[4], None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs array<int>").repartition(3)
    out = collapse_runs(docs).collect()
    assert len(out) == len(rows)
    got = {r.doc_id: r for r in out}
    for i, words in enumerate(texts[:-1]):
        found = _runs(words)
        assert [tuple(r) for r in got[i].runs] == found
        dropped = {k for start, length, q in found for k in range(start + q, start + length)}
        assert got[i].text == " ".join(w for k, w in enumerate(words) if k not in dropped)
    assert got[300].text == "a b c d" and [tuple(r) for r in got[300].runs] == [(0, 12000, 3), (12000, 5000, 1)]
    assert [got[1000 + i].text for i in range(7)] == [odd[0], "", "", "", "é", "a a a a a", "a"]
    assert collapse_runs(docs.limit(0)).count() == 0


def test_block_occurrences_are_exact():
    x = np.random.default_rng(2).integers(0, 2, 4000)
    for size in (1, 2, 8, 64):
        starts = np.arange(0, 2000, size)
        at, distance = occurrences(x, starts, size)
        want = [(s, d) for s in starts for d in range(size, 2 * size) if (x[s : s + size] == x[s + d : s + d + size]).all()]
        assert list(zip(at, distance)) == want
    assert len(runs(np.zeros(0, np.int64), 0)) == 0


@pytest.fixture(scope="module")
def encoder(ranks):
    return Encoder(ranks)


def test_ids_equal_those_of_the_library(spark, ranks, encoder):
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=encoder.ranks, special_tokens={})
    rng = random.Random(3)
    parts = ["a", "word", "'s", "'LL", " ", "  ", "\n", "\t", "　", "\xa0", "\x1c", "é", "ß", "１", "٣", "5", "!", "…", "漢字", "՘", "\U00031350", "🎉", "xxxxxxxx", "<|endoftext|>"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(2000)] + [None, "", "the", "ab" * 20000]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)] + [(0, texts[0], "clash")], "doc_id long, text string, ids string")
    out = encoded(docs.repartition(3), ranks).select("doc_id", "ids", decoded(F.col("ids"), ranks).alias("back")).collect()
    assert len(out) == len(texts) + 1
    for r in out:
        text = texts[r.doc_id] or ""
        assert np.frombuffer(r.ids, "<u4").tolist() == library.encode_ordinary(text)
        assert r.back.decode() == text
    assert encoded(docs.limit(0), ranks).count() == 0


def test_workers_remember_few_texts(ranks):
    encoder = Encoder(ranks)
    for i in range(300_000):
        encoder.encode(str(i))
    assert len(encoder) + len(encoder.older) <= 250_000
    assert encoder["7"] == Encoder(ranks)["7"]


def test_very_long_white_space(encoder):
    ids = np.frombuffer(encoder.encode(" " * 1_000_000 + "x"), "<u4")
    words = {i: token for token, i in encoder.ranks.items()}
    assert b"".join(map(words.get, ids.tolist())) == b" " * 1_000_000 + b"x"


def test_merges_take_the_lowest_leftmost_pair():
    rng = random.Random(4)
    tokens = [b"a", b"b", b"c", b"aa", b"ab", b"ba", b"bc", b"aab", b"abc", b"abab", b"ca"]
    for _ in range(300):
        ranks = {t: i for i, t in enumerate(tokens[:3] + rng.sample(tokens[3:], 8))}
        piece = bytes(rng.choices(b"abc", k=rng.randint(1, 30)))
        if piece in ranks:
            continue
        parts = [piece[i : i + 1] for i in range(len(piece))]
        while True:
            pairs = [(ranks[a + b], i) for i, (a, b) in enumerate(itertools.pairwise(parts)) if a + b in ranks]
            if not pairs:
                break
            i = min(pairs)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        assert merged(piece, ranks) == merged_word(piece, ranks) == merged_long(piece, ranks) == [ranks[p] for p in parts]


def _mined(rows, anchors, k, share):
    want = {}
    for a, label, v in rows:
        if a not in anchors:
            continue
        ranked = sorted((-sum(x * y for x, y in zip(v, other)), key, own) for key, own, other in rows if key != a and len(other) == len(v))
        for s, p, _ in [r for r in ranked if r[2] == label][:k]:
            fits = [(key, -n) for n, key, own in ranked if own != label and share[0] * -s <= share[1] * -n <= share[1] * -s][:k]
            want |= {(a, p, i + 1): (key, -s, n) for i, (key, n) in enumerate(fits)}
    return want


@pytest.mark.parametrize("at_once", [1 << 16, 7])
def test_hard_negatives(spark, at_once):
    rng = random.Random(5)
    # Coarse vectors make many ties; ids are negative too, and some vectors are longer or large.
    rows = [(i - 150, rng.randint(0, 2), [rng.choice([-0.3, 0.1, 0.5, 1.0]) for _ in range(4 if i % 9 else 5)]) for i in range(300)]
    rows += [(1000 + i, i % 2, [90000.0 + i, 1.0, 0.0, 0.0]) for i in range(6)]
    odd = [(None, 0, [1.0] * 4), (2000, None, [1.0] * 4), (2010, 0, None), (2020, 0, [1.0, None, 1.0, 1.0]), (2030, 0, [math.nan] * 4), (2040, 1, [math.inf] * 4)]
    table = [(*r, "clash") for r in rows + odd + rows[:20]]
    df = spark.createDataFrame(table, "vec_id long, label int, embedding array<double>, score string").repartition(4)
    units = [(key, label, [math.floor(256 * x) for x in v]) for key, label, v in rows]
    got = hard_negatives(df, F.col("vec_id") % 10 == 0, 3, 3, at_once=at_once).collect()
    found = {(r.anchor_id, r.positive_id, r["rank"]): (r.negative_id, r.positive_score, r.negative_score) for r in got}
    assert len(found) == len(got) and found == _mined(units, {k for k, *_ in rows if k % 10 == 0}, 3, (80, 100))
    assert hard_negatives(df.limit(0), F.col("vec_id") % 10 == 0).count() == 0
    assert hard_negatives(df, F.lit(False)).count() == 0
