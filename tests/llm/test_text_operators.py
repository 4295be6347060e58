"""Text operators against brute force on small made-up documents."""

import hashlib
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from candela.llm.byte_repeats import drop_repeated_bytes
from candela.llm.components import connected_components
from candela.llm.fingerprints import fingerprint, likeness
from candela.llm.mixing import curriculum, in_training_order
from candela.llm.near_duplicates import _prints, candidate_groups, near_duplicates
from candela.llm.packing import Encoder, best_fit, configurations, pack
from candela.llm.passages import drop_repeated_passages
from candela.llm.quality import quality_score, train
from candela.llm.queries import edited_fingerprints, source_mix
from candela.llm.site_lines import drop_boilerplate

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, score double, _id string, label int, spans int"


def _rows():
    """Made-up texts: shared passages, near and exact copies, odd and very long ones."""
    rng = random.Random(3)
    words = lambda n: [rng.choice("abcdefgh") * rng.randint(1, 3) + str(rng.randint(0, 99)) for _ in range(n)]
    passage, base = words(40), words(200)
    texts = [None, "", " \n\t", "one", "Über straße Ñandú", "one", "a " * 3000, "x" * 5000, "x" * 4000]
    texts += [" ".join(words(15) + passage[rng.randint(0, 5) : rng.randint(25, 40)] + words(15)) for _ in range(12)]
    for _ in range(12):
        copy = list(base)
        copy[rng.randint(0, 199)] = "changed"
        texts.append(" ".join(copy))
    texts += [" ".join(base)] * 3 + [" ".join(base).upper(), " ".join(words(9000))]
    return [(i * 3 + 1, text, None if i % 5 == 0 else f"s{i % 4}", 0.5, "clash", i, i) for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return _rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_passages(docs, rows):
    seen, got = set(), {r.doc_id: r for r in drop_repeated_passages(docs).collect()}
    for key, text, *_ in rows:
        words = WORD.findall(text or "")
        gone = set()
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            if window in seen:
                gone.update(range(i, i + 20))
            seen.add(window)
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        assert (got[key].n_words, got[key].n_removed, got[key].text) == (len(words), len(gone), kept), key


def test_repeated_bytes(docs, rows):
    seen, got = set(), {r.doc_id: r for r in drop_repeated_bytes(docs).collect()}
    for key, text, *_ in rows:
        data = (text or "").encode()
        strings = [data[i : i + 50] for i in range(len(data) - 49)]
        gone = np.zeros(len(data) + 1, bool)
        for i, string in enumerate(strings):
            if string in seen:
                gone[i : i + 50] = True
        seen.update(strings)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        assert (got[key].n_bytes, got[key].n_removed, got[key].n_spans, bytes(got[key].kept)) == (len(data), int(gone.sum()), spans, kept), key


def _shingles(text):
    words = WORD.findall((text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_in_one_and_in_many_tiles(docs, rows):
    sets = {r[0]: _shingles(r[1]) for r in rows if "Ü" not in (r[1] or "")}
    root = {key: key for key in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {k: low if v == high else v for k, v in root.items()}
    for tile in (256, 4):
        got = {r.doc_id: r for r in near_duplicates(docs, tile=tile).collect()}
        assert len(got) == len(rows)
        assert {k: (got[k].n_shingles, got[k].component_id) for k in sets} == {k: (len(sets[k]), root[k]) for k in sets}


def test_a_shared_footer_makes_no_candidates(spark):
    rng = random.Random(5)
    word = lambda: f"w{rng.randrange(10**6)}"
    footer = " ".join(word() for _ in range(60))
    texts = [" ".join(word() for _ in range(90)) + " " + footer for _ in range(600)]
    texts += [text.replace(" ", " new ", 1) for text in texts[:5]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    prints = docs.mapInArrow(_prints(5), "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, bits binary")
    assert {r.doc_id: r.component for r in candidate_groups(prints).collect()} == {k: k % 600 for i in range(5) for k in (i, 600 + i)}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (101, 100), (7, 7)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {i: 0 for i in range(61)} | {100: 100, 101: 100}


def test_fingerprints(spark, docs):
    got = {r.doc_id: r.f for r in docs.select("doc_id", fingerprint(F.col("text")).alias("f")).collect()}
    assert {len(f) for f in got.values()} == {256}
    assert got[1] == got[4] == got[7] and got[10] == got[16] != got[1]
    words = [f"w{i}" for i in range(600)]
    pairs = [(i, " ".join(words), " ".join(words[:i] + [f"v{j}" for j in range(600 - i)])) for i in range(0, 601, 100)]
    df = spark.createDataFrame(pairs, "n int, a string, b string")
    for r in df.select("n", "a", "b", likeness(fingerprint(F.col("a")), fingerprint(F.col("b"))).alias("near")).collect():
        a, b = _shingles(r.a), _shingles(r.b)
        assert abs(r.near - len(a & b) / len(a | b)) < 0.15


def test_edited_fingerprints_take_the_next_document(spark, tmp_path):
    texts = [(5, "ab cd ef gh"), (None, "a lone row"), (9, None), (7, "xyz"), (7, "longer than the other"), (2, "\u00fcber \U0001f600 all")]
    spark.createDataFrame(texts, "doc_id long, text string").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    order = {None: "", **{k: "" for k in (2, 5, 7, 9)}}
    for key, text in sorted(texts, key=lambda r: r[1] or "", reverse=True):
        order[key] = text or ""
    keys = list(order)
    want = []
    for key, text in texts:
        text, following = text or "", order[keys[(keys.index(key) + 1) % len(keys)]]
        half = len(text) // 2
        want.append((key, len(text), hashlib.sha256((text[: len(text) - half] + following[:half]).encode()).hexdigest()))
    got = edited_fingerprints(spark, str(tmp_path)).collect()
    assert sorted((r.doc_id or 0, r.n_chars, r.edited_sha256) for r in got) == sorted((k or 0, n, h) for k, n, h in want)
    assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in got)


def test_curriculum(docs, rows):
    plan = curriculum(docs).collect()
    again = {(r.doc_id, r.source): r.positions for r in curriculum(docs.repartition(5)).collect()}
    assert again == {(r.doc_id, r.source): r.positions for r in plan}
    total = sum(len(WORD.findall(r[1] or "")) for r in rows)
    targets = {r.source: (r.target, r.source_size) for r in plan}
    assert sum(t for t, _ in targets.values()) == pytest.approx(1.5 * total)
    for source, (target, size) in targets.items():
        own = [r for r in plan if r.source == source]
        taken = sum(r["size"] * len(r.positions) for r in own)
        assert target <= 2 * size + 1e-6 and abs(taken - target) <= max(r["size"] for r in own)
        assert all(0 <= p <= 1 and len(r.positions) <= 2 for r in own for p in r.positions)
    assert in_training_order(docs).count() == sum(len(r.positions) for r in plan)


def test_source_mix_has_a_row_for_every_document_row(spark, tmp_path):
    rows = [(i % 40, f"s{i % 2}", "one two three") for i in range(60)]
    spark.createDataFrame(rows, "doc_id long, source string, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = source_mix(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in got) == sorted(r[0] for r in rows)
    for source, target in {(r.source_size, r.target) for r in got}:
        assert source == 90 and target > 0
    assert abs(sum(r.taken for r in got) - 1.5 * 180) <= 12


def test_site_lines(spark):
    rows = [(i, f"menu\nline {i}\n\nmenu ", "a") for i in range(20)] + [(100 + i, "copied\npage", "a") for i in range(30)]
    rows += [(200 + i, "menu\nrare", None) for i in range(3)] + [(300, None, "a")]
    got = {r.doc_id: r.text for r in drop_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert got[3] == "line 3\n" and got[100] == "copied\npage" and got[200] == "menu\nrare" and got[300] is None and len(got) == len(rows)


def test_lines_of_edited_copies_stay(spark):
    """A third of the pages are made-up edits of one text; each has one line replaced."""
    rng = random.Random(8)
    line = lambda: " ".join(rng.choice("abcdefgh") + str(rng.randint(0, 999)) for _ in range(12))
    base = [line() for _ in range(9)]
    edited = [base] + [[line() if i == n % 9 else text for i, text in enumerate(base)] for n in range(60)]
    pages = edited + [[line() for _ in range(6)] for _ in range(120)]
    rows = [(i, "\n".join([*page, "all rights reserved"]), "a") for i, page in enumerate(pages)]
    got = {r.doc_id: r.text for r in drop_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert got == {i: "\n".join(page) for i, page in enumerate(pages)}


def test_small_sites_lose_their_boilerplate(spark):
    rng = random.Random(9)
    text = lambda: " ".join(rng.choice("abcdefgh") + str(rng.randint(0, 999)) for _ in range(20))
    # Pages of each site, those with the line, and whether it goes.
    sites = {"five": (5, 5, True), "fifty": (50, 6, True), "chance": (37, 3, False), "two": (2, 2, False)}
    rows = [(site, i < n, text()) for site, (pages, n, _) in sites.items() for i in range(pages)]
    df = spark.createDataFrame([(i, f"{body}\nfooter" if has else body, site) for i, (site, has, body) in enumerate(rows)], "doc_id long, text string, source string")
    got = {r.doc_id: r.text for r in drop_boilerplate(df).collect()}
    assert got == {i: f"{body}\nfooter" if has and not sites[site][2] else body for i, (site, has, body) in enumerate(rows)}


def test_long_words_that_mirror_each_other_differ(spark):
    # Letters by the parity of each place's one-bits: sums of powers can't tell the two apart.
    first = "".join("ab"[i.bit_count() % 2] for i in range(2048))
    second = first.translate(str.maketrans("ab", "ba"))
    rest = [f"w{i}" for i in range(19)]
    docs = spark.createDataFrame([(1, " ".join([first, *rest])), (2, " ".join([second, *rest])), (3, " ".join([first, *rest]))], "doc_id long, text string")
    assert {r.doc_id: r.n_removed for r in drop_repeated_passages(docs).collect()} == {1: 0, 2: 0, 3: 20}
    few = spark.createDataFrame([(1, first), (2, second), (3, first.upper())], "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_duplicates(few).collect()} == {1: 1, 2: 2, 3: 1}


def test_thin_pages_lose_a_long_menu(spark):
    rng = random.Random(10)
    words = lambda n: " ".join(rng.choice("abcdefgh") + str(rng.randint(0, 999)) for _ in range(n))
    menu = [words(10) for _ in range(10)]
    bodies = [words(30) for _ in range(200)]
    df = spark.createDataFrame([(i, "\n".join([*menu, body]), None, i, "x") for i, body in enumerate(bodies)],
                               "doc_id long, text string, source string, lines int, place string")
    got = drop_boilerplate(df)
    assert got.columns == df.columns
    assert {r.doc_id: (r.text, r.lines, r.place) for r in got.collect()} == {i: (body, i, "x") for i, body in enumerate(bodies)}


def test_long_white_space_is_encoded(ranks):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(ranks.replace(".tiktoken", ".json"))
    encoder = Encoder(ranks, {"<|endoftext|>": 50256})
    for text in (" " * 5000 + "x", "a" + "\n" * 3000, "a \t" * 3 + "\t" * 2000 + " b" + " " * 1500 + "\x1c" + " " * 1200):
        assert np.frombuffer(encoder.encode(text), np.uint32).tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert len(encoder.encode("a" + " " * 1_000_000)) // 4 > 1000


def test_packing_round_trip(docs, rows, ranks):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(ranks.replace(".tiktoken", ".json"))
    got = pack(docs, ranks, {"<|endoftext|>": 50256}, 256).toPandas()
    for key, text, *_ in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own = got[got.doc_id == key].sort_values("piece")
        assert own.length.sum() == len(ids) and (own.length.iloc[1:] == 256).all()
        assert [zlib.crc32(ids[a : a + n].tobytes()) for a, n in zip(own.start, own.length)] == own.ids_crc32.tolist()
    placed = got.sort_values(["sequence_id", "offset"])
    ahead = placed.groupby("sequence_id").length.cumsum()
    assert (placed.offset == ahead - placed.length).all() and ahead.max() <= 256
    # No two pieces longer than half a sequence can share one.
    least = max(-(-got.length.sum() // 256), (got.length > 128).sum())
    assert got.sequence_id.nunique() <= least + 4


def test_configurations_hold_every_piece():
    rng = random.Random(1)
    for size in (10, 97):
        histogram = {rng.randint(1, size): rng.randint(1, 400) for _ in range(12)}
        for patterns in (configurations(histogram, size), best_fit(histogram, size)):
            held = defaultdict(int)
            for pattern, uses in patterns:
                assert sum(n * times for n, times in pattern) <= size
                for n, times in pattern:
                    held[n] += times * uses
            assert held == histogram


def test_quality_is_learned_from_lines(spark):
    rng = random.Random(2)
    good = lambda: " ".join(rng.choice(["river", "stone", "walks", "under", "light"]) for _ in range(12)) + "."
    bad = lambda: " ".join(rng.choice(["BUY", "NOW", "$$$", "WIN"]) for _ in range(12)) + "!!"
    rows = [(i, "\n".join((good if i % 2 else bad)() for _ in range(1 + i % 6)), i % 2) for i in range(300)]
    df = spark.createDataFrame([*rows, (900, "", None), (901, None, 1), (902, "a\n" * 20_000, 0)], "doc_id long, text string, quality int")
    model = train(df, df.filter("doc_id < 200 or doc_id > 900").select("doc_id", "quality"))
    scored = df.withColumn("score", quality_score(F.col("text"), model)).collect()
    assert all(0 <= r.score <= 1 for r in scored)
    held = [r for r in scored if 200 <= r.doc_id < 300]
    assert sum((r.score >= 0.5) == bool(r.quality) for r in held) >= 0.95 * len(held)
    untrained = train(df, df.filter("doc_id < 0").select("doc_id", "quality"))
    assert df.select(quality_score(F.col("text"), untrained).alias("s")).distinct().count() == 1


def test_empty_tables_and_repeated_or_missing_ids(spark, docs, empty, ranks):
    odd = docs.filter("doc_id < 40").unionByName(docs.filter("doc_id < 40")).unionByName(docs.filter("doc_id = 31").withColumn("doc_id", F.lit(None).cast("long")))
    n = odd.count()
    for operator, rows in [
        (drop_repeated_passages, n), (drop_repeated_bytes, n), (near_duplicates, n - 1), (drop_boilerplate, n),
        (in_training_order, None), (lambda d: pack(d, ranks), None),
    ]:
        assert operator(empty).count() == 0
        got = operator(odd).count()
        assert got == rows or rows is None and got > 0
    assert drop_boilerplate(odd).columns == in_training_order(odd).columns == odd.columns
