"""Vector search against all pairs, URL verdicts against their rules."""

import math
import random

import numpy as np

from candela.llm import near_vectors as near_vectors_module
from candela.llm.near_vectors import near_vectors
from candela.llm.url_filter import Rule, judge_urls


def test_near_vectors_find_the_links_of_all_pairs(spark):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((30, 16))
    rows = [(i, (centres[i % 30 if i > 150 else 0] + 0.12 * rng.standard_normal(16)).tolist(), i % 2) for i in range(400)]
    odd = [None, [], [0.0] * 16, [math.nan] * 16, [None, *[1.0] * 15], [math.inf, *[0.0] * 15], [1.0] * 3, [1e-200] * 16, [1e200] * 16]
    rows += [(1000 + i, v, 0) for i, v in enumerate(odd)] + [(2000, rows[0][1], None)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r for r in near_vectors(df, block=64).collect()}
    assert len(got) == len(rows) and got[1007].n_links == 1 and got[1008].component_id == 1007
    for label in (0, 1):
        own = [r for r in rows[:400] if r[2] == label]
        v = np.array([r[1] for r in own])
        v /= np.linalg.norm(v, axis=1, keepdims=True)
        want = (v @ v.T >= 0.93).sum(1) - 1
        found = np.array([got[r[0]].n_links for r in own])
        assert (found <= want).all() and found.sum() >= 0.98 * want.sum()
    assert all(got[k].n_links == 0 and got[k].component_id == k for k in [*range(1000, 1007), 2000])
    assert near_vectors(df.limit(0)).count() == 0


def test_near_vectors_in_a_label_much_larger_than_a_block(spark):
    rng = np.random.default_rng(5)
    unit = lambda v: v / np.linalg.norm(v, axis=1, keepdims=True)
    first = unit(rng.standard_normal((1500, 64)))
    aside = rng.standard_normal(first.shape)
    aside = unit(aside - (aside * first).sum(1, keepdims=True) * first)
    pairs = np.concatenate([first, 0.935 * first + math.sqrt(1 - 0.935**2) * aside])
    df = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(pairs)], "vec_id long, embedding array<double>, label int")
    got = near_vectors(df, block=16).filter("vec_id >= 1500 and component_id = vec_id - 1500 and n_links = 1").count()
    assert got >= 0.995 * 1500


def test_labels_of_all_sizes_go_through_the_passes(spark, monkeypatch):
    seen, links = [], near_vectors_module._window_links
    monkeypatch.setattr(near_vectors_module, "_window_links", lambda units, kinds, *rest: seen.extend(kinds.collect()) or links(units, kinds, *rest))
    # Label 2 repeats one id so often that a sample by ids can miss it.
    rows = [(i, [1.0, float(i)], int(i > 2)) for i in range(40)] + [(99, [1.0, 1.0], 2)] * 600
    got = {r.vec_id: r.component_id for r in near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    assert {r.kind for r in seen} == {"2/0", "2/1", "2/2"} and all(r.passes >= 8 for r in seen)
    assert [got[i] for i in (0, 1, 2, 3, 39, 99)] == [0, 1, 1, 3, 3, 99]


def test_url_verdicts(spark):
    rules = [Rule("allow", "org", "/"), Rule("block", "example.org", "/es/"), Rule("allow", "shop.com", "/help/"), Rule("block", "com", "/de/")]
    rng = random.Random(6)
    urls = [f"https://a.com/de/{rng.randint(0, 999)}" for _ in range(60)] + ["https://a.com/xx/1", "http://Shop.com/help/1?x=/de/", "http://b.org/x#y", "http://w.example.org/es/1", "no host", None, "http://b.org", "://c.com/de/?q"]
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: r for r in judge_urls(df, rules).collect()}
    assert len(got) == len(urls)
    assert [(got[i].host, got[i].path, got[i].rule, got[i].verdict) for i in range(61, len(urls))] == [
        ("shop.com", "/help/1", "shop.com/help/", "allow"), ("b.org", "/x", "org/", "allow"), ("w.example.org", "/es/1", "example.org/es/", "block"),
        ("", "", None, "allow"), ("", "", None, "allow"), ("b.org", "", None, "allow"), ("c.com", "/de/", "com/de/", "block"),
    ]
    # All known pages of this host are blocked, so the one without a rule is too.
    assert got[60].rule is None and got[60].verdict == "block"
    assert judge_urls(df.limit(0), rules).count() == 0


def test_templates_reach_below_the_longest_rule(spark):
    rules = [Rule("block", "h.com", "/a/b/c/d/1"), Rule("allow", "h.com", "/a/b/c/e/1")]
    urls = [f"http://h.com/a/b/c/{part}/1{i}" for part in "de" for i in range(100)] + ["http://h.com/a/b/c/d/2", "http://h.com/a/b/c/e/2"]
    got = {r.page_id: r for r in judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()}
    assert [got[200].verdict, got[201].verdict] == ["block", "allow"] and got[200].rule is None
