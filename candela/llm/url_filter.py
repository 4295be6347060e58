"""URL verdicts from rules and from the templates that a host's paths follow.

Each host has a tree of path templates. Segments with digits, and segments at
a place where the host has very many different ones, become wildcards. URLs
that a rule decides serve as labelled examples. A template's purity is the
share of allowed examples under it, smoothed towards that of the branch
above; a branch whose share doesn't differ from the one above by more than
chance is merged with it. URLs without a rule are blocked if their template's
purity is low, so a template without examples follows its host, and a host
without any examples is allowed.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """Decides URLs of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


def url_host(url: Column) -> Column:
    """What stands between the first :// and the next /, ? or #, with A-Z lower-cased; empty without ://."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _matched(rules: Sequence[Rule], value) -> Column:
    """``value`` of the longest rule that fits host and path, else null."""
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = (F.col("host") == rule.host) | F.col("host").endswith(f".{rule.host}")
        out = F.when(fits & F.col("path").startswith(rule.path), value(rule)).otherwise(out)
    return out


def with_templates(urls: DataFrame, depth: int, variety: int) -> DataFrame:
    """Adds step_1 to step_{depth}: the first path segments, generalised.

    A segment becomes * if it has a digit, or if the host has more than about
    ``variety`` different segments at that place of the tree. Missing segments
    are empty. What follows step ``depth`` belongs to the same template.
    """
    parts = F.filter(F.split("path", "/"), lambda part: part != "")
    known = ["host"]
    for level in range(depth):
        step = f"step_{level + 1}"
        part = F.coalesce(F.get(parts, F.lit(level)), F.lit(""))
        urls = urls.withColumn(step, F.when(part.rlike("[0-9]"), "*").otherwise(part))
        wide = urls.groupBy(*known).agg(F.approx_count_distinct(step).alias("_n")).filter(F.col("_n") > variety)
        urls = urls.join(wide, known, "left").withColumn(step, F.when(F.col("_n").isNotNull() & (F.col(step) != ""), "*").otherwise(F.col(step))).drop("_n")
        known.append(step)
    return urls


def template_purity(labelled: DataFrame, steps: Sequence[str], prior: float, strength: float, z: float) -> list[DataFrame]:
    """Smoothed share of allowed examples, one table for each level of the tree.

    ``labelled`` has the steps and ``good`` (1 or 0). Each table has the steps
    down to its level and purity.
    """
    leaves = labelled.groupBy(*steps).agg(F.sum("good").alias("good"), F.count("*").alias("n"))
    levels = []
    above = None
    for level in range(1, len(steps) + 1):
        keys = list(steps[:level])
        node = leaves.groupBy(*keys).agg(F.sum("good").alias("good"), F.sum("n").alias("n"))
        node = node.withColumn("up", F.lit(prior)) if above is None else node.join(above.withColumnRenamed("purity", "up"), keys[:-1])
        up = F.col("up")
        differs = F.abs(F.col("good") - F.col("n") * up) > z * F.sqrt(F.col("n") * F.greatest(up * (1 - up), F.lit(0.01)))
        own = (F.col("good") + strength * up) / (F.col("n") + strength)
        above = node.select(*keys, F.when(differs, own).otherwise(up).alias("purity"))
        levels.append(above)
    return levels


def judge_urls(
    pages: DataFrame, rules: Sequence[Rule], depth: int | None = None, variety: int = 50, least_purity: float = 0.2,
    prior: float = 0.5, strength: float = 5.0, z: float = 2.0,
) -> DataFrame:
    """A verdict for each URL.

    ``pages`` has page_id and url. Returns page_id, host, path, rule (host and
    path of the longest rule that fits, else null), verdict (the rule's, else
    block if the template's purity is below ``least_purity``, else allow) and
    template. A null URL, or one without ://, has an empty host and path.

    Templates have ``depth`` path segments. Without it, they reach one below the
    longest rule's path, so that no two rules judge URLs of one template differently.
    """
    if depth is None:
        depth = 1 + max((len([part for part in rule.path.split("/") if part]) for rule in rules), default=0)
    urls = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    urls = urls.withColumns({"rule": _matched(rules, lambda r: r.host + r.path), "ruled": _matched(rules, lambda r: r.verdict)})
    urls = with_templates(urls, depth, variety)
    steps = ["host", *[f"step_{i + 1}" for i in range(depth)]]
    labelled = urls.filter("ruled is not null").select(*steps, (F.col("ruled") == "allow").cast("int").alias("good"))
    purity = F.lit(prior)
    for level, table in enumerate(template_purity(labelled, steps, prior, strength, z), 1):
        urls = urls.join(table.withColumnRenamed("purity", f"purity_{level}"), steps[:level], "left")
        purity = F.coalesce(F.col(f"purity_{level}"), purity)
    learned = F.when(purity < least_purity, "block").otherwise("allow")
    return urls.select(
        "page_id", "host", "path", "rule", F.coalesce("ruled", learned).alias("verdict"), F.concat_ws("/", *steps).alias("template")
    )
