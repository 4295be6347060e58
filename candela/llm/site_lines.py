"""Removal of lines that a site repeats over many of its pages.

A line's frequency is relative to its site: pages of the site that contain it,
divided by all pages of the site. Menus, notices and footers exceed the
allowed ratio, whereas a line that many sites use once stays.

Edited copies of one page share most of their lines too, and these are its
content. So pages that hold a frequent line are compared by fingerprint with a
few of them, and near copies count as one page. Lines that most pages of the site
have are left out of that comparison: a long menu makes thin pages alike, but
not copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candela.llm.fingerprints import fingerprint, likeness
from candela.llm.groups import join_groups
from candela.llm.stored import stored

#: Pages of a line that its other pages are compared with. A group of copies
#: with a third of the pages is among them with a chance of 0.998.
EXAMPLES = 16

#: Likeness from which two pages count as one. Two copies of a text that each
#: have a sixth of it rewritten in different places are just as alike.
NEAR = 0.5


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def _place(site: Column) -> Column:
    """A text for each site that is never null; pages without a site share one."""
    return F.coalesce(F.concat(F.lit("="), site.cast("string")), F.lit(""))


def _without(text: Column, lines: Column) -> Column:
    return F.array_join(F.filter(_lines(text), lambda line: ~F.array_contains(lines, _key(line))), "\n")


def _is_frequent(ratio: float, min_pages: int) -> Column:
    """Whether a line on n of total pages exceeds ``ratio``, and not by the chance of a few pages.

    On a small site the lower end of the share's confidence interval (Wilson,
    95% one-sided) must exceed half the ratio. On large sites it always does.
    """
    n, total, z = F.col("n"), F.col("total"), 1.645
    share = n / total
    lowest = (share + z * z / (2 * total) - z * F.sqrt(share * (1 - share) / total + z * z / (4 * total * total))) / (1 + z * z / total)
    return (n >= min_pages) & (share > ratio) & (lowest > ratio / 2)


def _near(a: Column, b: Column) -> Column:
    return likeness(a, b) >= NEAR


def _different_pages(pages: DataFrame, often: DataFrame) -> DataFrame:
    """``often`` (place, line, n, total) with near copies counted once in n and total."""
    sites = stored(often.groupBy("place").agg(
        F.collect_list("line").alias("lines"), F.collect_list(F.when(F.col("n") * 2 > F.col("total"), F.col("line"))).alias("common"),
        F.max("total").alias("size")), "sites-with-frequent-lines")
    held = join_groups(pages, sites, ["place"], "size").select(
        "place", "text", "common", F.array_intersect(F.transform(_lines(F.col("text")), _key), "lines").alias("held"))
    held = held.filter(F.size("held") > 0).select(
        "place", F.xxhash64("text").alias("page"), fingerprint(_without(F.col("text"), F.col("common"))).alias("print"), "held")
    held = stored(held.dropDuplicates(["place", "page"]).select("place", "page", "print", F.explode("held").alias("line")), "pages-with-frequent-lines")
    examples = stored(held.groupBy("place", "line").agg(
        F.array_distinct(F.array(*[F.min_by("print", F.xxhash64("page", F.lit(i))) for i in range(EXAMPLES)])).alias("examples"),
        F.count("*").alias("size")), "examples")
    apart = ~F.exists("examples", lambda example: _near(F.col("print"), example))
    others = join_groups(held, examples, ["place", "line"], "size").groupBy("place", "line").agg(
        F.count_if(apart).alias("others"), F.first("examples").alias("examples")
    )
    # Of examples that are near each other, the first counts.
    chosen = F.aggregate(
        "examples", F.array().cast("array<string>"),
        lambda kept, example: F.when(F.exists(kept, lambda k: _near(k, example)), kept).otherwise(F.array_append(kept, example)),
    )
    counted = others.select("place", "line", (F.col("others") + F.size(chosen)).alias("different"))
    return often.join(counted, ["place", "line"]).select(
        "place", "line", F.col("different").alias("n"), (F.col("total") - F.col("n") + F.col("different")).alias("total")
    )


def boilerplate_lines(pages: DataFrame, ratio: float, min_pages: int) -> DataFrame:
    """One row per site with boilerplate: ``place`` and ``lines``, the hashes of those lines.

    ``pages`` has place and text. A site has at most (lines per page / ratio) such lines.
    """
    pages = pages.filter(F.col("text").isNotNull())
    keys = pages.select("place", F.xxhash64("text").alias("page"), F.array_distinct(F.transform(_lines(F.col("text")), _key)).alias("keys"))
    totals = keys.select("place", "page").distinct().groupBy("place").agg(F.count("*").alias("total"))
    counts = keys.select("place", "page", F.explode("keys").alias("line")).distinct().groupBy("place", "line").agg(F.count("*").alias("n"))
    counts = counts.filter((F.col("n") >= min_pages) & (F.col("line") != _key(F.lit(""))))
    frequent = _is_frequent(ratio, min_pages)
    often = stored(counts.join(totals, "place").filter(frequent).select("place", "line", "n", "total"), "frequent-lines")
    return _different_pages(pages, often).filter(frequent).groupBy("place").agg(F.collect_list("line").alias("lines"))


def drop_boilerplate(documents: DataFrame, site: str = "source", ratio: float = 0.08, min_pages: int = 3) -> DataFrame:
    """``documents`` with the same columns and rows, without boilerplate lines in text.

    A line is boilerplate if more than ``ratio`` of the site's pages have it,
    at least ``min_pages``, and more than chance explains on a small site. Lines are compared without spaces around
    them. Copies of a page, edited ones too, count as one page, so a page that
    is merely copied keeps its lines. Blank lines stay, null texts stay null, and pages without
    a site form one site.
    """
    place = _place(documents[site])
    found = boilerplate_lines(documents.select(place.alias("place"), "text"), ratio, min_pages)
    sizes = documents.groupBy(place.alias("place")).agg(F.count("*").alias("size"))
    sites = stored(sizes.join(found, "place", "left"), "site-lines")
    # A row travels as one value, so that its columns may have any names.
    rows = join_groups(documents.select(F.struct(*documents.columns).alias("row"), place.alias("place")), sites, ["place"], "size")
    text = F.when(F.col("lines").isNull(), F.col("row.text")).otherwise(_without(F.col("row.text"), F.col("lines")))
    return rows.select(*[text.alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in documents.columns])
