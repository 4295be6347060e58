"""Mixing sources to target weights under a curriculum that changes over time.

Each source has a weight schedule, a straight line from a start to an end
weight over the training run. Its integral sets how many words the source
gives in all, its running integral how many are due at any moment. Turning
that around gives each document a training position from 0 to 1, by which
the mix is range-sorted.

Only built-in functions run here. Running word counts come from range
partitions, so a source that holds most rows is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candela.llm.words import word_count
from candela.operators.running import with_total_before


def mixing_targets(sources: DataFrame, budget: float, repeats: float) -> DataFrame:
    """Adds ``target``, the words to take from each source.

    ``sources`` has one row per source with source_size and weight (above 0).
    Together they give ``budget`` times all words, shared by weight; a source
    stops at ``repeats`` times its size and the others share what is left. The
    common level (words per unit of weight) is the highest that any number of
    stopped sources, taken in the order in which they stop, leaves to the rest.
    """
    limit = F.col("source_size") * F.lit(float(repeats))
    stops = Window.orderBy(limit / F.col("weight"), "weight", "source")
    before, rest = stops.rowsBetween(Window.unboundedPreceding, -1), stops.rowsBetween(0, Window.unboundedFollowing)
    every = Window.partitionBy()
    left = F.sum("source_size").over(every) * F.lit(float(budget)) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    levels = sources.withColumn("_level", left / F.sum("weight").over(rest))
    return levels.withColumn("target", F.least(limit, F.max("_level").over(every) * F.col("weight"))).drop("_level")


def cycled_weights(sizes: DataFrame, cycle: tuple[float, ...] = (3, 1, 2)) -> DataFrame:
    """Adds weight and schedule: sources in code point order, null last, take
    the weights of ``cycle`` in turn. Every other source fades from 1.5 to 0.5
    times its weight, the ones between grow from 0.5 to 1.5 times."""
    rank = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in cycle]), (rank % len(cycle) + 1).cast("int"))
    early = F.when(rank % 2 == 0, 1.5).otherwise(0.5)
    return sizes.withColumns({"weight": weight, "start_weight": weight * early, "end_weight": weight * (2 - early)})


def _moment(share: Column) -> Column:
    """When a source whose weight runs from start to end has given ``share`` of its words."""
    a, b = F.col("start_weight"), F.col("end_weight")
    return share * (a + b) / (a + F.sqrt(a * a + (b * b - a * a) * share))


def curriculum(documents: DataFrame, budget: float = 1.5, repeats: int = 2, cycle: tuple[float, ...] = (3, 1, 2)) -> DataFrame:
    """Training positions of all documents.

    ``documents`` has doc_id, source and text. Returns doc_id, source, size
    (words), copies (rows that share the first three), source_size, target and
    ``positions``: an array with one moment from 0 to 1 for each time the
    document is taken, up to ``repeats``. A source's documents stand in an
    order given by hashes of their ids, and the first ones make up the target;
    a document is taken if its middle word is. Null texts have no words and are
    taken like empty ones; null is a source of its own. Reruns give the same.
    """
    rows = documents.select("doc_id", "source", word_count(F.col("text")).alias("size")).groupBy("doc_id", "source", "size").agg(F.count("*").alias("copies"))
    order = [F.col("source"), F.xxhash64("doc_id"), F.col("doc_id"), F.col("size")]
    words = F.col("size") * F.col("copies")
    placed = with_total_before(rows, order, "ahead", words)
    # One row per source from here to the join.
    sizes = placed.groupBy("source").agg(F.sum(words).alias("source_size"), F.min("ahead").alias("first"))
    sources = mixing_targets(cycled_weights(sizes, cycle), budget, repeats).withColumnRenamed("source", "_source")
    middle = F.col("ahead") - F.col("first") + words / 2
    taken = F.filter(F.transform(F.sequence(F.lit(0), F.lit(repeats - 1)), lambda turn: middle + turn * F.col("source_size")), lambda at: at < F.col("target"))
    return placed.join(sources, F.col("source").eqNullSafe(F.col("_source"))).select(
        "doc_id", "source", "size", "copies", "source_size", "target",
        F.transform(taken, lambda at: _moment(at / F.col("target"))).alias("positions"),
    )


def in_training_order(documents: DataFrame, **settings) -> DataFrame:
    """The mix itself: ``documents`` with the same columns, each row as often
    as it is taken, range-sorted by training position."""
    plan = curriculum(documents, **settings).select("doc_id", "source", "size", F.explode("positions").alias("at"))
    same = (
        documents["doc_id"].eqNullSafe(plan["doc_id"]) & documents["source"].eqNullSafe(plan["source"])
        & (word_count(documents["text"]) == plan["size"])
    )
    return documents.join(plan, same).orderBy(plan["at"], plan["doc_id"]).select(*[documents[c] for c in documents.columns])
