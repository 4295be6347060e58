"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and returns the documents it keeps,
with the same columns; the last returns the packing plan. ``run`` applies
them one after the other and stores what each returns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.llm.mixing import in_training_order
from candela.llm.near_duplicates import near_duplicates
from candela.llm.packing import pack
from candela.llm.quality import quality_score, train
from candela.llm.queries import SPECIAL_TOKENS, held_out
from candela.llm.site_lines import drop_boilerplate
from candela.llm.stored import stored
from candela.llm.tables import table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the line field finds more likely bad than good."""
    model = train(docs, table(spark, folder, "labels").filter(~held_out(F.col("doc_id"))))
    return docs.filter(quality_score(F.col("text"), model) >= 0.5)


def drop_site_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops lines that a source repeats over many documents; the documents stay."""
    return drop_boilerplate(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the first document of each group of near duplicates. Rows without
    doc_id can't be told apart from others and stay; rows that repeat a kept
    doc_id stay too."""
    dropped = near_duplicates(docs).filter("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes each source's share, with repeats, in training order."""
    return in_training_order(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places the tokens of all documents in sequences of 2048."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), SPECIAL_TOKENS)


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_site_lines),
    ("near duplicates", keep_one_of_each),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packing plan of the folder's documents after all stages."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
