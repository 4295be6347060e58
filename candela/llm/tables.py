"""The corpus tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.sources.market import table_path


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of ``folder``: documents (doc_id, text, lang, source,
    n_chars), labels (doc_id, quality, toxic), embeddings (vec_id, embedding,
    label) or pages (page_id, url, html)."""
    return spark.read.parquet(table_path(folder, name))


def keyed_texts(documents: DataFrame) -> DataFrame:
    """doc_id as long and text as string, whatever else ``documents`` has.

    Columns that have the right type already are passed on untouched: Spark
    shares a shuffle between two joins only if both read the very same columns.
    """
    types = dict(documents.dtypes)
    wanted = {"doc_id": "bigint", "text": "string"}
    return documents.select(*[F.col(c) if types[c] == kind else F.col(c).cast(kind).alias(c) for c, kind in wanted.items()])
