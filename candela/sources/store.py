"""Tables that grow by change sets.

Each batch of changes is written once, to files of its own, and changes no
file that is there already. A batch counts once its write is complete: what a
stopped run left behind is never read, and a batch that is applied again finds
itself done. Rows carry the number of their change set in ``change``, so that a
reader can tell a key's newest row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candela.sources.files import finished, write_part


def add(changes: DataFrame, path: str, name: str, sort_by: Sequence[str] = ()) -> bool:
    """Writes change set ``name`` of the table at ``path``; False if it is complete already."""
    spark = changes.sparkSession
    if finished(spark, f"{path}/{name}"):
        return False
    number = F.lit(len(finished(spark, f"{path}/*"))).cast("long")
    write_part(changes.withColumn("change", number), f"{path}/{name}", sort_by=sort_by)
    return True


def read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows of all complete change sets, with ``change``."""
    whole = T.StructType([*schema.fields, T.StructField("change", T.LongType())])
    parts = finished(spark, f"{path}/*")
    return spark.read.schema(whole).parquet(*parts) if parts else spark.createDataFrame([], whole)


def newest(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Each key's row from its last change set."""
    others = [F.col(c) for c in rows.columns if c not in keys]
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*others), "change").alias("row")).select(*keys, "row.*")
