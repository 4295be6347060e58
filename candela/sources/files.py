"""CSV scans and table writes."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_csv(spark: SparkSession, path: str, schema: T.StructType, out: str) -> tuple[DataFrame, DataFrame]:
    """A headed CSV read with an explicit schema: (its rows, its broken rows).

    A row is broken if it has too many or too few cells or one of another type;
    ``record`` holds its text. The text is parsed once, into a table at ``out``
    that both results read: Spark checks only the cells that a scan asks for, so
    which rows are broken would otherwise depend on the columns used later.
    """
    whole = T.StructType([*schema.fields, T.StructField("record", T.StringType())])
    parsed = spark.read.csv(path, header=True, schema=whole, mode="PERMISSIVE", columnNameOfCorruptRecord="record")
    rows = write_table(parsed, out)
    return rows.filter("record IS NULL").drop("record"), rows.filter("record IS NOT NULL")


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    cluster_by: Sequence[str] = (),
    sort_by: Sequence[str] = (),
) -> DataFrame:
    """Write ``df`` as Parquet and return the table read back from ``path``.

    ``cluster_by`` hash-partitions the rows before the write so that each
    task writes whole groups; ``sort_by`` orders rows inside each file so
    row-group statistics prune range reads. Reading the written table back
    cuts the lineage, so later stages restart from the stored files instead
    of recomputing the whole plan after a lost executor.
    """
    out = df
    if cluster_by:
        out = out.repartition(*cluster_by)
    if sort_by:
        out = out.sortWithinPartitions(*sort_by)
    writer = out.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    spark = df.sparkSession
    stored = spark.read.schema(df.schema).parquet(path)
    return stored.select(*df.columns)


def finished(spark: SparkSession, path: str) -> list[str]:
    """The folders inside ``path`` whose write was completed, in order of their names."""
    marks = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/*/_SUCCESS")
    found = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks) or []
    return sorted(str(f.getPath().getParent()) for f in found)


def write_part(df: DataFrame, path: str, **layout) -> DataFrame:
    """Writes ``df`` to a new folder inside ``path``; ``finished`` lists it once it is complete."""
    return write_table(df, f"{path}/{uuid.uuid4().hex}", **layout)


def write_once(df: DataFrame, path: str, **layout) -> DataFrame:
    """The table that an earlier run completed inside ``path``, or else ``df``, written there.

    What a stopped run left incomplete is neither read nor removed.
    """
    done = finished(df.sparkSession, path)
    if done:
        return df.sparkSession.read.schema(df.schema).parquet(done[0]).select(*df.columns)
    return write_part(df, path, **layout)
