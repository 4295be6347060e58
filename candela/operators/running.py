"""Running totals along an order of the whole table, without one task that sees all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candela.session import job_dir
from candela.sources.files import write_table


def with_total_before(df: DataFrame, order: list[Column], name: str, value: Column | None = None) -> DataFrame:
    """Adds ``name``: the sum of ``value`` (1 if not given) over all rows that
    come before in ``order``, from 0.

    Rows are range-partitioned and stored together with their partition's
    number. Both the totals per partition and the running totals inside
    each come from those stored rows, so they always agree. Only the totals,
    one row per partition, are gathered and sent to all tasks. Rows that
    ``order`` ties are counted one after the other in any order.
    """
    value = F.lit(1) if value is None else value
    ranged = df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id())
    parts = write_table(ranged, job_dir(df.sparkSession, "ranged"))
    ahead = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        parts.groupBy("_part").agg(F.sum(value).alias("_sum"))
        .select("_part", F.coalesce(F.sum("_sum").over(ahead), F.lit(0)).alias("_offset"))
    )
    within = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        parts.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + F.coalesce(F.sum(value).over(within), F.lit(0)))
        .select(*df.columns, name)
    )
