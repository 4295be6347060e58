"""Streaming curation and bars over a folder of arriving candle files.

The current version of every key lives in the stream's state store (a
streaming aggregation with no watermark, so no key expires: restatements
may arrive weeks late). Each micro-batch adds its changed keys to the stored candle
table as a change set, and for the bar stream the buckets they touch are
rebuilt and added to the stored bar table. Progress and state are
checkpointed, and a change set is named after its micro-batch, so a replayed
micro-batch changes nothing and a restart resumes where the last committed
batch ended.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.operators import curation, incremental
from candela.sources import store
from candela.sources.files import finished
from candela.sources.market import CANDLE_SCHEMA

#: The state holds every key ever seen. It lies on the executors' disks, a micro-batch saves
#: only what it changed, and all tasks of an executor share one bounded cache.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state on disk; the session's settings are put back.
    A stream that already has a checkpoint stays with the kind of state it began with."""
    before = {key: spark.conf.get(key, None) for key in STATE_ON_DISK}
    try:
        for key, value in STATE_ON_DISK.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _source(spark: SparkSession, source_dir: str, files_per_batch: int) -> DataFrame:
    return (spark.readStream.schema(CANDLE_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch).parquet(source_dir))


def _versions_stream(rows: DataFrame) -> DataFrame:
    """Running current version and delivery count per key."""
    ordered = F.struct(F.col("ingested_at"), *[F.col(c) for c in curation.TIE_BREAK])
    return (
        rows.withColumn("pair", curation.normalise_pair("pair"))
        .groupBy(*curation.KEY)
        .agg(F.max(ordered).alias("v"), F.count(F.lit(1)).alias("versions"))
        .select(*curation.KEY, *[F.col(f"v.{c}").alias(c) for c in curation.VALUES],
                F.col("v.ingested_at").alias("ingested_at"), "versions")
    )


def run_latest_candles(spark: SparkSession, source_dir: str, table_dir: str,
                       checkpoint_dir: str, files_per_batch: int = 1):
    """Processes every file now in ``source_dir`` and stops; call again after
    new files land (or after a stop) to continue from the checkpoint."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        incremental.add_versions(batch, f"{table_dir}/versions", f"batch-{batch_id}")

    with _state_on_disk(spark):
        query = (_versions_stream(_source(spark, source_dir, files_per_batch))
                 .writeStream.outputMode("update").foreachBatch(sink)
                 .option("checkpointLocation", checkpoint_dir)
                 .trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def _curated(versions: DataFrame) -> DataFrame:
    # The stream's state counts all deliveries of a key so far.
    return incremental.curated_view(incremental.merged_versions(versions, F.max))


def curated_table(spark: SparkSession, table_dir: str) -> DataFrame:
    return _curated(incremental.stored_versions(spark, f"{table_dir}/versions"))


LATE_AFTER = "INTERVAL 25 HOURS"


def run_bar_stream(spark: SparkSession, source_dir: str, table_dir: str,
                   checkpoint_dir: str, files_per_batch: int = 1, width: str = "4 hours"):
    """Bars from on-time deliveries; rows arriving more than 25 hours after
    their open_time go to ``<table_dir>/late`` and never touch bars."""
    rows = _source(spark, source_dir, files_per_batch)
    late = F.col("ingested_at") > F.col("open_time") + F.expr(LATE_AFTER)
    versions_path = f"{table_dir}/versions"
    bars_path = f"{table_dir}/bars"

    def late_sink(batch: DataFrame, batch_id: int) -> None:
        store.add(batch, f"{table_dir}/late", f"batch-{batch_id}")

    def bar_sink(batch: DataFrame, batch_id: int) -> None:
        name = f"batch-{batch_id}"
        incremental.add_versions(batch, versions_path, name)
        versions = incremental.stored_versions(spark, versions_path)
        changed = spark.read.schema(versions.schema).parquet(*finished(spark, f"{versions_path}/{name}"))
        buckets = incremental.touched_buckets(changed, width)
        first, last = changed.agg(F.min("open_time"), F.max("open_time")).first()
        if first is None:
            return
        # Files are sorted by open_time, so this reads the batch's span of time only.
        span = F.expr(f"INTERVAL {width}")
        near = versions.filter(F.col("open_time").between(F.lit(first) - span, F.lit(last) + span))
        incremental.add_bars(incremental.rebuilt_bars(_curated(near), buckets, width), bars_path, name)

    late_q = (rows.filter(late).writeStream.foreachBatch(late_sink)
              .option("checkpointLocation", f"{checkpoint_dir}/late")
              .trigger(availableNow=True).start())
    with _state_on_disk(spark):
        bar_q = (_versions_stream(rows.filter(~late)).writeStream.outputMode("update")
                 .foreachBatch(bar_sink).option("checkpointLocation", f"{checkpoint_dir}/bars")
                 .trigger(availableNow=True).start())
    late_q.awaitTermination()
    bar_q.awaitTermination()
    return bar_q


def bar_table(spark: SparkSession, table_dir: str) -> DataFrame:
    return incremental.stored_bars(spark, f"{table_dir}/bars")


def late_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    return store.read(spark, f"{table_dir}/late", CANDLE_SCHEMA).drop("change")
