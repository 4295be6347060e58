"""Incremental jobs: merging a batch of deliveries into the stored candle
table, and refreshing stored bars from new deliveries with resume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.operators import curation, incremental
from candela.sources.market import read_candles, table_path
from candela.session import job_dir
from candela.sources.files import finished, write_table

CUTOFF_LAG = "INTERVAL 7 DAYS"


def cutoff(candles: DataFrame):
    """Latest ingested_at minus seven days (a one-row aggregate)."""
    return candles.agg(F.max("ingested_at") - F.expr(CUTOFF_LAG)).first()[0]


def merge_batch(batch_rows: DataFrame, store_dir: str, batch_name: str) -> bool:
    """Adds one batch of deliveries to the stored candle table; a batch that is
    there already changes nothing. Returns whether it was added."""
    return incremental.add_versions(curation.current_versions(batch_rows), f"{store_dir}/versions", batch_name)


def merged_candles(spark: SparkSession, store_dir: str) -> DataFrame:
    """The curated candle table over all batches added so far."""
    return incremental.curated_view(incremental.merged_versions(incremental.stored_versions(spark, f"{store_dir}/versions")))


def candle_upsert_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Stored table from deliveries before the cutoff, then the later
    deliveries merged in as one batch; returns the curated table."""
    candles = read_candles(spark, table_path(folder, "candles"))
    cut = cutoff(candles)
    store_dir = job_dir(spark, "candle_upsert_merge")
    merge_batch(candles.filter(F.col("ingested_at") < F.lit(cut)), store_dir, "first")
    merge_batch(candles.filter(F.col("ingested_at") >= F.lit(cut)), store_dir, f"from-{cut:%Y%m%dT%H%M%S}")
    return merged_candles(spark, store_dir)


def build_bars(rows: DataFrame, store_dir: str) -> None:
    """Initial bar table from a set of deliveries."""
    from candela.operators.bars import four_hour_bars
    bars = four_hour_bars(curation.curated_candles(rows)).withColumn("complete", F.lit(True))
    incremental.add_bars(bars, f"{store_dir}/bars", "first")


def _rows_of_buckets(candles: DataFrame, buckets: DataFrame) -> DataFrame:
    """Every delivery, of any time, whose candle lies in one of ``buckets``."""
    keyed = buckets.select(F.col("venue").alias("_v"), F.col("pair").alias("_p"),
                           F.col("bar_start").alias("_b"))
    return (candles.withColumn("_npair", curation.normalise_pair("pair"))
            .withColumn("_bucket", F.window("open_time", "4 hours").start)
            .join(keyed, (F.col("venue") == F.col("_v")) & (F.col("_npair") == F.col("_p"))
                  & (F.col("_bucket") == F.col("_b")), "left_semi")
            .drop("_npair", "_bucket"))


def refresh_bars(spark: SparkSession, candles: DataFrame, store_dir: str, since,
                 max_chunks: int | None = None) -> int:
    """Applies deliveries from ``since`` on, one ingestion day at a time, and
    returns the number of days applied now.

    A day's buckets are rebuilt from every delivery there is, also those of later
    days. A day that has been applied is skipped, so a stopped refresh resumes
    where it ended; one that has received deliveries since is applied again.

    The raw feed is scanned once per run, not once per day: every delivery
    of every bucket that a pending day touches is extracted in one pass and
    stored, and each day then reads only that extract."""
    new = candles.filter(F.col("ingested_at") >= F.lit(since))
    # One row per ingestion day: a short list.
    days = new.groupBy(F.to_date("ingested_at").alias("day")).agg(F.count("*").alias("rows")).orderBy("day").collect()
    path = f"{store_dir}/bars"
    pending = [(r.day, f"{r.day}-{r.rows}") for r in days if not finished(spark, f"{path}/{r.day}-{r.rows}")][:max_chunks]
    if not pending:
        return 0
    of_day = lambda rows, some: rows.filter(F.to_date("ingested_at").isin(some))
    touched = incremental.touched_buckets(of_day(new, [day for day, _ in pending]))
    extract = write_table(_rows_of_buckets(candles, touched),
                          f"{job_dir(spark, 'bar_refresh_rows')}/rows",
                          cluster_by=["venue", "pair"], sort_by=["venue", "pair", "open_time"])
    for day, name in pending:
        buckets = incremental.touched_buckets(of_day(extract, [day]))
        curated = curation.curated_candles(_rows_of_buckets(extract, buckets))
        incremental.add_bars(incremental.rebuilt_bars(curated, buckets), path, name)
    return len(pending)


def resumable_bar_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Bars stored from deliveries before the cutoff, then refreshed from the
    later deliveries; returns the refreshed bar table."""
    candles = read_candles(spark, table_path(folder, "candles"))
    cut = cutoff(candles)
    store_dir = job_dir(spark, "resumable_bar_refresh")
    build_bars(candles.filter(F.col("ingested_at") < F.lit(cut)), store_dir)
    refresh_bars(spark, candles, store_dir, cut)
    return incremental.stored_bars(spark, f"{store_dir}/bars")
