"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame

from candela.session import job_dir
from candela.sources.files import write_table


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written under ``spark.checkpoint.dir`` and read back.

    What follows starts from the stored files, so a lost executor repeats
    only the work since then. The shuffle files behind the written rows are of
    no more use, but stay on the executors' disks until the driver's JVM sees
    that nothing refers to them. It is asked to look at once, and again for what
    the first look has set free.
    """
    table = write_table(df, job_dir(df.sparkSession, name))
    for _ in range(2):
        df.sparkSession.sparkContext._jvm.System.gc()
        time.sleep(0.2)
    return table
