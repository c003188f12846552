"""Intermediate results written to the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gridmix.session import job_folder

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below ``spark.checkpoint.dir`` and return the written table.

    Later steps read the files, so a lost executor costs a re-read and not the
    steps before. Every call writes a new folder. Spark deletes the shuffle files of
    the write as soon as it ends, so those of many steps don't pile up on local disks.
    """
    spark = df.sparkSession
    path = job_folder(spark, name)
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)
