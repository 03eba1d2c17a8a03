"""Cutting a job's lineage through the shared folder, and bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from creditlens.session import ensure_checkpoint_dir, fresh_dir

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the cluster's shared checkpoint folder.

    Later passes read the kept rows, in the same partitions and order, also
    after executors are lost.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def scratch_table(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """``df`` written as Parquet to a new folder beside the checkpoints, which goes at the end.

    Takes less room than ``saved`` for large tables that are soon done with.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    df.write.parquet(path)
    try:
        yield spark.read.parquet(path)
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def bound_batches(spark: SparkSession, size: str = "16m") -> None:
    """Hand texts to Python workers in batches of at most about ``size``."""
    spark.conf.set(BATCH_BYTES, size)
