"""Intermediate tables of long jobs, and code that travels with tasks.

Jobs of several steps write their intermediate tables to the cluster's shared
folder (``spark.checkpoint.dir``). That cuts lineage and survives lost
executors: a later step rereads a finished table instead of repeating the work.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from tablescope.session import shared_dir


def ship(module_name: str) -> None:
    """Send a module's functions with the tasks, so executors need not have this library installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to a new folder of the shared space and read back."""
    path = shared_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Renewed:
    """A table that a job rewrites again and again: each version is a new folder, and the one before is deleted."""

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark, self.folder, self.version = spark, shared_dir(spark, purpose), 0

    def write(self, df: DataFrame) -> DataFrame:
        """``df``, which may read the version before, written as the newest version and read back."""
        self.version += 1
        df.write.parquet(f"{self.folder}/{self.version}")
        if self.version > 1:
            before = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{self.version - 1}")
            before.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()).delete(before, True)
        return self.spark.read.schema(df.schema).parquet(f"{self.folder}/{self.version}")
