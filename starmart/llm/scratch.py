"""Intermediate tables in the folder that a cluster's machines share."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.keys import ensure_checkpoint_dir


class Scratch:
    """Writes intermediate tables below the session's checkpoint folder and reads them back.

    A stored table cuts the lineage: a lost executor costs the tasks that read it, not the work
    before it, and every reader sees the same rows.  ``drop`` removes a table that this object
    wrote and nobody needs any more.
    """

    def __init__(self, spark: SparkSession, label: str) -> None:
        self._spark = spark
        self._root = f"{ensure_checkpoint_dir(spark)}/{label}-{uuid4().hex}"
        self._made: dict[int, str] = {}

    def store(self, df: DataFrame) -> DataFrame:
        path = f"{self._root}/{uuid4().hex}"
        df.write.parquet(path)
        stored = self._spark.read.schema(df.schema).parquet(path)
        self._made[id(stored)] = path
        return stored

    def drop(self, stored: DataFrame) -> None:
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self._made.pop(id(stored)))
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)
