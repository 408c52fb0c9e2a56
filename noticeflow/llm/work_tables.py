"""Intermediate tables of one job, in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from noticeflow.sources.store import new_work_dir


class WorkTables:
    """Tables that a job writes to cut its lineage, and deletes once later tables stand in for them."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.root = spark, new_work_dir(spark, name)
        self._made: list[str] = []

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Write df and read it back."""
        path = f"{self.root}/{name}"
        self._made.append(path)
        df.write.parquet(path)
        return self.spark.read.parquet(path)

    def keep_only(self, *names: str) -> None:
        """Delete all tables written so far but the named ones, and with them the shuffle files behind all of them."""
        jvm, conf = self.spark.sparkContext._jvm, self.spark.sparkContext._jsc.hadoopConfiguration()
        kept = {f"{self.root}/{name}" for name in names}
        for made in self._made:
            if made not in kept:
                path = jvm.org.apache.hadoop.fs.Path(made)
                path.getFileSystem(conf).delete(path, True)
        self._made = [made for made in self._made if made in kept]
        jvm.System.gc()  # Spark removes shuffle files when their plans are collected
