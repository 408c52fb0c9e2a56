"""The stored notice table as a sequence of immutable snapshots.

Without a table format there is no in-place merge. Each merge writes a new
snapshot directory next to the old ones and never over the snapshot being
read; Spark's commit protocol writes `_SUCCESS` last, so a reader that picks
the newest directory holding `_SUCCESS` never sees a half-written table.
Paths go through the Hadoop FileSystem API, so the store works on any
cluster file system.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noticeflow.schema import KEY, NOTICE_COLUMNS, NOTICE_SCHEMA

_PREFIX = "v"


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and work tables."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no shared work folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder every executor can reach")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared work root for one job's tables."""
    return f"{work_root(spark)}/noticeflow/{name}-{uuid.uuid4().hex[:12]}"


def committed_tables(spark: SparkSession, root: str) -> list[str]:
    """The completely written tables in a folder, by name; none if it doesn't exist."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return [f"{root}/{name}" for name in sorted(names) if fs.exists(done(f"{root}/{name}/_SUCCESS"))]


def file_sizes(spark: SparkSession, path: str) -> list[int]:
    """The bytes of each file below a folder."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files, sizes = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(folder, True), []
    while files.hasNext():
        sizes.append(files.next().getLen())
    return sizes


def read_notices(spark: SparkSession, path: str) -> DataFrame:
    """Read a notice table with the declared schema; `check_schema` compares it with the files."""
    df = spark.read.schema(NOTICE_SCHEMA).parquet(path)
    return df.select(*NOTICE_COLUMNS)


def check_schema(df: DataFrame) -> DataFrame:
    """Fail when df, read without a schema, lacks a declared column or has another
    column or type. The order of columns doesn't matter."""
    want = [(f.name, f.dataType.simpleString()) for f in NOTICE_SCHEMA.fields]
    got = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    if sorted(got) != sorted(want):
        missing = sorted(set(want) - set(got))
        extra = sorted(set(got) - set(want))
        raise ValueError(f"notice table schema mismatch; missing {missing}, unexpected {extra}")
    return df


class SnapshotStore:
    """Versioned snapshots of one table under a root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._Path(self.root).getFileSystem(conf)

    def _versions(self) -> list[tuple[int, str]]:
        root = self._Path(self.root)
        if not self._fs.exists(root):
            return []
        out = []
        for status in self._fs.listStatus(root):
            name = status.getPath().getName()
            if not status.isDirectory() or not name.startswith(_PREFIX):
                continue
            try:
                version = int(name[len(_PREFIX):].split("-")[0])
            except ValueError:
                continue
            out.append((version, f"{self.root}/{name}"))
        return sorted(out)

    def _committed(self, path: str) -> bool:
        return self._fs.exists(self._Path(path + "/_SUCCESS"))

    def latest_path(self) -> str | None:
        for _, path in reversed(self._versions()):
            if self._committed(path):
                return path
        return None

    def latest(self) -> DataFrame | None:
        path = self.latest_path()
        return None if path is None else read_notices(self.spark, path)

    def _next_path(self) -> str:
        versions = self._versions()
        version = versions[-1][0] + 1 if versions else 0
        return f"{self.root}/{_PREFIX}{version:010d}-{uuid.uuid4().hex[:8]}"

    def completed(self, step: str) -> bool:
        """Whether a completely written snapshot says that it completed `step`."""
        return any(path.endswith(f"-{step}") and self._committed(path) for _, path in self._versions())

    def commit_any(self, df: DataFrame, sort_by: str = "data_publicacao_pncp", completes: str | None = None) -> str:
        """Write df (any columns) as the next snapshot and return its path. The name of the snapshot
        ends with the step that it completes, so that both are there at once or not at all.

        Rows are sorted within files by publication time so Parquet min/max
        statistics let date filters skip row groups.
        """
        path = self._next_path() + (f"-{completes}" if completes else "")
        df.sortWithinPartitions(sort_by, KEY).write.parquet(path, compression="zstd")
        return path

    def commit(self, df: DataFrame, sort_by: str = "data_publicacao_pncp") -> str:
        """Write df, projected to the notice columns, as the next snapshot."""
        return self.commit_any(df.select(*NOTICE_COLUMNS), sort_by)


def key_violations(notices: DataFrame) -> DataFrame:
    """Control numbers, null as one value, held by more than one row."""
    return (
        notices.groupBy(KEY).agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
    )


def assert_mergeable(notices: DataFrame) -> None:
    """Stop a merge when the stored table holds a control number twice."""
    dupes = key_violations(notices.select(KEY)).limit(1).collect()
    if dupes:
        raise ValueError(f"stored table holds control number {dupes[0][KEY]!r} more than once")
