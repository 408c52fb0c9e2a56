"""Classification runs over recorded model outcomes.

Outcomes are written once to the job's work folder and every later step
(label patch, counts) reads that table, so each row's model outcome is read
exactly once even if Spark re-executes a stage.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noticeflow.operators.classify import classify_counts, classify_outcomes, settle_outcomes
from noticeflow.operators.merge import label_patch
from noticeflow.schema import KEY, LABEL
from noticeflow.sources.store import SnapshotStore, read_notices


@dataclass
class ClassifyResult:
    outcomes: str
    snapshot: str

    def outcome_table(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.outcomes)

    def counts(self, spark: SparkSession) -> DataFrame:
        return classify_counts(self.outcome_table(spark))


def classify(spark: SparkSession, notices: DataFrame, pending: DataFrame, replies: DataFrame,
             work_dir: str) -> ClassifyResult:
    """Label `pending` rows from their earliest recorded call, save the
    outcomes, and write the table with the new labels patched in."""
    path = f"{work_dir}/outcomes"
    classify_outcomes(pending, replies).write.parquet(path)
    outcomes = spark.read.parquet(path)
    labels = outcomes.where(F.col("outcome") == "labelled").select(KEY, LABEL)
    snapshot = SnapshotStore(spark, f"{work_dir}/snapshots").commit(label_patch(notices, labels))
    return ClassifyResult(path, snapshot)


def classify_until_done(spark: SparkSession, notices: DataFrame, pending: DataFrame,
                        replies: DataFrame, work_dir: str) -> tuple[str, list[str]]:
    """Repeat runs until no pending row has an unused call; run r uses each
    still-pending row's r-th call. Writes the table after every run that
    settles a row and returns the saved outcome table and the snapshot paths, in run order."""
    path = f"{work_dir}/outcomes"
    settle_outcomes(pending, replies).write.parquet(path)
    outcomes = spark.read.parquet(path)
    settling = sorted(r[0] for r in outcomes.where("settled").select("calls_used").distinct().collect())
    store = SnapshotStore(spark, f"{work_dir}/snapshots")
    snapshots = []
    for r in settling:
        settled = outcomes.where(F.col("settled") & (F.col("calls_used") <= r)).select(KEY, LABEL)
        snapshots.append(store.commit(label_patch(notices, settled)))
    return path, snapshots


def table(spark: SparkSession, snapshot: str) -> DataFrame:
    return read_notices(spark, snapshot)
