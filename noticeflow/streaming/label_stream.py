"""Streamed label patch: model replies arrive as a stream and label pending
notices on their earliest successful call, even when that call arrives late.

State is one row per key: the order (called_at, call_id) and resolved label
of the best successful call seen so far. Each micro-batch folds its calls in
with a min-by-order merge, which is commutative and idempotent, then writes
the notice table with labels patched into the rows that were pending.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noticeflow.operators.classify import best_success
from noticeflow.operators.merge import label_patch
from noticeflow.schema import KEY, LABEL, REPLY_SCHEMA
from noticeflow.sources.store import SnapshotStore
from noticeflow.streaming.backlog import read_landing

LANDED_REPLY_SCHEMA = REPLY_SCHEMA.add("call_day", "string")


def land_replies(replies: DataFrame, landing_dir: str) -> None:
    """Write replies as a landing folder, one folder per call day."""
    (replies.withColumn("call_day", F.date_format("called_at", "yyyy-MM-dd"))
     .sortWithinPartitions("call_day", "called_at").write.partitionBy("call_day").parquet(landing_dir))


def stream_label_patch(spark: SparkSession, landing_dir: str, notices: DataFrame, state_dir: str,
                       max_files_per_trigger: int | None = None) -> SnapshotStore:
    best = SnapshotStore(spark, f"{state_dir}/best_calls")
    table = SnapshotStore(spark, f"{state_dir}/table")
    if table.latest_path() is None:
        table.commit(notices)  # what there is before any reply
    pending = notices.where(F.col(LABEL).isNull() & F.col("objeto_compra").isNotNull()).select(KEY)

    def on_batch(calls: DataFrame, batch_id: int) -> None:
        new = best_success(calls)
        prev_path = best.latest_path()
        merged = new if prev_path is None else spark.read.parquet(prev_path).unionByName(new)
        folded = merged.groupBy(KEY).agg(F.min_by(LABEL, "call_order").alias(LABEL),
                                         F.min("call_order").alias("call_order"))
        path = best.commit_any(folded, sort_by=KEY)
        labels = spark.read.parquet(path).select(KEY, LABEL)
        eligible = labels.join(pending.withColumnRenamed(KEY, "_pk"), F.col(KEY).eqNullSafe(F.col("_pk")), "left_semi")
        table.commit(label_patch(notices, eligible))

    q = (
        read_landing(spark, LANDED_REPLY_SCHEMA, landing_dir, max_files_per_trigger).writeStream
        .foreachBatch(on_batch)
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return table
