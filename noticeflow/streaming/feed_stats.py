"""Running feed statistics over streamed pages: distinct notices per
publication day and each notice's first delivery.

Both write running figures per micro-batch under the batch id (rewritten on
replay), holding only a run's distinct (day, key) pairs or its keys. The result
folds these figures, as every run was last judged (see RunAssembler), so the
records themselves are not read again. Only records of
accepted runs count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noticeflow.functions.text import first_day
from noticeflow.schema import KEY
from noticeflow.streaming.feed_stream import RunAssembler, read_landed_stream


def _run(spark: SparkSession, landing_dir: str, state_dir: str, emit,
         max_files_per_trigger: int | None) -> RunAssembler:
    assembler = RunAssembler(spark, state_dir)

    def on_batch(pages: DataFrame, batch_id: int) -> None:
        if pages.isEmpty():
            return
        records, _ = assembler.add(pages, batch_id)
        emit(records, batch_id)

    q = (
        read_landed_stream(spark, landing_dir, max_files_per_trigger).writeStream
        .foreachBatch(on_batch)
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return assembler


def day_counts(spark: SparkSession, landing_dir: str, state_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Distinct non-null keys per publication day over all accepted runs."""
    pairs_dir = f"{state_dir}/day_keys"

    def emit(records: DataFrame, batch_id: int) -> None:
        (records.where(F.col(KEY).isNotNull() & F.col("data_publicacao_pncp").isNotNull())
         .select("run_id", first_day(F.col("data_publicacao_pncp")).alias("day"), KEY).distinct()
         .write.mode("overwrite").parquet(f"{pairs_dir}/batch_id={batch_id}"))

    pairs = _run(spark, landing_dir, state_dir, emit, max_files_per_trigger).current_records(path=pairs_dir)
    return (pairs.groupBy("day").agg(F.count_distinct(KEY).cast("long").alias("notices")))


def first_seen(spark: SparkSession, landing_dir: str, state_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per key: first accepted run holding it, earliest fetch of a page of that
    run holding it, and the number of accepted runs holding it."""
    seen_dir = f"{state_dir}/key_runs"

    def emit(records: DataFrame, batch_id: int) -> None:
        (records.where(F.col(KEY).isNotNull()).groupBy(KEY, "run_id").agg(F.min("fetched_at").alias("at"))
         .write.mode("overwrite").parquet(f"{seen_dir}/batch_id={batch_id}"))

    per_run = _run(spark, landing_dir, state_dir, emit, max_files_per_trigger).current_records(path=seen_dir)
    return per_run.groupBy(KEY).agg(
        F.min("run_id").alias("first_run_id"),
        F.min_by("at", "run_id").alias("first_fetched_at"),
        F.count(F.lit(1)).cast("long").alias("runs"),
    )
