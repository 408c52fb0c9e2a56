"""The daily run: ingest, alerts, comparison and classification on one clock."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noticeflow.functions.dates import date_bounds
from noticeflow.operators import alerts as A
from noticeflow.operators import classify as C
from noticeflow.operators import keysets as K
from noticeflow.plans import classification as CL
from noticeflow.plans import ingest as I
from noticeflow.sources import feed


def exact_window_runs(pages: DataFrame, start: str, end: str, modality: int) -> DataFrame:
    return feed.counted_windows(pages).where(
        (F.col("window_start") == start) & (F.col("window_end") == end) & (F.col("modality_code") == modality)
    ).select("run_id").distinct()


def _finished(report: DataFrame) -> DataFrame:
    """A one-row report, computed now."""
    return report.sparkSession.createDataFrame(report.collect(), report.schema)


def run_daily(spark: SparkSession, pages: DataFrame, notices: DataFrame, replies: DataFrame, work_dir: str,
              as_of: datetime, modality: int = 1, days: int = 7, limit: int = 50,
              day_zone: str = "UTC") -> DataFrame:
    bounds = date_bounds(as_of, days, day_zone)
    start, end, today, yesterday = bounds.period_start, bounds.period_end, bounds.today, bounds.yesterday

    ingested = I.ingest(spark, pages, notices, f"{work_dir}/ingest",
                        exact_window_runs(pages, start, end, modality))
    table = ingested.table(spark)

    # Each report is finished before the next step begins; a failing one stops the rest.
    alerts = _finished(A.alert_count(A.nested_project(A.deadline_window(table, bounds.alert_from, bounds.alert_to))))
    comparison = _finished(K.comparison_counts(K.key_flags(table, today, yesterday)))
    batch = C.pending_batch(table, limit).select("objeto_compra", C.KEY)
    classified = CL.classify(spark, table, batch, replies, f"{work_dir}/classify")
    counts = classified.counts(spark)

    # Five one-row results side by side; each gets the same constant key.
    one = F.lit(1).alias("_one")
    parts = [
        ingested.counts.select(one, "raw_records_count", "transformed_records_count", "processed_records_count"),
        alerts.select(one, "total_alertas"),
        comparison.select(one, "*"),
        counts.select(one, "*"),
    ]
    row = parts[0]
    for p in parts[1:]:
        row = row.join(F.broadcast(p), "_one")
    return row.select(F.lit(start).alias("period_start"), F.lit(end).alias("period_end"),
                      *[c for c in row.columns if c != "_one"])
