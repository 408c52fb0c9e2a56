"""Ingest: landed pages -> accepted records -> normalized -> merged snapshot.

The job decodes the accepted pages once into a staged batch table in its
work folder (the lineage cut), then counts, quarantines, reduces and merges
from that table. The stored table is checked for duplicate keys before the
merge, and the result is written as a new snapshot, never over the table
being read.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noticeflow.operators.merge import last_write_wins, upsert
from noticeflow.plans.fetch import Ask, fetch
from noticeflow.schema import INGESTED_COLUMNS, KEY
from noticeflow.sources import feed
from noticeflow.sources.records import normalize, quarantine, type_suspect
from noticeflow.sources.store import SnapshotStore, assert_mergeable, read_notices

RECORD_META = ["run_id", "page", "pos", "window_start", "window_end", "modality_code", "fetched_at"]


def feed_records(pages: DataFrame, runs: DataFrame | None = None, with_json: bool = False,
                 verdicts: DataFrame | None = None) -> DataFrame:
    """Normalized records of accepted runs with their arrival metadata."""
    records = feed.page_records(pages, runs, verdicts=verdicts)
    keep = RECORD_META + (["record_json"] if with_json else [])
    return normalize(records, keep=keep)


def accepted_run_ids(pages: DataFrame) -> DataFrame:
    return feed.page_verdicts(pages).where("accepted").select("run_id").distinct()


def latest_accepted_run(pages: DataFrame) -> DataFrame:
    """The accepted run with the greatest run_id, as a one-row run table."""
    return accepted_run_ids(pages).agg(F.max("run_id").alias("run_id")).where(F.col("run_id").isNotNull())


def runs_fetched_by(pages: DataFrame, cutoff: datetime) -> DataFrame:
    """Runs whose earliest landed page was fetched at or before the cutoff."""
    return pages.groupBy("run_id").agg(F.min("fetched_at").alias("_first")).where(
        F.col("_first") <= F.lit(cutoff)).select("run_id")


def dry_run_counts(pages: DataFrame, runs: DataFrame | None = None) -> DataFrame:
    """What an ingest would read and normalize; nothing is written."""
    n = feed_records(pages, runs).agg(F.count(F.lit(1)).alias("n"))
    return n.select(
        F.col("n").cast("long").alias("raw_records_count"),
        F.col("n").cast("long").alias("transformed_records_count"),
        F.lit(None).cast("long").alias("processed_records_count"),
    )


@dataclass
class IngestResult:
    snapshot: str
    batch: str
    quarantine: str
    counts: DataFrame

    def table(self, spark: SparkSession) -> DataFrame:
        return read_notices(spark, self.snapshot)


def ingest(spark: SparkSession, pages: DataFrame, stored: DataFrame, work_dir: str,
           runs: DataFrame | None = None, skip_empty: bool = False) -> IngestResult:
    """Load accepted runs (all, or those in `runs`) into the stored table.

    Writes under work_dir: batch/ (decoded records), quarantine/ (wrong-typed
    values), snapshots/ (the merged table) and counts/ (one row). Returns the paths
    and the counts. Rows are counted on the written tables, from their file
    footers, so an empty batch or an empty stored table counts as 0.
    """
    batch_path = f"{work_dir}/batch"
    # The record text is kept only for records that may hold a wrong-typed
    # value (the quarantine's input), not as a second copy of the feed.
    decoded = feed_records(pages, runs, with_json=True)
    decoded = decoded.withColumn("record_json", F.when(type_suspect(), F.col("record_json")))
    decoded.write.parquet(batch_path)
    batch = spark.read.parquet(batch_path)
    processed = batch.count()

    quarantine_path = f"{work_dir}/quarantine"
    quarantine(batch).write.parquet(quarantine_path)

    store = SnapshotStore(spark, f"{work_dir}/snapshots")
    if processed == 0 and skip_empty:
        snapshot, winners_count = store.commit(stored), 0
    else:
        assert_mergeable(stored)
        records = batch.select(*RECORD_META[:3], *INGESTED_COLUMNS)
        snapshot = store.commit(upsert(stored, last_write_wins(records)))
        winners_count = batch.select(KEY).distinct().count()
    counts = spark.createDataFrame(
        [(processed, processed, processed, stored.count(), read_notices(spark, snapshot).count(), processed - winners_count)],
        "raw_records_count bigint, transformed_records_count bigint, processed_records_count bigint, "
        "stored_before bigint, stored_after bigint, collapsed bigint",
    )
    counts.coalesce(1).write.parquet(f"{work_dir}/counts")
    return IngestResult(snapshot, batch_path, quarantine_path, spark.read.parquet(f"{work_dir}/counts"))


def land_and_ingest(spark: SparkSession, runs: DataFrame, ask: Ask, stored: DataFrame, work_dir: str) -> IngestResult:
    """Fetch the runs into work_dir/landed, asking for each page once, then load from there.

    Called again with the same work_dir after a crash, it asks only for what hasn't landed."""
    return ingest(spark, fetch(spark, runs, ask, f"{work_dir}/landed"), stored, f"{work_dir}/load-{uuid.uuid4().hex[:8]}")
