"""Fetching the paged feed into a landing folder, so that no page is asked for twice.

All runs are fetched side by side, page by page: the answers of one round are landed
before they decide what is asked for next. The landed rounds are the log of the fetch. After
a crash, the same call goes on where the last landed round ended.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noticeflow.schema import PAGE_SCHEMA
from noticeflow.sources import feed
from noticeflow.sources.store import committed_tables

# Takes requests (run_id, page, window_start, window_end, modality_code) and gives a landed page row for each.
Ask = Callable[[DataFrame], DataFrame]
REQUEST = ["run_id", "page", "window_start", "window_end", "modality_code"]


def schedule(pages: DataFrame) -> DataFrame:
    """The runs of a page table, with what they asked for first."""
    first = F.min(F.struct("page", "fetched_at", *REQUEST[2:]))
    return pages.groupBy("run_id").agg(first.alias("first")).select("run_id", *[F.col(f"first.{c}").alias(c) for c in REQUEST[2:]])


def answer_from(pages: DataFrame) -> Ask:
    """A page table in place of the feed: the latest copy of each page, or status 404 for an absent one."""
    fields = [f.name for f in PAGE_SCHEMA.fields]

    def ask(requests: DataFrame) -> DataFrame:
        asked = requests.select(F.col("run_id").alias("_run"), F.col("page").alias("_page"), F.struct(*REQUEST).alias("_request"))
        numbers = [r.page for r in requests.select("page").distinct().collect()]  # one, or a few after a restart
        latest = pages.where(F.col("page").isin(numbers)).groupBy("run_id", "page").agg(
            F.max(F.struct("fetched_at", "http_status", "body", "window_start", "window_end", "modality_code")).alias("_row"))
        found = asked.join(latest, (F.col("_run") == F.col("run_id")) & (F.col("_page") == F.col("page")), "left")
        absent = F.col("_row").isNull()
        other = {"run_id": F.col("_run"), "page": F.col("_page"), "fetched_at": F.when(absent, F.current_timestamp()).otherwise(F.col("_row.fetched_at")),
                 "http_status": F.when(absent, 404).otherwise(F.col("_row.http_status")), "body": F.col("_row.body")}
        return found.select(*[other.get(c, F.when(absent, F.col(f"_request.{c}")).otherwise(F.col(f"_row.{c}"))).alias(c)
                              if c in REQUEST else other[c].alias(c) for c in fields])

    return ask


def _landed(spark: SparkSession, paths: list[str]) -> DataFrame:
    return spark.read.schema(PAGE_SCHEMA).parquet(*paths)


def fetch(spark: SparkSession, runs: DataFrame, ask: Ask, landing_dir: str) -> DataFrame:
    """Ask for the pages of each run (run_id, window, modality) from 1 to the one that ends it, and return all landed pages.

    A run goes on while a page has status 200, a readable body and pages left; an error ends it, and the
    rules for accepting runs then leave it out. Runs of landing_dir that were asked for before are continued or skipped."""
    done = committed_tables(spark, landing_dir)
    requests = runs.select("run_id", F.lit(1).alias("page"), *REQUEST[2:])
    new = done
    if done:
        requests = requests.join(_landed(spark, done).select("run_id").distinct(), "run_id", "left_anti")
    while True:
        if new:
            last = F.max_by(F.struct(*REQUEST[1:], "http_status", "body_state", "remaining"), "page").alias("last")
            later = feed.page_summary(_landed(spark, new)).groupBy("run_id").agg(last).select("run_id", "last.*").where(
                "http_status = 200 AND body_state = 'object' AND remaining > 0").withColumn("page", F.col("page") + 1)
            requests = requests.unionByName(later.select(*REQUEST)) if new is done else later.select(*REQUEST)
        requests = requests.checkpoint()
        if requests.isEmpty():
            break
        path = f"{landing_dir}/{len(done):06d}-{uuid.uuid4().hex[:8]}"
        ask(requests).write.parquet(path)
        done, new = [*done, path], [path]
    return _landed(spark, done) if done else spark.createDataFrame([], PAGE_SCHEMA)
