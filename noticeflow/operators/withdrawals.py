"""Notices that the feed stopped delivering.

Loading never deletes a notice, so one that its agency withdrew stays in the
table. It shows in the feed: a later run asked for its day and modality, and
the notice was no longer among the records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noticeflow.functions.dates import utc_date
from noticeflow.operators.merge import last_write_wins
from noticeflow.operators.profile import calendar_day
from noticeflow.schema import KEY
from noticeflow.sources import feed


def withdrawn_notices(pages: DataFrame, records: DataFrame) -> DataFrame:
    """One row per withdrawn notice: its publication day, when it was last
    delivered, and since when fetches that should have held it did not.

    `records` are the normalized records of the accepted runs of `pages`. Fetch
    dates are kept as one short list per modality and day, so notices meet one
    row each rather than every run that covered them.
    """
    verdicts = feed.page_verdicts(pages).where("accepted AND page = 1").select(
        "run_id", "modality_code", "window_start", "window_end", utc_date("fetched_at").alias("fetched")).checkpoint()
    day = lambda c: F.try_to_date(F.col(c), "yyyyMMdd")
    asked = verdicts.where(day("window_start") <= day("window_end")).select(
        F.col("modality_code").cast("long").alias("modality"), F.explode(F.sequence(day("window_start"), day("window_end"))).alias("day"), "fetched")
    covered = asked.groupBy("modality", "day").agg(F.collect_set("fetched").alias("fetches"))

    keyed = records.where(F.col(KEY).isNotNull())
    delivered = keyed.select(KEY, "run_id").distinct().join(verdicts.select("run_id", "fetched"), "run_id").groupBy(KEY).agg(
        F.max("fetched").alias("last_delivered"))
    winners = last_write_wins(keyed).select(KEY, F.col("modalidade_id").alias("modality"), calendar_day(F.col("data_publicacao_pncp")).alias("day"))
    since = F.array_min(F.filter("fetches", lambda d: d > F.col("last_delivered")))
    return (winners.join(covered, ["modality", "day"]).join(delivered, KEY)
            .select(KEY, "day", "last_delivered", since.alias("missing_since")).where(F.col("missing_since").isNotNull()))
