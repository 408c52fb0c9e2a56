"""Comparing any two fetch days without reading the feed again.

Each fetch day keeps one theta sketch of the notices that its runs delivered. Sketches
can be merged and subtracted, so they also answer what one day has and another lacks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noticeflow.functions.dates import utc_date
from noticeflow.schema import KEY

# 2^14 hashes in a sketch at most (128 KB): a standard error of 0.8 % of the notices of two days together.
SKETCH_BITS = 14


def day_sketches(pages: DataFrame, records: DataFrame) -> DataFrame:
    """day, sketch: the control numbers in the records of accepted runs, by the UTC date of each run's first page.

    Days without any are left out; repeated rows and records change nothing."""
    days = pages.groupBy("run_id").agg(F.min("fetched_at").alias("first")).select("run_id", utc_date("first").alias("day"))
    keys = records.where(F.col(KEY).isNotNull()).select("run_id", KEY).distinct()
    return keys.join(days, "run_id").groupBy("day").agg(F.theta_sketch_agg(KEY, SKETCH_BITS).alias("sketch"))


def compare_days(sketches: DataFrame) -> DataFrame:
    """Estimates for each pair of days, the earlier one first. There are as many rows as pairs of days, however large the feed."""
    size = lambda sketch: F.greatest(F.lit(0.0), F.theta_sketch_estimate(sketch).cast("double"))
    earlier, later = sketches.toDF("earlier", "a"), sketches.toDF("later", "b")
    return earlier.join(later, F.col("earlier") < F.col("later")).select(
        "earlier", "later", size(F.col("a")).alias("total_earlier"), size(F.col("b")).alias("total_later"),
        size(F.theta_difference("b", "a")).alias("new"), size(F.theta_difference("a", "b")).alias("gone"))
