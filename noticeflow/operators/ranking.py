"""Gap-free ranks over a total order without funnelling rows into one task.

A window with orderBy and no partitionBy moves every row to one partition.
Instead rows are range-partitioned on the order, sorted within each range, and
numbered locally; a tiny per-partition count table (one row per partition)
turns local numbers into global ranks. monotonically_increasing_id encodes
the partition index in its upper bits and the position inside the partition
in its lower 33 bits, which is exactly the local numbering needed.

Range bounds come from sampling, so two evaluations of the partitioned rows
could disagree; the numbered rows are therefore checkpointed (a reliable
checkpoint in the shared checkpoint folder) and both the counts and the final
ranks read that one materialization.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOCAL_BITS = 33


def ordered_rank(df: DataFrame, order: list[Column], name: str, partitions: int | None = None) -> DataFrame:
    """df with `name`, 1..n in the given total order. The order must be total
    (add a unique tie-break) for the ranks to be deterministic."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_ = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_pid", F.shiftright(F.col("_mid"), _LOCAL_BITS))
        .withColumn("_local", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
        .checkpoint(eager=True)
    )
    # One row per partition; the running sum over it is tiny.
    sizes = sorted_.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    return (
        sorted_.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.coalesce(F.col("_off"), F.lit(0)) + F.col("_local") + 1).cast("long"))
        .drop("_mid", "_pid", "_local", "_off")
    )


def top_ranked(df: DataFrame, order: list[Column], name: str, k: int) -> DataFrame:
    """The first k rows in the order, ranked 1..k. The limit is the feature
    (a top-k report); Spark runs it as a distributed TakeOrderedAndProject."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))
