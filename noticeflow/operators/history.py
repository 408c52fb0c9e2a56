"""Audits of the feed's history: versions, late records, redundancy, first
sightings and null-key collapse.

Sequence questions ("did this record change the notice?") need each key's
records in arrival order. They are answered in two levels so a hot key (the
null key gathers every blank control number) is never one task: first within
(key, run_id), where a run's share of one key is bounded by the run's size,
then across runs on one summary row per (key, run_id).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from noticeflow.functions.text import first_day
from noticeflow.schema import INGESTED_COLUMNS, KEY

_STATE = "_state"


def _with_state(normalized: DataFrame) -> DataFrame:
    return normalized.withColumn(_STATE, F.struct(*INGESTED_COLUMNS))


def _change_flags(normalized: DataFrame) -> DataFrame:
    """Each record with `_prev`, the state of the key's previous arrival
    across the whole feed (null for the key's first record), and `_first`.

    Level 1 orders within (key, run_id); level 2 carries each run's last state
    to the next run of the same key over one row per (key, run_id).
    """
    rec = _with_state(normalized)
    in_run = Window.partitionBy(KEY, "run_id").orderBy("page", "pos")
    rec = rec.withColumn("_prev_in_run", F.lag(_STATE).over(in_run)).withColumn(
        "_is_run_head", F.row_number().over(in_run) == 1)
    order = F.struct("page", "pos")
    runs = rec.groupBy(KEY, "run_id").agg(F.max_by(_STATE, order).alias("_run_last"))
    across = Window.partitionBy(KEY).orderBy("run_id")
    runs = runs.select(F.col(KEY).alias("_k2"), F.col("run_id").alias("_r2"),
                       F.lag("_run_last").over(across).alias("_prev_run_last"))
    rec = rec.join(runs, F.col(KEY).eqNullSafe(F.col("_k2")) & (F.col("run_id") == F.col("_r2"))).drop("_k2", "_r2")
    return rec.withColumn(
        "_prev", F.when(F.col("_is_run_head"), F.col("_prev_run_last")).otherwise(F.col("_prev_in_run"))
    ).withColumn("_first", F.col("_is_run_head") & F.col("_prev_run_last").isNull())


def notice_versions(normalized: DataFrame) -> DataFrame:
    """One row per distinct consecutive version of each key's records."""
    flags = _change_flags(normalized).withColumn(
        "_starts", F.col("_first") | ~F.col("_prev").eqNullSafe(F.col(_STATE)))
    # Version numbers: running count of version starts per key, computed in
    # the same two levels (starts per run, then a running sum over runs).
    in_run = Window.partitionBy(KEY, "run_id").orderBy("page", "pos").rowsBetween(Window.unboundedPreceding, 0)
    flags = flags.withColumn("_local_v", F.sum(F.col("_starts").cast("int")).over(in_run))
    per_run = flags.groupBy(KEY, "run_id").agg(F.sum(F.col("_starts").cast("int")).alias("_n_starts"))
    across = Window.partitionBy(KEY).orderBy("run_id").rowsBetween(Window.unboundedPreceding, -1)
    per_run = per_run.select(F.col(KEY).alias("_k2"), F.col("run_id").alias("_r2"),
                             F.coalesce(F.sum("_n_starts").over(across), F.lit(0)).alias("_base"))
    flags = flags.join(per_run, F.col(KEY).eqNullSafe(F.col("_k2")) & (F.col("run_id") == F.col("_r2"))) \
        .drop("_k2", "_r2")
    flags = flags.withColumn("version", (F.col("_base") + F.col("_local_v")).cast("int"))
    return flags.groupBy(KEY, "version").agg(
        F.min("run_id").alias("first_run_id"),
        F.max("run_id").alias("last_run_id"),
        F.count(F.lit(1)).cast("long").alias("arrivals"),
        F.first("valor_total_estimado").alias("valor_total_estimado"),
        F.first("situacao_compra_id").alias("situacao_compra_id"),
        F.first("data_encerramento_proposta").alias("data_encerramento_proposta"),
    )


def feed_redundancy(normalized: DataFrame, stored: DataFrame) -> DataFrame:
    """Per run: records, and how many were new keys, unchanged repeats or
    revisions of the key's previous state (earlier record or stored row)."""
    flags = _change_flags(normalized)
    # Only the first record of a key needs the stored row. The others get a join
    # key of their own, so the records of a frequent key don't meet in one task.
    nothing = "\u0000"
    own = F.concat_ws(nothing, F.lit(""), "run_id", "page", "pos")
    st = stored.select(F.coalesce(KEY, F.lit(nothing)).alias("_jk"), F.col(KEY).alias("_sk"), F.struct(*INGESTED_COLUMNS).alias("_stored"))
    flags = flags.withColumn("_jk", F.when(F.col("_first"), F.coalesce(KEY, F.lit(nothing))).otherwise(own)).join(st, "_jk", "left")
    prev = F.when(F.col("_first"), F.col("_stored")).otherwise(F.col("_prev"))
    known = ~F.col("_first") | F.col("_sk").isNotNull() | (F.col(KEY).isNull() & F.col("_stored").isNotNull())
    kind = (
        F.when(~known, F.lit("new"))
        .when(prev.eqNullSafe(F.col(_STATE)), F.lit("same"))
        .otherwise(F.lit("revised"))
    )
    return flags.withColumn("_kind", kind).groupBy("run_id").agg(
        F.count(F.lit(1)).cast("long").alias("records"),
        F.count_if(F.col("_kind") == "new").cast("long").alias("new"),
        F.count_if(F.col("_kind") == "same").cast("long").alias("same"),
        F.count_if(F.col("_kind") == "revised").cast("long").alias("revised"),
    )


def late_arrivals(normalized: DataFrame) -> DataFrame:
    """Records published outside their run's requested window, with the days
    from the publication day to the window start."""
    day_text = first_day(F.col("data_publicacao_pncp"))
    day = F.try_to_date(day_text, "yyyy-MM-dd")
    ws = F.to_date(F.col("window_start"), "yyyyMMdd")
    we = F.to_date(F.col("window_end"), "yyyyMMdd")
    return (
        normalized.select("run_id", "page", "pos", KEY, day_text.alias("day"), day.alias("_d"), ws.alias("_ws"), we.alias("_we"))
        .where(F.col("_d").isNotNull() & ((F.col("_d") < F.col("_ws")) | (F.col("_d") > F.col("_we"))))
        .select("run_id", "page", "pos", KEY, "day", F.datediff("_ws", "_d").cast("int").alias("days_late"))
    )


def first_seen(normalized: DataFrame) -> DataFrame:
    """Per non-null key: the first run holding it, the earliest fetch of a
    page of that run holding it, and the number of runs holding it."""
    per_run = normalized.where(F.col(KEY).isNotNull()).groupBy(KEY, "run_id").agg(
        F.min("fetched_at").alias("_at"))
    return per_run.groupBy(KEY).agg(
        F.min("run_id").alias("first_run_id"),
        F.min_by("_at", "run_id").alias("first_fetched_at"),
        F.count(F.lit(1)).cast("long").alias("runs"),
    )


def null_key_collapse(normalized: DataFrame) -> DataFrame:
    return normalized.where(F.col(KEY).isNull()).groupBy("run_id").agg(
        F.count(F.lit(1)).cast("long").alias("null_key_records"))


def daily_distinct(normalized: DataFrame, exact: bool = False, rsd: float = 0.01) -> DataFrame:
    """Distinct non-null keys per publication day; approximate by default
    (HyperLogLog++, relative standard deviation `rsd`)."""
    rows = normalized.where(F.col(KEY).isNotNull() & F.col("data_publicacao_pncp").isNotNull()).select(
        first_day(F.col("data_publicacao_pncp")).alias("day"), KEY)
    if exact:
        return rows.groupBy("day").agg(F.count_distinct(KEY).cast("long").alias("notices"))
    return rows.groupBy("day").agg(F.approx_count_distinct(KEY, rsd).cast("double").alias("approx_notices"))
