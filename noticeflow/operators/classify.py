"""Segment classification of pending notices from model replies.

Model calls are side effects, so their outcomes are recorded once (see
enrich.py) and every count and label below is derived from the recorded
replies. A notice's calls are ordered by (called_at, call_id). All per-key
picks are max_by/min_by aggregates with map-side partial aggregation, so a
key with many calls is reduced before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from noticeflow.functions.labels import build_prompt as _prompt
from noticeflow.functions.labels import is_success, resolve_label
from noticeflow.operators.ranking import ordered_rank, top_ranked
from noticeflow.schema import FALLBACK_LABEL, KEY, LABEL


def pending_rows(notices: DataFrame) -> DataFrame:
    """Notices awaiting a label that have a description to classify."""
    return notices.where(F.col(LABEL).isNull() & F.col("objeto_compra").isNotNull()).select(KEY, "objeto_compra")


def pending_order() -> list[Column]:
    return [F.col(KEY).asc_nulls_first()]


def pending_batch(notices: DataFrame, limit: int | None = 50) -> DataFrame:
    """Next batch of pending rows by key, null first; limit 0 or None means
    every pending row."""
    pending = pending_rows(notices)
    if not limit:
        return ordered_rank(pending, pending_order(), "batch_rank").withColumn("batch_rank", F.col("batch_rank").cast("int"))
    return top_ranked(pending, pending_order(), "batch_rank", limit)


def prompts(pending: DataFrame, template: str | None = None) -> DataFrame:
    kwargs = {} if template is None else {"template": template}
    return pending.select(KEY, _prompt(F.col("objeto_compra"), **kwargs).alias("prompt"))


def resolved_replies(replies: DataFrame) -> DataFrame:
    """Successful calls with the label their reply resolves to."""
    ok = replies.where(is_success(F.col("reply"), F.col("error")))
    return ok.select("call_id", resolve_label(F.col("reply")).alias(LABEL))


def enrich_errors(replies: DataFrame) -> DataFrame:
    return replies.where(F.col("error").isNotNull()).select("call_id", KEY, "called_at", "error")


def _call_order() -> Column:
    return F.struct(F.col("called_at"), F.col("call_id"))


def _join_key(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    r = right.withColumnRenamed(KEY, "_rk")
    return left.join(r, F.col(KEY).eqNullSafe(F.col("_rk")), how).drop("_rk")


def first_calls(replies: DataFrame) -> DataFrame:
    """Each key's earliest call: its reply and error."""
    call = F.struct("reply", "error", "call_id")
    return (
        replies.groupBy(KEY).agg(F.min_by(call, _call_order()).alias("_c"))
        .select(KEY, F.col("_c.reply").alias("reply"), F.col("_c.error").alias("error"))
    )


def classify_outcomes(pending: DataFrame, replies: DataFrame) -> DataFrame:
    """One row per pending row: the label its earliest call resolves to and
    'labelled', or a null label and 'error' when that call failed or there is
    none."""
    j = _join_key(pending.select(KEY), first_calls(replies), "left")
    ok = is_success(F.col("reply"), F.col("error"))
    return j.select(
        KEY,
        F.when(ok, resolve_label(F.col("reply"))).alias(LABEL),
        F.when(ok, F.lit("labelled")).otherwise(F.lit("error")).alias("outcome"),
    )


def classify_counts(outcomes: DataFrame) -> DataFrame:
    return outcomes.agg(
        F.count(F.lit(1)).cast("long").alias("total_processados"),
        F.count_if(F.col("outcome") == "labelled").cast("long").alias("categorizados"),
        F.count_if(F.col("outcome") == "error").cast("long").alias("erros"),
    )


def settle_outcomes(pending: DataFrame, replies: DataFrame) -> DataFrame:
    """Outcome of repeating runs until no pending row has an unused call.

    Run r uses the r-th call of each still-pending row, so a row settles on
    its first successful call and consumes every call up to it; a row with no
    successful call consumes all its calls and stays pending. This is the
    fixed point of the run loop, computed in two grouped passes.
    """
    order = _call_order()
    calls = replies.select(KEY, order.alias("_o"), is_success(F.col("reply"), F.col("error")).alias("_ok"), "reply")
    firsts = calls.where("_ok").groupBy(KEY).agg(
        F.min("_o").alias("_ok_o"), F.min_by("reply", "_o").alias("_reply"))
    used = _join_key(calls, firsts, "left").groupBy(KEY).agg(
        F.count(F.lit(1)).alias("_calls"),
        F.count_if(F.col("_ok_o").isNull() | (F.col("_o") <= F.col("_ok_o"))).alias("_used"),
        F.first("_reply", ignorenulls=True).alias("_reply"),
    )
    j = _join_key(pending.select(KEY), used, "left")
    settled = F.col("_reply").isNotNull()
    return j.select(
        KEY,
        F.when(settled, resolve_label(F.col("_reply"))).alias(LABEL),
        F.coalesce(F.col("_used"), F.lit(0)).cast("long").alias("calls_used"),
        settled.alias("settled"),
    )


def stuck_pending(pending: DataFrame, replies: DataFrame) -> DataFrame:
    """Pending rows with calls, none of them successful: call count and the
    error of the latest call."""
    per_key = replies.groupBy(KEY).agg(
        F.count(F.lit(1)).cast("long").alias("calls"),
        F.count_if(is_success(F.col("reply"), F.col("error"))).alias("_oks"),
        F.max_by("error", _call_order()).alias("last_error"),
    ).where(F.col("_oks") == 0)
    return _join_key(pending.select(KEY), per_key, "inner").select(KEY, "calls", "last_error")


def reply_quality(replies: DataFrame) -> DataFrame:
    """Per model version: calls, failures, replies resolving to the fallback
    and distinct keys (null counted as one)."""
    ok = is_success(F.col("reply"), F.col("error"))
    outros = ok & (resolve_label(F.col("reply")) == F.lit(FALLBACK_LABEL))
    return replies.groupBy("model_name").agg(
        F.count(F.lit(1)).cast("long").alias("calls"),
        F.count_if(~ok).cast("long").alias("failed"),
        F.count_if(outros).cast("long").alias("resolved_outros"),
        (F.count_distinct(F.col(KEY)) + F.max(F.col(KEY).isNull().cast("int"))).cast("long").alias("distinct_keys"),
    )


def best_success(replies: DataFrame) -> DataFrame:
    """Per key, the label of its earliest successful call and that call's order."""
    ok = replies.where(is_success(F.col("reply"), F.col("error")))
    return ok.groupBy(KEY).agg(
        F.min(_call_order()).alias("call_order"),
        F.min_by("reply", _call_order()).alias("reply"),
    ).select(KEY, "call_order", resolve_label(F.col("reply")).alias(LABEL))
