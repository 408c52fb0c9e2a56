"""Deadline alerts: stored notices whose proposal deadline falls in a window.

Deadlines are compared as text in code-point order and never parsed: the
feed's deadline text is dirty, and a cast would drop or fail rows. Both bounds
are inclusive. The range predicate reaches the Parquet scan, so row groups
outside the window are skipped when files are sorted or clustered by date.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noticeflow.functions import text as T
from noticeflow.operators.ranking import ordered_rank
from noticeflow.schema import ALERT_COLUMNS, KEY

DEADLINE = "data_encerramento_proposta"
ISO = "%Y-%m-%dT%H:%M:%S"


def alert_bounds(as_of: datetime, days: int = 7) -> tuple[str, str]:
    """(now, now + days) as YYYY-MM-DDTHH:MM:SS text, whole seconds."""
    as_of = as_of.replace(microsecond=0)
    return as_of.strftime(ISO), (as_of + timedelta(days=days)).strftime(ISO)


def deadline_window(notices: DataFrame, lo: str, hi: str) -> DataFrame:
    """Rows whose deadline text lies in [lo, hi] in code-point order."""
    d = F.col(DEADLINE)
    return notices.where(d.isNotNull() & (d >= F.lit(lo)) & (d <= F.lit(hi)))


def nested_project(notices: DataFrame) -> DataFrame:
    """The alert fields, the unit's city and state flattened out."""
    return notices.select(
        KEY, "objeto_compra", DEADLINE, "valor_total_estimado", "modalidade_nome",
        F.col("unidade_orgao.municipio_nome").alias("municipio_nome"),
        F.col("unidade_orgao.uf_sigla").alias("uf_sigla"),
    )


def deadline_alerts(notices: DataFrame, as_of: datetime, days: int = 7) -> DataFrame:
    lo, hi = alert_bounds(as_of, days)
    return nested_project(deadline_window(notices, lo, hi)).select(*ALERT_COLUMNS)


def alert_order():
    return [F.col(DEADLINE).asc(), F.col(KEY).asc_nulls_first()]


def deadline_order(alerts: DataFrame) -> DataFrame:
    """Alerts ranked soonest first, ties broken by key (null first)."""
    return ordered_rank(alerts, alert_order(), "alert_rank").select(
        *ALERT_COLUMNS, F.col("alert_rank").cast("int").alias("alert_rank"))


def alert_count(alerts: DataFrame) -> DataFrame:
    return alerts.agg(F.count(F.lit(1)).cast("long").alias("total_alertas"))


def display_defaults(alerts: DataFrame) -> DataFrame:
    return alerts.select(
        KEY,
        T.text_or_na(F.col("objeto_compra")).alias("objeto_display"),
        F.coalesce(F.col("valor_total_estimado"), F.lit(0.0)).alias("valor_display"),
        T.state_or_unknown(F.col("uf_sigla")).alias("uf_display"),
        F.coalesce(F.col(DEADLINE), F.lit(T.NOT_AVAILABLE)).alias("deadline_display"),
    )


def report_lines(alerts: DataFrame) -> DataFrame:
    line = T.alert_line(F.col("uf_sigla"), F.col("objeto_compra"), F.col(DEADLINE),
                        F.col("valor_total_estimado"))
    return alerts.select(KEY, line.alias("line"))


def alert_digest(alerts: DataFrame) -> DataFrame:
    """Ranked digest lines with the alert count on every row. The count is a
    one-row aggregate joined by broadcast."""
    ranked = deadline_order(alerts)
    total = alert_count(alerts)
    line = T.alert_line(F.col("uf_sigla"), F.col("objeto_compra"), F.col(DEADLINE),
                        F.col("valor_total_estimado"))
    return (
        ranked.select("alert_rank", line.alias("line"), F.lit(1).alias("_one"))
        .join(F.broadcast(total.withColumn("_one", F.lit(1))), "_one", "left")
        .select("alert_rank", "line", "total_alertas")
    )


def alerts_by_state(alerts: DataFrame) -> DataFrame:
    return alerts.groupBy("uf_sigla").agg(
        F.count(F.lit(1)).cast("long").alias("alerts"),
        F.sum("valor_total_estimado").alias("estimated_total"),
    )
