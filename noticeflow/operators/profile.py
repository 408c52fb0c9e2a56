"""Grouped profiles of the stored table: segments, agencies, value quantiles
and heavy publishers. All are single grouped passes with partial
aggregation, so one agency holding a large share of rows stays cheap."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from noticeflow.functions.text import first_day
from noticeflow.schema import LABEL


def segment_summary(notices: DataFrame) -> DataFrame:
    return notices.groupBy(LABEL).agg(
        F.count(F.lit(1)).cast("long").alias("notices"),
        F.count("valor_total_estimado").cast("long").alias("with_estimate"),
        F.sum("valor_total_estimado").alias("estimated_total"),
    )


def agency_activity(notices: DataFrame) -> DataFrame:
    day = first_day(F.col("data_publicacao_pncp"))
    return notices.groupBy(F.col("orgao_entidade.cnpj").alias("cnpj")).agg(
        F.count(F.lit(1)).cast("long").alias("notices"),
        F.sum("valor_total_estimado").alias("estimated_total"),
        F.min(day).alias("first_day"),
        F.max(day).alias("last_day"),
        F.count_distinct(F.col("unidade_orgao.uf_sigla")).cast("long").alias("states"),
    )


def calendar_day(text: Column) -> Column:
    """The first ten characters as a date if they are a real one written YYYY-MM-DD, else null."""
    head = F.substring(text, 1, 10)
    return F.when(head.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(head, "yyyy-MM-dd"))


def agency_deadline_load(notices: DataFrame) -> DataFrame:
    """Notices closing and their estimated value per agency and deadline day;
    notices without a readable deadline day form a group of their own."""
    return notices.groupBy(
        F.col("orgao_entidade.cnpj").alias("cnpj"), calendar_day(F.col("data_encerramento_proposta")).alias("day"),
    ).agg(F.count(F.lit(1)).alias("notices"), F.sum("valor_total_estimado").alias("estimated_total"))


def estimate_quantiles(notices: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """n, median and 90th percentile of the estimate per modality, from a
    mergeable quantile sketch (rank error about n / accuracy)."""
    rows = notices.where(F.col("valor_total_estimado").isNotNull())
    q = F.percentile_approx("valor_total_estimado", [0.5, 0.9], accuracy)
    return rows.groupBy("modalidade_id").agg(
        F.count(F.lit(1)).cast("long").alias("n"), q.alias("_q")
    ).select("modalidade_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def heavy_agencies(notices: DataFrame, share: float = 0.01) -> DataFrame:
    """Agencies publishing at least `share` of all notices, with their counts.

    The per-agency count is a grouped pass with map-side partial counts, whose
    output grows with the number of agencies, not rows; it is exact, which is
    within any stated error. The total is one row joined by broadcast.
    """
    per = notices.groupBy(F.col("orgao_entidade.cnpj").alias("cnpj")).agg(F.count(F.lit(1)).alias("_c"))
    total = notices.agg(F.count(F.lit(1)).alias("_n")).withColumn("_one", F.lit(1))
    return (
        per.where(F.col("cnpj").isNotNull()).withColumn("_one", F.lit(1))
        .join(F.broadcast(total), "_one")
        .where(F.col("_c") >= F.lit(share) * F.col("_n"))
        .select("cnpj", F.col("_c").cast("double").alias("approx_notices"))
    )
