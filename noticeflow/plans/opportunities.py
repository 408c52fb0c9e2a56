"""Notices still open for bids, by business segment."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noticeflow.functions.dates import ISO
from noticeflow.operators.alerts import DEADLINE
from noticeflow.operators.classify import best_success, pending_rows
from noticeflow.operators.merge import label_patch
from noticeflow.plans.ingest import ingest
from noticeflow.schema import KEY, LABEL
from noticeflow.sources.store import SnapshotStore, read_notices


def open_opportunities(spark: SparkSession, pages: DataFrame, stored: DataFrame, replies: DataFrame, work_dir: str,
                       as_of: datetime) -> DataFrame:
    """Load the feed, label pending notices by their earliest successful model call, and list every notice whose
    deadline isn't over. Deadlines are compared as text, so one like 'a definir' counts as open.

    The loaded and the labelled table are both written below work_dir as snapshots."""
    loaded = ingest(spark, pages, stored, work_dir).table(spark)
    known = best_success(replies).select(F.col(KEY).alias("_k"), LABEL)
    labels = pending_rows(loaded).select(KEY).join(known, F.col(KEY).eqNullSafe(F.col("_k"))).select(KEY, LABEL)
    table = read_notices(spark, SnapshotStore(spark, f"{work_dir}/snapshots").commit(label_patch(loaded, labels)))
    still_open = table.where(F.col(DEADLINE).isNotNull() & (F.col(DEADLINE) >= as_of.strftime(ISO)))
    return still_open.select(
        KEY, LABEL, "objeto_compra", DEADLINE, "valor_total_estimado", "modalidade_nome",
        F.col("unidade_orgao.municipio_nome").alias("municipio_nome"), F.col("unidade_orgao.uf_sigla").alias("uf_sigla"))
