"""Day key sets and their differences.

A day's key set is the distinct valid control numbers published that day.
Two sets are compared in one grouped pass: rows of both days are reduced per
key to two flags (seen today, seen yesterday) with map-side partial
aggregation, which both the counts and the key lists read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noticeflow.functions.text import first_day
from noticeflow.schema import KEY

PUBLISHED = "data_publicacao_pncp"


def valid_keys(df: DataFrame) -> DataFrame:
    """Rows whose control number is neither null nor the empty string."""
    return df.where(F.col(KEY).isNotNull() & (F.col(KEY) != F.lit("")))


def published_on(df: DataFrame, day: str) -> DataFrame:
    """Rows whose publication text starts with `day` (YYYY-MM-DD)."""
    return df.where(F.col(PUBLISHED).startswith(day))


def day_keys(df: DataFrame) -> DataFrame:
    """Distinct (day, key) pairs, day the first ten characters of the
    publication text; null publication text is left out."""
    return (
        valid_keys(df).where(F.col(PUBLISHED).isNotNull())
        .select(first_day(F.col(PUBLISHED)).alias("day"), KEY)
        .distinct()
    )


def key_flags(df: DataFrame, today: str, yesterday: str) -> DataFrame:
    """One row per valid key seen on either day: in_today, in_yesterday."""
    pub = F.col(PUBLISHED)
    rows = valid_keys(df).where(pub.startswith(today) | pub.startswith(yesterday))
    return rows.groupBy(KEY).agg(
        F.bool_or(pub.startswith(today)).alias("in_today"),
        F.bool_or(pub.startswith(yesterday)).alias("in_yesterday"),
    )


def comparison_counts(flags: DataFrame) -> DataFrame:
    t, y = F.col("in_today"), F.col("in_yesterday")
    return flags.agg(
        F.count_if(y).cast("long").alias("total_ontem"),
        F.count_if(t).cast("long").alias("total_hoje"),
        F.count_if(t & ~y).cast("long").alias("novas_oportunidades"),
        F.count_if(y & ~t).cast("long").alias("encerradas"),
    )


def keys_added(flags: DataFrame) -> DataFrame:
    return flags.where(F.col("in_today") & ~F.col("in_yesterday")).select(KEY)


def keys_removed(flags: DataFrame) -> DataFrame:
    return flags.where(F.col("in_yesterday") & ~F.col("in_today")).select(KEY)


def new_notice_details(notices: DataFrame, today: str, yesterday: str) -> DataFrame:
    """Stored details of the keys in today's set and not yesterday's."""
    added = keys_added(key_flags(notices, today, yesterday))
    rows = valid_keys(published_on(notices, today)).join(added, KEY, "left_semi")
    return rows.select(
        KEY, "objeto_compra", "data_encerramento_proposta", "valor_total_estimado",
        "modalidade_nome", F.col("unidade_orgao.uf_sigla").alias("uf_sigla"),
    )
