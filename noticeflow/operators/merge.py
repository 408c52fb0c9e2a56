"""Keyed merge of incoming notices into the stored table.

The last record to arrive wins, whatever its update timestamp: the reducer
keeps, per control number, the record with the greatest (run_id, page, pos).
It is a hash aggregate with map-side partial aggregation (max_by), so a hot
key, the null key included, is reduced inside each input partition before the
shuffle and never lands whole in one task. The merge itself is one null-safe
full outer join on the key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from noticeflow.schema import INGESTED_COLUMNS, KEY, LABEL, NOTICE_COLUMNS, TAXONOMY

ARRIVAL = ["run_id", "page", "pos"]


def arrival_order(*cols: str) -> Column:
    return F.struct(*[F.col(c) for c in (cols or ARRIVAL)])


def last_write_wins(normalized: DataFrame, order: list[str] | None = None) -> DataFrame:
    """One row per cleaned key (null is one group): the 31 columns of the
    record with the greatest arrival position, and `arrivals`, the group size."""
    order = order or ARRIVAL
    value = F.struct(*[F.col(c) for c in INGESTED_COLUMNS if c != KEY])
    return (
        normalized.groupBy(KEY)
        .agg(F.max_by(value, arrival_order(*order)).alias("_w"), F.count(F.lit(1)).alias("arrivals"))
        .select(KEY, "_w.*", "arrivals")
    )


def _sides(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    s = stored.select(F.col(KEY).alias("_s_key"), F.struct(*NOTICE_COLUMNS).alias("_s"))
    b = incoming.select(F.col(KEY).alias("_b_key"), F.struct(*INGESTED_COLUMNS).alias("_b"))
    return s.join(b, F.col("_s_key").eqNullSafe(F.col("_b_key")), "full")


def merge_match(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Every key present on either side, where it occurs and the outcome."""
    j = _sides(stored.select(*NOTICE_COLUMNS), incoming)
    in_store = F.col("_s").isNotNull()
    in_batch = F.col("_b").isNotNull()
    return j.select(
        F.when(in_batch, F.col("_b_key")).otherwise(F.col("_s_key")).alias(KEY),
        in_store.alias("in_store"),
        in_batch.alias("in_batch"),
        F.when(in_store & in_batch, F.lit("update"))
        .when(in_batch, F.lit("insert"))
        .otherwise(F.lit("keep")).alias("outcome"),
    )


def upsert(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Stored table with incoming rows merged in by key (null matches null).

    A matched row takes all 31 ingested columns from the incoming row, nulls
    included and nested objects whole, and keeps its label; new keys are
    inserted unlabelled; unmatched stored rows are unchanged. `incoming` must
    hold one row per key (see last_write_wins).
    """
    j = _sides(stored.select(*NOTICE_COLUMNS), incoming)
    in_batch = F.col("_b").isNotNull()
    cols = [
        F.when(in_batch, F.col(f"_b.{c}")).otherwise(F.col(f"_s.{c}")).alias(c)
        for c in INGESTED_COLUMNS
    ]
    return j.select(*cols, F.col(f"_s.{LABEL}").alias(LABEL))


def field_changes(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Per matched key, the ingested columns an incoming row would change, with
    old and new values as JSON text (null stays null)."""
    s = stored.select(F.col(KEY).alias("_k"), F.struct(*INGESTED_COLUMNS).alias("_s"))
    b = incoming.select(F.col(KEY).alias("_bk"), F.struct(*INGESTED_COLUMNS).alias("_b"))
    j = s.join(b, F.col("_k").eqNullSafe(F.col("_bk")), "inner")

    types = {f.name: f.dataType.typeName() for f in stored.schema.fields}

    def as_json(c: Column, kind: str) -> Column:
        # Doubles are written as plain decimals with their shortest
        # round-trip digits (14530331.79, 100.0), as JSON producers write
        # them; anything else through to_json of a one-field struct, whose
        # wrapper is cut away. Nulls stay SQL null.
        if kind == "double":
            exact = c.cast("string")
            fixed = exact.try_cast("decimal(38,18)")
            plain = F.regexp_replace(fixed.cast("string"), r"(\.[0-9]*?)0+$", "$1")
            text = F.when(plain.endswith("."), F.concat(plain, F.lit("0"))).otherwise(plain)
            return F.when(fixed.cast("double") == c, text).otherwise(exact)  # digits beyond the decimal's stay
        wrapped = F.to_json(F.struct(c.alias("v")), {"ignoreNullFields": "false"})
        return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(
            F.regexp_extract(wrapped, r'^\{"v":(.*)\}$', 1))

    diffs = F.array(*[
        F.struct(F.lit(c).alias("field"), as_json(F.col(f"_s.{c}"), types[c]).alias("old_value"),
                 as_json(F.col(f"_b.{c}"), types[c]).alias("new_value"),
                 (~F.col(f"_s.{c}").eqNullSafe(F.col(f"_b.{c}"))).alias("changed"))
        for c in INGESTED_COLUMNS
    ])
    return (
        j.select(F.col("_k").alias(KEY), F.explode(diffs).alias("d"))
        .where("d.changed")
        .select(KEY, "d.field", "d.old_value", "d.new_value")
    )


def label_patch(notices: DataFrame, labels: DataFrame) -> DataFrame:
    """Notices with segmento_mei replaced where `labels` (key, segmento_mei;
    one row per key) gives a new label; all else unchanged."""
    lab = labels.select(F.col(KEY).alias("_lk"), F.col(LABEL).alias("_new"), F.lit(True).alias("_hit"))
    j = notices.select(*NOTICE_COLUMNS).join(lab, F.col(KEY).eqNullSafe(F.col("_lk")), "left")
    return j.select(
        *[c for c in NOTICE_COLUMNS if c != LABEL],
        F.when(F.col("_hit"), F.col("_new")).otherwise(F.col(LABEL)).alias(LABEL),
    )


def table_health(notices: DataFrame) -> DataFrame:
    """One row of invariants every job relies on: row count, null keys,
    duplicated keys, null nested objects and labels outside the taxonomy."""
    taxonomy = F.array(*[F.lit(t) for t in TAXONOMY])
    per_key = notices.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("orgao_entidade").isNull() | F.col("unidade_orgao").isNull()
                   | F.col("amparo_legal").isNull()).alias("ns"),
        F.count_if(F.col(LABEL).isNotNull() & ~F.array_contains(taxonomy, F.col(LABEL))).alias("lo"),
    )
    return per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.sum(F.when(F.col(KEY).isNull(), F.col("n"))), F.lit(0)).cast("long").alias("null_keys"),
        F.count_if(F.col(KEY).isNotNull() & (F.col("n") > 1)).cast("long").alias("duplicate_keys"),
        F.coalesce(F.sum("ns"), F.lit(0)).cast("long").alias("null_structs"),
        F.coalesce(F.sum("lo"), F.lit(0)).cast("long").alias("labels_outside"),
    )
