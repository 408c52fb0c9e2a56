"""Raw feed records to the stored notice schema.

Each record is parsed on its own with the declared raw schema. A typed field
that holds a value of another JSON type parses as null and the record stays;
the quarantine lists those values so they are visible without blocking a load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from noticeflow.functions.text import clean_text
from noticeflow.schema import NESTED_FIELDS, RAW_RECORD_SCHEMA, TOP_FIELDS, TYPED_RAW_PATHS
from noticeflow.sources.json_fields import wrong_types


def _leaf(c: Column, kind: str) -> Column:
    return clean_text(c) if kind == "text" else c


def notice_columns(raw: Column) -> list[Column]:
    """The 31 stored columns from a parsed raw record struct."""
    cols = [_leaf(raw[r], kind).alias(s) for s, r, kind in TOP_FIELDS]
    for stored, parent, leaves in NESTED_FIELDS:
        # A missing, null, {} or non-object parent gives a struct of null
        # leaves; the struct itself is never null.
        cols.append(F.struct(*[_leaf(raw[parent][r], k).alias(s) for s, r, k in leaves]).alias(stored))
    return cols


def normalize(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Map each raw record (column record_json) to the stored notice schema,
    keeping the `keep` columns (default: run_id, page, pos) in front."""
    keep = ["run_id", "page", "pos"] if keep is None else keep
    raw = F.from_json(F.col("record_json"), RAW_RECORD_SCHEMA, {"allowNonNumericNumbers": "false"})
    return records.select(*keep, raw.alias("_raw")).select(*keep, *notice_columns(F.col("_raw")))


def nested_rebuild(records: DataFrame) -> DataFrame:
    """The three nested objects of each record, rebuilt."""
    return normalize(records).select("run_id", "page", "pos", *[s for s, _, _ in NESTED_FIELDS])


def _typed_column(path: str) -> Column:
    """Stored column holding the typed value of a raw path."""
    parts = path.split(".")
    stored = {raw: s for s, raw, _ in TOP_FIELDS}
    if len(parts) == 1:
        return F.col(stored[parts[0]])
    parent = {raw: (s, {r: leaf for leaf, r, _ in leaves}) for s, raw, leaves in NESTED_FIELDS}[parts[0]]
    return F.col(parent[0])[parent[1][parts[1]]]


def _occurrences(text: Column, needle: str) -> Column:
    return (F.length(text) - F.length(F.replace(text, F.lit(needle), F.lit("")))) / len(needle)


def type_suspect() -> Column:
    """True for a normalized record (with record_json) where some typed field
    came back null although its name occurs in the record text with a value
    other than a compact JSON null: the only records that can hold a
    wrong-typed value. Other spellings of null stay suspects and are settled
    by the exact type check."""
    text = F.col("record_json")
    suspects = []
    for path, _ in TYPED_RAW_PATHS:
        name = f'"{path.split(".")[-1]}"'
        named = _occurrences(text, name) > _occurrences(text, f"{name}:null")
        suspects.append(_typed_column(path).isNull() & named)
    return F.coalesce(F.greatest(*[s.cast("int") for s in suspects]), F.lit(0)) == 1


def quarantine(records: DataFrame) -> DataFrame:
    """One row per record and typed field whose value has the wrong JSON type:
    the raw camelCase path and the value's text as in record_json.

    `records` holds record_json and, when already normalized, the stored
    columns. Records are screened on the typed values (a typed field is null
    although its name occurs in the text); only the text of those is walked again.
    """
    if "ano_compra" not in records.columns:
        records = normalize(records, keep=["run_id", "page", "pos", "record_json"])
    screened = records.where(type_suspect()).select("run_id", "page", "pos", "record_json")
    return screened.select("run_id", "page", "pos", F.explode(wrong_types("record_json")).alias("wrong")).select(
        "run_id", "page", "pos", "wrong.field", "wrong.raw_value")
