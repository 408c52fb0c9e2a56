"""Merge properties on random made-up records: the result equals a plain
dictionary model and does not depend on the number of shuffle partitions."""

import json

from hypothesis import given, settings
from hypothesis import strategies as st

from noticeflow.operators.merge import last_write_wins, upsert
from noticeflow.schema import NOTICE_SCHEMA
from noticeflow.sources.records import normalize

KEYS = st.sampled_from(["a", " a", "b", "", "   ", None, "B"])
RECORD = st.fixed_dictionaries({
    "numeroControlePNCP": KEYS,
    "valorTotalEstimado": st.one_of(st.none(), st.floats(0, 1e6, allow_nan=False), st.just("R$ 1,00")),
    "processo": st.one_of(st.none(), st.text(alphabet="xy \t", max_size=4)),
})


def model(stored_keys, records):
    """Last arrival per cleaned key; stored rows without arrivals stay."""
    table = {k: {"valor": None, "label": "Outros"} for k in stored_keys}
    for r in records:
        key = (r["numeroControlePNCP"] or "").strip() or None
        v = r["valorTotalEstimado"]
        table[key] = {"valor": float(v) if isinstance(v, (int, float)) else None,
                      "label": table.get(key, {}).get("label")}
    return {k: (v["valor"], v["label"]) for k, v in table.items()}


@settings(max_examples=12, deadline=None)
@given(st.lists(RECORD, max_size=25), st.sampled_from([1, 3, 8]))
def test_merge_matches_dictionary_model(spark, records, partitions):
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        rows = [(1 + i // 10, 1 + (i // 5) % 2, i % 5, json.dumps(r)) for i, r in enumerate(records)]
        raw = spark.createDataFrame(rows, "run_id bigint, page int, pos int, record_json string")
        stored = spark.createDataFrame(
            [(k,) + (None,) * 27 + ((None,) * 4, (None,) * 6, (None,) * 3, "Outros") for k in ["a", "z"]],
            NOTICE_SCHEMA)
        merged = upsert(stored, last_write_wins(normalize(raw)))
        got = {r.numero_controle_pncp: (r.valor_total_estimado, r.segmento_mei) for r in merged.collect()}
        assert got == model(["a", "z"], records)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
