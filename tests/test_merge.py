"""Merge rules: last arrival wins, null keys collapse, labels survive."""

import json

from pyspark.sql import functions as F

from noticeflow.operators.merge import label_patch, last_write_wins, upsert
from noticeflow.operators.ranking import ordered_rank
from noticeflow.schema import NOTICE_SCHEMA
from noticeflow.sources.records import normalize


def records(spark, rows):
    return normalize(spark.createDataFrame(
        [(run, page, pos, json.dumps(r)) for run, page, pos, r in rows],
        "run_id bigint, page int, pos int, record_json string"))


def test_later_arrival_wins_over_newer_timestamp(spark):
    rows = [
        (1, 1, 0, {"numeroControlePNCP": "k", "dataAtualizacao": "2026-04-05", "valorTotalEstimado": 10}),
        (2, 1, 0, {"numeroControlePNCP": "k", "dataAtualizacao": "2026-01-01", "valorTotalEstimado": None}),
    ]
    w = last_write_wins(records(spark, rows)).collect()
    assert len(w) == 1 and w[0].valor_total_estimado is None and w[0].arrivals == 2


def test_blank_keys_collapse_to_one_row(spark):
    rows = [(1, 1, i, {"numeroControlePNCP": k, "processo": str(i)}) for i, k in enumerate([None, "", "  "])]
    w = last_write_wins(records(spark, rows)).collect()
    assert len(w) == 1 and w[0].numero_controle_pncp is None and w[0].processo == "2"


def test_upsert_overwrites_keeps_label_and_inserts(spark):
    stored = spark.createDataFrame([
        ("k", None, None, None, "old", "desc", 10.0, None, None, None, None, None, None, None, None, None,
         None, None, None, None, None, None, None, None, None, None, None, None,
         (None,) * 4, (None,) * 6, (None,) * 3, "Outros"),
    ], NOTICE_SCHEMA)
    inc = last_write_wins(records(spark, [
        (1, 1, 0, {"numeroControlePNCP": "k", "objetoCompra": "novo"}),
        (1, 1, 1, {"numeroControlePNCP": "n", "objetoCompra": "x"}),
    ]))
    out = {r.numero_controle_pncp: r for r in upsert(stored, inc).collect()}
    assert out["k"].objeto_compra == "novo" and out["k"].valor_total_estimado is None
    assert out["k"].segmento_mei == "Outros" and out["k"].processo is None
    assert out["n"].segmento_mei is None and len(out) == 2
    again = upsert(upsert(stored, inc), inc).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, out.values()))


def test_empty_batch_changes_nothing(spark):
    stored = spark.createDataFrame([("k",) + (None,) * 27 + ((None,) * 4, (None,) * 6, (None,) * 3, "Outros")],
                                   NOTICE_SCHEMA)
    inc = last_write_wins(records(spark, []).where(F.lit(False)))
    assert upsert(stored, inc).collect() == stored.collect()


def test_label_patch_matches_null_key(spark):
    stored = spark.createDataFrame([(k,) + (None,) * 27 + ((None,) * 4, (None,) * 6, (None,) * 3, None)
                                    for k in [None, "a", "b"]], NOTICE_SCHEMA)
    labels = spark.createDataFrame([(None, "Outros"), ("a", "Comércio em Geral")],
                                   "numero_controle_pncp string, segmento_mei string")
    out = {r.numero_controle_pncp: r.segmento_mei for r in label_patch(stored, labels).collect()}
    assert out == {None: "Outros", "a": "Comércio em Geral", "b": None}


def test_ordered_rank_is_gap_free_and_total(spark):
    df = spark.range(0, 5000).select(((F.col("id") * 7919) % 5000).alias("v"), F.col("id"))
    ranked = ordered_rank(df, [F.col("v"), F.col("id")], "r", partitions=7).collect()
    assert sorted(r.r for r in ranked) == list(range(1, 5001))
    assert all(r.r == r.v + 1 for r in ranked)
