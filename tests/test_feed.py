"""Paging rules on small landed page sets made up for the test."""

import json
from datetime import datetime, timedelta

from noticeflow.plans.ingest import feed_records
from noticeflow.plans import jobs
from noticeflow.schema import PAGE_SCHEMA
from noticeflow.sources import feed
from noticeflow.sources.records import quarantine

T0 = datetime(2026, 4, 6, 7, 0, 0)


def pages(spark, rows):
    full = [(r[0], r[1], "20260405", "20260406", 1, T0 + timedelta(seconds=r[3] if len(r) > 3 else 0),
             r[2][0], r[2][1]) for r in rows]
    return spark.createDataFrame(full, PAGE_SCHEMA)


def env(records, remaining, **extra):
    d = {"data": records, **extra}
    if remaining is not None:
        d["paginasRestantes"] = remaining
    return json.dumps(d, ensure_ascii=False)


def rec(key, **fields):
    return {"numeroControlePNCP": key, **fields}


def accepted(spark, rows):
    return {r.run_id: r.accepted for r in feed.run_health(pages(spark, rows)).collect()}


def test_empty_middle_page_does_not_stop(spark):
    p = pages(spark, [
        (1, 1, (200, env([rec("a"), rec("b")], 2))),
        (1, 2, (200, env([], 1))),
        (1, 3, (200, env([rec("c")], 0))),
    ])
    keys = sorted(r.numero_controle_pncp for r in feed_records(p).collect())
    assert keys == ["a", "b", "c"]


def test_envelope_without_remaining_ends_the_run(spark):
    p = pages(spark, [(1, 1, (200, "{}")), (2, 1, (200, env(None, None))), (3, 1, (200, ""))])
    assert feed_records(p).count() == 0
    assert accepted(spark, [(1, 1, (200, "{}"))]) == {1: True}


def test_failed_page_rejects_whole_run(spark):
    rows = [(1, 1, (200, env([rec("a")], 1))), (1, 2, (500, "<html>busy</html>"))]
    assert accepted(spark, rows) == {1: False}
    assert feed_records(pages(spark, rows)).count() == 0
    health = feed.run_health(pages(spark, rows)).first()
    assert health.reason == "http_error" and health.pages_expected == 2


def test_missing_and_truncated_pages(spark):
    missing = [(1, 1, (200, env([rec("a")], 2))), (1, 3, (200, env([rec("c")], 0)))]
    assert feed.run_health(pages(spark, missing)).first().reason == "missing_page"
    truncated = [(1, 1, (200, env([rec("a")], 1))), (1, 2, (200, '{"data":[{"numeroControlePNCP":"b"'))]
    assert feed.run_health(pages(spark, truncated)).first().reason == "bad_body"


def test_later_copy_of_a_page_counts_once(spark):
    rows = [
        (1, 1, (200, env([rec("old")], 0)), 0),
        (1, 1, (200, env([rec("new")], 0)), 60),
        (1, 1, (200, env([rec("new")], 0)), 60),
    ]
    keys = [r.numero_controle_pncp for r in feed_records(pages(spark, rows)).collect()]
    assert keys == ["new"]


def test_wrong_types_are_quarantined_and_loaded(spark):
    bad = rec("k1", anoCompra="2026", valorTotalEstimado="R$ 1.234,56", srp="S", amparoLegal={"codigo": 1.5})
    p = pages(spark, [(1, 1, (200, env([bad, rec("k2", anoCompra=2026)], 0)))])
    norm = {r.numero_controle_pncp: r for r in feed_records(p).collect()}
    assert norm["k1"].ano_compra is None and norm["k2"].ano_compra == 2026
    assert norm["k1"].amparo_legal.codigo is None and norm["k1"].orgao_entidade is not None
    q = {(r.field, r.raw_value) for r in quarantine(feed.page_records(p)).collect()}
    assert q == {("anoCompra", '"2026"'), ("valorTotalEstimado", '"R$ 1.234,56"'), ("srp", '"S"'),
                 ("amparoLegal.codigo", "1.5")}


def test_text_fields_take_json_text_of_other_types(spark):
    p = pages(spark, [(1, 1, (200, env([rec(" k ", objetoCompra=123, numeroCompra=True,
                                               unidadeOrgao={})], 0)))])
    r = feed_records(p).first()
    assert (r.numero_controle_pncp, r.objeto_compra, r.numero_compra) == ("k", "123", "true")
    assert r.unidade_orgao is not None and all(v is None for v in r.unidade_orgao)


def test_pages_reach_python_as_rows(spark, small):
    """An Arrow batch would hold thousands of whole pages."""
    for job in (jobs.page_records, jobs.source_window):
        plan = job(spark, small)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" in plan and "ArrowEvalPython" not in plan
