"""Ingest of empty sides, of repeated page copies, and of odd JSON values.
All pages here are made up for the tests."""

import json
from datetime import datetime

import pytest

from noticeflow.plans.daily import run_daily
from noticeflow.plans.ingest import ingest
from noticeflow.schema import NOTICE_SCHEMA, PAGE_SCHEMA, REPLY_SCHEMA
from noticeflow.sources import feed, tables
from noticeflow.sources.records import normalize, quarantine
from noticeflow.sources.store import check_schema, new_work_dir

KEEP = ["run_id", "page", "pos", "record_json"]


def page(run=1, number=1, body=None, left=0, window=("20260401", "20260402"), modality=1, hour=8, status=200):
    if not isinstance(body, str):
        body = json.dumps({"data": body or [], "paginasRestantes": left})
    return run, number, *window, modality, datetime(2026, 4, 2, hour), status, body


def pages(spark, *rows):
    return spark.createDataFrame(list(rows), PAGE_SCHEMA)


def counts(spark, landed, stored):
    result = ingest(spark, landed, stored, new_work_dir(spark, "edges"))
    return result.counts.first(), result.table(spark).count()


def test_empty_batch_and_empty_store(spark, small):
    none = spark.createDataFrame([], NOTICE_SCHEMA)
    some = tables.notices(spark, small).limit(5).cache()
    record = page(body=[{"numeroControlePNCP": "k1"}, {"numeroControlePNCP": "k1"}, {}])
    for landed, stored, read, after, collapsed in [
        (pages(spark, page()), none, 0, 0, 0), (pages(spark), some, 0, 5, 0),
        (pages(spark, record), none, 3, 2, 1), (pages(spark, record), some, 3, 7, 1),
    ]:
        row, n = counts(spark, landed, stored)
        assert (row.processed_records_count, row.stored_before, row.stored_after, row.collapsed, n) == (
            read, stored.count(), after, collapsed, after)


def test_day_without_runs(spark, small):
    row = run_daily(spark, pages(spark), tables.notices(spark, small), spark.createDataFrame([], REPLY_SCHEMA),
                    new_work_dir(spark, "daily"), datetime(2026, 3, 31, 12)).first()
    assert row.processed_records_count == 0


def test_superseded_copy_does_not_choose_a_run(spark):
    landed = pages(spark, page(modality=6, hour=8), page(modality=8, hour=9))
    assert feed.window_runs(landed, "20260401", "20260402", 6).count() == 0
    assert feed.window_runs(landed, "20260401", "20260402", 8).count() == 1


def test_pages_after_the_end_and_object_bodies(spark):
    landed = pages(spark, page(number=1), page(number=2), page(run=2, body='{"data": {"a": 1}}'),
                   page(run=3, body='{"data": [1'), page(run=4, body="[1]"))
    assert sorted((r.run_id, r.page, r.accepted) for r in feed.paged_scan(landed).collect()) == [
        (1, 1, True), (2, 1, True), (3, 1, False), (4, 1, False)]


def test_number_text_and_non_numbers(spark):
    body = ('{"paginasRestantes": 0, "data": [{"numeroCompra": 10.50, "objetoCompra": "a \\"processo\\": 1.50",'
            ' "valorTotalEstimado": "NaN", "orgaoEntidade": {"cnpj": 14530331.79}}]}')
    found = normalize(feed.page_records(pages(spark, page(body=body))), keep=KEEP)
    row = found.first()
    assert (row.numero_compra, row.objeto_compra, row.orgao_entidade.cnpj) == ("10.50", 'a "processo": 1.50', "14530331.79")
    assert row.valor_total_estimado is None
    assert [(r.field, r.raw_value) for r in quarantine(found).collect()] == [("valorTotalEstimado", '"NaN"')]


def test_stored_schema_is_checked(spark, small):
    stored = spark.read.parquet(tables.table_path(small, "notices"))
    check_schema(stored)
    for wrong in (stored.drop("srp"), stored.withColumn("more", stored.srp), stored.withColumn("srp", stored.srp.cast("string"))):
        with pytest.raises(ValueError):
            check_schema(wrong)
