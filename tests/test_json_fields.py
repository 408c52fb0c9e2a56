"""Fields of received records, made up for the test."""

import json

from pyspark.sql import functions as F

from noticeflow.plans import jobs
from noticeflow.sources import feed
from noticeflow.sources.records import quarantine
from tests.test_feed import pages


def test_quarantine_keeps_received_text(spark):
    body = ('{"data":[{"anoCompra":2026.0,"srp": {"a": 1.0},"valorTotalEstimado":"1,5","processo":10.50,'
            '"amparoLegal":{"codigo":"7"},"modalidadeId": null}],"paginasRestantes":0}')
    records = feed.page_records(pages(spark, [(1, 1, (200, body))]), received_text=True)
    assert {(r.field, r.raw_value) for r in quarantine(records).collect()} == {
        ("anoCompra", "2026.0"), ("srp", '{"a": 1.0}'), ("valorTotalEstimado", '"1,5"'), ("amparoLegal.codigo", '"7"')}


def test_profile_gets_pages_as_rows(spark, small):
    assert "BatchEvalPython" in jobs.feed_field_profile(spark, small)._jdf.queryExecution().executedPlan().toString()


def test_quarantine_gets_pages_as_rows(spark, small):
    assert "BatchEvalPython" in jobs.quarantine_records(spark, small)._jdf.queryExecution().executedPlan().toString()


def test_only_rows_go_to_python(spark, small):
    for job in (jobs.feed_field_profile, jobs.quarantine_records):
        plan = job(spark, small)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" in plan and "Arrow" not in plan
