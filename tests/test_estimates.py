"""Approximate reports stay within their stated error of brute-force answers."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from noticeflow.plans import jobs
from noticeflow.plans.ingest import feed_records
from noticeflow.sources import tables


@pytest.mark.parametrize("which", ["small", "odd"])
def test_daily_distinct_within_error(spark, request, which):
    folder = request.getfixturevalue(which)
    approx = {r.day: r.approx_notices for r in jobs.approx_daily_distinct(spark, folder).collect()}
    recs = feed_records(tables.pages(spark, folder)).where(
        F.col("numero_controle_pncp").isNotNull() & F.col("data_publicacao_pncp").isNotNull())
    exact = {r.day: r.n for r in recs.groupBy(F.substring("data_publicacao_pncp", 1, 10).alias("day"))
             .agg(F.count_distinct("numero_controle_pncp").alias("n")).collect()}
    assert set(approx) == set(exact)
    for day, n in exact.items():
        assert abs(approx[day] - n) <= max(0.05 * n, 2)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_quantiles_within_rank_error(spark, request, which):
    folder = request.getfixturevalue(which)
    est = {r.modalidade_id: r for r in jobs.approx_estimate_quantiles(spark, folder).collect()}
    rows = tables.notices(spark, folder).where(F.col("valor_total_estimado").isNotNull()).select(
        "modalidade_id", "valor_total_estimado").collect()
    groups = {}
    for r in rows:
        groups.setdefault(r.modalidade_id, []).append(r.valor_total_estimado)
    assert set(est) == set(groups)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        assert est[key].n == n
        for q, got in ((0.5, est[key].p50), (0.9, est[key].p90)):
            lo = sum(v < got for v in values)
            hi = sum(v <= got for v in values)
            target = q * n
            # Ties share ranks: the value's rank range must come within 1% of n.
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


@pytest.mark.parametrize("which", ["small", "odd"])
def test_heavy_agencies(spark, request, which):
    folder = request.getfixturevalue(which)
    got = {r.cnpj: r.approx_notices for r in jobs.approx_heavy_agencies(spark, folder).collect()}
    notices = tables.notices(spark, folder)
    n = notices.count()
    exact = {r.cnpj: r.c for r in notices.groupBy(F.col("orgao_entidade.cnpj").alias("cnpj"))
             .agg(F.count(F.lit(1)).alias("c")).collect() if r.cnpj is not None}
    for cnpj, c in exact.items():
        if c >= 0.01 * n:
            assert cnpj in got and abs(got[cnpj] - c) <= 0.001 * n
        if c < 0.009 * n:
            assert cnpj not in got


def test_fetch_days_within_stated_error(spark, odd):
    pages = tables.pages(spark, odd)
    first = {r.run_id: r.day for r in pages.groupBy("run_id").agg(F.min("fetched_at").alias("at")).select("run_id", F.to_date("at").alias("day")).collect()}
    keys = defaultdict(set)
    for r in feed_records(pages).where("numero_controle_pncp IS NOT NULL").select("run_id", "numero_controle_pncp").collect():
        keys[first[r.run_id]].add(r.numero_controle_pncp)
    found = jobs.compare_fetch_days(spark, odd).collect()
    assert len(found) == len(keys) * (len(keys) - 1) // 2 > 0
    for r in found:
        a, b = keys[r.earlier], keys[r.later]
        for value, exact in ((r.total_earlier, a), (r.total_later, b), (r.new, b - a), (r.gone, a - b)):
            assert value >= 0 and abs(value - len(exact)) <= max(2, 0.05 * len(a | b))
