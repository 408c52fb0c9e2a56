"""Prompts, the learned segment classifier and the model-call stage."""

import time
import unicodedata

from pyspark.sql import functions as F
from noticeflow.operators import segment_model as S
from noticeflow.plans import jobs
from noticeflow.schema import TAXONOMY
from noticeflow.sources import tables


def test_classifier_withheld_accuracy(spark, data_root):
    notices = tables.notices(spark, f"{data_root}/sf0.01")
    _, report = S.holdout_report(notices)
    rows = report.collect()
    assert {r.segmento_mei for r in rows} == set(TAXONOMY)
    assert rows[0].holdout_accuracy >= 0.75


def test_predictions_ignore_case_and_accent_form(spark, small):
    model = S.fit(S.training_rows(tables.notices(spark, small)))
    texts = ["Aquisição de gêneros alimentícios para merenda escolar",
             "Contratação de serviços de manutenção predial"]
    variants = []
    for i, t in enumerate(texts):
        for j, v in enumerate([t, t.upper(), unicodedata.normalize("NFD", t), unicodedata.normalize("NFD", t.lower())]):
            variants.append((f"{i}-{j}", v))
    df = spark.createDataFrame(variants, "numero_controle_pncp string, objeto_compra string")
    got = {r.numero_controle_pncp: (r.predicted, round(r.confidence, 9)) for r in model.predict(df).collect()}
    for i in range(len(texts)):
        assert len({got[f"{i}-{j}"] for j in range(4)}) == 1
        assert got[f"{i}-0"][0] in TAXONOMY and 0.0 <= got[f"{i}-0"][1] <= 1.0


def test_model_enrich_job_answers_every_pending_row(spark, small):
    out = jobs.model_enrich(spark, small)
    pending = jobs.pending_rows(spark, small)
    assert out.count() == pending.count()
    assert out.where(F.col("reply").isNull()).count() == 0


def test_no_notice_is_judged_by_its_own_label(spark, small):
    notices = tables.notices(spark, small)
    fold = F.pmod(F.xxhash64("numero_controle_pncp"), F.lit(3)) == 0
    other = notices.withColumn("segmento_mei", F.when(fold & F.col("segmento_mei").isNotNull(), "Outros").otherwise(F.col("segmento_mei")))
    first, second = ({r[0]: r.predicted for r in S.cross_predictions(n).where(fold).collect()} for n in (notices, other))
    assert first == second and first


def test_label_agreement(spark, data_root):
    folder = f"{data_root}/sf0.01"
    rows = {r.model_name: r for r in jobs.label_agreement(spark, folder).collect()}
    calls = tables.replies(spark, folder).groupBy("model_name").agg(F.count_if(F.col("error").isNull() & F.col("reply").isNotNull()).alias("n"))
    assert {m: r.calls for m, r in rows.items()} == {r.model_name: r.n for r in calls.collect()}
    assert all(0 < r.agreed <= r.compared <= r.calls and r.agreement == r.agreed / r.compared for r in rows.values())
    judged = S.cross_predictions(tables.notices(spark, folder)).where("segmento_mei IS NOT NULL")
    assert judged.agg(F.avg((F.col("segmento_mei") == F.col("predicted")).cast("int"))).first()[0] >= 0.75


def test_agreement_counts(spark):
    """Replies made up for the test."""
    calls = spark.createDataFrame([("m", "a", "Outros", None), ("m", "a", "Outros", None), ("m", None, "limpeza e conservação", None), ("m", "z", "Outros", None),
                                   ("m", "a", None, "away"), (None, "a", None, "away"), ("n", "a", "Transporte e Logística", None)],
                                  "model_name string, numero_controle_pncp string, reply string, error string")
    known = spark.createDataFrame([("a", "Outros"), (None, "Limpeza e Conservação")], "numero_controle_pncp string, predicted string")
    assert {tuple(r) for r in S.label_agreement(calls, known).collect()} == {("m", 4, 3, 3, 1.0), (None, 0, 0, 0, None), ("n", 1, 1, 0, 0.0)}
