"""Comparable awards against comparing every pair. Descriptions are made up for the test."""

import random
import statistics
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from noticeflow.operators.alerts import deadline_alerts
from noticeflow.operators.comparables import comparable_awards
from noticeflow.schema import KEY, NOTICE_SCHEMA

AS_OF = datetime(2026, 3, 31, 12)


@pytest.fixture(scope="module")
def rows():
    r = random.Random(5)
    words = ["aquisição", "de", "material", "escolar", "limpeza", "para", "a", "escola", "municipal", "2026", "água", "obra", "ponte", "rua"]
    out = [("t1", "a b c d e f g", None, 1.0, True), ("t2", "A, b; C d e f g h i j", 70.0, 10.0, False), ("t3", "a b c d e f x y z w", 5.0, 1.0, False),
           ("accent", "mãe", None, None, True), ("composed", "MÃE", 8.0, 0.0, False), ("plain", "mae", 9.0, 1.0, False),
           ("empty", " -- ", 3.0, 1.0, True), ("none", None, 3.0, 1.0, True), (None, "a b c d e f g", 4.0, 2.0, True)]
    for i in range(160):
        out.append((f"n{i}", " ".join(r.sample(words, r.choice([3, 10, 11, 12]))), r.choice([None, *map(float, range(6))]),
                    r.choice([None, 0.0, 2.0, 4.0]), r.random() < 0.3))
    return out


def test_equals_every_pair(spark, rows):
    import re
    import unicodedata
    given = spark.createDataFrame(rows, f"{KEY} string, objeto_compra string, valor_total_homologado double, valor_total_estimado double, due boolean")
    notices = given.withColumn("data_encerramento_proposta", F.when(F.col("due"), "2026-04-01T00:00:00")).select(
        *[(F.col(f.name) if f.name in given.columns or f.name == "data_encerramento_proposta" else F.lit(None).cast(f.dataType)).alias(f.name)
          for f in NOTICE_SCHEMA.fields])
    found = {r[0]: tuple(r)[1:] for r in comparable_awards(notices, deadline_alerts(notices, AS_OF)).collect()}
    sets = [{*re.findall(r"[^\W_]+", unicodedata.normalize("NFC", t or "").lower())} for _, t, *_ in rows]
    middle = lambda values: pytest.approx(statistics.median(values)) if values else None
    want = {}
    for i, (key, _, _, _, due) in enumerate(rows):
        if due:
            met = [rows[j] for j in range(len(rows)) if j != i and rows[j][2] is not None and sets[i] and sets[j]
                   and 10 * len(sets[i] & sets[j]) >= 7 * len(sets[i] | sets[j])]
            want[key] = len(met), middle([m[2] for m in met]), middle([m[2] / m[3] for m in met if m[3]])
    assert found == want
    assert found["t1"][0] == 2 and found["accent"] == (1, 8.0, None)  # exactly 7 of 10 words, and an equal set
