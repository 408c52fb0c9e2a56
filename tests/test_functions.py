import string

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from noticeflow.functions import text as T

WS = T.STRIP_CHARS


def test_strip_set_is_python_whitespace():
    python_ws = {chr(c) for c in range(0x110000) if chr(c).strip() == ""}
    assert set(WS) == python_ws and len(WS) == 29


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=WS + string.ascii_letters + "çã ", max_size=12), min_size=1, max_size=20))
def test_clean_text_equals_python_strip(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(T.clean_text("v")).collect()]
    want = [v.strip() or None for v in values]
    assert got == want


def test_clean_text_cases(spark):
    df = spark.createDataFrame([("  a  b ",), ("",), ("\t ",), (None,), ("123",)], "v string")
    assert [r[0] for r in df.select(T.clean_text("v")).collect()] == ["a  b", None, None, None, "123"]


def test_format_money(spark):
    df = spark.createDataFrame([(None,), (0.125,), (2.675,), (1234567.891,), (-1234.5,)], "v double")
    got = [r[0] for r in df.select(T.format_money("v")).collect()]
    assert got == ["R$ 0.00", "R$ 0.12", "R$ 2.67", "R$ 1,234,567.89", "R$ -1,234.50"]


def test_truncate_counts_code_points(spark):
    decomposed = "é" * 40  # 80 code points
    df = spark.createDataFrame([(decomposed,), ("curto",)], "v string")
    got = [r[0] for r in df.select(T.truncate("v", 65)).collect()]
    assert got == [decomposed[:65], "curto"]


def test_display_defaults(spark):
    df = spark.createDataFrame([(None, None, None, None)], "s string, d string, dl string, v double")
    line = df.select(T.alert_line(F.col("s"), F.col("d"), F.col("dl"), F.col("v"))).first()[0]
    assert line == "[??] N/A | Encerra: N/A | Valor est.: R$ 0.00"
