"""Plan shape: filters reach the Parquet scan, Python runs only where the
work needs it, and ranks avoid a single-partition window."""

from pyspark.sql import functions as F
from noticeflow.operators.ranking import ordered_rank
from noticeflow.plans import jobs
from noticeflow.plans.ingest import feed_records
from noticeflow.sources import feed, tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonUDF")


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_deadline_filter_is_pushed(spark, small):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    p = plan(jobs.deadline_alerts(spark, small))
    assert "PushedFilters: [IsNotNull(data_encerramento_proposta), GreaterThanOrEqual(data_encerramento_proposta" in p
    assert "unidade_orgao:struct<uf_sigla:string,municipio_nome:string>" in p


def test_day_and_label_filters_are_pushed(spark, small):
    assert "StringStartsWith(data_publicacao_pncp,2026-03-31)" in plan(jobs.published_on_day(spark, small))
    assert "IsNull(segmento_mei)" in plan(jobs.pending_rows(spark, small))


def test_ingest_path_stays_in_the_jvm(spark, small):
    p = plan(feed_records(tables.pages(spark, small)))
    assert not any(node in p for node in PYTHON_NODES)


def test_ranks_do_not_use_a_global_window(spark):
    df = spark.range(100).withColumn("v", F.col("id") % 7)
    ranked = ordered_rank(df, [F.col("v"), F.col("id")], "r", partitions=5)
    assert "Window [row_number()" not in plan(ranked)
    # Rows stay spread over the range partitions instead of one task.
    sizes = ranked.rdd.glom().map(len).collect()
    assert len(sizes) == 5 and max(sizes) < 100
