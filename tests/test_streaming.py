"""Streaming ingest with one landed file per micro-batch: later copies of
pages already merged arrive in later micro-batches and must still give the
batch result."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from noticeflow.plans import ingest
from noticeflow.plans.reference_sql import STREAMING_DAY_COUNTS
from noticeflow.schema import KEY
from noticeflow.sources import feed, tables
from noticeflow.sources.store import committed_tables, new_work_dir
from noticeflow.streaming import feed_stats, label_stream
from tests import oracle
from tests.test_feed import pages

REPLY_FIELDS = "call_id bigint, numero_controle_pncp string, called_at timestamp, model_name string, reply string, error string"


def test_day_counts_one_file_per_batch(spark, odd):
    work = new_work_dir(spark, "t-days")
    feed.land_pages(tables.pages(spark, odd), f"{work}/landing")
    counts = feed_stats.day_counts(spark, f"{work}/landing", f"{work}/state", max_files_per_trigger=4)
    assert oracle.diff(counts, odd, STREAMING_DAY_COUNTS) is None


def test_label_snapshots_do_not_grow_with_files(spark, small):
    """250 landed files, one reply made up for the test in each; every micro-batch writes the table."""
    work = new_work_dir(spark, "t-labels")
    notices = tables.notices(spark, small)
    key = notices.where("segmento_mei is null and objeto_compra is not null").first()[KEY]
    calls = [(i, key, datetime(2026, 1, 1) + timedelta(days=i), "test", "Outros", None) for i in range(250)]
    label_stream.land_replies(spark.createDataFrame(calls, REPLY_FIELDS).coalesce(1), f"{work}/landing")
    table = label_stream.stream_label_patch(spark, f"{work}/landing", notices, f"{work}/state")
    assert 3 <= len(committed_tables(spark, table.root)) <= 8
    assert table.latest().where(F.col(KEY) == key).first().segmento_mei == "Outros"
