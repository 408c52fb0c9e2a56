"""The ingest job end to end on the odd tables."""

from noticeflow.plans import jobs
from noticeflow.plans.ingest import ingest
from noticeflow.sources import tables
from noticeflow.sources.store import new_work_dir, read_notices


def rows(df):
    return sorted(map(repr, df.collect()))


def test_replay_changes_nothing_and_quarantine_matches(spark, odd):
    pages = tables.pages(spark, odd)
    first = ingest(spark, pages, tables.notices(spark, odd), new_work_dir(spark, "t-ingest"))
    table1 = read_notices(spark, first.snapshot)
    second = ingest(spark, pages, table1, new_work_dir(spark, "t-replay"))
    assert rows(read_notices(spark, second.snapshot)) == rows(table1)
    counts = second.counts.first()
    assert counts.stored_before == counts.stored_after == table1.count()
    assert rows(spark.read.parquet(first.quarantine)) == rows(jobs.quarantine_records(spark, odd))
