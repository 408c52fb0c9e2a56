"""Readers of the snapshot store only ever see complete snapshots."""

from pyspark.sql import functions as F

from noticeflow.schema import NOTICE_SCHEMA
from noticeflow.sources.store import SnapshotStore, new_work_dir


def test_half_written_snapshot_is_ignored(spark):
    store = SnapshotStore(spark, new_work_dir(spark, "t-store"))
    assert store.latest_path() is None
    one = spark.createDataFrame([("a",) + (None,) * 27 + ((None,) * 4, (None,) * 6, (None,) * 3, None)],
                                NOTICE_SCHEMA)
    first = store.commit(one)
    # A later version whose write never finished: files but no commit marker.
    broken = f"{store.root}/v9999999999-deadbeef"
    one.withColumn("segmento_mei", F.lit("Outros")).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(broken)
    assert store.latest_path() == first
    second = store.commit(one.withColumn("segmento_mei", F.lit("Outros")))
    assert store.latest_path() == second and second != broken
    assert store.latest().first().segmento_mei == "Outros"
