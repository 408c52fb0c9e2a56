"""The paged feed source, read from page files made up for the test."""

import json
import tempfile

from noticeflow.plans.ingest import feed_records
from noticeflow.sources import feed, paged_feed


def write_pages(folder, pages):
    for n, body in pages.items():
        with open(f"{folder}/page-{n}.json", "w", encoding="utf-8") as f:
            f.write(body)


def test_reads_every_page_in_parallel(spark):
    folder = tempfile.mkdtemp(prefix="feed-")
    total = 9
    write_pages(folder, {
        n: json.dumps({"data": [{"numeroControlePNCP": f"k{n}-{i}"} for i in range(3)],
                       "paginasRestantes": total - n}) for n in range(1, total + 1)
    })
    paged_feed.register(spark)
    pages = (spark.read.format("noticefeed").option("endpoint", f"file://{folder}")
             .option("window_start", "20260401").option("window_end", "20260402")
             .option("run_id", "7").option("pages_per_partition", "2").load())
    assert pages.rdd.getNumPartitions() == 5
    landed = pages.collect()
    assert sorted(r.page for r in landed) == list(range(1, total + 1))
    assert all(r.run_id == 7 and r.http_status == 200 for r in landed)
    assert feed_records(pages).count() == 3 * total


def test_missing_page_lands_as_failure_and_rejects_the_run(spark):
    folder = tempfile.mkdtemp(prefix="feed-")
    write_pages(folder, {1: json.dumps({"data": [], "paginasRestantes": 2}),
                         3: json.dumps({"data": [], "paginasRestantes": 0})})
    paged_feed.register(spark)
    pages = (spark.read.format("noticefeed").option("endpoint", f"file://{folder}")
             .option("window_start", "20260401").option("window_end", "20260402").option("run_id", "8").load())
    health = feed.run_health(pages).first()
    assert health.accepted is False and health.reason == "http_error"
