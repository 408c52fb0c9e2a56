"""Fetching page by page, with a feed made up for the test."""

import json

import pytest
from pyspark.sql import functions as F

from noticeflow.plans.fetch import answer_from, fetch, schedule
from noticeflow.sources import feed
from noticeflow.sources.store import new_work_dir
from tests.test_feed import env, pages, rec


class Feed:
    """Answers from a page table, notes each request, and breaks down at a given round."""

    def __init__(self, table, fails_at=None):
        self.answer, self.asked, self.rounds, self.fails_at = answer_from(table), [], 0, fails_at

    def __call__(self, requests):
        self.rounds += 1
        if self.rounds == self.fails_at:
            raise ConnectionError("the feed is away")
        self.asked += [(r.run_id, r.page) for r in requests.collect()]
        return self.answer(requests)


@pytest.fixture(scope="module")
def table(spark):
    ok = lambda n, left: (200, env([rec(f"k{n}")], left))
    return pages(spark, [
        (1, 1, ok(1, 2)), (1, 2, ok(2, 1)), (1, 3, ok(3, 0)), (1, 4, ok(4, 0)),  # page 4 comes after the end
        (2, 1, ok(5, 1)), (2, 2, (500, None)), (2, 3, ok(6, 0)), (3, 1, ok(7, 3)), (3, 3, ok(8, 0)), (4, 1, (200, "{")), (5, 1, (200, None)),
        (1, 2, ok(9, 1), 60)])


WANTED = [(1, 1), (1, 2), (1, 3), (2, 1), (2, 2), (3, 1), (3, 2), (4, 1), (5, 1)]


def test_each_page_is_asked_for_once(spark, table):
    source = Feed(table)
    landed = fetch(spark, schedule(table), source, new_work_dir(spark, "landed"))
    assert sorted(source.asked) == sorted((r.run_id, r.page) for r in landed.collect()) == WANTED
    verdicts = {r.run_id: r.accepted for r in feed.run_health(landed).collect()}
    assert verdicts == {1: True, 2: False, 3: False, 4: False, 5: True}
    assert "k9" in landed.where("run_id = 1 AND page = 2").first().body


def test_restart_asks_only_for_what_is_absent(spark, table):
    folder = new_work_dir(spark, "landed")
    first, second, third = Feed(table, fails_at=3), Feed(table), Feed(table)
    with pytest.raises(ConnectionError):
        fetch(spark, schedule(table), first, folder)
    landed = fetch(spark, schedule(table), second, folder)
    assert sorted(first.asked + second.asked) == WANTED and second.asked == [(1, 3)]
    assert fetch(spark, schedule(table), third, folder).count() == landed.count() == len(WANTED) and not third.asked
    assert fetch(spark, schedule(table).limit(0), third, new_work_dir(spark, "landed")).count() == 0
