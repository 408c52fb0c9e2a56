"""A Spark data source that reads the paged notice feed directly.

`spark.read.format("noticefeed")` asks the feed for one modality and
publication window. The Spark driver fetches page 1 to learn how many pages
remain; the remaining pages are split into ranges read in parallel by
executors, one input partition per range. The last range keeps reading past
its planned end until the envelope says no pages remain, so a feed that grows
during the scan is still read to its end. Every fetched page is returned as a
landed page row (status and body as received, failures included), so the
acceptance rules of `noticeflow.sources.feed` decide what loads.

Options: endpoint (http(s) URL of the feed, or file:// folder holding
page-<n>.json files), window_start, window_end (YYYYMMDD), modality (default
1), run_id (default: the fetch start as yyyyMMddHHmmss), pages_per_partition
(default 4), timeout (seconds, default 30).
"""

from __future__ import annotations

import json
import sys
import urllib.error
import urllib.parse
import urllib.request
from datetime import datetime, timezone

from pyspark import cloudpickle
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

SCHEMA = ("run_id bigint, page int, window_start string, window_end string, modality_code int, "
          "fetched_at timestamp, http_status int, body string")


def fetch_page(endpoint: str, window_start: str, window_end: str, modality: int, page: int,
               timeout: float) -> tuple[int, str | None]:
    """(status, body) of one page; network errors come back as status 599."""
    if endpoint.startswith("file://"):
        path = f"{endpoint[len('file://'):].rstrip('/')}/page-{page}.json"
        try:
            with open(path, encoding="utf-8") as f:
                return 200, f.read()
        except FileNotFoundError:
            return 404, None
    query = urllib.parse.urlencode({"dataInicial": window_start, "dataFinal": window_end,
                                    "codigoModalidadeContratacao": modality, "pagina": page})
    try:
        with urllib.request.urlopen(f"{endpoint}?{query}", timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as e:
        return e.code, e.read().decode("utf-8", errors="replace") if e.fp else None
    except (urllib.error.URLError, TimeoutError, OSError) as e:
        return 599, str(e)


def pages_left(body: str | None) -> int:
    """paginasRestantes of an envelope; 0 when absent, null or unreadable."""
    try:
        value = json.loads(body).get("paginasRestantes") if body else None
    except (ValueError, AttributeError):
        return 0
    return value if isinstance(value, int) and value > 0 else 0


def ask_feed(endpoint: str, timeout: float = 30):
    """Requests (run_id, page, window_start, window_end, modality_code) to landed page rows, asked for by executors."""
    def ask(requests):
        def rows(batches):
            for batch in batches:
                answers = [fetch_page(endpoint, r.window_start, r.window_end, r.modality_code, r.page, timeout) for r in batch.itertuples()]
                yield batch.assign(fetched_at=datetime.now(timezone.utc), http_status=[a[0] for a in answers], body=[a[1] for a in answers])
        return requests.mapInPandas(rows, SCHEMA)
    return ask


class PageRange(InputPartition):
    """Pages to read; `known` is the answer for the first one if it was asked for already."""

    def __init__(self, first: int, last: int, open_end: bool, known: tuple | None = None):
        super().__init__((first, last, open_end))
        self.first, self.last, self.open_end, self.known = first, last, open_end, known


class PagedFeedReader(DataSourceReader):
    def __init__(self, options: dict, schema):
        self.endpoint = options["endpoint"]
        self.window_start = options["window_start"]
        self.window_end = options["window_end"]
        self.modality = int(options.get("modality", 1))
        self.per_partition = max(1, int(options.get("pages_per_partition", 4)))
        self.timeout = float(options.get("timeout", 30))
        started = datetime.now(timezone.utc)
        self.run_id = int(options.get("run_id", started.strftime("%Y%m%d%H%M%S")))

    def _fetch(self, page: int):
        status, body = fetch_page(self.endpoint, self.window_start, self.window_end, self.modality, page,
                                  self.timeout)
        row = (self.run_id, page, self.window_start, self.window_end, self.modality,
               datetime.now(timezone.utc), status, body)
        return row, status, body

    def partitions(self):
        known = self._fetch(1)
        _, status, body = known
        total = 1 + (pages_left(body) if status == 200 else 0)
        ranges = [(p, min(p + self.per_partition - 1, total)) for p in range(1, total + 1, self.per_partition)]
        return [PageRange(a, b, b == total, known if a == 1 else None) for a, b in ranges]

    def read(self, partition: PageRange):
        page = partition.first
        while True:
            row, status, body = partition.known if partition.known and page == 1 else self._fetch(page)
            yield row
            if status != 200:
                return
            if page >= partition.last and not (partition.open_end and pages_left(body) > 0):
                return
            page += 1


class PagedFeedSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "noticefeed"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> PagedFeedReader:
        return PagedFeedReader(self.options, schema)


def register(spark) -> None:
    """Make `spark.read.format("noticefeed")` available in this session."""
    spark.dataSource.register(PagedFeedSource)


# Executors run the reader without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
