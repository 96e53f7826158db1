"""Reading the paged JSON feed directly, as a Spark data source.

Each request is one (indicator, year); requests are spread over the source's
input partitions, so pages are fetched on executors in parallel, while pages
of one request are fetched in order (a page tells whether more follow). Output rows
have the landed-page schema (``fetch_id, indicator, date_range, page, status,
fetched_at, body``), so the page operators and the ingest job read them
unchanged; landing them first and decoding later keeps the feed from being
asked twice.

Options:

* ``indicators`` -- comma-separated indicator codes;
* ``date_range`` -- ``"first:last"`` years, both included;
* ``requests`` -- in place of those two, a JSON list of ``[indicator, "year:year"]`` pairs;
* ``url`` -- template with ``{indicator}``, ``{date}``, ``{page}`` and
  ``{per_page}`` placeholders (for the ``http`` transport);
* ``transport`` -- ``http`` (default) or ``files``; ``files`` replays recorded
  answers from ``path``/``<indicator>/<first>-<last>/<page>.json``, each file
  holding ``{"status": ..., "body": ...}``;
* ``max_partitions`` -- at most this many tasks fetch at once (requests are
  spread over them), so the feed sees at most ``max_partitions`` times
  ``requests_per_second`` requests per second;
* ``per_page`` (default 1000), ``requests_per_second`` per task (default 2),
  ``timeout`` seconds (default 30), ``retries`` for transport errors and
  429/5xx answers (default 3), ``run`` -- a label mixed into the fetch ids.

Only the end-of-data rule and the status decide when a request stops; the body
is passed on as text, byte for byte.
"""

from __future__ import annotations

import hashlib
import json
import os
import time
from datetime import datetime, timezone

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from yearpanel.schemas import API_PAGE

RETRY_STATUSES = (429, 500, 502, 503, 504)


class FeedRequest:
    def __init__(self, indicator: str, date_range: str, fetch_id: int):
        self.indicator = indicator
        self.date_range = date_range
        self.fetch_id = fetch_id


class FeedPartition(InputPartition):
    """The requests one task fetches, one after another."""

    def __init__(self, requests: list):
        self.requests = requests


def fetch_id_for(indicator: str, date_range: str, run: str) -> int:
    """A stable 63-bit id for one request of one run."""
    digest = hashlib.sha256(f"{run}|{indicator}|{date_range}".encode()).digest()
    return int.from_bytes(digest[:8], "big") & (2**63 - 1)


def is_json(body: str) -> bool:
    try:
        json.loads(body)
    except ValueError:
        return False
    return True


def is_end_of_data(body: str) -> bool:
    """A body with fewer than two elements or an empty or null element 1."""
    try:
        doc = json.loads(body)
    except ValueError:
        return False
    return not isinstance(doc, list) or len(doc) < 2 or not doc[1]


def _http_get(url: str, timeout: float):
    import urllib.error
    import urllib.request

    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", errors="replace")


class PagedFeedReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = options
        if "requests" in options:
            self.asked = [tuple(pair) for pair in json.loads(options["requests"])]
        else:
            lo, _, hi = options["date_range"].partition(":")
            indicators = [i.strip() for i in options["indicators"].split(",") if i.strip()]
            self.asked = [(i, f"{y}:{y}") for i in indicators for y in range(int(lo), int(hi or lo) + 1)]
        self.run = options.get("run", "")
        self.transport = options.get("transport", "http")
        self.url = options.get("url", "")
        self.path = options.get("path", "")
        self.per_page = int(options.get("per_page", "1000"))
        self.interval = 1.0 / float(options.get("requests_per_second", "2"))
        self.timeout = float(options.get("timeout", "30"))
        self.retries = int(options.get("retries", "3"))
        self.max_partitions = int(options.get("max_partitions", "0"))

    def partitions(self):
        requests = [FeedRequest(i, years, fetch_id_for(i, years, self.run)) for i, years in self.asked]
        n = min(len(requests), self.max_partitions or len(requests)) or 1
        return [FeedPartition(requests[i::n]) for i in range(n)]

    def _get(self, request: FeedRequest, page: int):
        if self.transport == "files":
            first, _, last = request.date_range.partition(":")
            name = os.path.join(self.path, request.indicator, f"{first}-{last}", f"{page}.json")
            if not os.path.exists(name):
                return 404, "[]"
            with open(name, encoding="utf-8") as f:
                answer = json.load(f)
            return int(answer["status"]), answer["body"]
        url = self.url.format(
            indicator=request.indicator, date=request.date_range, page=page, per_page=self.per_page
        )
        return _http_get(url, self.timeout)

    def read(self, partition: FeedPartition):
        last_call = [0.0]
        for request in partition.requests:
            yield from self._read_request(request, last_call)

    def _read_request(self, partition: FeedRequest, last_call: list):
        page = 1
        while True:
            for attempt in range(self.retries + 1):
                wait = self.interval - (time.monotonic() - last_call[0])
                if wait > 0:
                    time.sleep(wait)
                last_call[0] = time.monotonic()
                try:
                    status, body = self._get(partition, page)
                except OSError as err:
                    status, body = 599, json.dumps([{"message": [{"value": str(err)}]}])
                if status not in RETRY_STATUSES or attempt == self.retries:
                    break
                time.sleep(min(30.0, self.interval * 2**attempt))
            yield (
                partition.fetch_id, partition.indicator, partition.date_range, page, status,
                datetime.now(timezone.utc), body,
            )
            if status != 200 or not is_json(body) or is_end_of_data(body):
                return
            page += 1


class PagedFeedSource(DataSource):
    """``spark.read.format("paged_feed")``: every page of every requested
    (indicator, year), one row per page answer."""

    @classmethod
    def name(cls) -> str:
        return "paged_feed"

    def schema(self):
        return API_PAGE

    def reader(self, schema):
        return PagedFeedReader(self.options)


def register(spark) -> None:
    """Make ``paged_feed`` available to ``spark.read.format``."""
    spark.dataSource.register(PagedFeedSource)
