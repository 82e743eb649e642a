"""A Spark data source that fetches an offset-paged JSON API in parallel, one page per request.

Reading produces a request log with the same columns as ``api_pages``: one
row per HTTP request, with its status and body. Pages are planned up front
from each window's row cap (or an explicit page count when uncapped) and
spread over Spark partitions, so they are fetched on executors in parallel;
each request has a timeout and failed requests are retried with a backoff.
Because tasks cannot stop one another at a short page, every planned page is
fetched, and the stop and cap rules are applied afterwards to the log by
``fareline.operators.paging``, exactly as for a sequential extraction.

Options:

* ``url``: a template with ``{offset}`` and ``{limit}``, and optionally
  ``{start}``, ``{end}`` (window bounds as yyyy-MM-ddTHH:mm:ss) and
  ``{window}`` (window start as yyyyMMdd). Any URL scheme ``urllib`` opens.
* ``windows``: JSON list of objects with ``window_start``, ``window_end``,
  ``page_limit``, and ``max_rows`` (null: uncapped) or ``pages``.
* ``run_id``: names the extraction runs (``<run_id>-<yyyyMM>``).
* ``attempts`` (default 3), ``timeout`` seconds (default 30), ``backoff``
  seconds (default 1.0, doubled per retry), ``partitions`` (default: one per
  page; a smaller number bounds how many requests run at once).
"""

import datetime as _dt
import json
import math
import sys
import time
import urllib.error
import urllib.request

from pyspark import cloudpickle
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

REQUEST_LOG_SCHEMA = (
    "request_id bigint, extract_id string, window_start timestamp, window_end timestamp, max_rows int, "
    "page_offset bigint, page_limit int, attempt int, requested_at timestamp, http_status int, body string"
)

# Status recorded when a request gets no HTTP answer at all (timeout, refused connection, missing file).
NO_ANSWER_STATUS = 599


class PageRequests(InputPartition):
    def __init__(self, pages):
        self.pages = pages


def _ts(text: str) -> _dt.datetime:
    return _dt.datetime.fromisoformat(text)


def plan_pages(windows, run_id: str):
    """One entry per page to fetch: window bounds, run id, offset and limit."""
    planned = []
    for w_no, w in enumerate(windows):
        limit = int(w["page_limit"])
        cap = w.get("max_rows")
        if cap is not None:
            pages = max(1, math.ceil(int(cap) / limit))
        elif w.get("pages") is not None:
            pages = int(w["pages"])
        else:
            raise ValueError("an uncapped window needs a page count ('pages')")
        start = _ts(w["window_start"])
        for page_no in range(pages):
            planned.append(
                {
                    "w_no": w_no,
                    "extract_id": f"{run_id}-{start:%Y%m%d%H%M%S}",
                    "window_start": w["window_start"],
                    "window_end": w["window_end"],
                    "max_rows": None if cap is None else int(cap),
                    "page_offset": page_no * limit,
                    "page_no": page_no,
                    "page_limit": limit,
                }
            )
    return planned


def fetch_page(url: str, timeout: float):
    """(status, body) of one request; an error without an HTTP answer gives NO_ANSWER_STATUS."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            status = getattr(resp, "status", None) or 200
            return status, resp.read().decode("utf-8")
    except urllib.error.HTTPError as err:
        body = err.read().decode("utf-8", errors="replace") if err.fp is not None else None
        return err.code, body
    except (urllib.error.URLError, OSError, TimeoutError) as err:
        return NO_ANSWER_STATUS, json.dumps({"error": type(err).__name__})


class PagedApiReader(DataSourceReader):
    def __init__(self, options):
        self.url = options["url"]
        self.windows = json.loads(options["windows"])
        self.run_id = options.get("run_id", "fetch")
        self.attempts = int(options.get("attempts", 3))
        self.timeout = float(options.get("timeout", 30))
        self.backoff = float(options.get("backoff", 1.0))
        self.n_partitions = options.get("partitions")

    def partitions(self):
        planned = plan_pages(self.windows, self.run_id)
        n = len(planned) if not self.n_partitions else max(1, min(int(self.n_partitions), len(planned)))
        groups = [planned[i::n] for i in range(n)]
        return [PageRequests(g) for g in groups if g]

    def read(self, partition):
        for page in partition.pages:
            start = _ts(page["window_start"])
            url = self.url.format(
                offset=page["page_offset"],
                limit=page["page_limit"],
                start=page["window_start"],
                end=page["window_end"],
                window=f"{start:%Y%m%d}",
            )
            for attempt in range(1, self.attempts + 1):
                requested_at = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
                status, body = fetch_page(url, self.timeout)
                request_id = (page["w_no"] * 1_000_000 + page["page_no"]) * 10 + attempt
                yield (
                    request_id,
                    page["extract_id"],
                    start,
                    _ts(page["window_end"]),
                    page["max_rows"],
                    page["page_offset"],
                    page["page_limit"],
                    attempt,
                    requested_at,
                    status,
                    body,
                )
                if status == 200:
                    break
                if attempt < self.attempts:
                    time.sleep(self.backoff * (2 ** (attempt - 1)))


class PagedApiSource(DataSource):
    @classmethod
    def name(cls):
        return "paged_api"

    def schema(self):
        return REQUEST_LOG_SCHEMA

    def reader(self, schema):
        return PagedApiReader(self.options)


def fetch_request_log(spark, url: str, windows, run_id: str, **options):
    """Fetch every planned page of ``windows`` in parallel; returns the request log DataFrame.

    The reader's code is shipped to the executors with the job, so they do
    not need this package installed.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(PagedApiSource)
    reader = spark.read.format("paged_api").option("url", url).option("windows", json.dumps(windows))
    reader = reader.option("run_id", run_id)
    for key, value in options.items():
        reader = reader.option(key, str(value))
    return reader.load()
