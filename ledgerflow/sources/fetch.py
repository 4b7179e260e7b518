"""Connectors that download documents and block bodies on the executors.

Requests are rows of a DataFrame. Each partition is fetched by one Python
worker through ``mapInPandas``, one request at a time, so the number of
partitions bounds the requests in flight and ``pause`` paces each worker.
The transport is a plain function ``(url, timeout) -> (status, body)`` with
``status`` None when nothing answered; the default speaks HTTP with the
standard library, and tests pass their own.

Block fetches fail over: block b asks endpoint ``b mod k`` of the k ranked
endpoints first, then the next ones, for at most ``attempts`` tries; an
endpoint that left ``MAX_STRIKES`` requests in a row unanswered is skipped
for the rest of the task. The
rows they return have the ``block_feed`` columns, one per attempt, so a
fetch run lands next to archived fetches and feeds the same jobs. A block
whose every attempt failed is either left as a gap (the ledger holds later
blocks until a later run fills it) or fails the task, by choice.
"""

from __future__ import annotations

import datetime as dt
import json
import sys
import time
import urllib.error
import urllib.request
import uuid
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The request functions run on executors that need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Seconds before a request counts as unanswered.
REQUEST_TIMEOUT = 5.0
# Tries per block across endpoints before giving up on it.
BLOCK_ATTEMPTS = 3
# Unanswered requests in a row after which a task stops asking an endpoint.
MAX_STRIKES = 3
BLOCK_PATH = "/v1/chain/get_block"
INFO_PATH = "/v1/chain/get_info"

Transport = Callable[[str, float], tuple]

DOCUMENT_SCHEMA = ("request_id bigint, kind string, url string, http_status int, elapsed_ms int, "
                   "fetched_at timestamp_ntz, body string")
BLOCK_SCHEMA = ("block_num bigint, attempt int, url string, fetched_at timestamp_ntz, "
                "http_status int, body string, good boolean")


def http_get(url: str, timeout: float = REQUEST_TIMEOUT, payload: bytes | None = None) -> tuple:
    """GET (or POST when a payload is given) one url; (status, body), (None, None) if unanswered."""
    request = urllib.request.Request(url, data=payload, method="POST" if payload is not None else "GET")
    try:
        with urllib.request.urlopen(request, timeout=timeout) as answer:
            return answer.status, answer.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as error:
        return error.code, error.read().decode("utf-8", errors="replace")
    except (urllib.error.URLError, TimeoutError, OSError, ValueError):
        return None, None


def http_block(url: str, block_num: int, timeout: float = REQUEST_TIMEOUT) -> tuple:
    """Ask one endpoint for one block."""
    return http_get(url + BLOCK_PATH, timeout, json.dumps({"block_num_or_id": block_num}).encode())


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def fetch_documents(requests: DataFrame, transport: Transport = http_get, partitions: int | None = None,
                    timeout: float = REQUEST_TIMEOUT, pause: float = 0.0) -> DataFrame:
    """One fetch per request row (request_id, kind, url): status, latency, arrival time and body."""
    n = partitions or requests.sparkSession.sparkContext.defaultParallelism

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for request_id, kind, url in zip(pdf["request_id"].tolist(), pdf["kind"].tolist(), pdf["url"].tolist()):
                start = time.monotonic()
                status, body = transport(url, timeout)
                out.append((request_id, kind, url, status, int((time.monotonic() - start) * 1000), _now(), body))
                if pause:
                    time.sleep(pause)
            yield pd.DataFrame(out, columns=["request_id", "kind", "url", "http_status", "elapsed_ms", "fetched_at",
                                             "body"])

    return requests.select("request_id", "kind", "url").repartition(n).mapInPandas(run, DOCUMENT_SCHEMA)


def is_good_block(status, body, block_num: int) -> bool:
    """A 200 answer whose body is a JSON object for the block asked for."""
    if status != 200 or not body:
        return False
    try:
        doc = json.loads(body)
    except ValueError:
        return False
    return isinstance(doc, dict) and doc.get("block_num") == block_num


def ask_blocks(numbers: Iterable[int], urls: list[str], transport: Callable = http_block, attempts: int = BLOCK_ATTEMPTS,
               timeout: float = REQUEST_TIMEOUT, strikes: dict[str, int] | None = None) -> Iterator[tuple]:
    """Ask ranked endpoints for blocks one after the other; a row of BLOCK_SCHEMA for each attempt.

    ``strikes`` counts each endpoint's unanswered requests in a row, over all calls of a task.
    """
    strikes = {} if strikes is None else strikes
    for b in numbers:
        tried = 0
        for i in range(len(urls)):
            url = urls[(b + i) % len(urls)]
            if strikes.get(url, 0) >= MAX_STRIKES:
                continue
            status, body = transport(url, b, timeout)
            strikes[url] = 0 if status is not None else strikes.get(url, 0) + 1
            good = is_good_block(status, body, b)
            yield b, tried, url + BLOCK_PATH, _now(), status, body, good
            tried += 1
            if good or tried >= attempts:
                break
        if tried == 0:
            # Every endpoint is down for this task: the block is recorded as not asked.
            yield b, 0, None, _now(), None, None, False


def fetch_blocks(blocks: DataFrame, endpoints: list[str], transport: Callable = http_block,
                 attempts: int = BLOCK_ATTEMPTS, timeout: float = REQUEST_TIMEOUT,
                 fail_on_gap: bool = False, partitions: int | None = None, run_label: str | None = None) -> DataFrame:
    """Fetch each block_num with bounded failover; one row per attempt.

    ``endpoints`` is the ranked endpoint list, which travels with the tasks.
    Blocks are range-partitioned so each task asks for a run of consecutive
    blocks. Fetch ids are made from the run's label, a new one by default.
    """
    urls, run_label = list(endpoints), run_label or uuid.uuid4().hex
    if not urls:
        raise ValueError("no endpoints to fetch from")
    n = partitions or blocks.sparkSession.sparkContext.defaultParallelism

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        strikes: dict[str, int] = {}
        for pdf in batches:
            out = list(ask_blocks(pdf["block_num"].tolist(), urls, transport, attempts, timeout, strikes))
            gaps = {row[0] for row in out} - {row[0] for row in out if row[-1]}
            if gaps and fail_on_gap:
                raise RuntimeError(f"no good answer for blocks {sorted(gaps)[:10]}")
            yield pd.DataFrame(out, columns=["block_num", "attempt", "url", "fetched_at", "http_status", "body",
                                             "good"])

    fetched = blocks.select("block_num").repartitionByRange(n, "block_num").mapInPandas(run, BLOCK_SCHEMA)
    # Fetch ids are stable for a (block, attempt) within a run label.
    return fetched.withColumn("snapshot_id", F.abs(F.xxhash64(F.lit(run_label), "block_num", "attempt")))


def missing_blocks(feed: DataFrame, cursor: int, head: int) -> DataFrame:
    """Block numbers in cursor+1..head without a good fetch in the feed."""
    from ledgerflow.sources.blocks import fetch_index

    spark = feed.sparkSession
    wanted = spark.range(cursor + 1, head + 1).withColumnRenamed("id", "block_num")
    have = fetch_index(feed.filter(F.col("block_num").between(cursor + 1, head))).select("block_num")
    return wanted.join(have, "block_num", "left_anti")
