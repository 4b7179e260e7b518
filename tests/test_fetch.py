"""Connectors with made-up transports: failover, dead endpoints, gaps and landing the rows."""

import pytest
from pyspark.sql import functions as F

from blockfeed import block, full, transfer
from ledgerflow.operators import ledger as L
from ledgerflow.session import work_dir
from ledgerflow.sources import fetch
from ledgerflow.sources.chain import block_source


def blocks_frame(spark, numbers):
    return spark.createDataFrame([(n,) for n in numbers], "block_num bigint")


def made_up_chain():
    """A transport over three made-up endpoints: one never answers, one errors, one serves blocks."""
    bodies = {n: block(n, "2019-07-01T10:00:00.000", [full("01", "executed", [transfer("alice", "bob", "1.0000 EOS")])])
              for n in range(40)}
    bodies[13] = '{"timestamp":'  # a truncated body

    def transport(url, block_num, timeout):
        if "down" in url:
            return None, None
        if "broken" in url:
            return 500, '{"code":500}'
        return 200, bodies[block_num]
    return transport


ENDPOINTS = ["https://down.invalid", "https://broken.invalid", "https://good.invalid"]


def test_failover_reaches_the_good_endpoint(spark):
    rows = fetch.fetch_blocks(blocks_frame(spark, range(10, 16)), ENDPOINTS, made_up_chain(),
                              partitions=2).collect()
    by_block = {}
    for r in rows:
        by_block.setdefault(r["block_num"], []).append(r)
    for b, tries in by_block.items():
        assert len(tries) <= 3
        assert [t["attempt"] for t in tries] == list(range(len(tries)))
        assert tries[-1]["good"] == (b != 13)
    assert len({r["snapshot_id"] for r in rows}) == len(rows)


def test_dead_endpoint_is_skipped_after_strikes(spark):
    rows = fetch.fetch_blocks(blocks_frame(spark, range(0, 30)), ENDPOINTS, made_up_chain(),
                              partitions=1).collect()
    asked_down = [r for r in rows if r["url"] and "down" in r["url"]]
    assert len(asked_down) == fetch.MAX_STRIKES


def test_gap_fails_the_task_when_asked(spark):
    with pytest.raises(Exception):
        fetch.fetch_blocks(blocks_frame(spark, [13]), ENDPOINTS, made_up_chain(), fail_on_gap=True).collect()


def test_fetched_rows_feed_the_ledger(spark):
    fetched = fetch.fetch_blocks(blocks_frame(spark, range(2, 8)), ENDPOINTS, made_up_chain(), partitions=3)
    feed = fetched.select("snapshot_id", "block_num", "url", "fetched_at", "http_status",
                          F.coalesce("body", F.lit("")).alias("body"))
    led = L.Ledger(feed, cursor=1)
    assert led.frontier == 7
    assert led.transfers.count() == 6


def test_documents_keep_status_and_latency(spark):
    def transport(url, timeout):
        return (404, "missing") if url.endswith("/0") else (200, "page " + url)

    requests = spark.createDataFrame([(i, "detail", f"https://dir.invalid/app/{i}") for i in range(5)],
                                     "request_id bigint, kind string, url string")
    rows = {r["request_id"]: r for r in fetch.fetch_documents(requests, transport, partitions=2).collect()}
    assert rows[0]["http_status"] == 404 and rows[3]["body"] == "page https://dir.invalid/app/3"
    assert all(r["elapsed_ms"] >= 0 and r["fetched_at"] is not None for r in rows.values())


def _source(spark, way, **options):
    return way.format("ledger_blocks").options(endpoints=",".join(ENDPOINTS), blocksPerTask=4, **options).load()


def test_blocks_as_a_data_source(spark):
    spark.dataSource.register(block_source(made_up_chain(), lambda url: 12 if "good" in url else None))
    rows = _source(spark, spark.read, first=2)
    assert rows.rdd.getNumPartitions() == 3
    led = L.Ledger(rows, cursor=1)
    assert (led.frontier, led.transfers.count()) == (12, 11)
    assert _source(spark, spark.read, first=2, last=5).select("block_num").distinct().count() == 4


def test_a_restarted_stream_goes_on_after_its_last_block(spark):
    root = work_dir(spark, "block-source")

    def run(head):
        spark.dataSource.register(block_source(made_up_chain(), lambda url: head if "good" in url else None))
        stream = _source(spark, spark.readStream, first=2).writeStream.format("parquet").option("path", f"{root}/landed")
        query = stream.option("checkpointLocation", f"{root}/checkpoint").start()
        query.processAllAvailable()
        query.stop()
        return spark.read.parquet(f"{root}/landed").filter("http_status = 200").select("block_num").collect()

    assert sorted(r.block_num for r in run(7)) == list(range(2, 8))
    # The chain has grown; earlier blocks are not fetched again.
    assert sorted(r.block_num for r in run(12)) == list(range(2, 13))
