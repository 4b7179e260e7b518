"""Queries that read, rank or render stored rows, against plain loops over the given tables."""

import datetime as dt
import json
import os
import re
from collections import Counter
from decimal import Decimal as D

import pytest
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import functions as F

from ledgerflow.operators import export as X
from ledgerflow.operators import flows as FL
from ledgerflow.plans import queries as q
from ledgerflow.session import materialize
from ledgerflow.sources.blocks import block_scan

NAME_SYMBOLS = ".12345abcdefghijklmnopqrstuvwxyz"


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def ledger(spark, folder):
    return materialize(q.ledger_settle(spark, folder), "test-ledger")


def _table(spark, folder, name):
    return spark.read.parquet(f"{folder}/{name}.parquet")


def test_block_scan_reads_a_range_of_good_blocks(spark, folder):
    feed = _table(spark, folder, "block_feed")
    blocks = {}
    for r in feed.orderBy("snapshot_id").collect():
        try:
            body = json.loads(r.body) if r.http_status == 200 else None
        except ValueError:
            body = None
        if isinstance(body, dict) and body.get("block_num") == r.block_num and r.block_num not in blocks:
            blocks[r.block_num] = (r.block_num, dt.datetime.fromisoformat(body["timestamp"]), len(body["transactions"]), r.snapshot_id)
    assert sorted(tuple(r) for r in q.block_scan(spark, folder).collect()) == sorted(blocks.values())
    some = sorted(tuple(r) for r in block_scan(feed, after=100, count=50, head=130).collect())
    assert some == [blocks[n] for n in range(101, 131) if n in blocks]


def test_replayed_facts_are_stored_once(spark, folder):
    whole = q.ledger_ingest(spark, folder).select("block_num", "transaction_id", "action_num", "quantity", "token_name")
    found = q.replay_dedupe(spark, folder)
    assert found.count() == whole.count() and found.exceptAll(whole).isEmpty()


def test_ranking_of_folded_counters(spark, folder):
    rows = {r.url: [r.id, r.success_count, r.fail_count, r.elapsed_milliseconds]
            for r in _table(spark, folder, "node_registry").collect()}
    for r in _table(spark, folder, "request_log").orderBy("seq").collect():
        row = rows.setdefault(r.url, [None, 0, 0, 0])
        row[1 if r.ok else 2] += 1
        row[3] += r.elapsed_ms if r.ok else 0
        if row[1] & 128 or row[2] & 128:
            row[1:] = [x >> 1 for x in row[1:]]
    scored = sorted(((-(s / (s + f) if s + f else -1), e / s if s else 10000.0, -1 if i is None else i, i, url)
                     for url, (i, s, f, e) in rows.items()))[:50]
    expected = [(n, i, url, -durability, velocity) for n, (durability, velocity, _, i, url) in enumerate(scored, 1)]
    assert [tuple(r) for r in q.node_ranking(spark, folder).orderBy("rank").collect()] == expected


def _name(number):
    bits = f"{int(number):064b}"
    digits = [int(bits[i:i + 5], 2) for i in range(0, 60, 5)] + [int(bits[60:], 2)]
    return "".join(NAME_SYMBOLS[d] for d in digits).rstrip(".") if number else None


def test_ledger_export_is_readable(spark, folder, ledger):
    expected = []
    for r in ledger.collect():
        digits = f"{r.quantity:.{r.amount_scale}f}"
        expected.append((r.block_num, bytes(r.transaction_id).hex(), r.action_num, _name(r.action_contract), _name(r.from_account),
                         _name(r.to_account), f"{digits} {r.token_name}",
                         bytes(r.memo_utf8).decode(errors="replace") if r.memo_utf8 is not None else "", r.transaction_status, r.day))
    assert sorted((tuple(r) for r in q.ledger_export(spark, folder).collect()), key=str) == sorted(expected, key=str)


def test_amount_texts_keep_all_digits(spark):
    amounts = ["0.000000000000000001", "-12345678901234567890.123456789012345678", "5", "-0.5"]
    df = spark.createDataFrame([(D(a),) for a in amounts], "a decimal(38,18)")
    found = [tuple(r) for r in df.select(X.asset_text(F.col("a"), F.lit(18), F.lit("X")), X.decimal_text(F.col("a"))).collect()]
    assert found == [(f"{a} X" if len(a) > 19 else f"{D(a):.18f} X", a) for a in amounts]


def test_terms_of_each_dapp(spark, folder):
    stop = set(StopWordsRemover.loadDefaultStopWords("english"))
    counts = Counter()
    for r in q.catalog_load(spark, folder).collect():
        text = " ".join(x for x in (r.slug, r.title, r.description, r.url, r.category) if x is not None).lower()
        counts.update((r.id, term) for term in re.findall(r"[^\W_]+", text) if term not in stop)
    assert {(r.dapp_id, r.term): r.n for r in q.dapp_terms(spark, folder).collect()} == counts


def test_ranges_of_days(spark, folder, ledger):
    days = sorted(r.day for r in FL.closed_days(ledger).collect())
    rows = lambda df: Counter((r.day, r.block_num, bytes(r.transaction_id), r.action_num) for r in df.collect())
    stored = rows(ledger)
    assert rows(q.day_range_read(spark, folder)) == {k: n for k, n in stored.items() if days[0] <= k[0] <= days[-1]}
    one = q.day_range_read(spark, folder, days[3], days[4])
    assert rows(one) == {k: n for k, n in stored.items() if k[0] in days[3:5]}
    # Folders of other days are not opened.
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^]]*day#\d+ >= " + str(days[3]), plan)
    assert one.filter("token_name is null or memo_utf8 is null or transaction_expiration is null").count() == 0
    assert q.day_range_read(spark, folder, days[4], days[3]).count() == 0
