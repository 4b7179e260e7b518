"""Endpoint scores, decayed counters and registry sync on made-up endpoints."""

import datetime as dt
import json

import numpy as np

from ledgerflow.operators import counters
from ledgerflow.operators import endpoints as E
from ledgerflow.sources.nodes import MAIN_CHAIN_ID

REG = "id int, url string, success_count int, fail_count int, elapsed_milliseconds int"
LOG = "seq bigint, url string, ok boolean, elapsed_ms int, requested_at timestamp_ntz"


def test_scores(spark):
    reg = spark.createDataFrame([(1, "a", 0, 0, 0), (2, "b", 0, 3, 0), (3, "c", 4, 1, 100)], REG)
    got = {r["id"]: (r["velocity"], r["durability"]) for r in E.node_scores(reg).collect()}
    assert got == {1: (10000.0, -1.0), 2: (10000.0, 0.0), 3: (25.0, 0.8)}


def test_halving(spark):
    reg = spark.createDataFrame([(1, "https://a.invalid", 0, 3, 0)], REG)
    t = dt.datetime(2019, 7, 1)
    log = spark.createDataFrame([(i, "https://a.invalid", True, 10, t) for i in range(128)]
                                + [(200, "https://new.invalid", False, 5000, t)], LOG)
    got = {r["url"]: (r["id"], r["success_count"], r["fail_count"], r["elapsed_milliseconds"])
           for r in E.node_counters(reg, log).collect()}
    assert got == {"https://a.invalid": (1, 64, 1, 640), "https://new.invalid": (None, 0, 1, 0)}


def test_fold_matches_a_plain_loop(spark):
    import random

    rnd = random.Random(7)
    t = dt.datetime(2019, 7, 1)
    urls = [f"https://n{i}.invalid" for i in range(5)]
    reg_rows = [(i + 1, u, rnd.randint(0, 200), rnd.randint(0, 200), rnd.randint(0, 9999)) for i, u in enumerate(urls)]
    log_rows = [(s, rnd.choice(urls), rnd.random() < 0.8, rnd.randint(1, 500), t) for s in range(3000)]
    expect = {}
    for _id, u, s, f, e in reg_rows:
        expect[u] = [s, f, e]
    for _seq, u, ok, ms, _t in sorted(log_rows):
        c = expect[u]
        if ok:
            c[0] += 1
            c[2] += ms
        else:
            c[1] += 1
        if c[0] & 128 or c[1] & 128:
            c[:] = [c[0] >> 1, c[1] >> 1, c[2] >> 1]
    rnd.shuffle(log_rows)
    out = E.node_counters(spark.createDataFrame(reg_rows, REG), spark.createDataFrame(log_rows, LOG)).collect()
    assert {r["url"]: [r["success_count"], r["fail_count"], r["elapsed_milliseconds"]] for r in out} == expect


def test_discovery(spark):
    t = dt.datetime(2019, 7, 1)
    directory = spark.createDataFrame([(1, "https://dir.invalid", t, json.dumps([
        {"name": "p", "isNode": True, "nodes": [
            {"http_server_address": "", "https_server_address": "new-main.invalid"},
            {"http_server_address": "new-other.invalid", "https_server_address": ""},
            {"http_server_address": "", "https_server_address": "old-other.invalid"},
            {"http_server_address": "", "https_server_address": "old-down.invalid"},
        ]},
        {"name": "q", "isNode": False, "nodes": [{"http_server_address": "skip.invalid"}]},
    ]))], "fetch_id bigint, url string, fetched_at timestamp_ntz, body string")
    main = json.dumps({"chain_id": MAIN_CHAIN_ID, "last_irreversible_block_num": 10})
    other = json.dumps({"chain_id": "0" * 64, "last_irreversible_block_num": 10})
    probes = spark.createDataFrame([
        (1, "https://new-main.invalid", t, 200, 40, main),
        (2, "http://new-other.invalid", t, 200, 40, other),
        (3, "https://old-other.invalid", t, 200, 40, other),
        (4, "https://old-down.invalid", t, None, 5000, None),
    ], "probe_id bigint, url string, probed_at timestamp_ntz, http_status int, elapsed_ms int, body string")
    registry = spark.createDataFrame([(5, "https://old-other.invalid", 1, 1, 1),
                                      (6, "https://old-down.invalid", 2, 2, 2)], REG)
    got = {r["url"]: (r["id"], r["success_count"], r["fail_count"], r["elapsed_milliseconds"])
           for r in E.node_discovery(directory, probes, registry).collect()}
    assert got == {"https://old-down.invalid": (6, 2, 2, 2), "https://new-main.invalid": (7, 1, 0, 40)}


def test_a_busy_log_is_folded_in_parts(spark, monkeypatch):
    """A made-up log of one endpoint, split over many tasks, gives what a plain loop gives."""
    rnd = np.random.default_rng(5)
    ok, elapsed = rnd.random(30_000) < .9, rnd.integers(0, 5000, 30_000)
    for busy in (True, False):
        monkeypatch.setattr(E, "SPLIT", 9_000 if busy else 10 ** 9)
        log = spark.createDataFrame(
            [(i * 3, "busy" if i % 10 else "quiet", bool(o), int(t)) for i, (o, t) in enumerate(zip(ok, elapsed))],
            "seq bigint, url string, ok boolean, elapsed_ms int")
        seeds = [(1, "busy", 2 ** 31 - 200, 300, 77), (2, "busy", 0, 127, 2 ** 31 - 1), (3, "quiet", 5, 5, 5), (4, "idle", 300, 1, 2)]
        registry = spark.createDataFrame(seeds, "id int, url string, success_count int, fail_count int, elapsed_milliseconds int")
        expected = []
        for node, url, s, f, e in seeds:
            for i in range(30_000):
                if url == ("busy" if i % 10 else "quiet"):
                    s, f, e = (s + 1, f, e + int(elapsed[i])) if ok[i] else (s, f + 1, e)
                    if s & 128 or f & 128:
                        s, f, e = s >> 1, f >> 1, e >> 1
            expected.append((node, url, s, f, e))
        assert sorted(tuple(r) for r in E.node_counters(registry, log).collect()) == expected


def test_effects_hold_for_any_counters():
    rnd = np.random.default_rng(1)
    for share in (0.02, 0.5, 0.95, 1.0):
        for size in (1, 300, 4000):
            ok, elapsed = rnd.random(size) < share, rnd.integers(0, 5000, size)
            found = [b"", b"", *(x.tobytes() for x in counters.effects(ok, elapsed))]
            for _ in range(40):
                start = [int(rnd.integers(0, 128)), int(rnd.integers(0, 128)), int(rnd.integers(0, 2 ** int(rnd.integers(1, 40))))]
                assert counters.apply(start, found) == counters.advance(start, ok, elapsed)
