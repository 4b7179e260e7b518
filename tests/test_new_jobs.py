"""Jobs over hand-made rows: dapp totals, rate history, registry updates, exports and layouts."""

import datetime as dt
import os
from decimal import Decimal as D

from pyspark.sql import functions as F

from ledgerflow import session
from ledgerflow.operators import catalog as C
from ledgerflow.operators import endpoints as E
from ledgerflow.operators import export as X
from ledgerflow.operators import flows as FL
from ledgerflow.operators import prices as P
from ledgerflow.plans import sinks
from ledgerflow.session import work_dir
from ledgerflow.sources.tables import with_null_defaults

DAY = dt.date(2019, 7, 1)


def test_dapp_totals_sum_all_contracts(spark):
    flows = spark.createDataFrame([
        (D(9), "EOS", D(1), 0, D("1.5"), 2, 1, 1, DAY), (D(9), "EOS", D(2), 0, D("2"), 1, 1, 1, DAY),
        (D(9), "EOS", D(2), 1, D("4"), 3, 1, 1, DAY), (D(8), "EOS", D(1), 1, None, 1, 1, 1, DAY)], FL.FLOW_SCHEMA)
    contracts = spark.createDataFrame([(D(1), 10), (D(2), 10), (D(2), 11), (None, 12), (D(7), 13)],
                                      "contract decimal(20,0), dapp_id int")
    rows = {(r.dapp_id, int(r.action_contract)): tuple(r)[4:] for r in FL.dapp_totals(flows, contracts).collect()}
    assert rows == {(10, 9): (D(4), D("3.5"), 3, 3), (11, 9): (D(4), D(2), 3, 1), (10, 8): (None, D(0), 1, 0)}


def test_rate_history_opens_versions_on_change(spark):
    best = spark.createDataFrame(
        [(1, "c", "A", D(1), D(2)), (2, "c", "A", D(1), D(2)), (4, "c", "A", D(3), D(2)), (7, "c", "A", D(1), None),
         (8, "c", "A", D(1), None), (5, "c", "B", D(1), D(2))],
        "snapshot_id bigint, contract string, symbol string, eos_rate decimal(22,12), usd_rate decimal(38,22)")
    found = sorted((r.symbol, r.valid_from, r.valid_to) for r in P.rate_history(best).collect())
    assert found == [("A", 1, 4), ("A", 4, 7), ("A", 7, None), ("B", 5, None)]


def test_counters_of_rows_that_share_a_url_and_of_two_runs(spark):
    registry = spark.createDataFrame([(1, "a", 0, 3, 0), (2, "a", 127, 0, 9), (3, "b", 300, 130, 7)],
                                     "id int, url string, success_count int, fail_count int, elapsed_milliseconds int")
    log = spark.createDataFrame([(i, "a", i % 5 > 0, 10) for i in range(500)] + [(900, "b", True, 1), (901, "b", False, 5)],
                                "seq bigint, url string, ok boolean, elapsed_ms int")

    def updated(rows, requests):
        return E.update_nodes(rows, E.node_counters(rows, requests))

    def by_hand(s, f, e, url):
        for r in sorted(log.filter(F.col("url") == url).collect(), key=lambda r: r.seq):
            s, f, e = (s + 1, f, e + r.elapsed_ms) if r.ok else (s, f + 1, e)
            if s & 128 or f & 128:
                s, f, e = s >> 1, f >> 1, e >> 1
        return s, f, e

    once = {r.id: tuple(r)[2:] for r in updated(registry, log).collect()}
    assert once == {r.id: by_hand(*tuple(r)[2:], r.url) for r in registry.collect()}
    halves = updated(updated(registry, log.filter("seq < 233")), log.filter("seq >= 233"))
    assert {r.id: tuple(r)[2:] for r in halves.collect()} == once


def test_exports_are_plain_text_in_either_sql_mode(spark):
    df = spark.createDataFrame([(D("0.0000001"), 7), (D("-12.5"), 1), (D("3"), 0), (None, 2)], "a decimal(38,18), s int")
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        for mode in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", mode)
            rows = df.select(X.asset_text(F.col("a"), F.col("s"), F.lit("EOS")), X.decimal_text(F.col("a"))).collect()
            assert [tuple(r) for r in rows] == [
                ("0.0000001 EOS", "0.0000001"), ("-12.5 EOS", "-12.5"), ("3 EOS", "3"), (None, None)]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_a_backslash_in_a_slug_is_a_character(spark):
    slugs = spark.createDataFrame([("a\\b",), ("a_c",)], "slug string")
    stored = spark.createDataFrame([(1, "A\\b"), (2, "axc"), (3, "ab")], "id int, slug string")
    assert {r.id for r in C.match_slugs(slugs, stored, wildcards=True).collect()} == {1, 2}


def test_a_common_key_fills_several_files(spark):
    rows = spark.range(20_000).select(F.col("id").alias("block_num"), F.lit(DAY).alias("day"), F.lit(5).alias("party"))
    path = work_dir(spark, "layout-test")
    # Spark joins small partitions into one; large ones stay apart as they do here.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sinks.write_transfers(rows, f"{path}/days", mode="overwrite")
        sinks.cluster_for_lookup(rows, f"{path}/party", "party", files=4)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    for name in ("days", "party"):
        assert len(spark.read.parquet(f"{path}/{name}").inputFiles()) >= 4


def test_one_layout_serves_lookups_by_each_column(spark):
    """Made-up transfers, half of them in one token: a lookup by any column meets few of the files."""
    rows = spark.range(20_000).select(
        F.col("id").alias("block_num"), F.pmod(F.xxhash64("id", F.lit(1)), F.lit(500)).alias("sender"),
        F.pmod(F.xxhash64("id", F.lit(2)), F.lit(500)).alias("receiver"),
        F.when(F.pmod(F.xxhash64("id"), F.lit(2)) == 0, 7).otherwise(F.pmod(F.xxhash64("id", F.lit(3)), F.lit(90))).alias("token"))
    path = work_dir(spark, "lookup-test")
    columns = ["sender", "receiver", "token"]
    sinks.cluster_for_lookup(rows, path, columns, files=256)
    files = spark.read.parquet(path).groupBy(F.input_file_name()).agg(
        *[f(c).alias(f"{c}_{n}") for c in columns for n, f in (("low", F.min), ("high", F.max))]).collect()
    for column in columns:
        met = [sum(f[f"{column}_low"] <= key <= f[f"{column}_high"] for f in files) for key in (20, 41, 77)]
        assert max(met) < len(files) / 2, (column, met, len(files))
    assert spark.read.parquet(path).exceptAll(rows).count() == 0


def test_null_defaults_by_type(spark):
    row = spark.createDataFrame([(None,) * 5], "n int, k int, t string, b binary, i timestamp_ntz")
    assert tuple(with_null_defaults(row, keep=("k",)).first()) == (0, None, "", b"", dt.datetime(1970, 1, 1))


def test_release_removes_only_own_folders(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "_work_dirs", [])
    kept = str(tmp_path / "kept")
    spark.range(3).write.parquet(kept)
    made = session.materialize(spark.range(5)).inputFiles()[0]
    session.release(spark)
    assert spark.read.parquet(kept).count() == 3
    assert not os.path.exists(made.removeprefix("file://"))
