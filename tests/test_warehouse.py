"""Stored-table jobs: reruns add nothing, steps in pieces equal one batch run."""

import random
from decimal import Decimal as D

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from blockfeed import feed
from test_ledger import dice_contracts, golden_blocks
from test_streams import golden_feed, same_rows
from ledgerflow.functions.codes import PENDING_DAY
from ledgerflow.functions.names import name_to_id
from ledgerflow.operators import flows as FL
from ledgerflow.operators import ledger as L
from ledgerflow.operators import settlement as S
from ledgerflow.plans import warehouse as W
from ledgerflow.session import work_dir


def fresh(spark):
    return W.Warehouse(spark, work_dir(spark, "wh-test"))


def batch(spark, fetches):
    led = L.Ledger(fetches, cursor=1)
    return led, S.settle_transfers(led.transfers, led.outcomes)


def test_ingest_rerun_and_replay_add_nothing(spark):
    fetches = golden_feed(spark)
    wh = fresh(spark)
    W.ingest(wh, fetches.filter("block_num <= 4"), cursor=1)
    assert wh.progress()["last_block"] == 4
    # A run that failed before recording progress runs again from the same cursor.
    W.ingest(wh, fetches.filter("block_num <= 4"), cursor=1)
    # The next run replays blocks 2-4 along with the new ones.
    W.ingest(wh, fetches)
    led, _ = batch(spark, fetches)
    assert wh.progress()["last_block"] == 7
    assert same_rows(wh.transfers(), led.transfers)
    assert same_rows(wh.read("outcomes").select(*L.OUTCOME_COLUMNS), led.outcomes)
    assert wh.transfers().filter(F.col("day") == PENDING_DAY).count() > 0


def test_settle_moves_rows_out_of_the_pending_day(spark):
    fetches = golden_feed(spark)
    wh = fresh(spark)
    W.ingest(wh, fetches, cursor=1)
    W.settle(wh)
    led, settled = batch(spark, fetches)
    assert same_rows(wh.transfers(), settled)
    assert same_rows(wh.tokens(), S.settle_tokens(led.tokens, led.outcomes))
    pending = wh.stored_version("pending")
    assert pending.filter(F.col("close_block_num").isNotNull()).count() == 0
    # Settling again (a rerun after a failure) changes nothing.
    wh.set_progress(settled_through=None)
    W.settle(wh)
    assert same_rows(wh.transfers(), settled)


def test_interrupted_writes_lose_and_double_nothing(spark, monkeypatch):
    fetches = golden_feed(spark)
    led, settled = batch(spark, fetches)
    tokens = S.settle_tokens(led.tokens, led.outcomes)
    real = DataFrameWriter.parquet

    def ingest(wh):
        W.ingest(wh, fetches, cursor=1)

    # The writes of each job after which it is stopped once: the first, one in the middle, and the last ones.
    for job, stops in ((ingest, (1, 5)), (W.settle, (1, 2, 3, 4))):
        for stop in stops:
            wh = fresh(spark)
            if job is W.settle:
                ingest(wh)
            writes = [0]

            def parquet(self, path, *args, **kwargs):
                real(self, path, *args, **kwargs)
                writes[0] += path.startswith(wh.root)
                if writes[0] == stop:
                    raise OSError("stopped")

            monkeypatch.setattr(DataFrameWriter, "parquet", parquet)
            with pytest.raises(OSError):
                job(wh)
            monkeypatch.setattr(DataFrameWriter, "parquet", real)
            wh = W.Warehouse(spark, wh.root)
            if job is W.settle:
                # Readers see each transfer once, also before the job runs again.
                assert wh.transfers().count() == settled.count()
            else:
                job(wh)
            W.settle(wh)
            assert same_rows(wh.transfers(), settled)
            assert same_rows(wh.tokens(), tokens)


def test_settlement_leaves_the_files_of_a_day_alone(spark):
    wh = fresh(spark)
    W.ingest(wh, golden_feed(spark), cursor=1)
    before = set(wh.read("transfers").inputFiles())
    W.settle(wh)
    assert before < set(wh.read("transfers").inputFiles())


def test_rollup_in_two_runs_equals_one(spark):
    fetches = golden_feed(spark)
    contracts = dice_contracts(spark)
    wh = fresh(spark)
    W.ingest(wh, fetches.filter("block_num <= 4"), cursor=1)
    W.settle(wh)
    W.rollup(wh, contracts)
    first_days = {r["day"].isoformat() for r in wh.flows().select("day").distinct().collect()}
    assert first_days == {"2019-07-01"}
    W.ingest(wh, fetches)
    W.settle(wh)
    W.rollup(wh, contracts)
    _, settled = batch(spark, fetches)
    assert same_rows(wh.flows(), FL.daily_flows(settled, contracts))
    assert wh.progress()["last_day"].isoformat() == "2019-07-03"


def test_rebuild_on_contract_change_clears_emptied_days(spark):
    fetches = feed(spark, golden_blocks(with_block_6=True))
    wh = fresh(spark)
    W.ingest(wh, fetches, cursor=1)
    W.settle(wh)
    W.rollup(wh, dice_contracts(spark))
    assert wh.flows().count() > 0
    # Only carol is a dapp now: she sends only on 2019-07-03, so the dice days disappear.
    carol = spark.createDataFrame([("carol",)], "name string").select(name_to_id(F.col("name")).alias("contract"))
    assert W.rebuild_flows(wh, carol)
    _, settled = batch(spark, fetches)
    assert same_rows(wh.flows(), FL.daily_flows(settled, carol))
    assert not W.rebuild_flows(wh, carol)


def test_flows_follow_random_contract_sets(spark):
    """After every change the table equals a full rollup; days without a changed contract keep their files."""
    wh = fresh(spark)
    W.ingest(wh, feed(spark, golden_blocks(with_block_6=True)), cursor=1)
    W.settle(wh)
    ledger = wh.transfers()
    parties = sorted({r[0] for r in ledger.select("from_account").union(ledger.select("to_account")).collect()})
    rnd = random.Random(4)
    for _ in range(3):
        chosen = spark.createDataFrame([(p,) for p in rnd.sample(parties, rnd.randint(1, len(parties)))], "contract decimal(20,0)")
        W.rebuild_flows(wh, chosen)
        assert same_rows(wh.flows(), FL.daily_flows(ledger, chosen))
    before = set(wh.read("flows").inputFiles())
    W.rebuild_flows(wh, chosen.unionByName(spark.createDataFrame([(D(77),)], "contract decimal(20,0)")))
    assert set(wh.read("flows").inputFiles()) == before


def test_ingest_leaves_earlier_files_alone(spark):
    fetches = golden_feed(spark)
    wh = fresh(spark)
    W.ingest(wh, fetches.filter("block_num <= 4"), cursor=1)
    tables = {name: set(wh.read(name).inputFiles()) for name in ("transfers", "tokens", "pending")}
    W.ingest(wh, fetches)
    assert all(files <= set(wh.read(name).inputFiles()) for name, files in tables.items())


def test_catalog_snapshots_keep_ids_and_reset_the_rollup(spark, data_dir):
    import os

    from ledgerflow.operators import catalog as C
    from ledgerflow.sources.tables import read_table

    pages = read_table(spark, os.path.join(data_dir, "sf0.001"), "dapp_feed")
    wh = fresh(spark)
    wh.set_progress(last_day=W.FIRST_DAY.replace(year=2019, month=7, day=5), contracts_hash="none")
    first = W.load_catalog(wh, pages)
    assert wh.progress()["last_day"] == W.FIRST_DAY
    assert same_rows(first, C.catalog_load(pages).select(*C.CATALOG_COLUMNS))
    assert same_rows(wh.snapshot("dapp_contracts"), C.contract_rows(C.catalog_load(pages)))
    # Loading the same pages again is a new version with the same ids and contracts.
    wh.set_progress(contracts_hash=W.contract_fingerprint(wh.snapshot("dapp_contracts")),
                    last_day=W.FIRST_DAY.replace(year=2019, month=7, day=5))
    second = W.reload_catalog(wh, pages, first)
    assert wh.latest_version("dapps") == 2
    assert same_rows(second, first)
    assert wh.progress()["last_day"].isoformat() == "2019-07-05"
