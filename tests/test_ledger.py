"""The golden ledger: parsing, validation, the frontier, settlement and daily flows."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from blockfeed import action, bare, block, feed, full, transfer
from ledgerflow.functions.names import name_to_id
from ledgerflow.operators import flows as FL
from ledgerflow.operators import ledger as L
from ledgerflow.operators import settlement as S


def golden_blocks(with_block_6=False):
    b2 = block(2, "2019-07-01T10:00:00.000", [
        full("01", "executed", [transfer("alice", "dice", "1.0000 EOS"),
                                action("bet", "dice", {"player": "alice"}),
                                transfer("dice", "alice", "1.5000 EOS")]),
        full("02", "executed", [transfer("bob", "dice", "2.0000 EOS")]),
    ])
    b3 = block(3, "2019-07-01T23:59:59.500", [
        full("03", "delayed", [transfer("alice", "dice", "4.0000 EOS")]),
        full("04", "delayed", [transfer("bob", "dice", "8.0000 EOS")]),
        full("05", "delayed", [action("create", "tok", {"issuer": "alice", "maximum_supply": "1000.00 TOK"})]),
        full("06", "delayed", [transfer("bob", "alice", "16.0000 EOS")]),
        full("07", "executed", [action("transfer", "eosio.token", "a1b2c3")]),
        bare("0f", "executed"),
        full("10", "delayed", [transfer("carol", "bob", "0.1000 EOS")]),
    ])
    b4 = block(4, "2019-07-02T00:00:00.000", [
        bare("03", "executed"), bare("04", "expired"), bare("05", "executed"), bare("99", "executed"),
        full("08", "executed", [transfer("dice", "dice", "0.2500 EOS")]),
        full("0f", "delayed", [transfer("carol", "bob", "3.0000 EOS")]),
        bare("0f", "expired"),
        bare("10", "executed"),
    ])
    b5 = block(5, "2019-07-03T00:00:00.000", [
        full("09", "executed", [transfer("alice", "dice", "32.0000 EOS")]),
        full("0b", "executed", [transfer("carol", None, "1.0000 EOS")]),
        full("0c", "executed", [transfer("carol", "bob", None)]),
        full("0d", "executed", [transfer("carol", "bob", "1.0 ABCDEFGHI")]),
        full("0e", "executed", [transfer("carol", "bob", "2.0000 TOK", contract="tok",
                                         timestamp="1999-01-01T00:00:00", close_block_num=77)]),
        full("11", "executed", [transfer("carol", "bob", "2.0000 TOK", contract="other.tok")]),
        bare("10", "hard_fail"),
    ])
    b7 = block(7, "2019-07-04T00:00:00.000", [full("0a", "executed", [transfer("bob", "dice", "64.0000 EOS")])])
    blocks = [(2, b2), (3, b3), (4, b4), (5, b5), (7, b7)]
    if with_block_6:
        blocks.append((6, block(6, "2019-07-03T12:00:00.000", [])))
    return blocks


def dice_contracts(spark):
    # The same contract in two dapps.
    return spark.createDataFrame([("dice", 1), ("dice", 2)], "name string, dapp_id int").select(
        name_to_id(F.col("name")).alias("contract"), "dapp_id")


@pytest.fixture(scope="module")
def ledger(spark):
    # Repeated fetches, an error page and a truncated body must change nothing.
    extra = [(2, 200, golden_blocks()[0][1]), (5, 500, '{"code":500}'), (5, 200, golden_blocks()[3][1][:40])]
    return L.Ledger(feed(spark, golden_blocks(), extra), cursor=1)


def key(row):
    return (row["block_num"], bytes(row["transaction_id"]).hex()[:2], row["action_num"])


def test_frontier_and_counts(ledger):
    assert ledger.frontier == 5
    transfers = {key(r): r for r in ledger.transfers.collect()}
    assert len(ledger.tokens.collect()) == 1
    assert ledger.outcomes.count() == 8
    assert (2, "01", 0) in transfers and (2, "01", 2) in transfers
    assert transfers[(5, "0b", 0)]["to_account"] == 0
    assert transfers[(5, "0e", 0)]["day"].isoformat() == "2019-07-03"
    assert transfers[(5, "0e", 0)]["close_block_num"] is None


def test_rejects(ledger):
    reasons = {key(r): r["reason"] for r in ledger.rejects.collect()}
    assert reasons == {(3, "07", 0): "not_object", (5, "0c", 0): "missing_asset", (5, "0d", 0): "long_symbol"}


def test_settlement(ledger):
    settled = {key(r): r for r in S.settle_transfers(ledger.transfers, ledger.outcomes).collect()}
    assert settled[(3, "03", 0)]["transaction_status"] == 0
    assert settled[(3, "03", 0)]["close_block_num"] == 4
    assert settled[(3, "03", 0)]["day"].isoformat() == "2019-07-02"
    assert settled[(3, "04", 0)]["transaction_status"] == 4
    assert settled[(3, "06", 0)]["day"].isoformat() == "1970-01-01"
    # An outcome in an earlier block does not settle; the one in the same block does.
    assert settled[(4, "0f", 0)]["transaction_status"] == 4
    assert settled[(4, "0f", 0)]["close_block_num"] == 4
    # Two outcomes settle once, by the lowest block.
    assert settled[(3, "10", 0)]["transaction_status"] == 0 and settled[(3, "10", 0)]["close_block_num"] == 4
    assert len(settled) == ledger.transfers.count()


def test_token_settlement(ledger):
    [token] = S.settle_tokens(ledger.tokens, ledger.outcomes).collect()
    assert token["transaction_status"] == 0 and token["close_block_num"] == 4
    assert token["maximum_supply"] == Decimal("1000.00") and token["amount_scale"] == 2


def test_daily_flows(spark, ledger):
    settled = S.settle_transfers(ledger.transfers, ledger.outcomes)
    flows = FL.daily_flows(settled, dice_contracts(spark)).collect()
    got = sorted((r["day"].isoformat(), r["direction"], r["total_quantity"], r["transfer_count"],
                  r["from_count"], r["to_count"]) for r in flows)
    assert got == [
        ("2019-07-01", 0, Decimal("1.5"), 1, 1, 1),
        ("2019-07-01", 1, Decimal("3.0"), 2, 2, 1),
        ("2019-07-02", 0, Decimal("0.25"), 1, 1, 1),
        ("2019-07-02", 1, Decimal("4.25"), 2, 2, 1),
    ]


def test_symbol_on_two_contracts_is_two_tokens(ledger):
    rows = ledger.transfers.filter(F.col("token_name") == "TOK").select("action_contract").distinct().count()
    assert rows == 2


def test_empty_block_closes_the_day(spark):
    led = L.Ledger(feed(spark, golden_blocks(with_block_6=True)), cursor=1)
    assert led.frontier == 7
    settled = S.settle_transfers(led.transfers, led.outcomes)
    days = {r["day"].isoformat() for r in FL.daily_flows(settled, dice_contracts(spark)).collect()}
    assert days == {"2019-07-01", "2019-07-02", "2019-07-03"}
