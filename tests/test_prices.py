"""Feed priority and small rates: a made-up snapshot with a base price of 5 USD."""

import datetime as dt
import json
from decimal import Decimal

from ledgerflow.operators import prices as P


def snapshot(spark, sid=1, failed=None):
    base = {"data": {"EOS": {"quote": {"USD": {"price": 5}}}}}
    pairs = {"data": [
        {"symbol": "tok-tok-usdt", "contract": "tok", "currency": "tok", "last": 9},
        {"symbol": "tok-tok-eos", "contract": "tok", "currency": "tok", "last": 0.02},
        {"symbol": "tok-tok-EOS", "contract": "tok", "currency": "tok", "last": 7},
    ]}
    tokens = [
        {"code": "tok", "symbol": "TOK", "summary": {"last_price": 0.03}},
        {"code": "eosio.token", "symbol": "EOS", "summary": {"last_price": 3}},
        {"code": "dice", "symbol": "dice", "summary": {"last_price": 0.00001234}},
        {"code": "nul", "symbol": "NUL", "summary": {"last_price": None}},
    ]
    rows = []
    for i, (feed, body) in enumerate([("base", base), ("pairs", pairs), ("tokens", tokens)]):
        status = 500 if feed == failed else 200
        text = '{"error": true' if feed == failed else json.dumps(body)
        rows.append((sid * 10 + i, sid, feed, "https://quotes.invalid", dt.datetime(2019, 7, 1), status, text))
    return rows


def frame(spark, rows):
    return spark.createDataFrame(rows, "fetch_id bigint, snapshot_id bigint, feed string, url string, "
                                       "fetched_at timestamp_ntz, http_status int, body string")


def test_best_prices(spark):
    best = {(r["contract"], r["symbol"]): r for r in P.best_prices(frame(spark, snapshot(spark))).collect()}
    assert best[("eosio.token", "EOS")]["usd_rate"] == Decimal(5)
    assert best[("eosio.token", "EOS")]["source"] == "base"
    assert best[("tok", "TOK")]["eos_rate"] == Decimal("0.02") and best[("tok", "TOK")]["usd_rate"] == Decimal("0.10")
    assert best[("tok", "TOK")]["source"] == "pairs"
    assert best[("dice", "DICE")]["usd_rate"] == Decimal("0.0000617")
    assert ("nul", "NUL") not in best


def test_incomplete_snapshot_changes_nothing(spark):
    rows = snapshot(spark, 1) + snapshot(spark, 2, failed="tokens")
    best = P.best_prices(frame(spark, rows)).collect()
    assert {r["snapshot_id"] for r in best} == {1}


def test_rates_applied_to_matching_tokens(spark):
    from decimal import Decimal as D

    from pyspark.sql import functions as F

    from ledgerflow.functions.names import name_to_id
    tokens = spark.createDataFrame(
        [(1, bytearray(b"\x01"), 0, "tok", "TOK"), (2, bytearray(b"\x02"), 0, "dice", "DICE"),
         (3, bytearray(b"\x03"), 0, "zzz", "ZZZ")],
        "block_num bigint, transaction_id binary, action_num int, contract string, token_name string",
    ).select("block_num", "transaction_id", "action_num", name_to_id(F.col("contract")).alias("action_contract"),
             F.lit("create").alias("action_name"), F.lit(None).cast("timestamp_ntz").alias("transaction_expiration"),
             F.lit(0).cast("smallint").alias("transaction_status"), F.lit(None).cast("bigint").alias("close_block_num"),
             F.lit(0).cast("decimal(20,0)").alias("issuer"), F.lit(1).cast("decimal(38,18)").alias("maximum_supply"),
             F.lit(0).alias("amount_scale"), "token_name",
             F.lit(0).cast("decimal(38,22)").alias("usd_rate"), F.lit(0).cast("decimal(22,12)").alias("eos_rate"))
    out = {r["token_name"]: r for r in P.price_refresh(tokens, frame(spark, snapshot(spark))).collect()}
    assert out["TOK"]["usd_rate"] == D("0.10") and out["DICE"]["eos_rate"] == D("0.00001234")
    assert out["ZZZ"]["usd_rate"] == 0 and out["ZZZ"]["eos_rate"] == 0


def test_flows_valued_at_latest_rates(spark):
    from pyspark.sql import functions as F

    from ledgerflow.functions.names import name_to_id
    flows = spark.createDataFrame(
        [("2019-07-01", "tok", "TOK", "dice", 0, "3.5"), ("2019-07-01", "eosio.token", "EOS", "dice", 1, "2"),
         ("2019-07-02", "zzz", "ZZZ", "dice", 1, "1")],
        "day string, contract_name string, token_name string, dapp string, direction int, qty string",
    ).select(F.col("day").cast("date").alias("day"), name_to_id(F.col("contract_name")).alias("action_contract"),
             "token_name", name_to_id(F.col("dapp")).alias("contract"), F.col("direction").cast("smallint"),
             F.col("qty").cast("decimal(38,18)").alias("total_quantity"),
             F.lit(1).cast("bigint").alias("transfer_count"), F.lit(1).cast("bigint").alias("from_count"),
             F.lit(1).cast("bigint").alias("to_count"))
    # Snapshot 2 quotes TOK at 0.02 EOS; snapshot 3 moves it to 0.04 EOS at 5 USD per EOS.
    later = [(r[0] + 20, 3) + r[2:] for r in snapshot(spark, 3)]
    later[1] = later[1][:6] + (later[1][6].replace('"last": 0.02', '"last": 0.04'),)
    prices = P.latest_prices(P.best_prices(frame(spark, snapshot(spark, 2) + later)))
    out = {r["token_name"]: r for r in P.value_flows(flows, prices).collect()}
    assert out["TOK"]["eos_value"] == Decimal("0.14") and out["TOK"]["usd_value"] == Decimal("0.7")
    assert out["EOS"]["usd_value"] == Decimal("10")
    assert out["ZZZ"]["usd_value"] is None
