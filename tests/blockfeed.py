"""Small hand-made block feeds for tests. All names, ids and amounts are made up."""

from __future__ import annotations

import datetime as dt
import json


def tx_id(short: str) -> str:
    """A made-up 64-hex-digit transaction id: the two-digit id repeated."""
    return short * 32


def transfer(frm, to, qty, contract="eosio.token", memo="", **extra):
    data = {"from": frm, "to": to, "quantity": qty, "memo": memo}
    data = {k: v for k, v in data.items() if v is not None}
    data.update(extra)
    return {"account": contract, "name": "transfer", "authorization": [], "data": data}


def action(name, contract, data):
    return {"account": contract, "name": name, "authorization": [], "data": data}


def full(short, status, actions, expiration="2019-07-01T00:00:30"):
    return {"status": status, "cpu_usage_us": 100,
            "trx": {"id": tx_id(short), "signatures": [], "transaction": {"expiration": expiration,
                                                                          "actions": actions}}}


def bare(short, status):
    return {"status": status, "cpu_usage_us": 0, "trx": tx_id(short)}


def block(num, time, receipts):
    return json.dumps({"timestamp": time, "producer": "prod", "id": f"{num:064x}", "block_num": num,
                       "transactions": receipts})


def feed(spark, blocks, extra_rows=()):
    """A block_feed table: one good fetch per (num, body), plus any extra raw rows."""
    rows = []
    sid = 1
    for num, body in blocks:
        rows.append((sid, num, "https://node.invalid/v1/chain/get_block",
                     dt.datetime(2019, 7, 10) + dt.timedelta(seconds=sid), 200, body))
        sid += 1
    for num, status, body in extra_rows:
        rows.append((sid, num, "https://node.invalid/v1/chain/get_block",
                     dt.datetime(2019, 7, 10) + dt.timedelta(seconds=sid), status, body))
        sid += 1
    return spark.createDataFrame(
        rows, "snapshot_id bigint, block_num bigint, url string, fetched_at timestamp_ntz, "
              "http_status int, body string")
