"""Walks over made-up random ledgers and the given one, against plain searches."""

import datetime as dt
import os
import random
from collections import defaultdict
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from ledgerflow.functions.names import name_to_id
from ledgerflow.operators import tracing as T
from ledgerflow.operators.graphs import chain_ends
from ledgerflow.plans import queries

COLUMNS = ("block_num bigint, close_block_num bigint, transaction_status smallint, from_account decimal(20,0), "
           "to_account decimal(20,0), quantity decimal(38,18), action_contract decimal(20,0), token_name string, day date")
DAY = dt.date(2019, 7, 1)


@pytest.fixture(scope="module")
def ids(spark):
    """Account numbers of the traced token's contract and of the source."""
    row = spark.range(1).select(*[name_to_id(F.lit(n)).alias("x") for n in ("eosio.token", "spinhall.gm")]).first()
    return row[0], row[1]


def _random_ledger(seed, token, source, accounts=25, rows=160):
    rnd = random.Random(seed)
    names = [D(0), source, *[D(10 + i) for i in range(accounts)]]
    out = []
    for _ in range(rows):
        block = rnd.randint(1, 60)
        out.append((block, rnd.choice([None, None, block + rnd.randint(0, 9)]), rnd.choice([0] * 9 + [3]), rnd.choice(names),
                    rnd.choice(names), D(rnd.choice([0, -1, 2, 3, 5])) + D(rnd.choice(["0", "0.5"])), token,
                    rnd.choice(["EOS"] * 6 + ["ABC"]), DAY + dt.timedelta(rnd.randint(0, 2))))
    # A long chain, each link one block later, and one within a single block.
    out += [(100 + i, None, 0, source if i == 0 else D(1000 + i), D(1001 + i), D(1), token, "EOS", DAY) for i in range(12)]
    out += [(300, None, 0, source if i == 0 else D(2000 + i), D(2001 + i), D(1), token, "EOS", DAY) for i in range(3)]
    return out


@pytest.fixture(scope="module", params=["made up 1", "made up 2", "given"])
def ledger(request, spark, ids, data_dir):
    if request.param == "given":
        settled = queries._settled(queries._ledger(spark, os.path.join(data_dir, "sf0.01")))
        return spark.createDataFrame(settled.select(*[c.split()[0] for c in COLUMNS.split(", ")]).collect(), COLUMNS)
    return spark.createDataFrame(_random_ledger(request.param, *ids), COLUMNS)


def _moves(ledger, token=None):
    return [r for r in ledger.collect() if r.transaction_status == 0 and r.quantity > 0
            and token in (None, r.action_contract) and (token is None or r.token_name == "EOS")]


def _time(r):
    return r.block_num if r.close_block_num is None else r.close_block_num


def test_fund_trace_equals_a_search_in_time_order(ledger, ids):
    token, source = ids
    moves = sorted((_time(r), r.from_account, r.to_account) for r in _moves(ledger, token)
                   if 0 not in (r.from_account, r.to_account))
    # All chains by length: the earliest arrival of exactly so many transfers.
    found, last = {}, {source: 0}
    hops = 0
    while last:
        hops += 1
        now = {}
        for time, sender, receiver in moves:
            if sender in last and time > last[sender] and (hops > 1 or sender == source):
                now[receiver] = min(time, now.get(receiver, time))
        for account, time in now.items():
            first, fewest = found.get(account, (time, hops))
            found[account] = min(first, time), fewest
        last = now if hops < 200 else {}
    found.pop(source, None)
    expected = sorted((a, *v) for a, v in found.items())
    assert sorted(tuple(r) for r in T.fund_trace(ledger, "spinhall.gm").collect()) == expected
    assert T.fund_trace(ledger, "nobody").count() == 0


def test_account_origins_follow_the_first_money(ledger, ids):
    moves = [r for r in _moves(ledger, ids[0]) if 0 not in (r.from_account, r.to_account) and r.from_account != r.to_account]
    received, sent = defaultdict(list), defaultdict(list)
    for r in moves:
        received[r.to_account].append((_time(r), r.from_account))
        sent[r.from_account].append(_time(r))
    funder = {a: min(received[a])[1] if received.get(a) and min(sent.get(a, [10 ** 9])) > min(received[a])[0] else None
              for a in {*received, *sent}}
    rows = []
    for a in funder:
        origin, steps = a, 0
        while funder[origin] is not None:
            origin, steps = funder[origin], steps + 1
        rows.append((a, funder[a], origin, steps))
    expected = sorted((*row, sum(r[2] == row[2] for r in rows)) for row in rows)
    assert sorted(tuple(r) for r in T.account_origins(ledger).collect()) == expected


def test_transfer_rings_are_mutually_reachable_accounts(ledger):
    graphs = defaultdict(list)
    for r in _moves(ledger):
        if 0 not in (r.from_account, r.to_account) and r.from_account != r.to_account:
            graphs[r.day, r.action_contract, r.token_name].append((r.from_account, r.to_account, r.quantity))

    def reached(start, step):
        seen, todo = {start}, [start]
        while todo:
            for nxt in step[todo.pop()] - seen:
                seen.add(nxt)
                todo.append(nxt)
        return seen

    expected = []
    for graph, moves in graphs.items():
        down, up = defaultdict(set), defaultdict(set)
        for a, b, _ in moves:
            down[a].add(b)
            up[b].add(a)
        done = set()
        for a in sorted({*down, *up}):
            if a not in done:
                ring = reached(a, down) & reached(a, up)
                done |= ring
                inside = [q for x, y, q in moves if x in ring and y in ring]
                if len(ring) > 1:
                    expected.append((*graph, a, len(ring), len(inside), sum(inside)))
    assert expected
    assert sorted(tuple(r) for r in T.transfer_rings(ledger).collect()) == sorted(expected)


def test_a_long_ring_and_long_chains(spark):
    order = random.Random(3).sample(range(1, 301), 300)
    ring = [(1, None, 0, D(a), D(b), D(1), D(7), "X", DAY) for a, b in zip(order, order[1:] + order[:1])]
    tail = [(1, None, 0, D(400 + i), D(401 + i), D(1), D(7), "X", DAY) for i in range(40)]
    found = T.transfer_rings(spark.createDataFrame(ring + tail, COLUMNS)).collect()
    assert [tuple(r)[3:] for r in found] == [(1, 300, 300, 300)]
    links = spark.createDataFrame([(i, i + 1) for i in range(1000)], "node int, next int")
    assert {tuple(r) for r in chain_ends(links).collect()} == {(i, 1000, 1000 - i) for i in range(1000)}


def test_balances_equal_a_plain_loop(ledger):
    days = defaultdict(lambda: [D(0), D(0)])
    for r in ledger.collect():
        if r.transaction_status == 0:
            days[r.to_account, r.action_contract, r.token_name, r.day][0] += r.quantity
            days[r.from_account, r.action_contract, r.token_name, r.day][1] += r.quantity
    expected, held = [], defaultdict(D)
    for (*key, day), (received, sent) in sorted(days.items()):
        held[tuple(key)] += received - sent
        expected.append((day, *key, received, sent, held[tuple(key)]))
    assert sorted(tuple(r) for r in T.account_balances(ledger).collect()) == sorted(expected)


def test_balances_beyond_the_amount_type_are_null_until_they_fit_again(spark):
    most = D("99999999999999999999.999999999999999999")
    rows = [(1, None, 0, D(1), D(2), q, D(7), "X", DAY + dt.timedelta(i))
            for i, q in enumerate([most, D("0.000000000000000001"), D("-1.5")])]
    found = T.account_balances(spark.createDataFrame(rows, COLUMNS)).filter("account = 2").orderBy("day").collect()
    assert [r.balance for r in found] == [most, None, D("99999999999999999998.5")]
    back = T.account_balances(spark.createDataFrame(rows, COLUMNS)).filter("account = 1").orderBy("day").collect()
    assert [r.balance for r in back] == [most.copy_negate(), None, D("-99999999999999999998.5")]


def test_no_transfers(spark):
    empty = spark.createDataFrame([], COLUMNS)
    for job in (T.account_origins, T.transfer_rings, T.account_balances, lambda df: T.fund_trace(df, "spinhall.gm")):
        assert job(empty).count() == 0
