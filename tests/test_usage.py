"""Users, values and ages over the given ledger, against plain loops over its rows."""

import datetime as dt
import os
from collections import defaultdict
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from ledgerflow.functions.names import id_to_name
from ledgerflow.operators import prices as P
from ledgerflow.operators import usage as U
from ledgerflow.plans import queries as q
from ledgerflow.session import materialize


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def parts(spark, folder):
    """The settled ledger with readable contracts, block times, and the catalog."""
    led = q._ledger(spark, folder)
    settled = materialize(q._settled(led).withColumn("code", id_to_name(F.col("action_contract"))), "test-ledger")
    times = {r.block_num: r.block_time for r in led.blocks.collect()}
    catalog = q.C.catalog_load(spark.read.parquet(f"{folder}/dapp_feed.parquet"))
    return settled, settled.collect(), times, catalog, q.C.contract_rows(catalog)


def _monday(day):
    return day - dt.timedelta(day.weekday())


def _uses(rows, contracts):
    """(dapp, user, week, row) for every executed transfer to a contract of a dapp."""
    dapps = defaultdict(set)
    for r in contracts.collect():
        dapps[r.contract].add(r.dapp_id)
    return [(dapp, r.from_account, _monday(r.day), r) for r in rows if r.transaction_status == 0
            for dapp in dapps.get(r.to_account, ())]


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_retention_counts_each_user_once_a_week(parts):
    settled, rows, _, _, contracts = parts
    weeks = defaultdict(set)
    for dapp, user, week, _ in _uses(rows, contracts):
        if user:
            weeks[dapp, user].add(week)
    users = defaultdict(int)
    for (dapp, _), used in weeks.items():
        for week in used:
            users[dapp, min(used), (week - min(used)).days // 7] += 1
    expected = sorted(((*key, n, users[key[0], key[1], 0]) for key, n in users.items()), key=str)
    assert _sorted(U.dapp_retention(settled, contracts)) == expected
    assert _sorted(U.dapp_retention(settled.unionByName(settled), contracts)) == expected


def test_overlap_has_every_pair_with_a_common_user(parts):
    settled, rows, _, _, contracts = parts
    known, users = {r.contract for r in contracts.collect()}, defaultdict(set)
    for r in rows:
        if r.transaction_status == 0 and r.to_account in known and r.from_account:
            users[r.to_account].add(r.from_account)
    expected = [(a, b, len(users[a]), len(users[b]), len(users[a] & users[b]), len(users[a] & users[b]) / len(users[a] | users[b]))
                for a in users for b in users if a < b and users[a] & users[b]]
    assert expected and _sorted(U.contract_overlap(settled, contracts)) == sorted(expected, key=str)


@pytest.fixture(scope="module")
def shared(spark):
    """A made-up ledger: 40 users of contracts that 30 dapps share, with missing days, senders and values."""
    contracts = spark.createDataFrame(
        [(1, dapp) for dapp in range(30)] + [(2 + dapp % 4, dapp) for dapp in range(20)] + [(6, 40), (7, 40), (8, None), (None, 41)],
        "contract bigint, dapp_id int")
    day = lambda i: None if i % 11 == 0 else dt.date(2019, 7, 1) + dt.timedelta(i * 5 % 31)
    rows = [(int(i % 13 == 5), i % 41, None if i % 17 == 0 else 1 + i * i % 9, day(i), None if i % 7 == 0 else float(i))
            for i in range(1200)]
    return materialize(spark.createDataFrame(
        rows, "transaction_status int, from_account bigint, to_account bigint, day date, usd_value double"),
        "test-uses"), contracts


def _rows_made(plan):
    """The output rows of the largest step of an executed plan."""
    kind = plan.getClass().getSimpleName()
    if kind == "AdaptiveSparkPlanExec":
        return _rows_made(plan.executedPlan())
    if kind.endswith("QueryStageExec"):
        return _rows_made(plan.plan())
    made, below = plan.metrics().get("numOutputRows"), plan.children()
    return max([made.get().value() if made.isDefined() else 0, *(_rows_made(below.apply(i)) for i in range(below.size()))])


def test_ranking_of_dapps_that_share_contracts(spark, shared):
    valued, contracts = shared
    catalog = spark.createDataFrame([(i, "Games ") for i in range(41)], "id bigint, category string")
    weeks = defaultdict(lambda: [set(), 0, 0.0])
    dapps = contracts.filter("contract is not null and dapp_id is not null").collect()
    for r in valued.filter("transaction_status = 0").collect():
        for dapp in (d.dapp_id for d in dapps if d.contract == r.to_account):
            here = weeks[r.day and _monday(r.day), dapp]
            here[0] |= {r.from_account} - {0}
            here[1] += 1
            here[2] += r.usd_value or 0
    ranking = U.dapp_ranking(valued, contracts, catalog)
    found = {(r.week, r.dapp_id): (r.users, r.uses, r.usd_volume) for r in ranking.collect()}
    assert found == {key: (len(users), uses, pytest.approx(volume)) for key, (users, uses, volume) in weeks.items()}


def test_retention_of_dapps_that_share_contracts(shared):
    settled, contracts = shared
    weeks, users = defaultdict(set), defaultdict(int)
    dapps = contracts.filter("contract is not null").collect()
    for r in settled.filter("transaction_status = 0 and from_account != 0 and day is not null").collect():
        for dapp in (d.dapp_id for d in dapps if d.contract == r.to_account):
            weeks[dapp, r.from_account].add(_monday(r.day))
    for (dapp, _), used in weeks.items():
        for week in used:
            users[dapp, min(used), (week - min(used)).days // 7] += 1
    expected = sorted(((*key, n, users[key[0], key[1], 0]) for key, n in users.items()), key=str)
    assert _sorted(U.dapp_retention(settled, contracts)) == expected
    assert _sorted(U.dapp_retention(settled, contracts.union(contracts))) == expected


def test_users_of_a_shared_contract_are_not_repeated_for_each_dapp(spark):
    rows = spark.range(1, 2001).selectExpr("0 AS transaction_status", "cast(id AS decimal(20,0)) AS from_account",
                                           "cast(7 AS decimal(20,0)) AS to_account", "date'2019-07-01' AS day", "1D AS usd_value")
    contracts = spark.range(50).selectExpr("cast(7 AS decimal(20,0)) AS contract", "cast(id AS int) AS dapp_id")
    catalog = spark.range(50).selectExpr("id", "'games' AS category")
    ranking, retention = U.dapp_ranking(rows, contracts, catalog), U.dapp_retention(rows, contracts)
    assert {(r.users, r.uses) for r in ranking.collect()} == {(2000, 2000)}
    assert {(r.users, r.cohort_size) for r in retention.collect()} == {(2000, 2000)}
    assert max(_rows_made(x._jdf.queryExecution().executedPlan()) for x in (ranking, retention)) <= 2000


@pytest.fixture(scope="module")
def listed_together(spark):
    """A made-up ledger: 2,000 users of two contracts that 50 dapps list, and of a third that one of these has too."""
    rows = spark.range(1, 2001).selectExpr(
        "0 AS transaction_status", "cast(id AS decimal(20,0)) AS from_account",
        "explode(transform(array(7, 8, 9), c -> cast(c AS decimal(20,0)))) AS to_account", "date'2019-07-01' AS day", "1D AS usd_value")
    contracts = spark.range(101).selectExpr("cast(if(id = 100, 9, 7 + id % 2) AS decimal(20,0)) AS contract",
                                            "cast(id DIV 2 % 50 AS int) AS dapp_id")
    return materialize(rows, "test-together"), contracts


def test_ranking_looks_up_users_of_two_contracts_once_for_all_dapps(spark, listed_together):
    rows, contracts = listed_together
    ranking = U.dapp_ranking(rows, contracts, spark.range(50).selectExpr("id", "'games' AS category"))
    assert {(r.users, r.uses) for r in ranking.collect()} == {(2000, 4000), (2000, 6000)}
    assert _rows_made(ranking._jdf.queryExecution().executedPlan()) <= 10_000


def test_retention_looks_up_users_of_two_contracts_once_for_all_dapps(listed_together):
    retention = U.dapp_retention(*listed_together)
    assert [(r.users, r.cohort_size) for r in retention.collect()] == [(2000, 2000)] * 50
    assert _rows_made(retention._jdf.queryExecution().executedPlan()) <= 20_000


def _in_force(best, feed, code, symbol, moment):
    """The rates of the highest complete snapshot that quotes the token and had arrived."""
    known = [r for r in best.get((code, symbol), ()) if feed[r.snapshot_id] <= moment]
    return max(known, key=lambda r: r.snapshot_id, default=None)


@pytest.fixture(scope="module")
def quotes(spark, folder):
    best, feed = defaultdict(list), defaultdict(lambda: dt.datetime.min)
    for r in P.best_prices(spark.read.parquet(f"{folder}/price_feed.parquet")).collect():
        best[r.contract, r.symbol].append(r)
    for r in spark.read.parquet(f"{folder}/price_feed.parquet").select("snapshot_id", "fetched_at").collect():
        feed[r.snapshot_id] = max(feed[r.snapshot_id], r.fetched_at)
    return best, feed


def test_values_take_the_rates_in_force(spark, folder, parts, quotes):
    _, rows, times, _, _ = parts
    expected = {}
    for r in rows:
        if r.transaction_status == 0:
            moment = times[r.block_num if r.close_block_num is None else r.close_block_num]
            rate = _in_force(*quotes, r.code, r.token_name, moment)
            expected[r.block_num, bytes(r.transaction_id), r.action_num] = rate and (
                rate.snapshot_id, float(r.quantity) * float(rate.eos_rate), rate.usd_rate and float(r.quantity) * float(rate.usd_rate))
    found = q.transfer_values(spark, folder).collect()
    assert len(found) == len(expected)
    for r in found:
        value = expected[r.block_num, bytes(r.transaction_id), r.action_num]
        assert (r.snapshot_id, r.eos_value, r.usd_value) == (pytest.approx(value) if value else (None,) * 3)


def test_late_snapshots_with_lower_ids_change_nothing(spark):
    at = lambda hour: dt.datetime(2019, 7, 1) + dt.timedelta(hours=hour)
    best = spark.createDataFrame([(i, "c", "A", D(i), None) for i in (1, 2, 3, 5)],
                                 "snapshot_id int, contract string, symbol string, eos_rate decimal(22,12), usd_rate decimal(38,22)")
    times = spark.createDataFrame([(1, at(0)), (2, at(30)), (3, at(10)), (5, at(60))], "snapshot_id int, effective_at timestamp_ntz")
    found = P.rates_in_force(best, times, F.lit(dt.date(2019, 7, 5))).orderBy("rate_day", "snapshot_id").collect()
    assert [(r.snapshot_id, r.rate_day.day, r.replaced_at) for r in found] == [
        (1, 1, at(10)), (3, 1, at(60)), (3, 2, at(60)), (3, 3, at(60)), (5, 3, None), (5, 4, None), (5, 5, None)]


def test_ranking_by_users_of_the_week(spark, folder, parts, quotes):
    _, rows, times, catalog, contracts = parts
    weeks = defaultdict(lambda: [set(), 0, 0.0])
    for dapp, user, week, r in _uses(rows, contracts):
        here = weeks[week, dapp]
        here[0] |= {user} - {0}
        here[1] += 1
        rate = _in_force(*quotes, r.code, r.token_name, times[r.close_block_num or r.block_num])
        here[2] += float(r.quantity) * float(rate.usd_rate) if rate and rate.usd_rate is not None else 0
    category = {r.id: (r.category or "").lower().strip(" ") for r in catalog.collect()}
    found = {(r.week, r.dapp_id): tuple(r)[2:] for r in q.dapp_ranking(spark, folder).collect()}
    assert found.keys() == weeks.keys()
    for (week, dapp), (users, uses, volume) in weeks.items():
        before = weeks.get((week - dt.timedelta(7), dapp), [()])[0]
        place = 1 + sum(w == week and category[d] == category[dapp] and len(v[0]) > len(users) for (w, d), v in weeks.items())
        assert found[week, dapp] == (category[dapp], place, len(users), len(before), uses, pytest.approx(volume))


def test_rate_coverage_of_flows(spark, folder, quotes):
    best, feed = quotes
    sums = defaultdict(lambda: [0.0, 0.0, 0])
    for r in q.daily_flows(spark, folder).withColumn("code", id_to_name(F.col("action_contract"))).collect():
        here, known = sums[r.day, r.action_contract], best.get((r.code, r.token_name))
        if not known or r.total_quantity is None:
            here[2] += 1
            continue
        value = abs(float(r.total_quantity)) * float(max(known, key=lambda x: x.snapshot_id).eos_rate)
        here[0] += value
        here[1] += value * any(feed[x.snapshot_id].date() == r.day for x in known)
    found = {(r.day, r.action_contract): tuple(r)[2:] for r in q.rate_coverage(spark, folder).collect()}
    assert found.keys() == sums.keys()
    for key, (value, quoted, unvalued) in sums.items():
        assert found[key] == (pytest.approx(value), pytest.approx(quoted), pytest.approx(quoted / value) if value else None, unvalued)


def test_pending_transfers_by_age(spark, folder, parts):
    _, rows, times, _, _ = parts
    contract = {(r.block_num, bytes(r.transaction_id), r.action_num): r.action_contract for r in rows}
    bands = defaultdict(list)
    for r in q.pending_transfers(spark, folder).collect():
        age = 0 if r.wait_blocks == 0 else 2 ** (r.wait_blocks.bit_length() - 1)
        bands[contract[r.block_num, bytes(r.transaction_id), r.action_num], age].append(r)
    expected = [(*key, len(rs), len({bytes(r.transaction_id) for r in rs if r.transaction_status == 3}), min(r.block_num for r in rs))
                for key, rs in bands.items()]
    assert expected and _sorted(q.stale_pending(spark, folder)) == sorted(expected, key=str)
