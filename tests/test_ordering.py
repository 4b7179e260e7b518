"""The distributed scans agree with a single-window brute force."""

import random

from blockfeed import block, feed

from ledgerflow.operators.ordering import global_row_number, global_running_max
from ledgerflow.sources.blocks import frontier_release, frontier_table


def test_row_number(spark):
    rnd = random.Random(3)
    rows = [(rnd.randint(0, 50), i) for i in range(500)]
    df = spark.createDataFrame(rows, "k int, i int")
    got = {(r["k"], r["i"]): r["n"] for r in global_row_number(df, ["k", "i"], "n", partitions=7).collect()}
    expect = {(k, i): n + 1 for n, (k, i) in enumerate(sorted(rows))}
    assert got == expect


def test_row_number_is_exact_on_many_rows_with_other_columns(spark):
    df = spark.range(50_000).selectExpr("concat('u', lpad(cast((id * 7919) % 50000 as string), 6, '0')) as k",
                                        "id as payload", "repeat('x', 20) as other")
    got = global_row_number(df, ["k"], "n", partitions=16)
    wrong = got.filter("n != cast(substring(k, 2) as int) + 1").count()
    assert (got.count(), wrong) == (50_000, 0)


def test_row_number_by_a_struct_key(spark):
    rows = [(a, b) for a in range(30) for b in range(4)]
    df = spark.createDataFrame(random.Random(6).sample(rows, len(rows)), "page bigint, place int").selectExpr(
        "struct(page, place) as pos")
    got = [(r.pos.page, r.pos.place) for r in global_row_number(df, ["pos"], "n", partitions=5).orderBy("n").collect()]
    assert got == rows


def test_running_max(spark):
    rnd = random.Random(4)
    rows = [(i, rnd.randint(0, 1000)) for i in range(400)]
    df = spark.createDataFrame(rows, "b int, v int")
    got = {r["b"]: r["m"] for r in global_running_max(df, ["b"], "v", "m", partitions=5).collect()}
    best, expect = -1, {}
    for b, v in rows:
        best = max(best, v)
        expect[b] = best
    assert got == expect


def test_frontier_ignores_order_and_repeats(spark):
    present = [2, 3, 4, 5, 7, 8, 10]
    rows = [(b,) for b in present * 2]
    random.Random(5).shuffle(rows)
    df = spark.createDataFrame(rows, "block_num bigint")
    r = frontier_table(df, 1).first()
    assert (r["frontier"], r["missing"]) == (5, 2)
    assert frontier_table(df, 5).first()["frontier"] == 5
    assert frontier_table(df, 6).first()["frontier"] == 8
    assert frontier_table(spark.createDataFrame([], "block_num bigint"), 9).first()["frontier"] == 9


def test_release_steps_follow_arrivals(spark):
    """Blocks arrive in a random order with repeats and failures; a plain replay gives the same steps."""
    rnd = random.Random(8)
    numbers = [n for n in range(2, 40) if n != 31]
    arrivals = numbers + rnd.choices(numbers, k=15)
    rnd.shuffle(arrivals)
    good = [(n, block(n, "2019-07-01T00:00:00.500", [])) for n in arrivals]
    rows = feed(spark, good, [(31, 500, "no answer"), (31, 200, "{")])
    have, top, steps = set(), 1, []
    for snapshot_id, n in enumerate(arrivals, 1):
        have.add(n)
        before = top
        while top + 1 in have:
            top += 1
        if top > before:
            steps.append((snapshot_id, top, top - before))
    assert sorted(tuple(r) for r in frontier_release(rows, 1).collect()) == steps
