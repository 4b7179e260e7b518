"""Streams end with the batch results under any split, order, rerun or restart."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockfeed import feed
from test_ledger import dice_contracts, golden_blocks
from test_prices import frame, snapshot
from ledgerflow.functions.names import name_to_id
from ledgerflow.operators import flows as FL
from ledgerflow.operators import ledger as L
from ledgerflow.operators import prices as P
from ledgerflow.operators import settlement as S
from ledgerflow.session import work_dir
from ledgerflow.sources.blocks import good_fetches
from ledgerflow.streaming import landing
from ledgerflow.streaming.ledger import FILE_BLOCKS, LedgerStream, by_day_and_blocks, start_ledger_stream
from ledgerflow.streaming.prices import PriceStream, start_price_stream
from ledgerflow.streaming.store import BatchStore


def same_rows(got: DataFrame, want: DataFrame) -> bool:
    return got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def golden_feed(spark):
    # Repeats of a released block, an error page and a truncated body must change nothing.
    blocks = golden_blocks(with_block_6=True)
    extra = [(2, 200, blocks[0][1]), (5, 500, '{"code":500}'), (5, 200, blocks[3][1][:40])]
    return feed(spark, blocks, extra)


def batch_results(spark, fetches):
    led = L.Ledger(fetches, cursor=1)
    settled = S.settle_transfers(led.transfers, led.outcomes)
    return {
        "transfers": led.transfers,
        "settled": settled,
        "tokens": S.settle_tokens(led.tokens, led.outcomes),
        "flows": FL.daily_flows(settled, dice_contracts(spark)),
    }


def check_against_batch(spark, handler, fetches):
    want = batch_results(spark, fetches)
    assert same_rows(handler.transfers(), want["transfers"])
    assert same_rows(handler.settled(), want["settled"])
    assert same_rows(handler.settled_tokens(), want["tokens"])
    assert same_rows(handler.flows(), want["flows"])


def test_out_of_order_batches_and_a_rerun(spark):
    fetches = golden_feed(spark)
    handler = LedgerStream(BatchStore(spark, work_dir(spark, "stream-test")), 1, dice_contracts(spark))
    # Blocks arrive out of order: 7 and 5 wait above gaps until 3, 4 and 6 come.
    order = [[7, 5], [2, 3], [6], [4]]
    for batch_id, blocks in enumerate(order):
        handler(fetches.filter(fetches.block_num.isin(blocks)), batch_id)
        if batch_id == 1:
            assert handler.store.progress()["cursor"] == 3
            assert handler.transfers().filter("block_num > 3").count() == 0
    # Batch 3 runs again after a failure: same id, same input, nothing doubles.
    handler(fetches.filter(fetches.block_num.isin(order[3])), 3)
    assert handler.store.progress()["cursor"] == 7
    check_against_batch(spark, handler, fetches)


def test_a_batch_looks_for_its_frontier_and_waiting_rows_in_small_tables(spark):
    handler = LedgerStream(BatchStore(spark, work_dir(spark, "scan-test")), start_cursor=1)
    handler(golden_feed(spark).filter("block_num != 6"), 0)
    # Block 7 waits above a gap. The frontier is found in one row per block, not in all actions.
    chosen = [r.block_num for r in handler._read("chosen", only=0).collect()]
    assert sorted(chosen) == [2, 3, 4, 5, 7] and handler.store.progress()["cursor"] == 5
    pending = handler._pending(0)
    folders = pending._jdf.queryExecution().executedPlan().toString().partition("PartitionFilters: [")[2].partition("]")[0]
    assert "day#" in folders
    assert same_rows(pending, handler._read("transfers", only=0).filter(S.is_pending(F.col("transaction_status"))))


def test_compaction_in_rounds_keeps_every_row(spark):
    fetches = golden_feed(spark)
    handler = LedgerStream(BatchStore(spark, work_dir(spark, "compact-test")), start_cursor=1)
    for n, part in enumerate(("block_num <= 3", "block_num in (5, 6)", "block_num in (4, 7)")):
        handler(fetches.filter(part), n)
    before = spark.createDataFrame(handler.transfers().collect(), handler.schemas["transfers"])
    for up_to in (1, None, None):
        handler.compact(up_to)
        assert same_rows(handler.transfers(), before)
    assert same_rows(handler.compacted(), before) and before.count() > 0


def test_compaction_reads_the_rows_once_and_splits_long_days(spark):
    rows = spark.range(0, 400_000, 100).selectExpr("id AS block_num", "date'1970-01-01' AS day")
    dealt = by_day_and_blocks(rows)
    # A range partitioner would read all rows a first time to find its bounds.
    assert "rangepartitioning" not in dealt._jdf.queryExecution().executedPlan().toString()
    tasks = dealt.select("block_num", F.spark_partition_id().alias("task"))
    stretches = tasks.groupBy(F.floor(F.col("block_num") / FILE_BLOCKS)).agg(F.count_distinct("task").alias("tasks"))
    assert {r["tasks"] for r in stretches.collect()} == {1}


def test_stream_restart_from_checkpoint(spark):
    fetches = golden_feed(spark)
    root = work_dir(spark, "stream-restart")
    handler = LedgerStream(BatchStore(spark, f"{root}/tables"), 1, dice_contracts(spark))
    first, rest = fetches.filter("block_num <= 3"), fetches.filter("block_num > 3")
    first.repartition(2).write.parquet(f"{root}/landed")
    query = start_ledger_stream(landing.read_landed(spark, f"{root}/landed", fetches.schema),
                                handler, f"{root}/checkpoint")
    query.awaitTermination()
    assert handler.store.progress()["cursor"] == 3
    # More files land while the stream is stopped, including a replay of block 2.
    rest.unionByName(fetches.filter("block_num = 2")).write.mode("append").parquet(f"{root}/landed")
    restarted = LedgerStream(BatchStore(spark, f"{root}/tables"), 1, dice_contracts(spark))
    query = start_ledger_stream(landing.read_landed(spark, f"{root}/landed", fetches.schema),
                                restarted, f"{root}/checkpoint")
    query.awaitTermination()
    assert query.exception() is None
    check_against_batch(spark, restarted, fetches)


def test_one_landed_file_is_read_by_several_tasks(spark):
    # Made-up bodies of random digits, 16 MB in all, so that they do not shrink when compressed.
    digits = F.concat(*[F.sha2(F.concat(F.lit(f"{i}:"), "id"), 512) for i in range(64)])
    root = work_dir(spark, "landed-test")
    landing.land_ordered(spark.range(8000).select("id", digits.alias("body")), root, ["id"])
    landed = spark.read.parquet(root)
    one = spark.read.parquet(landed.inputFiles()[0]).select("id", "body")
    assert one.groupBy(F.spark_partition_id()).count().count() > 1


def test_bodies_are_parsed_once(spark):
    staged = L.stage_fetches(good_fetches(golden_feed(spark).repartition(2)))
    plan = staged._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson") == 1
    assert plan.count("$.transactions") == 1


def test_rejects_take_one_pass_and_names_are_encoded_once(spark):
    actions = L.actions_of(L.stage_fetches(good_fetches(golden_feed(spark).repartition(2))))
    # Two passes over the actions would be put together by a union.
    assert "Union" not in L.rejected_actions(actions)._jdf.queryExecution().analyzed().toString()
    names = spark.createDataFrame([("eosio.token",)], "name string").select(name_to_id(F.col("name")).alias("id"))
    assert names._jdf.queryExecution().analyzed().toString().count("conv(") == 1


def token_rows(spark):
    led = L.Ledger(golden_feed(spark), cursor=1)
    return S.settle_tokens(led.tokens, led.outcomes)


def test_price_stream_waits_for_all_feeds(spark):
    # Snapshot 2 has a failed feed; snapshot 3's feeds arrive in two batches.
    rows = snapshot(spark, 1) + snapshot(spark, 2, failed="tokens") + snapshot(spark, 3)
    all_rows = frame(spark, rows)
    tokens = token_rows(spark)
    handler = PriceStream(BatchStore(spark, work_dir(spark, "price-test")))
    splits = ["snapshot_id = 3 and feed = 'base'", "snapshot_id < 3", "snapshot_id = 3 and feed != 'base'"]
    for batch_id, cond in enumerate(splits):
        handler(all_rows.filter(cond), batch_id)
        if batch_id == 0:
            assert handler.quotes().count() == 0
    assert {r["snapshot_id"] for r in handler.quotes().collect()} == {1, 3}
    # Nothing waits any more, the failed snapshot included.
    assert handler._read("open", only=2).count() == 0
    assert same_rows(handler.priced_tokens(tokens), P.price_refresh(tokens, all_rows))


def test_price_stream_from_files(spark):
    all_rows = frame(spark, snapshot(spark, 1) + snapshot(spark, 2))
    root = work_dir(spark, "price-files")
    landing.land_ordered(all_rows, f"{root}/landed", ["fetch_id"])
    handler = PriceStream(BatchStore(spark, f"{root}/tables"))
    query = start_price_stream(landing.read_landed(spark, f"{root}/landed", all_rows.schema), handler,
                               f"{root}/checkpoint")
    query.awaitTermination()
    tokens = token_rows(spark)
    assert same_rows(handler.priced_tokens(tokens), P.price_refresh(tokens, all_rows))
