"""Deferred outcomes applied to pending transfers and tokens.

A transfer whose status is not executed waits in the pending day. An
outcome receipt for the same transaction id, in the same or a later block,
settles it: the lowest (block_num, status) outcome wins, once. Only pending
rows take part in the join on transaction id; executed rows pass straight
through, so the shuffle is as small as the pending set.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.codes import EXECUTED, STATUS_CODES
from ledgerflow.operators.ledger import ACTION_KEY, TOKEN_COLUMNS, TRANSFER_COLUMNS

DELAYED = STATUS_CODES["delayed"]


def is_pending(status: Column) -> Column:
    """Anything but executed, including an unknown status, waits for an outcome."""
    return ~F.coalesce(status == EXECUTED, F.lit(False))


def _outcomes(outcomes: DataFrame) -> DataFrame:
    return outcomes.select(
        F.col("transaction_id").alias("o_transaction_id"),
        F.col("block_num").alias("o_block_num"),
        F.col("transaction_status").alias("o_status"),
        F.col("block_time").alias("o_block_time"),
    )


def _first_outcome(rows: DataFrame, outcomes: DataFrame, extra: Column | None = None) -> DataFrame:
    """Each row with its winning outcome columns (null when none qualifies)."""
    o = _outcomes(outcomes)
    cond = (F.col("transaction_id") == F.col("o_transaction_id")) & (F.col("o_block_num") >= F.col("block_num"))
    if extra is not None:
        cond = cond & extra
    joined = rows.join(o, cond, "left")
    order = Window.partitionBy(*ACTION_KEY).orderBy(
        F.col("o_block_num").asc_nulls_last(), F.col("o_status").asc_nulls_last())
    return joined.withColumn("_rank", F.row_number().over(order)).filter(F.col("_rank") == 1).drop("_rank")


def transfer_matches(transfers: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Pending transfers joined to the outcome that settles them (matched rows only)."""
    pending = transfers.filter(is_pending(F.col("transaction_status")))
    first = _first_outcome(pending, outcomes).filter(F.col("o_block_num").isNotNull())
    return first


def transfer_settlement(transfers: DataFrame, outcomes: DataFrame) -> DataFrame:
    return transfer_matches(transfers, outcomes).select(
        *ACTION_KEY,
        F.col("o_block_num").alias("close_block_num"),
        F.col("o_status").alias("new_status"),
        F.to_date("o_block_time").alias("new_day"),
    )


def settle_transfers(transfers: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The whole settled ledger: executed rows, settled rows and still-pending rows."""
    executed = transfers.filter(~is_pending(F.col("transaction_status")))
    pending = transfers.filter(is_pending(F.col("transaction_status")))
    first = _first_outcome(pending, outcomes)
    matched = F.col("o_block_num").isNotNull()
    settled = first.select(
        *[c for c in TRANSFER_COLUMNS if c not in ("transaction_status", "close_block_num", "day")],
        F.when(matched, F.col("o_status")).otherwise(F.col("transaction_status")).alias("transaction_status"),
        F.when(matched, F.col("o_block_num")).otherwise(F.col("close_block_num")).alias("close_block_num"),
        F.when(matched, F.to_date("o_block_time")).otherwise(F.col("day")).alias("day"),
    )
    return executed.select(*TRANSFER_COLUMNS).unionByName(settled.select(*TRANSFER_COLUMNS))


def settle_matches(pending: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Only the pending transfers that an outcome settles, in their settled form."""
    first = _first_outcome(pending, outcomes).filter(F.col("o_block_num").isNotNull())
    return first.select(
        *[c for c in TRANSFER_COLUMNS if c not in ("transaction_status", "close_block_num", "day")],
        F.col("o_status").alias("transaction_status"),
        F.col("o_block_num").alias("close_block_num"),
        F.to_date("o_block_time").alias("day"),
    ).select(*TRANSFER_COLUMNS)


def token_matches(tokens: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Only the token facts that an outcome with a different status settles, updated."""
    first = _first_outcome(tokens, outcomes, F.col("o_status") != F.col("transaction_status"))
    return first.filter(F.col("o_block_num").isNotNull()).select(
        *[c for c in TOKEN_COLUMNS if c not in ("transaction_status", "close_block_num")],
        F.col("o_status").alias("transaction_status"),
        F.col("o_block_num").alias("close_block_num"),
    ).select(*TOKEN_COLUMNS)


def settle_tokens(tokens: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Token facts after outcomes whose status differs from the token's own.

    A null status on either side never matches.
    """
    first = _first_outcome(tokens, outcomes, F.col("o_status") != F.col("transaction_status"))
    matched = F.col("o_block_num").isNotNull()
    return first.select(
        *[c for c in TOKEN_COLUMNS if c not in ("transaction_status", "close_block_num")],
        F.when(matched, F.col("o_status")).otherwise(F.col("transaction_status")).alias("transaction_status"),
        F.when(matched, F.col("o_block_num")).otherwise(F.col("close_block_num")).alias("close_block_num"),
    ).select(*TOKEN_COLUMNS)


def _waiting(transfers: DataFrame, outcomes: DataFrame, frontier: int) -> DataFrame:
    pending = transfers.filter(is_pending(F.col("transaction_status")))
    return _first_outcome(pending, outcomes).filter(F.col("o_block_num").isNull()).withColumn(
        "wait_blocks", F.lit(frontier).cast("bigint") - F.col("block_num"))


def pending_transfers(transfers: DataFrame, outcomes: DataFrame, frontier: int) -> DataFrame:
    """Pending transfers that no outcome settles, with the blocks they have waited."""
    return _waiting(transfers, outcomes, frontier).select(
        *ACTION_KEY, "transaction_status", "token_name", "quantity", "wait_blocks")


def stale_pending(transfers: DataFrame, outcomes: DataFrame, frontier: int) -> DataFrame:
    """Pending transfers by token contract and by age in blocks, in bands that double: 0, 1, 2-3, 4-7 and so on.

    Only delayed transactions have an outcome to wait for; each counts once in a band.
    """
    age_from = F.when(F.col("wait_blocks") > 0, F.expr("shiftleft(1L, length(bin(wait_blocks)) - 1)")).otherwise(0)
    delayed = F.when(F.col("transaction_status") == DELAYED, F.col("transaction_id"))
    return _waiting(transfers, outcomes, frontier).groupBy("action_contract", age_from.alias("age_from")).agg(
        F.count(F.lit(1)).alias("transfers"), F.count_distinct(delayed).alias("missing_outcomes"),
        F.min("block_num").alias("oldest_block"))


def settlement_pages(transfers: DataFrame, outcomes: DataFrame, k: int = 10000) -> DataFrame:
    """The first page of settlements: the k earliest by outcome time, numbered."""
    matched = transfer_matches(transfers, outcomes).select(
        *ACTION_KEY, F.col("o_block_time").alias("settled_at"), F.col("o_status").alias("new_status"))
    order = [F.col("settled_at"), F.col("block_num"), F.col("transaction_id"), F.col("action_num")]
    top = matched.orderBy(*order).limit(k)
    # The page holds at most k rows, so numbering it in one window is bounded.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("page_row"),
        *ACTION_KEY, "settled_at", "new_status",
    )


def purge_outcomes(outcomes: DataFrame, settled_through: int) -> DataFrame:
    """The outcome working set after settlement: only rows above settled_through."""
    return outcomes.filter(F.col("block_num") > settled_through)
