"""Daily inflow and outflow of each token for each dapp contract.

For a closed day, token (action_contract, token_name) and dapp contract c,
executed transfers sent by c form direction 0 and those received by c form
direction 1. Each transfer is emitted once per side whose party is a dapp
contract, which turns the two directions into one aggregation over one
input. Exactly one of the two distinct counts is informative per direction
(the party itself is always one account), so only the counterparty is
counted distinct; Spark then pre-aggregates by counterparty on the map side,
which keeps hot contracts from landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, LongType, ShortType, StringType, StructField, StructType

from ledgerflow.functions.codes import EXECUTED, PENDING_DAY
from ledgerflow.session import broadcast_if_small

FLOW_COLUMNS = ["day", "action_contract", "token_name", "contract", "direction", "total_quantity",
                "transfer_count", "from_count", "to_count"]
FLOW_SCHEMA = StructType([
    StructField("action_contract", DecimalType(20, 0)), StructField("token_name", StringType()),
    StructField("contract", DecimalType(20, 0)), StructField("direction", ShortType()),
    StructField("total_quantity", DecimalType(38, 18)), StructField("transfer_count", LongType()),
    StructField("from_count", LongType()), StructField("to_count", LongType()), StructField("day", DateType()),
])
SIDE_COLUMNS = ["day", "action_contract", "token_name", "contract", "total_quantity",
                "transfer_count", "from_count", "to_count"]


def dapp_contract_set(contracts: DataFrame) -> DataFrame:
    """Distinct contract ids; a contract shared by several dapps counts once."""
    return contracts.select("contract").filter(F.col("contract").isNotNull()).distinct()


def dapp_transfers(settled: DataFrame, contracts: DataFrame, only: int | None = None) -> DataFrame:
    """Executed transfers whose sender (side 0) or receiver (side 1) is a dapp contract; ``only`` picks a side."""
    parties = [("from_account", "to_account"), ("to_account", "from_account")]
    executed = settled.filter(F.col("transaction_status") == EXECUTED)
    sides = executed.select(
        "block_num", "transaction_id", "action_num", "day", "quantity", "action_contract", "token_name",
        F.explode(F.array(*[
            F.struct(F.lit(side).cast("smallint").alias("side"), F.col(own).alias("contract"),
                     F.col(other).alias("counterparty"))
            for side, (own, other) in enumerate(parties) if only in (None, side)])).alias("s"),
    ).select("*", "s.side", "s.contract", "s.counterparty").drop("s")
    known = broadcast_if_small(dapp_contract_set(contracts))
    return sides.join(known, "contract", "left_semi")


def _aggregate(sides: DataFrame) -> DataFrame:
    grouped = sides.groupBy("day", "action_contract", "token_name", "contract", "side").agg(
        F.try_sum("quantity").alias("total_quantity"),
        F.count("*").alias("transfer_count"),
        F.count_distinct("counterparty").alias("counterparties"),
    )
    one = F.lit(1).cast("bigint")
    return grouped.select(
        "day", "action_contract", "token_name", "contract",
        F.col("side").alias("direction"),
        F.col("total_quantity").cast("decimal(38,18)").alias("total_quantity"),
        "transfer_count",
        F.when(F.col("side") == 0, one).otherwise(F.col("counterparties")).alias("from_count"),
        F.when(F.col("side") == 1, one).otherwise(F.col("counterparties")).alias("to_count"),
    )


def closed_day_filter(settled: DataFrame, last_day: str = PENDING_DAY):
    """Days after last_day and before the newest day of any transfer."""
    newest = settled.agg(F.max("day")).scalar()
    return (F.col("day") > F.lit(last_day).cast("date")) & (F.col("day") < newest)


def closed_days(settled: DataFrame, last_day: str = PENDING_DAY) -> DataFrame:
    """Days ready for the rollup, with the number of transfers of any status."""
    after = settled.filter(F.col("day") > F.lit(last_day).cast("date"))
    per_day = after.groupBy("day").agg(F.count("*").alias("n_transfers"))
    newest = per_day.agg(F.max("day")).scalar()
    return per_day.filter(F.col("day") < newest)


def daily_flows(settled: DataFrame, contracts: DataFrame, last_day: str = PENDING_DAY) -> DataFrame:
    """The daily flow table over every closed day after last_day."""
    closed = settled.filter(closed_day_filter(settled, last_day))
    return _aggregate(dapp_transfers(closed, contracts)).select(*FLOW_COLUMNS)


def flows_between(settled: DataFrame, contracts: DataFrame, after, before) -> DataFrame:
    """The daily flow table of the days strictly between two dates."""
    days = (F.col("day") > F.lit(after).cast("date")) & (F.col("day") < F.lit(before).cast("date"))
    return _aggregate(dapp_transfers(settled.filter(days), contracts)).select(*FLOW_COLUMNS)


def side_flows(settled: DataFrame, contracts: DataFrame, side: int) -> DataFrame:
    """One direction over every day but the pending day, newest included."""
    dated = settled.filter(F.col("day") != F.lit(PENDING_DAY).cast("date"))
    return _aggregate(dapp_transfers(dated, contracts, only=side)).select(*SIDE_COLUMNS)


def dapp_totals(flows: DataFrame, contracts: DataFrame) -> DataFrame:
    """The daily flow table summed over all contracts of each dapp (contract, dapp_id).

    A contract that several dapps share counts in full for each. Sums that
    miss a part or overflow are null; a direction without rows is 0.
    """
    owned = contracts.filter(F.col("contract").isNotNull()).select("contract", "dapp_id").distinct()
    sums = []
    for name, direction in (("inflow", 1), ("outflow", 0)):
        mine = F.col("direction") == direction
        part = F.when(mine, F.col("total_quantity")).when(~mine, F.lit(0).cast("decimal(38,18)"))
        # sum() skips nulls, but a total with an unknown part is unknown.
        total = F.when(F.count_if(part.isNull()) == 0, F.try_sum(part))
        sums += [total.try_cast("decimal(38,18)").alias(name),
                 F.sum(F.when(mine, F.col("transfer_count")).otherwise(0)).alias(f"{name}_count")]
    return flows.join(owned, "contract").groupBy("day", "dapp_id", "action_contract", "token_name").agg(*sums).select(
        "day", "dapp_id", "action_contract", "token_name", "inflow", "outflow", "inflow_count", "outflow_count")
