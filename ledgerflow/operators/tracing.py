"""Where money went, where it came from, and where it goes in circles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.amounts import exact_amount, exact_sum
from ledgerflow.functions.codes import EXECUTED
from ledgerflow.functions.names import name_to_id
from ledgerflow.operators.graphs import chain_ends, first_arrivals, strong_components
from ledgerflow.session import materialize

# The token that is traced by default: symbol and contract.
TOKEN = ("EOS", "eosio.token")
GRAPH = ["day", "action_contract", "token_name"]


def took_effect() -> Column:
    """The block in which a settled transfer happened."""
    return F.coalesce("close_block_num", "block_num")


def payments(settled: DataFrame, token: tuple[str, str] | None = None) -> DataFrame:
    """Executed transfers of more than nothing, of one token (symbol, contract) or of all."""
    rows = settled.filter((F.col("transaction_status") == EXECUTED) & (F.col("quantity") > 0))
    if token is None:
        return rows
    symbol, contract = token
    return rows.filter((F.col("token_name") == symbol) & (F.col("action_contract") == name_to_id(F.lit(contract))))


def fund_trace(settled: DataFrame, source: str, token: tuple[str, str] = TOKEN) -> DataFrame:
    """Accounts that money of an account may have reached, how soon and over how many transfers.

    Every transfer of a chain lies in a later block than the one before. Account
    0, a missing name, neither receives nor passes on. ``first_block`` and ``hops``
    may come from different chains.
    """
    moves = payments(settled, token).filter("to_account <> 0 and from_account <> 0").select(
        F.col("from_account").alias("sender"), F.col("to_account").alias("receiver"), took_effect().alias("time"))
    return first_arrivals(moves, name_to_id(F.lit(source))).select(
        F.col("node").alias("account"), F.col("time").alias("first_block"), F.col("hops").cast("int"))


def account_origins(settled: DataFrame, token: tuple[str, str] = TOKEN) -> DataFrame:
    """Each account's funder, who sent it its first money, and the origin that funders lead back to.

    An account that sends no later than it first receives is an origin. A
    funder received its own first money earlier, so the ways back end.
    """
    moves = payments(settled, token).filter("to_account <> 0 and from_account <> 0 and to_account <> from_account")
    sides = moves.select(took_effect().alias("time"), F.explode(F.array(
        F.struct(F.col("from_account").alias("account"), F.lit(None).cast("decimal(20,0)").alias("sender")),
        F.struct(F.col("to_account").alias("account"), F.col("from_account").alias("sender")))).alias("s"))
    received = F.col("s.sender").isNotNull()
    accounts = sides.groupBy("s.account").agg(
        F.min(F.when(~received, F.col("time"))).alias("sent"),
        F.min(F.when(received, F.struct("time", "s.sender"))).alias("first"))
    funded = F.coalesce(F.col("sent") > F.col("first.time"), F.col("first").isNotNull())
    accounts = materialize(accounts.select("account", F.when(funded, F.col("first.sender")).alias("funder")), "funders")
    ways = chain_ends(accounts.filter("funder is not null").select(
        F.col("account").alias("node"), F.col("funder").alias("next"))).withColumnRenamed("node", "account")
    traced = materialize(accounts.join(ways, "account", "left").select(
        "account", "funder", F.coalesce("end", "account").alias("origin"), F.coalesce("steps", F.lit(0)).alias("steps")),
        "origins")
    families = traced.groupBy("origin").agg(F.count(F.lit(1)).alias("family_size"))
    return traced.join(families, "origin").select("account", "funder", "origin", "steps", "family_size")


def transfer_rings(settled: DataFrame) -> DataFrame:
    """Groups of accounts between which a token went in circles within a day, and what they moved."""
    moves = materialize(payments(settled).filter(
        "to_account <> 0 and from_account <> 0 and to_account <> from_account").groupBy(
        *GRAPH, F.col("from_account").alias("sender"), F.col("to_account").alias("receiver")).agg(
        F.count(F.lit(1)).alias("transfers"), exact_sum(F.col("quantity")).alias("quantity")), "day-moves")
    members = materialize(strong_components(moves, GRAPH), "rings")
    sizes = members.groupBy(*GRAPH, "component").agg(F.count(F.lit(1)).alias("accounts"))
    for side in ("sender", "receiver"):
        moves = moves.join(members.select(*GRAPH, F.col("node").alias(side), F.col("component").alias(f"{side}_ring")),
                           [*GRAPH, side])
    inside = moves.filter("sender_ring = receiver_ring").groupBy(*GRAPH, F.col("sender_ring").alias("component")).agg(
        F.sum("transfers").alias("transfers"),
        F.struct(F.sum("quantity.whole").alias("whole"), F.sum("quantity.rest").alias("rest")).alias("quantity"))
    return inside.join(sizes, [*GRAPH, "component"]).select(
        *GRAPH, F.col("component").alias("ring"), "accounts", "transfers", exact_amount(F.col("quantity")).alias("quantity"))


def account_balances(settled: DataFrame) -> DataFrame:
    """What every account received, sent and holds of each token, for each day on which it took part.

    Days are summed first, so the running sum of even the busiest account has one
    row a day. Balances start at 0 and may be negative.
    """
    account = ["account", "action_contract", "token_name"]
    executed = settled.filter(F.col("transaction_status") == EXECUTED)
    zero = F.lit(0).cast("decimal(38,18)")
    sides = executed.select("day", "action_contract", "token_name", F.explode(F.array(
        F.struct(F.col("to_account").alias("account"), F.col("quantity").alias("received"), zero.alias("sent")),
        F.struct(F.col("from_account").alias("account"), zero.alias("received"), F.col("quantity").alias("sent"))
    )).alias("s")).select("day", "action_contract", "token_name", "s.*")
    days = sides.groupBy("day", *account).agg(
        exact_sum(F.col("received")).alias("received"), exact_sum(F.col("sent")).alias("sent"))
    so_far = Window.partitionBy(*account).orderBy("day")
    balance = F.struct(*[F.sum(F.col(f"received.{part}") - F.col(f"sent.{part}")).over(so_far).alias(part)
                         for part in ("whole", "rest")])
    return days.select("day", *account, exact_amount(F.col("received")).alias("received"),
                       exact_amount(F.col("sent")).alias("sent"), exact_amount(balance).alias("balance"))
