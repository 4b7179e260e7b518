"""Who uses which dapp: returning users, shared users and weekly rankings.

A use is an executed transfer to a contract of a dapp; its sender is the user.
A contract that several dapps share counts for each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.codes import EXECUTED
from ledgerflow.session import broadcast_if_small, materialize

NO_ACCOUNT = 0


def week_of(day: Column | str) -> Column:
    """The Monday of a day's week."""
    return F.date_trunc("week", day).cast("date")


def uses(settled: DataFrame, contracts: DataFrame) -> DataFrame:
    """Executed transfers to any of the contracts (contract, ...), with the user and the week; account 0 is a null user."""
    sent = settled.filter(F.col("transaction_status") == EXECUTED).withColumns({
        "contract": F.col("to_account"), "week": week_of("day"),
        "user": F.when(F.col("from_account") != NO_ACCOUNT, F.col("from_account"))})
    return sent.join(broadcast_if_small(contracts), "contract")


def _user_weeks(settled: DataFrame, contracts: DataFrame) -> DataFrame:
    """The weeks in which each user used each contract: (contract, user, weeks)."""
    known = contracts.select("contract").distinct()
    once = uses(settled, known).filter("user is not null").select("contract", "user", "week").distinct()
    return once.groupBy("contract", "user").agg(F.collect_set("week").alias("weeks"))


def _listed_after(contracts: DataFrame) -> DataFrame:
    """Each dapp's contracts with the ones that it lists before them: (dapp_id, contract, others), without its first.

    The contracts that most dapps list come first. So a contract follows few different ones,
    and dapps that list the same popular contracts have rows in common.
    """
    own = contracts.filter("contract is not null").select("dapp_id", "contract").distinct()
    dapps = F.count(F.lit(1)).over(Window.partitionBy("contract"))
    before = Window.partitionBy("dapp_id").orderBy(F.desc("dapps"), "contract").rowsBetween(Window.unboundedPreceding, -1)
    return materialize(own.withColumn("dapps", dapps).select(
        "dapp_id", "contract", F.collect_list("contract").over(before).alias("others")).filter("size(others) > 0"), "listed-after")


def _users_of_several(used: DataFrame, listed: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """The rows of ``used`` by users of any of the contract's ``others`` too, once for each of those.

    ``used`` has one row per contract and user, and per value of the ``within`` columns, in which
    both contracts must have been used. The columns of the other row are named other_*. Each pair of
    contracts is looked up once, however many dapps list both.
    """
    lists = listed.select("contract", "others").distinct().withColumn("other_contract", F.explode("others"))
    pairs = lists.select("contract", F.col("other_contract").alias("wanted")).distinct()
    same = [F.col("wanted") == F.col("other_contract"), F.col("user") == F.col("other_user"),
            *[F.col(c).eqNullSafe(F.col(f"other_{c}")) for c in within]]
    other = used.select(*[F.col(c).alias(f"other_{c}") for c in used.columns])
    both = used.join(broadcast_if_small(pairs), "contract").join(other, same).drop("wanted")
    return both.join(broadcast_if_small(lists), ["contract", "other_contract"])


def dapp_retention(settled: DataFrame, contracts: DataFrame) -> DataFrame:
    """How many users of each dapp's weekly cohorts came back, by weeks since their first use.

    Cohorts are counted by contract before its dapps are looked up, so the users of a
    contract that many dapps share are not repeated for each.
    """
    own = contracts.select("contract", "dapp_id").distinct()
    used = materialize(_user_weeks(settled, own), "user-weeks")
    cohort = [F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week")]
    totals = used.select("contract", *cohort).groupBy("contract", "cohort_week", "week").agg(F.count(F.lit(1)).alias("users"))
    # Whoever used several contracts of a dapp is in a cohort of each. From contract to contract
    # they leave its cohort and that of the others before, and join the one of all these together.
    listed = _listed_after(own)
    several = _users_of_several(used, listed).groupBy("contract", "others", "user").agg(
        F.first("weeks").alias("own"), F.array_distinct(F.flatten(F.collect_list("other_weeks"))).alias("before"))
    moves = F.array(*[F.struct(weeks.alias("weeks"), F.lit(n).alias("users")) for weeks, n in (
        (F.array_union("own", "before"), 1), (F.col("own"), -1), (F.col("before"), -1))])
    moved = several.select("contract", "others", F.inline(moves)).select("contract", "others", "users", *cohort).groupBy(
        "contract", "others", "cohort_week", "week").agg(F.sum("users").alias("users")).filter("users != 0")
    counts = (totals.join(broadcast_if_small(own), "contract").drop("contract")
              .unionByName(moved.join(listed, ["contract", "others"]).drop("contract", "others"))
              .groupBy("dapp_id", "cohort_week", "week").agg(F.sum("users").alias("users")).filter("users > 0").select(
        "dapp_id", "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"), "users"))
    # Everyone in a cohort used the dapp in its first week.
    size = F.first("users").over(Window.partitionBy("dapp_id", "cohort_week").orderBy("week_offset"))
    return counts.withColumn("cohort_size", size)


def contract_overlap(settled: DataFrame, contracts: DataFrame) -> DataFrame:
    """Pairs of contracts with common users, and how alike their users are (Jaccard similarity).

    Users of the same set of contracts are counted together first, so pairs are
    made once for each distinct set, however many users share it. A set is at most
    all contracts of the catalog, and its pairs are counted as they are made.
    """
    known = contracts.select("contract").distinct()
    once = uses(settled, known).filter("user is not null").select("contract", "user").distinct()
    sets = once.groupBy("user").agg(F.sort_array(F.collect_list("contract")).alias("used")).groupBy("used").agg(
        F.count(F.lit(1)).alias("n"))
    heads = sets.select("n", "used", F.posexplode("used").alias("at", "contract_a"))
    totals = heads.groupBy("contract_a").agg(F.sum("n").alias("users"))
    tails = heads.select("n", "contract_a", F.expr("slice(used, at + 2, size(used))").alias("others")).filter(
        "size(others) > 0")
    pairs = tails.select("n", "contract_a", F.explode("others").alias("contract_b")).groupBy(
        "contract_a", "contract_b").agg(F.sum("n").alias("shared_users"))
    for side in ("a", "b"):
        pairs = pairs.join(totals.select(F.col("contract_a").alias(f"contract_{side}"), F.col("users").alias(f"users_{side}")),
                           f"contract_{side}")
    return pairs.select("contract_a", "contract_b", "users_a", "users_b", "shared_users",
                        (F.col("shared_users") / (F.col("users_a") + F.col("users_b") - F.col("shared_users"))).alias("similarity"))


def dapp_ranking(valued: DataFrame, contracts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Dapps by week and category, ranked by users, with uses, value in USD and last week's users.

    ``valued`` is the settled ledger with a usd_value (null: unknown, adds 0). Dapps
    that tie share a place. Uses are summed up by contract before its dapps are looked
    up, so the users of a contract that many dapps share are not repeated for each.
    """
    used = materialize(uses(valued, contracts.select("contract").distinct()).groupBy("week", "contract", "user").agg(
        F.count(F.lit(1)).alias("uses"), F.sum(F.coalesce("usd_value", F.lit(0.0))).alias("usd_volume")), "contract-uses")
    totals = used.groupBy("week", "contract").agg(
        F.count("user").alias("users"), F.sum("uses").alias("uses"), F.sum("usd_volume").alias("usd_volume"))
    # Whoever used several contracts of a dapp in a week is in the total of each, but is one user:
    # they count for the first of these and are taken off the others.
    listed = _listed_after(contracts)
    repeated = _users_of_several(used.select("week", "contract", "user"), listed, ("week",)).groupBy(
        "week", "contract", "others").agg((-F.count_distinct("user")).alias("users")).join(listed, ["contract", "others"])
    sums = ["users", "uses", "usd_volume"]
    weeks = (totals.join(broadcast_if_small(contracts), "contract").select("week", "dapp_id", *sums)
             .unionByName(repeated.select("week", "dapp_id", "users", F.lit(0).alias("uses"), F.lit(0.0).alias("usd_volume")))
             .groupBy("week", "dapp_id").agg(*[F.sum(c).alias(c) for c in sums]))
    # One row a week for each dapp.
    past = Window.partitionBy("dapp_id").orderBy("week")
    follows = F.lag("week").over(past) == F.date_sub("week", 7)
    category = F.coalesce(F.trim(F.lower("category")), F.lit(""))
    ranked = weeks.withColumn("users_before", F.when(follows, F.lag("users").over(past)).otherwise(0)).join(
        catalog.select(F.col("id").cast("int").alias("dapp_id"), category.alias("category")), "dapp_id")
    place = F.rank().over(Window.partitionBy("week", "category").orderBy(F.desc("users")))
    return ranked.select("week", "dapp_id", "category", place.alias("place"), "users", "users_before", "uses", "usd_volume")
