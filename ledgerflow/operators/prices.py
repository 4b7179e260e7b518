"""Token prices: one EOS and USD rate per token and snapshot, applied to token facts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.codes import EXECUTED
from ledgerflow.functions.names import id_to_name
from ledgerflow.operators.ledger import TOKEN_COLUMNS
from ledgerflow.session import materialize
from ledgerflow.sources import quotes as Q

FEEDS = ("base", "pairs", "tokens")
USD_RATE = "decimal(38,22)"


def complete_snapshots(feed: DataFrame) -> DataFrame:
    """Snapshots whose three feeds all answered 200 with a parsable body."""
    rows = Q.parsed(feed).select("snapshot_id", "feed", F.col("doc").isNotNull().alias("good"))
    return rows.groupBy("snapshot_id").agg(
        F.bool_and("good").alias("all_good"),
        F.count_distinct(F.when(F.col("feed").isin(*FEEDS), F.col("feed"))).alias("n_feeds"),
    ).filter(F.col("all_good") & (F.col("n_feeds") == len(FEEDS))).select("snapshot_id")


def arrived_snapshots(feed: DataFrame) -> DataFrame:
    """Snapshots of which all three feeds were fetched, well or not."""
    feeds = feed.filter(F.col("feed").isin(*FEEDS)).groupBy("snapshot_id").agg(F.count_distinct("feed").alias("n_feeds"))
    return feeds.filter(F.col("n_feeds") == len(FEEDS)).select("snapshot_id")


def best_prices(feed: DataFrame) -> DataFrame:
    """First quote per (snapshot, contract, symbol) by feed priority, then position.

    The bodies are parsed once, into a stored table that every part reads.
    """
    feed = materialize(Q.parsed(feed), "price-pages")
    complete = complete_snapshots(feed)
    base = Q.base_quote(feed)
    quotes = (
        base.select("snapshot_id", F.lit(0).alias("priority"), F.lit(0).alias("position"),
                    "contract", "symbol", "eos_rate")
        .unionByName(Q.pair_tickers(feed).select("snapshot_id", F.lit(1).alias("priority"), "position",
                                                 "contract", "symbol", "eos_rate"))
        .unionByName(Q.token_tickers(feed).select("snapshot_id", F.lit(2).alias("priority"), "position",
                                                  "contract", "symbol", "eos_rate"))
        .filter(F.col("eos_rate").isNotNull())
        .join(complete, "snapshot_id", "left_semi")
    )
    best = quotes.groupBy("snapshot_id", "contract", "symbol").agg(
        F.min_by(F.struct("eos_rate", "priority"), F.struct("priority", "position")).alias("q"))
    usd = base.select("snapshot_id", "usd_price").dropDuplicates(["snapshot_id"])
    source = F.element_at(F.array(*[F.lit(f) for f in FEEDS]), F.col("q.priority") + 1)
    return best.join(usd, "snapshot_id", "left").select(
        "snapshot_id", "contract", "symbol",
        F.col("q.eos_rate").alias("eos_rate"),
        (F.col("q.eos_rate") * F.col("usd_price")).cast(USD_RATE).alias("usd_rate"),
        source.alias("source"),
    )


def latest_prices(best: DataFrame) -> DataFrame:
    """The rates each (contract, symbol) holds after applying snapshots in order."""
    return best.groupBy("contract", "symbol").agg(
        F.max_by(F.struct("eos_rate", "usd_rate"), "snapshot_id").alias("r")
    ).select("contract", "symbol", F.col("r.eos_rate").alias("new_eos"), F.col("r.usd_rate").alias("new_usd"))


def rate_history(best: DataFrame) -> DataFrame:
    """Each token's rates over time; a snapshot that repeats both rates opens no new version.

    A token has one row per snapshot, which bounds its window.
    """
    order = Window.partitionBy("contract", "symbol").orderBy("snapshot_id")
    before = best.withColumns({
        "eos_before": F.lag("eos_rate").over(order), "usd_before": F.lag("usd_rate").over(order),
        "first": F.row_number().over(order) == 1})
    opened = before.filter(F.col("first") | ~F.col("eos_rate").eqNullSafe(F.col("eos_before"))
                           | ~F.col("usd_rate").eqNullSafe(F.col("usd_before")))
    return opened.select("contract", "symbol", F.col("snapshot_id").alias("valid_from"),
                         F.lead("snapshot_id").over(order).alias("valid_to"), "eos_rate", "usd_rate")


def apply_rates(tokens: DataFrame, prices: DataFrame) -> DataFrame:
    """Set both rates on every token row matching (contract name, symbol); others keep theirs."""
    keyed = tokens.withColumn("contract", id_to_name(F.col("action_contract"))).withColumn(
        "symbol", F.col("token_name"))
    joined = keyed.join(prices, ["contract", "symbol"], "left")
    return joined.select(
        *[c for c in TOKEN_COLUMNS if c not in ("usd_rate", "eos_rate")],
        F.coalesce(F.col("new_usd"), F.col("usd_rate")).cast(USD_RATE).alias("usd_rate"),
        F.coalesce(F.col("new_eos"), F.col("eos_rate")).cast(Q.EOS_RATE).alias("eos_rate"),
    ).select(*TOKEN_COLUMNS)


def price_refresh(tokens: DataFrame, feed: DataFrame) -> DataFrame:
    return apply_rates(tokens, latest_prices(best_prices(feed)))


def value_flows(flows: DataFrame, prices: DataFrame) -> DataFrame:
    """The daily flow table with each row's volume in EOS and USD at the token's latest rates.

    ``prices`` is ``latest_prices`` output, one row per contract name and
    symbol. Tokens without
    a quote keep null values; products that overflow the value type are null.
    """
    keyed = flows.withColumn("contract_name", id_to_name(F.col("action_contract")))
    rates = prices.select(F.col("contract").alias("contract_name"),
                          F.col("symbol").alias("token_name"), "new_eos", "new_usd")
    joined = keyed.join(rates, ["contract_name", "token_name"], "left")
    return joined.select(
        *flows.columns,
        F.col("new_eos").alias("eos_rate"),
        F.col("new_usd").alias("usd_rate"),
        F.try_multiply("total_quantity", "new_eos").cast("decimal(38,6)").alias("eos_value"),
        F.try_multiply("total_quantity", "new_usd").cast("decimal(38,6)").alias("usd_value"),
    )


def effective_times(feed: DataFrame) -> DataFrame:
    """(snapshot_id, effective_at): a snapshot can take effect when the last of its feeds has arrived."""
    return feed.filter(F.col("feed").isin(*FEEDS)).groupBy("snapshot_id").agg(F.max("fetched_at").alias("effective_at"))


def rates_in_force(best: DataFrame, times: DataFrame, until: Column | str) -> DataFrame:
    """Which snapshot's rates hold for each token from when to when, one row for each day they hold on.

    A late snapshot with a lower id than one already in force changes nothing, so
    only running maxima of snapshot_id in order of arrival count. The last ones hold
    to the end of day ``until``. A token has one row per snapshot and day, which bounds
    its window.
    """
    arrival = Window.partitionBy("contract", "symbol").orderBy("effective_at", "snapshot_id")
    quoted = best.join(times, "snapshot_id").withColumn("highest", F.max("snapshot_id").over(arrival))
    winners = quoted.filter("snapshot_id = highest").withColumn("replaced_at", F.lead("effective_at").over(arrival))
    first, last = F.to_date("effective_at"), F.coalesce(F.to_date("replaced_at"), until)
    return winners.filter(first <= last).select(
        "contract", "symbol", "snapshot_id", "eos_rate", "usd_rate", "effective_at", "replaced_at",
        F.explode(F.sequence(first, last)).alias("rate_day"))


def transfer_values(settled: DataFrame, blocks: DataFrame, feed: DataFrame) -> DataFrame:
    """Executed transfers in EOS and USD at the rates in force in the block in which they took effect.

    Rates join on the token and the day, then on the time within it, so a transfer
    meets only that day's rates. Transfers without a rate stay, with null values.
    """
    took_effect = blocks.select(F.col("block_num").alias("effect_block"), F.col("block_time").alias("moment"))
    rows = settled.filter(F.col("transaction_status") == EXECUTED).withColumn(
        "effect_block", F.coalesce("close_block_num", "block_num")).join(took_effect, "effect_block", "left").withColumns({
            "contract": id_to_name(F.col("action_contract")), "symbol": F.col("token_name"),
            "rate_day": F.to_date("moment")})
    last_day = blocks.agg(F.max(F.to_date("block_time"))).first()[0]
    rates = materialize(rates_in_force(best_prices(feed), effective_times(feed), F.lit(last_day).cast("date")),
                        "rates-in-force")
    held = (F.col("r.effective_at") <= F.col("t.moment")) & (
        F.col("r.replaced_at").isNull() | (F.col("r.replaced_at") > F.col("t.moment")))
    same = [F.col(f"t.{c}") == F.col(f"r.{c}") for c in ("contract", "symbol", "rate_day")]
    amount = F.col("quantity").cast("double")
    return rows.alias("t").join(rates.alias("r"), [*same, held], "left").select(
        *[f"t.{c}" for c in settled.columns], "snapshot_id",
        (amount * F.col("eos_rate").cast("double")).alias("eos_value"),
        (amount * F.col("usd_rate").cast("double")).alias("usd_value"))


def rate_coverage(flows: DataFrame, feed: DataFrame) -> DataFrame:
    """The share of each day's and token contract's flow value whose token had a quote that day.

    Flows are valued without sign at the token's latest rate. Flows of tokens that
    are never quoted, or of an unknown volume, have no value and are counted.
    """
    best = materialize(best_prices(feed), "best-prices")
    quoted = best.join(effective_times(feed), "snapshot_id").select(
        "contract", "symbol", F.to_date("effective_at").alias("day"), F.lit(True).alias("quoted")).distinct()
    valued = flows.select("day", "action_contract", id_to_name(F.col("action_contract")).alias("contract"),
                          F.col("token_name").alias("symbol"), F.abs("total_quantity").cast("double").alias("volume"))
    value = F.col("volume") * F.col("new_eos").cast("double")
    sums = valued.join(latest_prices(best), ["contract", "symbol"], "left").join(
        quoted, ["contract", "symbol", "day"], "left").groupBy("day", "action_contract").agg(
        F.coalesce(F.sum(value), F.lit(0.0)).alias("flow_value"),
        F.coalesce(F.sum(F.when(F.col("quoted"), value)), F.lit(0.0)).alias("quoted_value"),
        F.count_if(value.isNull()).alias("unvalued_flows"))
    # Both sums may add the same values in another order.
    share = F.least(F.try_divide("quoted_value", "flow_value"), F.lit(1.0))
    return sums.select("day", "action_contract", "flow_value", "quoted_value",
                       F.when(F.col("flow_value") != 0, share).alias("share"), "unvalued_flows")
