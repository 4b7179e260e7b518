"""Block bodies -> receipts -> actions -> transfer, token and outcome facts.

The released blocks are parsed once into a compact receipt table (one row
per transaction receipt, with the actions narrowed to the payload keys the
ledger reads). Every fact table is a projection of that table, so the JSON
work is done a single time per run.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.assets import split_asset
from ledgerflow.functions.codes import EXECUTED, hex_to_binary, pending_day, status_code
from ledgerflow.functions.names import account_or_zero, bad_name, id_to_name, name_to_id
from ledgerflow.session import broadcast_if_small, materialize
from ledgerflow.sources.blocks import Release, default_cursor, frontier_table, good_fetches, spread

# The parts of a full transaction that the ledger reads.
FULL_TRANSACTION = "struct<id:string, transaction:struct<expiration:string, actions:array<variant>>>"
# Payload keys of transfer and create actions, read by exact lower-case name.
PAYLOAD = ("struct<from:string, to:string, quantity:string, memo:string, "
           "issuer:string, maximum_supply:string>")

TRANSFER_COLUMNS = [
    "block_num", "transaction_id", "action_num", "action_contract", "action_name",
    "transaction_expiration", "transaction_status", "close_block_num", "from_account",
    "to_account", "quantity", "amount_scale", "token_name", "memo_utf8", "day",
]
TOKEN_COLUMNS = [
    "block_num", "transaction_id", "action_num", "action_contract", "action_name",
    "transaction_expiration", "transaction_status", "close_block_num", "issuer",
    "maximum_supply", "amount_scale", "token_name", "usd_rate", "eos_rate",
]
OUTCOME_COLUMNS = ["block_num", "transaction_id", "transaction_status", "block_time"]
ACTION_KEY = ["block_num", "transaction_id", "action_num"]


def _json_kind(value: Column, object_cast: Column) -> Column:
    return (F.when(object_cast.isNotNull(), F.lit("object"))
            .when(F.schema_of_variant(value) == "STRING", F.lit("string"))
            .otherwise(F.lit("other")))


def stage_fetches(fetches: DataFrame) -> DataFrame:
    """Good fetches flattened to one row per action, receipt or empty block.

    This is the only step that touches the JSON. Each fetch yields one row
    per action of its full receipts, one row for every receipt without
    actions, and one row (position null) when the block is empty. Both
    levels use ``posexplode_outer``, which keeps the variant reads inside
    generated code; downstream jobs read only these compact columns, so the
    staged table can be written once and shared. The receipts are taken out
    of a body and counted before they are exploded: once per fetch, not once per receipt.
    The staged rows must be stored before their ``fetch_key`` is compared.
    """
    txs = F.try_variant_get("doc", "$.transactions", "array<variant>")
    counted = fetches.withColumn("txs", txs).withColumn("n_transactions", F.coalesce(F.array_size("txs"), F.lit(0)))
    per_receipt = counted.select(
        "block_num", "snapshot_id", "fetch_key", "fetched_at", "block_time", "n_transactions",
        F.posexplode_outer("txs").alias("position", "r"),
    )
    full = F.try_variant_get("r", "$.trx", FULL_TRANSACTION)
    trx = F.when(full.isNull(), F.try_variant_get("r", "$.trx", "variant"))
    receipts = per_receipt.select(
        "block_num", "snapshot_id", "fetch_key", "fetched_at", "block_time", "n_transactions", "position",
        F.try_variant_get("r", "$.status", "string").alias("status"),
        full.alias("full"), trx.alias("trx"),
    ).select(
        "block_num", "snapshot_id", "fetch_key", "fetched_at", "block_time", "n_transactions", "position", "status",
        F.when(F.col("full").isNotNull(), F.lit("full"))
        .when(F.schema_of_variant("trx") == "STRING", F.lit("id"))
        .when(F.col("position").isNotNull(), F.lit("other")).alias("kind"),
        F.when(F.col("full").isNotNull(), F.col("full.id"))
        .when(F.schema_of_variant("trx") == "STRING", F.try_variant_get("trx", "$", "string")).alias("trx_id"),
        F.col("full.transaction.expiration").alias("expiration"),
        F.when(F.col("full").isNotNull(),
               F.coalesce(F.array_size("full.transaction.actions"), F.lit(0))).alias("n_actions"),
        F.col("full.transaction.actions").alias("actions"),
    )
    per_action = receipts.select(
        *[c for c in receipts.columns if c != "actions"],
        F.posexplode_outer("actions").alias("action_num", "a"),
    )
    data = F.try_variant_get("a", "$.data", "variant")
    payload = F.try_variant_get("a", "$.data", PAYLOAD)
    return per_action.select(
        *[c for c in per_action.columns if c != "a"],
        F.try_variant_get("a", "$.account", "string").alias("account"),
        F.try_variant_get("a", "$.name", "string").alias("name"),
        _json_kind(data, payload).alias("data_kind"),
        payload.alias("payload"),
    )


def fetch_rows(staged: DataFrame) -> DataFrame:
    """One row per staged fetch (its first element)."""
    first = (F.coalesce(F.col("position"), F.lit(0)) == 0) & (F.coalesce(F.col("action_num"), F.lit(0)) == 0)
    return staged.filter(first).select(
        "block_num", "snapshot_id", "fetch_key", "fetched_at", "block_time", "n_transactions")


def chosen_fetches(staged: DataFrame) -> DataFrame:
    """Block and key of one fetch per block: the good fetch with the lowest snapshot_id."""
    return fetch_rows(staged).groupBy("block_num").agg(
        F.min(F.struct("snapshot_id", "fetch_key")).alias("chosen")).select("block_num", "chosen.fetch_key")


def rows_of_fetches(staged: DataFrame, chosen: DataFrame) -> DataFrame:
    """Staged rows of the chosen fetches."""
    return staged.join(broadcast_if_small(chosen), ["block_num", "fetch_key"], "left_semi")


def one_fetch_per_block(staged: DataFrame) -> DataFrame:
    """Staged rows of one fetch per block."""
    return rows_of_fetches(staged, chosen_fetches(staged))


def receipts_of(staged: DataFrame) -> DataFrame:
    """One row per transaction receipt of the staged fetches."""
    return staged.filter(F.col("position").isNotNull() & (F.coalesce(F.col("action_num"), F.lit(0)) == 0)).select(
        "block_num", "snapshot_id", "block_time", "position", "status", "kind", "trx_id", "expiration", "n_actions")


def actions_of(staged: DataFrame) -> DataFrame:
    """One row per top-level action of a full receipt, numbered from 0 before filtering."""
    rows = staged.filter(F.col("action_num").isNotNull())
    return rows.select(
        "block_num",
        hex_to_binary(F.col("trx_id")).alias("transaction_id"),
        F.col("action_num").cast("int").alias("action_num"),
        "account", "name", "data_kind",
        status_code(F.col("status")).alias("transaction_status"),
        F.col("expiration").try_cast("timestamp_ntz").alias("transaction_expiration"),
        "block_time", "payload",
    )


def _reason(kind_names: list[Column], asset: Column) -> Column:
    names_bad = None
    for c in kind_names:
        names_bad = bad_name(c) if names_bad is None else (names_bad | bad_name(c))
    return (F.when(F.col("data_kind") != "object", F.lit("not_object"))
            .when(names_bad, F.lit("bad_name"))
            .otherwise(asset.getField("reason")))


def _transfer_reason() -> Column:
    return _reason([F.col("account"), F.col("payload.from"), F.col("payload.to")],
                   split_asset(F.col("payload.quantity")))


def _token_reason() -> Column:
    return _reason([F.col("account"), F.col("payload.issuer")], split_asset(F.col("payload.maximum_supply")))


def classify_transfers(actions: DataFrame) -> DataFrame:
    """Transfer actions with their parsed asset and a rejection reason (null if valid)."""
    t = actions.filter(F.col("name") == "transfer")
    return t.select("*", split_asset(F.col("payload.quantity")).alias("asset"), _transfer_reason().alias("reason"))


def classify_tokens(actions: DataFrame) -> DataFrame:
    """Create actions with their parsed supply and a rejection reason (null if valid)."""
    t = actions.filter(F.col("name") == "create")
    return t.select("*", split_asset(F.col("payload.maximum_supply")).alias("asset"), _token_reason().alias("reason"))


def _header() -> list[Column]:
    return [
        "block_num", "transaction_id", "action_num",
        account_or_zero(F.col("account")).alias("action_contract"),
        F.col("name").alias("action_name"),
        "transaction_expiration", "transaction_status",
        F.lit(None).cast("bigint").alias("close_block_num"),
    ]


def transfer_facts(actions: DataFrame) -> DataFrame:
    """Valid transfers in storage form; non-executed ones sit in the pending day."""
    valid = classify_transfers(actions).filter(F.col("reason").isNull())
    day = F.when(F.col("transaction_status") == EXECUTED, F.to_date("block_time")).otherwise(pending_day())
    return valid.select(
        *_header(),
        account_or_zero(F.col("payload.from")).alias("from_account"),
        account_or_zero(F.col("payload.to")).alias("to_account"),
        F.col("asset.amount").alias("quantity"),
        F.col("asset.amount_scale").alias("amount_scale"),
        F.col("asset.symbol").alias("token_name"),
        F.encode(F.col("payload.memo"), "UTF-8").alias("memo_utf8"),
        day.alias("day"),
    )


def token_facts(actions: DataFrame) -> DataFrame:
    """Valid token creations in storage form, unpriced (both rates 0)."""
    valid = classify_tokens(actions).filter(F.col("reason").isNull())
    return valid.select(
        *_header(),
        account_or_zero(F.col("payload.issuer")).alias("issuer"),
        F.col("asset.amount").alias("maximum_supply"),
        F.col("asset.amount_scale").alias("amount_scale"),
        F.col("asset.symbol").alias("token_name"),
        F.lit(0).cast("decimal(38,22)").alias("usd_rate"),
        F.lit(0).cast("decimal(22,12)").alias("eos_rate"),
    )


def rejected_actions(actions: DataFrame) -> DataFrame:
    """Transfer and create actions that fail validation, with the first reason."""
    reason = F.when(F.col("name") == "transfer", _transfer_reason()).when(F.col("name") == "create", _token_reason())
    return actions.select("block_num", "transaction_id", "action_num", F.col("name").alias("action_name"),
                          reason.alias("reason")).filter(F.col("reason").isNotNull())


def outcome_facts(receipts: DataFrame) -> DataFrame:
    """Bare-id receipts: the outcome of a delayed transaction, once per distinct row."""
    return (
        receipts.filter(F.col("kind") == "id")
        .select(
            "block_num",
            hex_to_binary(F.col("trx_id")).alias("transaction_id"),
            status_code(F.col("status")).alias("transaction_status"),
            "block_time",
        )
        .filter(F.col("transaction_id").isNotNull())
        .dropDuplicates(OUTCOME_COLUMNS)
    )


def receipt_rows(receipts: DataFrame) -> DataFrame:
    return receipts.select(
        "block_num", F.col("position").cast("int").alias("position"), "status", "kind",
        F.lower("trx_id").alias("transaction_id"),
        F.col("n_actions").cast("int").alias("n_actions"),
    )


def account_codes(actions: DataFrame) -> DataFrame:
    """Distinct sender and receiver names of transfer payloads with their ids."""
    t = actions.filter(F.col("name") == "transfer")
    names = (t.select(F.col("payload.from").alias("name"))
             .unionByName(t.select(F.col("payload.to").alias("name")))
             .filter(F.col("name").isNotNull()).distinct())
    ids = names.select("name", name_to_id(F.col("name")).alias("id"))
    decoded = F.when(F.col("id").isNotNull(), id_to_name(F.col("id")))
    return ids.select("name", "id", decoded.alias("decoded"),
                      F.coalesce(decoded == F.col("name"), F.lit(False)).alias("round_trips"))


def asset_split(actions: DataFrame) -> DataFrame:
    """Distinct quantity texts of transfer payloads, split into amount and symbol."""
    texts = (actions.filter(F.col("name") == "transfer")
             .select(F.col("payload.quantity").alias("quantity_text"))
             .filter(F.col("quantity_text").isNotNull()).distinct())
    asset = F.col("a")
    split = texts.select("quantity_text", split_asset(F.col("quantity_text")).alias("a"))
    return split.select(
        "quantity_text", asset.amount.alias("amount"), asset.amount_scale.alias("amount_scale"),
        asset.symbol.alias("symbol"), asset.valid.alias("valid"))


class Ledger:
    """The released part of a block feed and the facts derived from it.

    ``cursor`` is the last block already ingested (default: the smallest
    block number minus one). Only blocks cursor+1 .. frontier are used, where
    the frontier is the end of the contiguous run of good fetches. Good
    fetches after the cursor are parsed once into a staged table, written below
    the checkpoint folder; the frontier, the choice of one fetch per block and
    every fact table read from it.
    """

    def __init__(self, feed: DataFrame, cursor: int | None = None):
        self.feed = feed
        self.cursor = default_cursor(feed) if cursor is None else cursor
        self.staged = materialize(
            stage_fetches(good_fetches(spread(feed.filter(F.col("block_num") > self.cursor)))), "staged-fetches")
        self.index = fetch_rows(self.staged)
        row = frontier_table(self.index, self.cursor).first()
        self.release = Release(self.cursor, int(row["frontier"]))

    @property
    def frontier(self) -> int:
        return self.release.frontier

    def _in_release(self, df: DataFrame) -> DataFrame:
        return df.filter(F.col("block_num").between(self.cursor + 1, self.frontier))

    @cached_property
    def blocks(self) -> DataFrame:
        """One row per released block: the lowest good snapshot and its block time."""
        return (self._in_release(self.index).groupBy("block_num")
                .agg(F.min("snapshot_id").alias("snapshot_id"),
                     F.min_by("block_time", "snapshot_id").alias("block_time"),
                     F.min_by("n_transactions", "snapshot_id").alias("n_transactions")))

    @cached_property
    def receipts(self) -> DataFrame:
        return receipts_of(self.chosen_staged)

    @cached_property
    def chosen_staged(self) -> DataFrame:
        """Staged rows of the released blocks, one fetch per block."""
        return one_fetch_per_block(self._in_release(self.staged))

    @cached_property
    def actions(self) -> DataFrame:
        return actions_of(self.chosen_staged)

    @cached_property
    def transfers(self) -> DataFrame:
        return transfer_facts(self.actions)

    @cached_property
    def tokens(self) -> DataFrame:
        return token_facts(self.actions)

    @cached_property
    def outcomes(self) -> DataFrame:
        return outcome_facts(self.receipts)

    @cached_property
    def rejects(self) -> DataFrame:
        return rejected_actions(self.actions)

    @cached_property
    def settled(self) -> DataFrame:
        """The settled transfer ledger; readers that use it once compute only the columns they need."""
        from ledgerflow.operators.settlement import settle_transfers

        return settle_transfers(self.transfers, self.outcomes)
