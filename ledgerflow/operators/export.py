"""Readable renderings of the ledger and the daily flow table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.names import name_or_null


def plain_text(amount: Column) -> Column:
    """All 18 fraction digits of a decimal(38,18), never in scientific notation, whatever the session's SQL mode."""
    # Taken apart before the sign is dropped: abs() and a minus round decimals to 34 digits.
    one = F.lit(10 ** 18).cast("decimal(19,0)")
    low, rest = F.floor(amount), (F.pmod(amount, F.lit(1)) * one).cast("decimal(19,0)")
    lifted = (amount < 0) & (rest > 0)
    whole = F.abs(F.when(lifted, low + 1).otherwise(low)).cast("decimal(20,0)")
    fraction = F.when(lifted, one - rest).otherwise(rest).cast("decimal(18,0)")
    return F.concat(F.when(amount < 0, "-").otherwise(""), whole.cast("string"), F.lit("."),
                    F.lpad(fraction.cast("string"), 18, "0"))


def asset_text(amount: Column, scale: Column, symbol: Column) -> Column:
    """Amount with exactly ``scale`` fraction digits, a space and the symbol."""
    text = plain_text(amount)
    whole = F.split(text, r"\.").getItem(0)
    fraction = F.coalesce(F.split(text, r"\.").getItem(1), F.lit(""))
    digits = F.rpad(fraction, F.greatest(scale, F.lit(0)), "0")
    point = F.when(scale > 0, F.concat(F.lit("."), digits.substr(F.lit(1), scale))).otherwise(F.lit(""))
    return F.concat(whole, point, F.lit(" "), symbol)


def decimal_text(amount: Column) -> Column:
    """Decimal text without trailing fraction zeros, and no point when integral."""
    text = plain_text(amount)
    trimmed = F.regexp_replace(text, r"(\.[0-9]*?)0+$", "$1")
    return F.regexp_replace(trimmed, r"\.$", "")


def ledger_export(settled: DataFrame) -> DataFrame:
    return settled.select(
        "block_num", F.lower(F.hex("transaction_id")).alias("transaction_id"), "action_num",
        name_or_null(F.col("action_contract")).alias("action_contract"),
        name_or_null(F.col("from_account")).alias("from_account"),
        name_or_null(F.col("to_account")).alias("to_account"),
        asset_text(F.col("quantity"), F.col("amount_scale"), F.col("token_name")).alias("quantity"),
        F.coalesce(F.make_valid_utf8(F.col("memo_utf8").cast("string")), F.lit("")).alias("memo"),
        "transaction_status", "day",
    )


def flows_export(flows: DataFrame) -> DataFrame:
    return flows.select(
        "day", name_or_null(F.col("action_contract")).alias("action_contract"), "token_name",
        name_or_null(F.col("contract")).alias("contract"),
        F.when(F.col("direction") == 0, F.lit("from")).when(F.col("direction") == 1, F.lit("to")).alias("direction"),
        decimal_text(F.col("total_quantity")).alias("total_quantity"),
        "transfer_count", "from_count", "to_count",
    )
