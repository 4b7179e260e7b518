"""Asset text such as ``"1.2345 EOS"`` split into an exact amount and a symbol."""

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT = "decimal(38,18)"
# Amount and symbol of an asset: optional minus, digits, optional fraction, one space, capitals.
ASSET_SHAPE = r"^(-?[0-9]+(?:\.([0-9]*))?) ([A-Z]+)\z"
MAX_SYMBOL_LENGTH = 8
MAX_FRACTION_DIGITS = 18


def _parts(text: Column):
    shaped = text.rlike(ASSET_SHAPE)
    # Text of this shape has one space and at most one point; the parts of other text are not used.
    number = F.substring_index(text, " ", 1)
    fraction = F.when(number.contains("."), F.substring_index(number, ".", -1)).otherwise(F.lit(""))
    symbol = F.substring_index(text, " ", -1)
    # A fraction point must be followed by digits.
    shaped = shaped & ~number.endswith(".")
    return shaped, number, fraction, symbol


def _exact_amount(number: Column, fraction: Column) -> Column:
    """The number as decimal(38,18), or null when it would lose digits."""
    extra = F.substr(fraction, F.lit(MAX_FRACTION_DIGITS + 1))
    fits = (F.length(fraction) <= MAX_FRACTION_DIGITS) | extra.rlike("^0+$")
    return F.when(fits, number.try_cast(AMOUNT))


def split_asset(text: Column) -> Column:
    """Struct of amount, amount_scale, symbol, valid and reason for an asset text.

    reason is null for a valid asset, else the first failing check:
    ``missing_asset``, ``bad_asset``, ``long_symbol`` or ``out_of_range``.
    """
    shaped, number, fraction, symbol = _parts(text)
    amount = _exact_amount(number, fraction)
    reason = (
        F.when(text.isNull(), F.lit("missing_asset"))
        .when(~shaped, F.lit("bad_asset"))
        .when(F.length(symbol) > MAX_SYMBOL_LENGTH, F.lit("long_symbol"))
        .when(amount.isNull(), F.lit("out_of_range"))
    )
    valid = reason.isNull()
    return F.struct(
        F.when(valid, amount).alias("amount"),
        F.when(valid, F.length(fraction)).alias("amount_scale"),
        F.when(valid, symbol).alias("symbol"),
        valid.alias("valid"),
        reason.alias("reason"),
    )
