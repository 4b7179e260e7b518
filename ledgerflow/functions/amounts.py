"""Exact sums of amounts, also where a part of the sum alone would not fit the amount type.

``decimal(38,18)`` holds 20 digits before the point. Whole and fractional parts
are summed apart, each with room to spare, and put together at the end.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.functions.assets import AMOUNT

_SCALE = 10 ** 18


def exact_sum(amount: Column, total: Callable[[Column], Column] = F.sum) -> Column:
    """The sum of decimal(38,18) amounts as a (whole, rest) pair; nulls add nothing.

    ``total`` turns a column into its sum: ``F.sum``, or a sum over a window.
    """
    return F.struct(total(F.floor(amount)).alias("whole"), total(F.pmod(amount, F.lit(1))).alias("rest"))


def exact_amount(pair: Column) -> Column:
    """A (whole, rest) pair as decimal(38,18), or null if its value does not fit."""
    scale = F.lit(_SCALE).cast("decimal(19,0)")
    whole = pair["whole"] + F.floor(pair["rest"])
    rest = (F.pmod(pair["rest"], F.lit(1)) * scale).cast("decimal(19,0)")
    # A negative amount is counted from the next whole number towards 0, as only that one surely fits.
    lifted = (whole < 0) & (rest > 0)
    whole = F.when(lifted, whole + 1).otherwise(whole).try_cast("decimal(20,0)")
    # Added as a number of the smallest units, which fits 38 digits whenever the amount does.
    units = F.try_add(F.try_multiply(whole, scale), F.when(lifted, rest - scale).otherwise(rest))
    return F.concat(units.cast("string"), F.lit("E-18")).try_cast(AMOUNT)
