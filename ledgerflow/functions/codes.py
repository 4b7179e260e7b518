"""Receipt status codes, hex transaction ids and memo bytes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Receipt status text and its stored code.
STATUS_CODES = {"executed": 0, "soft_fail": 1, "hard_fail": 2, "delayed": 3, "expired": 4}
EXECUTED = 0
# Day that holds transfers whose outcome is not known yet.
PENDING_DAY = "1970-01-01"
# Even-length hex text, either case.
HEX_TEXT = r"^(?:[0-9a-fA-F]{2})+\z"


def status_code(text: Column) -> Column:
    """Stored code of a status text; null for unknown text."""
    expr = None
    for name, code in STATUS_CODES.items():
        expr = (F.when if expr is None else expr.when)(text == name, F.lit(code))
    return expr.cast("smallint")


def status_text(code: Column) -> Column:
    """Status text of a stored code."""
    expr = None
    for name, value in STATUS_CODES.items():
        expr = (F.when if expr is None else expr.when)(code == value, F.lit(name))
    return expr


def hex_to_binary(text: Column) -> Column:
    """Bytes of an even-length hex string; null for anything else."""
    return F.when(text.rlike(HEX_TEXT), F.unhex(text))


def pending_day() -> Column:
    return F.lit(PENDING_DAY).cast("date")
