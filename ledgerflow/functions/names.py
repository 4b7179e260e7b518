"""Account names <-> unsigned 64-bit ids, as native Spark column expressions.

A name is up to 13 symbols from the alphabet below. Each of the first twelve
symbols takes 5 bits, filled from the high end of the id; a 13th symbol takes
the low 4 bits. Ids above 2**63 - 1 do not fit ``LongType``, so ids are
``decimal(20,0)``. The conversion uses ``conv`` on base-32 digit strings and
decimal arithmetic, so it stays inside whole-stage codegen.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Name symbols in value order: '.' is 0, '1'-'5' are 1-5, 'a'-'z' are 6-31.
NAME_SYMBOLS = ".12345abcdefghijklmnopqrstuvwxyz"
# The same values written as the base-32 digits that conv() reads and writes.
BASE32_DIGITS = "0123456789abcdefghijklmnopqrstuv"
# A name that can be encoded: at most 13 symbols of the alphabet.
ENCODABLE_NAME = r"^[.1-5a-z]{0,13}\z"

ACCOUNT_ID = "decimal(20,0)"


# Names that decode back to themselves: encodable, no trailing dot, and a
# 13th symbol small enough for the 4 low bits.
ROUND_TRIP_NAME = r"^\z|^[.1-5a-z]{0,11}[1-5a-z]\z|^[.1-5a-z]{12}[1-5a-j]\z"


def name_to_id(name: Column) -> Column:
    """Encode a name column to its id; null for text that cannot be encoded.

    The first twelve symbols are read as one base-32 number of 60 bits, once per name; the 13th adds 4 bits.
    """
    head = F.translate(F.rpad(F.substring(name, 1, 12), 12, "."), NAME_SYMBOLS, BASE32_DIGITS)
    tail = F.when(F.length(name) > 12, F.pmod(F.instr(F.lit(NAME_SYMBOLS), F.substring(name, 13, 1)) - 1, F.lit(16))).otherwise(F.lit(0))
    high = F.conv(head, 32, 10).try_cast("bigint").try_cast("decimal(19,0)") * F.lit(16).cast("decimal(2,0)")
    return F.when(name.rlike(ENCODABLE_NAME), (high + tail.cast("decimal(2,0)")).try_cast(ACCOUNT_ID))


def id_to_name(account_id: Column) -> Column:
    """Decode an id back to its name, trailing dots removed.

    The id's 64 bits are written out as binary text; the first 60 bits give
    twelve base-32 symbols and the last 4 bits the 13th.
    """
    bits = F.lpad(F.conv(account_id.cast("string"), 10, 2), 64, "0")
    head = F.lpad(F.conv(F.substring(bits, 1, 60), 2, 32), 12, "0")
    tail = F.conv(F.substring(bits, 61, 4), 2, 32)
    digits = F.lower(F.concat(head, tail))
    return F.regexp_replace(F.translate(digits, BASE32_DIGITS, NAME_SYMBOLS), r"\.+$", "")


def name_round_trips(name: Column) -> Column:
    """True when the name encodes and decodes back to the same text.

    Equivalent to comparing ``id_to_name(name_to_id(name))`` with the name,
    written as one pattern so validation does not pay for two conversions.
    """
    return F.coalesce(name.rlike(ROUND_TRIP_NAME), F.lit(False))


def account_or_zero(name: Column) -> Column:
    """Id of a name, with a missing name stored as 0."""
    return F.when(name.isNull(), F.lit(0).cast(ACCOUNT_ID)).otherwise(name_to_id(name))


def bad_name(name: Column) -> Column:
    """A present name that does not survive the round trip."""
    return name.isNotNull() & ~name_round_trips(name)


def name_or_null(account_id: Column) -> Column:
    """Readable name of an id, with id 0 shown as null."""
    return F.when(account_id == 0, F.lit(None).cast("string")).otherwise(id_to_name(account_id))
