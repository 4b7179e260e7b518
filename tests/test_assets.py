from decimal import Decimal

from pyspark.sql import functions as F

from ledgerflow.functions.assets import split_asset

CASES = [
    ("1.2345 EOS", Decimal("1.2345"), 4, "EOS", None),
    ("-0.5 TOK", Decimal("-0.5"), 1, "TOK", None),
    ("7 A", Decimal(7), 0, "A", None),
    ("1.0 ABCDEFGHI", None, None, None, "long_symbol"),
    ("1.0 eos", None, None, None, "bad_asset"),
    ("1. EOS", None, None, None, "bad_asset"),
    ("1.0  EOS", None, None, None, "bad_asset"),
    ("123456789012345678901.0 EOS", None, None, None, "out_of_range"),
    ("1.0000000000000000001 EOS", None, None, None, "out_of_range"),
    ("1.5000000000000000000 EOS", Decimal("1.5"), 19, "EOS", None),
    (None, None, None, None, "missing_asset"),
]


def test_split(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "q string")
    rows = df.select("q", split_asset(F.col("q")).alias("a")).collect()
    got = {r["q"]: r["a"] for r in rows}
    for text, amount, scale, symbol, reason in CASES:
        a = got[text]
        assert a["reason"] == reason, text
        assert a["valid"] == (reason is None)
        if reason is None:
            assert a["amount"] == amount and a["amount_scale"] == scale and a["symbol"] == symbol
