"""Account names: fixed vectors, round trips and the fast round-trip pattern."""

from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerflow.functions.names import id_to_name, name_round_trips, name_to_id

VECTORS = [
    ("eosio.token", 6138663591592764928, True),
    ("alice", 3773036822876127232, True),
    ("bob", 4399453885987553280, True),
    ("dice", 5445027871351373824, True),
    ("ua", 15096065950945902592, True),
    ("zzzzzzzzzzzzj", 18446744073709551615, True),
    ("abc.", 3589368903014285312, False),
]


def test_vectors(spark):
    df = spark.createDataFrame([(n,) for n, _, _ in VECTORS], "name string")
    rows = df.select("name", name_to_id(F.col("name")).alias("id"),
                     name_round_trips(F.col("name")).alias("rt")).collect()
    got = {r["name"]: (r["id"], r["rt"]) for r in rows}
    for name, value, rt in VECTORS:
        assert got[name] == (Decimal(value), rt)


def test_invalid_names_have_no_id(spark):
    # Made-up names that break the alphabet or the length limit.
    bad = ["Bad.Name", "abcdefghijklmn", "a b", "x6", "é"]
    df = spark.createDataFrame([(n,) for n in bad], "name string")
    assert all(r[0] is None for r in df.select(name_to_id(F.col("name"))).collect())


def test_decode_trims_dots(spark):
    df = spark.createDataFrame([("abc.",), ("",), ("a.b",)], "name string")
    out = [r[0] for r in df.select(id_to_name(name_to_id(F.col("name")))).collect()]
    assert out == ["abc", "", "a.b"]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet=".12345abcdefghijklmnopqrstuvwxyz", max_size=13), min_size=1, max_size=40))
def test_pattern_matches_brute_force(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "name string")
    rows = df.select(
        name_round_trips(F.col("name")).alias("fast"),
        F.coalesce(id_to_name(name_to_id(F.col("name"))) == F.col("name"), F.lit(False)).alias("slow"),
    ).collect()
    assert all(r["fast"] == r["slow"] for r in rows)
