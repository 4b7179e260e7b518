"""Catalog id rules on a made-up stored catalog and incoming slugs."""

from pyspark.sql import functions as F

from ledgerflow.operators import catalog as C

STORED = [(7, "Dice"), (9, "a-b"), (2000004, "poker")]
INCOMING = ["dice", "POKER", "chess", "go", "Chess", "a_b"]


def test_resolve_ids(spark):
    catalog = spark.createDataFrame(STORED, "id int, slug string")
    incoming = spark.createDataFrame([(s, i) for i, s in enumerate(INCOMING)], "slug string, pos int")
    per_slug = incoming.groupBy(F.lower("slug").alias("lslug")).agg(F.min("pos").alias("first_pos"))
    got = {r["lslug"]: (r["id"], r["rule"]) for r in C.resolve_ids(per_slug, catalog).collect()}
    assert got == {"dice": (1000007, "shifted"), "poker": (2000004, "reused"), "chess": (2000005, "new"),
                   "go": (2000006, "new"), "a_b": (2000007, "new")}


def test_wildcard_matching(spark):
    catalog = spark.createDataFrame(STORED, "id int, slug string")
    incoming = spark.createDataFrame([("a_b",), ("%ice",), ("DICE",)], "slug string")
    plain = {(r["slug"], r["id"]) for r in C.match_slugs(incoming, catalog).collect()}
    assert plain == {("DICE", 7)}
    loose = {(r["slug"], r["id"]) for r in C.match_slugs(incoming, catalog, wildcards=True).collect()}
    assert loose == {("a_b", 9), ("%ice", 7), ("DICE", 7)}


def test_coverage(spark):
    catalog = spark.createDataFrame(STORED + [(3000005, "legacy")], "id int, slug string")
    rows = {r["band"]: r for r in C.catalog_coverage(catalog).collect()}
    assert rows["first"]["n_rows"] == 2 and rows["first"]["max_id"] == 9
    assert rows["second"]["max_id"] == 2000004 and rows["other"]["n_rows"] == 1
    assert not rows["first"]["loads_first"] and not rows["first"]["loads_second"]


def test_replace_contracts(spark):
    current = spark.createDataFrame([(1, 10), (2, 10), (3, 11)], "contract int, dapp_id int")
    changed = spark.createDataFrame([(4, 10)], "contract int, dapp_id int")
    out = {(r["contract"], r["dapp_id"]) for r in C.replace_contracts(current, changed).collect()}
    assert out == {(4, 10), (3, 11)}
