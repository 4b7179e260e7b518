"""The dapp catalog: validity, id resolution, loads, contract sets, search terms.

Id bands: ids below 1,000,000 are the first directory's own ids; the second
directory reuses a matching id strictly between 1,000,000 and 3,000,000,
else shifts a matching first-directory id by 1,000,000, else allocates the
next id above the highest one strictly between 2,000,000 and 3,000,000.
Second-directory dapps are handled in list order; a slug seen again
(ignoring case) keeps its id and the later page's attributes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.names import name_round_trips, name_to_id
from ledgerflow.operators.ordering import global_row_number
from ledgerflow.session import broadcast_if_small, materialize
from ledgerflow.sources import directories as D

# Catalog id bands.
SHIFT = 1_000_000
FIRST_NEW_BASE = 2_000_000
BAND_END = 3_000_000

CATALOG_COLUMNS = ["id", "author", "slug", "description", "title", "url", "category"]


def listing_merge(feed: DataFrame) -> DataFrame:
    """Distinct ids over all first-directory list pages, ascending, numbered from 1."""
    ids = D.primary_listing(feed).select("id").distinct()
    numbered = global_row_number(ids, ["id"], "ordinal")
    return numbered.select(F.col("ordinal").cast("int").alias("ordinal"), "id")


def _all_names_valid(contracts: Column) -> Column:
    return F.forall(contracts, lambda c: F.coalesce(name_round_trips(c), F.lit(False)))


def validity_reason(contracts: Column, directory: str) -> Column:
    reason = F.when(F.size(contracts) == 0, F.lit("no_contracts"))
    if directory == D.SECOND:
        reason = reason.when(F.exists(contracts, lambda c: c == ""), F.lit("empty_name"))
    return reason.when(~_all_names_valid(contracts), F.lit("bad_name"))


def dapp_validity(feed: DataFrame) -> DataFrame:
    first = D.primary_dapps(feed).select(
        F.lit(D.FIRST).alias("directory"), F.col("id").cast("string").alias("source_key"),
        validity_reason(F.col("contracts"), D.FIRST).alias("reason"))
    second = D.secondary_dapps(feed).select(
        F.lit(D.SECOND).alias("directory"), F.col("fetch_id").cast("string").alias("source_key"),
        validity_reason(F.col("contracts"), D.SECOND).alias("reason"))
    both = first.unionByName(second)
    return both.select("directory", "source_key", F.col("reason").isNull().alias("valid"), "reason")


def valid_primary(feed: DataFrame) -> DataFrame:
    """First-directory dapps to load: listed ids whose detail is valid."""
    listed = D.primary_listing(feed).select("id").distinct()
    dapps = D.primary_dapps(feed).join(listed, "id", "left_semi")
    return dapps.filter(validity_reason(F.col("contracts"), D.FIRST).isNull())


def listed_secondary(feed: DataFrame) -> DataFrame:
    """Valid second-directory dapps in list order, one per lower-cased slug.

    ``first_pos`` orders slugs for id allocation; the attributes are those of
    the slug's last listing entry (its last load). The rows are stored, so the
    pages are parsed once, however often ids are looked up and counted.
    """
    listing = D.secondary_listing(feed).select(
        F.struct("fetch_id", "position").alias("pos"), F.col("identifier").alias("slug"))
    details = D.secondary_dapps(feed)
    latest = details.groupBy("slug").agg(F.max_by(F.struct(*[c for c in details.columns if c != "slug"]),
                                                  "fetch_id").alias("d"))
    latest = latest.select("slug", "d.*").filter(validity_reason(F.col("contracts"), D.SECOND).isNull())
    loads = listing.join(latest, "slug")
    attrs = F.struct("slug", "author", "title", "description", "url", "category", "contracts")
    per_slug = loads.groupBy(F.lower("slug").alias("lslug")).agg(
        F.min("pos").alias("first_pos"), F.max_by(attrs, "pos").alias("last"))
    return materialize(per_slug.select("lslug", "first_pos", "last.*"), "listed-dapps")


def resolve_ids(incoming: DataFrame, catalog: DataFrame) -> DataFrame:
    """Ids for incoming (lslug, first_pos) rows against a catalog of (id, slug)."""
    cat = broadcast_if_small(catalog.select("id", F.lower("slug").alias("lslug")))
    joined = incoming.select("lslug", "first_pos").join(cat, "lslug", "left")
    in_band = (F.col("id") > SHIFT) & (F.col("id") < BAND_END)
    matched = joined.groupBy("lslug", "first_pos").agg(
        F.min(F.when(in_band, F.col("id"))).alias("reused"),
        F.min(F.when(F.col("id") < SHIFT, F.col("id"))).alias("first_id"),
    )
    base = catalog.filter((F.col("id") > FIRST_NEW_BASE) & (F.col("id") < BAND_END)).agg(
        F.coalesce(F.max("id"), F.lit(FIRST_NEW_BASE))).scalar()
    known = matched.filter(F.col("reused").isNotNull() | F.col("first_id").isNotNull()).select(
        "lslug",
        F.coalesce(F.col("reused"), F.col("first_id") + SHIFT).cast("int").alias("id"),
        F.when(F.col("reused").isNotNull(), F.lit("reused")).otherwise(F.lit("shifted")).alias("rule"),
    )
    fresh = matched.filter(F.col("reused").isNull() & F.col("first_id").isNull())
    numbered = global_row_number(fresh.select("lslug", "first_pos"), ["first_pos"], "n")
    new = numbered.select("lslug", (base + F.col("n")).cast("int").alias("id"), F.lit("new").alias("rule"))
    return known.unionByName(new)


def dapp_id_resolution(feed: DataFrame, catalog: DataFrame) -> DataFrame:
    resolved = resolve_ids(listed_secondary(feed), catalog)
    return resolved.select(F.col("lslug").alias("slug"), "id", "rule")


def match_slugs(incoming: DataFrame, catalog: DataFrame, wildcards: bool = False) -> DataFrame:
    """(slug, id) for every catalog row whose slug matches an incoming slug.

    Plain matching is an equi-join on the lower-cased slug. With wildcards,
    each incoming slug is an ILIKE pattern ('_' one character, '%' any run):
    patterns that start with a literal character join on that character and
    then test the pattern; patterns that start with a wildcard are tested
    against every catalog row, after a size check on the patterns.
    """
    cat = catalog.select("id", F.col("slug").alias("stored"))
    if not wildcards:
        keyed = incoming.withColumn("k", F.lower("slug"))
        return keyed.join(cat.withColumn("k", F.lower("stored")), "k").select("slug", "id")
    patterns = incoming.withColumn("lead", F.lower(F.substring("slug", 1, 1)))
    loose_lead = F.col("lead").isin("_", "%", "\\")
    by_lead = cat.withColumn("lead", F.lower(F.substring("stored", 1, 1)))
    # A backslash in a slug stands for itself.
    pattern_match = F.expr(r"stored ILIKE replace(slug, '\\', '\\\\')")
    literal = patterns.filter(~loose_lead).join(by_lead, "lead").filter(pattern_match).select("slug", "id")
    loose = broadcast_if_small(patterns.filter(loose_lead).drop("lead")).join(cat, pattern_match).select("slug", "id")
    return literal.unionByName(loose).distinct()


def slug_matches(feed: DataFrame, catalog: DataFrame, wildcards: bool = False) -> DataFrame:
    """Catalog ids whose slug matches each incoming second-directory slug."""
    incoming = D.secondary_dapps(feed).select("slug").filter(F.col("slug").isNotNull()).distinct()
    return match_slugs(incoming, catalog, wildcards)


def _second_rows(per_slug: DataFrame, resolved: DataFrame) -> DataFrame:
    return per_slug.join(resolved.select("lslug", "id"), "lslug").select(
        "id", "author", "slug", "description", "title", "url", "category", "contracts")


def catalog_load(feed: DataFrame) -> DataFrame:
    """Catalog rows, with contract lists, built on an empty catalog, first directory first."""
    first = valid_primary(feed).select(
        "id", "author", "slug", "description", "title", "url", "category", "contracts")
    per_slug = listed_secondary(feed)
    resolved = resolve_ids(per_slug, first.select("id", "slug"))
    return first.unionByName(_second_rows(per_slug, resolved))


def catalog_reload(feed: DataFrame, stored: DataFrame) -> DataFrame:
    """Both directories merged into a stored catalog; untouched rows stay.

    Returns rows with a ``contracts`` column, null for rows no load touched.
    """
    first = valid_primary(feed).select(
        "id", "author", "slug", "description", "title", "url", "category", "contracts")
    present = set(stored.columns)
    base = stored.select(*[F.col(c) if c in present else F.lit(None).cast("string").alias(c)
                           for c in CATALOG_COLUMNS])
    base = base.withColumn("contracts", F.lit(None).cast("array<string>"))
    after_first = base.join(first.select("id"), "id", "left_anti").unionByName(first)
    per_slug = listed_secondary(feed)
    resolved = resolve_ids(per_slug, after_first.select("id", "slug"))
    second = _second_rows(per_slug, resolved)
    return after_first.join(second.select("id"), "id", "left_anti").unionByName(second)


def contract_rows(catalog: DataFrame) -> DataFrame:
    """One row per (contract id, dapp id) from the contract lists of loaded dapps."""
    rows = catalog.filter(F.col("contracts").isNotNull()).select(
        F.col("id").alias("dapp_id"), F.explode(F.array_distinct("contracts")).alias("name"))
    return rows.select(name_to_id(F.col("name")).alias("contract"), F.col("dapp_id").cast("int")).filter(
        F.col("contract").isNotNull()).distinct()


def replace_contracts(current: DataFrame, changed: DataFrame) -> DataFrame:
    """Replace the whole contract set of every dapp present in ``changed``."""
    kept = current.join(changed.select("dapp_id").distinct(), "dapp_id", "left_anti")
    return kept.unionByName(changed.select("contract", "dapp_id"))


def _stop_words(spark) -> DataFrame:
    from pyspark.ml.feature import StopWordsRemover

    words = StopWordsRemover.loadDefaultStopWords("english")
    return spark.createDataFrame([(w,) for w in words], "term string")


def dapp_terms(catalog: DataFrame) -> DataFrame:
    """Search terms per dapp from slug, title, description, url and category."""
    text = F.lower(F.concat_ws(" ", "slug", "title", "description", "url", "category"))
    terms = catalog.select(F.col("id").alias("dapp_id"),
                           F.explode(F.split(text, r"[^\p{L}\p{Nd}]+")).alias("term"))
    terms = terms.filter(F.col("term") != "")
    stop = F.broadcast(_stop_words(catalog.sparkSession))
    return (terms.join(stop, "term", "left_anti").groupBy("dapp_id", "term")
            .agg(F.count("*").cast("int").alias("n")))


def catalog_coverage(catalog: DataFrame) -> DataFrame:
    """Rows and highest id per id band, and whether each directory would load."""
    band = (F.when(F.col("id") < SHIFT, F.lit("first"))
            .when(F.col("id") <= FIRST_NEW_BASE, F.lit("shifted"))
            .when(F.col("id") < BAND_END, F.lit("second"))
            .otherwise(F.lit("other")))
    bands = catalog.groupBy(band.alias("band")).agg(
        F.count("*").alias("n_rows"), F.max("id").cast("int").alias("max_id"))
    # At most four band rows, so a window over all of them is bounded.
    everything = Window.partitionBy()
    has = lambda names: F.max(F.col("band").isin(*names).cast("int")).over(everything) == 1
    return bands.select("band", "n_rows", "max_id",
                        (~has(["first"])).alias("loads_first"),
                        (~has(["shifted", "second"])).alias("loads_second"))
