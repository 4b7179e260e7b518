"""Pages of the two dapp directories, parsed from ``dapp_feed`` bodies.

The first directory lists ids on several pages and serves one detail page
per id; the second serves one list of identifiers with chain names and a
detail page per identifier, where a contract is a string or an object
with an ``address``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FIRST, SECOND = "first", "second"


def _pages(feed: DataFrame, directory: str, kind: str) -> DataFrame:
    rows = feed.filter((F.col("directory") == directory) & (F.col("kind") == kind))
    return rows.select("fetch_id", "fetched_at", F.expr("try_parse_json(body)").alias("doc")).filter(
        F.col("doc").isNotNull())


def primary_listing(feed: DataFrame) -> DataFrame:
    """Ids named by each list page of the first directory, with their position."""
    pages = _pages(feed, FIRST, "list")
    items = pages.select("fetch_id", F.posexplode(
        F.try_variant_get("doc", "$.data.list", "array<variant>")).alias("position", "item"))
    return items.select(
        "fetch_id", F.col("position").cast("int").alias("position"),
        F.try_variant_get("item", "$.id", "int").alias("id"),
    ).filter(F.col("id").isNotNull())


def primary_dapps(feed: DataFrame) -> DataFrame:
    """First-directory detail pages as dapp rows; the latest page of an id wins."""
    pages = _pages(feed, FIRST, "detail")
    info = F.try_variant_get(
        "doc", "$.data.info",
        "struct<id:int, author:string, title:string, description:string, url:string, "
        "category:string, slug:string>")
    contracts = F.coalesce(
        F.transform(F.try_variant_get("doc", "$.data.contracts", "array<variant>"),
                    lambda c: F.try_variant_get(c, "$.address", "string")),
        F.array().cast("array<string>"))
    rows = pages.select("fetch_id", info.alias("info"), contracts.alias("contracts")).filter(
        F.col("info").isNotNull() & F.col("info.id").isNotNull())
    latest = rows.groupBy(F.col("info.id").alias("id")).agg(
        F.max_by(F.struct("info", "contracts"), "fetch_id").alias("p"))
    return latest.select(
        "id", "p.info.author", "p.info.title", "p.info.description", "p.info.url", "p.info.category",
        "p.info.slug", "p.contracts")


def secondary_listing(feed: DataFrame) -> DataFrame:
    """Identifiers of the second directory on the EOS chain (any case), in feed order."""
    pages = _pages(feed, SECOND, "list")
    items = pages.select("fetch_id", F.posexplode(
        F.try_variant_get("doc", "$", "array<variant>")).alias("position", "item"))
    return items.filter(
        F.upper(F.try_variant_get("item", "$.chain.name", "string")) == "EOS"
    ).select("fetch_id", F.col("position").cast("int").alias("position"),
             F.try_variant_get("item", "$.identifier", "string").alias("identifier"))


def _contract_text(c):
    return (F.when(F.schema_of_variant(c) == "STRING", F.try_variant_get(c, "$", "string"))
            .when(F.try_variant_get(c, "$", "struct<address:string>").isNotNull(),
                  F.try_variant_get(c, "$.address", "string")))


def _is_contract(c):
    return ((F.schema_of_variant(c) == "STRING")
            | F.try_variant_get(c, "$", "struct<address:string>").isNotNull())


def secondary_dapps(feed: DataFrame) -> DataFrame:
    """Second-directory detail pages as dapp rows, one per page; nulls become ''."""
    pages = _pages(feed, SECOND, "detail")
    app = F.try_variant_get(
        "doc", "$.app",
        "struct<identifier:string, developer:string, category:struct<name:string>, abstract:string, "
        "desc_en:string, url:string>")
    raw = F.coalesce(F.try_variant_get("doc", "$.app.contracts", "array<variant>"),
                     F.array().cast("array<variant>"))
    rows = pages.select("fetch_id", app.alias("app"), raw.alias("raw")).filter(F.col("app").isNotNull())
    blank = F.lit("")
    return rows.select(
        "fetch_id",
        F.col("app.identifier").alias("slug"),
        F.coalesce("app.developer", blank).alias("author"),
        F.coalesce("app.abstract", blank).alias("title"),
        F.coalesce("app.desc_en", blank).alias("description"),
        F.coalesce("app.url", blank).alias("url"),
        F.coalesce("app.category.name", blank).alias("category"),
        F.transform(F.filter("raw", _is_contract), _contract_text).alias("contracts"),
    )
