"""Producer directory snapshots and endpoint probes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Chain id of the main network.
MAIN_CHAIN_ID = "7c1a5e0f3b9d2c4e6a8f0b1d3c5e7a9f2b4d6c8e0a1f3b5d7c9e1a2b4c6d8e0f"
# A probe answer that carries this field name counts as a successful request.
HEAD_FIELD = "last_irreversible_block_num"


def endpoint_urls(directory: DataFrame) -> DataFrame:
    """Candidate endpoint urls from the newest directory snapshot that parses."""
    parsed = directory.select("fetch_id", F.expr("try_parse_json(body)").alias("doc")).filter(
        F.col("doc").isNotNull() & F.try_variant_get("doc", "$", "array<variant>").isNotNull())
    newest = parsed.agg(F.max("fetch_id")).scalar()
    entries = parsed.filter(F.col("fetch_id") == newest).select(
        F.explode(F.try_variant_get("doc", "$", "array<variant>")).alias("e"))
    nodes = entries.filter(F.coalesce(F.try_variant_get("e", "$.isNode", "boolean"), F.lit(False))).select(
        F.explode(F.try_variant_get("e", "$.nodes", "array<variant>")).alias("n"))
    http = F.try_variant_get("n", "$.http_server_address", "string")
    https = F.try_variant_get("n", "$.https_server_address", "string")
    urls = nodes.select(F.explode(F.array(
        F.when(F.length(http) > 0, F.concat(F.lit("http://"), http)),
        F.when(F.length(https) > 0, F.concat(F.lit("https://"), https)),
    )).alias("url"))
    return urls.filter(F.col("url").isNotNull()).distinct()


def probe_classes(probes: DataFrame, chain_id: str = MAIN_CHAIN_ID) -> DataFrame:
    """Each probe as answered, successful and main-net or not."""
    answered = F.coalesce(F.col("http_status").between(200, 299), F.lit(False))
    body = F.coalesce(F.col("body"), F.lit(""))
    exact = body.contains(f'"chain_id":"{chain_id}"')
    parsed = F.try_variant_get(F.expr("try_parse_json(body)"), "$.chain_id", "string") == chain_id
    return probes.select(
        "probe_id", "url",
        answered.alias("answered"),
        (answered & body.contains(HEAD_FIELD)).alias("success"),
        (answered & (exact | F.coalesce(parsed, F.lit(False)))).alias("main_net"),
    )
