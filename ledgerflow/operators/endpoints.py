"""Endpoint registry: chain head, decayed request counters, scores and ranking."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.operators.counters import apply, describe, plain
from ledgerflow.operators.ordering import global_row_number, range_of, split_points
from ledgerflow.sources import nodes as N

COUNTER_COLUMNS = ["id", "url", "success_count", "fail_count", "elapsed_milliseconds"]
# Velocity of an endpoint without any success, in milliseconds.
NO_SUCCESS_VELOCITY = 10000.0
# Requests of one endpoint that a task folds; a longer log is split.
SPLIT = 5_000_000
STRETCH = ["url", "part", "piece", "ok", "elapsed", "numbers", "effects"]
TOP_NODES = 50


def chain_head(probes: DataFrame, chain_id: str = N.MAIN_CHAIN_ID) -> DataFrame:
    """Latest main-net irreversible block per url (-1 if none) and the head over all urls."""
    classes = N.probe_classes(probes, chain_id).select("probe_id", "main_net")
    lib = F.try_variant_get(F.expr("try_parse_json(body)"), f"$.{N.HEAD_FIELD}", "bigint")
    rows = probes.select("probe_id", "url", "probed_at", lib.alias("lib")).join(classes, "probe_id")
    latest = rows.filter(F.col("main_net") & F.col("lib").isNotNull()).groupBy("url").agg(
        F.max_by("lib", F.struct("probed_at", "probe_id")).alias("lib"))
    urls = probes.select("url").distinct()
    per_url = urls.join(latest, "url", "left").select(
        "url", F.coalesce("lib", F.lit(-1)).cast("bigint").alias("last_irreversible"))
    head = per_url.agg(F.max("last_irreversible")).scalar()
    return per_url.select("url", "last_irreversible", head.alias("head"))


def eligible_nodes(heads: DataFrame, cursor: int = 1, prev_head: int | None = None) -> DataFrame:
    """Endpoints whose head is above the cursor and, if known, above half the previous head."""
    keep = F.col("last_irreversible") > cursor
    if prev_head is not None:
        keep = keep & (F.col("last_irreversible") > prev_head // 2)
    return heads.filter(keep).select("url", "last_irreversible")


def _stretches(requests: DataFrame) -> DataFrame:
    """The request log as described stretches (url, part, piece, ...), in order within each url.

    Urls with more than ``SPLIT`` requests are cut by seq into parts that many tasks describe.
    """
    busy = requests.groupBy("url").count().filter(F.col("count") > SPLIT).collect()
    part = F.lit(0)
    if busy:
        mine, parts = F.col("url").isin([r["url"] for r in busy]), max(r["count"] for r in busy) // SPLIT + 1
        points = split_points(requests.filter(mine), F.col("seq"), parts)
        part = F.when(mine, range_of(points, F.col("seq"), parts) + 1).otherwise(0)
    log = requests.select("url", part.cast("int").alias("part"), "seq", "ok", F.coalesce("elapsed_ms", F.lit(0)).alias("elapsed"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Whole parts are described at once; requests that are not split go on batch by batch."""
        held: list[pd.DataFrame] = []
        piece = 0

        def rows(key, group, work):
            return pd.DataFrame([(*key, piece, *work(group.ok.to_numpy(bool), group.elapsed.to_numpy(np.int64)))], columns=STRETCH)

        for pdf in batches:
            for key, group in pdf.groupby(["url", "part"], sort=False):
                piece += 1
                if held and key != (held[0].url.iloc[0], held[0].part.iloc[0]):
                    yield rows((held[0].url.iloc[0], held[0].part.iloc[0]), pd.concat(held), describe)
                    held = []
                if key[1]:
                    held.append(group)
                else:
                    yield rows(key, group, plain)
        if held:
            yield rows((held[0].url.iloc[0], held[0].part.iloc[0]), pd.concat(held), describe)

    return log.repartition("url", "part").sortWithinPartitions("url", "part", "seq").mapInPandas(
        run, "url string, part int, piece int, ok binary, elapsed binary, numbers binary, effects binary")


def node_counters(registry: DataFrame, requests: DataFrame) -> DataFrame:
    """Registry counters advanced by the request log, in seq order per url.

    The fold is order dependent, so what stretches of the log do to counters is worked
    out first, in as many tasks as there are stretches; then each url's
    stretches are applied in order. Registry rows that share a url each
    take all its requests.
    """
    seeds = registry.select(
        "url", F.lit(-1).alias("part"), F.lit(0).alias("piece"), F.col("id").cast("int").alias("id"),
        F.col("success_count").cast("long").alias("s0"), F.col("fail_count").cast("long").alias("f0"),
        F.col("elapsed_milliseconds").cast("long").alias("e0"))
    stream = seeds.unionByName(_stretches(requests), allowMissingColumns=True).repartition("url").sortWithinPartitions(
        "url", "part", "piece")

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Fold rows sorted by url, seeds first; the current url's counters carry over."""
        url, nodes = None, []
        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                if row.url != url:
                    out += [(node, url, *counters) for node, counters in nodes]
                    url, nodes = row.url, []
                if row.part < 0:
                    nodes.append((int(row.id), [int(row.s0), int(row.f0), int(row.e0)]))
                else:
                    # A url that only the log holds starts at zero, without an id.
                    nodes = nodes or [(None, [0, 0, 0])]
                    nodes = [(node, apply(counters, (row.ok, row.elapsed, row.numbers, row.effects))) for node, counters in nodes]
            yield pd.DataFrame(out, columns=COUNTER_COLUMNS)
        yield pd.DataFrame([(node, url, *counters) for node, counters in nodes], columns=COUNTER_COLUMNS)

    return stream.mapInPandas(
        fold,
        "id int, url string, success_count int, fail_count int, elapsed_milliseconds int")


def node_scores(counters: DataFrame) -> DataFrame:
    s, f, e = F.col("success_count"), F.col("fail_count"), F.col("elapsed_milliseconds")
    velocity = F.when(s == 0, F.lit(NO_SUCCESS_VELOCITY)).otherwise(e / s)
    durability = F.when((s + f) == 0, F.lit(-1.0)).otherwise(s / (s + f))
    return counters.select("id", "url", velocity.cast("double").alias("velocity"),
                           durability.cast("double").alias("durability"))


def node_ranking(counters: DataFrame, k: int = TOP_NODES) -> DataFrame:
    order = [F.col("durability").desc(), F.col("velocity").asc(), F.col("id").asc()]
    top = node_scores(counters).orderBy(*order).limit(k)
    # At most k rows reach this window.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "id", "url", "durability", "velocity")


def latest_probes(probes: DataFrame, chain_id: str = N.MAIN_CHAIN_ID) -> DataFrame:
    classes = N.probe_classes(probes, chain_id)
    rows = probes.select("probe_id", "probed_at", "elapsed_ms").join(classes, "probe_id")
    return rows.groupBy("url").agg(F.max_by(
        F.struct("answered", "success", "main_net", "elapsed_ms"), F.struct("probed_at", "probe_id")
    ).alias("p")).select("url", "p.*")


def node_discovery(directory: DataFrame, probes: DataFrame, registry: DataFrame,
                   chain_id: str = N.MAIN_CHAIN_ID) -> DataFrame:
    """Registry after a directory refresh: drop answered non-main-net urls, add new main-net ones."""
    candidates = N.endpoint_urls(directory).join(latest_probes(probes, chain_id), "url", "left")
    reg = registry.select(*COUNTER_COLUMNS)
    removed = candidates.filter(F.coalesce(F.col("answered") & ~F.col("main_net"), F.lit(False)))
    kept = reg.join(removed.select("url"), "url", "left_anti")
    fresh = candidates.filter(F.coalesce(F.col("answered") & F.col("main_net"), F.lit(False))).join(
        reg.select("url"), "url", "left_anti")
    top = registry.agg(F.coalesce(F.max("id"), F.lit(0))).scalar()
    numbered = global_row_number(fresh, ["url"], "n")
    added = numbered.select(
        (top + F.col("n")).cast("int").alias("id"), "url",
        F.when(F.col("success"), 1).otherwise(0).cast("int").alias("success_count"),
        F.when(F.col("success"), 0).otherwise(1).cast("int").alias("fail_count"),
        F.when(F.col("success"), F.col("elapsed_ms")).otherwise(0).cast("int").alias("elapsed_milliseconds"),
    )
    return kept.select(*COUNTER_COLUMNS).unionByName(added.select(*COUNTER_COLUMNS))


def update_nodes(current: DataFrame, counters: DataFrame) -> DataFrame:
    """Overwrite the three counters of registry rows by node id."""
    new = counters.filter(F.col("id").isNotNull()).select(
        "id", F.col("success_count").alias("s"), F.col("fail_count").alias("f"),
        F.col("elapsed_milliseconds").alias("e"))
    joined = current.join(new, "id", "left")
    return joined.select(
        "id", "url", F.coalesce("s", "success_count").alias("success_count"),
        F.coalesce("f", "fail_count").alias("fail_count"),
        F.coalesce("e", "elapsed_milliseconds").alias("elapsed_milliseconds"))
