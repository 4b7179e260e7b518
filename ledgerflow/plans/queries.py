"""One function per query. Each takes a session and the folder of input tables.

The functions read the raw tables (block_feed, dapp_feed, dapp_catalog,
price_feed, node_directory, node_probes, node_registry, request_log,
batch_log) and return a DataFrame; nothing is collected except single
numbers such as the block frontier, which become literal filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.names import id_to_name
from ledgerflow.operators import batches as BT
from ledgerflow.operators import catalog as C
from ledgerflow.operators import endpoints as E
from ledgerflow.operators import export as X
from ledgerflow.operators import flows as FL
from ledgerflow.operators import ledger as L
from ledgerflow.operators import prices as P
from ledgerflow.operators import settlement as S
from ledgerflow.operators import tracing as T
from ledgerflow.operators import usage as U
from ledgerflow.operators.ordering import global_row_number
from ledgerflow.plans import sinks
from ledgerflow.plans import warehouse as W
from ledgerflow.session import materialize, work_dir
from ledgerflow.sources import blocks as B
from ledgerflow.sources import directories as D
from ledgerflow.sources import fetch
from ledgerflow.sources import nodes as N
from ledgerflow.sources.blocks import default_cursor
from ledgerflow.sources.tables import read_table, with_null_defaults
from ledgerflow.streaming import landing
from ledgerflow.streaming import ledger as LS
from ledgerflow.streaming import prices as PS
from ledgerflow.streaming.store import BatchStore


def _feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "block_feed")


def _ledger(spark: SparkSession, folder: str) -> L.Ledger:
    return L.Ledger(_feed(spark, folder))


def _settled(led: L.Ledger) -> DataFrame:
    return led.settled


def _contracts(spark: SparkSession, folder: str) -> DataFrame:
    return C.contract_rows(C.catalog_load(read_table(spark, folder, "dapp_feed")))


def _contract_set(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct dapp contract ids, written once so later size checks and joins reuse them."""
    return materialize(FL.dapp_contract_set(_contracts(spark, folder)), "contract-set")


# Blocks ---------------------------------------------------------------------

def block_scan(spark, folder):
    """Typed blocks after the cursor, up to the default count and the feed head."""
    return B.block_scan(_feed(spark, folder))


def block_frontier(spark, folder):
    """Highest block up to which every block after the cursor has a good fetch."""
    return B.block_frontier(_feed(spark, folder))


def frontier_release(spark, folder):
    """Rows released per step as gaps fill, replaying fetches in arrival order."""
    return B.frontier_release(_feed(spark, folder))


def receipt_rows(spark, folder):
    """Every receipt of the released blocks, classed as a full transaction or a bare id."""
    return L.receipt_rows(_ledger(spark, folder).receipts)


def action_rows(spark, folder):
    """Every top-level action of full transactions, with its header."""
    return _ledger(spark, folder).actions.select(
        "block_num", "transaction_id", "action_num", "account", "name", "data_kind",
        "transaction_status", "transaction_expiration")


def outcome_facts(spark, folder):
    """Bare-id receipts reporting outcomes of delayed transactions."""
    return _ledger(spark, folder).outcomes


def action_rejects(spark, folder):
    """Transfer and create actions whose payload fails validation, with the reason."""
    return _ledger(spark, folder).rejects


def account_codes(spark, folder):
    """Distinct payload account names with their 64-bit ids and round-trip flag."""
    return L.account_codes(_ledger(spark, folder).actions)


def asset_split(spark, folder):
    """Distinct transfer quantity texts split into amount, digit count and symbol."""
    return L.asset_split(_ledger(spark, folder).actions)


def transfer_extract(spark, folder):
    """Valid transfers per token contract and symbol, before settlement."""
    t = _ledger(spark, folder).transfers
    return t.groupBy(id_to_name(F.col("action_contract")).alias("account"), "token_name").agg(
        F.count("*").alias("n_transfers"),
        F.count_if(S.is_pending(F.col("transaction_status"))).alias("n_pending"),
        F.try_sum("quantity").cast("decimal(38,18)").alias("total_quantity"),
        F.count_if(F.col("to_account") == 0).alias("n_missing_to"),
        F.count_if(F.col("memo_utf8").isNull()).alias("n_null_memo"),
    )


# Ledger and settlement -------------------------------------------------------

def _warehouse(spark) -> W.Warehouse:
    """A new, empty warehouse below the checkpoint folder."""
    return W.Warehouse(spark, work_dir(spark, "warehouse"))


def _ingested(spark, folder, settled: bool = False) -> W.Warehouse:
    wh = _warehouse(spark)
    W.ingest(wh, _feed(spark, folder))
    if settled:
        W.settle(wh)
    return wh


def ledger_ingest(spark, folder):
    """Store the transfer, token, outcome and reject facts of the released blocks; the transfers."""
    return _ingested(spark, folder).transfers()


def ledger_settle(spark, folder):
    """Ingest, then move settled transfers out of the pending day; the whole stored ledger."""
    return _ingested(spark, folder, settled=True).transfers()


def token_settle(spark, folder):
    """Token-creation facts after deferred outcomes, unpriced."""
    led = _ledger(spark, folder)
    return S.settle_tokens(led.tokens, led.outcomes)


def transfer_settlement(spark, folder):
    """Each pending transfer matched to the outcome that settles it."""
    led = _ledger(spark, folder)
    return S.transfer_settlement(led.transfers, led.outcomes)


def pending_transfers(spark, folder):
    """Transfers still pending after settlement, with blocks waited."""
    led = _ledger(spark, folder)
    return S.pending_transfers(led.transfers, led.outcomes, led.frontier)


def stale_pending(spark, folder):
    """Pending transfers by token contract and age, so that outcomes that never came are noticed."""
    led = _ledger(spark, folder)
    return S.stale_pending(led.transfers, led.outcomes, led.frontier)


def settlement_pages(spark, folder):
    """The 10,000 earliest settlements by outcome time."""
    led = _ledger(spark, folder)
    return S.settlement_pages(led.transfers, led.outcomes)


def median_block(df: DataFrame) -> int | None:
    """Exact median of block_num (mean of the two middle values, rounded down)."""
    n = df.count()
    if n == 0:
        return None
    ranked = global_row_number(df.select("block_num"), ["block_num"], "r")
    lo, hi = (n + 1) // 2, (n + 2) // 2
    rows = ranked.filter(F.col("r").isin(lo, hi)).select("r", "block_num").collect()
    values = {r["r"]: r["block_num"] for r in rows}
    return (values[lo] + values[hi]) // 2


def outcome_purge(spark, folder):
    """Outcome facts above the settled-through block (default: their median block)."""
    outcomes = _ledger(spark, folder).outcomes
    through = median_block(outcomes)
    if through is None:
        return outcomes
    return S.purge_outcomes(outcomes, through)


def replay_dedupe(spark, folder):
    """Stored transfer facts plus an overlapping replayed batch, without repeats."""
    led = _ledger(spark, folder)
    q1, mid = led.blocks.agg(F.percentile_approx("block_num", [0.25, 0.5], 100000)).first()[0]
    facts = led.transfers.select("block_num", "transaction_id", "action_num", "quantity", "token_name")
    stored = facts.filter(F.col("block_num") <= mid)
    batch = facts.filter(F.col("block_num") >= q1)
    return sinks.append_new_actions(stored, batch)


def day_partitions(spark, folder):
    """Write the settled ledger by day and report each day folder's rows."""
    path = work_dir(spark, "transfers")
    sinks.write_transfers(_settled(_ledger(spark, folder)), path, mode="overwrite")
    stored = spark.read.parquet(path)
    return stored.groupBy("day").agg(
        F.count("*").alias("n_rows"),
        F.count_if(S.is_pending(F.col("transaction_status"))).alias("n_pending"),
        F.min("block_num").alias("min_block"), F.max("block_num").alias("max_block"),
    )


def lookup_layout(spark, folder):
    """Lay the settled ledger out once, for lookups by sender, receiver, contract or transaction id.

    Returns, per column, the files written with the key range each covers.
    """
    # The layout samples it before writing, so it is settled once.
    settled = materialize(_settled(_ledger(spark, folder)), "settled-ledger")
    path, ranged = work_dir(spark, "lookup"), ["from_account", "to_account", "action_contract"]
    sinks.cluster_for_lookup(settled, path, ranged, filtered=["transaction_id"])
    columns = [*ranged, "transaction_id"]
    files = spark.read.parquet(path).withColumn("transaction_id", F.hex("transaction_id")).select(
        F.input_file_name().alias("file"), *columns).groupBy("file").agg(
        F.count("*").alias("n_rows"), *[F.struct(F.lit(c).alias("layout"), F.min(c).cast("string").alias("min_key"),
                                                 F.max(c).cast("string").alias("max_key")).alias(c) for c in columns])
    return files.select("file", "n_rows", F.explode(F.array(*columns)).alias("key")).select(
        "key.layout", "file", "n_rows", "key.min_key", "key.max_key")


def ledger_export(spark, folder):
    """The settled ledger with names, hex ids, asset text and memo text."""
    return X.ledger_export(_settled(_ledger(spark, folder)))


# Daily flows -----------------------------------------------------------------

def closed_days(spark, folder):
    """Days ready for the daily rollup after the last rolled-up day."""
    return FL.closed_days(_settled(_ledger(spark, folder)))


def dapp_transfers(spark, folder):
    """Executed transfers with a dapp contract as sender or receiver, per side."""
    sides = FL.dapp_transfers(_settled(_ledger(spark, folder)), _contract_set(spark, folder))
    return sides.select("block_num", "transaction_id", "action_num", "side", "contract", "day", "quantity")


def dapp_outflow(spark, folder):
    """Per day, token and sending dapp contract, over all days."""
    return FL.side_flows(_settled(_ledger(spark, folder)), _contract_set(spark, folder), 0)


def dapp_inflow(spark, folder):
    """Per day, token and receiving dapp contract, over all days."""
    return FL.side_flows(_settled(_ledger(spark, folder)), _contract_set(spark, folder), 1)


def daily_flows(spark, folder):
    """Ingest, settle, load the catalog and roll up every closed day; the stored flow table."""
    wh = _ingested(spark, folder, settled=True)
    W.load_catalog(wh, read_table(spark, folder, "dapp_feed"))
    W.rollup(wh, FL.dapp_contract_set(wh.snapshot("dapp_contracts")))
    return wh.flows()


def day_range_read(spark, folder, first_day=None, last_day=None):
    """The stored transfers of a range of days (default: all closed days), nulls replaced by defaults."""
    wh = _ingested(spark, folder, settled=True)
    if first_day is None or last_day is None:
        low, high = FL.closed_days(wh.transfers().select("day")).agg(F.min("day"), F.max("day")).first()
        first_day, last_day = first_day or low, last_day or high
    if first_day is None or last_day is None:
        return with_null_defaults(wh.transfers().limit(0))
    return with_null_defaults(wh.transfers(first_day, last_day), keep=("transaction_status", "close_block_num"))


def dapp_flows(spark, folder):
    """Inflow and outflow of each token per day and dapp, over all contracts of the dapp."""
    wh = _ingested(spark, folder, settled=True)
    W.load_catalog(wh, read_table(spark, folder, "dapp_feed"))
    contracts = wh.snapshot("dapp_contracts")
    W.rollup(wh, FL.dapp_contract_set(contracts))
    return FL.dapp_totals(wh.flows(), contracts)


def flow_values(spark, folder):
    """The daily flow table valued in EOS and USD at each token's latest snapshot rates."""
    return P.value_flows(daily_flows(spark, folder), P.latest_prices(P.best_prices(_price_feed(spark, folder))))


def rate_coverage(spark, folder):
    """For each day and token contract, the share of the flow value whose token had a quote that day."""
    return P.rate_coverage(daily_flows(spark, folder), _price_feed(spark, folder))


def flows_export(spark, folder):
    """The daily flow table with names and a direction label."""
    return X.flows_export(daily_flows(spark, folder))


def flows_rebuild(spark, folder):
    """Daily flows rolled up with the loaded catalog's contracts, then rebuilt after a reload changes them."""
    wh = _ingested(spark, folder, settled=True)
    feed = read_table(spark, folder, "dapp_feed")
    W.load_catalog(wh, feed)
    W.rollup(wh, FL.dapp_contract_set(wh.snapshot("dapp_contracts")))
    reloaded = C.catalog_reload(feed, read_table(spark, folder, "dapp_catalog"))
    W.rebuild_flows(wh, materialize(FL.dapp_contract_set(C.contract_rows(reloaded)), "contract-set"))
    return wh.flows()


# Accounts and users ------------------------------------------------------------

def fund_trace(spark, folder, source="spinhall.gm"):
    """Accounts that EOS of one account may have reached, how soon and over how many transfers."""
    return T.fund_trace(_settled(_ledger(spark, folder)), source)


def account_origins(spark, folder):
    """Each account traced back to the one its first EOS came from."""
    return T.account_origins(_settled(_ledger(spark, folder)))


def transfer_rings(spark, folder):
    """Groups of accounts that pass a token around in circles within a day."""
    return T.transfer_rings(_settled(_ledger(spark, folder)))


def account_balances(spark, folder):
    """What each account received, sent and holds of each token, day by day."""
    return T.account_balances(_settled(_ledger(spark, folder)))


def _dapp_contracts(spark, folder):
    """(contract, dapp_id) of the loaded catalog, stored, as several steps join it."""
    return materialize(_contracts(spark, folder), "dapp-contracts")


def dapp_retention(spark, folder):
    """How many of each dapp's new users come back in the weeks after their first use."""
    return U.dapp_retention(_settled(_ledger(spark, folder)), _dapp_contracts(spark, folder))


def contract_overlap(spark, folder):
    """Pairs of dapp contracts with common users, and how alike their users are."""
    return U.contract_overlap(_settled(_ledger(spark, folder)), _dapp_contracts(spark, folder))


def _valued_ledger(spark, folder):
    led = _ledger(spark, folder)
    return P.transfer_values(_settled(led), led.blocks, _price_feed(spark, folder))


def transfer_values(spark, folder):
    """Executed transfers in EOS and USD at the rates in force when they took effect."""
    return _valued_ledger(spark, folder).select(
        "block_num", "transaction_id", "action_num", "snapshot_id", "eos_value", "usd_value")


def dapp_ranking(spark, folder):
    """The dapps of each category, ranked week by week by their users."""
    catalog = materialize(C.catalog_load(_dapp_feed(spark, folder)), "catalog")
    return U.dapp_ranking(_valued_ledger(spark, folder), materialize(C.contract_rows(catalog), "dapp-contracts"), catalog)


# Catalog ---------------------------------------------------------------------

def _dapp_feed(spark, folder):
    return read_table(spark, folder, "dapp_feed")


def primary_listing(spark, folder):
    """Dapp ids named by each first-directory list page."""
    return D.primary_listing(_dapp_feed(spark, folder))


def listing_merge(spark, folder):
    """The first directory's list pages merged into one numbered, sorted id set."""
    return C.listing_merge(_dapp_feed(spark, folder))


def primary_dapps(spark, folder):
    """First-directory detail pages as dapp rows with contract names."""
    return D.primary_dapps(_dapp_feed(spark, folder))


def secondary_listing(spark, folder):
    """Second-directory identifiers on the EOS chain, in feed order."""
    return D.secondary_listing(_dapp_feed(spark, folder))


def secondary_dapps(spark, folder):
    """Second-directory detail pages as dapp rows with contract names."""
    return D.secondary_dapps(_dapp_feed(spark, folder))


def dapp_validity(spark, folder):
    """Which parsed dapps may enter the catalog, and why others may not."""
    return C.dapp_validity(_dapp_feed(spark, folder))


def slug_matches(spark, folder):
    """Stored catalog ids whose slug equals each incoming slug, ignoring case."""
    return C.slug_matches(_dapp_feed(spark, folder), read_table(spark, folder, "dapp_catalog"))


def dapp_id_resolution(spark, folder):
    """Catalog id of each valid second-directory dapp: reused, shifted or new."""
    return C.dapp_id_resolution(_dapp_feed(spark, folder), read_table(spark, folder, "dapp_catalog"))


def catalog_coverage(spark, folder):
    """Catalog rows and highest id per source id band."""
    return C.catalog_coverage(read_table(spark, folder, "dapp_catalog"))


def catalog_load(spark, folder):
    """Build and store the catalog from both directories on an empty catalog."""
    return W.load_catalog(_warehouse(spark), _dapp_feed(spark, folder)).select(*C.CATALOG_COLUMNS)


def catalog_reload(spark, folder):
    """Both directories merged into the stored catalog with stable ids, stored as a new snapshot."""
    feed, stored = _dapp_feed(spark, folder), read_table(spark, folder, "dapp_catalog")
    return W.reload_catalog(_warehouse(spark), feed, stored).select(*C.CATALOG_COLUMNS)


def catalog_contracts(spark, folder):
    """Contract set of every dapp in the freshly loaded catalog."""
    return _contracts(spark, folder)


def dapp_terms(spark, folder):
    """Search-term index of the loaded catalog."""
    return C.dapp_terms(C.catalog_load(_dapp_feed(spark, folder)))


# Prices ----------------------------------------------------------------------

def _price_feed(spark, folder):
    return read_table(spark, folder, "price_feed")


def best_prices(spark, folder):
    """One EOS and USD rate per token and complete snapshot, by feed priority."""
    return P.best_prices(_price_feed(spark, folder))


def priced_token_history(spark, folder):
    """Every token's rates over time, each with the range of snapshots in which it was valid."""
    return P.rate_history(P.best_prices(_price_feed(spark, folder)))


def price_refresh(spark, folder):
    """Token facts priced in EOS and USD from the snapshots, in snapshot order."""
    led = _ledger(spark, folder)
    tokens = S.settle_tokens(led.tokens, led.outcomes)
    return P.price_refresh(tokens, _price_feed(spark, folder))


# Endpoints -------------------------------------------------------------------

def endpoint_urls(spark, folder):
    """Candidate endpoint urls from the producer directory."""
    return N.endpoint_urls(read_table(spark, folder, "node_directory"))


def probe_classes(spark, folder):
    """Each probe classed as success or failure and main net or not."""
    return N.probe_classes(read_table(spark, folder, "node_probes"))


def chain_head(spark, folder):
    """Latest main-net irreversible block per endpoint and the head over all."""
    return E.chain_head(read_table(spark, folder, "node_probes"))


def eligible_nodes(spark, folder):
    """Endpoints whose head is above the cursor."""
    return E.eligible_nodes(E.chain_head(read_table(spark, folder, "node_probes")))


def node_counters(spark, folder):
    """Registry counters folded with the request log; the registry is stored with them."""
    return W.update_registry(_warehouse(spark), read_table(spark, folder, "node_registry"),
                             read_table(spark, folder, "request_log"))


def node_update(spark, folder):
    """The stored registry after a download run: the log's counters, all other endpoints as they were."""
    wh = _warehouse(spark)
    W.update_registry(wh, read_table(spark, folder, "node_registry"), read_table(spark, folder, "request_log"))
    return wh.snapshot("nodes").select(*E.COUNTER_COLUMNS)


def node_scores(spark, folder):
    """Latency and durability of every registered endpoint."""
    return E.node_scores(read_table(spark, folder, "node_registry"))


def node_ranking(spark, folder):
    """The 50 best endpoints by durability, then speed."""
    return E.node_ranking(node_counters(spark, folder))


def node_discovery(spark, folder):
    """The registry synchronized with the producer directory and fresh probes, stored as a snapshot."""
    return W.discover_nodes(_warehouse(spark), read_table(spark, folder, "node_directory"),
                            read_table(spark, folder, "node_probes"),
                            read_table(spark, folder, "node_registry")).select(*E.COUNTER_COLUMNS)


# Batch log -------------------------------------------------------------------

def ingest_report(spark, folder):
    """Duration, block range and rate of each ingest batch step."""
    return BT.ingest_report(read_table(spark, folder, "batch_log"))


def recent_batches(spark, folder):
    """The last 100 ingest log entries, oldest first."""
    return BT.recent_batches(read_table(spark, folder, "batch_log"))


# Streams ---------------------------------------------------------------------

def _run_until_drained(query) -> None:
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream failed: {error}")


def _ledger_replay(spark, folder, order, contracts=None) -> LS.LedgerStream:
    """Replay block_feed through the ledger stream; returns the handler over its tables."""
    feed = _feed(spark, folder)
    root = work_dir(spark, "ledger-stream")
    files = landing.land_ordered(feed, f"{root}/landed", order)
    handler = LS.LedgerStream(BatchStore(spark, f"{root}/tables"), default_cursor(feed), contracts)
    stream = landing.read_landed(spark, f"{root}/landed", feed.schema, landing.files_per_batch(files))
    _run_until_drained(LS.start_ledger_stream(stream, handler, f"{root}/checkpoint"))
    return handler


def ledger_stream(spark, folder):
    """Transfer facts of block_feed replayed as a stream in arrival order."""
    return _ledger_replay(spark, folder, ["fetched_at", "snapshot_id"]).transfers()


def ledger_compaction(spark, folder):
    """The transfers that the stream stored batch by batch, rewritten as one table by day."""
    stream = _ledger_replay(spark, folder, ["fetched_at", "snapshot_id"])
    stream.compact()
    return stream.compacted()


def settle_stream(spark, folder):
    """The settled ledger kept incrementally while block_feed streams in arrival order."""
    return _ledger_replay(spark, folder, ["fetched_at", "snapshot_id"]).settled()


def flows_stream(spark, folder):
    """Daily flows rolled up day by day while block_feed streams in block order."""
    return _ledger_replay(spark, folder, ["block_num", "snapshot_id"], _contract_set(spark, folder)).flows()


def price_stream(spark, folder):
    """Settled token facts re-priced as price snapshots stream in."""
    feed = _price_feed(spark, folder)
    led = _ledger(spark, folder)
    tokens = materialize(S.settle_tokens(led.tokens, led.outcomes), "settled-tokens")
    root = work_dir(spark, "price-stream")
    files = landing.land_ordered(feed, f"{root}/landed", ["fetched_at", "fetch_id"])
    handler = PS.PriceStream(BatchStore(spark, f"{root}/tables"))
    stream = landing.read_landed(spark, f"{root}/landed", feed.schema, landing.files_per_batch(files))
    _run_until_drained(PS.start_price_stream(stream, handler, f"{root}/checkpoint"))
    return handler.priced_tokens(tokens)


# Connectors ------------------------------------------------------------------

def block_fetch(spark, folder):
    """Download the blocks the feed still lacks from the best registered endpoints.

    The blocks are those between the feed's cursor and head without a good
    fetch, then the next ingest batch after the head; each is asked of the
    ranked endpoints in turn, at most three times.
    """
    registry = read_table(spark, folder, "node_registry")
    # node_ranking keeps at most 50 rows, so collecting the urls is bounded.
    endpoints = [r["url"] for r in E.node_ranking(registry).orderBy("rank").select("url", "rank").collect()]
    feed = _feed(spark, folder)
    head = B.feed_head(feed)
    gaps = fetch.missing_blocks(feed, default_cursor(feed), head)
    following = spark.range(head + 1, head + 1 + B.DEFAULT_BLOCK_COUNT).withColumnRenamed("id", "block_num")
    return fetch.fetch_blocks(gaps.unionByName(following), endpoints)


def document_fetch(spark, folder):
    """Fetch every directory detail page and every candidate endpoint's chain info again."""
    details = _dapp_feed(spark, folder).filter(F.col("kind") == "detail").select(
        F.col("fetch_id").alias("request_id"), F.concat(F.lit("detail:"), "directory").alias("kind"), "url")
    probes = N.endpoint_urls(read_table(spark, folder, "node_directory")).select(
        F.abs(F.xxhash64("url")).alias("request_id"), F.lit("probe").alias("kind"),
        F.concat("url", F.lit(fetch.INFO_PATH)).alias("url"))
    return fetch.fetch_documents(details.unionByName(probes))
