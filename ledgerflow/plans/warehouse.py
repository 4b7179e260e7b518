"""Stored tables of the pipelines and the jobs that keep them up to date.

A warehouse is one folder of Parquet tables:

    transfers/day=YYYY-MM-DD/   executed and settled transfer facts
    pending/v=N/                transfers that wait for an outcome (day 1970-01-01)
    tokens/ settled_tokens/     token facts as ingested, and those that an outcome changed
    outcomes/ rejects/          side facts of each ingest run
    flows/day=YYYY-MM-DD/       the daily flow table
    flow_contracts/v=N/         the contracts that the flow table covers
    dapps/v=N/ dapp_contracts/v=N/ dapp_terms/v=N/ nodes/v=N/   dimension snapshots
    progress/v=N/               one row: how far each job has come, and the versions to read

Parquet files cannot be updated in place, so every change is either an
append, an overwrite of whole day folders of the flow table, or a new version
written beside the old one (never over its own input). The progress record is
written last and names the version of the pending transfers, so a settlement
takes rows out of them together with the progress or not at all. Appends skip keys that an
interrupted run already wrote: a run that failed part-way and runs again ends
with the same rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.codes import PENDING_DAY
from ledgerflow.operators import catalog as C
from ledgerflow.operators import endpoints as E
from ledgerflow.operators import flows as FL
from ledgerflow.operators.ledger import ACTION_KEY, OUTCOME_COLUMNS, TOKEN_COLUMNS, TRANSFER_COLUMNS, Ledger
from ledgerflow.operators.settlement import is_pending, settle_matches, token_matches
from ledgerflow.plans import sinks
from ledgerflow.session import materialize
from ledgerflow.sources.blocks import default_cursor

FIRST_DAY = dt.date.fromisoformat(PENDING_DAY)
NEW = {"last_block": None, "settled_through": None, "last_day": FIRST_DAY, "contracts_hash": None,
       "pending_version": 0}
PROGRESS_SCHEMA = ("last_block bigint, settled_through bigint, last_day date, contracts_hash string, "
                   "pending_version bigint")
VERSION = "v"


class Warehouse:
    """A folder of stored tables, snapshots and the progress record."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # One writer per warehouse: versions it has seen or written, and its progress row.
        self._versions: dict[str, int | None] = {}
        self._progress: dict | None = None

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def read(self, name: str) -> DataFrame | None:
        """A stored table, or None before its first write."""
        try:
            return self.spark.read.parquet(self.path(name))
        except AnalysisException:
            return None

    # Snapshots ------------------------------------------------------------------

    def latest_version(self, name: str) -> int | None:
        if name not in self._versions:
            table = self.read(name)
            self._versions[name] = None if table is None else table.agg(F.max(VERSION)).first()[0]
        return self._versions[name]

    def snapshot(self, name: str) -> DataFrame | None:
        """Rows of the newest version of a dimension table."""
        version = self.latest_version(name)
        if version is None:
            return None
        return self.spark.read.parquet(f"{self.path(name)}/{VERSION}={version}")

    def write_snapshot(self, name: str, df: DataFrame) -> int:
        """Write df as the next version; readers switch once it is complete."""
        version = (self.latest_version(name) or 0) + 1
        df.write.mode("overwrite").parquet(f"{self.path(name)}/{VERSION}={version}")
        self._versions[name] = version
        return version

    # Progress ---------------------------------------------------------------------

    def progress(self) -> dict:
        if self._progress is None:
            row = None
            current = self.snapshot("progress")
            if current is not None:
                row = current.first()
            self._progress = row.asDict() if row is not None else dict(NEW)
        return dict(self._progress)

    def set_progress(self, **changes) -> None:
        state = {**self.progress(), **changes}
        row = self.spark.createDataFrame([tuple(state[name] for name in NEW)], PROGRESS_SCHEMA)
        self.write_snapshot("progress", row.coalesce(1))
        self._progress = state

    # Readers -------------------------------------------------------------------------

    def version_path(self, name: str) -> str:
        return f"{self.path(name)}/{VERSION}={self.progress()[f'{name}_version']}"

    def stored_version(self, name: str) -> DataFrame | None:
        """Rows of the version of ``name`` that the progress record names."""
        return self.spark.read.parquet(self.version_path(name)) if self.progress()[f"{name}_version"] else None

    def write_version(self, name: str, df: DataFrame) -> dict:
        """Write df beside the current version; returns the change of progress that switches to it."""
        version = self.progress()[f"{name}_version"] + 1
        df.write.mode("overwrite").parquet(f"{self.path(name)}/{VERSION}={version}")
        return {f"{name}_version": version}

    def transfers(self, first_day: dt.date | None = None, last_day: dt.date | None = None) -> DataFrame:
        """The stored ledger, or its rows of a range of days; other days are not read."""
        day = F.lit(True)
        if first_day is not None:
            day = F.col("day").between(F.lit(first_day), F.lit(last_day))
        dated = self.read("transfers").filter(day).select(*TRANSFER_COLUMNS)
        if first_day is not None and not first_day <= FIRST_DAY <= last_day:
            return dated
        waiting = self.stored_version("pending").select(*TRANSFER_COLUMNS)
        # A settlement that was interrupted has stored these rows, but not yet taken them out of the pending ones.
        return dated.filter(self._recorded()).unionByName(waiting)

    def _recorded(self) -> Column:
        through = self.progress()["settled_through"]
        settled = F.col("close_block_num")
        return settled.isNull() if through is None else settled.isNull() | (settled <= through)

    def tokens(self) -> DataFrame:
        """All token facts, each in the form that its outcome gave it."""
        facts, settled = self.read("tokens").select(*TOKEN_COLUMNS), self.read("settled_tokens")
        if settled is None:
            return facts
        settled = settled.filter(self._recorded()).select(*TOKEN_COLUMNS)
        return facts.join(settled.select(*ACTION_KEY), ACTION_KEY, "left_anti").unionByName(settled)

    def flows(self) -> DataFrame:
        table = self.read("flows")
        if table is None:
            return self.spark.createDataFrame([], FL.FLOW_SCHEMA).select(*FL.FLOW_COLUMNS)
        return table.select(*FL.FLOW_COLUMNS)


def _key_match(left: DataFrame, right: DataFrame, key: list[str]):
    cond = None
    for k in key:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def _without(rows: DataFrame, existing: DataFrame | None, cursor: int, key: list[str]) -> DataFrame:
    """Rows whose key is not among the stored ones of blocks after the cursor."""
    if existing is None:
        return rows
    written = existing.filter(F.col("block_num") > cursor).select(*key)
    return rows.join(written, _key_match(rows, written, key), "left_anti")


def _append_new(wh: Warehouse, name: str, rows: DataFrame, cursor: int, key: list[str],
                partition_by: list[str] | None = None) -> None:
    """Append rows of blocks after the cursor, skipping keys an interrupted run already wrote.

    Only rows above the cursor can have been written by an earlier attempt
    of this run, so the check reads just those (Parquet statistics on
    block_num skip the rest).
    """
    existing = wh.read(name)
    writer = _without(rows, existing, cursor, key).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(wh.path(name))


def ingest(wh: Warehouse, feed: DataFrame, cursor: int | None = None) -> Ledger:
    """Parse the released blocks after the stored cursor and append their facts.

    Blocks at or below the cursor (replays) are ignored; the new cursor is the
    frontier of the contiguous run, recorded after the facts.
    """
    state = wh.progress()
    if cursor is None:
        cursor = state["last_block"] if state["last_block"] is not None else default_cursor(feed)
    led = Ledger(feed, cursor)
    # Facts come out of the parsed fetches in block order per task, so each task holds a day or
    # two: a local sort keeps one file per task and day without shuffling the facts.
    waits = is_pending(F.col("transaction_status"))
    executed = led.transfers.filter(~waits).sortWithinPartitions("day", "block_num")
    _append_new(wh, "transfers", executed, cursor, ACTION_KEY, partition_by=["day"])
    _append_new(wh, "outcomes", led.outcomes, cursor, OUTCOME_COLUMNS)
    _append_new(wh, "rejects", led.rejects, cursor, ACTION_KEY)
    _append_new(wh, "tokens", led.tokens, cursor, ACTION_KEY)
    # Where blocks are ingested again, some transfers may have settled since.
    waiting, stored = _without(led.transfers.filter(waits), wh.read("transfers"), cursor, ACTION_KEY), wh.stored_version("pending")
    if stored is None:
        wh.set_progress(last_block=led.frontier, **wh.write_version("pending", waiting))
    else:
        _without(waiting, stored, cursor, ACTION_KEY).write.mode("append").parquet(wh.version_path("pending"))
        wh.set_progress(last_block=led.frontier)
    return led


def settle(wh: Warehouse) -> None:
    """Move transfers that an outcome settles out of the pending ones; settle tokens once.

    Token facts stay as they are; those that an outcome changes are appended beside them.

    Only outcomes above ``settled_through`` can settle anything new: older
    ones were present at the previous settlement and matched what they could.
    Settled rows are appended to their day, so the files of a day stay as they
    are; the rest of the pending rows becomes the next version. Progress then
    switches to it and advances ``settled_through``, which clears the working
    set of outcomes.
    """
    state = wh.progress()
    through, last_block = state["settled_through"], state["last_block"]
    outcomes, pending = wh.read("outcomes"), wh.stored_version("pending")
    if outcomes is None or pending is None:
        return
    work = outcomes if through is None else outcomes.filter(F.col("block_num") > through)
    settled_now = materialize(settle_matches(pending.select(*TRANSFER_COLUMNS), work), "settled-now")
    # An earlier attempt of this settlement can only have written rows closed after settled_through.
    closed = F.col("close_block_num")
    written = wh.read("transfers").filter(closed.isNotNull() if through is None else closed > through)
    (settled_now.join(written.select(*ACTION_KEY), ACTION_KEY, "left_anti").select(*TRANSFER_COLUMNS)
     .repartitionByRange("day", "block_num").sortWithinPartitions("day", "block_num")
     .write.mode("append").partitionBy("day").parquet(wh.path("transfers")))
    switched = wh.write_version("pending", pending.join(settled_now.select(*ACTION_KEY), ACTION_KEY, "left_anti"))

    settled, earlier = token_matches(wh.tokens().filter(closed.isNull()), work), wh.read("settled_tokens")
    if earlier is not None:
        earlier = earlier.filter(F.lit(True) if through is None else closed > through).select(*ACTION_KEY)
        settled = settled.join(earlier, ACTION_KEY, "left_anti")
    settled.write.mode("append").parquet(wh.path("settled_tokens"))
    wh.set_progress(settled_through=last_block, **switched)


def contract_fingerprint(contracts: DataFrame) -> str:
    """An order-independent digest of a contract set, computed with partial aggregates."""
    row = contracts.select("contract").distinct().agg(
        F.count("*").alias("n"),
        F.coalesce(F.sum(F.xxhash64("contract").cast("decimal(38,0)")), F.lit(0)).alias("h")).first()
    return f"{row['n']}:{row['h']}"


def rollup(wh: Warehouse, contracts: DataFrame) -> None:
    """Roll up the days closed since the last rolled-up day, replacing each as a unit.

    A day is closed when a later day holds a transfer. Days in the range that
    now have no rows lose their folder's rows; the last rolled-up day and the
    fingerprint of the contract set used are recorded last. Days rolled up before for
    other contracts are brought up to date first.
    """
    transfers = wh.read("transfers")
    if transfers is None:
        return
    _change_contracts(wh, contracts)
    state = wh.progress()
    last_day = state["last_day"] or FIRST_DAY
    newest = transfers.agg(F.max("day")).first()[0]
    if newest is None or newest - last_day <= dt.timedelta(days=1):
        return
    rows = materialize(FL.flows_between(transfers.select(*TRANSFER_COLUMNS), contracts, last_day, newest),
                       "closed-days")
    stored = wh.read("flows")
    in_range = (F.col("day") > F.lit(last_day)) & (F.col("day") < F.lit(newest))
    # Days are calendar days of the closed range: a short list.
    days = {r["day"] for r in rows.select("day").distinct().collect()}
    if stored is not None:
        days |= {r["day"] for r in stored.filter(in_range).select("day").distinct().collect()}
    sinks.replace_days(wh.spark, rows.select(*FL.FLOW_COLUMNS), sorted(days), wh.path("flows"))
    wh.set_progress(last_day=newest - dt.timedelta(days=1))


def _change_contracts(wh: Warehouse, contracts: DataFrame) -> bool:
    """Bring the days rolled up so far to another contract set; False if it is the one last used.

    A flow belongs to one contract, so only flows of added and removed contracts
    change, and only days that have some are written. Running again after a failure gives the
    same rows, as flows of added contracts are replaced as well.
    """
    fingerprint, state = contract_fingerprint(contracts), wh.progress()
    if fingerprint == state["contracts_hash"]:
        return False
    contracts = materialize(contracts.select("contract").distinct(), "flow-contracts")
    last_day, known, stored = state["last_day"] or FIRST_DAY, wh.snapshot("flow_contracts"), wh.read("flows")
    if known is None or stored is None:
        # Nothing to start from: the next rollup takes all days.
        last_day = FIRST_DAY
    elif last_day > FIRST_DAY:
        added = contracts.join(known, "contract", "left_anti")
        changed = materialize(added.unionByName(known.join(contracts, "contract", "left_anti")), "changed-contracts")
        fresh = materialize(FL.flows_between(wh.read("transfers").select(*TRANSFER_COLUMNS), added, FIRST_DAY,
                                             last_day + dt.timedelta(days=1)), "added-flows")
        stale = stored.filter(F.col("day") <= F.lit(last_day)).join(changed, "contract", "left_semi")
        # Calendar days: a short list.
        days = sorted(r["day"] for r in fresh.select("day").union(stale.select("day")).distinct().collect())
        rest = stored.select(*FL.FLOW_COLUMNS).filter(F.col("day").isin(days)).join(changed, "contract", "left_anti")
        rows = materialize(rest.select(*FL.FLOW_COLUMNS).unionByName(fresh), "changed-days")
        sinks.replace_days(wh.spark, rows.select(*FL.FLOW_COLUMNS), days, wh.path("flows"))
    wh.write_snapshot("flow_contracts", contracts)
    wh.set_progress(last_day=last_day, contracts_hash=fingerprint)
    return True


def rebuild_flows(wh: Warehouse, contracts: DataFrame) -> bool:
    """Bring the whole flow table to a contract set that differs from the one last used, up to the newest closed day."""
    if wh.read("transfers") is None or not _change_contracts(wh, contracts):
        return False
    rollup(wh, contracts)
    return True


def _store_catalog(wh: Warehouse, rows: DataFrame) -> None:
    """Write the catalog snapshot, replace changed dapps' contract sets and terms."""
    wh.write_snapshot("dapps", rows.select(*C.CATALOG_COLUMNS))
    loaded = rows.filter(F.col("contracts").isNotNull())
    changed = C.contract_rows(loaded)
    current = wh.snapshot("dapp_contracts")
    contracts = changed if current is None else C.replace_contracts(current, changed)
    wh.write_snapshot("dapp_contracts", contracts.select("contract", "dapp_id"))
    terms = C.dapp_terms(loaded)
    old_terms = wh.snapshot("dapp_terms")
    if old_terms is not None:
        terms = old_terms.join(loaded.select(F.col("id").alias("dapp_id")), "dapp_id", "left_anti").unionByName(terms)
    wh.write_snapshot("dapp_terms", terms)
    if contract_fingerprint(wh.snapshot("dapp_contracts")) != wh.progress()["contracts_hash"]:
        # Any change of the contract set makes every rolled-up day stale.
        wh.set_progress(last_day=FIRST_DAY)


def load_catalog(wh: Warehouse, feed: DataFrame) -> DataFrame:
    """Build the catalog from both directories on an empty catalog and store it."""
    rows = materialize(C.catalog_load(feed), "catalog")
    _store_catalog(wh, rows)
    return wh.snapshot("dapps")


def reload_catalog(wh: Warehouse, feed: DataFrame, stored: DataFrame) -> DataFrame:
    """Merge both directories into a stored catalog and store the result as a new snapshot."""
    rows = materialize(C.catalog_reload(feed, stored), "catalog")
    _store_catalog(wh, rows)
    return wh.snapshot("dapps")


def update_registry(wh: Warehouse, registry: DataFrame, requests: DataFrame) -> DataFrame:
    """Fold the request log into the counters and store the registry with them by node id; the counters."""
    counters = materialize(E.node_counters(registry, requests), "node-counters")
    wh.write_snapshot("nodes", E.update_nodes(registry.select(*E.COUNTER_COLUMNS), counters))
    return counters


def discover_nodes(wh: Warehouse, directory: DataFrame, probes: DataFrame, registry: DataFrame) -> DataFrame:
    """Synchronize the registry with the directory and probes; store it as a new snapshot."""
    wh.write_snapshot("nodes", E.node_discovery(directory, probes, registry))
    return wh.snapshot("nodes")
