"""Block fetches as a resumable stream: fact tables, settlement and daily flows.

Each micro-batch of ``block_feed`` rows (in any order, of any size) runs the
same DataFrame functions as the batch jobs:

1. Good fetches above the cursor are parsed once and kept in ``staged``.
   Rows of blocks above the contiguous frontier stay there until the gap
   fills; nothing is dropped. Fetches of blocks at or below the cursor
   (repeats, replays) are ignored.
2. One fetch is chosen for each held block, and the frontier is recomputed
   from these. Blocks cursor+1..frontier are released, each with its chosen
   fetch, into ``transfers`` (partitioned by day, so pending rows sit in the
   1970-01-01 folder), ``tokens``, ``outcomes`` and ``rejects``.
3. Settlement: blocks are released in block order, and an outcome settles
   only actions in the same or an earlier block, so the outcomes released
   by this batch are the only new ones any waiting row can match, and any
   outcome of a later batch has a higher block. Joining the still-open
   pending rows with this batch's outcomes therefore finds exactly the
   lowest (block, status) outcome, once. Settled rows go to ``closed``
   (transfers) and ``token_closed``; what still waits is handed to the next
   batch in ``open`` and ``open_tokens``, so no batch reads settled rows of
   earlier ones. Pending rows never expire.
4. Daily flows (when a contract set is given): a day closes once a later day
   holds any settled transfer. Days between the last rolled-up day and the
   newest day are rolled up once and written with a per-day overwrite.
5. The progress row (cursor, last rolled-up day, newest day, and the oldest
   batch still holding rows above the cursor, so older staged folders are
   never read again) is written last.

Every write replaces one batch's folder (see ``BatchStore``), so a batch
that is run again after a failure repeats its writes instead of adding to
them, and readers only see batches whose progress row exists.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from ledgerflow.functions.codes import PENDING_DAY
from ledgerflow.operators import flows as FL
from ledgerflow.operators.ledger import (
    ACTION_KEY, actions_of, chosen_fetches, outcome_facts, receipts_of,
    rejected_actions, rows_of_fetches, stage_fetches, token_facts, transfer_facts)
from ledgerflow.operators.settlement import is_pending, settle_matches, token_matches
from ledgerflow.session import broadcast_if_small
from ledgerflow.sources.blocks import frontier_table, good_fetches
from ledgerflow.streaming.store import BATCH, BatchStore

COMPACTED = "_compacted"
# Blocks whose rows of one day go to the same file of the compacted table.
FILE_BLOCKS = 10_000
FIRST_DAY = dt.date.fromisoformat(PENDING_DAY)


def _schemas(spark: SparkSession, feed_schema: StructType) -> dict[str, StructType]:
    """Schemas of the stored tables, from the functions applied to an empty feed."""
    empty = spark.createDataFrame([], feed_schema)
    staged = stage_fetches(good_fetches(empty))
    actions = actions_of(staged)
    return {
        "staged": staged.schema,
        "chosen": chosen_fetches(staged).schema,
        "transfers": transfer_facts(actions).schema,
        "tokens": token_facts(actions).schema,
        "outcomes": outcome_facts(receipts_of(staged)).schema,
        "rejects": rejected_actions(actions).schema,
    }


def by_day_and_blocks(rows: DataFrame) -> DataFrame:
    """Bring the rows of a day and a stretch of blocks together, reading them once.

    Few tasks write to the same day, and long days, the pending one too, are dealt over many tasks.
    """
    return rows.repartition("day", F.floor(F.col("block_num") / FILE_BLOCKS))


class LedgerStream:
    """The ``foreachBatch`` handler of the ledger stream, and readers of its tables."""

    def __init__(self, store: BatchStore, start_cursor: int, contracts: DataFrame | None = None):
        self.store = store
        self.start_cursor = start_cursor
        self.contracts = contracts
        self.schemas: dict[str, StructType] | None = None
        # (batch id, progress) of the last batch this handler committed.
        self._committed_state: tuple[int, dict] | None = None

    def _read(self, name: str, upto: int | None = None, only: int | None = None) -> DataFrame:
        return self.store.read(name, self.schemas[name], upto=upto, only=only)

    def _state(self, batch_id: int | None = None) -> dict:
        if batch_id is not None and self._committed_state and self._committed_state[0] == batch_id - 1:
            return dict(self._committed_state[1])
        row = self.store.progress(before=batch_id)
        if row is None:
            return {"cursor": self.start_cursor, "last_day": FIRST_DAY, "newest_day": FIRST_DAY, "held_from": 0}
        return {"cursor": row["cursor"], "last_day": row["last_day"], "newest_day": row["newest_day"],
                "held_from": row["held_from"]}

    def ensure_schemas(self, feed_schema: StructType) -> None:
        if self.schemas is None:
            self.schemas = _schemas(self.store.spark, feed_schema)
            self.schemas["closed"] = self.schemas["open"] = self.schemas["transfers"]
            self.schemas["token_closed"] = self.schemas["open_tokens"] = self.schemas["tokens"]

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.ensure_schemas(batch.schema)
        n = batch_id
        state = self._state(n)
        cursor = state["cursor"]

        # 1. Stage the batch's good fetches above the cursor; hold them with earlier ones.
        staged = stage_fetches(good_fetches(batch.filter(F.col("block_num") > cursor)))
        self.store.write("staged", staged, n)
        # Batches before held_from hold nothing above the cursor; their folders are not read.
        held = self.store.read("staged", self.schemas["staged"], upto=n, keep_batch=True).filter(
            (F.col(BATCH) >= state["held_from"]) & (F.col("block_num") > cursor))

        # 2. Release the contiguous run after the cursor. The choice of fetches has one short row per block.
        # It is stored first, so neither the frontier nor the fact tables go through all actions for it again.
        self.store.write("chosen", chosen_fetches(held.drop(BATCH)), n)
        choice = self._read("chosen", only=n)
        frontier = int(frontier_table(choice, cursor).first()["frontier"])
        still_held = held.filter(F.col("block_num") > frontier).agg(F.min(BATCH)).first()[0]
        released = F.col("block_num") <= frontier
        chosen = rows_of_fetches(held.drop(BATCH).filter(released), choice.filter(released))
        actions = actions_of(chosen)
        self.store.write("transfers", transfer_facts(actions), n, partition_by=["day"])
        self.store.write("tokens", token_facts(actions), n)
        self.store.write("outcomes", outcome_facts(receipts_of(chosen)), n)
        self.store.write("rejects", rejected_actions(actions), n)

        # 3. Settle waiting transfers and tokens with this batch's outcomes.
        outcomes = self._read("outcomes", only=n)
        ids = broadcast_if_small(outcomes.select("transaction_id").distinct())
        waiting = self._read("open", only=n - 1).unionByName(self._pending(n))
        self.store.write("closed", settle_matches(waiting.join(ids, "transaction_id", "left_semi"), outcomes),
                         n, partition_by=["day"])
        self._hand_on("open", waiting, "closed", n)
        tokens = self._read("open_tokens", only=n - 1).unionByName(self._read("tokens", only=n))
        self.store.write("token_closed", token_matches(tokens.join(ids, "transaction_id", "left_semi"), outcomes), n)
        self._hand_on("open_tokens", tokens, "token_closed", n)

        # 4. Roll up the days that this batch closed.
        newest_now = self._dated(only=n).agg(F.max("day")).first()[0]
        newest = max(state["newest_day"], newest_now) if newest_now else state["newest_day"]
        last_day = state["last_day"]
        if self.contracts is not None and newest - last_day > dt.timedelta(days=1):
            rollup = FL.flows_between(self._dated(upto=n), self.contracts, last_day, newest)
            (rollup.repartitionByRange("day", "contract").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("day").parquet(self.store.path("flows")))
            last_day = newest - dt.timedelta(days=1)

        # 5. Progress last.
        state = {"cursor": frontier, "last_day": last_day, "newest_day": newest,
                 "held_from": n + 1 if still_held is None else int(still_held)}
        self.store.commit(n, state)
        self._committed_state = (n, state)

    def _pending(self, n: int) -> DataFrame:
        """The transfers of batch n that wait for an outcome; only the folder of the pending day is read."""
        return self._read("transfers", only=n).filter(
            (F.col("day") == F.lit(FIRST_DAY)) & is_pending(F.col("transaction_status")))

    def _hand_on(self, name: str, waiting: DataFrame, closed: str, n: int) -> None:
        """Store the waiting rows that this batch did not settle for the next one."""
        settled = self._read(closed, only=n).select(*ACTION_KEY)
        self.store.write(name, waiting.join(settled, ACTION_KEY, "left_anti"), n)

    # Compaction ---------------------------------------------------------------

    def compact(self, up_to: int | None = None) -> None:
        """Rewrite the transfers of all batches up to a committed one (default: the last) as one table by day.

        The table is written beside the batches and readers switch to it once
        it is recorded, so an interrupted compaction can run again. Batch
        folders are left as they are; those up to ``up_to`` are read no more.
        """
        up_to = self._committed() if up_to is None else min(up_to, self._committed())
        if up_to > self._compacted():
            self.store.write("compact", by_day_and_blocks(self._transfers(up_to)), up_to, partition_by=["day"])
            self.store.write(COMPACTED, self.store.spark.range(1).coalesce(1), up_to)

    def _compacted(self) -> int:
        """The last batch in the compacted table, or -1."""
        done = self.store.read(COMPACTED, StructType([StructField("id", LongType())]), keep_batch=True)
        last = done.agg(F.max(BATCH)).first()[0]
        return -1 if last is None else int(last)

    def compacted(self) -> DataFrame:
        """The rows of the compacted table."""
        return self.store.read("compact", self.schemas["transfers"], only=self._compacted())

    def _transfers(self, upto: int) -> DataFrame:
        first = self._compacted()
        if first > upto:
            return self._read("transfers", upto=upto)
        later = self.store.read("transfers", self.schemas["transfers"], upto=upto, keep_batch=True)
        return self.compacted().unionByName(later.filter(F.col(BATCH) > first).drop(BATCH))

    # Readers ------------------------------------------------------------------

    def _dated(self, upto: int | None = None, only: int | None = None) -> DataFrame:
        """Settled rows with a real day: executed facts plus settled pending rows."""
        executed = self._read("transfers", upto=upto, only=only).filter(~is_pending(F.col("transaction_status")))
        return executed.unionByName(self._read("closed", upto=upto, only=only))

    def transfers(self) -> DataFrame:
        """Transfer facts of every committed batch, before settlement."""
        return self._transfers(self._committed())

    def tokens(self) -> DataFrame:
        return self._read("tokens", upto=self._committed())

    def outcomes(self) -> DataFrame:
        return self._read("outcomes", upto=self._committed())

    def rejects(self) -> DataFrame:
        return self._read("rejects", upto=self._committed())

    def settled(self) -> DataFrame:
        """The whole settled ledger: dated rows plus rows still waiting for an outcome."""
        upto = self._committed()
        return self._dated(upto=upto).unionByName(self._read("open", only=upto))

    def settled_tokens(self) -> DataFrame:
        """Token facts after outcomes, unpriced."""
        upto = self._committed()
        return self._read("token_closed", upto=upto).unionByName(self._read("open_tokens", only=upto))

    def flows(self) -> DataFrame:
        """Rolled-up days up to the last recorded one."""
        state = self._state()
        spark = self.store.spark
        try:
            rows = spark.read.schema(FL.FLOW_SCHEMA).parquet(self.store.path("flows"))
        except AnalysisException:
            return spark.createDataFrame([], FL.FLOW_SCHEMA)
        rows = rows.filter(F.col("day") <= F.lit(state["last_day"]))
        return rows.select(*FL.FLOW_COLUMNS)

    def _committed(self) -> int:
        last = self.store.committed()
        return -1 if last is None else last


def start_ledger_stream(fetches: DataFrame, handler: LedgerStream, checkpoint: str,
                        available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start the stream of block fetches into the handler's tables.

    ``fetches`` is a streaming DataFrame with the block_feed columns. The
    checkpoint folder records which input each batch covered; with the
    handler's idempotent writes, a restart resumes without loss or repeats.
    """
    handler.ensure_schemas(fetches.schema)
    writer = fetches.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
