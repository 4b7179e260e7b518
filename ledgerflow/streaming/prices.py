"""Price snapshots as a stream: tokens re-priced as complete snapshots arrive.

Each micro-batch of ``price_feed`` rows joins the rows that still wait. A
snapshot whose three feeds have all arrived and answered well yields its
best prices (feed priority, then position), which go to ``quotes``. Once all
three have arrived a snapshot is done, also where one failed and it updates
nothing. Snapshots still missing a feed are handed to the next batch in ``open``. Applying snapshots in
snapshot_id order means the latest snapshot that quotes a token sets its
rates, which ``latest_prices`` computes over the quotes in any arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ledgerflow.operators import prices as P
from ledgerflow.streaming.store import BatchStore

FEED_COLUMNS = ["fetch_id", "snapshot_id", "feed", "url", "fetched_at", "http_status", "body"]


class PriceStream:
    """The ``foreachBatch`` handler of the price stream, and the priced-token reader."""

    def __init__(self, store: BatchStore):
        self.store = store
        self.schemas: dict[str, StructType] | None = None

    def ensure_schemas(self, feed_schema: StructType) -> None:
        if self.schemas is None:
            empty = self.store.spark.createDataFrame([], feed_schema).select(*FEED_COLUMNS)
            self.schemas = {"open": empty.schema, "quotes": P.best_prices(empty).schema}

    def _read(self, name: str, upto: int | None = None, only: int | None = None) -> DataFrame:
        return self.store.read(name, self.schemas[name], upto=upto, only=only)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.ensure_schemas(batch.schema)
        n = batch_id
        rows = self._read("open", only=n - 1).unionByName(batch.select(*FEED_COLUMNS))
        self.store.write("quotes", P.best_prices(rows), n)
        self.store.write("open", rows.join(P.arrived_snapshots(rows), "snapshot_id", "left_anti"), n)
        self.store.commit(n, {"batches": n + 1})

    def quotes(self) -> DataFrame:
        last = self.store.committed()
        return self._read("quotes", upto=-1 if last is None else last)

    def priced_tokens(self, tokens: DataFrame) -> DataFrame:
        """Token facts with the rates of the latest applied snapshot quoting each token."""
        return P.apply_rates(tokens, P.latest_prices(self.quotes()))


def start_price_stream(snapshots: DataFrame, handler: PriceStream, checkpoint: str,
                       available_now: bool = True, processing_time: str | None = "15 minutes") -> StreamingQuery:
    """Start the price stream; by default it drains what has arrived and stops.

    With ``available_now=False`` it runs every ``processing_time`` instead,
    the refresh period of the price feeds.
    """
    handler.ensure_schemas(snapshots.schema)
    writer = snapshots.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()

