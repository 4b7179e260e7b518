"""A chain's blocks as a Spark data source, for batch and streaming reads.

    spark.dataSource.register(block_source())
    spark.read.format("ledger_blocks").option("endpoints", "https://a,https://b").options(first=2, last=5000).load()
    spark.readStream.format("ledger_blocks").option("endpoints", "https://a,https://b").option("first", 2).load()

Each task fetches a range of blocks, with the failover of ``fetch.ask_blocks``, and
yields one row per attempt in the columns of ``block_feed``. A stream's offsets are block
numbers, so a restarted query goes on after the last block of its checkpoint. If only endpoints
that lag behind answer, the blocks since then come again, with the same snapshot ids. Blocks that
no endpoint answered well stay gaps, which the ledger stream waits for.

| option | meaning |
| --- | --- |
| endpoints | urls of chain endpoints, best first, with commas between them |
| first, last | first and last block; without last, up to the chain's irreversible head |
| blocksPerTask | blocks in a task (500) |
"""

from __future__ import annotations

import json
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

from ledgerflow.sources import fetch
from ledgerflow.sources.nodes import HEAD_FIELD

# As with the requests, executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FORMAT = "ledger_blocks"
FEED_SCHEMA = ("snapshot_id bigint, block_num bigint, url string, fetched_at timestamp_ntz, http_status int, "
               "body string")
BLOCKS_PER_TASK = 500


def http_head(url: str, timeout: float = fetch.REQUEST_TIMEOUT) -> int | None:
    """The last irreversible block that an endpoint knows, or None if it does not say."""
    status, body = fetch.http_get(url + fetch.INFO_PATH, timeout)
    try:
        return int(json.loads(body)[HEAD_FIELD]) if status == 200 else None
    except (ValueError, KeyError, TypeError):
        return None


@dataclass
class BlockRange(InputPartition):
    """Blocks first to last, both included."""

    first: int
    last: int


class _Blocks:
    """What batch and stream readers share: which blocks there are, and fetching a range of them."""

    def __init__(self, options: dict, transport: Callable, head: Callable):
        self.urls = [u.strip() for u in options.get("endpoints", "").split(",") if u.strip()]
        if not self.urls:
            raise ValueError(f"{FORMAT}: option endpoints is missing")
        self.first, self.last = int(options.get("first", 1)), options.get("last")
        self.size = int(options.get("blockspertask", options.get("blocksPerTask", BLOCKS_PER_TASK)))
        self.transport, self.head = transport, head

    def _newest(self) -> int:
        """The last block to read now; the highest head, as an endpoint may lag or be down."""
        if self.last is not None:
            return int(self.last)
        heads = [h for h in map(self.head, self.urls) if h is not None]
        if not heads:
            # A guess could send a stream back to its beginning.
            raise RuntimeError(f"{FORMAT}: no endpoint tells its last block")
        return max(heads)

    def _ranges(self, first: int, last: int) -> list[BlockRange]:
        return [BlockRange(at, min(at + self.size - 1, last)) for at in range(first, last + 1, self.size)]

    def read(self, partition: BlockRange) -> Iterator[tuple]:
        numbers = range(partition.first, partition.last + 1)
        for block, attempt, url, at, status, body, _ in fetch.ask_blocks(numbers, self.urls, self.transport):
            # Unique and in order within the source, and the same when a task runs again.
            yield block * fetch.BLOCK_ATTEMPTS + attempt, block, url or "", at, status or 0, body or ""


class BlockReader(_Blocks, DataSourceReader):
    def partitions(self) -> list[BlockRange]:
        return self._ranges(self.first, self._newest())


class BlockStreamReader(_Blocks, DataSourceStreamReader):
    def initialOffset(self) -> dict:
        return {"block": self.first - 1}

    def latestOffset(self) -> dict:
        return {"block": self._newest()}

    def partitions(self, start: dict, end: dict) -> list[BlockRange]:
        return self._ranges(start["block"] + 1, end["block"])


def block_source(transport: Callable = fetch.http_block, head: Callable = http_head) -> type[DataSource]:
    """The data source to register with a session; the functions that speak to an endpoint can be replaced."""

    class BlockSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return FORMAT

        def schema(self) -> str:
            return FEED_SCHEMA

        def reader(self, schema) -> DataSourceReader:
            return BlockReader(dict(self.options), transport, head)

        def streamReader(self, schema) -> DataSourceStreamReader:
            return BlockStreamReader(dict(self.options), transport, head)

    return BlockSource
