"""Stream into tables with exactly-once semantics across restarts.

Spark's checkpoint replays an unfinished micro-batch with the same rows and batch ID. Every write is
tagged with its batch ID, so a replay skips writes that were already committed. A stream's checkpoint
and tables must therefore stay in sync, and are stored in the same directory.
"""

import math
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfmatch.functions.sql import extend, aggregate_by, text
from shelfmatch.operators.joins import filter_by_keys, lookup
from shelfmatch.operators.staging import Staged, stage
from shelfmatch.session import dropping_shuffles, parallelism
from shelfmatch.sources.files import total_bytes
from shelfmatch.sources.replay import replay_events
from shelfmatch.sources.store import Outputs, Table
from shelfmatch.sources.tables import SCHEMAS

REPLAY_BATCHES = 3
BUCKET_BYTES = 256 << 20

# Estimated cost of opening one more directory, expressed in bytes scanned.
_START_LOCK = 4 << 20

# State grows with every event ID, so keep it on disk in RocksDB rather than on the executor heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_STARTING = threading.Lock()


@dataclass(frozen=True)
class Feed:
    """Source and trigger configuration for a stream.

    ``inbox`` is a directory monitored for new Parquet files; if unset, the archived input table is
    replayed. With a trigger ``interval``, such as '1 minute', the job runs until stopped. Otherwise it
    processes the available data and exits, to be rerun by a scheduler. Each micro-batch reads at most
    ``files_per_batch`` files.
    """

    inbox: str | None = None
    interval: str | None = None
    files_per_batch: int = 1000


class StreamingJob:
    """A streaming job with its source, output tables and checkpoint."""

    def __init__(
        self, spark: SparkSession, out_dir: str | None = None, feed: Feed = Feed()
    ):
        self.spark, self.feed = spark, feed
        self.outputs = Outputs(spark, out_dir)

    def read(self, data_dir: str, table_name: str) -> DataFrame:
        """Return a streaming DataFrame with the schema of the given input table."""
        input_dir = self.feed.inbox
        files_per_batch = self.feed.files_per_batch
        if input_dir is None:
            input_dir, files_per_batch = replay_events(
                self.spark, data_dir, table_name, self.outputs, REPLAY_BATCHES
            )
            files_per_batch = min(files_per_batch, self.feed.files_per_batch)
        reader = self.spark.readStream.schema(SCHEMAS[table_name]).option(
            "maxFilesPerTrigger", files_per_batch
        )
        return reader.parquet(input_dir)

    def run(
        self,
        name: str,
        rows: DataFrame,
        process_batch: Callable[[Staged, int], None],
        mode: str = "append",
    ) -> None:
        """Call ``process_batch`` with each micro-batch and its ID. Batches are staged so state is updated only once."""
        await_all(self.start(name, rows, process_batch, mode))

    def start(
        self,
        name: str,
        rows: DataFrame,
        process_batch: Callable[[Staged, int], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start the query like ``run``, but return without blocking."""
        writer = rows.writeStream.option(
            "checkpointLocation", f"{self.outputs.path}/checkpoints/{name}"
        )
        writer = writer.outputMode(mode).foreachBatch(
            lambda batch_df, batch_id: process_batch(stage(batch_df), batch_id)
        )
        trigger = (
            {"processingTime": self.feed.interval}
            if self.feed.interval
            else {"availableNow": True}
        )
        with _state_defaults(self.spark):
            return writer.trigger(**trigger).start()


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()


@contextmanager
def _state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state configs while a starting query copies the session config."""
    defaults = STATE_SETTINGS | {
        "spark.sql.shuffle.partitions": str(parallelism(spark))
    }
    with _STARTING:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        try:
            for key in unset_keys:
                spark.conf.set(key, defaults[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def batch_load_id(batch_id: int) -> str:
    return f"batch{batch_id}"


def append_idempotent(table: Table, rows: DataFrame, batch_id: int) -> None:
    if not table.holds(batch_load_id(batch_id)):
        table.append(rows, batch_load_id(batch_id))


def ensure_initialized(table: Table, schema: str) -> Table:
    """Create an empty table if none exists, so it can be read before any input arrives."""
    if not table.exists():
        table.replace(
            table.spark.sql(f"SELECT inline(cast(array() AS array<struct<{schema}>>))")
        )
    return table


class ChangeTable:
    """A merge-on-read table where each micro-batch writes only its delta.

    ``merge`` resolves the stored rows, tagged with their ``batch`` ID, to the current state. Every
    ``fold_after`` batches, the table is compacted into a new snapshot if the deltas cost at least as much to read as
    the last snapshot. This keeps reads cheap without rewriting a large table for a few small batches.
    """

    def __init__(
        self,
        table: Table,
        merge: Callable[[DataFrame], DataFrame],
        fold_after: int = 16,
    ):
        self.table = table
        self.merge = merge
        self.fold_after = fold_after

    def start(self, rows: DataFrame, load: str = "run") -> None:
        self.table.replace(extend(rows, batch="-1L"), load)

    def holds(self, batch_id: int) -> bool:
        return self.table.holds(batch_load_id(batch_id))

    def read(self) -> DataFrame:
        return self.merge(self.table.read())

    def update(self, rows: DataFrame, batch_id: int) -> None:
        """Write a micro-batch's delta, unless an earlier attempt already committed it."""
        if self.holds(batch_id):
            return
        delta_df = extend(rows, batch=f"{batch_id}L")
        if self._is_due():
            self.start(
                self.merge(self.table.read().unionByName(stage(delta_df).df)),
                batch_load_id(batch_id),
            )
        else:
            self.table.append(delta_df, batch_load_id(batch_id))

    def _is_due(self) -> bool:
        paths = self.table.folders() if self.table.exists() else []
        if len(paths) <= self.fold_after or (len(paths) - 1) % self.fold_after:
            return False
        snapshot_size, *delta_sizes = (
            total_bytes(self.table.spark, path) for path in paths
        )
        return sum(delta_sizes) + _START_LOCK * len(delta_sizes) >= snapshot_size


class HashPartitionedTable:
    """A write-once table partitioned by a hash of ``key``, so key lookups benefit from partition pruning.

    Given a size estimate in ``nbytes``, rows are written without staging. Rows already partitioned into ``buckets``
    buckets are written without a shuffle. Otherwise they are staged first to measure their size.
    """

    def __init__(
        self,
        outputs: Outputs,
        name: str,
        key: str,
        rows: Callable[[], DataFrame] | None = None,
        nbytes: int = 0,
        buckets: int | None = None,
    ):
        self.key = key
        layout_table = outputs.table(f"{name}_layout")
        if rows and not layout_table.exists():
            df = rows()
            path = f"{outputs.path}/{name}/{uuid.uuid4().hex}"
            is_bucketed = bool(buckets)
            if not (nbytes or is_bucketed):
                staged = stage(df)
                df, nbytes = staged.df, staged.nbytes
            buckets = buckets or max(1, math.ceil(nbytes / BUCKET_BYTES))
            bucketed_df = extend(df, bucket=f"pmod(xxhash64({key}), {buckets})")
            sorted_df = (
                bucketed_df if is_bucketed else bucketed_df.hint("rebalance", "bucket")
            ).sortWithinPartitions("bucket", key)
            with dropping_shuffles(bucketed_df.sparkSession):
                sorted_df.write.partitionBy("bucket").parquet(path)
            metadata = {
                "folder": text(path),
                "buckets": str(buckets),
                "schema": text(bucketed_df.schema.toDDL()),
            }
            layout_table.replace(
                extend(outputs.spark.range(1, numPartitions=1), **metadata).drop("id")
            )
        path, self._buckets, schema = layout_table.read().first()
        self._rows = outputs.spark.read.schema(schema).parquet(path)

    def rows_of(self, keys: Staged) -> DataFrame:
        """Return the rows whose key occurs in ``keys``."""
        bucket_ids = keys.df.selectExpr(
            f"collect_set(pmod(xxhash64({self.key}), {self._buckets}))"
        ).first()[0]
        return filter_by_keys(
            self._rows.filter(self._rows["bucket"].isin(bucket_ids)).drop("bucket"),
            keys,
            self.key,
        )


def latest_by(key: str) -> Callable[[DataFrame], DataFrame]:
    """Return an upsert merge function that keeps each key's row from the latest batch that wrote it."""

    def merge(rows: DataFrame) -> DataFrame:
        last_batch_df = aggregate_by(
            rows.filter("batch >= 0"), [key], last_batch="max(batch)"
        )
        latest_df = lookup(rows, last_batch_df, key, "left", skewed=False).filter(
            "batch = coalesce(last_batch, -1)"
        )
        return latest_df.drop("batch", "last_batch")

    return merge
