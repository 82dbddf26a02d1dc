"""Utilities for starting, resuming and draining streaming services."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from leafline.operators.skew import salted_join
from leafline.session import overridden, runs_locally
from leafline.sources.versioned import HourlyTable

_CHECKPOINT_FILE_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
_ROCKSDB_STATE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class Service:
    """A streaming DataFrame with its micro-batch handler and result reader."""

    stream: DataFrame
    folder: str
    handle_batch: Callable[[DataFrame, int], object]
    result: Callable[[], DataFrame]
    output_mode: str = "append"

    def start(self, interval: str = "5 seconds") -> StreamingQuery:
        """Start a query that triggers at the given interval until stopped."""
        return self._start(processingTime=interval)

    def catch_up(self) -> DataFrame:
        """Process all data that has arrived since the last run, stop, and return the result."""
        self._start(availableNow=True).awaitTermination()
        return self.result()

    def _start(self, **trigger: str | bool) -> StreamingQuery:
        spark = self.stream.sparkSession
        writer = self.stream.writeStream.outputMode(self.output_mode).trigger(**trigger)
        with overridden(spark, _get_stream_settings(spark)):
            return writer.foreachBatch(self.handle_batch).start(
                checkpointLocation=f"{self.folder}/checkpoint"
            )


class FeedDeduplicator:
    """Deduplicates a feed whose redelivered rows have the same ``key`` and ``ts``.

    With ``lateness`` set, Spark keeps keys in state until the watermark passes them. Otherwise keys
    can never expire, so they are stored in the ``delivered`` table to avoid unbounded state, and
    each batch is checked only against the hourly partitions it touches.
    """

    def __init__(
        self, feed: DataFrame, key: str, folder: str, lateness: str | None
    ) -> None:
        self.stream = deduplicate_within_watermark(feed, [key], lateness)
        self._key = key
        self._table = (
            None if lateness else HourlyTable(feed.sparkSession, f"{folder}/delivered")
        )

    def among(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Deduplicate a micro-batch of ``stream``, excluding rows seen in earlier batches."""
        if self._table is None:
            return batch
        _, hours = self._table.upsert(
            batch.select(self._key, "ts").distinct(), batch_id
        )
        seen_keys = self._table.read(hours, before=batch_id)
        return batch.dropDuplicates([self._key]).join(seen_keys, self._key, "left_anti")


def deduplicate_within_watermark(
    feed: DataFrame, keys: list[str], lateness: str | None
) -> DataFrame:
    """Deduplicate on ``keys`` and drop rows behind the watermark, if ``lateness`` is set."""
    if not lateness:
        return feed
    return feed.withWatermark("ts", lateness).dropDuplicatesWithinWatermark(keys)


def filter_rows_since(
    rows: DataFrame, cutoffs: DataFrame, time: str = "ts"
) -> DataFrame:
    """Return rows at or after their tray's ``since`` cutoff, salting the join for skewed trays."""
    joined = salted_join(rows, cutoffs, ["tray_id"], time, "inner")
    return joined.filter(f"{time} >= since").select(*rows.columns)


def _get_stream_settings(spark: SparkSession) -> dict[str, str]:
    """Return the default streaming settings that the session has not already set."""
    # Batches join stored tables by tray, so split skewed partitions even if it adds a shuffle.
    defaults = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}
    if runs_locally(spark):
        # Hadoop forks a process per local file operation, so use few files and plain renames.
        defaults |= {
            "spark.sql.streaming.checkpointFileManagerClass": _CHECKPOINT_FILE_MANAGER,
            "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
            "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
        }
    else:
        # Use RocksDB because state can outgrow the JVM heap.
        defaults |= {
            "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_STATE_PROVIDER,
            "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        }
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
