"""Shared file source, checkpoint and state store setup for streaming jobs."""

import math
import threading
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from panelrates.sources.store import StoredTable, stored_table

# Maximum micro-batch size when processing a backlog.
MAX_BATCH_BYTES = 512 * 2**30
IDS_PER_STATE_PARTITION = 20_000_000

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamingJob(ABC):
    """Processes files in ``inbox`` exactly once across restarts, writing its tables and checkpoint to ``output``.

    Spark fixes the number of state partitions when the query first starts. It is derived from ``expected_rows``
    if given, and otherwise defaults to the session's number of shuffle partitions.
    """

    spark: SparkSession
    inbox: str
    output: str
    expected_rows: int | None = field(default=None, kw_only=True)

    @abstractmethod
    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger ``interval`` such as "1 minute". If None, process available files and stop."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output committed so far."""

    def catch_up(self) -> None:
        """Process the files that have arrived since the last run, blocking until done."""
        self.start().awaitTermination()

    def _reader(self) -> DataStreamReader:
        # By default Spark would skip a file that is a week older than the newest.
        options = {
            "recursiveFileLookup": True,
            "maxFileAge": "36500d",
            "maxBytesPerTrigger": MAX_BATCH_BYTES,
        }
        return self.spark.readStream.options(**options)

    def _arrivals(self, schema: str) -> DataFrame:
        return self._reader().schema(schema).parquet(self.inbox)

    def _table(self, name: str) -> StoredTable:
        return stored_table(self.spark, self.output, name)

    def _run(
        self,
        stream: DataFrame,
        sink: Callable[[DataFrame, int], None],
        interval: str | None,
    ) -> StreamingQuery:
        """Start or resume the query. After a failure, ``sink`` is called again with the same batch and batch ID."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            stream.writeStream.outputMode("update")
            .trigger(**trigger)
            .foreachBatch(sink)
        )
        # A query copies the session config when it starts.
        with _QUERY_START_LOCK, _override_conf(self.spark, self._state_settings()):
            return writer.option(
                "checkpointLocation", f"{self.output}/checkpoint"
            ).start()

    def _state_settings(self) -> dict[str, str]:
        """Return the state store config. Defaults to RocksDB, as retaining every ID seen would exhaust the heap."""
        settings = {
            _STATE_STORE_SETTING: self.spark.conf.get(_STATE_STORE_SETTING, None)
            or _ROCKSDB
        }
        if self.expected_rows is not None:
            partitions = math.ceil(self.expected_rows / IDS_PER_STATE_PARTITION)
            settings["spark.sql.shuffle.partitions"] = str(
                max(partitions, self.spark.sparkContext.defaultParallelism)
            )
        return settings


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch in which it first arrives. Requires update output mode.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task, whereas partial aggregation combines them
    first. The aggregation emits every row seen in a batch; a row is new if its min and max batch timestamps match.
    """
    timestamped_df = stream.withColumn("_batch_time", F.current_timestamp())
    df = timestamped_df.groupBy(*stream.columns).agg(
        (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new")
    )
    return df.filter("_is_new").drop("_is_new")


@contextmanager
def _override_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
