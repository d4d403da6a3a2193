"""Shared support for streaming jobs: checkpoints, triggers and exactly-once micro-batch writes."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from speedmend.sources.journal import Journal

_STATE_STORE = "spark.sql.streaming.stateStore"
_DEFAULT_CONFIG = {
    # State grows with the road network, so use RocksDB to keep it off-heap.
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}
_START_LOCK = Lock()


@contextmanager
def _query_settings(spark: SparkSession, partitions: int | None) -> Iterator[None]:
    """Temporarily set shuffle partitions and defaults for unset config keys, so a starting query inherits them."""
    with _START_LOCK:
        original_conf = spark.conf.getAll
        overrides = {
            key: value
            for key, value in _DEFAULT_CONFIG.items()
            if key not in original_conf
        }
        if partitions is not None:
            overrides["spark.sql.shuffle.partitions"] = str(partitions)
        try:
            for key, value in overrides.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key in overrides:
                if key in original_conf:
                    spark.conf.set(key, original_conf[key])
                else:
                    spark.conf.unset(key)


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the context and unpersist it on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def foreach_update_batch(
    aggregated_df: DataFrame, write_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Pass each micro-batch's updated groups to `write_batch`, which may read them any number of times.

    The updates are fully materialized first so that the state store commits, even if `write_batch` skips a batch
    that is replayed after a restart.
    """

    def materialize_and_write(updates: DataFrame, batch_id: int) -> None:
        with persisted(updates):
            updates.count()
            write_batch(updates, batch_id)

    return aggregated_df.writeStream.outputMode("update").foreachBatch(
        materialize_and_write
    )


class StreamJob(ABC):
    """Base class for jobs that consume the stream `rows` and store checkpoints and results in `folder`.

    A job restarted with the same folder resumes from its checkpoint without data loss or duplicates.
    """

    def __init__(self, rows: DataFrame, folder: str) -> None:
        self.spark = rows.sparkSession
        self.rows = rows
        self.folder = folder

    @abstractmethod
    def writer(self) -> DataStreamWriter:
        """Return the stream writer, fully configured except for its checkpoint location and trigger."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the results as of the last committed micro-batch."""

    def journal(self, name: str) -> Journal:
        """Return the journal for one of the job's output tables."""
        return Journal(self.spark, f"{self.folder}/{name}")

    def start(
        self, partitions: int | None = None, **trigger: str | bool
    ) -> StreamingQuery:
        """Start the query, forwarding `trigger` to `DataStreamWriter.trigger`.

        `partitions` overrides the session's shuffle partitions. A stateful job keeps the value from its first run.
        """
        with _query_settings(self.spark, partitions):
            return (
                self.writer()
                .trigger(**trigger)
                .start(checkpointLocation=f"{self.folder}/checkpoint")
            )

    def catch_up(self, partitions: int | None = None) -> None:
        """Process all currently available data, then stop."""
        query = self.start(partitions, availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
