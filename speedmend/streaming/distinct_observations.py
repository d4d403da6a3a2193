"""Deduplicate the observation stream."""

from functools import partial
from itertools import takewhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DateType

from speedmend.concurrency import run_concurrently
from speedmend.functions.clock import (
    delivery_delay,
    unix_seconds,
    seconds_to_timestamp_ntz,
)
from speedmend.sources.journal import BatchTable
from speedmend.sources.schemas import BIGINT, INT, STRING, extend_schema, make_schema
from speedmend.streaming.feeds import is_on_time
from speedmend.streaming.job import StreamJob

_READINGS_SCHEMA = make_schema(tilegroup=BIGINT, segid=BIGINT, minute=INT, kph=INT)
_DIVERTED_SCHEMA = extend_schema(
    _READINGS_SCHEMA, delivery_date=DateType(), reason=STRING
)


class DistinctObservationStream(StreamJob):
    """Deduplicates complete, on-time observations and quarantines all other rows.

    Each micro-batch is compared with the stored rows in its event-time range, about a week of data. Spark's streaming
    deduplication would keep one state entry per observation and shuffle all duplicates of a row to the same task.
    """

    def __init__(self, observations: DataFrame, folder: str) -> None:
        super().__init__(observations, folder)
        self._distinct = self.journal("distinct")
        self._diverted = BatchTable(self.journal("diverted"), _DIVERTED_SCHEMA)

    def _append_unseen(self, entry_name: str, readings: DataFrame) -> None:
        """Append new readings. Each entry records a high-water mark, `latest`, so older entries need not be listed."""
        min_minute, max_minute = readings.agg(F.min("minute"), F.max("minute")).first()
        if min_minute is None or entry_name in self._distinct.names():
            return
        recent = list(
            takewhile(
                lambda entry: entry.facts["latest"] >= min_minute,
                self._distinct.newest_first(),
            )
        )
        existing_df = self._distinct.rows(recent, _READINGS_SCHEMA).where(
            F.col("minute").between(min_minute, max_minute)
        )
        new_df = (
            readings.withColumn("is_new", F.lit(True))
            .unionByName(existing_df.withColumn("is_new", F.lit(False)))
            .groupBy(_READINGS_SCHEMA.names)
            .agg(F.every("is_new").alias("is_new"))
            .where("is_new")
            .drop("is_new")
        )
        self._distinct.store(
            entry_name,
            new_df,
            latest=max([max_minute, *[entry.facts["latest"] for entry in recent]]),
        )

    def _store(self, observations: DataFrame, batch_id: int) -> None:
        is_complete = F.expr(
            "segid IS NOT NULL AND minute IS NOT NULL AND kph IS NOT NULL"
        )
        reason = (
            F.when(~is_complete, "incomplete")
            .when(delivery_delay() < 0, "premature")
            .otherwise("late")
        )
        is_valid = is_complete & is_on_time()
        entry_name = f"batch-{batch_id}"
        run_concurrently(
            self.spark,
            partial(
                self._append_unseen,
                entry_name,
                observations.where(is_valid).select(_READINGS_SCHEMA.names),
            ),
            partial(
                self._diverted.add,
                entry_name,
                observations.where(~is_valid).withColumn("reason", reason),
            ),
        )

    def writer(self) -> DataStreamWriter:
        return self.rows.writeStream.foreachBatch(self._store)

    def read(self) -> DataFrame:
        distinct_df = self._distinct.rows(
            self._distinct.newest_first(), _READINGS_SCHEMA
        )
        return distinct_df.withColumn(
            "observed_at", seconds_to_timestamp_ntz(unix_seconds())
        )

    def diverted(self) -> DataFrame:
        """Return the quarantined rows, including duplicates, with their rejection `reason`."""
        return self._diverted.read()
