"""Detect traffic jams: runs of slow observations that lower harmonic means and can resemble profile faults."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from speedmend.functions.clock import MINUTES_PER_DAY
from speedmend.functions.speeds import is_positive_finite, to_mph
from speedmend.keys import SEGMENT
from speedmend.operators.lookup import Lookup
from speedmend.operators.network import get_segment_attributes
from speedmend.sources.schemas import BIGINT, INT, make_schema
from speedmend.streaming.days import DayPartitionedTable
from speedmend.streaming.feeds import is_on_time
from speedmend.streaming.job import StreamJob, persisted

SLOW_SPEED_RATIO = 0.5  # Fraction of the segment's average speed.
MAX_GAP_MINUTES = 10
MIN_OBSERVATIONS = 3

_RUN_KEYS = [*SEGMENT, "start_minute", "end_minute"]
_RUNS_SCHEMA = make_schema(
    tilegroup=BIGINT,
    segid=BIGINT,
    start_minute=INT,
    end_minute=INT,
    observations=BIGINT,
    min_kph=INT,
    kph_sum=BIGINT,
)


def _aggregate_slow_minutes(slow_df: DataFrame) -> DataFrame:
    """Pre-aggregate to one run per segment and minute, capping each segment at 1,440 rows per day."""
    return (
        slow_df.groupBy(*SEGMENT, F.col("minute").alias("start_minute"))
        .agg(
            F.count("*").alias("observations"),
            F.min("kph").alias("min_kph"),
            F.sum("kph").alias("kph_sum"),
        )
        .withColumn("end_minute", F.col("start_minute"))
    )


def _merge_runs(runs: DataFrame) -> DataFrame:
    """Merge each segment's runs that overlap or are at most `MAX_GAP_MINUTES` apart."""
    segment_window = Window.partitionBy(SEGMENT).orderBy("start_minute")
    prev_max_end = F.max("end_minute").over(
        segment_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        runs.withColumn(
            "after_gap",
            F.col("start_minute").cast("bigint") - prev_max_end > MAX_GAP_MINUTES,
        )
        .withColumn("run", F.count_if("after_gap").over(segment_window))
        .groupBy(*SEGMENT, "run")
        .agg(
            F.min("start_minute").alias("start_minute"),
            F.max("end_minute").alias("end_minute"),
            F.sum("observations").alias("observations"),
            F.min("min_kph").alias("min_kph"),
            F.sum("kph_sum").alias("kph_sum"),
        )
    )


class SlowdownStream(StreamJob):
    """Sessionizes slow, on-time observations, storing one row per slowdown as soon as it starts.

    Session windows would not emit a slowdown until a week after it ends, once late data can no longer change it.
    Instead, the stored runs serve as state, partitioned by end day, and each micro-batch merges its slow minutes
    into the partitions that they can affect.
    """

    def __init__(
        self, observations: DataFrame, folder: str, road_segments: DataFrame
    ) -> None:
        super().__init__(observations, folder)
        avg_speeds = get_segment_attributes(road_segments, "avg_speed").where(
            is_positive_finite("avg_speed")
        )
        self._usual_speeds = Lookup.of(avg_speeds, ["segid"])
        self._table = DayPartitionedTable(
            self.journal("runs"),
            _RUNS_SCHEMA,
            F.floor(F.col("end_minute") / MINUTES_PER_DAY),
        )

    def _store(self, observations: DataFrame, batch_id: int) -> None:
        if self._table.has_batch(batch_id):
            return
        valid_df = self._usual_speeds.join_skewed(
            observations.where(is_on_time() & (F.col("kph") >= 0))
        )
        with persisted(
            _aggregate_slow_minutes(
                valid_df.where(to_mph() < SLOW_SPEED_RATIO * F.col("avg_speed"))
            )
        ) as new_runs:
            min_start = new_runs.agg(F.min("start_minute")).first()[0]
            if min_start is not None:
                days = [
                    day
                    for day in self._table.days()
                    if day >= (min_start - MAX_GAP_MINUTES) // MINUTES_PER_DAY
                ]
                self._table.replace(
                    batch_id,
                    days,
                    _merge_runs(self._table.read(days).unionByName(new_runs)),
                )

    def writer(self) -> DataStreamWriter:
        return self.rows.writeStream.foreachBatch(self._store)

    def read(self) -> DataFrame:
        slowdowns = self._table.read().where(F.col("observations") >= MIN_OBSERVATIONS)
        return slowdowns.selectExpr(
            *_RUN_KEYS, "observations", "min_kph", "kph_sum / observations AS mean_kph"
        )
