"""Alert on 15-minute windows in which live speeds deviate from the stored profile."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from speedmend.functions.clock import unix_seconds, utc_day, seconds_to_timestamp_ntz
from speedmend.functions.speeds import ratio_exceeds
from speedmend.functions.week import SLOT_MINUTES
from speedmend.keys import BIN, SEGMENT
from speedmend.operators.lookup import Lookup
from speedmend.operators.network import RoadNetwork
from speedmend.operators.packing import estimate_num_partitions
from speedmend.operators.summaries import harmonic_sum_aggs
from speedmend.sources.schemas import BIGINT, DOUBLE, INT, STRING, make_schema
from speedmend.sources.tilegroups import is_selected
from speedmend.streaming.days import DayPartitionedTable
from speedmend.streaming.feeds import is_on_time
from speedmend.streaming.job import StreamJob, persisted

MIN_OBSERVATIONS = 3
DEVIATION_RATIO = 1.25

_QUARTER_HOUR_KEYS = [*SEGMENT, "minute"]
# `binid` and `profile_mph` are populated once a window has enough observations. A non-null `direction` marks an alert.
_QUARTER_HOUR_SCHEMA = make_schema(
    tilegroup=BIGINT,
    segid=BIGINT,
    minute=BIGINT,
    cnts=BIGINT,
    speed=DOUBLE,
    binid=INT,
    profile_mph=INT,
    direction=STRING,
)


def _merge_quarter_hours(
    windows: DataFrame, updates: DataFrame, num_partitions: int
) -> DataFrame:
    sum_aggs = [F.sum(name).alias(name) for name in ("cnts", "speed")]
    max_aggs = [F.max(name).alias(name) for name in ("binid", "profile_mph", "changed")]
    df = windows.unionByName(updates, allowMissingColumns=True)
    return (
        df.repartition(num_partitions, *_QUARTER_HOUR_KEYS)
        .groupBy(_QUARTER_HOUR_KEYS)
        .agg(*sum_aggs, *max_aggs)
    )


class DeviationStream(StreamJob):
    """Stores one alert per segment and 15-minute UTC window whose mean speed deviates from the profile speed.

    Each micro-batch merges its sums into the affected day partitions, about a week of data. There is no
    watermark, so results do not depend on file order or batch boundaries. An alert is raised by the first batch
    that meets the thresholds, and late observations can update or retract it.

    There are nearly as many windows as observations, so the shuffle partition count scales with the row count.
    """

    def __init__(
        self,
        observations: DataFrame,
        folder: str,
        network: RoadNetwork,
        profiles: DataFrame,
    ) -> None:
        super().__init__(observations, folder)
        self.network = network
        self.profiles = profiles
        self._table = DayPartitionedTable(
            self.journal("quarters"), _QUARTER_HOUR_SCHEMA, utc_day()
        )

    def _profile_speeds(self, windows: DataFrame) -> DataFrame:
        """Look up each window's bin and profile speed, scanning only the relevant tilegroups and bins."""
        window_lookup = Lookup.of(
            self.network.localize(windows).select(*_QUARTER_HOUR_KEYS, "binid"), BIN
        )
        tilegroups, bins = window_lookup.rows.agg(
            F.collect_set("tilegroup"), F.collect_set("binid")
        ).first()
        pruned_profiles = self.profiles.where(
            is_selected(tilegroups) & F.col("binid").isin(bins) & (F.col("mph") > 0)
        )
        return window_lookup.join_few(pruned_profiles).selectExpr(
            *_QUARTER_HOUR_KEYS, "binid", "mph AS profile_mph"
        )

    def _store(self, observations: DataFrame, batch_id: int) -> None:
        if self._table.has_batch(batch_id):
            return
        valid_df = observations.where("segid IS NOT NULL AND kph > 0").where(
            is_on_time()
        )
        window_start = F.expr(
            f"bigint(minute) - pmod(minute, {SLOT_MINUTES}) AS minute"
        )
        days, input_count = valid_df.agg(F.collect_set(utc_day()), F.count("*")).first()
        existing_df = self._table.read(days)
        partitions = estimate_num_partitions(
            self.spark, input_count + existing_df.count()
        )
        partitioned_df = valid_df.select(*SEGMENT, window_start, "kph").repartition(
            partitions, *_QUARTER_HOUR_KEYS
        )
        updates = partitioned_df.groupBy(_QUARTER_HOUR_KEYS).agg(
            *harmonic_sum_aggs(), F.lit(True).alias("changed")
        )
        observed_mph = F.expr("cnts / speed")
        is_slower = ratio_exceeds("profile_mph", observed_mph, DEVIATION_RATIO)
        is_faster = ratio_exceeds(observed_mph, "profile_mph", DEVIATION_RATIO)
        with persisted(
            _merge_quarter_hours(existing_df, updates, partitions)
        ) as windows:
            pending_df = windows.where(
                f"changed AND cnts >= {MIN_OBSERVATIONS} AND profile_mph IS NULL"
            )
            enriched_df = _merge_quarter_hours(
                windows,
                self._profile_speeds(pending_df.select(_QUARTER_HOUR_KEYS)),
                partitions,
            )
            classified_df = enriched_df.withColumn(
                "direction", F.when(is_slower, "slower").when(is_faster, "faster")
            )
            self._table.replace(batch_id, days, classified_df)

    def writer(self) -> DataStreamWriter:
        return self.rows.writeStream.foreachBatch(self._store)

    def read(self) -> DataFrame:
        alerts = self._table.read().where("direction IS NOT NULL")
        return alerts.withColumn(
            "window_start", seconds_to_timestamp_ntz(unix_seconds())
        ).selectExpr(
            *SEGMENT,
            "window_start",
            "binid",
            "cnts",
            "cnts / speed AS observed_mph",
            "profile_mph",
            "direction",
        )
