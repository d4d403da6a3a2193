"""Trimmed bin summaries for all segments, updated incrementally by delivery month.

A new month shifts a segment's reference speed, which changes which earlier observations pass the trim.
The state therefore stores untrimmed counts per segment, bin and speed. These are additive across months, stop
gaining keys once a segment's speed range is covered, and are sufficient to recompute the trim exactly. A second, much
smaller table of counts per segment and speed provides the reference speeds.

The small table is rewritten every month. The large table gets a new part appended instead, and is compacted whenever
its total size exceeds several times that of the first part, which keeps write amplification bounded.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speedmend.functions.fingerprints import fingerprint
from speedmend.functions.speeds import MPH_PER_KPH, pace
from speedmend.keys import BIN, SEGMENT
from speedmend.operators.holidays import mark_holidays
from speedmend.operators.lookup import Lookup
from speedmend.operators.network import RoadNetwork
from speedmend.operators.packing import (
    repartition_by_segment,
    pack_segments,
    unpack_segments,
)
from speedmend.operators.trimming import (
    filter_measured,
    compute_reference_speeds,
    is_within_trim_limit,
)
from speedmend.settings import DEFAULTS
from speedmend.sources import files
from speedmend.sources.journal import Journal
from speedmend.sources.schemas import BIGINT, INT, create_empty_df, make_schema

# Observations on a holiday or without a timestamp have a null bin and only contribute to the reference speed.
_STATE_SCHEMAS = {
    "by_bin": make_schema(
        tilegroup=BIGINT, segid=BIGINT, binid=INT, kph=INT, cnts=BIGINT
    ),
    "by_speed": make_schema(tilegroup=BIGINT, segid=BIGINT, kph=INT, cnts=BIGINT),
}
_MAX_GROWTH = 4


def list_delivery_months(observations: DataFrame) -> list[date]:
    """Return the first day of each calendar month that has deliveries, in ascending order."""
    delivery_dates = observations.select("delivery_date").distinct()
    return sorted(
        delivery_dates.agg(F.collect_set(F.trunc("delivery_date", "month"))).first()[0]
    )


def _sum_counts(counts: DataFrame, table: str) -> DataFrame:
    *key_cols, count_col = _STATE_SCHEMAS[table].names
    return counts.groupBy(key_cols).agg(F.sum(count_col).alias(count_col))


def _write_sorted_counts(counts: DataFrame, path: str) -> None:
    """Write counts sorted within partitions, so they compress better and each segment's rows are contiguous."""
    counts.sortWithinPartitions(counts.columns).write.options(
        **files.SORTED_WRITE_OPTIONS
    ).parquet(path)


@dataclass(frozen=True)
class IncrementalSummaries:
    """Aggregation state stored in `folder`. Each month is binned with the network and calendar in use when it is added."""

    spark: SparkSession
    folder: str
    network: RoadNetwork
    calendar: DataFrame

    @property
    def _journal(self) -> Journal:
        return Journal(self.spark, self.folder)

    def _parts(self, table: str) -> list[str]:
        """Return the paths of the table's parts, relative to the state folder."""
        latest = next(self._journal.newest_first(), None)
        return (
            latest.facts.get(table, [f"{latest.folder.rpartition('/')[2]}/{table}"])
            if latest
            else []
        )

    def _read(self, table: str, parts: list[str]) -> DataFrame:
        paths = [f"{self.folder}/{part}" for part in parts]
        return (
            self.spark.read.schema(_STATE_SCHEMAS[table]).parquet(*paths)
            if paths
            else create_empty_df(self.spark, _STATE_SCHEMAS[table])
        )

    def _stored(self, table: str) -> DataFrame:
        return self._read(table, self._parts(table)).dropna()

    def state(self, table: str) -> DataFrame:
        """Return the stored 'by_bin' or 'by_speed' counts, with one row per key."""
        return (
            _sum_counts(self._stored(table), table)
            if len(self._parts(table)) > 1
            else self._stored(table)
        )

    def _merge(self, observations: DataFrame, folder: str) -> list[str]:
        """Write the state changes for these observations to a new folder and return the resulting 'by_bin' parts."""
        zoned_df = self.network.zoned.join_skewed(filter_measured(observations))
        counts = (
            mark_holidays(self.network.with_local_time(zoned_df), self.calendar)
            .groupBy(*SEGMENT, F.expr("IF(on_holiday, NULL, binid) AS binid"), "kph")
            .agg(F.count("*").alias("cnts"))
        )
        _write_sorted_counts(counts.repartition(*SEGMENT), f"{folder}/added")
        version = folder.rpartition("/")[2]
        parts = [*self._parts("by_bin"), f"{version}/added"]
        speed_counts = self.state("by_speed").union(
            _sum_counts(self._read("by_bin", parts[-1:]), "by_speed")
        )
        _write_sorted_counts(
            _sum_counts(speed_counts.repartition(*SEGMENT), "by_speed"),
            f"{folder}/by_speed",
        )

        bin_counts = self._read("by_bin", parts)
        if (
            len(parts) == 1
            or bin_counts.count()
            <= _MAX_GROWTH * self._read("by_bin", parts[:1]).count()
        ):
            return parts
        _write_sorted_counts(
            _sum_counts(repartition_by_segment(bin_counts.dropna()), "by_bin"),
            f"{folder}/by_bin",
        )
        return [f"{version}/by_bin"]

    def add_months(self, observations: DataFrame, *months: date) -> None:
        """Merge the deliveries of the given calendar months into the state one month at a time, reading only those months.

        Ingestion is idempotent per delivery date, so a month can be submitted while incomplete and again later.
        If an already ingested date has different rows, its whole month is rejected with FileExistsError.
        """
        ingested = {
            day: digest
            for entry in self._journal.newest_first()
            for day, digest in entry.facts["days"].items()
        }
        delivery_date = F.col("delivery_date")
        for month in months:
            month_start = F.lit(month.replace(day=1))
            month_df = observations.where(
                (delivery_date >= month_start)
                & (delivery_date < F.add_months(month_start, 1))
            )
            daily_fingerprints = month_df.groupBy(delivery_date).agg(
                fingerprint(*SEGMENT, "minute", "kph")
            )
            incoming = {
                day.isoformat(): digest for day, digest in daily_fingerprints.collect()
            }
            if conflicts := sorted(
                day
                for day, digest in incoming.items()
                if ingested.get(day, digest) != digest
            ):
                raise FileExistsError(
                    f"{self.folder} has taken in other deliveries for {', '.join(conflicts)}"
                )
            if new_days := {
                day: digest for day, digest in incoming.items() if day not in ingested
            }:
                folder = self._journal.new_folder()
                parts = self._merge(
                    month_df.where(
                        delivery_date.isin(
                            [date.fromisoformat(day) for day in new_days]
                        )
                    ),
                    folder,
                )
                self._journal.record(
                    f"{month:%Y-%m}", folder, days=new_days, by_bin=parts
                )
                ingested |= new_days

    def read(self, trim_ratio: float = DEFAULTS.trim_ratio) -> DataFrame:
        """Return each bin's count (`cnts`) and pace sum (`speed`) after trimming by the reference speed (`thresh`)."""
        thresholds = Lookup.of(
            compute_reference_speeds(self.state("by_speed")).drop("observations"),
            SEGMENT,
        )
        return (
            unpack_segments(thresholds.join(pack_segments(self._stored("by_bin"))))
            .where(is_within_trim_limit(trim_ratio))
            .groupBy(BIN)
            .agg(
                F.sum("cnts").alias("cnts"),
                F.sum(F.col("cnts") * pace()).alias("speed"),
                (F.max("p85_kph") * MPH_PER_KPH).alias("thresh"),
            )
        )
