"""Streaming state partitioned by day, so a micro-batch processes only the affected days, not the full history."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from speedmend.sources import files
from speedmend.sources.journal import Journal
from speedmend.sources.schemas import create_empty_df


@dataclass(frozen=True)
class DayPartitionedTable:
    """A table with the given `schema`, partitioned by the integer expression `day`."""

    journal: Journal
    schema: StructType
    day: Column

    def _versions(self) -> dict[int, str]:
        """Map each day to the directory of its latest version. The newest journal entry has the full mapping."""
        return next(
            (dict(entry.facts["days"]) for entry in self.journal.newest_first()), {}
        )

    def has_batch(self, batch: int) -> bool:
        """Return whether the batch is already committed, as when it is replayed after a restart."""
        return next(
            (entry.facts["batch"] >= batch for entry in self.journal.newest_first()),
            False,
        )

    def days(self) -> list[int]:
        """Return the days that have rows, sorted."""
        return sorted(self._versions())

    def read(self, days: Collection[int] | None = None) -> DataFrame:
        """Read the current snapshot of the given days, or of all days by default."""
        versions = {
            day: folder
            for day, folder in self._versions().items()
            if days is None or day in days
        }
        paths = [
            f"{self.journal.root}/{folder}/day={day}"
            for day, folder in versions.items()
        ]
        spark = self.journal.spark
        return (
            spark.read.schema(self.schema).parquet(*paths)
            if paths
            else create_empty_df(spark, self.schema)
        )

    def replace(self, batch: int, days: Collection[int], rows: DataFrame) -> None:
        """Atomically overwrite the partitions for `days` and for any other days present in `rows`."""
        folder = self.journal.new_folder()
        output_df = rows.to(self.schema).withColumn("day", self.day)
        output_df.hint("rebalance", "day").write.parquet(folder, partitionBy="day")
        partition_dirs = [
            name
            for name in files.list_names(self.journal.spark, folder)
            if name.startswith("day=")
        ]
        versions = {
            day: version for day, version in self._versions().items() if day not in days
        }
        versions |= {
            int(name.removeprefix("day=")): folder.rpartition("/")[2]
            for name in partition_dirs
        }
        self.journal.record(
            f"batch-{batch}", folder, batch=batch, days=sorted(versions.items())
        )
