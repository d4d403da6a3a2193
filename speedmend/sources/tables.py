"""Load the correction inputs from a directory of unpartitioned tables or from separate paths.

The segment ID is stored as `segmentid` and renamed on read, so operators only see `segid`.
"""

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from speedmend.operators.holidays import drop_holidays, build_holiday_calendar
from speedmend.operators.network import RoadNetwork
from speedmend.sources import files, schemas
from speedmend.sources.delimited import read_delimited
from speedmend.sources.tilegroups import (
    FlatTable,
    TilegroupSelection,
    TilegroupFolders,
    is_selected,
)


def with_segid(df: DataFrame) -> DataFrame:
    """Rename the stored `segmentid` column to `segid`, the name that operators use."""
    return df.withColumnRenamed("segmentid", "segid")


def with_segmentid(df: DataFrame) -> DataFrame:
    """Rename `segid` back to `segmentid` for storage."""
    return df.withColumnRenamed("segid", "segmentid")


@dataclass(frozen=True)
class Inputs:
    """The input datasets of a correction run."""

    profiles: DataFrame
    observations: DataFrame
    network: RoadNetwork
    holidays: DataFrame

    def of_tilegroups(self, tilegroups: TilegroupSelection) -> "Inputs":
        """Return a copy with profiles and observations filtered to the selected tilegroups."""
        tilegroup_filter = is_selected(tilegroups)
        return replace(self, profiles=self.profiles.where(tilegroup_filter)).observed(
            tilegroup_filter
        )

    def observed(self, condition: Column) -> "Inputs":
        """Return a copy with observations filtered by `condition`."""
        return replace(self, observations=self.observations.where(condition))

    def ordinary_traffic(self) -> DataFrame:
        """Return non-holiday observations with a positive speed, in local time and without outlier trimming."""
        moving_df = self.network.localize(self.observations.where("kph > 0"))
        return drop_holidays(moving_df, build_holiday_calendar(self.holidays))


@dataclass(frozen=True)
class Locations:
    """An input source with a separate path for each dataset.

    Profiles and observations are partitioned by tilegroup. The other three are read as TSV files or directories
    of TSV files, unless their path ends in `.parquet`.
    """

    spark: SparkSession
    profiles: str
    observations: str
    road_segments: str
    process_groups: str
    holidays: str

    def _whole(self, path: str, schema: StructType) -> DataFrame:
        if path.rstrip("/").endswith(".parquet"):
            return self.spark.read.schema(schema).parquet(path)
        return read_delimited(self.spark, path, schema)

    @cached_property
    def network(self) -> RoadNetwork:
        return RoadNetwork(
            self._whole(self.road_segments, schemas.ROAD_SEGMENTS),
            self._whole(self.process_groups, schemas.PROCESS_GROUPS),
        )

    @property
    def profile_table(self) -> TilegroupFolders:
        return TilegroupFolders(self.spark, self.profiles, schemas.PROFILES)

    def inputs(self, tilegroups: TilegroupSelection = None) -> Inputs:
        """Load the inputs for the selected tilegroups."""
        profiles = self.profile_table.read(tilegroups)
        observations = TilegroupFolders(
            self.spark, self.observations, schemas.OBSERVATIONS
        ).read(tilegroups)
        holidays = self._whole(self.holidays, schemas.HOLIDAYS)
        return Inputs(
            with_segid(profiles), with_segid(observations), self.network, holidays
        )


@dataclass(frozen=True)
class Tables:
    """A directory with each table in `schemas.TABLES` stored as `<name>.parquet`. Unused tables may be absent."""

    spark: SparkSession
    folder: str

    def location(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{name}.parquet"

    def stored(self, name: str) -> DataFrame:
        """Read a table with its declared schema, keeping the stored column names."""
        files.limit_task_bytes(self.spark)
        return self.spark.read.schema(schemas.TABLES[name]).parquet(self.location(name))

    def read(self, name: str) -> DataFrame:
        """Read a table and rename `segmentid` to `segid` for the operators."""
        return with_segid(self.stored(name))

    @property
    def profiles(self) -> DataFrame:
        return self.read("weekly_profiles")

    @property
    def observations(self) -> DataFrame:
        return self.read("speed_observations")

    @property
    def road_segments(self) -> DataFrame:
        return self.stored("road_segments")

    @property
    def holidays(self) -> DataFrame:
        return self.stored("holidays")

    @cached_property
    def network(self) -> RoadNetwork:
        return RoadNetwork(self.road_segments, self.stored("process_groups"))

    @cached_property
    def profile_table(self) -> FlatTable:
        return FlatTable(self.spark, self.location("weekly_profiles"), schemas.PROFILES)

    def inputs(self, tilegroups: TilegroupSelection = None) -> Inputs:
        """Load the inputs for the selected tilegroups."""
        return Inputs(
            self.profiles, self.observations, self.network, self.holidays
        ).of_tilegroups(tilegroups)


Source = Locations | Tables
