"""Test helpers for building small DataFrames from Python values and collecting results."""

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime, timedelta
from io import StringIO
from pathlib import Path
from threading import Lock

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from speedmend.operators.network import RoadNetwork
from speedmend.sources import schemas
from speedmend.sources.tables import with_segid

Record = tuple | Mapping
_EPOCH = datetime(1970, 1, 1)
_STDOUT_LOCK = Lock()


def make_arrow_table(schema: StructType, records: Iterable[Record]) -> pa.Table:
    """Build an Arrow table from dictionaries or tuples in schema order. Missing fields are null."""
    row_dicts = [
        dict(zip(schema.names, record)) if isinstance(record, tuple) else record
        for record in records
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))


def make_df(schema: StructType | str, records: Iterable[Record]) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return SparkSession.active().createDataFrame(
        make_arrow_table(schema, records), schema
    )


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect all columns, or the given SQL expressions, as tuples sorted with nulls first."""
    rows = map(tuple, (df.selectExpr(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def values(df: DataFrame, column: str) -> list:
    return [value for (value,) in collect_sorted(df, column)]


def by_bin(df: DataFrame, column: str) -> list:
    """Collect the column's values ordered by `binid`."""
    return [value for _, value in collect_sorted(df, "binid", column)]


def get_query_plan(df: DataFrame) -> str:
    with _STDOUT_LOCK, redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Map every file under the directory to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


@contextmanager
def setting(key: str, value: str) -> Iterator[None]:
    conf = SparkSession.active().conf
    previous_value = conf.get(key, None)
    conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            conf.unset(key)
        else:
            conf.set(key, previous_value)


def to_epoch_minute(utc_time: str) -> int:
    return (datetime.fromisoformat(utc_time) - _EPOCH) // timedelta(minutes=1)


def minute_to_date(epoch_minute: int, offset_days: int = 0) -> date:
    return (_EPOCH + timedelta(days=offset_days, minutes=epoch_minute)).date()


def make_profile(
    speeds: Mapping[int, int | None], segid: int = 1, tilegroup: int = 1
) -> DataFrame:
    """Build one segment's profile from a mapping of bin ID to speed."""
    return with_segid(
        make_df(
            schemas.PROFILES, [(tilegroup, segid, *entry) for entry in speeds.items()]
        )
    )


def observed(
    speeds: Iterable[int | None], segid: int | None = 1, at: str = "2024-01-02 12:00"
) -> DataFrame:
    """Build observations for one segment, all in the same minute."""
    return with_segid(
        make_df(
            schemas.OBSERVATIONS,
            [(1, segid, to_epoch_minute(at), kph) for kph in speeds],
        )
    )


def network(*time_zones: str | None) -> RoadNetwork:
    """Build a network with one segment per time zone (IDs from 1), each in its own process group and holiday region."""
    segment_zones = list(enumerate(time_zones, start=1))
    segments = [
        {"roadsegmentid": segid, "process_group_id": segid}
        for segid, _ in segment_zones
    ]
    groups = [
        {"pg_id": segid, "holiday_region_id": segid, "time_zone_info": zone}
        for segid, zone in segment_zones
    ]
    return RoadNetwork(
        make_df(schemas.ROAD_SEGMENTS, segments),
        make_df(schemas.PROCESS_GROUPS, groups),
    )
