"""Stage flat tables in the directory layout and file formats that the correction steps read."""

from functools import partial

from speedmend.concurrency import run_concurrently
from speedmend.sources import schemas
from speedmend.sources.delimited import write_delimited
from speedmend.sources.tables import Locations, Tables
from speedmend.sources.tilegroups import FlatTable, TilegroupFolders

_PARTITIONED_TABLES = ("weekly_profiles", "speed_observations")
_TEXT_COMPRESSION = {"road_segments": None, "process_groups": None, "holidays": "gzip"}


def file_by_tilegroup(tables: Tables, name: str, folder: str) -> TilegroupFolders:
    """Copy a table to `<folder>/<name>`, partitioned by tilegroup."""
    source = FlatTable(tables.spark, tables.location(name), schemas.TABLES[name])
    destination = TilegroupFolders(tables.spark, f"{folder}/{name}", source.schema)
    destination.write(source.read(), grouped=source.is_grouped())
    return destination


def _write_as_text(tables: Tables, name: str, folder: str) -> None:
    write_delimited(
        tables.stored(name),
        f"{folder}/{name}",
        schemas.TABLES[name],
        _TEXT_COMPRESSION[name],
    )


def stage_inputs(tables: Tables, folder: str, *, as_text: bool = False) -> Locations:
    """Copy profiles and observations into tilegroup partitions, and return the locations of all five inputs.

    Segments, groups and holidays are left in place unless `as_text` is set, which writes tab-separated copies.
    """
    copy_jobs = [
        partial(file_by_tilegroup, tables, name, folder) for name in _PARTITIONED_TABLES
    ]
    if as_text:
        copy_jobs += [
            partial(_write_as_text, tables, name, folder) for name in _TEXT_COMPRESSION
        ]
    run_concurrently(tables.spark, *copy_jobs)
    reference_paths = {
        name: f"{folder}/{name}" if as_text else tables.location(name)
        for name in _TEXT_COMPRESSION
    }
    return Locations(
        tables.spark,
        *[f"{folder}/{name}" for name in _PARTITIONED_TABLES],
        **reference_paths,
    )
