"""Incremental change detection: find tilegroups with new rows without rereading previously processed files."""

import re
from dataclasses import dataclass
from hashlib import sha256
from os.path import commonprefix

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Bookmark:
    """Incremental read state for a table: query fingerprint, file count and latest file modification time."""

    query: str = ""
    files: int = 0
    newest_micros: int = 0


def _query_fingerprint(df: DataFrame, paths: list[str]) -> str:
    """Hash the source directory and analyzed query plan. The result is stable across sessions."""
    plan = re.sub(r"#\d+", "", df._jdf.queryExecution().analyzed().toString())
    return sha256(
        f"{commonprefix(paths).rpartition('/')[0]} {plan}".encode()
    ).hexdigest()


def find_arrivals_since(
    df: DataFrame, bookmark: Bookmark
) -> tuple[set[int] | None, Bookmark]:
    """Return the tilegroups with rows in files modified after `bookmark`, along with an updated bookmark.

    The tilegroups are None when the change may not be append-only: `df` is not read directly from files, the
    query has changed, or the number of previously processed files no longer matches the bookmark.
    """
    try:
        metadata = df.metadataColumn("_metadata")
    except AnalysisException:
        return None, Bookmark()
    paths = df.inputFiles()
    fingerprint = _query_fingerprint(df, paths)
    start_micros = bookmark.newest_micros if fingerprint == bookmark.query else 0
    tilegroups, new_file_count, latest_micros = (
        df.where(
            metadata.file_modification_time > F.timestamp_micros(F.lit(start_micros))
        )
        .groupBy("tilegroup", metadata.file_path.alias("path"))
        .agg(F.unix_micros(F.max(metadata.file_modification_time)).alias("written"))
        .agg(F.collect_set("tilegroup"), F.count_distinct("path"), F.max("written"))
        .first()
    )
    is_append_only = (
        fingerprint == bookmark.query and len(paths) == bookmark.files + new_file_count
    )
    return set(tilegroups) if is_append_only else None, Bookmark(
        fingerprint, len(paths), latest_micros or start_micros
    )
