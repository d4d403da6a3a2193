"""Tables backed by an append-only commit log. Files are never overwritten or deleted.

Each change is written to a new directory and committed by adding a small entry to `_journal` that references
it. A failed write leaves an orphaned directory, and readers continue to see the last committed state.
Only one application may write at a time. Cleanup of superseded directories is left to the storage
retention policy.
"""

import json
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from threading import Lock
from typing import Any
from urllib.parse import quote, unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from speedmend.sources import files
from speedmend.sources.schemas import BIGINT, extend_schema, create_empty_df

_SEQUENCE_LOCK = Lock()


@dataclass(frozen=True)
class JournalEntry:
    """A committed change, with its data directory (`folder`) and writer-supplied metadata (`facts`)."""

    folder: str
    facts: dict[str, Any]


@dataclass(frozen=True)
class Journal:
    """Commit log for the changes under `root`, stored as files named `<sequence number>-<name>`."""

    spark: SparkSession
    root: str

    def _files(self) -> list[str]:
        return [
            name
            for name in files.list_names(self.spark, f"{self.root}/_journal")
            if name[0].isdigit()
        ]

    def names(self) -> list[str]:
        """Return the entry names, oldest first."""
        return [unquote(file_name.partition("-")[2]) for file_name in self._files()]

    def newest_first(self) -> Iterator[JournalEntry]:
        """Lazily read and yield the entries, newest first."""
        for file_name in reversed(self._files()):
            metadata = json.loads(
                files.read_text(self.spark, f"{self.root}/_journal/{file_name}")
            )
            yield JournalEntry(f"{self.root}/{metadata.pop('folder')}", metadata)

    def new_folder(self) -> str:
        """Return a unique directory path for a new change."""
        return f"{self.root}/{uuid4().hex}"

    def record(self, name: str, folder: str, **metadata: Any) -> None:
        """Commit the change in `folder`, which must be fully written."""
        payload = json.dumps(
            {"folder": folder.removeprefix(f"{self.root}/"), **metadata}
        )
        with _SEQUENCE_LOCK:
            file_name = f"{len(self._files()):010d}-{quote(name, safe='')}"
            files.create_text_file(
                self.spark, f"{self.root}/_journal", file_name, payload
            )

    def store(self, name: str, rows: DataFrame, **metadata: Any) -> None:
        """Write `rows` to a new directory as Parquet and commit it."""
        folder = self.new_folder()
        rows.write.parquet(folder)
        self.record(name, folder, **metadata)

    def rows(self, entries: Iterable[JournalEntry], schema: StructType) -> DataFrame:
        """Read the data referenced by the given entries."""
        folders = [entry.folder for entry in entries]
        return (
            self.spark.read.schema(schema).parquet(*folders)
            if folders
            else create_empty_df(self.spark, schema)
        )


@dataclass(frozen=True)
class BatchTable:
    """A table with idempotent appends: each named batch is committed exactly once.

    `merge` combines rows from multiple batches into the table's contents and must preserve the schema.
    """

    journal: Journal
    schema: StructType
    merge: Callable[[DataFrame], DataFrame] | None = None

    def _batches(self) -> list[JournalEntry]:
        batches = []
        for entry in self.journal.newest_first():
            batches.append(entry)
            if entry.facts["whole"]:
                break
        return batches

    def add(self, name: str, rows: DataFrame) -> None:
        """Append a batch unless one with the same name is already committed. Threads may append concurrently."""
        if name not in self.journal.names():
            self.journal.store(name, rows.to(self.schema), whole=False)

    def replace(self, name: str, rows: DataFrame) -> None:
        """Replace the table's contents with `rows`, which may be derived from the current contents."""
        self.journal.store(name, rows.to(self.schema), whole=True)

    def compact(self, max_batches: int = 16) -> None:
        """Compact the batches into one if there are more than `max_batches`. Not safe with concurrent writes."""
        if len(self._batches()) > max_batches:
            self.replace("compacted", self.read())

    def unmerged(self) -> DataFrame:
        """Read all active batches without merging them."""
        return self.journal.rows(self._batches(), self.schema)

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Later commits do not affect the returned DataFrame."""
        return self.merge(self.unmerged()) if self.merge else self.unmerged()


@dataclass(frozen=True)
class KeyedTable:
    """A table with unique `keys`, maintained through numbered batches of upserts and deletes."""

    journal: Journal
    schema: StructType
    keys: Sequence[str]

    def _newest(self, changes: DataFrame) -> DataFrame:
        recency_rank = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(F.desc("batch"), "removed")
        )
        return (
            changes.withColumn("recency", recency_rank)
            .where("recency = 1 AND NOT removed")
            .drop("recency")
        )

    @property
    def _changes(self) -> BatchTable:
        schema = extend_schema(self.schema, batch=BIGINT, removed=BooleanType())
        return BatchTable(self.journal, schema, self._newest)

    def apply(self, batch_id: int, changes: DataFrame) -> None:
        """Upsert rows and delete those marked `removed`. If a batch has both for a key, the upsert takes precedence."""
        self._changes.add(
            f"batch-{batch_id}", changes.withColumn("batch", F.lit(batch_id))
        )
        self._changes.compact()

    def read(self) -> DataFrame:
        """Return a snapshot of the table."""
        return self._changes.read().select(self.schema.names)
