"""Parquet datasets partitioned by tilegroup, with directory names like `tilegroup=00037`."""

import re
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from speedmend.operators.lookup import Lookup
from speedmend.sources import files
from speedmend.sources.schemas import create_empty_df
from speedmend.workspace import materialize

# The tilegroups that a job processes: a range, a list, or None for all.
TilegroupSelection = Collection[int] | None

_FOLDER_PATTERN = re.compile(r"tilegroup=(-?[0-9]+)")
_MIN_WRITING_TASKS = (
    4  # Below this, the gain in write parallelism outweighs the cost of a shuffle.
)
_ROWS_PER_WRITER = 1_000_000


def is_selected(selection: TilegroupSelection) -> Column:
    """Return a predicate that matches rows in the selected tilegroups."""
    if selection is None:
        return F.lit(True)
    if isinstance(selection, range) and selection.step == 1:
        return F.col("tilegroup").between(selection.start, selection.stop - 1)
    return F.col("tilegroup").isin(list(selection))


def filter_tilegroups(
    tilegroups: Iterable[int], selection: TilegroupSelection
) -> list[int]:
    """Return the tilegroups that are in the selection, sorted."""
    return sorted(
        tilegroup
        for tilegroup in tilegroups
        if selection is None or tilegroup in selection
    )


def _padded_tilegroup() -> Column:
    """Zero-pad the tilegroup to five digits without truncating. Use the slower formatter only outside 0-99999."""
    fits_five_digits = F.col("tilegroup").between(0, 99999)
    return F.when(fits_five_digits, F.lpad("tilegroup", 5, "0")).otherwise(
        F.format_string("%05d", "tilegroup")
    )


def folder_name() -> Column:
    """Return the partition directory name for the row's tilegroup."""
    return F.concat(F.lit("tilegroup="), _padded_tilegroup())


@dataclass(frozen=True)
class TilegroupFolders:
    """A partitioned dataset under `root`. `schema` includes the numeric tilegroup; files are sorted by `order`.

    If set, `rows_per_file` caps the row count of each file, and a write produces at most twice the minimum number
    of files per tilegroup. Otherwise, the write tasks determine the file layout.
    """

    spark: SparkSession
    root: str
    schema: StructType
    order: Sequence[str] = ()
    rows_per_file: int | None = None

    def __post_init__(self) -> None:
        if self.rows_per_file is not None and self.rows_per_file < 1:
            raise ValueError("a file must be allowed at least one row")

    def _folders(self, selection: TilegroupSelection) -> dict[str, int]:
        matches = filter(
            None,
            map(_FOLDER_PATTERN.fullmatch, files.list_names(self.spark, self.root)),
        )
        partitions = {f"{self.root}/{match[0]}": int(match[1]) for match in matches}
        return {
            path: tilegroup
            for path, tilegroup in partitions.items()
            if selection is None or tilegroup in selection
        }

    def tilegroups(self, selection: TilegroupSelection = None) -> list[int]:
        """Return the selected tilegroups that have a partition directory, sorted."""
        return sorted(set(self._folders(selection).values()))

    def read(self, selection: TilegroupSelection = None) -> DataFrame:
        """Read the selected partitions, skipping missing ones. Files in other partitions are not listed."""
        paths = self._folders(selection)
        if not paths:
            if not files.exists(self.spark, self.root):
                raise FileNotFoundError(f"{self.root} does not exist")
            return create_empty_df(self.spark, self.schema)
        files.limit_task_bytes(self.spark)
        reader = self.spark.read.schema(self.schema).option("basePath", self.root)
        return reader.parquet(*paths).select(self.schema.names)

    def is_grouped(self) -> bool:
        """Return True, since rows read from partition directories are always clustered by tilegroup."""
        return True

    def require_settled(self) -> None:
        """Raise if another write is in progress, or was interrupted and may have left the dataset incomplete.

        A task that outlives a successful write can also leave a `_temporary` directory, but never committed output.
        """
        names = files.list_names(self.spark, self.root)
        if "_temporary" in names:
            pending_names = files.list_names(self.spark, f"{self.root}/_temporary/0")
            if "_SUCCESS" not in names or any(
                name.startswith("task_") for name in pending_names
            ):
                raise FileExistsError(f"{self.root} holds an unfinished write")

    def require_vacant(self, selection: TilegroupSelection = None) -> None:
        """Raise if a partition already exists for any selected tilegroup."""
        if existing := self.tilegroups(selection):
            raise FileExistsError(f"{self.root} already holds tilegroups {existing}")

    def write(self, df: DataFrame, *, grouped: bool = False) -> None:
        """Write `df` as a new dataset, failing if any partition already exists."""
        self.require_vacant()
        self.append(df, grouped=grouped)

    def _in_full_files(self, df: DataFrame) -> DataFrame:
        """Salt large tilegroups into buckets of at least one file's rows. Each yields at most one partial file."""
        df = materialize(df)
        num_buckets = F.floor(
            F.count("*") / max(self.rows_per_file, _ROWS_PER_WRITER)
        ).alias("pieces")
        large_tilegroups = Lookup.of(
            df.groupBy("tilegroup").agg(num_buckets).where("pieces > 1"), ["tilegroup"]
        )
        salt = F.pmod(
            F.xxhash64(self.order[0] if self.order else F.spark_partition_id()),
            "pieces",
        )
        return (
            large_tilegroups.join_skewed(df, "left")
            .withColumn("pieces", salt)
            .repartition("tilegroup", "pieces")
        )

    def append(self, df: DataFrame, *, grouped: bool = False) -> None:
        """Append `df`, shuffling first unless it is already `grouped` with few tilegroups per task.

        Range partitioning writes a small tilegroup to one file and spreads a large one across many tasks. The input
        partition ID is the last range key, so even large numbers of identical rows are split.
        """
        self.require_settled()
        df = df.select(self.schema.names)
        if self.rows_per_file:
            df = self._in_full_files(df)
        elif not grouped:
            tagged_df = df.withColumn("origin", F.spark_partition_id())
            df = tagged_df.repartitionByRange("tilegroup", *self.order, "origin")
        (
            df.select(self.schema.names)
            .withColumn("tilegroup", _padded_tilegroup())
            .sortWithinPartitions("tilegroup", *self.order)
            .write.options(
                **files.SORTED_WRITE_OPTIONS, maxRecordsPerFile=self.rows_per_file or 0
            )
            .parquet(self.root, mode="append", partitionBy="tilegroup")
        )

    def overwrite(
        self, df: DataFrame, selection: TilegroupSelection, *, grouped: bool = False
    ) -> None:
        """Overwrite the selected partitions with `df`, leaving other partitions untouched.

        All new partitions are staged before any are swapped in. Nothing is deleted: old partitions and leftovers
        from interrupted writes are moved to `_previous`, which readers ignore.
        """
        version = uuid4().hex
        staged = replace(self, root=f"{self.root}/_staged/{version}")
        staged.append(df, grouped=grouped)
        temp_paths = [
            path
            for path in [f"{self.root}/_temporary"]
            if files.exists(self.spark, path)
        ]
        for path in [*self._folders(selection), *temp_paths]:
            files.rename(
                self.spark,
                path,
                f"{self.root}/_previous/{version}{path.removeprefix(self.root)}",
            )
        for path in staged._folders(None):
            files.rename(self.spark, path, self.root + path.removeprefix(staged.root))

    def file_layout(self, segment_col: str = "segid") -> DataFrame:
        """Return content statistics, the file count, and the min and max rows per file for each tilegroup."""
        file_row_counts = (
            self.read()
            .groupBy("tilegroup", F.input_file_name())
            .agg(F.count("*").alias("rows"))
        )
        file_stats = file_row_counts.groupBy("tilegroup").agg(
            F.count("*").alias("files"),
            F.min("rows").alias("smallest_file"),
            F.max("rows").alias("largest_file"),
        )
        content_stats = (
            self.read()
            .groupBy("tilegroup")
            .agg(
                F.count("*").alias("stored_rows"),
                F.count_distinct(segment_col).alias("segments"),
                F.sum("binid").alias("bin_sum"),
            )
        )
        return content_stats.join(file_stats, "tilegroup")


@dataclass(frozen=True)
class Spread:
    """Distribution statistics: distinct tilegroups, read task count and number of (task, tilegroup) pairs."""

    tilegroups: list[int]
    tasks: int
    files_if_unshuffled: int

    @classmethod
    def of(cls, df: DataFrame) -> "Spread":
        """Compute the statistics eagerly in a single scan of the tilegroup column."""
        pair_counts = df.groupBy(
            F.spark_partition_id().alias("task"), "tilegroup"
        ).count()
        return cls(
            *pair_counts.agg(
                F.collect_set("tilegroup"), F.size(F.collect_set("task")), F.count("*")
            ).first()
        )

    def is_grouped(self) -> bool:
        """Return whether rows are clustered by tilegroup across enough tasks to write without a shuffle."""
        return self.tasks >= _MIN_WRITING_TASKS and self.files_if_unshuffled <= 2 * (
            self.tasks + len(self.tilegroups)
        )


@dataclass(frozen=True)
class FlatTable:
    """An unpartitioned Parquet dataset that stores the tilegroup as a regular column."""

    spark: SparkSession
    location: str
    schema: StructType

    @cached_property
    def _spread(self) -> Spread:
        return Spread.of(self.read())

    def tilegroups(self, selection: TilegroupSelection = None) -> list[int]:
        """Return the selected tilegroups that have rows, sorted."""
        return filter_tilegroups(self._spread.tilegroups, selection)

    def read(self, selection: TilegroupSelection = None) -> DataFrame:
        """Read the rows of the selected tilegroups."""
        files.limit_task_bytes(self.spark)
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.location)
            .where(is_selected(selection))
        )

    def is_grouped(self) -> bool:
        """Return whether rows are clustered by tilegroup across enough tasks to write without a shuffle."""
        return self._spread.is_grouped()


TilegroupTable = TilegroupFolders | FlatTable
