"""Streaming file sources that read Parquet files from landing directories."""

from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from speedmend.functions.clock import delivery_delay
from speedmend.functions.speeds import null_as_false
from speedmend.sources import files
from speedmend.sources.tables import with_segid

MAX_DELAY_DAYS = 7


@dataclass(frozen=True)
class Inbox:
    """A landing directory with a declared schema. `max_batch_bytes` splits a backlog into micro-batches."""

    spark: SparkSession
    folder: str
    schema: StructType
    max_batch_bytes: int | None = None

    def stream(self) -> DataFrame:
        """Stream incoming files from the directory and its subdirectories. The directory must exist."""
        reader = self.spark.readStream.schema(self.schema).option(
            "recursiveFileLookup", True
        )
        if self.max_batch_bytes is not None:
            reader = reader.option("maxBytesPerTrigger", self.max_batch_bytes)
        return with_segid(reader.parquet(self.folder))

    def stage(self, df: DataFrame) -> str:
        """Write `df` to a staging subdirectory hidden from streams and return the delivery ID."""
        delivery_id = uuid4().hex
        df.select(self.schema.names).write.options(
            **files.SPLITTABLE_WRITE_OPTIONS
        ).parquet(f"{self.folder}/_{delivery_id}")
        return delivery_id

    def release(self, delivery_id: str) -> None:
        """Publish all files of a staged delivery with a single directory rename."""
        files.rename(
            self.spark, f"{self.folder}/_{delivery_id}", f"{self.folder}/{delivery_id}"
        )

    def deliver(self, df: DataFrame) -> None:
        """Stage `df` and publish it to the landing directory."""
        self.release(self.stage(df))


def is_on_time() -> Column:
    """Return whether an observation was delivered on its UTC date or up to a week later. Never null."""
    return null_as_false(delivery_delay().between(0, MAX_DELAY_DAYS))
