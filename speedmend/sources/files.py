"""Directory listing and small-file I/O for any Hadoop-compatible file system."""

from uuid import uuid4

from pyspark.sql import SparkSession

# Parquet write options. Rows compress to a few bytes each, so a default-sized row group would
# assign tens of millions of rows to a single read task.
SPLITTABLE_WRITE_OPTIONS = {"parquet.block.row.count.limit": 500_000}
# In sorted data, bin sequences repeat across segments. Use zstd because the default codec misses these repeats.
SORTED_WRITE_OPTIONS = SPLITTABLE_WRITE_OPTIONS | {"compression": "zstd"}

_TASK_BYTE_LIMITS = {
    "spark.sql.files.maxPartitionBytes": 8 * 1024**2,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 * 1024**2,
}


def limit_task_bytes(spark: SparkSession) -> None:
    """Set the partition size to 8 MB for file scans and 16 MB for shuffles, unless already configured.

    With Spark's defaults, a task gets tens of millions of rows and spills them to disk when sorting or aggregating.
    """
    for key, limit in _TASK_BYTE_LIMITS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, limit)


def _open(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, path = _open(spark, directory)
    if not fs.exists(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at `location`."""
    fs, path = _open(spark, location)
    return fs.exists(path)


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small text file into a string."""
    fs, path = _open(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def rename(spark: SparkSession, source: str, destination: str) -> None:
    """Rename a fully written file or directory. The destination must not already exist."""
    fs, path = _open(spark, destination)
    if fs.exists(path):
        raise FileExistsError(f"{destination} was created by another writer")
    fs.mkdirs(path.getParent())
    if not fs.rename(_open(spark, source)[1], path):
        raise OSError(f"{source} could not be renamed to {destination}")


def create_text_file(spark: SparkSession, directory: str, name: str, text: str) -> None:
    """Atomically create a small text file. An existing file is never overwritten."""
    temp_location = f"{directory}/_draft-{uuid4().hex}"
    fs, path = _open(spark, temp_location)
    stream = fs.create(path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    rename(spark, temp_location, f"{directory}/{name}")
