"""Pack each segment's rows into a single row of arrays to reduce shuffle size.

Every shuffled row repeats its keys and pads each value to eight bytes. One array per column avoids both costs and
compresses better. Supports numeric, boolean and string columns, and assumes a bounded number of rows per segment.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from speedmend.keys import SEGMENT

_ROWS_PER_TASK = 1_000_000
_LOW_BYTE = "_low_byte"


def estimate_num_partitions(spark: SparkSession, rows: int) -> int:
    """Estimate the partitions needed to sort or group `rows` rows in memory, regardless of their shuffle size."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(rows / _ROWS_PER_TASK))


def _parts(field: StructField) -> dict[str, str]:
    """Return the SQL expressions to collect for a column. Integers vary mostly in the low byte, so it is split off."""
    sql_type = field.dataType.simpleString()
    value = f"coalesce(`{field.name}`, CAST(0 AS {sql_type}))"
    if isinstance(field.dataType, IntegerType | LongType):
        return {
            field.name: f"{value} & -256",
            field.name + _LOW_BYTE: f"tinyint(({value} & 255) - 128)",
        }
    return {field.name: value}


def pack_segments(rows: DataFrame) -> DataFrame:
    """Return one row per segment, with the non-key columns collected into arrays in the `packed` struct.

    `collect_list` drops nulls, so they are encoded as zeros and tracked in the `nulls` bitmask, one bit per column.
    """
    fields = [field for field in rows.schema if field.name not in SEGMENT]
    parts = {
        "nulls": " + ".join(
            f"IF(`{field.name}` IS NULL, {1 << bit}, 0)"
            for bit, field in enumerate(fields)
        )
    }
    for field in fields:
        parts |= _parts(field)
    arrays = [
        F.expr(f"collect_list({part}) AS `{name}`") for name, part in parts.items()
    ]
    return rows.groupBy(SEGMENT).agg(F.struct(*arrays).alias("packed"))


def _unpacked_columns(
    schema: StructType, part: Callable[[str], str]
) -> dict[str, Column]:
    """Build expressions that decode the packed columns. `part` maps an array name to the SQL for one element."""
    columns = {}
    for bit, name in enumerate(
        name for name in schema.names[1:] if not name.endswith(_LOW_BYTE)
    ):
        value = (
            f"{part(name)} | ({part(name + _LOW_BYTE)} + 128)"
            if name + _LOW_BYTE in schema.names
            else part(name)
        )
        columns[name] = F.expr(f"IF({part('nulls')} & {1 << bit} = 0, {value}, NULL)")
    return columns


def unpack_segments(packed_df: DataFrame) -> DataFrame:
    """Invert `pack_segments`, keeping any segment-level columns added after packing."""
    packed_schema = packed_df.schema["packed"].dataType
    other_cols = packed_df.drop("packed").columns
    zipped = F.arrays_zip(*[F.col("packed")[name] for name in packed_schema.names])
    exploded_df = packed_df.select(
        *other_cols, F.inline(zipped).alias(*packed_schema.names)
    )
    return exploded_df.select(
        *other_cols,
        *[
            value.alias(name)
            for name, value in _unpacked_columns(packed_schema, "`{}`".format).items()
        ],
    )


def repartition_by_segment(rows: DataFrame) -> DataFrame:
    """Co-locate each segment's rows in one partition. Worthwhile when the input is already clustered by segment."""
    return unpack_segments(pack_segments(rows))


def index_bins(rows: DataFrame) -> DataFrame:
    """Return one row per segment, with an `indexed` column that `match_bins` uses to look up rows by bin."""
    is_bin_start = (
        "i = 0 OR NOT (get(in_order, i).binid <=> get(in_order, i - 1).binid)"
    )
    bin_index = F.struct(
        F.col("packed"),
        F.col("in_order.place").alias("places"),
        F.array_distinct("in_order.binid").alias("bins"),
        F.expr(f"filter(sequence(0, size(in_order)), i -> {is_bin_start})").alias(
            "starts"
        ),
    )
    return (
        pack_segments(rows.where("binid IS NOT NULL"))
        .withColumn(
            "binid",
            F.expr(
                f"zip_with(packed.binid, packed.binid{_LOW_BYTE}, (high, low) -> high | (low + 128))"
            ),
        )
        .withColumn("place", F.sequence(F.lit(0), F.size("packed.binid") - 1))
        .withColumn("in_order", F.sort_array(F.arrays_zip("binid", "place")))
        .select(*SEGMENT, bin_index.alias("indexed"))
    )


def match_bins(rows: DataFrame, how: str = "inner") -> DataFrame:
    """Inner or left join each row on `binid` to the packed rows in its `indexed` column."""
    matched_cols = _unpacked_columns(
        rows.schema["indexed"].dataType["packed"].dataType,
        "indexed.packed.`{}`[place]".format,
    )
    del matched_cols["binid"]
    start = "indexed.starts[found - 1]"
    end = "indexed.starts[found]"
    positions = F.expr(
        f"IF(found > 0, slice(indexed.places, {start} + 1, {end} - {start}), NULL)"
    )
    return (
        rows.withColumn("found", F.expr("int(array_position(indexed.bins, binid))"))
        .withColumn(
            "place", {"inner": F.explode, "left": F.explode_outer}[how](positions)
        )
        .withColumns(matched_cols)
        .drop("indexed", "found", "place")
    )


def join_bins(
    rows: DataFrame,
    right_df: DataFrame,
    how: str = "inner",
    num_partitions: int | None = None,
) -> DataFrame:
    """Inner or left join on segment and bin, packing the right side before the shuffle.

    The result is partitioned by segment, so input already partitioned that way and later windows need no shuffle.
    """
    indexed_df = index_bins(right_df)
    if num_partitions is not None:
        rows = rows.repartition(num_partitions, *SEGMENT)
        indexed_df = indexed_df.repartition(num_partitions, *SEGMENT)
    return match_bins(rows.join(indexed_df.hint("merge"), SEGMENT, how), how)
