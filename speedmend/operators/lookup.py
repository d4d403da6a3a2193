"""Join large tables to much smaller lookup tables whose size still grows with the road network."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from speedmend.operators.key_filter import KeyFilter
from speedmend.operators.skew import salted_join
from speedmend.workspace import materialize

BROADCAST_CONFIG_KEY = "spark.speedmend.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 50 * 1024**2

_FIELD_BYTES = 8
_ROW_OVERHEAD_BYTES = 16


def _size_in_bytes_sql(expr: str, dtype: DataType) -> str:
    """Build a SQL expression that estimates a value's in-memory size in bytes."""
    if isinstance(dtype, StringType | BinaryType):
        return f"{_FIELD_BYTES} + coalesce(octet_length({expr}), 0)"
    if isinstance(dtype, ArrayType):
        elements = f"aggregate({expr}, 0L, (total, item) -> total + {_size_in_bytes_sql('item', dtype.elementType)})"
        return f"{_FIELD_BYTES} + coalesce({elements}, 0)"
    if isinstance(dtype, StructType | MapType):
        raise TypeError(
            f"a lookup cannot measure {expr}, which is a {dtype.typeName()}"
        )
    return str(_FIELD_BYTES)


def _fits_broadcast(df: DataFrame) -> bool:
    """Eagerly check whether the estimated in-memory size is within the session's `BROADCAST_CONFIG_KEY` limit."""
    row_size_sql = " + ".join(
        _size_in_bytes_sql(f"`{field.name}`", field.dataType) for field in df.schema
    )
    size_bytes = (
        df.selectExpr(f"sum({_ROW_OVERHEAD_BYTES} + {row_size_sql})").first()[0] or 0
    )
    return size_bytes <= int(
        df.sparkSession.conf.get(BROADCAST_CONFIG_KEY, str(DEFAULT_BROADCAST_BYTES))
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if `df` is small enough. Intended for tables that do not grow with the network."""
    return F.broadcast(df) if _fits_broadcast(df) else df


@dataclass(frozen=True)
class Lookup:
    """The smaller side of joins on `keys`, computed once and sized up front.

    It is broadcast if its in-memory size is within the `BROADCAST_CONFIG_KEY` limit, and shuffled otherwise.
    Without this check, Spark only learns the size after it has shuffled the large side.
    """

    rows: DataFrame
    keys: list[str]
    fits_broadcast: bool

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> "Lookup":
        """Create a lookup by eagerly materializing `df` and estimating its size."""
        return cls.of_kept(materialize(df), keys)

    @classmethod
    def of_kept(cls, df: DataFrame, keys: Sequence[str]) -> "Lookup":
        """Create a lookup from a DataFrame that is cheap to rescan, such as a persisted one, and estimate its size."""
        return cls(df, list(keys), _fits_broadcast(df))

    def select(self, *columns: str) -> "Lookup":
        """Return a lookup with only the join keys and the given columns."""
        return replace(self, rows=self.rows.select(*self.keys, *columns))

    def where(self, condition: Column | str) -> "Lookup":
        """Return a lookup filtered by `condition`."""
        return replace(self, rows=self.rows.where(condition))

    def join(self, facts: DataFrame, how: str = "inner") -> DataFrame:
        """Join facts that have a bounded number of rows per key, such as the bins of a profile."""
        lookup_df = (
            F.broadcast(self.rows) if self.fits_broadcast else self.rows.hint("merge")
        )
        return facts.join(lookup_df, self.keys, how)

    def join_skewed(
        self, facts: DataFrame, how: str = "inner", loads: DataFrame | None = None
    ) -> DataFrame:
        """Join facts whose keys may be skewed, such as observations. See `salted_join` for `loads`."""
        return (
            self.join(facts, how)
            if self.fits_broadcast
            else salted_join(facts, self.rows, self.keys, how, loads)
        )

    @cached_property
    def key_filter(self) -> KeyFilter:
        """A Bloom filter on the join keys that can be broadcast regardless of the number of keys."""
        return KeyFilter(self.rows.select(self.keys))

    def narrow(self, facts: DataFrame) -> DataFrame:
        """Filter facts to matching keys without a shuffle. The result may include false positives."""
        return (
            self.select().join(facts, "left_semi")
            if self.fits_broadcast
            else self.key_filter.passing(facts)
        )

    def join_few(
        self, facts: DataFrame, how: str = "inner", *, skewed: bool = False
    ) -> DataFrame:
        """Run an inner, left or left semi join where few facts match. Definite non-matches are never shuffled."""
        if self.fits_broadcast:
            return self.join(facts, how)
        joined = (self.join_skewed if skewed else self.join)(
            self.key_filter.passing(facts), how
        )
        return (
            joined.unionByName(self.key_filter.failing(facts), allowMissingColumns=True)
            if how == "left"
            else joined
        )
