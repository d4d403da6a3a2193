"""Content fingerprints for change detection."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def fingerprint(*columns: str) -> Column:
    """Aggregate rows into a short, order-independent checksum of their values and count."""
    # xxhash64 skips nulls, so include a null indicator for each column.
    row_hash = F.xxhash64(*columns, *[F.isnull(column) for column in columns])
    return F.concat_ws(
        ":", F.count("*"), F.sum(F.shiftright(row_hash, 40)), F.bit_xor(row_hash)
    )
