"""A Bloom filter in built-in expressions, which keeps rows that cannot match out of a join's shuffle."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from speedmend.workspace import materialize

_BITS_PER_KEY = 16
_WORDS_PER_BLOCK = 128
_MAX_BLOCKS = 1 << 17


class KeyFilter:
    """Tells the rows that may have one of the `keys` from those that surely have none.

    It is broadcast and takes two bytes per key, but never more than 128 MB. About 2% of the other keys pass as well,
    and more than that beyond 67 million keys.
    """

    def __init__(self, keys: DataFrame) -> None:
        blocks = math.ceil(keys.count() * _BITS_PER_KEY / (64 * _WORDS_PER_BLOCK))
        hashed = F.xxhash64(
            *[F.col(key.name).try_cast(key.dataType) for key in keys.schema]
        )
        word = F.shiftrightunsigned(hashed, 12) % (
            min(max(blocks, 1), _MAX_BLOCKS) * _WORDS_PER_BLOCK
        )
        self._block = F.floor(word / _WORDS_PER_BLOCK)
        self._place = (word % _WORDS_PER_BLOCK).cast("int")
        self._bits = _bit(hashed).bitwiseOR(_bit(F.shiftrightunsigned(hashed, 6)))

        words = keys.groupBy(
            self._block.alias("filter_block"), self._place.alias("place")
        )
        sparse = words.agg(F.bit_or(self._bits).alias("bits")).groupBy("filter_block")
        mapped = sparse.agg(
            F.map_from_entries(F.collect_list(F.struct("place", "bits"))).alias("words")
        )
        dense = F.expr(
            f"transform(sequence(0, {_WORDS_PER_BLOCK - 1}), place -> coalesce(words[place], 0))"
        )
        self._blocks = materialize(
            mapped.select("filter_block", dense.alias("filter_words"))
        )

    def _where(self, rows: DataFrame, passes: bool) -> DataFrame:
        blocks = F.broadcast(self._blocks)
        is_set = (
            F.get(blocks.filter_words, self._place).bitwiseAND(self._bits) == self._bits
        )
        return rows.join(
            blocks,
            (self._block == blocks.filter_block) & is_set,
            "left_semi" if passes else "left_anti",
        )

    def passing(self, rows: DataFrame) -> DataFrame:
        """The rows that have one of the keys, and a few others."""
        return self._where(rows, passes=True)

    def failing(self, rows: DataFrame) -> DataFrame:
        """All rows but the `passing` ones."""
        return self._where(rows, passes=False)


def _bit(number: Column) -> Column:
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), number.bitwiseAND(63).cast("int")
    )
