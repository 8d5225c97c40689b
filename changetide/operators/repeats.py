"""Duplicate key detection, so that only candidate duplicates are shuffled for comparison."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, call_function, col, lit, shiftright

from changetide.storage.scratch import materialize

# Maximum number of 64-bit words in the broadcast bitset, regardless of the number of duplicate keys.
FILTER_WORDS = 2**19


class RepeatedKeys:
    """A bitset of duplicated ``key_hash`` values. Building it shuffles only the 8-byte hashes.

    There are no false negatives. A unique key may collide with a duplicate key, which only costs an
    extra comparison. ``rows`` is read more than once, so it should be materialized or cached. Set
    ``known`` if its keys are known to have duplicates elsewhere; all are then added without counting.
    """

    def __init__(self, rows: DataFrame, key_hash: Column, known: bool = False):
        hashes = rows.select(key_hash.alias("hash"))
        duplicates = (
            hashes if known else hashes.groupBy("hash").count().filter(col("count") > 1)
        )
        bitset = duplicates.groupBy(_word(col("hash")).alias("_word")).agg(
            bit_or(_bit_mask(col("hash"))).alias("_bits")
        )
        self._words = materialize(bitset, "repeated-keys")
        self._is_set = (_word(key_hash) == col("_word")) & (
            _bit_mask(key_hash).bitwiseAND(col("_bits")) != 0
        )

    def contested(self, rows: DataFrame) -> DataFrame:
        """Return rows whose key may be duplicated. Rows with the same key are all included or all excluded."""
        return rows.join(broadcast(self._words), self._is_set, "left_semi")

    def single(self, rows: DataFrame) -> DataFrame:
        """Return rows that are not candidate duplicates, the complement of ``contested``."""
        return rows.join(broadcast(self._words), self._is_set, "left_anti")


def _word(key_hash: Column) -> Column:
    return shiftright(key_hash, 6).bitwiseAND(FILTER_WORDS - 1)


def _bit_mask(key_hash: Column) -> Column:
    return call_function(
        "shiftleft", lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
    )
