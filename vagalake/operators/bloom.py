"""A Bloom filter on one table's keys, used to avoid shuffling the non-matching rows of another table.

This is a split-block filter (Putze, Sanders and Singler, 2007) stored as a table: each key hashes to one block, a row
of eight 64-bit words, and to one bit in each word. It is built with an aggregation and probed with a broadcast join,
both of which run in generated code.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vagalake.session import materialize

WORDS_PER_BLOCK = 8
BLOCK_BITS = 64 * WORDS_PER_BLOCK
# Target and minimum bits per key, giving false positive rates of about 1 in 1,000 and 1 in 3 respectively.
BITS_PER_KEY, LEAST_BITS_PER_KEY = 16, 4
# Maximum filter size to broadcast: 64 MiB of bits, enough for up to 134 million keys.
MAX_BLOCKS = 2**20


@dataclass(frozen=True)
class KeyFilter:
    """A Bloom filter on a batch's ``keys``, stored as at most ``size`` ``blocks``. Null is a valid key.

    ``blocks`` is None if the batch has too many keys for a selective filter, in which case every row passes.
    """

    keys: StructType
    size: int
    blocks: DataFrame | None

    @classmethod
    def of(cls, batch: DataFrame, keys: Sequence[str]) -> KeyFilter:
        """Build and materialize a filter sized from the batch's approximate distinct key count."""
        hashes = batch.select(F.xxhash64(*keys).alias("_hash"))
        schema = batch.select(*keys).schema
        key_count = hashes.agg(F.approx_count_distinct("_hash")).first()[0]
        if key_count * LEAST_BITS_PER_KEY > MAX_BLOCKS * BLOCK_BITS:
            return cls(schema, 0, None)
        size = min(math.ceil(key_count * BITS_PER_KEY / BLOCK_BITS) + 1, MAX_BLOCKS)
        block, masks = _place(F.col("_hash"), size)
        words = (
            F.bit_or(mask).alias(f"_word_{word}") for word, mask in enumerate(masks)
        )
        return cls(
            schema, size, materialize(hashes.groupBy(block.alias("_block")).agg(*words))
        )

    @property
    def is_overfull(self) -> bool:
        """Whether the filter has too few bits per key, which raises its false positive rate."""
        return self.blocks is None or self.size == MAX_BLOCKS

    def passing(self, rows: DataFrame) -> DataFrame:
        """Return all rows whose keys are in the batch, plus any false positives."""
        return rows if self.blocks is None else self._tested(rows, "left_semi")

    def rejected(self, rows: DataFrame) -> DataFrame:
        """Return the rows that fail the filter. Their keys are definitely not in the batch."""
        return rows.limit(0) if self.blocks is None else self._tested(rows, "left_anti")

    def _tested(self, rows: DataFrame, how: str) -> DataFrame:
        # Cast to the batch's types, as equal numbers of different widths hash differently. Overflowing values can't match.
        block, masks = _place(
            F.xxhash64(*(F.col(key.name).try_cast(key.dataType) for key in self.keys)),
            self.size,
        )
        bit_checks = [
            F.col(f"_word_{word}").bitwiseAND(mask) != 0
            for word, mask in enumerate(masks)
        ]
        return rows.join(
            F.broadcast(self.blocks), [block == F.col("_block"), *bit_checks], how
        )


def _place(key_hash: Column, size: int) -> tuple[Column, list[Column]]:
    """Return a key's block index and its bit mask for each word."""
    bit_offsets = (
        F.shiftright(F.xxhash64(key_hash), 6 * word).bitwiseAND(63).cast("int")
        for word in range(WORDS_PER_BLOCK)
    )
    one = F.lit(1).cast("long")
    return F.pmod(key_hash, F.lit(size)), [
        F.call_function("shiftleft", one, offset) for offset in bit_offsets
    ]
