"""A blocked Bloom filter stored as a table, built with an aggregation and probed with a join.

A key sets one bit in each of the eight 64-bit words of a single block, so a probe reads one row.
"""

import functools
import math
import operator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from tickloom.llm.columns import make_temp_column_name
from tickloom.operators.salting import salted_join
from tickloom.sources.table import materialize

BITS_PER_KEY = 12
BROADCAST_BLOCKS = 1 << 20

_WORDS_PER_BLOCK = 8


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A Bloom filter of `blocks` blocks. `table` stores the `block` index and `words` of each non-empty block."""

    table: DataFrame
    blocks: int

    @classmethod
    def of(
        cls, keys: DataFrame, bits_per_key: float = BITS_PER_KEY
    ) -> "BlockedBloomFilter":
        """Build a filter sized for the single column of `keys`. 12 bits per key gives about 0.5% false positives."""
        num_blocks = max(
            1, math.ceil(keys.count() * bits_per_key / (64 * _WORDS_PER_BLOCK))
        )
        hashed = keys.select(xxhash64(keys[0]).alias("hash"))
        words = array(
            *(bit_or(_bit_for_word(col("hash"), i)) for i in range(_WORDS_PER_BLOCK))
        )
        table = hashed.groupBy(pmod("hash", lit(num_blocks)).alias("block")).agg(
            words.alias("words")
        )
        return cls(materialize(table, "bloom_filter"), num_blocks)

    def probe(
        self,
        df: DataFrame,
        key: str,
        output_col: str,
        broadcast_blocks: int = BROADCAST_BLOCKS,
    ) -> DataFrame:
        """Add the boolean column `output_col`, which is false if `key` is null or definitely not in the filter.

        A filter of up to `broadcast_blocks` 64-byte blocks is broadcast. A larger one uses a salted join on the block
        index to handle skew from hot keys.
        """
        block_col, words_col = (
            make_temp_column_name(df, f"{output_col}_{column}")
            for column in self.table.columns
        )
        key_hash = xxhash64(key)
        table = self.table.toDF(block_col, words_col)
        with_block = df.withColumn(block_col, pmod(key_hash, lit(self.blocks)))
        if self.blocks <= broadcast_blocks:
            with_words = with_block.join(broadcast(table), block_col, "left")
        else:
            with_words = salted_join(with_block, table, [block_col], "left")
        bit_checks = (
            col(words_col)[i].bitwiseAND(_bit_for_word(key_hash, i)) != 0
            for i in range(_WORDS_PER_BLOCK)
        )
        might_contain = functools.reduce(
            operator.and_, bit_checks, col(key).isNotNull() & col(words_col).isNotNull()
        )
        return with_words.withColumn(output_col, might_contain).drop(
            block_col, words_col
        )


def _bit_for_word(key_hash: Column, word_index: int) -> Column:
    """Return a key's bit mask for one word, using six bits of a second hash that is independent of the block."""
    bit_index = shiftrightunsigned(xxhash64(key_hash), 6 * word_index).bitwiseAND(63)
    return call_function("shiftleft", lit(1).cast("bigint"), bit_index.cast("int"))
