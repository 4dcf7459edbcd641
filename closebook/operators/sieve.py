"""Bloom filtering to reduce shuffle size when there are too many join keys to broadcast."""

import math
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, lit, pmod, xxhash64

from closebook.operators import joins
from closebook.session import checkpoint_rows

_WORDS = [f"_word_{i}" for i in range(8)]
_SHORT_ROWS_PER_BLOCK = 4

# These give false positive rates of a few in 10,000 and about 50%, respectively.
_KEYS_PER_BLOCK = 24
_MAX_KEYS_PER_BLOCK = 160


class BloomFilter:
    """A split-block Bloom filter on the ``keys`` of ``build_df``, which has at most ``count`` rows.

    It has no false negatives but allows false positives, so an exact join must follow. Key columns
    must have the same types on both sides, since they are hashed.

    Each key sets one bit in each word of one block. The blocks form a broadcast table, capped at
    the broadcast limit. If the keys would saturate the filter, every row is a candidate.
    """

    def __init__(self, build_df: DataFrame, keys: Sequence[str], count: int):
        max_blocks = joins.BROADCAST_ROW_LIMIT // _SHORT_ROWS_PER_BLOCK
        num_blocks = min(math.ceil(count / _KEYS_PER_BLOCK), max_blocks)
        digest = xxhash64(*keys)
        self._place = {
            "_digest": digest,
            "_block": pmod(xxhash64(digest), lit(num_blocks)),
        }
        self._bits = {
            word: expr(f"shiftleft(1L, int(shiftright(_digest, {6 * i}) & 63))")
            for i, word in enumerate(_WORDS)
        }
        self._blocks = None
        if 0 < count <= num_blocks * _MAX_KEYS_PER_BLOCK:
            # Shuffle the raw digests: they are smaller than a task's partially aggregated blocks.
            digests = (
                build_df.withColumns(self._place)
                .select(*self._place)
                .repartition("_block")
            )
            words = (bit_or(mask).alias(word) for word, mask in self._bits.items())
            self._blocks = checkpoint_rows(digests.groupBy("_block").agg(*words))

    def candidates(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the filter."""
        return self._sifted(df, passes=True)

    def others(self, df: DataFrame) -> DataFrame:
        """Return the non-candidate rows, whose keys are definitely not in the filter."""
        return self._sifted(df, passes=False)

    def _sifted(self, df: DataFrame, passes: bool) -> DataFrame:
        if self._blocks is None:
            return df.filter(lit(passes))
        bit_checks = (
            col(word).bitwiseAND(mask) != 0 for word, mask in self._bits.items()
        )
        return (
            df.withColumns(self._place)
            .join(broadcast(self._blocks), "_block", "left")
            .filter(reduce(operator.and_, bit_checks).eqNullSafe(True) == passes)
            .select(*df.columns)
        )


def bloom_semi_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], count: int
) -> DataFrame:
    """Left semi join, Bloom filtering first if the ``count`` rows of ``right`` can't be broadcast."""
    if count > joins.BROADCAST_ROW_LIMIT:
        left = BloomFilter(right, keys, count).candidates(left)
    return left.join(joins.broadcast_if_small(right, count), list(keys), "left_semi")
