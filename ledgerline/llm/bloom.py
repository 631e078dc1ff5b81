"""A blocked Bloom filter built and asked with Spark expressions only."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits set for each key, keys for each block, and the largest filter: 2**16 blocks are 512 KB.
#: More keys than that make the filter pass more rows to the exact join that must follow it.
BITS, KEYS_A_BLOCK, MOST_BLOCKS = 4, 4, 1 << 16


def _mask(key: Column) -> Column:
    bits = F.xxhash64(F.lit("bits"), key)
    mask = F.lit(0).cast("long")
    for i in range(BITS):
        position = F.shiftrightunsigned(bits, 6 * i).bitwiseAND(F.lit(63))
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), position.cast("int")))
    return mask


class BloomFilter:
    """Blocks of 64 bits; a key sets all of its bits within one of them."""

    def __init__(self, keys: DataFrame, column: str):
        listed = keys.select(F.col(column).alias("key")).distinct()
        size = 1
        while size < min(listed.count() / KEYS_A_BLOCK, MOST_BLOCKS):
            size *= 2
        self.size, words = size, [0] * size
        block = F.pmod(F.xxhash64("key"), F.lit(size)).cast("int")
        for row in listed.groupBy(block.alias("block")).agg(F.bit_or(_mask(F.col("key"))).alias("word")).collect():
            words[row.block] = row.word
        # One constant for the optimizer to fold, however many blocks there are.
        self.words = F.from_json(F.lit(json.dumps(words)), "array<bigint>")

    def may_hold(self, key: Column) -> Column:
        word = F.get(self.words, F.pmod(F.xxhash64(key), F.lit(self.size)).cast("int"))
        mask = _mask(key)
        return word.bitwiseAND(mask) == mask
