"""Bloom filters that keep non-matching rows out of a shuffle, for any join type."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Size limit for the inline filter. Millions of keys only increase its false positive rate.
MAX_FILTER_BYTES = 1 << 20

_BYTES_PER_KEY = 4

# Leave the high bit unused so each byte is valid ASCII, which SQL can convert to an integer.
_BITS_PER_BYTE = 7

# Size limit for the broadcast filter, in 64-bit words.
MAX_FILTER_WORDS = 1 << 21

_KEYS_PER_WORD = 5


def bloom_might_contain(keys: DataFrame) -> Column:
    """Build a Bloom filter predicate for membership in ``keys``, matching columns by name.

    False positives are possible, but false negatives are not. Matching is null-safe. ``keys`` is
    read twice, and its columns must have the same types as the columns being tested.
    """
    num_bytes = min(_BYTES_PER_KEY * keys.count() + 1024, MAX_FILTER_BYTES)
    key_hash = F.xxhash64(*keys.columns)
    byte_index = F.pmod(key_hash, F.lit(num_bytes)).cast("int")
    bit_masks = F.lit([1 << bit for bit in range(_BITS_PER_BYTE)])
    first_bit, second_bit = (
        F.shiftrightunsigned(key_hash, shift).cast("int") % _BITS_PER_BYTE
        for shift in (40, 52)
    )
    mask = bit_masks[first_bit].bitwiseOR(bit_masks[second_bit])

    bitmap = bytearray(num_bytes)
    for position, value in keys.groupBy(byte_index).agg(F.bit_or(mask)).collect():
        bitmap[position] = value
    stored_byte = F.ascii(
        F.substring(F.lit(bitmap), byte_index + 1, F.lit(1)).cast("string")
    )
    return stored_byte.bitwiseAND(mask) == mask


def flag_possible_matches(df: DataFrame, keys: DataFrame, name: str) -> DataFrame:
    """Add a boolean column ``name`` with the same semantics as ``bloom_might_contain(keys)``.

    The filter is a broadcast table of bounded size rather than a literal in the query plan. This
    costs a join but stays selective up to ten million keys, where the inline filter passes nearly
    every row.
    """
    num_words = min(keys.count() // _KEYS_PER_WORD + 128, MAX_FILTER_WORDS)
    key_hash = F.xxhash64(*keys.columns).alias("_code")
    word_index = F.pmod("_code", F.lit(num_words))
    bit_positions = (
        F.shiftrightunsigned("_code", shift).cast("int") % 64
        for shift in (40, 46, 52, 58)
    )
    bit_masks = (
        F.call_function("shiftleft", F.lit(1).cast("long"), bit)
        for bit in bit_positions
    )
    mask = reduce(lambda acc, bit_mask: acc.bitwiseOR(bit_mask), bit_masks)

    bitmap = (
        keys.select(key_hash)
        .groupBy(word_index.alias("_word"))
        .agg(F.bit_or(mask).alias("_bits"))
    )
    return (
        df.select("*", key_hash)
        .join(F.broadcast(bitmap), word_index == F.col("_word"), "left")
        .withColumn(name, F.col("_bits").bitwiseAND(mask).eqNullSafe(mask))
        .drop("_code", "_word", "_bits")
    )
