"""Deterministic, hash-based pseudo-random values that are unaffected by row order or retries."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_HASH = "xxhash64"

# The hash function Spark uses to assign keys to shuffle and streaming state partitions.
SHUFFLE_HASH = "hash"


def hash_to_fraction(*cols: Column | str) -> Column:
    """Hash the columns to a uniformly distributed value in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*cols), 12) + 0.5) / 2.0**52


def hash_to_bucket(
    num_buckets: Column | int, *cols: Column | str, by: str = DEFAULT_HASH
) -> Column:
    """Hash the columns uniformly into ``[0, num_buckets)`` using the SQL hash function ``by``."""
    return F.pmod(F.call_function(by, *cols), F.lit(num_buckets)).cast("int")
