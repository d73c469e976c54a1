"""A DataFrame-backed Bloom filter for dropping non-matching rows before a join.

The filter is blocked (Putze, Sanders and Singler, 2007): a key sets a few bits of one 64-bit word. Words are built by
an aggregation and probed by a broadcast join, so nothing is collected and the probe stays in generated code.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bounceback.functions.text import quote_identifier
from bounceback.operators.skew import broadcast_limit

_BITS_PER_KEY = 4
# Up to this size, keys rarely share a word, so a shuffle would move about one row per key. Use a single task instead.
_MAX_UNSHUFFLED_KEYS = 50_000


def apply_bloom_filter(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return all rows whose integer key is in ``keys_df``, plus some false positives, without shuffling ``df``.

    The filter has at most ``spark.bounceback.broadcastRows`` words, regardless of the key count. With up to eight keys
    per word, the false positive rate is about 1 in 30. A saturated filter passes every row; there are never false
    negatives. ``keys_df`` is counted first, so it should be materialized.
    """
    if keys_df.count() <= _MAX_UNSHUFFLED_KEYS:
        keys_df = keys_df.coalesce(1)
    hash_sql = f"xxhash64(bigint({quote_identifier(key)}))"
    word_index = F.expr(f"pmod({hash_sql}, {max(broadcast_limit(df.sparkSession), 1)})")
    bloom_df = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(_bit_mask(hash_sql)).alias("_bits")
    )
    joined_df = df.withColumn("_word", word_index).join(F.broadcast(bloom_df), "_word")
    return joined_df.where(
        F.col("_bits").bitwiseAND(_bit_mask(hash_sql)) == _bit_mask(hash_sql)
    ).drop("_word", "_bits")


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose integer key may be in ``keys_df`` and those whose key definitely is not.

    Null is treated as a key, and rows with the same key go to the same output. The filter is a quarter the size of
    the one in ``apply_bloom_filter``: by default at most about 20 MB regardless of the key count, which is enough
    for four million keys.
    """
    hash_sql = f"xxhash64(bigint({quote_identifier(key)}))"
    word_index = F.expr(
        f"pmod({hash_sql}, {max(broadcast_limit(df.sparkSession) // 4, 1)})"
    )
    bloom_df = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(_bit_mask(hash_sql)).alias("_bits")
    )
    joined_df = df.join(F.broadcast(bloom_df), word_index == F.col("_word"), "left")
    might_contain = (
        F.col("_bits").bitwiseAND(_bit_mask(hash_sql)).eqNullSafe(_bit_mask(hash_sql))
    )
    return joined_df.where(might_contain).drop(*bloom_df.columns), joined_df.where(
        ~might_contain
    ).drop(*bloom_df.columns)


def _bit_mask(hash_sql: str) -> Column:
    """Build a key's bit mask, taking bit positions from successive 6-bit slices of the hash, high bits first."""
    bits = (
        f"shiftleft(1L, int(shiftright({hash_sql}, {58 - 6 * n}) & 63))"
        for n in range(_BITS_PER_KEY)
    )
    return F.expr(" | ".join(bits))
