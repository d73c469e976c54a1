"""Deduplicate wide tables that have few duplicate keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bounceback.functions.text import quote_identifier
from bounceback.operators.bloom import split_by_bloom_filter
from bounceback.operators.skew import fits_broadcast
from bounceback.sources.storage import staged


def deduplicate_stored_rows(df: DataFrame, key: str) -> DataFrame:
    """Drop exact duplicates from a materialized DataFrame, returning a result suited to repeated reads.

    Keys may be null, and rows with the same key may differ. Rows with a unique key are read in place. Only the rest
    are shuffled and materialized, unless there are too many duplicate keys to broadcast.
    """
    hashed_df = df.withColumn("_hash", F.xxhash64(key))
    duplicate_hashes = staged(
        hashed_df.groupBy("_hash").count().where("count > 1").select("_hash"),
        "repeated",
    )
    if not fits_broadcast(df.sparkSession, duplicate_hashes.count()):
        return staged(df.distinct(), "distinct")
    unique_df, candidates_df = (
        hashed_df.join(F.broadcast(duplicate_hashes), "_hash", how).drop("_hash")
        for how in ("anti", "semi")
    )
    return unique_df.union(staged(candidates_df.distinct(), "distinct"))


def deduplicate_with_key_counts(
    df: DataFrame, key: str, key_counts: DataFrame
) -> DataFrame:
    """Compute ``df.distinct()`` for a single consumer, avoiding a shuffle of rows whose integer key is unique.

    ``key_counts`` holds the materialized row ``count`` per key, or per key and additional columns. The input is
    scanned twice, and only a Bloom filter of bounded size is broadcast. Keys may be null, and rows with the same
    key may differ.
    """
    if has_mostly_duplicate_keys(key_counts):
        return df.distinct()
    candidates_df, unique_df = split_duplicate_candidates(df, key, key_counts)
    return unique_df.union(candidates_df.distinct())


def has_mostly_duplicate_keys(key_counts: DataFrame) -> bool:
    """Return whether most rows have a duplicate key, in which case the rest do not justify a separate scan."""
    [mostly_duplicates] = key_counts.selectExpr(
        "sum(count) > 2 * count_if(count = 1)"
    ).first()
    return bool(mostly_duplicates)


def split_duplicate_candidates(
    df: DataFrame, key: str, key_counts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into duplicate candidates and unique rows, normalizing the latter as ``distinct`` would.

    Candidates are all rows whose key has any ``count`` above 1, plus Bloom filter false positives.
    """
    candidates_df, unique_df = split_by_bloom_filter(
        df, key_counts.where("count > 1"), key
    )
    # Adding 0 normalizes -0.0 to 0.0, matching ``distinct``.
    normalized_floats = {
        name: F.expr(f"{quote_identifier(name)} + 0F")
        for name, dtype in df.dtypes
        if dtype in ("float", "double")
    }
    return candidates_df, unique_df.withColumns(normalized_floats)
