"""Sharding by weighted rendezvous hashing.

Each record gets one score per shard, from the hash of its key and the shard number, and is assigned to the
highest-scoring shard. Scores are independent across shards, so adding a shard only moves records into it, removing
one only moves its own records, and each shard's expected share of records is proportional to its weight.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bounceback.llm.frames import IsolatedFrame, quoted_col
from bounceback.operators.ordered import add_row_numbers
from bounceback.sources.storage import publish

_FRACTION_BITS = 52


def shard_for_key(key: Column, weights: Sequence[float]) -> Column:
    """Return the shard number for a key. ``weights[n]`` is the weight of shard ``n``; 0 disables that shard.

    Keys are hashed as strings, so widening their type does not change assignments. Null is treated as a regular key.
    """
    if not any(weights) or min(weights) < 0:
        raise ValueError("shard weights must not be negative, and one must be positive")
    shards = F.array(
        *(
            F.struct(
                F.lit(shard_id).alias("number"), F.lit(float(weight)).alias("weight")
            )
            for shard_id, weight in enumerate(weights)
            if weight
        )
    )

    def score_shard(shard: Column) -> Column:
        bits = F.shiftrightunsigned(
            F.xxhash64(key.cast("string"), shard["number"]), 64 - _FRACTION_BITS
        )
        uniform = (bits + 0.5) / float(1 << _FRACTION_BITS)
        return F.struct(
            (F.log(uniform) / shard["weight"]).alias("score"),
            shard["number"].alias("number"),
        )

    return F.array_max(F.transform(shards, score_shard))["number"]


def assign_shards(
    df: DataFrame, weights: Sequence[float], key: str = "doc_id"
) -> DataFrame:
    """Add the columns ``shard`` and ``slot``, the row's contiguous zero-based index within its shard.

    Slots are ordered by key hash, which shuffles each shard deterministically. Rows with the same key, including
    null, share a shard and get adjacent slots in unspecified order. Rows are numbered per range partition, so
    neither a shard nor a hot key has to fit in one task. The input is materialized in the process: pass a
    manifest of the records here, and use ``write_shards`` for their texts.
    """
    key_col = quoted_col(key)
    isolated = IsolatedFrame(
        df,
        shard=shard_for_key(key_col, weights),
        order=_order(key_col),
        tie=F.monotonically_increasing_id(),
    )
    numbered = add_row_numbers(isolated.rows, [], ["shard", "order", "tie"], "place")
    # Safe to broadcast: at most one row per shard.
    shard_offsets = F.broadcast(
        numbered.groupBy("shard").agg(F.min("place").alias("start"))
    )
    with_slots = numbered.join(shard_offsets, "shard").withColumn(
        "slot", F.col("place") - F.col("start")
    )
    return isolated.result(with_slots, "shard", "slot")


def write_shards(
    df: DataFrame, path: str, weights: Sequence[float], key: str = "doc_id"
) -> DataFrame:
    """Publish the rows as Parquet, partitioned into ``shard=<n>`` directories, and return the written table.

    In file name order, a shard's rows are in slot order. Null and duplicate keys are handled as in ``assign_shards``,
    and an existing ``shard`` column is overwritten. Empty input is written as one empty file with the full schema.
    """
    key_col = quoted_col(key)
    sharded = df.withColumn("shard", shard_for_key(key_col, weights))
    sort_keys = (F.col("shard"), _order(key_col))
    # Salt with a hash of the whole row so that a hot key can spread over several range partitions.
    salt = F.xxhash64(*(quoted_col(name).cast("string") for name in df.columns))
    writer = (
        sharded.repartitionByRange(*sort_keys, salt)
        .sortWithinPartitions(*sort_keys)
        .write
    )
    write = writer.parquet if df.isEmpty() else writer.partitionBy("shard").parquet
    return df.sparkSession.read.parquet(publish(df.sparkSession, path, write))


def _order(key: Column) -> Column:
    return F.xxhash64(key.cast("string"))
