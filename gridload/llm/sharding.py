"""Assignment of records to weighted shards by rendezvous hashing.

Each record key draws one pseudo-random number per shard and goes to the shard
with the best weighted draw. A shard that is added takes records only into
itself, one that is removed only gives its own away, and a shard's share
follows its weight.

Defined cases: a NULL key hashes like any other value, so all such records
share one shard; repeated rows each get their own slot; an empty table gives
an empty result. Columns of the input are kept; those named like an output
column are replaced.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Records that are numbered together, in one sort.
BLOCK_ROWS = 100_000


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """Shard number (0-based) of a key; weights has one positive entry per
    shard, and a shard's draws depend on its number and the key alone."""
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a positive weight")

    def cost(shard: int, weight: float) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(key.cast("string"), F.lit(f"shard-{shard}")), 11)
        return -F.log((bits + F.lit(0.5)) / F.lit(float(2**53))) / F.lit(float(weight))

    draws = [F.struct(cost(i, w).alias("cost"), F.lit(i).alias("shard")) for i, w in enumerate(weights)]
    return (F.least(*draws) if len(draws) > 1 else draws[0])["shard"]


def with_slots(df: DataFrame, shard: str, order: Sequence[str], slot: str = "slot") -> DataFrame:
    """Number the records of each shard from 0 without gaps.

    Records are dealt into blocks by a hash of the order columns, each block is
    numbered on its own, and the blocks' sizes give their offsets. No task holds
    a whole shard.
    """
    blocks = max(1, -(-df.count() // BLOCK_ROWS))
    dealt = df.withColumn("_block", F.pmod(F.xxhash64(*order), F.lit(blocks)))
    before = Window.partitionBy(shard).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        dealt.groupBy(shard, "_block")
        .agg(F.count("*").alias("_n"))
        .select(shard, "_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    )
    within = Window.partitionBy(shard, "_block").orderBy(*order)
    return (
        dealt.withColumn("_row", F.row_number().over(within) - 1)
        .join(offsets, [shard, "_block"])
        .withColumn(slot, F.col("_offset") + F.col("_row"))
        .drop("_block", "_row", "_offset")
    )


def assign_shards(df: DataFrame, key: str, weights: Sequence[float], shard: str = "shard") -> DataFrame:
    """Add the shard of every record."""
    return df.withColumn(shard, shard_of(F.col(key), weights))


def write_shards(df: DataFrame, path: str, shard: str = "shard") -> None:
    """Write one folder per shard; a shard's records spread over many files."""
    df.hint("rebalance", shard).write.partitionBy(shard).parquet(path)


def document_shards(documents: DataFrame, shards: int) -> DataFrame:
    """Shard, slot, size and checksum of every document, and the shard it would
    have with one shard more. Size is the text's UTF-8 length plus 1; a NULL
    text counts as no bytes."""
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = documents.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), [1.0] * shards).alias("shard"),
        shard_of(F.col("doc_id"), [1.0] * (shards + 1)).alias("grown_shard"),
    )
    return with_slots(sized, "shard", ["doc_id", "text_crc32", "size"]).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )
