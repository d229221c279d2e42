"""Cells: groups of items that may match, and the items' data, in bounded tasks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bits of the table that tells which ids are wanted. It is of this size however
# many there are; with very many it lets other ids through, which joins drop.
BITS = 1 << 22


def shared_cells(entries: DataFrame, key: str, item: str, alike: str = "true") -> DataFrame:
    """cell and item, where all items under one key are in one cell. A cell is
    named after the lowest of its items; keys with one item make none. alike is
    a condition on two items, cell and _last, without which a key with just
    these two makes none either."""
    shared = (
        entries.groupBy(key).agg(F.min(item).alias("cell"), F.max(item).alias("_last"), F.count("*").alias("_n"))
        .where("cell < _last").where(f"_n > 2 or {alike}")
    )
    return entries.join(shared.select(key, "cell"), key).select("cell", item).distinct()


def in_parts(cells: DataFrame, item: str, block: int) -> DataFrame:
    """cell, part and item. Items of a large cell are dealt into blocks, and
    every two blocks meet in one part, where the items of one block meet too."""
    blocks = cells.groupBy("cell").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64(item), F.col("blocks")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: (other != own) | (F.col("blocks") == 1))
    met = F.transform(others, lambda other: F.least(own, other) * F.col("blocks") + F.greatest(own, other))
    return cells.join(blocks, "cell").select("cell", item, F.explode(met).alias("part"))


def wanted(ids: DataFrame, item: str) -> np.ndarray:
    """Table of the ids in a column; see is_wanted."""
    bit = f"pmod({item}, {BITS})"
    words = ids.groupBy(F.expr(f"cast({bit} div 64 as int)").alias("word")).agg(F.expr(f"bit_or(shiftleft(1L, cast({bit} % 64 as int)))").alias("bits")).toArrow()
    table = np.zeros(BITS // 64, np.uint64)
    table[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return table


def is_wanted(table: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which signed 64-bit ids may be among the wanted ones; none is missed."""
    bit = ids % BITS
    return (table[bit // 64] >> (bit % 64).astype(np.uint64) & np.uint64(1)).astype(bool)
