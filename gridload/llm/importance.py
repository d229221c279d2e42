"""Draws documents whose words resemble those of a target collection.

Every word falls into one of BUCKETS buckets. A bucket's gain tells how much
more common it is in the target than in the documents, and a document's weight
is the mean gain of its words. Adding Gumbel noise to the weights and keeping
the highest sums draws documents without replacement, in proportion to how
likely the target makes them.

The sums are ranked by parallel sorting by regular sampling (see `runs`).

Words are runs of digits, letters A-Z (made small) and characters beyond ASCII.

Defined cases: a NULL, empty or wordless text has no features and weight 0. A
NULL doc_id draws its noise like an empty one and comes last among ties. Repeated
rows are drawn each on their own. An empty target leaves all gains to the
documents' own counts. Columns other than doc_id and text aren't used.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridload.llm.batches import pieces
from gridload.llm.runs import Order, ranked
from gridload.sources.tables import checkpointed

BUCKETS = 10_000
LEAST_WORDS = 20
STRETCH = 1 << 20      # bytes of one text that are split into words at a time
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def word_buckets(text: bytes | None) -> np.ndarray:
    """The bucket of every word of a UTF-8 text."""
    text = (text or b"").translate(LETTERS)
    found, start = [np.zeros(0, np.int64)], 0
    while start < len(text):
        end = text.find(b" ", start + STRETCH)
        end = len(text) if end < 0 else end
        words = text[start:end].split()
        found.append(np.fromiter(map(crc32, words), np.int64, len(words)) % BUCKETS)
        start = end
    return np.concatenate(found)


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many words of all texts fall into each bucket."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in pieces(batches):
            found = [word_buckets(t) for t in batch.column("text").cast(pa.binary()).to_pylist()]
            total += np.bincount(np.concatenate(found), minlength=BUCKETS)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["bucket", "n"])

    counted = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(BUCKETS, np.int64)
    total[counted["bucket"].to_numpy()] = counted["n"].to_numpy()
    return total


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of the smoothed shares, rounded down."""
    ratios = (target + 1.0) * float(documents.sum() + BUCKETS) / ((documents + 1.0) * float(target.sum() + BUCKETS))
    return np.array([math.floor(1000 * math.log(r)) for r in ratios.tolist()], np.int64)


def noise(key: Column, seed: int) -> Column:
    """A thousand times standard Gumbel noise, fixed by seed and key."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("long") + F.lit(0.5)) / F.lit(float(2**32))
    return F.floor(F.lit(-1000.0) * F.log(-F.log(uniform)))


def importance_scores(documents: DataFrame, target: DataFrame, seed: int = 2024) -> DataFrame:
    """doc_id, n_features, weight and score of every document."""
    gains = bucket_gains(bucket_counts(documents), bucket_counts(target))
    kind = documents.schema["doc_id"].dataType.simpleString()

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            found = [gains[word_buckets(t)] for t in batch.column("text").cast(pa.binary()).to_pylist()]
            weights = [int(g.sum()) // max(1, len(g)) for g in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(g) for g in found], pa.int64()), pa.array(weights, pa.int64())],
                ["doc_id", "n_features", "weight"],
            )

    weighed = documents.select("doc_id", "text").mapInArrow(weigh, f"doc_id {kind}, n_features long, weight long")
    return weighed.withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed))


def importance_report(documents: DataFrame, target: DataFrame, percent: int = 10, seed: int = 2024) -> DataFrame:
    """doc_id, n_features, weight, score and rank of every document. Of those
    with at least LEAST_WORDS words, `percent` are drawn and have a rank."""
    scored = checkpointed(importance_scores(documents, target, seed))
    known = scored.where(F.col("n_features") >= LEAST_WORDS)
    drawn = percent * known.count() // 100
    rank = F.when(F.col("rank") <= drawn, F.col("rank"))
    return (
        ranked(known, Order(["score", "doc_id"], falling=["score"])).withColumn("rank", rank)
        .unionByName(scored.where(F.col("n_features") < LEAST_WORDS).withColumn("rank", F.lit(None).cast("long")))
        .select("doc_id", "n_features", "weight", "score", "rank")
    )


def drawn_documents(documents: DataFrame, target: DataFrame, percent: int = 10, seed: int = 2024) -> DataFrame:
    """The drawn documents with all their columns; rows that share a drawn doc_id
    all stay, rows without one go."""
    drawn = importance_report(documents, target, percent, seed).where("rank is not null").select(F.col("doc_id").alias("_drawn"))
    return documents.join(drawn, documents["doc_id"] == drawn["_drawn"], "left_semi")
