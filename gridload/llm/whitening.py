"""Whitening of embeddings: decorrelated components of unit variance.

Entries become whole numbers (PRECISION steps to the unit). The covariance of
these numbers is exact. Every task packs the bits of its vectors, shifted to start
at 0, into bit planes: one row of 64-bit words per dimension and bit, with one bit
per vector. The ones that two planes share, weighted by the planes' place values,
sum up to the product of the two dimensions, and whole numbers are centred before
anything is rounded. Only sums by dimension pair leave a task.

Defined cases: vectors that are NULL, empty or hold NULL or non-finite entries are
left out, and so are those whose length is not the most common one (the longer one
of two equally common). Entries beyond 2^44 count as that. Repeated rows count and
come out each. Components without variance are left out, so few or equal vectors
give fewer components, or none. Columns other than vec_id and embedding aren't used.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridload.sources.tables import checkpointed

PRECISION = 64
OFFSET = 1_000_000  # added to whole numbers in what is reported; no covariance depends on it
LARGEST = 1 << 50
LONG = 1 << 63


def whole_vectors(embeddings: DataFrame) -> DataFrame:
    """vec_id and x, the vector in whole numbers (without OFFSET)."""
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    usable = embeddings.select("vec_id", "embedding").where(F.coalesce(finite & (F.size("embedding") > 0), F.lit(False)))
    common = usable.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    limit = F.lit(float(LARGEST))
    whole = F.transform("embedding", lambda c: F.floor(F.greatest(-limit, F.least(limit, c.cast("double") * PRECISION))))
    return usable.where(F.size("embedding") == (common["size"] if common else 0)).select("vec_id", whole.alias("x"))


def matrix(batch: pa.RecordBatch) -> np.ndarray:
    """The vectors of a batch as rows."""
    return batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def room(*largest: int) -> type:
    """Number type for products of such sizes: 64 bits, or any size if need be."""
    return np.int64 if math.prod(largest) < LONG else object


def bit_planes(shifted: np.ndarray) -> np.ndarray:
    """Words by dimension, bit and 64 vectors each, for numbers from 0 up."""
    bits = max(1, int(shifted.max()).bit_length())
    rows = np.zeros((-len(shifted) % 64 + len(shifted), shifted.shape[1]), np.int64)
    rows[: len(shifted)] = shifted
    planes = np.stack([np.packbits((rows >> b & 1).astype(bool).T, axis=1) for b in range(bits)], axis=1)
    return np.ascontiguousarray(planes).view(np.uint64)


def cross_products(shifted: np.ndarray) -> np.ndarray:
    """Sum over the rows of the product of every two columns, from the ones that
    their bit planes share."""
    planes = bit_planes(shifted)
    size, bits, _ = planes.shape
    kind = room(len(shifted), 4**bits)
    values = np.array([1 << b for b in range(bits)], kind)
    total = np.zeros((size, size), kind)
    for i in range(size):
        for b in range(bits):
            shared = np.bitwise_count(planes[i:] & planes[i, b]).sum(axis=2, dtype=np.int64)
            total[i, i:] += values[b] * (shared.astype(kind) @ values)
    return np.triu(total) + np.triu(total, 1).T


def products(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums of the columns, and of the products of every two columns."""
    low = x.min(axis=0)
    shifted = x - low
    kind = room(len(x), 4 * int(np.abs(x).max() + 1) ** 2)
    low, sums = low.astype(kind), shifted.astype(kind).sum(axis=0)
    mixed = np.outer(low, sums)
    return sums + len(x) * low, cross_products(shifted).astype(kind) + mixed + mixed.T + len(x) * np.outer(low, low)


@dataclass
class Whitening:
    """What the vectors have in common: their number, sums by dimension (without
    OFFSET), and the components as columns with their variances."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def centred(self, x: np.ndarray) -> np.ndarray:
        """n times each entry less the sum of its dimension, exactly."""
        kind = room(4 * self.n, int(np.abs(x).max(initial=0)) + 1 + max(map(abs, self.sums.tolist()), default=0) // max(1, self.n))
        return self.n * x.astype(kind) - self.sums.astype(kind)

    def whitened(self, centred: np.ndarray) -> np.ndarray:
        return (centred.astype(np.float64) / self.n) @ self.components / np.sqrt(self.variances)


def fit_whitening(vectors: DataFrame, components: int) -> Whitening:
    """Components of the covariance of all vectors, by falling variance, each with
    its largest entry positive."""

    def gather(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums, pairs = 0, 0, 0
        for batch in batches:
            if batch.num_rows:
                s, p = products(matrix(batch))
                n, sums, pairs = n + batch.num_rows, sums + s.astype(object), pairs + p.astype(object)
        if n:
            i, j = np.triu_indices(len(sums))
            first = [0] * (len(sums) + 1)  # dimension pairs count from 1; 0 stands for a plain sum or the number
            values = [n, *sums, *pairs[i, j]]
            yield pa.RecordBatch.from_arrays(
                [pa.array([*first, *(i + 1)], pa.int32()), pa.array([*range(len(sums) + 1), *(j + 1)], pa.int32()), pa.array(list(map(str, values)))],
                ["i", "j", "total"],
            )

    parts = vectors.select("x").mapInArrow(gather, "i int, j int, total string")
    totals = parts.groupBy("i", "j").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).toArrow().to_pylist()
    size = max((t["j"] for t in totals), default=0)
    table = np.zeros((size + 1, size + 1), object)
    for t in totals:
        table[t["i"], t["j"]] = table[t["j"], t["i"]] = int(t["total"])
    n, sums = int(table[0, 0]), table[0, 1:]
    if not n:
        return Whitening(0, sums, np.zeros((size, 0)), np.zeros(0), np.zeros(0))
    exact = n * table[1:, 1:] - np.outer(sums, sums)
    covariance = np.array([[v / n**2 for v in row] for row in exact.tolist()])
    variances, directions = np.linalg.eigh(covariance)
    order = np.argsort(-variances, kind="stable")
    order = order[variances[order] > size * np.finfo(float).eps * max(variances.max(), 0)][:components]
    directions, variances = directions[:, order], variances[order]
    signs = np.sign(directions[np.abs(directions).argmax(axis=0), np.arange(len(order))])
    return Whitening(n, sums, directions * signs, variances, variances / np.trace(covariance))


def identity_error(vectors: DataFrame, fit: Whitening) -> float:
    """Largest absolute entry of the whitened vectors' covariance less the identity."""
    size = len(fit.variances)

    def gather(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            if batch.num_rows:
                white = fit.whitened(fit.centred(matrix(batch)))
                total += white.T @ white
        yield pa.RecordBatch.from_arrays([pa.array(range(size * size), pa.int32()), pa.array(total.ravel())], ["at", "total"])

    parts = vectors.select("x").mapInArrow(gather, "at int, total double").groupBy("at").agg(F.sum("total").alias("total")).toArrow()
    covariance = np.zeros(size * size)
    covariance[parts["at"].to_numpy()] = parts["total"].to_numpy() / max(1, fit.n)
    return float(np.abs(covariance.reshape(size, size) - np.eye(size)).max(initial=0))


def whiten(vectors: DataFrame, fit: Whitening) -> DataFrame:
    """vec_id, deviation (squared distance from the mean times n squared; NULL
    beyond 64 bits) and whitened, one entry per component."""
    kind = vectors.schema["vec_id"].dataType.simpleString()

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            centred = fit.centred(matrix(batch)) if batch.num_rows else np.zeros((0, len(fit.sums)), np.int64)
            squares = centred.astype(room(centred.shape[1], int(np.abs(centred).max(initial=0)), int(np.abs(centred).max(initial=0)))) ** 2
            deviation = [d if d < LONG else None for d in squares.sum(axis=1).tolist()]
            white = pa.array(list(fit.whitened(centred)), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(deviation, pa.int64()), white], ["vec_id", "deviation", "whitened"])

    return vectors.mapInArrow(project, f"vec_id {kind}, deviation long, whitened array<double>")


def whitening_report(embeddings: DataFrame, components: int = 32) -> DataFrame:
    """One row for every usable vector and component, with the component's share of
    all variance and how far the whitened vectors are from being uncorrelated."""
    vectors = checkpointed(whole_vectors(embeddings))
    fit = fit_whitening(vectors, components)
    explained = F.array(*map(F.lit, fit.explained.tolist())).cast("array<double>")
    return (
        whiten(vectors, fit)
        .select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
        .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(fit.n).cast("long").alias("n"), "deviation", "whitened",
                F.get(explained, F.col("at")).alias("explained"), F.lit(identity_error(vectors, fit)).alias("identity_error"))
    )
