"""Benchmark passages in documents.

Windows as long as a benchmark item slide over each document. Their SimHash,
64 bits from weighted 5-word shingles, is looked up in an index of the items'
fingerprints: eight blocks of eight bits, and by the pigeonhole principle every
fingerprint within the radius agrees with the window's in some block up to
RADIUS // 8 bits, so none is missed. The weighted similarity of the shingle
sets then decides. Shingles that many items share weigh less.

A window without any shingle of the benchmark has a similarity of 0 and is
passed over. A document shorter than an item is one window as a whole.

Defined cases: NULL and empty texts have no windows; items of fewer than 5
words are too common to be found and are left out; repeated rows and items are
reported each; an empty table or benchmark gives an empty result. Only doc_id,
item_id and text are used.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from gridload.llm.batches import pieces
from gridload.llm.shingles import LENGTH, shingles, word_hashes

SIMILARITY = 0.8
# Sets of that similarity differ in under 10 of 64 bits on average.
RADIUS = 20
# Items that one pass over the documents looks for; bounds what is broadcast.
ITEMS = 20_000
CLOSE = np.bitwise_count(np.arange(256)[:, None] ^ np.arange(256)[None, :]) <= RADIUS // 8


def sign_bits(hashes: np.ndarray) -> np.ndarray:
    """A row of 64 signs for each hash."""
    return np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).astype(np.float32) * 2 - 1


def fingerprints(sums: np.ndarray) -> np.ndarray:
    return np.packbits(sums > 0, axis=1).reshape(-1, 8)


@dataclass
class Items:
    """Items of one pass: ids, sizes in words, shingles, fingerprints, all
    shingles with their weights, and the items that hold each shingle."""

    ids: list
    sizes: np.ndarray
    sets: list[np.ndarray]
    prints: np.ndarray
    known: np.ndarray
    weights: np.ndarray
    other: float
    entries: np.ndarray
    owners: np.ndarray
    totals: np.ndarray

    @classmethod
    def of(cls, ids: list, texts: pa.Array) -> Items:
        words, bounds = word_hashes(pc.utf8_lower(texts))
        long = [i for i in range(len(ids)) if bounds[i + 1] - bounds[i] >= LENGTH]
        runs = [shingles(words[bounds[i] : bounds[i + 1]]) for i in long]
        sets = [np.unique(r) for r in runs]
        known, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *sets]), return_counts=True)
        entries, owners = np.concatenate([np.zeros(0, np.uint64), *sets]), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        order = np.argsort(entries, kind="stable")
        self = cls(
            [ids[i] for i in long], np.diff(bounds)[long], sets, np.zeros((0, 8), np.uint8), known, np.log1p(len(ids) / n), np.log1p(len(ids)),
            entries[order], owners[order], np.zeros(0),
        )
        if runs:
            self.prints = np.concatenate([fingerprints((sign_bits(r) * self.weigh(r)[:, None]).sum(0, keepdims=True)) for r in runs])
            self.totals = np.array([self.weigh(s).sum() for s in sets])
        return self

    def weigh(self, hashes: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        return np.where(self.known[at] == hashes, self.weights[at], self.other)

    def hits(self, runs: np.ndarray) -> np.ndarray:
        """Places of the benchmark's shingles."""
        some = np.zeros(1 << 16, bool)
        some[self.known & np.uint64(0xFFFF)] = True
        maybe = np.flatnonzero(some[runs & np.uint64(0xFFFF)])
        at = np.minimum(np.searchsorted(self.known, runs[maybe]), len(self.known) - 1)
        return maybe[self.known[at] == runs[maybe]]

    def similarity(self, window: np.ndarray, item: int) -> float:
        window = np.unique(window)
        both = self.weigh(np.intersect1d(window, self.sets[item], assume_unique=True)).sum()
        return float(both / (self.weigh(window).sum() + self.weigh(self.sets[item]).sum() - both))

    def longer(self, runs: np.ndarray, size: int) -> Iterator[tuple[int, int, float]]:
        """Items of more words than the text that are similar to all of it."""
        mine = np.unique(runs)
        weights = self.weigh(mine)
        first = np.searchsorted(self.entries, mine)
        n = np.searchsorted(self.entries, mine, side="right") - first
        at = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
        both = np.bincount(self.owners[at], np.repeat(weights, n), len(self.ids))
        similarity = both / (weights.sum() + self.totals - both)
        for item in np.flatnonzero((self.sizes > size) & (similarity >= SIMILARITY)):
            yield int(item), 0, float(similarity[item])

    def matches(self, words: np.ndarray) -> Iterator[tuple[int, int, float]]:
        """Item, first word and similarity of the best window for each item."""
        if len(words) < LENGTH:
            return
        runs = shingles(words)
        hits = self.hits(runs)
        if not len(hits):
            return
        yield from self.longer(runs, len(words))
        for size in np.unique(self.sizes[self.sizes <= len(words)]):
            n = size - LENGTH + 1
            # Every window that holds a hit.
            starts = np.unique((hits[:, None] - np.arange(n)[None, :]).ravel())
            starts = starts[(starts >= 0) & (starts + n <= len(runs))]
            low, high = starts[0], starts[-1] + n
            sums = np.zeros((high - low + 1, 64), np.float32)
            np.cumsum(sign_bits(runs[low:high]) * self.weigh(runs[low:high])[:, None], axis=0, out=sums[1:])
            prints = fingerprints(sums[starts - low + n] - sums[starts - low])
            for item in np.flatnonzero(self.sizes == size):
                mine = self.prints[item]
                near = CLOSE[prints, mine[None, :]].any(axis=1)  # some block is close
                near[near] = np.bitwise_count(prints[near] ^ mine).sum(axis=1) <= RADIUS
                found = [(self.similarity(runs[s : s + n], item), -int(s)) for s in starts[near]]
                if found and max(found)[0] >= SIMILARITY:
                    best = max(found)
                    yield int(item), -best[1], best[0]


def benchmark_matches(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and item found in it: doc_id, item_id, first_word
    and n_words of the best window, and its similarity."""
    spark = documents.sparkSession
    kinds = {c: df.schema[c].dataType.simpleString() for c, df in (("doc_id", documents), ("item_id", benchmark))}
    schema = f"doc_id {kinds['doc_id']}, item_id {kinds['item_id']}, first_word long, n_words long, similarity double"

    def finder(items: Items) -> DataFrame:
        shared = spark.sparkContext.broadcast(items)

        def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            items = shared.value
            for batch in pieces(batches):
                words, bounds = word_hashes(pc.utf8_lower(batch.column("text")))
                hits = items.hits(shingles(words)) if len(words) >= LENGTH else []
                rows = [
                    (i, items.ids[item], first, int(min(items.sizes[item], bounds[i + 1] - bounds[i])), similarity)
                    for i in np.unique(np.searchsorted(bounds, hits, side="right") - 1).tolist()
                    for item, first, similarity in items.matches(words[bounds[i] : bounds[i + 1]])
                ]
                at, *columns = (list(c) for c in zip(*rows, strict=True)) if rows else [[]] * 5
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(at, pa.int64())), pa.array(columns[0], id_type), *map(pa.array, columns[1:3], [pa.int64()] * 2), pa.array(columns[3], pa.float64())],
                    ["doc_id", "item_id", "first_word", "n_words", "similarity"],
                )

        return documents.select("doc_id", "text").mapInArrow(find, schema)

    found = spark.createDataFrame([], schema)
    table = benchmark.select("item_id", "text").where("text is not null").toArrow()
    id_type = table.schema.field("item_id").type
    for batch in table.combine_chunks().to_batches(max_chunksize=ITEMS):
        items = Items.of(batch.column("item_id").to_pylist(), batch.column("text"))
        if items.ids:
            found = found.unionByName(finder(items))
    return found


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage."""
    found = benchmark_matches(documents, benchmark).select("doc_id").distinct()
    return documents.join(found, "doc_id", "left_anti").select(documents.columns)
