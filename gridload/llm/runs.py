"""Sorting by merging runs: a global order without one global sort.

Every task sorts its rows into runs, which are written. Regular places of the runs
give keys that cut all rows into segments of similar size. Each run is cut there,
and one task merges the pieces of a segment with a loser tree. The sizes of the
segments before it give a segment's first rank.

A row's run and place are the last part of its key, so equal rows are divided like
any others. The keys sent to the driver are at most SAMPLES and two for each run.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridload.sources.tables import checkpointed

RUN_ROWS = 500_000
SEGMENT_ROWS = 20_000
MOST_SEGMENTS = 10_000  # with more rows than these hold, segments grow
SAMPLES = 1_000_000


@dataclass(frozen=True)
class Order:
    """Fields to sort by, and those of them (numbers) that fall. NULL comes last."""

    fields: Sequence[str]
    falling: Sequence[str] = ()

    def key(self, values: Iterable, run: int, at: int) -> tuple:
        parts = [(v is None, -v if v is not None and f in self.falling else v) for f, v in zip(self.fields, values)]
        return *parts, run, at

    def sort(self, table: pa.Table) -> pa.Table:
        return table.sort_by([(f, "descending" if f in self.falling else "ascending") for f in self.fields])


def merged(runs: Sequence[Iterator[tuple]]) -> Iterator[tuple]:
    """The items of sorted runs in one order. Every inner node of the tree keeps the
    loser of its match, so the next item costs one match on each level."""
    n = len(runs)
    heads = [next(run, None) for run in runs]
    losers = [0] * n
    winners = [0] * n + list(range(n))

    def beats(a: int, b: int) -> bool:
        return heads[a] is not None and (heads[b] is None or heads[a] < heads[b])

    for node in range(n - 1, 0, -1):
        a, b = winners[2 * node : 2 * node + 2]
        winners[node], losers[node] = (a, b) if beats(a, b) else (b, a)
    winner = winners[1]
    while heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(runs[winner], None)
        node = (winner + n) // 2
        while node:
            if beats(losers[node], winner):
                winner, losers[node] = losers[node], winner
            node //= 2


def packed(table: pa.Table, start: int, end: int) -> list[pa.Array]:
    """Some rows of a table as one row, with a list for every field."""
    rows = table.slice(start, end - start).combine_chunks()
    return [pa.ListArray.from_arrays([0, end - start], pa.concat_arrays(c.chunks)) for c in rows.columns]


def sorted_runs(rows: DataFrame, order: Order) -> DataFrame:
    """The rows in sorted runs: one row each, its number and a list for every field."""
    names = rows.columns

    def sort(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run, held, n = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            held.append(batch)
            n += batch.num_rows
            if n >= RUN_ROWS:
                yield pa.RecordBatch.from_arrays([pa.array([run]), *packed(order.sort(pa.Table.from_batches(held)), 0, n)], ["run", *names])
                run, held, n = run + 1, [], 0
        if n:
            yield pa.RecordBatch.from_arrays([pa.array([run]), *packed(order.sort(pa.Table.from_batches(held)), 0, n)], ["run", *names])

    lists = ", ".join(f"`{f.name}` array<{f.dataType.simpleString()}>" for f in rows.schema)
    return rows.mapInArrow(sort, f"run long, {lists}")


def splitters(runs: DataFrame, order: Order, n: int) -> list[tuple]:
    """Keys between segments of similar size, from regular places of the runs."""
    segments = min(MOST_SEGMENTS, -(-n // SEGMENT_ROWS))
    if segments < 2:
        return []
    step = max(1, n // min(SAMPLES, segments**2))
    size = F.size(order.fields[0])
    places = runs.where(size >= step).select("*", F.explode(F.sequence(F.lit(step - 1), size - 1, F.lit(step))).alias("_at"))
    found = places.select("run", "_at", *(F.col(f)[F.col("_at")] for f in order.fields)).collect()
    keys = sorted(order.key(values, run, at) for run, at, *values in found)
    return [keys[len(keys) * i // segments] for i in range(1, segments)] if keys else []


def ranked(rows: DataFrame, order: Order) -> DataFrame:
    """The rows and their rank from 1 on. Rows of a segment keep their order."""
    names = rows.columns
    runs = checkpointed(sorted_runs(rows, order))
    size = F.size(order.fields[0])
    cuts = splitters(runs, order, runs.agg(F.sum(size)).first()[0] or 0)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, run in enumerate(batch.column("run").to_pylist()):
                table = pa.table([batch.column(f)[i].values for f in names], names)
                compared = [table[f] for f in order.fields]
                places = range(table.num_rows)
                bounds = [bisect_left(places, c, key=lambda at: order.key([v[at].as_py() for v in compared], run, at)) for c in cuts]
                for segment, (start, end) in enumerate(zip([0, *bounds], [*bounds, table.num_rows])):
                    if start < end:
                        numbers = [pa.array([v]) for v in (segment, run, start)]
                        yield pa.RecordBatch.from_arrays(numbers + packed(table, start, end), ["_segment", "_run", "_start", *names])

    lists = ", ".join(f"`{f}` {runs.schema[f].dataType.simpleString()}" for f in names)
    pieces = runs.mapInArrow(cut, f"_segment long, _run long, _start long, {lists}")
    sizes = dict(pieces.groupBy("_segment").agg(F.sum(size)).collect())
    before = np.cumsum([0, *(sizes.get(i, 0) for i in range(len(cuts) + 1))]).tolist()

    def merge(table: pa.Table) -> pa.Table:
        """Merge the keys of the pieces, then put the rows in that order."""
        starts = np.cumsum([0, *(len(v) for v in table[order.fields[0]])]).tolist()

        def keyed(piece: dict, start: int) -> Iterator[tuple]:
            for i, values in enumerate(zip(*(piece[f] for f in order.fields))):
                yield order.key(values, piece["_run"], piece["_start"] + i), start + i

        pieces = table.select(["_run", "_start", *order.fields]).to_pylist()
        places = [at for _, at in merged([keyed(p, start) for p, start in zip(pieces, starts)])]
        first = before[table["_segment"][0].as_py()] + 1
        rows = pa.table([pa.chunked_array([v.values for v in table[f]]) for f in names], names).take(places)
        return rows.append_column("rank", pa.array(range(first, first + len(places)), pa.int64()))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return pieces.groupBy("_segment").applyInArrow(merge, f"{fields}, rank long")
