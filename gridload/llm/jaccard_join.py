"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Two documents link when their sets of 5-word shingles have a similarity of at
least 0.8. The search is exact:

* Documents with equal sets count as one set.
* Shingles have a common order, rare ones first. Two linked sets share one of
  the first fifth of each, so only those shingles are exchanged. The set with
  the lowest id among those that share a shingle names a cell, and all of them
  go to that cell: members of a group meet in few cells instead of in pairs.
* A cell looks for linked sets by T-occurrence search. The set's inverted lists
  are divided: the short ones are merged and counted, the long ones are only
  probed for the sets that can still reach the overlap T.
* Cells report a spanning forest of their links. Its components, found over all
  cells, are the groups.

Large cells are split into blocks, and every two blocks meet in one task.

Defined cases: a text without words has an empty set and links with nothing; a
NULL text is such a text; repeated rows are in one group; an empty table gives
an empty result. Only doc_id and text are used for the search.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridload.llm.batches import pieces
from gridload.llm.cells import in_parts, is_wanted, shared_cells, wanted
from gridload.llm.shingles import mixed, shingles, word_hashes
from gridload.sources.tables import checkpointed
from gridload.operators.components import connected_components

# Similarity as a fraction.
PART, WHOLE = 80, 100
# Shingles whose frequency is known when the common order is made. The order
# only decides how much work there is, not what is found.
FREQUENT = 400_000
# Bytes of text within which repeats are counted.
NEIGHBOURS = 16 << 20
# Classes of shingles in the outline of a set.
OUTLINE = 512
# Sets that one task compares with each other.
BLOCK = 1_500


def _sets(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and sorted shingles of each text that has any."""
    words, bounds = word_hashes(batch.column("text"))
    for i in range(batch.num_rows):
        if bounds[i + 1] > bounds[i]:
            yield i, np.unique(shingles(words[bounds[i] : bounds[i + 1]]))


def _set_id(shingle_set: np.ndarray) -> int:
    """A number for the set that sorts by its size: 52 bits of a hash below the
    size's logarithm in steps of 1/64."""
    total = np.sum(mixed(shingle_set + np.uint64(1)), dtype=np.uint64) + np.uint64(len(shingle_set))
    return int(64 * np.log2(len(shingle_set))) << 52 | int(mixed(np.array([total]))[0]) >> 12


# Linked sets differ by no more in the logarithm of their sizes.
SIZES_APART = int(64 * np.log2(WHOLE / PART)) + 1


def _outline(shingle_set: np.ndarray) -> bytes | None:
    """How many shingles fall into each of OUTLINE classes, or NULL where a byte
    can't hold a number. Two sets overlap at most by the sum of the smaller ones."""
    counts = np.bincount((shingle_set % np.uint64(OUTLINE)).astype(np.int64), minlength=OUTLINE)
    return counts.astype(np.uint8).tobytes() if counts.max() < 256 else None


def document_sets(documents: DataFrame) -> DataFrame:
    """doc_id, n_shingles, set_id, equal for equal sets and NULL for none, and
    the set's outline."""

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            sizes, ids, outlines = [0] * batch.num_rows, [None] * batch.num_rows, [None] * batch.num_rows
            for i, s in _sets(batch):
                sizes[i], ids[i], outlines[i] = len(s), _set_id(s), _outline(s)
            columns = [pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()), pa.array(outlines, pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_shingles", "set_id", "outline"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(measure, f"doc_id {kind}, n_shingles long, set_id long, outline binary")


def frequent_shingles(documents: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The shingles that most often repeat among neighbouring documents, sorted,
    with their counts; at most FREQUENT."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, size=NEIGHBOURS):
            found = np.sort(np.concatenate([np.zeros(0, np.uint64), *(s for _, s in _sets(batch))]))
            starts = np.flatnonzero(np.concatenate([[True], found[1:] != found[:-1]])) if len(found) else np.zeros(0, np.int64)
            counts = np.diff(starts, append=len(found))
            often = counts > 1
            yield pa.RecordBatch.from_arrays([pa.array(found[starts][often].view(np.int64)), pa.array(counts[often])], ["shingle", "n"])

    rows = (
        documents.select("text").mapInArrow(count, "shingle long, n long")
        .groupBy("shingle").agg(F.sum("n").alias("n"))
        .orderBy(F.desc("n"), "shingle").limit(FREQUENT).toArrow()
    )
    known, counts = rows["shingle"].to_numpy().view(np.uint64), rows["n"].to_numpy()
    order = np.argsort(known)
    return known[order], counts[order]


def _prefixes(documents: DataFrame) -> DataFrame:
    """The shingles of each set by which it meets others: shingle and set_id."""
    shared = documents.sparkSession.sparkContext.broadcast(frequent_shingles(documents))

    def choose(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts = shared.value
        for batch in pieces(batches):
            chosen: dict[int, np.ndarray] = {}
            for _, s in _sets(batch):
                n = len(s) - -(-PART * len(s) // WHOLE) + 1
                name = _set_id(s)
                if name in chosen:
                    continue
                if len(known):
                    at = np.minimum(np.searchsorted(known, s), len(known) - 1)
                    s = s[np.argsort(np.where(known[at] == s, counts[at], 0), kind="stable")]
                chosen[name] = s[:n]
            sizes = [len(s) for s in chosen.values()]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate([np.zeros(0, np.uint64), *chosen.values()]).view(np.int64)),
                    pa.array(np.repeat(np.array(list(chosen), np.int64), sizes)),
                ],
                ["shingle", "set_id"],
            )

    return documents.select("text").mapInArrow(choose, "shingle long, set_id long")


def _members(documents: DataFrame, cells: DataFrame) -> DataFrame:
    """set_id and shingles of the sets in cells, and of a few others. A set may
    come once for each piece of the corpus."""
    shared = documents.sparkSession.sparkContext.broadcast(wanted(cells, "set_id"))

    def choose(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            found = {_set_id(s): s for _, s in _sets(batch)}
            ids = np.array(list(found), np.int64)
            ids = ids[is_wanted(shared.value, ids)]
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array([found[i].tobytes() for i in ids.tolist()], pa.binary())], ["set_id", "shingles"])

    return documents.select("text").mapInArrow(choose, "set_id long, shingles binary")


def linked_pairs(sets: list[np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links between sets, without those inside a group that earlier ones join.

    Sets are taken by size, each as a query against the smaller ones. A query
    of n shingles needs an overlap of T = 0.8 n at least. With its L longest
    inverted lists left out, a set must still occur T - L times in the others.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    sizes = np.array([len(sets[i]) for i in order])
    flat = np.concatenate([sets[i] for i in order])
    owner = np.repeat(np.arange(len(sets)), sizes)
    by_shingle = np.argsort(flat, kind="stable")
    lists = owner[by_shingle]  # inverted lists, one after the other, each sorted
    starts = np.flatnonzero(np.concatenate([[True], np.diff(flat[by_shingle]) != 0]))
    lengths = np.diff(starts, append=len(flat))
    of = np.empty(len(flat), np.int64)
    of[by_shingle] = np.repeat(np.arange(len(starts)), lengths)
    ends = np.cumsum(sizes)
    group = np.arange(len(sets))

    for q in range(1, len(sets)):
        least = -(-PART * sizes[q] // WHOLE)
        low = np.searchsorted(sizes, least)
        if low >= q or (group[low : q + 1] == group[q]).all():
            continue
        mine = of[ends[q] - sizes[q] : ends[q]]
        mine = mine[np.argsort(lengths[mine])]
        long = min(int(least) - 1, int(least / (0.1 * np.log2(lengths[mine[-1]] + 1) + 1)))
        short, probed = mine[: len(mine) - long], mine[len(mine) - long :]
        n = lengths[short]
        ids = lists[np.repeat(starts[short] - np.cumsum(n) + n, n) + np.arange(n.sum())]
        seen = np.bincount(ids, minlength=len(sets))[:q]
        seen[:low] = 0
        reach = np.flatnonzero(seen >= max(least - long, 1))
        reach = reach[group[reach] != group[q]]
        if not len(reach):
            continue
        overlap = seen[reach]
        for x in probed[::-1]:
            entries = lists[starts[x] : starts[x] + lengths[x]]
            at = np.minimum(np.searchsorted(entries, reach), len(entries) - 1)
            overlap = overlap + (entries[at] == reach)
        union = sizes[q] + sizes[reach] - overlap
        for i in reach[overlap * WHOLE >= union * PART]:
            if group[i] != group[q]:
                group[group == group[i]] = group[q]
                yield int(order[i]), int(order[q])


def hopeful(outlines: list[bytes | None]) -> np.ndarray:
    """Which sets may be linked with another, as far as their outlines tell."""
    if None in outlines:
        return np.ones(len(outlines), bool)
    counts = np.frombuffer(b"".join(outlines), np.uint8).reshape(len(outlines), OUTLINE)
    sizes = counts.sum(axis=1, dtype=np.int64)
    may = np.zeros(len(outlines), bool)
    for i in range(1, len(outlines)):
        overlap = np.minimum(counts[:i], counts[i]).sum(axis=1, dtype=np.int64)
        near = overlap * WHOLE >= (sizes[:i] + sizes[i] - overlap) * PART
        may[:i] |= near
        may[i] |= near.any()
    return may


def _by_cell(batches: Iterable[pa.RecordBatch], data: str) -> Iterator[tuple[int, dict[int, bytes]]]:
    """Cell and data by set_id of each part. Rows of a part follow each other."""
    sets: dict[int, bytes] = {}
    part = None
    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in ("cell", "part", "set_id", data)), strict=True):
            if row[:2] != part:
                if len(sets) > 1:
                    yield part[0], sets
                sets, part = {}, row[:2]
            sets[row[2]] = row[3]
    if len(sets) > 1:
        yield part[0], sets


def _hopeful_members(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for cell, sets in _by_cell(batches, "outline"):
        ids = np.array(list(sets))[hopeful(list(sets.values()))]
        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), cell)), pa.array(ids)], ["cell", "set_id"])


def _links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, sets in _by_cell(batches, "shingles"):
        ids = list(sets)
        found = [(ids[a], ids[b]) for a, b in linked_pairs([np.frombuffer(s, np.uint64) for s in sets.values()])]
        yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], ["a", "b"])


def _met(cells: DataFrame, sets: DataFrame) -> DataFrame:
    """The parts of the cells with the data of their sets, part after part. A set
    with many copies goes to each of its cells once."""
    return in_parts(cells, "set_id", BLOCK).join(sets.dropDuplicates(["set_id"]), "set_id").repartition("cell", "part").sortWithinPartitions("cell", "part")


def set_links(documents: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between sets, a and b, that connect every group of linked sets.
    Outlines go to the cells first, and shingles only where they leave hope."""
    alike = f"(_last >> 52) - (cell >> 52) <= {SIZES_APART}"
    met = checkpointed(shared_cells(_prefixes(documents), "shingle", "set_id", alike))
    cells = checkpointed(_met(met, sets.select("set_id", "outline")).mapInArrow(_hopeful_members, "cell long, set_id long").distinct())
    return _met(cells, _members(documents, cells)).mapInArrow(_links, "a long, b long")


def duplicate_groups(documents: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest doc_id of the group."""
    sets = checkpointed(document_sets(documents))
    groups = connected_components(set_links(documents, sets)).select(F.col("vertex").alias("set_id"), F.col("component").alias("group"))
    members = sets.drop("outline").join(groups, "set_id", "left").withColumn("group", F.coalesce("group", "set_id"))
    least = members.groupBy("group").agg(F.min("doc_id").alias("component_id")).where("group is not null")
    return members.join(least, "group", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """The documents without near-duplicates: of each group the one with the
    smallest doc_id stays. Documents without a doc_id stay, and rows that repeat
    a doc_id count as one document."""
    extra = duplicate_groups(documents).where("component_id < doc_id").select("doc_id").distinct()
    return documents.join(extra, "doc_id", "left_anti").select(documents.columns)
