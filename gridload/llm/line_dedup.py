"""Removal of lines that repeat an earlier line, exactly or nearly.

A line goes when an earlier line of the corpus, by doc_id and place, equals it
or is within EDITS edits of it. An edit changes, adds or drops one UTF-8 byte or,
between lines of at least MIN_WORDS words, one whole word. Lines under MIN_BYTES
bytes go only when they are equal: short lines are close by chance. Blank lines
hold no text and stay, as they part paragraphs.

Near lines are found by a segment-partition join. Every line is cut into one
segment more than there may be edits, by words or, if it has few, by bytes. So a
line within that distance holds at least one segment unchanged, at a place that the
lengths bound. Lines index their segments, look up the substrings that may match
the segments of lines of equal or smaller length, and lines that meet are compared
by a banded bit-parallel edit distance. Lines with the same segment are told apart
first by their letters or words: within one edit, dropping one from either or both
leaves the same ones.

Defined cases: NULL and empty texts stay as they are; a repeated row (same
doc_id and text) counts as the same lines; in a document without doc_id lines
count as later than all others; a document of which no line is left is dropped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridload.llm.batches import pieces, text_bytes
from gridload.llm.cells import in_parts, is_wanted, shared_cells, wanted
from gridload.llm.line_cleaning import with_text
from gridload.llm.shingles import BYTE, SPACE, mixed, powers
from gridload.sources.tables import checkpointed

EDITS = 1
# Shortest lines that are searched for near matches.
MIN_BYTES = 40
# Words of the shortest lines in which a whole word may differ.
MIN_WORDS = 8
# Lines that one task compares with each other at a time.
BLOCK = 5_000
STEP = 0x9E3779B97F4A7C15


class Lines:
    """Lines of a batch of texts that aren't blank and have at least so many
    bytes, with hashes of any part of them."""

    def __init__(self, texts: pa.Array, least: int = 1):
        self.data, offsets = text_bytes(texts)
        breaks = np.flatnonzero(self.data == 10)
        edges = np.union1d(offsets[:-1], breaks + 1)  # where a line or text begins
        ends = np.append(edges[1:], len(self.data))
        ends = ends - ((ends > edges) & (self.data[np.maximum(ends - 1, 0)] == 10)) if len(self.data) else ends
        self.text = np.searchsorted(offsets, edges, side="right") - 1
        self.text = np.minimum(self.text, max(len(offsets) - 2, 0))
        self.place = np.arange(len(edges)) - np.searchsorted(edges, offsets[:-1])[self.text] if len(edges) else edges
        letters = np.concatenate([[0], np.cumsum(~SPACE[self.data])])
        long = (ends - edges >= least) & (letters[ends] > letters[edges])
        self.start, self.size, self.text, self.place = edges[long], (ends - edges)[long], self.text[long], self.place[long]
        self.total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE[self.data] * powers(len(self.data)), dtype=np.uint64)])
        inverse = np.full(len(self.data), pow(STEP, -1, 1 << 64), np.uint64)
        inverse[:1] = 1
        self.inverse = np.cumprod(inverse, dtype=np.uint64)

    def keep_first(self) -> None:
        """Keep one of equal lines."""
        first = np.sort(np.unique(self.part(self.start, self.size), return_index=True)[1])
        self.start, self.size, self.text, self.place = (x[first] for x in (self.start, self.size, self.text, self.place))

    def part(self, start: np.ndarray, size: np.ndarray) -> np.ndarray:
        return mixed((self.total[start + size] - self.total[start]) * self.inverse[start] + size.astype(np.uint64))

    def by_bytes(self) -> tuple[np.ndarray, Callable[..., np.ndarray]]:
        """Bytes of each line, and hashes of so many bytes from a place in it."""
        return self.size, lambda of, at, n: self.part(self.start[of] + at, n)

    def by_words(self) -> tuple[np.ndarray, Callable[..., np.ndarray]]:
        """The same for words, which single spaces part."""
        spaces = np.append(np.flatnonzero(self.data == 32), len(self.data))
        end = self.start + self.size
        first = np.searchsorted(spaces, self.start)
        words = np.searchsorted(spaces[:-1], end) - first + 1

        def part(of: np.ndarray, at: np.ndarray, n: np.ndarray) -> np.ndarray:
            start = np.where(at > 0, spaces[first[of] + at - 1] + 1, self.start[of])
            return self.part(start, np.where(at + n < words[of], spaces[first[of] + at + n - 1], end[of]) - start)

        return words, part


def segments(size: np.ndarray, edits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Start and length of the segments of lines of the given sizes."""
    short = size // (edits + 1)
    longer = size - short * (edits + 1)  # so many last segments have a byte more
    lengths = [short + (i >= edits + 1 - longer) for i in range(edits + 1)]
    return [(sum(lengths[:i], np.zeros_like(size)), lengths[i]) for i in range(edits + 1)]


def segment_keys(lines: Lines, edits: int = EDITS) -> tuple[np.ndarray, np.ndarray]:
    """Keys under which lines meet, and the line of each. The key of a segment
    holds its number and its line's length; a longer line uses the keys that the
    segments of a shorter one may have in it. A changed byte, even a space, touches
    one word of the shorter line, so lines with enough words need no keys by bytes."""
    keys, owners = [], []
    words, part_of_words = lines.by_words()
    for sizes, part, least, every in (
        (*lines.by_bytes(), 0, np.flatnonzero(words < MIN_WORDS + edits)),
        (words, part_of_words, MIN_WORDS, np.flatnonzero(words >= MIN_WORDS)),
    ):
        for less in range(edits + 1):
            size = sizes[every] - less
            for i, (start, length) in enumerate(segments(size, edits)):
                left, right = i, edits - i  # edits that may lie before and after
                for shift in range(max(-left, less - right), min(left, less + right) + 1):
                    at = start + shift
                    fits = (at >= 0) & (at + length <= sizes[every]) & (size >= least)
                    name = mixed(size[fits].astype(np.uint64) * np.uint64(edits + 1) + np.uint64(i))
                    keys.append(mixed(part(every[fits], at[fits], length[fits]) ^ name))
                    owners.append(every[fits])
    return np.concatenate(keys), np.concatenate(owners)


def within(a: Sequence, b: Sequence, edits: int) -> bool:
    """Whether the edit distance is at most `edits`. The bits of a number stand
    for a band of cells along the diagonal and tell where the distance rises or
    falls downwards; one step moves the whole band by an item of b."""
    if abs(len(a) - len(b)) > edits:
        return False
    if len(a) <= edits or a == b:
        return True
    width = 2 * edits + 2
    band = (1 << width) - 1
    places: dict = {}
    for i, c in enumerate(a):
        places[c] = places.get(c, 0) | 1 << (i + width)
    up, down, distance = band & ~((1 << edits + 1) - 1), 0, edits
    edge = width - 1
    for j, c in enumerate(b):
        equal = places.get(c, 0) >> (edits + 1 + j) & band
        zero = (((equal & up) + up) ^ up | equal | down) & band
        rise, fall = (down | ~(zero | up)) & band, zero & up
        if j < len(a) - edits:
            distance += not zero >> edge & 1
        else:
            edge -= 1
            distance += (rise >> edge & 1) - (fall >> edge & 1)
        up, down = (fall | ~(zero >> 1 | rise)) & band, zero >> 1 & rise
    return distance <= edits


def _bags(items: np.ndarray, edits: int) -> np.ndarray:
    """Sums over the hashes of a line's items with up to `edits` of them dropped."""
    bags = np.sum(items, dtype=np.uint64, keepdims=True)
    items = np.unique(items)
    for _ in range(edits):
        bags = np.unique(np.concatenate([bags, (bags[:, None] - items).ravel()]))
    return bags


def _close(lines: list[Sequence], hashes: Iterable[np.ndarray], edits: int) -> set[int]:
    """Places of the lines that are close to an earlier one, each given by its
    items and their hashes."""
    bags = [_bags(items, edits) for items in hashes]
    flat = np.concatenate([np.zeros(0, np.uint64), *bags])
    owner = np.repeat(np.arange(len(bags)), [len(x) for x in bags])
    order = np.argsort(flat, kind="stable")
    edges = np.flatnonzero(np.diff(flat[order]) != 0) + 1
    starts, ends = np.append(0, edges), np.append(edges, len(flat))
    found: set[int] = set()
    apart: set[tuple[int, int]] = set()
    for start, end in zip(starts[ends - starts > 1].tolist(), ends[ends - starts > 1].tolist(), strict=True):
        alike = owner[order[start:end]].tolist()
        for at, later in enumerate(alike):
            for earlier in alike[:at] if later not in found else ():
                if (earlier, later) in apart:
                    continue
                if within(lines[earlier], lines[later], edits):
                    found.add(later)
                    break
                apart.add((earlier, later))
    return found


def repeated_lines(lines: list[tuple[tuple, int, bytes]], edits: int = EDITS) -> Iterator[int]:
    """Ids of the lines, given as (order, id, text), that are close to an earlier
    one."""
    lines = sorted(lines)
    texts = [line for _, _, line in lines]
    for at in _close(texts, (BYTE[np.frombuffer(line, np.uint8)] for line in texts), edits):
        yield lines[at][1]
    long = [at for at, line in enumerate(texts) if line.count(b" ") + 1 >= MIN_WORDS]
    words = [tuple(texts[at].split(b" ")) for at in long]
    for at in _close(words, (mixed(np.array([hash(word) for word in line]).view(np.uint64)) for line in words), edits):
        yield lines[long[at]][1]


def _search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated lines in each task's cells. Rows of a cell follow each other."""
    rows: list[tuple[tuple, int, bytes]] = []
    cell = None

    def found() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(sorted(set(repeated_lines(rows))) if len(rows) > 1 else [], pa.int64())], ["line"])

    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in ("cell", "part", "late", "doc_id", "place", "line", "bytes")), strict=True):
            if row[:2] != cell:
                yield found()
                rows, cell = [], row[:2]
            rows.append((row[2:5], row[5], row[6]))
    yield found()


def _places(documents: DataFrame) -> DataFrame:
    """Every line: doc_id, text_key, place and line, its hash."""

    def split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            lines = Lines(batch.column("text"))
            at = pa.array(lines.text)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(at), batch.column("text_key").take(at), pa.array(lines.place), pa.array(lines.part(lines.start, lines.size).view(np.int64))],
                ["doc_id", "text_key", "place", "line"],
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", _key(), "text").mapInArrow(split, f"doc_id {kind}, text_key long, place long, line long")


def _key() -> Column:
    return F.xxhash64("text").alias("text_key")


def _segments(documents: DataFrame) -> DataFrame:
    """Keys of the segments of every long line: key and line."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            lines = Lines(batch.column("text"), MIN_BYTES)
            lines.keep_first()
            keys, owners = segment_keys(lines)
            names = lines.part(lines.start, lines.size).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(names[owners])], ["key", "line"])

    return documents.select("text").mapInArrow(cut, "key long, line long")


def _texts(documents: DataFrame, cells: DataFrame) -> DataFrame:
    """Bytes of the lines in cells, and of a few others: line and bytes."""
    shared = documents.sparkSession.sparkContext.broadcast(wanted(cells, "line"))

    def choose(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            lines = Lines(batch.column("text"), MIN_BYTES)
            lines.keep_first()
            names = lines.part(lines.start, lines.size).view(np.int64)
            some = np.flatnonzero(is_wanted(shared.value, names))
            data = [lines.data[s : s + n].tobytes() for s, n in zip(lines.start[some], lines.size[some], strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(names[some]), pa.array(data, pa.binary())], ["line", "bytes"])

    return documents.select("text").mapInArrow(choose, "line long, bytes binary").dropDuplicates(["line"])


def repeated_places(documents: DataFrame) -> DataFrame:
    """The lines to remove: doc_id, text_key and their places in the text."""
    places = checkpointed(_places(documents))
    order = F.struct(F.col("doc_id").isNull().alias("late"), "doc_id", "place")
    firsts = places.groupBy("line").agg(F.min(order).alias("first"))
    cells = checkpointed(shared_cells(_segments(documents), "key", "line"))
    met = (
        in_parts(cells, "line", BLOCK).join(_texts(documents, cells).join(firsts, "line"), "line")
        .select("cell", "part", "first.*", "line", "bytes").repartition("cell", "part").sortWithinPartitions("cell", "part")
    )
    near = met.mapInArrow(_search, "line long").distinct().withColumn("near", F.lit(True))
    return (
        places.join(firsts.join(near, "line", "left"), "line")
        .where(F.col("near") | (order > F.col("first")))
        .groupBy("doc_id", "text_key").agg(F.collect_set("place").alias("places"))
    )


def drop_repeated_lines(documents: DataFrame) -> DataFrame:
    """The documents without the lines that repeat earlier ones; same columns."""
    gone = repeated_places(documents).withColumnRenamed("doc_id", "id")
    whole = documents.select(F.struct(*documents.columns).alias("document"))
    same = F.col("document.doc_id").eqNullSafe(F.col("id")) & (F.xxhash64("document.text") == F.col("text_key"))
    lines = F.filter(F.split("document.text", "\n"), lambda line, i: ~F.array_contains("places", i.cast("long")))
    text = F.when(F.col("places").isNull(), F.col("document.text")).otherwise(F.array_join(lines, "\n"))
    left = whole.join(gone, same, "left").select("document", text.alias("left"), F.col("places").isNull().alias("whole"))
    return with_text(left.where(F.col("whole") | F.col("left").rlike(r"\S")), F.col("left"), documents)
