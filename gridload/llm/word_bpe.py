"""Byte-pair encoding of words with a compiled lexicon, and decoding.

The tokenizer file holds a vocabulary whose last piece of a word is marked and
which sees lower-case text without white space. Its whole words are the
frequent ones: they are compiled into an automaton that gives their ids, and
workers map its file into memory. Other words are merged pair by pair, lowest
rank first, once per word and worker.

Defined cases: a NULL text is empty and gives no ids; special tokens spelt out
in a text become their ids; every row gives one row; an empty table gives an
empty result. Only doc_id and text are used.
"""

from __future__ import annotations

import json
import mmap
import os
import tempfile
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridload.llm.batches import pieces
from gridload.llm.lexicon import compile_lexicon, lookup

WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
END = "</w>"
# Words that a worker remembers before it starts over.
REMEMBERED = 300_000


def byte_letters() -> list[str]:
    """The letter that stands for each byte: printable ones for themselves, the
    others, in order, for the code points from 256."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class Vocabulary:
    """Pieces, merges and special tokens of a tokenizer file."""

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        self.ids: dict[str, int] = dict(parsed["model"]["vocab"])
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.pieces = {i: piece for piece, i in (self.ids | self.special).items()}
        merges = (m if isinstance(m, list) else m.split(" ") for m in parsed["model"]["merges"])
        rows = [(self.ids[a] << 32 | self.ids[b], rank, self.ids[a + b]) for rank, (a, b) in enumerate(merges)]
        # Sorted by pair of ids; the last entry stands for all pairs without a merge.
        self.pairs, self.ranks, self.joined = np.array([*sorted(rows), (1 << 62, len(rows), 0)], np.int64).T.copy()
        self.letters = byte_letters()
        self.inner = np.array([self.ids[c] for c in self.letters])
        self.last = np.array([self.ids[c + END] for c in self.letters])

    def merge(self, words: list[bytes]) -> list[np.ndarray]:
        """Ids of each word. Every round joins, in all words at once, each
        word's pair of the lowest rank wherever it occurs, until none is left."""
        if not words:
            return []
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        data = np.frombuffer(b"".join(words), np.uint8)
        parts, of = self.inner[data], np.repeat(np.arange(len(words)), sizes)
        ends = np.cumsum(sizes) - 1
        parts[ends] = self.last[data[ends]]
        done: list[tuple[np.ndarray, np.ndarray]] = []
        none = len(self.ranks) - 1
        while len(parts):
            at = np.searchsorted(self.pairs, parts[:-1] << 32 | parts[1:])
            at[(self.pairs[at] != (parts[:-1] << 32 | parts[1:])) | (of[:-1] != of[1:])] = none
            at = np.append(at, none)
            rank = self.ranks[at]
            starts = np.flatnonzero(np.diff(of, prepend=-1))
            best = np.repeat(np.minimum.reduceat(rank, starts), np.diff(starts, append=len(of)))
            ended = best == none
            if ended.any():
                done.append((of[ended], parts[ended]))
            join = np.flatnonzero((rank == best) & ~ended)
            # Of pairs that overlap, as in aaa, every other one is joined.
            run = np.cumsum(np.diff(join, prepend=-2) != 1) - 1
            first = np.flatnonzero(np.diff(run, prepend=-1))
            join = join[(np.arange(len(join)) - first[run]) % 2 == 0] if len(join) else join
            parts[join] = self.joined[at[join]]
            keep = ~ended
            keep[join + 1] = False
            parts, of = parts[keep], of[keep]
        of, parts = (np.concatenate(x) for x in zip(*done, strict=True))
        order = np.argsort(of, kind="stable")
        return np.split(parts[order], np.cumsum(np.bincount(of, minlength=len(words)))[:-1])

    def whole_words(self) -> list[tuple[bytes, int]]:
        """The words that are one piece, sorted, with their ids."""
        values = {letter: b for b, letter in enumerate(self.letters)}
        words = sorted(bytes(values[c] for c in p[: -len(END)]) for p in self.ids if p.endswith(END) and len(p) > len(END))
        return [(w, int(ids[0])) for w, ids in zip(words, self.merge(words), strict=True) if len(ids) == 1]


class Encoder:
    """Encodes texts in a worker."""

    def __init__(self, vocabulary: Vocabulary, tables: np.ndarray, ids: np.ndarray):
        self.vocabulary, self.tables, self.ids = vocabulary, tables, ids
        self.words: dict[str, tuple[bytes, str]] = {}
        self.chunks: dict[str, tuple[bytes, str]] = {}
        self.special = regex.compile("(" + "|".join(map(regex.escape, vocabulary.special)) + ")") if vocabulary.special else None

    def _split(self, chunk: str) -> list[str]:
        """Words of a chunk of text; a special token has a space before it."""
        parts = self.special.split(chunk) if self.special else [chunk]
        words: list[str] = []
        for i, part in enumerate(parts):
            if i % 2:
                words.append(" " + part)
            elif part:
                # Letters are made small one by one, so no sigma becomes a final one.
                words += WORD.findall(unicodedata.normalize("NFC", part).replace("Σ", "σ").lower())
        return words

    def _learn(self, words: list[str]) -> None:
        pieces = self.vocabulary.pieces
        for word in [w for w in words if w[0] == " "]:
            code = self.vocabulary.special[word[1:]]
            self.words[word] = np.array([code], "<u4").tobytes(), word
        words = [w for w in words if w[0] != " "]
        coded = [w.encode("utf-8") for w in words]
        ranks = lookup(self.tables, coded).tolist()
        merged = iter(self.vocabulary.merge([c for c, rank in zip(coded, ranks, strict=True) if rank < 0]))
        for word, rank in zip(words, ranks, strict=True):
            ids = self.ids[rank : rank + 1] if rank >= 0 else next(merged)
            self.words[word] = ids.astype("<u4").tobytes(), "".join([" " + pieces[i] for i in ids.tolist()])

    def encode(self, texts: list[str | None]) -> tuple[list[bytes], list[str]]:
        """Packed ids and decoded text of each text. No word holds a space or a
        line end, so what lies between them is encoded once."""
        rows = [(text or "").replace("\n", " ").split(" ") for text in texts]
        if len(self.chunks) > REMEMBERED:
            self.chunks.clear()
            self.words.clear()
        new = {c: self._split(c) for c in set().union(*rows) if c not in self.chunks}
        self._learn([w for w in set().union(*new.values()) if w not in self.words])
        for chunk, words in new.items():
            found = [self.words[w] for w in words]
            self.chunks[chunk] = found[0] if len(found) == 1 else (b"".join([f[0] for f in found]), "".join([f[1] for f in found]))
        entries = [[self.chunks[c] for c in row] for row in rows]
        return [b"".join([e[0] for e in row]) for row in entries], ["".join([e[1] for e in row])[1:] for row in entries]


def mapped(table: np.ndarray) -> np.ndarray:
    """The same numbers in a file mapped into memory, which the system may drop
    and read again. The file has no name and goes with the worker."""
    with tempfile.TemporaryFile() as f:
        f.write(table.tobytes())
        f.flush()
        return np.frombuffer(mmap.mmap(f.fileno(), 0, access=mmap.ACCESS_READ), table.dtype).reshape(table.shape)


def encode_documents(documents: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """doc_id, n_tokens, ids (little-endian unsigned 32-bit integers) and
    decoded, the pieces joined by spaces. The tokenizer file is read where this
    is called; it defaults to word_bpe_49k.json in TOKENIZER_DIR."""
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        definition = f.read()
    vocabulary = Vocabulary(definition)
    words, ids = zip(*vocabulary.whole_words(), strict=True)
    shared = documents.sparkSession.sparkContext.broadcast((definition, compile_lexicon(words), np.array(ids)))

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        definition, tables, ids = shared.value
        encoder = Encoder(Vocabulary(definition), mapped(tables), ids)
        for batch in pieces(batches):
            packed, decoded = encoder.encode(batch.column("text").to_pylist())
            counts = pa.array([len(p) // 4 for p in packed], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), counts, pa.array(packed, pa.binary()), pa.array(decoded, pa.string())],
                ["doc_id", "n_tokens", "ids", "decoded"],
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, n_tokens long, ids binary, decoded string")


def encoding_report(documents: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text."""
    return encode_documents(documents, tokenizer_file).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )
