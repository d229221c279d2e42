"""Language of texts from a linear-chain conditional random field over words.

Every word gets one label per language from a sum of learned weights: its
three-byte runs, in which a space marks the beginning and the end of the word
and so makes them affixes, and the word itself as an entry of a lexicon.
Learned transitions say how often the language changes from word to word, and
the forward-backward algorithm gives each word's probabilities in its context.
So mixed texts are labelled word by word, and the language of a text is the one
with the highest mean. Chains are up to CHAIN words long.

The field is trained on a sample of whole texts, SAMPLE rows for each language,
joined into one stream so that languages change within chains.

Defined cases: a text that is NULL or holds no letter is `und` with score 0, as
is every text when there is nothing to learn from; languages that tie rank in
alphabetical order; repeated rows get equal results. Only doc_id, text and, for
training, lang are used.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridload.llm.batches import pieces, text_bytes
from gridload.llm.shingles import SPACE, word_hashes

CHAIN = 64
SAMPLE = 300
ROUNDS = 6
RATE = 0.3
TABLE = 1 << 16
UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Numbers of all runs, where each word's begin, number of each word, and
    where each text's words begin and the last end."""
    ended = pc.binary_join_element_wise(pc.fill_null(pc.utf8_lower(texts), ""), "\n", "")
    words, bounds = word_hashes(ended)
    data, _ = text_bytes(ended)
    space = SPACE[data]
    codes = np.where(space, 32, data).astype(np.uint32)
    runs = codes << 8
    runs[1:] |= codes[:-1] << 16
    runs[:1] |= 32 << 16
    runs[:-1] |= codes[1:]
    begins = ~space
    begins[1:] &= space[:-1]
    starts = np.cumsum(~space)[begins] - 1
    return (runs[~space] * np.uint32(2654435761)) >> np.uint32(16), starts, (words & np.uint64(TABLE - 1)).astype(np.int64), bounds


@dataclass
class Field:
    """Languages and weights: of runs, of words, and of one after another."""

    languages: list[str]
    runs: np.ndarray
    words: np.ndarray
    moves: np.ndarray

    def potentials(self, runs: np.ndarray, starts: np.ndarray, words: np.ndarray) -> np.ndarray:
        if not len(words):
            return np.zeros((0, len(self.languages)), np.float32)
        score = np.add.reduceat(self.runs[runs], starts, axis=0) + self.words[words]
        return np.exp(np.clip(score - score.max(axis=1, keepdims=True), -30, 0))

    def marginals(self, potentials: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probabilities of chains x words x languages, and the expected moves."""
        move = np.exp(self.moves)
        n, length, k = potentials.shape
        forward, backward = np.empty_like(potentials), np.ones_like(potentials)
        state = np.full((n, k), 1 / k, potentials.dtype)
        for i in range(length):
            state = (state @ move if i else state) * potentials[:, i]
            state /= state.sum(axis=1, keepdims=True)
            forward[:, i] = state
        expected = np.zeros((k, k))
        for i in range(length - 2, -1, -1):
            after = potentials[:, i + 1] * backward[:, i + 1]
            state = after @ move.T
            backward[:, i] = state / state.sum(axis=1, keepdims=True)
            total = ((forward[:, i] @ move) * after).sum(axis=1, keepdims=True)
            expected += (forward[:, i] / total).T @ after * move
        both = forward * backward
        return both / both.sum(axis=2, keepdims=True), expected

    def label(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Probabilities of every word, and where each text's words begin."""
        runs, starts, words, bounds = features(texts)
        potentials = self.potentials(runs, starts, words)
        sizes = np.diff(bounds)
        chains = -(-sizes // CHAIN)
        first = (np.cumsum(chains) - chains) * CHAIN
        at = np.repeat(first - bounds[:-1], sizes) + np.arange(len(words))
        padded = np.ones((int(chains.sum()) * CHAIN, len(self.languages)), np.float32)
        padded[at] = potentials
        return self.marginals(padded.reshape(-1, CHAIN, len(self.languages)))[0].reshape(padded.shape)[at], bounds


def train(texts: pa.Array, labels: list[str]) -> Field:
    """Fit a field to labelled texts by gradient steps on the likelihood."""
    languages = sorted(set(labels))
    k = len(languages)
    field = Field(languages, np.zeros((TABLE, k), np.float32), np.zeros((TABLE, k), np.float32), np.zeros((k, k), np.float32))
    runs, starts, words, bounds = features(texts)
    truth = np.repeat([languages.index(x) for x in labels], np.diff(bounds))
    total = len(words) // CHAIN * CHAIN  # the rest of a chain is left out
    if k < 2 or not total:
        return field
    truth, words, starts = truth[:total], words[:total], starts[: total + 1]
    runs = runs[: starts[total]] if len(starts) > total else runs
    starts = starts[:total]
    lengths = np.diff(starts, append=len(runs))
    moves = np.zeros((k, k))
    chained = truth.reshape(-1, CHAIN)
    np.add.at(moves, (chained[:, :-1].ravel(), chained[:, 1:].ravel()), 1)
    squares = [np.full_like(w, 1e-6) for w in (field.runs, field.words, field.moves)]
    for _ in range(ROUNDS):
        found, expected = field.marginals(field.potentials(runs, starts, words).reshape(-1, CHAIN, k))
        miss = (np.eye(k)[truth] - found.reshape(-1, k)) / total
        spread = np.repeat(miss, lengths, axis=0)
        steps = [
            np.stack([np.bincount(runs, spread[:, i], TABLE) for i in range(k)], axis=1),
            np.stack([np.bincount(words, miss[:, i], TABLE) for i in range(k)], axis=1),
            (moves - expected) / total,
        ]
        for weights, square, step in zip((field.runs, field.words, field.moves), squares, steps, strict=True):
            square += step**2
            weights += RATE * step / np.sqrt(square)
    return field


def sample(labelled: DataFrame) -> DataFrame:
    """Up to SAMPLE rows of each language, chosen and ordered by a hash."""
    place = F.xxhash64("text")
    ranked = labelled.where("lang is not null and text is not null").select("lang", "text", place.alias("place"))
    return (
        ranked.withColumn("n", F.row_number().over(Window.partitionBy("lang").orderBy("place")))
        .where(F.col("n") <= SAMPLE).orderBy("place").select("lang", "text")
    )


def detect_languages(documents: DataFrame, labelled: DataFrame) -> DataFrame:
    """doc_id, lang_pred and score (the mean probability of that language) of
    every document, learnt from the labelled ones."""
    known = sample(labelled).toArrow()
    field = train(known["text"].combine_chunks(), known["lang"].to_pylist())
    shared = documents.sparkSession.sparkContext.broadcast(field)

    def detect(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        field = shared.value
        for batch in pieces(batches, size=1 << 20):
            texts = batch.column("text")
            languages, scores = [UNKNOWN] * batch.num_rows, [0.0] * batch.num_rows
            if field.languages:
                found, bounds = field.label(texts)
                for i, text in enumerate(texts.to_pylist()):
                    if text and LETTER.search(text):
                        mean = found[bounds[i] : bounds[i + 1]].mean(axis=0, dtype=np.float64)
                        languages[i], scores[i] = field.languages[int(mean.argmax())], min(1.0, float(mean.max()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(languages), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(detect, f"doc_id {kind}, lang_pred string, score double")


def fold(doc_id: Column, folds: int) -> Column:
    """Number of the fold that a document belongs to, from its id alone."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(0))


def language_report(documents: DataFrame) -> DataFrame:
    """Languages of all documents, learnt from three of four folds."""
    held_out = lambda: fold(F.col("doc_id"), 4) == 2
    return detect_languages(documents, documents.where(~held_out())).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
