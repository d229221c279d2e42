"""Credentials in text: known forms, and random-looking strings by entropy.

Known forms are assignments to names such as password or token, access keys
and long hexadecimal strings. Beyond them, every long run of key characters is
measured with a sliding window: the Shannon entropy of the window is kept up
to date from the counts of the characters that enter and leave. A string
counts as a secret when some window of a character class reaches the class's
threshold and no allow-list pattern matches.

Defined cases: a NULL text is empty and has no spans; every row gives one row;
columns of the input other than doc_id and text are not used.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridload.llm.spans import Kind, labelled, redacted, with_spans

ASSIGNMENT = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]++)"""

KNOWN = [
    Kind("assign", ASSIGNMENT, lambda m: F.length(F.regexp_extract(m, ASSIGNMENT, 1)) >= 8),
    Kind("access", r"AKIA[A-Z0-9]++", lambda m: F.length(m) >= 16, "AKIA"),
    Kind("hex", r"(?<![0-9a-f])[0-9a-f]{32,}+"),
]

# Window lengths. A string is measured with the longest one that fits into it.
SHORT, WINDOW = 16, 20
# Character classes, what a run must hold besides, and the bits per character
# that a window of each length must reach: 99 of 100 random strings do, of 16
# characters for the first class, 32 for the next two, as base32 has them, and
# 62 for the fourth. Strings that lack a kind of character need more, as words
# joined by hyphens come close.
CLASSES = [
    (r"[0-9a-fA-F]", [], {SHORT: 2.65, WINDOW: 2.9}),
    (r"[A-Z0-9]", ["[A-Z]", "[0-9]"], {SHORT: 3.07, WINDOW: 3.34}),
    (r"[a-z0-9]", ["[a-z]", "[0-9]"], {SHORT: 3.07, WINDOW: 3.34}),
    (r"[A-Za-z0-9+/_-]", ["[A-Z]", "[a-z]", "[0-9]"], {SHORT: 3.32, WINDOW: 3.64}),
    (r"[A-Za-z0-9+/_-]", [], {WINDOW: 3.9}),
]
# Strings that look random and aren't secret: identifiers, placeholders, alphabets.
ALLOWED = [
    r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$",
    r"(?i)example|placeholder|your[_-]",
    r"(?i)abcdefghij|0123456789",
    r"^[0-9+/_-]+$",
    r"^[A-Za-z+/_-]+$",
]


def _term(n: Column) -> Column:
    return F.when(n > 0, n * F.log2(n.cast("double"))).otherwise(F.lit(0.0))


def window_entropy(value: Column) -> Column:
    """Highest Shannon entropy of any window of the string, in bits per
    character; NULL for a string shorter than the shortest window."""

    window = F.when(F.length(value) >= WINDOW, WINDOW).otherwise(SHORT)

    def count(chars: Column, at: Column, c: Column) -> Column:
        return F.size(F.filter(F.slice(chars, at, window), lambda x: x == c))

    def slide(chars: Column) -> Column:
        first = F.slice(chars, 1, window)
        total = F.aggregate(F.array_distinct(first), F.lit(0.0), lambda t, c: t + _term(count(chars, F.lit(1), c)))

        def step(state: Column, at: Column) -> Column:
            leaves, enters = F.element_at(chars, at), F.element_at(chars, at + window)
            n_out, n_in = count(chars, at, leaves), count(chars, at, enters)
            now = F.when(leaves == enters, state["now"]).otherwise(
                state["now"] - _term(n_out) + _term(n_out - 1) - _term(n_in) + _term(n_in + 1)
            )
            return F.transform(F.array(now), lambda x: F.struct(x.alias("now"), F.least(x, state["least"]).alias("least")))[0]

        start = F.transform(F.array(total), lambda x: F.struct(x.alias("now"), x.alias("least")))[0]
        steps = F.when(F.size(chars) > window, F.sequence(F.lit(1), F.size(chars) - window)).otherwise(F.array().cast("array<int>"))
        return F.aggregate(steps, start, step, lambda s: F.log2(window.cast("double")) - s["least"] / window)

    whole = F.array(F.split(value, ""))
    return F.when(F.length(value) >= SHORT, F.transform(whole, slide)[0])


def looks_random(value: Column) -> Column:
    """Whether some run of a character class reaches the class's entropy."""

    def hit(chars: str, needs: list[str], bits: dict[int, float]) -> Column:
        def reaches(run: Column) -> Column:
            enough = window_entropy(run) >= F.when(F.length(run) >= WINDOW, bits[WINDOW]).otherwise(bits.get(SHORT))
            return F.when(reduce(and_, (run.rlike(p) for p in needs), F.lit(True)), enough).otherwise(F.lit(False))

        return F.exists(F.regexp_extract_all(value, F.lit(f"{chars}{{{min(bits)},}}+"), F.lit(0)), reaches)

    hits = [hit(*c) for c in CLASSES]
    allowed = [value.rlike(p) for p in ALLOWED]
    return F.when(F.greatest(*allowed), F.lit(False)).otherwise(F.coalesce(F.greatest(*hits), F.lit(False)))


RANDOM = Kind("entropy", rf"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{{{SHORT},}}+", looks_random)


def find_secrets(documents: DataFrame) -> DataFrame:
    """One row per document with the spans of each kind: assign, access, hex
    and entropy. The latter leaves out strings that a known form covers."""
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = with_spans(texts, "text", [*KNOWN, RANDOM])
    known = F.concat(*(F.col(k.name) for k in KNOWN))
    return found.withColumn(
        "entropy",
        F.filter("entropy", lambda s: ~F.exists(known, lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"]))),
    )


def redact_secrets(documents: DataFrame) -> DataFrame:
    """Documents as doc_id and text, with every secret replaced by its kind."""
    labels = F.concat(*(labelled(k.name) for k in [*KNOWN, RANDOM]))
    return find_secrets(documents).select("doc_id", redacted(F.col("text"), labels).alias("text"))


def _ordered(kind: str, rank: int) -> Column:
    written = lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"])
    return F.transform(kind, lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), written(s).alias("text")))


def _joined(kinds: list[str]) -> Column:
    spans = F.concat(*(_ordered(kind, rank) for rank, kind in enumerate(kinds)))
    return F.array_join(F.array_sort(spans)["text"], ",")


def secret_report(documents: DataFrame) -> DataFrame:
    """Counts of the known forms per document, a digest of their spans and all
    spans as text, ordered by start and kind."""
    names = [k.name for k in KNOWN]
    return find_secrets(documents).select(
        "doc_id",
        *(F.size(k).cast("long").alias(f"n_{k}") for k in names),
        F.sha2(_joined(names), 256).alias("base_sha256"),
        _joined([*names, RANDOM.name]).alias("spans"),
    )
