"""Line-first cleaning: bad lines go, then documents that lost too much.

Each line is judged on its own for navigation, symbol noise, missing
punctuation and boilerplate. A document is rejected when the lines that stay
hold too little of its text, when it has too few words, or when it repeats
itself too much.

Defined cases: a NULL or empty text has no words and is rejected; blank lines
are neither good nor bad and stay; repeated rows are judged alike; further
columns are kept as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW = 8
# A document must keep this share of its characters in good lines.
MIN_KEPT_SHARE = 0.5

SYMBOLS = r"#*$%&|<>"
# Separators of navigation bars and noise. A line with one of them for every
# so many characters is not prose.
MARKS = r"|»›•·#*$%&<>{}\[\]~^=\\!"
CHARS_PER_MARK = 24
# Lines of this length need some punctuation.
LONG_LINE = 80
# Phrases that make a short line boilerplate.
SHORT_LINE = 200
BOILERPLATE = (
    r"(?i)all rights reserved|cookie policy|privacy policy|terms of use|terms of service|"
    r"enable javascript|click here|subscribe to our|share this|lorem ipsum"
)


def _count(text: Column, chars: str) -> Column:
    return F.length(F.regexp_replace(text, f"[^{chars}]++", ""))


def bad_line(line: Column) -> Column:
    """Whether a line fails a rule. A blank line doesn't."""
    return (
        (_count(line, MARKS) * CHARS_PER_MARK >= F.greatest(F.length(line), F.lit(2 * CHARS_PER_MARK)))
        | ((F.length(line) >= LONG_LINE) & ~line.rlike(r"\p{P}"))
        | ((F.length(line) <= SHORT_LINE) & line.rlike(BOILERPLATE))
    )


def _with(value: Column, use) -> Column:
    """use(value), with the value computed once."""
    return F.transform(F.array(value), use)[0]


def _paired(items: Column, apart: int) -> Column:
    """Hashes of each item with the one so many places on."""
    last = F.size(items) - apart - 1
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(F.get(items, i), F.get(items, i + apart)))


def _covered_words(windows: Column) -> Column:
    """Words in the windows whose hash occurs twice or more."""

    def covered(pairs: Column) -> Column:
        again = F.filter(
            pairs,
            lambda p, i: ((i > 0) & (F.get(pairs, i - 1)["hash"] == p["hash"])) | F.coalesce(F.get(pairs, i + 1)["hash"] == p["hash"], F.lit(False)),
        )
        step = lambda done, at: F.struct((done["n"] + F.least(F.lit(WINDOW), at - done["last"])).alias("n"), at.alias("last"))
        first = F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last"))
        return F.aggregate(F.sort_array(F.transform(again, lambda p: p["at"])), first, step, lambda done: done["n"])

    return _with(F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))), covered)


def _repeated_words(words: Column) -> Column:
    """Words that lie in a window of 8 words found twice or more. Hashes of 8
    words are built by doubling, and only where 4 words repeat already."""

    def eights(fours: Column) -> Column:
        repeats = F.size(F.array_distinct(fours)) < F.size(fours)
        return F.when(repeats, _with(_paired(fours, 4), _covered_words)).otherwise(F.lit(0))

    def count(all_words: Column) -> Column:
        fours = _with(_paired(all_words, 1), lambda twos: _paired(twos, 2))
        return F.when(F.size(all_words) > WINDOW, _with(fours, eights)).otherwise(F.lit(0))

    return _with(words, count)


def judge_documents(documents: DataFrame) -> DataFrame:
    """Each document as a struct `document` with its measures, the verdict `kept`
    and `clean_text`, the text without its bad lines."""
    text = F.coalesce(F.col("text"), F.lit(""))
    split = documents.select(
        F.struct(*documents.columns).alias("document"),
        text.alias("whole"),
        F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "").alias("words"),
        F.split(text, "\n").alias("lines"),
    )
    spoken = F.filter("lines", lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    measured = split.select(
        "document",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        _count(F.col("whole"), SYMBOLS).cast("long").alias("n_symbols"),
        _with(spoken, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
        F.array_join(F.filter("lines", lambda line: ~bad_line(line)), "\n").alias("clean_text"),
        F.length("whole").alias("n_whole"),
    )
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEATED_PERCENT)
    return (
        measured.withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.length("clean_text") >= F.col("n_whole") * MIN_KEPT_SHARE))
        .drop("n_whole")
    )


def with_text(documents: DataFrame, text: Column, like: DataFrame) -> DataFrame:
    """Documents given as structs `document`, with another text and its length,
    in the columns of `like`."""
    new = {"text": text, "n_chars": F.length(text)}
    return documents.select(*(
        (new[c].cast(like.schema[c].dataType) if c in new else F.col("document")[c]).alias(c) for c in like.columns
    ))


def clean_documents(documents: DataFrame) -> DataFrame:
    """The documents that pass, with their bad lines removed; same columns."""
    return with_text(judge_documents(documents).where("kept"), F.col("clean_text"), documents)


def quality_report(documents: DataFrame) -> DataFrame:
    """Measures and verdict per document."""
    return judge_documents(documents.select("doc_id", "text")).select(
        "document.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
