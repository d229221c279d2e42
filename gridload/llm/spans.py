"""Positions of pattern matches in text, with built-in functions only.

Patterns are Java regular expressions. Positions count code points, with the
end exclusive. A NULL text has no matches.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN = "array<struct<start:int,end:int,value:string>>"


@dataclass(frozen=True)
class Kind:
    """A kind of span: its name, its pattern and a test that a match must pass.
    mark is a string that every match holds; texts without it are not searched."""

    name: str
    pattern: str
    valid: Callable[[Column], Column] | None = None
    mark: str = ""


def located(text: Column, pattern: str, matches: Column) -> Column:
    """Matches with their positions. matches holds every match of the pattern;
    the pieces between them give the distances."""

    def add(done: Column, step: Column) -> Column:
        start = done["at"] + F.length(step["gap"])
        end = start + F.length(step["value"])
        return F.struct(
            end.alias("at"),
            F.concat(done["spans"], F.array(F.struct(start.alias("start"), end.alias("end"), step["value"].alias("value")))).alias("spans"),
        )

    steps = F.zip_with(F.slice(F.split(text, pattern, -1), 1, F.size(matches)), matches, lambda g, m: F.struct(g.alias("gap"), m.alias("value")))
    none = F.array().cast(SPAN)
    return F.when(
        F.size(matches) > 0,
        F.aggregate(steps, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda done: done["spans"]),
    ).otherwise(none)


def with_spans(df: DataFrame, text: str, kinds: list[Kind]) -> DataFrame:
    """Add a column of spans for each kind, named after it. Matches are the
    leftmost ones that don't overlap; those failing the kind's test are dropped."""
    found = df.select("*", *(_matches(F.col(text), k).alias(f"_all_{k.name}") for k in kinds))
    placed = found.select(*df.columns, *(located(F.col(text), k.pattern, F.col(f"_all_{k.name}")).alias(k.name) for k in kinds))
    return placed.select(*df.columns, *(_valid(k).alias(k.name) for k in kinds))


def _matches(text: Column, kind: Kind) -> Column:
    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    return F.when(text.contains(kind.mark), found).otherwise(F.array().cast("array<string>")) if kind.mark else found


def _valid(kind: Kind) -> Column:
    return F.filter(kind.name, lambda s: kind.valid(s["value"])) if kind.valid else F.col(kind.name)


def written(spans: Column, kind: str) -> Column:
    """Spans as texts kind:start:end."""
    return F.transform(spans, lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))


def labelled(kind: str) -> Column:
    """The spans in the column of a kind with a label to put in their place."""
    return F.transform(kind, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(f"[{kind.upper()}]").alias("label")))


def redacted(text: Column, spans: Column) -> Column:
    """Text with each span replaced by its label. spans: an array of (start,
    end, label); of overlapping spans the first counts."""

    def add(done: Column, s: Column) -> Column:
        piece = F.concat(done["text"], F.substring(text, done["at"] + 1, s["start"] - done["at"]), s["label"])
        return F.when(s["start"] >= done["at"], F.struct(s["end"].alias("at"), piece.alias("text"))).otherwise(done)

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    return F.aggregate(F.array_sort(spans), start, add, lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text))))
