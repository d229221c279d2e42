"""Finding where a sheet holds its codes, names, months and headers, so that a layout
for renamed or shifted sheets can be written down without looking at each."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridload.functions.text import MONTHS, clean_text
from gridload.operators.quality import MANIFEST_KINDS

SHEET = ["file", "modified", "sheet"]
# What runs down a sheet rather than across it if both fit equally well.
DOWNWARDS = ("facility", "county")


def _best_lines(matches: DataFrame) -> DataFrame:
    """The row or column of each sheet with the most matches of each content.
    `matches` has the line of every match (axis, position) and its place along it."""
    down = F.col("content").isin(*DOWNWARDS) == (F.col("axis") == "column")
    lines = matches.groupBy(*SHEET, "content", "axis", "position").agg(
        F.count("*").alias("n"), F.min("place").alias("first_match"), F.max("place").alias("last_match"))
    best = F.min(F.struct((-F.col("n")).alias("order"), (~down).alias("other"), "position", "axis", "first_match", "last_match", "n"))
    return lines.groupBy(*SHEET, "content").agg(best.alias("line")).select(
        *SHEET, "content", "line.axis", "line.position", "line.first_match", "line.last_match", F.col("line.n").alias("n_matches"))


def _on_lines(cells: DataFrame) -> DataFrame:
    """Each cell on its row and on its column."""
    line = lambda axis, position, place: F.struct(F.lit(axis).alias("axis"), F.col(position).alias("position"), F.col(place).alias("place"))
    return (cells.withColumn("line", F.explode(F.array(line("row", "row", "col"), line("column", "col", "row"))))
            .select(*SHEET, "content", "key", "line.*"))


def infer_layouts(cells: DataFrame, facilities: DataFrame, counties: DataFrame, regimens: DataFrame, drug_list: DataFrame) -> DataFrame:
    """For each sheet and content (facility, county, regimen, month, drug, pack_size)
    the row or column with the most cells that match a known value, with its first
    and last match along it.

    Texts are compared cleaned and ignoring case. Ties go to a column for facilities
    and counties and to a row for the rest, then to the lowest number. A pack size
    counts beside the drug it belongs to, on a line parallel to the drugs'."""
    def values(df: DataFrame, column: Column | str, content: str) -> DataFrame:
        return df.select(F.upper(column).alias("key"), F.lit(content).alias("content")).where("key <> ''").distinct()

    months = facilities.sparkSession.createDataFrame([(m,) for m in MONTHS], "name string")
    known = reduce(DataFrame.unionByName, [
        values(facilities, "mflcode", "facility"), values(counties, "name", "county"), values(regimens, "code", "regimen"),
        values(months, "name", "month"), values(drug_list, "name", "drug"), values(drug_list, "pack_size", "pack_size")])
    # One row for each value, so that no cell meets it more than once.
    known = known.groupBy("key").agg(F.collect_set("content").alias("contents"))
    found = (cells.where(~F.col("kind").isin(list(MANIFEST_KINDS)))
             .select(*SHEET, "row", "col", F.upper(clean_text("text", "label")).alias("key")).join(known, "key")
             .select(*SHEET, "row", "col", "key", F.explode("contents").alias("content")))
    matches = _on_lines(found).distinct()
    values_found, packs = matches.where("content <> 'pack_size'"), matches.where("content = 'pack_size'")
    lines = _best_lines(values_found.drop("key").distinct())

    line = lambda df, **names: df.select(*[F.col(c).alias(f"d_{c}") for c in SHEET], *[F.col(c).alias(n) for n, c in names.items()])
    same = lambda *more: reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"d_{c}")) for c in SHEET] + [F.col(a) == F.col(b) for a, b in more])
    drug_line = line(lines.where("content = 'drug'"), d_axis="axis", d_position="position")
    drugs = values_found.where("content = 'drug'").join(drug_line, same(("axis", "d_axis"), ("position", "d_position"))).select(*SHEET, "axis", "position", "place", "key")
    drugs = line(drugs, d_axis="axis", d_position="position", d_place="place", drug="key")
    pairs = drug_list.select(F.upper("name").alias("drug"), F.upper("pack_size").alias("key")).distinct()
    beside = (packs.join(drugs, same(("axis", "d_axis"), ("place", "d_place")) & (F.col("position") != F.col("d_position")))
              .join(pairs, ["drug", "key"], "left_semi"))
    return lines.unionByName(_best_lines(beside.select(*SHEET, "content", "axis", "position", "place").distinct()))
