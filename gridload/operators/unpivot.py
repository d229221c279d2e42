"""Reshapes from cross-tabs to long records.

The column labels of these sheets are data and differ per upload, so Spark's
`unpivot` does not apply. Instead every kept row is paired with its sheet's
kept header columns. Rows are cut into strips of a few columns first. Strips and
value cells move once, to their block. There each strip gathers its cells, gets its
part of the header axis, and only then becomes one record per header column, so that
records need not move. Blank cells still give a record.

The header arrays are joined by sheet block (see `grid`), so the rows of one huge
consolidated upload spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridload.functions.text import clean_text
from gridload.operators.grid import BLOCK, ROW, SHEET, per_block, strip_of

BLOCK_MEASURES = ("issue", "soh", "supplier", "received")


def _pair(rows: DataFrame, axis: DataFrame, layouts: Sequence[str], extra: Sequence[str] = ()) -> DataFrame:
    """Every row of these layouts with every kept column of its sheet, as `h`. Rows in
    strips only meet the columns of their strip."""
    strip = ["strip"] if "strip" in rows.columns else []
    arrays = (axis.where(F.col("layout").isin(*layouts)).withColumn("strip", strip_of("col"))
              .groupBy(*SHEET, "max_row", *strip)
              .agg(F.collect_list(F.struct("col", "label", "pack_size", "offsets", *extra)).alias("hdr")))
    return (rows.where(F.col("layout").isin(*layouts))
            .join(per_block(arrays).drop("max_row"), [*BLOCK, *strip], "inner")
            .select("*", F.explode("hdr").alias("h"))
            .drop("hdr")
            .withColumn("col", F.col("h.col")))


def _cells_at(col: Column) -> Column:
    """The cell of a strip in this column; none if it is blank."""
    place = F.array_position("places", col).cast("int")
    single = F.slice("cells", F.greatest(place, F.lit(1)), F.least(place, F.lit(1)))
    return F.when(F.col("one_each"), single).otherwise(F.filter("cells", lambda cell: cell["col"] == col))


def _with_cells(strips: DataFrame, values: DataFrame) -> DataFrame:
    """Strips of rows with the array `cells` of their value cells, copies once."""
    place = [*ROW, "block", "strip"]
    fields = [c for c in strips.columns if c not in place]
    both = (strips.select(*place, F.struct(*fields).alias("fields"))
            .unionByName(values.select(*place, F.struct("col", "value_kind", "value_text").alias("cell")), allowMissingColumns=True))
    return (both.repartition(*BLOCK, "strip").groupBy(*place)
            .agg(F.first("fields", ignorenulls=True).alias("fields"), F.collect_set("cell").alias("cells"))
            .where(F.col("fields").isNotNull()).select(*place, "fields.*", "cells"))


def _records(rows: DataFrame, axis: DataFrame, values: DataFrame, layouts: Sequence[str], extra: Sequence[str]) -> DataFrame:
    """Every row of these layouts with every kept column `h` of its sheet and the
    value cell there; a blank cell leaves value_kind and value_text NULL."""
    last = strip_of(F.greatest("max_col", F.lit(0)))
    strips = (rows.where(F.col("layout").isin(*layouts) & F.col("max_col").isNotNull())
              .withColumn("strip", F.explode(F.sequence(F.lit(0), last))))
    filled = _with_cells(strips, values).withColumn("places", F.col("cells.col"))
    filled = filled.withColumn("one_each", F.size("places") == F.size(F.array_distinct("places")))
    return (_pair(filled, axis, layouts, extra)
            .select("*", F.explode_outer(_cells_at(F.col("col"))).alias("cell"))
            .withColumns({c: F.col(f"cell.{c}") for c in ("value_kind", "value_text")}))


def unpivot_patient_matrix(rows: DataFrame, axis: DataFrame, values: DataFrame,
                           extra: Sequence[str] = (), header_extra: Sequence[str] = ()) -> DataFrame:
    """One record per kept patients row x kept regimen column, blanks included.

    Columns: file, modified, sheet, row, col, facility_code, regimen_code,
    value_kind, value_text (and any `extra` columns of the rows and
    `header_extra` columns of the header axis)."""
    p = _records(rows, axis, values, ["patients"], header_extra)
    return p.select("file", "modified", "sheet", "row", "col",
                    clean_text("code", "code").alias("facility_code"),
                    F.col("h.label").alias("regimen_code"),
                    "value_kind", "value_text", *extra, *[f"h.{c}" for c in header_extra])


def unpivot_drug_matrix(rows: DataFrame, axis: DataFrame, values: DataFrame,
                        extra: Sequence[str] = (), header_extra: Sequence[str] = ()) -> DataFrame:
    """One record per kept consumption or stock row x kept drug column; the
    drug and pack-size headers form the composite label.

    Columns: file, modified, sheet, layout, row, col, facility_code, drug,
    pack_size, value_kind, value_text (and any `extra` columns of the rows and
    `header_extra` columns of the header axis)."""
    p = _records(rows, axis, values, ["consumption", "stock"], header_extra)
    return p.select("file", "modified", "sheet", "layout", "row", "col",
                    clean_text("code", "code").alias("facility_code"),
                    F.col("h.label").alias("drug"),
                    F.col("h.pack_size").alias("pack_size"),
                    "value_kind", "value_text", *extra, *[f"h.{c}" for c in header_extra])


def unpivot_stock_blocks(rows: DataFrame, axis: DataFrame, values: DataFrame,
                         extra: Sequence[str] = ()) -> DataFrame:
    """One record per kept Stock Status row x month block.

    Each kept month header at column a anchors a block whose measures sit at
    a + offset (issues, stock on hand, supplier, received), with the offsets of
    the sheet's layout. Each block is
    spread to its measure positions, joined to the value cells there and
    folded back to one record. A block that runs past the sheet's last column
    is flagged `short`. Columns named in `extra` are carried through.

    Columns: file, modified, sheet, row, col, month, drug, pack_size,
    issue_text, soh_text, supplier_text, received_text, short."""
    blocks = (_pair(rows, axis, ["national"], ["last_col"])
              .select("file", "modified", "sheet", "row", "col",
                      F.col("h.label").alias("month"),
                      clean_text("drug", "label").alias("drug"),
                      clean_text("pack_size", "label").alias("pack_size"),
                      ((F.col("col") + F.array_max("h.offsets")) > F.col("max_col")).alias("short"),
                      F.col("h.offsets").alias("offsets"), F.col("h.last_col").alias("last_col"), *extra))
    spots = (blocks.select("file", "modified", "sheet", "row", "last_col", F.col("col").alias("anchor"),
                           F.posexplode(F.transform("offsets", lambda o: F.col("col") + o))
                           .alias("measure", "col"))
             .where(F.col("col") <= F.col("last_col"))
             .join(values.select(*ROW, "col", "value_text"), [*ROW, "col"], "inner"))
    texts = (spots.groupBy("file", "modified", "sheet", "row", "anchor")
             .agg(*[F.max(F.when(F.col("measure") == i, F.col("value_text"))).alias(f"{name}_text")
                    for i, name in enumerate(BLOCK_MEASURES)])
             .withColumnRenamed("anchor", "col"))
    out = blocks.join(texts, ["file", "modified", "sheet", "row", "col"], "left")
    return out.select("file", "modified", "sheet", "row", "col", "month", "drug", "pack_size",
                      *[f"{name}_text" for name in BLOCK_MEASURES], "short", *extra)
