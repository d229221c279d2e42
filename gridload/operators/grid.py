"""Grid operators: from the long cell table to sheet rows and header axes.

The cell table has one row per non-blank cell. These operators route sheets to
layouts, cut each sheet's data region relative to its own extent, gather the
key fields and values of every data row, decide which rows are read, and read
the header of every value column.

Scale notes. The sheet-name filter is pushed to the Parquet scan. Sheets are cut
into blocks of 256 rows, and whatever belongs to a sheet as a whole (its extent,
its layout, its headers) is joined to its cells by block. So one huge sheet spreads
over many tasks, however the join is carried out. Sheet rows are built from key
cells only.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridload.functions.text import clean_text, drop_apostrophes, trim_ws
from gridload.layouts import DEFAULT_LAYOUTS, KEY_FIELDS, Layout
from gridload.sources.tables import checkpointed

MANIFEST_KINDS = ("sheet", "file", "unreadable")
CELL_KINDS = ("number", "string", "bool", "date", "error")

UPLOAD = ["file", "modified"]
SHEET = ["file", "modified", "sheet"]
ROW = ["file", "modified", "sheet", "row"]
BLOCK = ["file", "modified", "sheet", "block"]
BLOCK_BITS = 8  # a block holds 2^8 sheet rows
STRIP_BITS = 5  # a strip holds 2^5 columns of a row


def block_of(row: Column | str) -> Column:
    return F.shiftright(row, BLOCK_BITS)


def strip_of(col: Column | str) -> Column:
    return F.shiftright(col, STRIP_BITS)


def per_block(sheets: DataFrame) -> DataFrame:
    """A row per block for rows that hold a sheet's max_row."""
    last = block_of(F.greatest(F.coalesce("max_row", F.lit(0)), F.lit(0)))
    return sheets.withColumn("block", F.explode(F.sequence(F.lit(0), last)))


def _case(pairs: list[tuple[Column, Column]]) -> Column:
    expr = None
    for cond, value in pairs:
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr if expr is not None else F.lit(None)


def layout_of(sheet: Column, layouts: tuple[Layout, ...] = DEFAULT_LAYOUTS) -> Column:
    """Layout tag of a sheet name (exact match, case and spaces included)."""
    return _case([(sheet == F.lit(lay.sheet), F.lit(lay.name)) for lay in layouts])


def route_target_sheets(cells: DataFrame, layouts: tuple[Layout, ...] = DEFAULT_LAYOUTS) -> DataFrame:
    """One row per decoded sheet whose name is a target name, with its layout
    and extent. Other sheets are ignored; an upload may have none."""
    return (sheet_extents(cells, layouts)
            .select("file", "modified", "sheet", layout_of(F.col("sheet"), layouts).alias("layout"),
                    "max_row", "max_col"))


def layout_table(spark, layouts: tuple[Layout, ...] = DEFAULT_LAYOUTS) -> DataFrame:
    """The layouts as a small literal table (one row per target sheet name),
    so that region tests are one compact expression over joined columns."""
    def entry(lay: Layout) -> Column:
        keys = F.create_map(*[x for c, f in sorted((c, f) for f, c in lay.key_cols.items())
                              for x in (F.lit(c), F.lit(f))])
        return F.struct(
            F.lit(lay.sheet).alias("sheet"), F.lit(lay.name).alias("layout"),
            F.lit(lay.first_row).alias("first_row"),
            F.lit(lay.first_col).cast("int").alias("first_col"),
            F.lit(lay.skip_last_cols).alias("skip_last_cols"),
            F.lit(lay.skip_last_rows).alias("skip_last_rows"),
            F.array(*map(F.lit, lay.offsets)).cast("array<int>").alias("offsets"),
            keys.cast("map<int,string>").alias("key_cols"),
            F.array(*[F.lit(r) for r in lay.header_rows]).cast("array<int>").alias("header_rows"))
    return spark.range(1).select(F.inline(F.array(*[entry(lay) for lay in layouts])))


def sheet_extents(cells: DataFrame, layouts: tuple[Layout, ...] = DEFAULT_LAYOUTS) -> DataFrame:
    """One row per routed sheet with its extent from the sheet manifest row."""
    names = [lay.sheet for lay in layouts]
    return (cells.where((F.col("kind") == "sheet") & F.col("sheet").isin(names))
            .groupBy(*SHEET)
            .agg(F.max("max_row").alias("max_row"), F.max("max_col").alias("max_col")))


def with_layout(cells: DataFrame, layouts: tuple[Layout, ...] = DEFAULT_LAYOUTS) -> DataFrame:
    """Cells of sheets that a layout names, with its parameters. The layout table has
    one row per layout and is always sent to the cells."""
    return (cells.where(F.col("sheet").isin([lay.sheet for lay in layouts]))
            .join(F.broadcast(layout_table(cells.sparkSession, layouts)), "sheet", "inner"))


def with_extents(cells: DataFrame, routed: DataFrame, layouts: tuple[Layout, ...] = DEFAULT_LAYOUTS) -> DataFrame:
    """Cells of routed sheets with their sheet's extent. Cells have their `block`.

    `routed` is a written table of `route_target_sheets`. Its size is known before the
    join, so Spark sends it to the cells while it is small. With very many sheets the
    cells move instead, so callers first drop those that need no extent."""
    extents = per_block(routed.where(F.col("sheet").isin([lay.sheet for lay in layouts])).drop("layout"))
    return cells.drop("max_row", "max_col").join(extents, BLOCK, "inner")


REGIONS = ("key", "data", "header")


def _placed_cells(cells: DataFrame, layouts: tuple[Layout, ...], regions: Sequence[str]) -> DataFrame:
    """Cells that lie in one of these regions if their sheet is large enough."""
    row, col = F.col("row"), F.col("col")
    data_row, value_col = row >= F.col("first_row"), col >= F.col("first_col")
    key_col = F.map_contains_key(F.col("key_cols"), col)
    inside = {"key": data_row & key_col, "data": data_row & value_col & ~key_col,
              "header": F.array_contains(F.col("header_rows"), row) & value_col}
    figure = ~F.col("kind").isin(list(MANIFEST_KINDS)) & (row >= 1) & (col >= 1)
    return (with_layout(cells, layouts).where(figure).where(reduce(Column.__or__, [inside[r] for r in regions]))
            .withColumn("block", block_of("row")))


def region_cells(cells: DataFrame, layouts: tuple[Layout, ...] = DEFAULT_LAYOUTS,
                 routed: DataFrame | None = None, regions: Sequence[str] = REGIONS) -> DataFrame:
    """Cells of routed sheets that fall in a key, data or header region, tagged
    with their layout, region and (for key cells) field name. Not de-duplicated.

    Regions are relative to the extent on the sheet's manifest row. `routed` is a
    written table of the routed sheets; without it one is made. Cells of other than
    the wanted `regions` are dropped before they meet the extents."""
    row, col = F.col("row"), F.col("col")
    last_col = F.col("max_col") - F.col("skip_last_cols")
    data_row = (row >= F.col("first_row")) & (row <= F.col("max_row") - F.col("skip_last_rows"))
    value_col = F.col("first_col").isNotNull() & (col >= F.col("first_col")) & (col <= last_col)
    key_col = F.map_contains_key(F.col("key_cols"), col)
    header_row = F.array_contains(F.col("header_rows"), row)
    region = (F.when(data_row & key_col, F.lit("key"))
              .when(data_row & value_col, F.lit("data"))
              .when(header_row & value_col, F.lit("header")))
    if routed is None:
        routed = checkpointed(route_target_sheets(cells, layouts))
    return (with_extents(_placed_cells(cells, layouts, regions), routed, layouts)
            .withColumns({"region": region, "last_col": last_col})
            .where(F.col("region").isin(list(regions)))
            .withColumn("field", F.when(F.col("region") == "key", F.try_element_at(F.col("key_cols"), col)))
            .drop("first_row", "first_col", "skip_last_cols", "skip_last_rows", "key_cols"))


def data_region(cells: DataFrame, layouts: tuple[Layout, ...] = DEFAULT_LAYOUTS) -> DataFrame:
    """The data rectangle, key columns and header rows of every routed sheet,
    relative to that sheet's own extent; repeated identical cells count once."""
    return (region_cells(cells, layouts)
            .select("file", "modified", "sheet", "row", "col", "region", "kind", "text")
            .distinct())


def sheet_rows(cells: DataFrame, layouts: tuple[Layout, ...] = DEFAULT_LAYOUTS) -> DataFrame:
    """Sheet rows of a cell table (see `rows_of_region`)."""
    return rows_of_region(region_cells(cells, layouts, regions=["key"]))


def rows_of_region(region: DataFrame) -> DataFrame:
    """One row per data row of a routed sheet that has a key cell.

    Columns: file, modified, sheet, row, layout, max_row, max_col, the raw key
    fields (marker, code, name, county, drug, pack_size), marker_kind and
    has_key. Only key cells (at most three per row) are grouped here; value
    cells stay apart (`cell_values`), so no long row is ever collected into one
    value. Cells move to their block first and are grouped there: a task that reads
    millions of cells would else have to sort them all.
    """
    keys = region.where(F.col("region") == "key")
    fields = [F.max(F.when(F.col("field") == f, F.col("text"))).alias(f) for f in KEY_FIELDS]
    return (keys.select(*ROW, "block", "layout", "max_row", "max_col", "field", "kind", "text").repartition(*BLOCK)
            .groupBy(*ROW, "block", "layout", "max_row", "max_col")
            .agg(*fields, F.max(F.when(F.col("field") == "marker", F.col("kind"))).alias("marker_kind"))
            .withColumn("has_key", F.lit(True)))


def cell_values(region: DataFrame) -> DataFrame:
    """Value cells of data rows: file, modified, sheet, row, block, strip, col,
    value_kind and value_text. Copies of a cell are kept."""
    return _value_columns(region.where(F.col("region") == "data"))


def possible_values(cells: DataFrame, layouts: tuple[Layout, ...] = DEFAULT_LAYOUTS) -> DataFrame:
    """`cell_values`, and perhaps cells past the last data row or value column.

    Values meet the data rows and header columns of their sheet later, which drops
    those. So the bulk of the cells needs no extents and moves once."""
    return _value_columns(_placed_cells(cells, layouts, ["data"]))


def _value_columns(cells: DataFrame) -> DataFrame:
    return (cells.select(*ROW, "block", strip_of("col").alias("strip"), "col",
                    F.col("kind").alias("value_kind"), F.col("text").alias("value_text")))


def project_record_fields(rows: DataFrame) -> DataFrame:
    """Lettered key columns as named fields: one record per data row with at
    least one non-blank key cell. Texts are raw."""
    return (rows.where(F.col("has_key"))
            .select("file", "modified", "sheet", "row", "layout", "marker", "marker_kind",
                    "code", "name", "county", "drug", "pack_size"))


def truthy_marker(marker: Column, kind: Column) -> Column:
    """A marker is falsy when blank, the number 0, the boolean false or the
    empty string; any other value (the text 0, x, a lone space) is truthy."""
    falsy = (marker.isNull()
             | ((kind == "number") & (marker.try_cast("double") == 0))
             | ((kind == "bool") & (F.upper(marker) == "FALSE"))
             | ((kind == "string") & (marker == "")))
    return ~F.coalesce(falsy, F.lit(False))


def row_is_read(layout: Column) -> Column:
    """The rule that decides which data rows a load reads."""
    has_name = F.coalesce(trim_ws(drop_apostrophes(F.col("name"))) != "", F.lit(False))
    return F.when(layout == "list", has_name).otherwise(
        F.col("has_key") & truthy_marker(F.col("marker"), F.col("marker_kind")))


def marked_rows(rows: DataFrame) -> DataFrame:
    """Sheet rows the loads read (all columns kept)."""
    return rows.where(F.col("has_key") & row_is_read(F.col("layout")))


def filter_marked_rows(rows: DataFrame) -> DataFrame:
    return marked_rows(rows).select("file", "modified", "sheet", "row", "layout")


def header_axis(cells: DataFrame, layouts: tuple[Layout, ...] = DEFAULT_LAYOUTS) -> DataFrame:
    """One row per kept value column of each routed matrix or block sheet:
    (file, modified, sheet, col, layout, label, pack_size).

    Patients: the regimen header, apostrophes removed and trimmed; dropped when
    blank or `None`. Consumption and stock: drug and pack-size headers cleaned
    by the label profile; dropped unless both exist and neither is empty or
    `None`. National: the month header title-cased and trimmed; dropped when
    blank or `None`. Headers are never filled forward.
    """
    return axis_of_region(region_cells(cells, layouts, regions=["header"]))


def axis_of_region(region: DataFrame) -> DataFrame:
    """Header axis from already tagged region cells (see `header_axis`)."""
    hdr = region.where(F.col("region") == "header")
    first = F.try_element_at(F.col("header_rows"), F.lit(1))
    second = F.try_element_at(F.col("header_rows"), F.lit(2))
    grouped = (hdr
               .withColumn("h", F.when(F.col("row") == first, 1).when(F.col("row") == second, 2))
               .groupBy(*SHEET, "col", "layout", "max_row", "last_col", "offsets")
               .agg(F.min(F.when(F.col("h") == 1, F.col("text"))).alias("h1"),
                    F.min(F.when(F.col("h") == 2, F.col("text"))).alias("h2")))
    lay_col = F.col("layout")
    label = (F.when(lay_col == "patients", clean_text("h1", "code"))
             .when(lay_col.isin("consumption", "stock"), clean_text("h1", "label"))
             .when(lay_col == "national", clean_text("h1", "month")))
    pack = F.when(lay_col.isin("consumption", "stock"), clean_text("h2", "label"))
    keep = (F.when(lay_col.isin("consumption", "stock"),
                   F.col("label").isNotNull() & F.col("pack_size").isNotNull()
                   & ~F.col("label").isin("", "None") & ~F.col("pack_size").isin("", "None"))
            .otherwise(F.col("label").isNotNull() & (F.col("label") != "None")))
    return (grouped
            .select(*SHEET, "col", "layout", "max_row", "last_col", "offsets", label.alias("label"), pack.alias("pack_size"))
            .where(F.coalesce(keep, F.lit(False))))


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)
