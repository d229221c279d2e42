"""Checks on the decoded cell table and on the uploads it describes.

These run before or beside the loads: quarantining cell rows that break the
table's rules, spotting repeated deliveries, describing each upload's sheets
and extents, and finding late, missing or re-submitted reports.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridload.functions.text import base_name, coerce_measure, file_period, month_number
from gridload.layouts import DEFAULT_LAYOUTS, Layout
from gridload.operators.grid import BLOCK, CELL_KINDS, MANIFEST_KINDS, SHEET, UPLOAD, block_of, route_target_sheets, with_extents, with_layout
from gridload.sources.tables import checkpointed

CELL_COLS = ["file", "modified", "sheet", "row", "col", "kind", "text", "max_row", "max_col"]
POSITION = ["file", "modified", "sheet", "row", "col"]


def cell_rule(df: DataFrame) -> DataFrame:
    """Adds `rule`: the first rule a cell row breaks (NULL when none)."""
    kind, row, col = F.col("kind"), F.col("row"), F.col("col")
    manifest = kind.isin(list(MANIFEST_KINDS))
    rule = (F.when(~F.coalesce(kind.isin(list(CELL_KINDS) + list(MANIFEST_KINDS)), F.lit(False)),
                   F.lit("bad_kind"))
            .when(manifest & ((row != 0) | (col != 0) | ((kind == "sheet") & F.col("sheet").isNull())),
                  F.lit("bad_manifest"))
            .when(~manifest & ((row < 1) | (col < 1) | F.col("sheet").isNull()), F.lit("bad_position"))
            .when(~manifest & (F.col("max_row").isNull() | F.col("max_col").isNull()
                               | (row > F.col("max_row")) | (col > F.col("max_col"))),
                  F.lit("outside_extent"))
            .when(kind.isin("number", "string") & F.col("text").isNull(), F.lit("null_text"))
            .when(F.col("n_variants") > 1, F.lit("conflict")))
    return df.withColumn("rule", rule)


def _same(left: DataFrame, right: DataFrame, columns: list[str]) -> Column:
    """Equality of columns that may be NULL on both sides."""
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in columns])


def conflicting_positions(cells: DataFrame) -> DataFrame:
    """Positions that hold rows differing in any column; identical copies don't.

    Only an upload that holds a position twice can have one. Such uploads show in the
    number of rows per column and 64 sheet rows, each row being a bit, so that the
    cells themselves are grouped for these uploads only."""
    spots = (cells.groupBy(*SHEET, "col", F.shiftright("row", 6).alias("rows"))
             .agg(F.count(F.lit(1)).alias("n"), F.expr("bit_count(bit_or(shiftleft(1L, row & 63)))").alias("n_places")))
    repeated = checkpointed(spots.where(F.col("n") > F.coalesce("n_places", F.lit(0))).select(*UPLOAD).distinct())
    return checkpointed(cells.join(repeated, _same(cells, repeated, UPLOAD), "left_semi")
                        .groupBy(*POSITION).agg(F.count_distinct(F.struct(*CELL_COLS)).alias("n_variants"))
                        .where(F.col("n_variants") > 1))


def validate_cells(cells: DataFrame) -> DataFrame:
    """Every cell row with the first rule it breaks (NULL when valid).

    The conflicts, few in a sound table, are joined to the cells null-safely."""
    conflicts = conflicting_positions(cells)
    joined = cells.join(conflicts, _same(cells, conflicts, POSITION), "left")
    return cell_rule(joined.select(*[cells[c] for c in cells.columns], "n_variants")).drop("n_variants")


def validate_cell_rows(cells: DataFrame) -> DataFrame:
    return (validate_cells(cells).where(F.col("rule").isNotNull())
            .select("file", "modified", "sheet", "row", "col", "kind", "text", "rule"))


def repeated_cell_rows(cells: DataFrame) -> DataFrame:
    n = cells.groupBy("file", "modified").agg(F.count(F.lit(1)).alias("n_rows"))
    d = cells.distinct().groupBy("file", "modified").agg(F.count(F.lit(1)).alias("n_distinct"))
    return (n.join(d, ["file", "modified"])
            .withColumn("n_repeated", F.col("n_rows") - F.col("n_distinct"))
            .where(F.col("n_repeated") > 0)
            .select("file", "modified", "n_rows", "n_distinct", "n_repeated"))


def workbook_manifest(cells: DataFrame) -> DataFrame:
    d = cells.distinct()
    kind = F.col("kind")
    data = ~kind.isin(list(MANIFEST_KINDS))
    return (d.groupBy("file", "modified")
            .agg((~F.max(kind == "unreadable")).alias("readable"),
                 F.count_distinct(F.when(kind == "sheet", F.col("sheet"))).alias("n_sheets"),
                 F.count_distinct(F.when(data, F.struct("sheet", "row", "col"))).alias("n_cells"),
                 F.max(F.when(kind == "sheet", F.col("max_row"))).alias("max_rows"),
                 F.max(F.when(kind == "sheet", F.col("max_col"))).alias("max_cols"),
                 F.count(F.when(kind == "number", F.lit(1))).alias("n_numbers"),
                 F.count(F.when(kind == "string", F.lit(1))).alias("n_strings")))


def sheet_inventory(cells: DataFrame, layouts: tuple[Layout, ...] = DEFAULT_LAYOUTS) -> DataFrame:
    names = sorted(lay.sheet for lay in layouts)
    targets = F.array(*[F.lit(n) for n in names])
    sheets = (cells.groupBy("file", "modified")
              .agg(F.array_sort(F.collect_set(F.when(F.col("kind") == "sheet", F.col("sheet"))))
                   .alias("all")))
    present = F.array_sort(F.array_intersect(F.col("all"), targets))
    return sheets.select(
        "file", "modified",
        present.alias("targets"),
        F.array_sort(F.array_except(targets, F.col("all"))).alias("missing"),
        F.array_sort(F.array_except(F.col("all"), targets)).alias("others"))


def uploads_of(cells: DataFrame) -> DataFrame:
    return cells.select("file", "modified").distinct()


def parse_file_period(cells: DataFrame) -> DataFrame:
    p = file_period(F.col("file"))
    return uploads_of(cells).select(
        "file", "modified", p.getField("period_month").alias("period_month"),
        p.getField("period_year").alias("period_year"), p.getField("bad").alias("bad"))


def _periods(cells: DataFrame) -> DataFrame:
    """The periods of `parse_file_period`, read back from a table. Conditions on
    them would otherwise move to the cells and parse each cell's file name."""
    return checkpointed(parse_file_period(cells))


def bad_file_names(cells: DataFrame) -> DataFrame:
    p = _periods(cells)
    problem = (F.when(F.col("bad"), F.lit("bad_file_name"))
               .when(F.length("period_month") > 3, F.lit("month_too_long")))
    return p.select("file", "modified", problem.alias("problem")).where(F.col("problem").isNotNull())


def _calendar_uploads(cells: DataFrame) -> DataFrame:
    """Uploads whose name gives a period with a month Jan..Dec."""
    p = _periods(cells)
    return (p.where(~F.col("bad") & month_number("period_month").isNotNull())
            .withColumn("mnum", month_number("period_month")))


def report_upload_delay(cells: DataFrame) -> DataFrame:
    """Whole days from the end of the reported month (midnight UTC starting the
    next month) to the upload time, rounded down."""
    p = _calendar_uploads(cells)
    real_year = F.col("period_year").between(1, 9999)  # no other year has a date
    first_next = F.add_months(F.when(real_year, F.make_date(F.col("period_year"), F.col("mnum"), F.lit(1))), 1)
    end_us = F.unix_date(first_next).cast("bigint") * F.lit(86_400_000_000)
    days = F.floor((F.unix_micros("modified") - end_us) / F.lit(86_400_000_000)).cast("int")
    return p.select("file", "modified", "period_year",
                    F.initcap(F.lower("period_month")).alias("period_month"), days.alias("days_late"))


def missing_monthly_reports(cells: DataFrame) -> DataFrame:
    """Calendar months between a unit's first and last report with no report.
    The months of one unit span a bounded calendar range. Names with a
    year outside 1 to 9999 are taken for mistakes and left out."""
    p = _calendar_uploads(cells).where(F.col("period_year").between(1, 9999)).select(
        F.get(F.split(base_name("file"), "-"), 0).alias("unit"),
        (F.col("period_year") * 12 + F.col("mnum") - 1).alias("midx")).distinct()
    span = (p.groupBy("unit").agg(F.min("midx").alias("lo"), F.max("midx").alias("hi"))
            .where(F.col("hi") > F.col("lo")))
    months = span.select("unit", F.explode(F.sequence("lo", "hi")).alias("midx"))
    missing = months.join(p, ["unit", "midx"], "left_anti")
    names = F.array(*[F.lit(m) for m in ("Jan", "Feb", "Mar", "Apr", "May", "Jun",
                                         "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")])
    return missing.select("unit", F.floor(F.col("midx") / 12).cast("int").alias("period_year"),
                          F.element_at(names, (F.col("midx") % 12 + 1).cast("int")).alias("period_month"))


def resubmitted_reports(cells: DataFrame) -> DataFrame:
    """Files uploaded more than once, and how many cells the last upload
    changed against the first (positions present in one only, or differing)."""
    ups = (uploads_of(cells).groupBy("file")
           .agg(F.count(F.lit(1)).alias("n_uploads"), F.min("modified").alias("first_modified"),
                F.max("modified").alias("last_modified"))
           .where(F.col("n_uploads") >= 2))
    data = (cells.where(~F.col("kind").isin(list(MANIFEST_KINDS)))
            .select("file", "modified", "sheet", "row", "col", "kind", "text").distinct())
    first = (data.join(ups.select("file", F.col("first_modified").alias("modified")), ["file", "modified"])
             .select("file", "sheet", "row", "col", F.col("kind").alias("k1"), F.col("text").alias("t1")))
    last = (data.join(ups.select("file", F.col("last_modified").alias("modified")), ["file", "modified"])
            .select(F.col("file").alias("f2"), F.col("sheet").alias("s2"), F.col("row").alias("r2"),
                    F.col("col").alias("c2"), F.col("kind").alias("k2"), F.col("text").alias("t2")))
    cond = ((F.col("file") == F.col("f2")) & F.col("sheet").eqNullSafe(F.col("s2"))
            & (F.col("row") == F.col("r2")) & (F.col("col") == F.col("c2")))
    both = first.join(last, cond, "full")
    changed = (F.col("f2").isNull() | F.col("file").isNull()
               | ~F.col("k1").eqNullSafe(F.col("k2")) | ~F.col("t1").eqNullSafe(F.col("t2")))
    counts = (both.where(changed)
              .groupBy(F.coalesce("file", "f2").alias("file"))
              .agg(F.count(F.lit(1)).alias("n_changed_cells")))
    return (ups.join(counts, "file", "left")
            .select("file", "n_uploads", "first_modified", "last_modified",
                    F.coalesce("n_changed_cells", F.lit(0)).cast("bigint").alias("n_changed_cells")))


def dimension_orphans(tables: dict[str, DataFrame]) -> DataFrame:
    """Reference ids that name no row, per (source table, column, id)."""
    checks = [
        ("subcounties", "county_id", "counties"),
        ("facilities", "subcounty_id", "subcounties"),
        ("drugs", "generic_id", "generics"),
        ("drugs", "formulation_id", "formulations"),
        ("consumption_facts", "facility_id", "facilities"),
        ("consumption_facts", "drug_id", "drugs"),
        ("patient_facts", "facility_id", "facilities"),
        ("patient_facts", "regimen_id", "regimens"),
    ]
    parts = []
    for source, column, dim in checks:
        ids = tables[dim].select(F.col("id").alias("missing_id"))
        parts.append(tables[source].select(F.col(column).alias("missing_id"))
                     .where(F.col("missing_id").isNotNull())
                     .join(ids, "missing_id", "left_anti")
                     .groupBy("missing_id").agg(F.count(F.lit(1)).alias("n_rows"))
                     .select(F.lit(source).alias("source"), F.lit(column).alias("column"),
                             "missing_id", "n_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_sheet_totals(cells: DataFrame, layouts: tuple[Layout, ...] = DEFAULT_LAYOUTS) -> DataFrame:
    """Printed totals of cross-tabs that differ from the sum of their figures.

    The last row totals the value columns and the last column the data rows. Every
    figure counts for its row and its column in one grouping, to which the printed
    totals belong too. `n_missing` counts covered positions without a figure."""
    tabs = tuple(lay for lay in layouts if lay.name in ("patients", "consumption", "stock"))
    n_rows = F.col("max_row") - F.col("skip_last_rows") - F.col("first_row") + 1
    n_cols = F.col("max_col") - F.col("skip_last_cols") - F.col("first_col") + 1
    in_rows = (F.col("row") >= F.col("first_row")) & (F.col("row") < F.col("first_row") + n_rows)
    in_cols = (F.col("col") >= F.col("first_col")) & (F.col("col") < F.col("first_col") + n_cols)
    last_row, last_col = F.col("row") == F.col("max_row"), F.col("col") == F.col("max_col")
    figures = (cells.where(F.col("sheet").isin([lay.sheet for lay in tabs]) & ~F.col("kind").isin(list(MANIFEST_KINDS)))
               .select(*SHEET, block_of("row").alias("block"), "row", "col", "text").repartition(*BLOCK).distinct())
    placed = with_layout(with_extents(figures, checkpointed(route_target_sheets(cells, tabs)), tabs), tabs)
    figure, total = coerce_measure("text")["value"], coerce_measure("text", 64)["value"]
    down = F.struct(F.col("max_row").alias("row"), "col", n_rows.alias("covered"))
    across = F.struct("row", F.col("max_col").alias("col"), n_cols.alias("covered"))
    sums = (placed.where((in_rows | last_row) & (in_cols | last_col))
            .withColumns({"figure": F.when(in_rows & in_cols, figure), "total": F.when(in_rows != in_cols, total)})
            .withColumn("part", F.explode(F.when(in_rows & in_cols, F.array(down, across)).when(in_cols, F.array(down)).when(in_rows, F.array(across))))
            .groupBy(*SHEET, "part")
            .agg(F.max("total").alias("printed"), F.coalesce(F.sum("figure"), F.lit(0)).alias("computed"), F.count("figure").alias("n")))
    return (sums.where("part.covered > 0 and printed <> computed")
            .select(*SHEET, "part.row", "part.col", "printed", "computed", (F.col("part.covered") - F.col("n")).alias("n_missing")))
