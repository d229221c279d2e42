"""Reports and checks against results worked out by hand or with exact fractions."""

import datetime as dt
import math
from fractions import Fraction

import pytest
from golden import FILE, MODIFIED, SHEETS
from pyspark.sql import functions as F
from workbooks import cell_rows, cells_df

from gridload import schemas
from gridload.functions.text import MONTHS, coerce_measure, leading_measure
from gridload.operators import grid, unpivot
from gridload.operators.quality import check_sheet_totals
from gridload.plans import loads, reports


def test_leading_measures(spark):
    cases = {"1,200": 1, "12.5": 13, "n/a": 0, "#N/A": 0, "3000000000": 2147483647, "-9e30": -2147483648, " \t7 days": 7, "-.5x": -1, "1e": 1,
             "25e-1": 3, "1e-90": 0, "9" * 60: 2147483647, "": 0, None: 0, "- 5": 0, "+4.49": 4}
    df = spark.createDataFrame([(t,) for t in cases], "t string")
    assert {r.t: r.v for r in df.select("t", leading_measure("t")["value"].alias("v")).collect()} == cases


def test_printed_totals_that_differ(spark):
    rows = cell_rows("no period", MODIFIED, SHEETS)
    got = check_sheet_totals(cells_df(spark, rows + rows[:40])).drop("modified").collect()
    sheet = "Current patients by ART site"
    assert sorted(tuple(r) for r in got) == [("no period", sheet, 7, 8, 30, 129, 0), ("no period", sheet, 12, 5, 8, 34, 0), ("no period", sheet, 12, 7, 9, 50, 0)]


def test_history_of_facilities(spark):
    at = dt.datetime(2020, 1, 1)
    rows = [("F1", "old", "x", 2018, "Jan", at, 1), ("F1", "old", "x", 2018, "mar", at, 1), ("F1", "new", "", 2018, "Apr", at, 1),
            ("F1", "new", None, 2018, "May", at, 2), ("F1", "odd", None, 2018, "May", at, 1), ("F1", "old", "x", 2019, "Jan", at, 1),
            ("F2", None, None, 2018, "Jan", at, 1), ("F2", "late", None, 2018, "Foo", at, 1), ("F2", "late", None, 20180, "Jan", at, 1)]
    df = spark.createDataFrame(rows, "code string, name string, county string, period_year int, period_month string, modified timestamp, row int").withColumn("file", F.lit("f"))
    day = dt.date
    assert sorted(map(tuple, reports.facility_history(df).collect())) == [
        ("F1", day(2018, 1, 1), day(2018, 4, 1), "old", "x"), ("F1", day(2018, 4, 1), day(2019, 1, 1), "new", None),
        ("F1", day(2019, 1, 1), None, "old", "x"), ("F2", day(2018, 1, 1), None, None, None)]


def test_resupply_orders(spark):
    months = [(2018, 11), (2018, 12), (2019, 1), (2019, 2)]
    stock = [(f * d % 7, y, MONTHS[m - 1], f, d) for f in range(1, 6) for d in (1, 2) for y, m in months]
    used = [(f * 3 + m + d, y, MONTHS[m - 1].lower(), f, d) for f in range(1, 5) for d in (1, 2) for y, m in months if (f + m) % 3]
    stock += [(None, 2019, "Jan", 1, 1), (5, 2019, "Jan", None, 1), (5, 2019, "Foo", 1, 1)]
    national = [(1, s, 1, 1, y, MONTHS[m - 1], d) for y, m in months for d, s in ((1, 40), (2, -3)) if m != 12]
    need = {}
    for soh, y, month, f, d in stock[:-3]:
        at = y * 12 + MONTHS.index(month)
        sums = [t for t, y2, m2, f2, d2 in used if (f2, d2) == (f, d) and 0 <= at - y2 * 12 - MONTHS.index(m2.title()) <= 2]
        if sums:
            need[f, d, y, month] = soh, max(0, math.ceil(3 * Fraction(sum(sums), len(sums)) - soh))
    want = set()
    for (f, d, y, month), (soh, n) in need.items():
        asked = sum(n2 for (_, *k), (_, n2) in need.items() if k == [d, y, month])
        there = [max(0, r[1]) for r in national if r[4:] == (y, month, d)]
        want.add((f, d, y, month, soh, n, None if not there else n if asked <= there[0] else n * there[0] // asked))
    frames = [spark.createDataFrame(r, schemas.TABLES[t]) for r, t in ((stock, "stock_facts"), (used, "consumption_facts"), (national, "national_stock"))]
    assert {tuple(r) for r in reports.resupply_orders(*frames).collect()} == want


@pytest.fixture
def shuffled_joins(spark):
    """Joins without broadcasts, as with tables too large for them."""
    changes = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    for name, value in changes.items():
        spark.conf.set(name, value)
    yield
    for name in changes:
        spark.conf.unset(name)


def test_one_huge_sheet_spreads_over_tasks(spark, shuffled_joins):
    sheet = F.lit("Facility Cons by ARV Medicine")
    places = spark.range(9, 8000).select(F.col("id").cast("int").alias("row"), F.explode(F.array(*map(F.lit, (1, 3, 4, 5, 6)))).alias("col"))
    headers = spark.range(7, 9).select(F.col("id").cast("int").alias("row"), F.explode(F.array(*map(F.lit, (4, 5, 6)))).alias("col"))
    manifest = spark.range(1).select(F.lit(0).alias("row"), F.lit(0).alias("col"))
    cells = places.union(headers).union(manifest).select(
        F.lit(FILE).alias("file"), F.lit(MODIFIED).alias("modified"), sheet.alias("sheet"), "row", "col",
        F.when(F.col("row") == 0, "sheet").otherwise("string").alias("kind"), F.lit("x").alias("text"), F.lit(8000).alias("max_row"), F.lit(7).alias("max_col"))
    region = grid.region_cells(cells)
    records = unpivot._pair(grid.rows_of_region(region), grid.axis_of_region(region), ["consumption"])
    for df, n in ((region, 5 * 7991 + 6), (records, 3 * 7991)):
        sizes = [r[1] for r in df.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(sizes) == n and max(sizes) < n / 2


def test_extents_are_known_before_they_meet_the_cells(spark):
    region = grid.region_cells(cells_df(spark, cell_rows("no period", MODIFIED, SHEETS)))
    assert "Aggregate" not in region._jdf.queryExecution().optimizedPlan().toString()
    assert {r.region for r in region.select("region").distinct().collect()} == {"key", "data", "header"}


def test_records_are_made_where_their_cells_lie(spark):
    head = [("f-Jan_2019.xlsx", "Facility Cons by ARV Medicine", r, c, "string", f"{r}-{c}", 12, 71) for r in (7, 8) for c in range(4, 71)]
    keys = [("f-Jan_2019.xlsx", "Facility Cons by ARV Medicine", r, c, "string", "x", 12, 71) for r in (9, 10, 11) for c in (1, 3)]
    figures = [("f-Jan_2019.xlsx", "Facility Cons by ARV Medicine", r, c, "number", str(r * c), 12, 71) for r in (9, 10) for c in range(4, 71, 3)]
    sheet = [("f-Jan_2019.xlsx", "Facility Cons by ARV Medicine", 0, 0, "sheet", None, 12, 71)]
    cells = spark.createDataFrame(sheet + head + keys + figures * 2, "file string, sheet string, row int, col int, kind string, text string, max_row int, max_col int")
    region = grid.region_cells(cells.withColumn("modified", F.timestamp_seconds(F.lit(0))))
    records = unpivot.unpivot_drug_matrix(grid.rows_of_region(region), grid.axis_of_region(region), grid.cell_values(region))
    plan = records._jdf.queryExecution().executedPlan().toString()
    assert 0 < plan.index("Generate explode(hdr") < plan.index("Exchange hashpartitioning")
    given = {(r, c): text for _, _, r, c, _, text, _, _ in figures}
    assert sorted((r.row, r.col, r.drug, r.value_text) for r in records.collect()) == [
        (r, c, f"7-{c}", given.get((r, c))) for r in (9, 10, 11) for c in range(4, 71)]


def below_first_move(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan[plan.index("Exchange hashpartitioning"):]


def test_no_task_sorts_the_key_cells_it_reads(spark, shuffled_joins):
    region = grid.region_cells(cells_df(spark, cell_rows(FILE, MODIFIED, SHEETS)))
    assert "Aggregate" not in below_first_move(grid.rows_of_region(region))


def test_new_records_move_once(spark, shuffled_joins):
    rows = spark.createDataFrame([(1, 2017, "Jan", 7, 1), (2, 2017, "Jan", 7, 1), (3, 2017, "feb", 7, 1), (4, 2017, "Jan", None, 1), (5, 2017, "Jan", None, 1),
                                  (6, 2018, "Jan", 7, 1), (7, 2018, "JAN", 7, 1)], schemas.CONSUMPTION)
    held = spark.createDataFrame([(9, 2017, "Feb", 7, 1), (9, 2017, "Jan", None, 1)], schemas.CONSUMPTION)
    new = loads.append_rows(rows.selectExpr("*", "'a' file", "timestamp_seconds(0) modified", "total row", "1 col"), loads.DRUG_KEYS, held, loads.DRUG_COLS)
    moves = below_first_move(new)
    assert "Aggregate" not in moves and moves.count("Exchange hashpartitioning") == 2
    assert sorted(r.total for r in new.collect()) == [1, 4, 5, 6, 7]


def test_value_cells_need_no_extents(spark, shuffled_joins):
    cells = cells_df(spark, cell_rows(FILE, MODIFIED, SHEETS))
    sheets = loads.prepare(cells).sheets("patients", "consumption", "stock", "national")
    assert "Exchange hashpartitioning" not in sheets.values._jdf.queryExecution().executedPlan().toString()
    region = grid.region_cells(cells)
    known = grid.cell_values(region).join(sheets.marked, grid.ROW, "left_semi")
    assert known.count() > 0 and known.exceptAll(sheets.values).isEmpty()


def test_plain_measures_take_a_short_way(spark):
    for measure in (coerce_measure, leading_measure):
        df = spark.range(9).select(F.col("id").cast("string").alias("text")).select(measure("text").alias("m"))
        parts = df._jdf.queryExecution().debug().codegenToSeq()
        sizes = [parts.apply(i)._3().maxMethodCodeSize() for i in range(parts.size())]
        assert 0 < max(sizes) < 1000


def test_forecast_reads_the_history_once(spark):
    rows = [(3, 2020, "Nov", 1, 1), (4, 2020, "Dec", 1, 1), (8, 2021, "jan", 1, 1), (1, 2019, "Jan", 1, 1), (5, 2020, "Oct", 2, 1), (7, 2021, "Jan", None, 1)]
    out = reports.consumption_forecast(spark.createDataFrame(rows, schemas.CONSUMPTION))
    assert "ExistingRDD" not in out._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in out.collect()] == [(1, 1, 2021, "Feb", 5.0, 3, 4)]


def test_stock_cover_moves_rows_once(spark, shuffled_joins):
    stock = spark.createDataFrame([(5, 2020, "Feb", 1, 1), (4, 2020, "Jun", 1, 1), (None, 2020, "Mar", 1, 1)], schemas.CONSUMPTION)
    used = spark.createDataFrame([(2, 2020, "jan", 1, 1), (4, 2020, "Feb", 1, 1), (None, 2020, "Dec", 1, 1)], schemas.CONSUMPTION)
    cover = reports.stock_cover(stock, used)
    assert cover._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert [tuple(r) for r in cover.collect()] == [(1, 1, 2020 * 12 + 1, 5, 4, 0)]
