"""Found lines of sheets, from small sheets whose layout is plain to see."""

import datetime as dt

from workbooks import cell_rows, cells_df, grid_from_rows

from gridload import schemas
from gridload.operators.inference import infer_layouts

AT = dt.datetime(2020, 1, 1)
USAGE = grid_from_rows({
    2: {"C": "abc  TDF", "D": "Abc TDF", "E": "xyz", "F": "none"},
    3: {"C": "30", "D": "60s", "E": 30},
    4: {"C": "60s", "D": "60s"},
    5: {"B": "f'1", "A": "North", "C": 30}, 6: {"B": " F2 ", "A": "north"}, 7: {"B": "F9", "D": "F1"}, 8: {"B": "f3"}})
TIES = grid_from_rows({1: {"A": "F1", "B": "JAN"}, 2: {"A": "feb", "B": "F2"}, 3: {"A": " ", "B": ""}})


def test_lines_with_most_matches(spark):
    rows = cell_rows("f", AT, {"usage": (8, 6, USAGE), "ties": (3, 2, TIES), "F1": (0, 0, {})})
    got = infer_layouts(
        cells_df(spark, rows + rows[:9]),
        spark.createDataFrame([(1, "n", "F1", 1), (2, "n", "f2", 1), (3, "n", "F3", 1), (4, "n", None, 1), (5, "n", "", 1)], schemas.FACILITIES),
        spark.createDataFrame([(1, "NORTH"), (2, None)], schemas.COUNTIES), spark.createDataFrame([(1, "R1")], schemas.REGIMENS),
        spark.createDataFrame([(1, "ABC TDF", "60S"), (2, "abc tdf", "30"), (3, "Xyz", "30"), (4, "Xyz", None)], "id long, name string, pack_size string"))
    assert sorted(tuple(r)[2:] for r in got.collect()) == [
        ("ties", "facility", "column", 1, 1, 1, 1), ("ties", "month", "row", 1, 2, 2, 1),
        ("usage", "county", "column", 1, 5, 6, 2), ("usage", "drug", "row", 2, 3, 5, 3),
        ("usage", "facility", "column", 2, 5, 8, 3), ("usage", "pack_size", "row", 3, 3, 5, 3)]


def test_no_cells(spark):
    empty = {t: spark.createDataFrame([], schemas.TABLES[t]) for t in ("report_cells", "facilities", "counties", "regimens")}
    drugs = spark.createDataFrame([], "id long, name string, pack_size string")
    assert infer_layouts(*empty.values(), drugs).collect() == []
