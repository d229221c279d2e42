"""Every rule of the cell table, one made-up row for each."""

import datetime as dt

from gridload import schemas
from gridload.operators.quality import bad_file_names, missing_monthly_reports, report_upload_delay, validate_cells

AT = dt.datetime(2020, 1, 1)


def test_first_rule_that_a_row_breaks(spark):
    cases = [
        (("s", 1, 1, "number", "1", 9, 9), None), (("s", 1, 1, "number", "1", 9, 9), None), (("s", 1, 2, "bool", None, 9, 9), None),
        ((None, 0, 0, "file", None, None, None), None), (("s", 0, 0, "sheet", None, 9, 9), None),
        (("s", 0, 1, "formula", None, 9, 9), "bad_kind"), (("s", 1, 4, None, "1", 9, 9), "bad_kind"),
        (("s", 1, 0, "sheet", None, 9, 9), "bad_manifest"), ((None, 0, 0, "sheet", None, 9, 9), "bad_manifest"),
        (("s", 0, 5, "number", "1", 9, 9), "bad_position"), ((None, 1, 5, "number", "1", 9, 9), "bad_position"),
        (("s", 10, 1, "number", "1", 9, 9), "outside_extent"), (("s", 2, 1, "number", "1", None, 9), "outside_extent"),
        (("s", 3, 1, "string", None, 9, 9), "null_text"), (("s", 4, 1, "string", "a", 9, 9), "conflict"), (("s", 4, 1, "string", "b", 9, 9), "conflict")]
    # The two manifest rows at one place without a sheet differ, so each needs its own upload.
    rows = [(f"f{i}" if row[0] is None else "f", AT, *row) for i, (row, _) in enumerate(cases)]
    got = validate_cells(spark.createDataFrame(rows, schemas.CELLS)).collect()
    assert sorted(map(str, [(tuple(r)[2:9], r.rule) for r in got])) == sorted(map(str, cases))


def test_file_names_are_parsed_per_upload_not_per_cell(spark):
    rows = [(f"U1-{m}_2018.xlsx", AT, "s", r, 1, "number", "1", 99, 9) for m in ("Jan", "apr", "Foo") for r in range(1, 50)]
    cells = spark.createDataFrame(rows, schemas.CELLS)
    late, missing = report_upload_delay(cells), missing_monthly_reports(cells)
    assert {(r.period_month, r.days_late) for r in late.collect()} == {("Jan", 699), ("Apr", 610)}
    assert {tuple(r) for r in missing.collect()} == {("U1", 2018, "Feb"), ("U1", 2018, "Mar")}
    for df in (late, missing, bad_file_names(cells)):
        assert "RLIKE" not in df._jdf.queryExecution().optimizedPlan().toString()


def test_conflicts_are_found_without_moving_the_cells(spark):
    # Made-up uploads: one delivered twice with one cell changed, one sound.
    once = [("f", AT, "s", r, c, "string", "a", 99, 9) for r in (1, 64, 65) for c in (1, 2)]
    again = [(*row[:6], "b" if row[3:5] == (64, 2) else row[6], *row[7:]) for row in once]
    sound = [("g", AT, "s", 64, 2, "string", t, 99, 9) for t in "aa"]
    checked = validate_cells(spark.createDataFrame(once + again + sound, schemas.CELLS))
    assert sorted((r.file, r.row, r.col, r.text) for r in checked.where("rule = 'conflict'").collect()) == [("f", 64, 2, "a"), ("f", 64, 2, "b")]
    assert checked.count() == 14
    assert "Aggregate" not in checked._jdf.queryExecution().optimizedPlan().toString()
