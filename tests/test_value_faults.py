"""Values at the edges: rounding, case, dates, sums, empty months, many ids."""

from pyspark.sql import functions as F

from gridload.functions.text import clean_text, coerce_measure
from gridload.operators.components import connected_components
from gridload.operators.quality import missing_monthly_reports, report_upload_delay
from gridload.operators.resolve import global_row_number
from gridload.plans.insights import facility_alias_groups
from gridload.plans.reports import consumption_forecast
from gridload.schemas import TABLES
from gridload.sources.tables import Store


def test_measures_round_once(spark):
    cases = {"0.49999999999": 0, "0.5": 1, "-0.5": -1, "2.4999999999999999999999999999": 2, ".5": 1, "7.": 7, "-12.6": -13,
             "1e3": 1000, "25e-1": 3, "2147483647.4": 2147483647, "2147483647.5": None, "n/a": None, "9" * 60: None}
    df = spark.createDataFrame([(t,) for t in cases], "t string")
    got = {r.t: r.v for r in df.select("t", coerce_measure("t")["value"].alias("v")).collect()}
    assert got == cases


def test_case_changes_character_by_character(spark):
    df = spark.createDataFrame([("straße",), ("ΟΔΟΣ",), (None,)], "t string")
    got = df.select(clean_text("t", "upper_code").alias("u"), clean_text("t", "name").alias("n")).collect()
    assert [tuple(r) for r in got] == [("STRAßE", "straße"), ("ΟΔΟΣ", "οδοσ"), (None, None)]


def test_row_numbers_are_consecutive(spark):
    rows = spark.range(0, 400_000, 1, 200).select(F.xxhash64("id").alias("k"), F.col("id").alias("v"))
    got = global_row_number(rows, ["k"]).agg(F.min("rn"), F.max("rn"), F.count_distinct("rn")).first()
    assert tuple(got) == (1, 400_000, 400_000)


def test_long_chains_are_one_component(spark):
    chain = [(i, i + 1) for i in range(150)] + [(500, 501), (700, 700), (None, 3)]
    got = connected_components(spark.createDataFrame(chain, "a int, b int"))
    groups = {}
    for row in got.collect():
        groups.setdefault(row.component, set()).add(row.vertex)
    assert sorted(groups.values(), key=min) == [set(range(151)), {500, 501}, {700}]


def test_alias_groups_follow_names_to_any_depth(spark):
    links = [(f"C{i:03}", f"n{i + j}") for i in range(150) for j in (0, 1)] + [("X1", "alone"), ("X2", ""), (None, "n3")]
    got = facility_alias_groups(spark.createDataFrame(links, "code string, name string")).collect()
    assert {(r.group_id, r.n_codes) for r in got} == {("C000", 150), ("X1", 1)} and len(got) == 151


def test_empty_month_survives_the_store(spark, tmp_path):
    schema = TABLES["consumption_facts"]
    rows = [(1, 2019, "", 1, 1), (2, 2019, "Jan", 1, 2), (3, 2019, None, 1, 3)]
    store = Store(spark, str(tmp_path / "store"))
    store.write(spark.createDataFrame(rows, schema), "consumption_facts", "one", ("period_year", "period_month"))
    assert sorted(store.batch_rows("consumption_facts", "one", schema).collect()) == rows


def test_years_beyond_the_calendar(spark):
    import datetime as dt
    at = dt.datetime(2019, 3, 1)
    rows = [(f, at, None, 0, 0, "file", None, None, None) for f in ("A-Jan_20170203.xlsx", "A-Jan_2019.xlsx", "A-Mar_2019.xlsx")]
    cells = spark.createDataFrame(rows, TABLES["report_cells"])
    assert {r.file: r.days_late for r in report_upload_delay(cells).collect()}["A-Jan_20170203.xlsx"] is None
    assert [tuple(r) for r in missing_monthly_reports(cells).collect()] == [("A", 2019, "Feb")]


def test_forecast_is_for_the_month_after_the_latest(spark):
    rows = [(10, 2019, "Nov", 1, 1), (20, 2019, "Dec", 1, 1), (5, 2017, "Jan", 2, 1), (9, 2019, "Oct", 2, 2)]
    got = consumption_forecast(spark.createDataFrame(rows, TABLES["consumption_facts"])).collect()
    assert {(r.facility_id, r.drug_id, r.period_year, r.period_month, r.forecast) for r in got} == {(1, 1, 2020, "Jan", 15.0), (2, 2, 2020, "Jan", 9.0)}
