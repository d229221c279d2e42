"""Column functions on small rows built here, odd ones included."""

from pyspark.sql import functions as F

from gridload.functions.text import clean_text, coerce_measure, drug_label, file_period, title_case


def _one(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr.alias("x")).collect()]


def test_clean_profiles(spark):
    rows = [(" St Mary's\t",), ("a   b  c",), ("O'Neil  ",), (None,), ("  ",)]
    df = spark.createDataFrame(rows, "t string")
    out = df.select(*[clean_text("t", p).alias(p) for p in ("name", "upper_code", "code", "label")]).collect()
    assert out[0] == ("st marys", "ST MARYS", "St Marys", "St Marys")
    # one squeeze pass: three spaces become two, two become one
    assert out[1]["label"] == "a  b c"
    assert out[2]["code"] == "ONeil"
    assert out[3]["name"] is None
    assert out[4]["name"] == ""


def test_title_case(spark):
    got = _one(spark, [("jan",), ("JAN ",), ("feb-mar",), ("2nd qtr",), (None,), ("",)], "t string",
               title_case(F.col("t")))
    assert got == ["Jan", "Jan ", "Feb-Mar", "2Nd Qtr", None, ""]


def test_file_period(spark):
    names = ["HUB00001-jan_2017.xlsx", "a-b-Jan_2017.xlsx", "report.xlsx", "X-Sep2017.xlsx",
             "X-January_2016.xlsx", "X-JAN_abc.xlsx", "dir/Y-Feb_2018_v2.xlsx"]
    got = _one(spark, [(n,) for n in names], "f string", file_period(F.col("f")))
    assert tuple(got[0]) == ("Jan", 2017, False)
    assert got[1]["bad"] and got[2]["bad"] and got[3]["bad"] and got[5]["bad"]
    assert got[1]["period_month"] is None and got[1]["period_year"] is None
    assert tuple(got[4]) == ("January", 2016, False)
    assert tuple(got[6]) == ("Feb", 2018, False)


def test_coerce_measure(spark):
    texts = ["12.5", "0.5", "1e3", " 45 ", "n/a", "1,200", "#N/A", "3000000000", None, "-2.5",
             "-", ".5", "2147483647", "-2147483648", "2147483648", "+7", "TRUE", ""]
    got = _one(spark, [(t,) for t in texts], "t string", coerce_measure(F.col("t")))
    pairs = dict(zip(texts, [(g["value"], g["ok"]) for g in got]))
    assert pairs["12.5"] == (13, True) and pairs["0.5"] == (1, True) and pairs["-2.5"] == (-3, True)
    assert pairs["1e3"] == (1000, True) and pairs[" 45 "] == (45, True) and pairs[".5"] == (1, True)
    assert pairs["2147483647"] == (2147483647, True) and pairs["-2147483648"] == (-2147483648, True)
    assert pairs["+7"] == (7, True)
    for bad in ["n/a", "1,200", "#N/A", "3000000000", None, "-", "2147483648", "TRUE", ""]:
        assert pairs[bad] == (None, False), bad


def test_drug_label(spark):
    rows = [("Abacavir", "ABC", "300mg", "Tabs"), ("Dapsone", "", "100mg", "Tabs"),
            ("Nevirapine", None, "200mg", "Tabs"), ("Abacavir", "ABC", None, "Tabs")]
    got = _one(spark, rows, "n string, a string, s string, f string",
               drug_label(F.col("n"), F.col("a"), F.col("s"), F.col("f")))
    assert got == ["Abacavir (ABC) 300mg Tabs", "Dapsone 100mg Tabs", "Nevirapine) 200mg Tabs",
                   "Abacavir (ABC) Tabs"]
