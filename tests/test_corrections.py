"""Reports sent again, records waiting for their facility, stock kept in a stream:
small made-up reports, also stopped part way and in any order."""

import copy
import datetime as dt
import tempfile

import pytest
from golden import FILE, MODIFIED, SHEETS, write_dimensions
from workbooks import cell_rows, cells_df, encode_xlsx

from gridload import schemas
from gridload.plans import loads
from gridload.plans.batch import TARGET_TABLES, Batch
from gridload.sources.tables import Store, Warehouse
from gridload.sources.uploads import stream_upload_table
from gridload.streaming import stock

LATER = MODIFIED + dt.timedelta(days=9)
USAGE, STOCK = "Facility Cons by ARV Medicine", "Facility SOH by ARV Medicine"


@pytest.fixture
def folder(spark):
    made = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write_dimensions(spark, made)
    return made


def changed(sheet, cells):
    """The made-up report with other cells on one sheet; None empties a cell."""
    sheets = copy.deepcopy(SHEETS)
    sheets[sheet][2].update(cells)
    return sheets


def facts(store):
    return {t: sorted(map(str, store.committed_rows(TARGET_TABLES[t], schemas.TARGET_SCHEMAS[t]).collect())) for t in loads.FACTS}


def test_known_codes_are_never_registered_again(spark, folder):
    wh = Warehouse(spark, folder)
    cells = cells_df(spark, cell_rows(FILE, MODIFIED, changed("Ordering Points", {(3, 2): "straße1", (4, 2): "STRASSE1"})))
    store = Store(spark, f"{folder}/store", seed=wh)
    counts = []
    for name in ("b1", "b2"):
        batch = Batch(spark, wh, cells=cells, store=store, batch_id=name, targets=("facility",))
        batch.run()
        counts.append(sorted(r.mflcode for r in batch.written("facility").collect()))
    assert counts == [["F300", "STRAßE1"], []]


@pytest.mark.parametrize("order", [(0, 1, 2, 3), (3, 1, 0, 2)])
def test_current_stock_is_the_same_in_any_order(spark, folder, monkeypatch, order):
    monkeypatch.setattr(stock, "MERGE_EVERY", 2)
    reports = [(FILE, MODIFIED, {(9, 4): 40}), ("A-FEB_2017.xlsx", MODIFIED, {(9, 4): 8}), ("A-FEB_2017.xlsx", LATER, {(9, 4): 5, (9, 5): "n/a"}),
               ("A-Foo_2019.xlsx", LATER, {(9, 4): 1})]
    wh = Warehouse(spark, folder)
    store = Store(spark, f"{folder}/store")
    for at in order:  # one upload arrives, and the stream starts again
        file, modified, cells = reports[at]
        content = encode_xlsx(changed(STOCK, cells))
        row = spark.createDataFrame([(f"file:/x/{file}", modified, len(content), bytearray(content))], schemas.UPLOADS)
        row.coalesce(1).write.mode("append").parquet(f"{folder}/report_uploads.parquet")
        stock.run_stock_stream(spark, stream_upload_table(spark, folder, max_files_per_trigger=1), wh, store, f"{folder}/progress")
    got = [(r.mflcode, r.drug_id, r.period_year, r.period_month, r.soh) for r in stock.current_stock(store).collect()]
    assert got == [("F200", 1, 2017, "Feb", 5)]


def test_stored_rows_are_read_where_they_lie(spark, folder):
    store = Store(spark, f"{folder}/store")
    for name in ("b1", "b2"):
        store.write(spark.createDataFrame([(1, 2017, "Jan", 1, 1), (2, 2017, "Feb", 1, 1)], schemas.CONSUMPTION), "consumption_facts", name)
        store.commit(name)
    for taken in (0, 1):
        rows = store.read("consumption_facts", schemas.CONSUMPTION)
        assert "hashpartitioning(batch_id" not in rows._jdf.queryExecution().executedPlan().toString()
        assert rows.count() == 4 - taken
        back = [("consumption_facts", "b1", '{"period_year":2017,"period_month":"Jan"}')]
        store.take_back(spark.createDataFrame(back, "table string, of_batch string, part string"), "b3")
        store.commit("b3")
