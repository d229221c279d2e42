"""The hand-made report loads into the expected rows, rejects, statuses;
a replay adds only rows whose ids stayed unmatched."""

import tempfile

import pytest
from golden import EXPECTED, FILE, MODIFIED, SHEETS, write_dimensions
from workbooks import cell_rows, cells_df

from gridload import schemas
from gridload.plans.batch import Batch
from gridload.sources.tables import Store, Warehouse


@pytest.fixture(scope="module")
def golden(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write_dimensions(spark, folder)
    wh = Warehouse(spark, folder)
    cells = cells_df(spark, cell_rows(FILE, MODIFIED, SHEETS))
    store = Store(spark, f"{folder}/store", seed=wh)
    batch = Batch(spark, wh, cells=cells, store=store, batch_id="b1")
    batch.run()
    return spark, wh, cells, store, batch


def _rows(df, schema):
    return {tuple(r) for r in df.select(*[f.name for f in schema.fields]).collect()}


@pytest.mark.parametrize("target", list(EXPECTED))
def test_targets(golden, target):
    _spark, _wh, _cells, _store, batch = golden
    assert _rows(batch.written(target), schemas.TARGET_SCHEMAS[target]) == EXPECTED[target]


def test_rejects_and_status(golden):
    _spark, _wh, _cells, store, _batch = golden
    rejects = store.batch_rows("rejects", "b1", schemas.REJECTS).collect()
    got = sorted((r["sheet"], r["row"], r["col"], r["reason"]) for r in rejects)
    cons = "Facility Cons by ARV Medicine"
    assert got == [(cons, 9, 5, "bad_value"), (cons, 9, 6, "ambiguous_key"), (cons, 10, 6, "ambiguous_key")]
    bad = [r for r in rejects if r["reason"] == "bad_value"][0]
    assert bad["args"] == ["F100", "DAPSONE 100mg Tabs", "100", "2017", "Jan", None]
    assert bad["line"] == ("SHEET: Facility Cons by ARV Medicine ERROR: bad_value PROCEDURE: CALL "
                           "consumption('F100','DAPSONE 100mg Tabs','100','2017','Jan','None');")
    status = {r["sheet"]: (r["ok"], r["message"]) for r in
              store.batch_rows("sheet_status", "b1", schemas.SHEET_STATUS).collect()}
    assert len(status) == 5 and "Notes" not in status
    assert status[cons] == (False, "Sheet Import Failed!")
    assert all(ok for s, (ok, _m) in status.items() if s != cons)
    ledger = store.batch_rows("upload_ledger", "b1", schemas.LEDGER).collect()
    assert [(r["file"], r["ok"], r["disposition"], r["log_name"], r["n_sheets"], r["n_rejects"])
            for r in ledger] == [(FILE, False, "failed", f"Failed_{FILE}.log", 5, 3)]


def test_replay_adds_only_unmatched(golden):
    spark, wh, cells, store, _batch = golden
    again = Batch(spark, wh, cells=cells, store=store, batch_id="b2")
    again.run()
    counts = {t: again.written(t).count() for t in EXPECTED}
    assert counts == {"facility": 0, "patient": 2, "consumption": 0, "stock": 1, "national": 0}


def test_resume_replaces_partial_output(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write_dimensions(spark, folder)
    wh = Warehouse(spark, folder)
    cells = cells_df(spark, cell_rows(FILE, MODIFIED, SHEETS))
    store = Store(spark, f"{folder}/store", seed=wh)
    first = Batch(spark, wh, cells=cells, store=store, batch_id="b1")

    class Stop(Exception):
        pass

    def stop(name):
        if name == "stock":
            rows = first.load("stock").rows
            store.write(rows.unionByName(rows), "stock_facts", "b1", ("period_year", "period_month"))
            raise Stop()

    with pytest.raises(Stop):
        first.run(stop=stop)
    assert not store.is_committed("b1")
    resumed = Batch(spark, wh, cells=cells, store=store, batch_id="b1")
    assert resumed.resume()
    for target, rows in EXPECTED.items():
        assert _rows(resumed.written(target), schemas.TARGET_SCHEMAS[target]) == rows
    assert resumed.written("stock").count() == 2
    assert not Batch(spark, wh, cells=cells, store=store, batch_id="b1").resume()
