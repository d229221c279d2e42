"""One batch run: every upload in a cell table loaded into the five targets,
with rejects, sheet status and a ledger row per upload.

`Batch` computes each part lazily. Each target reads only the cells of its own
sheets; its resolved records, which give both rows and rejects, are written once to the
shared work folder. `Batch.run` writes
the parts to a `Store` in a fixed order, facilities first and the ledger last,
then commits the batch. A run that stops part way is finished by running the
same batch id again: every table's batch output is replaced, never appended
twice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridload import schemas
from gridload.layouts import DEFAULT_LAYOUTS, Layout
from gridload.operators import resolve, status
from gridload.plans import loads
from gridload.sources.tables import Store, Warehouse, checkpointed, of_years

# Store table of each load target.
TARGET_TABLES = {name: spec[0] for name, spec in schemas.TARGETS.items()}
FACT_PARTITIONS = ("period_year", "period_month")
MOST_YEARS = 200

# Order in which a run writes its tables; the ledger and the commit come last.
WRITE_ORDER = ("facility", "patient", "consumption", "stock", "national",
               "rejects", "sheet_status", "ledger")


class Batch:
    """The loads of one cell table against one warehouse state.

    `existing` gives the starting rows of a target table: by default the
    warehouse's own table (a target never written reads as empty); with a
    store, also the rows of the store's committed batches other than this one.
    `targets` names the targets to load; without `facility` no new facility is
    registered. `rules` says what happens to unusable records.
    """

    def __init__(self, spark: SparkSession, warehouse: Warehouse, cells: DataFrame | None = None,
                 store: Store | None = None, batch_id: str | None = None,
                 layouts: tuple[Layout, ...] = DEFAULT_LAYOUTS, materialize: bool = True,
                 targets: Sequence[str] = tuple(TARGET_TABLES), rules: loads.Rules = loads.Rules()):
        self.spark = spark
        self.wh = warehouse
        self.store = store
        self.batch_id = batch_id
        self.layouts = layouts
        self.materialize = materialize
        self.targets = targets
        self.rules = rules
        self._cells = cells

    # -- helpers
    def _keep(self, df: DataFrame) -> DataFrame:
        """Write an intermediate that several outputs read to the shared folder, so
        that their plans stay small and no lost executor costs it again."""
        return checkpointed(df) if self.materialize else df

    def existing(self, table: str, years: Sequence[int] | None = None) -> DataFrame:
        """Starting rows of a target table; of a fact table, perhaps only those of
        some years, whose folders and row groups alone are then read."""
        schema = schemas.TABLES[table]
        if self.store is not None:
            return self.store.read(table, schema, exclude=self.batch_id, years=years)
        return of_years(self.wh.table(table), years)

    @cached_property
    def years(self) -> list[int] | None:
        """Years that the batch reports: no other fact can hold one of its keys. None
        if file names give more than MOST_YEARS, so that the filter stays small."""
        found = self.prep.uploads.where(~F.col("bad_name")).select("period_year").distinct().limit(MOST_YEARS + 1).collect()
        return [r[0] for r in found] if len(found) <= MOST_YEARS else None

    def dim(self, name: str) -> DataFrame:
        return self.wh.table(name)

    # -- inputs
    @cached_property
    def cells(self) -> DataFrame:
        return self._cells if self._cells is not None else self.wh.cells()

    @cached_property
    def prep(self) -> loads.Prepared:
        return loads.prepare(self.cells, self.layouts, keep=self._keep)

    @cached_property
    def drug_list(self) -> DataFrame:
        return resolve.drug_list(self.dim("drugs"), self.dim("generics"), self.dim("formulations"))

    @cached_property
    def facilities_before(self) -> DataFrame:
        return self.existing("facilities")

    # -- loads
    @cached_property
    def facility_load(self) -> loads.LoadResult:
        r = loads.load_facilities(self.prep, self.facilities_before, self.dim("counties"),
                                  self.dim("subcounties"), self.rules, self._keep)
        records = self._keep(r.records)
        rows = records.select("id", "name", "mflcode", "subcounty_id")
        return loads.LoadResult(rows=rows, rejects=r.rejects, records=records, appended=rows)

    @cached_property
    def facilities_after(self) -> DataFrame:
        """Existing facilities plus those this batch registers."""
        if "facility" not in self.targets:
            return self.facilities_before
        return self.facilities_before.unionByName(self.facility_load.rows)

    @cached_property
    def lookups(self) -> loads.Lookups:
        return loads.Lookups(loads.facility_counts(self.facilities_after), loads.regimen_counts(self.dim("regimens")),
                             loads.drug_counts(self.drug_list))

    def fact_records(self, target: str) -> DataFrame:
        """Resolved records of a fact target, with `reason` set on rejects."""
        key = f"_{target}_records"
        if key not in self.__dict__:
            if target == "patient":
                recs = loads.resolve_patients(self.prep, self.lookups, self.rules)
            elif target == "national":
                recs = loads.resolve_national(self.prep, self.lookups, self.rules)
            else:
                recs = loads.resolve_drug_records(self.prep, target, self.lookups, self.rules)
            self.__dict__[key] = self._keep(recs)
        return self.__dict__[key]

    def load(self, target: str) -> loads.LoadResult:
        if target == "facility":
            return self.facility_load
        key = f"_{target}_load"
        if key not in self.__dict__:
            existing = self.existing(TARGET_TABLES[target], self.years)
            self.__dict__[key] = loads.load_facts(self.fact_records(target), target, existing)
        return self.__dict__[key]

    # -- outcome
    @cached_property
    def rejects(self) -> DataFrame:
        parts = [loads.file_rejects(self.prep)] + [self.load(t).rejects for t in self.targets]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    @cached_property
    def sheet_status(self) -> DataFrame:
        return status.sheet_status(self.prep.routed, self.prep.uploads, self.rejects)

    @cached_property
    def file_status(self) -> DataFrame:
        return status.file_status(self.prep.uploads, self.prep.routed, self.rejects)

    @cached_property
    def ledger(self) -> DataFrame:
        return status.route_files(self.file_status)

    # -- writing
    def write_target(self, target: str) -> None:
        """Write a target's new rows; facts keep the upload they come from."""
        self.store.write(self.load(target).appended, TARGET_TABLES[target], self.batch_id,
                         () if target == "facility" else FACT_PARTITIONS)

    def run(self, stop: Callable[[str], None] | None = None,
            after_tables: Callable[[], None] | None = None) -> None:
        """Write every table of this batch to the store, then commit it.

        `stop`, if given, is called with each table name just before that table
        is written; raising from it interrupts the run at that point.
        `after_tables`, if given, runs after the tables and before the commit
        (for derived per-batch tables such as monitoring counts).
        """
        if self.store is None or self.batch_id is None:
            raise ValueError("a store and a batch id are needed to write a batch")
        st, bid = self.store, self.batch_id
        for name in WRITE_ORDER:
            if name in TARGET_TABLES and name not in self.targets:
                continue
            if stop is not None:
                stop(name)
            if name in TARGET_TABLES:
                self.write_target(name)
            elif name == "rejects":
                st.write(self.rejects, "rejects", bid)
            elif name == "sheet_status":
                st.write(self.sheet_status, "sheet_status", bid)
            elif name == "ledger":
                st.write(self.ledger, "upload_ledger", bid, ("disposition",))
        if after_tables is not None:
            after_tables()
        st.commit(bid)

    def resume(self) -> bool:
        """Finish this batch if an earlier attempt did not commit it; every
        table the attempt wrote, fully or in part, is written again. Returns
        whether anything was run."""
        if self.store.is_committed(self.batch_id):
            return False
        self.run()
        return True

    def written(self, target: str) -> DataFrame:
        """The rows this batch wrote to a target table."""
        return self.store.batch_rows(TARGET_TABLES[target], self.batch_id, schemas.TARGET_SCHEMAS[target])


def appended_summary(batch: Batch, rows: dict[str, DataFrame] | None = None) -> DataFrame:
    """Row count and measure sum per target and period of the rows appended."""
    parts = []
    for target, (_table, _keys, measure) in schemas.TARGETS.items():
        df = rows[target] if rows is not None else batch.load(target).rows
        if target == "facility":
            parts.append(df.agg(F.count(F.lit(1)).alias("n_rows"))
                         .where(F.col("n_rows") > 0)
                         .select(F.lit(target).alias("target"),
                                 F.lit(None).cast("int").alias("period_year"),
                                 F.lit(None).cast("string").alias("period_month"),
                                 "n_rows", F.lit(None).cast("bigint").alias("total_sum")))
        else:
            parts.append(df.groupBy("period_year", "period_month")
                         .agg(F.count(F.lit(1)).alias("n_rows"),
                              F.sum(measure).cast("bigint").alias("total_sum"))
                         .select(F.lit(target).alias("target"), "period_year", "period_month",
                                 "n_rows", "total_sum"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
