"""The five loads: typed, resolved, de-duplicated rows for each warehouse
target, plus the records they reject.

Each load is a pure function of DataFrames. It follows the order a sequence
of insert-if-absent calls would impose, re-expressed as set operations:

    convert and length-check -> resolve ids -> reject -> first write wins -> anti join

Names are resolved before the reshape, once per sheet row and header column, not
once per record.

A rejected record never blocks a later good one because rejects are removed
before de-duplication, and a record with an unmatched (NULL) id always passes
the existence test because NULL never equals NULL.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridload.functions.text import clean_text, coerce_measure, file_period, leading_measure
from gridload.layouts import DEFAULT_LAYOUTS, Layout
from gridload.operators import grid, resolve, unpivot
from gridload.schemas import REJECTS
from gridload.sources.tables import checkpointed

# Maximum text lengths of the warehouse columns the arguments are stored in.
MAX_LEN = {"code": 20, "name": 150, "county": 30, "regimen": 6, "month": 3,
           "drug": 255, "pack": 20}

ORDER = ["file", "modified", "row", "col"]


@dataclass(frozen=True)
class Rules:
    """What a load does with records that a strict database refuses.

    convert_values    take the number a measure starts with and cut over-long texts
                      instead of rejecting their records
    reject_unmatched  reject records whose facility, regimen or drug matches nothing
                      instead of keeping them with a NULL id
    """

    convert_values: bool = False
    reject_unmatched: bool = False

    def measure(self, text: Column | str) -> Column:
        return leading_measure(text) if self.convert_values else coerce_measure(text)

    def fit(self, text: Column | str, field: str) -> Column:
        """The text as it is compared and stored."""
        return F.substring(text, 1, MAX_LEN[field]) if self.convert_values else F.col(text)


@dataclass
class Sheets:
    """The routed sheets of some kinds: the rows that are read, with their period,
    the headers of their value columns, and their value cells."""

    marked: DataFrame
    axis: DataFrame
    values: DataFrame


@dataclass
class Prepared:
    """What all loads of one batch share, and each load's own sheets."""

    cells: DataFrame
    routed: DataFrame        # grid.route_target_sheets
    uploads: DataFrame       # one row per (file, modified) with period and readability
    layouts: tuple[Layout, ...]

    def sheets(self, *kinds: str) -> Sheets:
        """Only cells of these kinds of sheet are read."""
        layouts = tuple(lay for lay in self.layouts if lay.name in kinds)
        keys, headers = (grid.region_cells(self.cells, layouts, self.routed, [r]) for r in ("key", "header"))
        return Sheets(marked=with_period(grid.marked_rows(grid.rows_of_region(keys)), self.uploads),
                      axis=grid.axis_of_region(headers), values=grid.possible_values(self.cells, layouts))


PERIOD = ["period_month", "period_year", "bad_name"]


def parse_periods(df: DataFrame) -> DataFrame:
    """Adds the reporting period parsed from `file` (see `file_period`)."""
    p = file_period(F.col("file"))
    return (df.withColumn("__p", p)
            .withColumn("period_month", F.col("__p.period_month"))
            .withColumn("period_year", F.col("__p.period_year"))
            .withColumn("bad_name", F.col("__p.bad"))
            .drop("__p"))


def upload_periods(cells: DataFrame) -> DataFrame:
    """One row per upload: period from its name, and whether it was readable. Every
    upload has a manifest row of one of these kinds."""
    ups = (cells.where(F.col("kind").isin("file", "unreadable")).groupBy("file", "modified")
           .agg(F.max(F.col("kind") == "unreadable").alias("unreadable")))
    return parse_periods(ups)


def with_period(df: DataFrame, uploads: DataFrame) -> DataFrame:
    """Attach each upload's period to its rows."""
    per = uploads.select("file", "modified", *PERIOD)
    return df.join(per, ["file", "modified"], "left")


def prepare(cells: DataFrame, layouts: tuple[Layout, ...] = DEFAULT_LAYOUTS,
            keep: Callable[[DataFrame], DataFrame] = lambda df: df) -> Prepared:
    """`keep` materializes what several loads read. The routed sheets always are, as
    they are joined to the cells (see `grid.with_extents`)."""
    return Prepared(cells=cells, layouts=layouts, routed=checkpointed(grid.route_target_sheets(cells, layouts)),
                    uploads=keep(upload_periods(cells)))


def good_name(df: DataFrame) -> DataFrame:
    return df.where(~F.col("bad_name"))


# ---------------------------------------------------------------- rejects

def first_reason(checks: list[tuple[Column, str]]) -> Column:
    """The reason of the first failing check, in argument order."""
    expr = None
    for cond, reason in checks:
        c = F.coalesce(cond, F.lit(False))
        expr = F.when(c, F.lit(reason)) if expr is None else expr.when(c, F.lit(reason))
    return expr


def too_long(c: Column, field: str) -> Column:
    return F.length(c) > MAX_LEN[field]


def reject_line(sheet: Column, reason: Column, target: Column, args: Column) -> Column:
    """One-line log rendering of a failed call."""
    quoted = F.transform(args, lambda x: F.concat(F.lit("'"), F.coalesce(x, F.lit("None")), F.lit("'")))
    return F.concat(F.lit("SHEET: "), F.coalesce(sheet, F.lit("None")),
                    F.lit(" ERROR: "), reason,
                    F.lit(" PROCEDURE: CALL "), F.coalesce(target, F.lit("None")),
                    F.lit("("), F.array_join(quoted, ","), F.lit(");"))


def to_rejects(df: DataFrame, target: str, args: list[Column], col: Column | None = None) -> DataFrame:
    """Rejected records in the reject table's schema."""
    arr = F.array(*[a.cast("string") for a in args])
    out = df.select(
        "file", "modified", "sheet", "row",
        (col if col is not None else F.lit(None)).cast("int").alias("col"),
        F.lit(target).alias("target"), F.col("reason"), arr.alias("args"))
    out = out.withColumn("line", reject_line(F.col("sheet"), F.col("reason"), F.col("target"), F.col("args")))
    return out.select(*[f.name for f in REJECTS.fields])


def file_rejects(prep: Prepared) -> DataFrame:
    """Upload-level failures: unreadable content, else a name without a period."""
    u = prep.uploads
    reason = F.when(F.col("unreadable"), F.lit("unreadable")).when(F.col("bad_name"), F.lit("bad_file_name"))
    out = (u.select("file", "modified", reason.alias("reason"))
           .where(F.col("reason").isNotNull())
           .select("file", "modified", F.lit(None).cast("string").alias("sheet"),
                   F.lit(None).cast("int").alias("row"), F.lit(None).cast("int").alias("col"),
                   F.lit(None).cast("string").alias("target"), "reason",
                   F.array().cast("array<string>").alias("args")))
    return out.withColumn("line", reject_line(F.col("sheet"), F.col("reason"), F.col("target"), F.col("args")))


@dataclass
class LoadResult:
    rows: DataFrame          # rows to append, in the target's schema
    rejects: DataFrame       # reject table rows
    records: DataFrame       # unrejected resolved records with positions (before de-duplication)
    appended: DataFrame      # the rows with the upload (file, modified) that each comes from


# ---------------------------------------------------------------- dimensions

def facility_counts(facilities: DataFrame) -> DataFrame:
    return resolve.key_counts(facilities, {"key": F.upper(F.col("mflcode"))})


def regimen_counts(regimens: DataFrame) -> DataFrame:
    return resolve.key_counts(regimens, {"key": F.upper(F.col("code"))})


def county_counts(counties: DataFrame) -> DataFrame:
    return resolve.key_counts(counties, {"key": F.lower(F.col("name"))})


def drug_counts(drug_list: DataFrame) -> DataFrame:
    return resolve.key_counts(drug_list, {"name": F.upper(F.col("name")),
                                          "pack": F.upper(F.col("pack_size"))})


# ---------------------------------------------------------------- facilities

def facility_rows(prep: Prepared) -> DataFrame:
    """Ordering Points rows as the facility load reads and cleans them."""
    return (good_name(prep.sheets("list").marked)
            .select("file", "modified", "sheet", "row",
                    clean_text("name", "name").alias("name"),
                    clean_text("code", "upper_code").alias("code"),
                    clean_text("county", "name").alias("county"), "period_year", "period_month"))


def checked_facility_rows(prep: Prepared, rules: Rules = Rules()) -> DataFrame:
    """The same rows with the reason why a row can't be used, if any."""
    rows = facility_rows(prep).withColumns({c: rules.fit(c, c) for c in ("name", "code", "county")})
    return rows.withColumn("reason", first_reason([
        (F.col("code").isNull() | (F.col("code") == ""), "missing_key"),
        (too_long(F.col("code"), "code") | too_long(F.col("name"), "name")
         | too_long(F.col("county"), "county"), "too_long"),
    ]))


def load_facilities(prep: Prepared, facilities: DataFrame, counties: DataFrame,
                    subcounties: DataFrame, rules: Rules = Rules(),
                    keep: Callable[[DataFrame], DataFrame] = lambda df: df) -> LoadResult:
    """Register codes listed on Ordering Points sheets that no facility has.

    Rows without a code are `missing_key`, over-long fields `too_long`, codes
    matching several facilities `ambiguous_key`. Codes matching one facility
    add nothing. For a new code the first good row in (file, modified, row)
    order wins; a row before it whose county matches several counties is
    `ambiguous_key`. The winner's county gives the lowest subcounty id, and new
    ids continue above the current maximum in winning-row order. Codes are the same
    if their upper-case forms are.
    """
    checked = keep(resolve.lookup(checked_facility_rows(prep, rules), facility_counts(facilities),
                                  {"key": F.upper("code")}, "facility_id"))
    checked = checked.withColumn(
        "reason", F.coalesce(F.col("reason"),
                             F.when(F.col("facility_id_matches") > 1, F.lit("ambiguous_key"))))
    candidates = checked.where(F.col("reason").isNull() & (F.col("facility_id_matches") == 0))
    candidates = resolve.lookup(candidates, county_counts(counties), {"key": F.lower("county")}, "county_id")
    candidates = candidates.withColumn("county_ambiguous", F.col("county_id_matches") > 1)

    candidates = candidates.withColumn("key", F.upper("code"))
    good = candidates.where(~F.col("county_ambiguous"))
    winners = (good.groupBy("key")
               .agg(F.min(F.struct("file", "modified", "row", "name", "code", "county_id", "sheet")).alias("w"))
               .select("key", "w.*"))
    first_pos = winners.select("key", F.struct("file", "modified", "row").alias("win_pos"))
    amb = (candidates.where(F.col("county_ambiguous"))
           .join(first_pos, "key", "left")
           .where(F.col("win_pos").isNull()
                  | (F.struct("file", "modified", "row") < F.col("win_pos")))
           .withColumn("reason", F.lit("ambiguous_key")))

    subs = resolve.first_subcounty(counties, subcounties).select("county_id", "subcounty_id")
    placed = winners.join(subs, "county_id", "left")
    max_id = facilities.agg(F.max("id")).first()[0] or 0
    numbered = resolve.global_row_number(placed, ["file", "modified", "row"], "arrival")
    new = (numbered
           .select((F.lit(max_id) + F.col("arrival")).cast("bigint").alias("id"),
                   "name", F.col("code").alias("mflcode"), "subcounty_id",
                   "arrival", "file", "modified", "row"))

    bad = checked.where(F.col("reason").isNotNull()).unionByName(
        amb.select(*checked.columns), allowMissingColumns=False)
    rejects = to_rejects(bad, "facility", [F.col("code"), F.col("name"), F.col("county")])
    rows = new.select("id", "name", "mflcode", "subcounty_id")
    return LoadResult(rows=rows, rejects=rejects, records=new, appended=rows)


# ---------------------------------------------------------------- facts

def patient_records(prep: Prepared) -> DataFrame:
    s = prep.sheets("patients")
    return unpivot.unpivot_patient_matrix(good_name(s.marked), s.axis, s.values, extra=PERIOD)


def drug_records(prep: Prepared, layout: str) -> DataFrame:
    s = prep.sheets(layout)
    return unpivot.unpivot_drug_matrix(good_name(s.marked), s.axis, s.values, extra=PERIOD)


UPLOAD = ["file", "modified"]


def append_rows(records: DataFrame, keys: list[str], existing: DataFrame | None, out_cols: list[str]) -> DataFrame:
    """The records to append, with the upload that each comes from."""
    records = records.select(*ORDER, *out_cols)
    kept = (resolve.first_write_wins(records, keys, ORDER) if existing is None
            else resolve.new_records(records, existing, keys, ORDER))
    return kept.select(*out_cols, *UPLOAD)


@dataclass(frozen=True)
class Lookups:
    """Dimensions grouped by the keys that sheets name them by."""

    facilities: DataFrame
    regimens: DataFrame
    drugs: DataFrame

    def facility(self, df: DataFrame) -> DataFrame:
        return resolve.lookup(df, self.facilities, {"key": F.upper("facility_code")}, "facility_id")

    def regimen(self, df: DataFrame) -> DataFrame:
        return resolve.lookup(df, self.regimens, {"key": F.upper("regimen_code")}, "regimen_id")

    def drug(self, df: DataFrame) -> DataFrame:
        return resolve.lookup(df, self.drugs, {"name": F.upper("drug"), "pack": F.upper("pack_size")}, "drug_id")


def found(*ids: str) -> list[str]:
    """The columns that lookups add."""
    return [c for i in ids for c in (i, f"{i}_matches")]


def match_reason(df: DataFrame, ids: list[str], rules: Rules) -> DataFrame:
    """Complete `reason` by what the lookups say; other reasons come first."""
    several, none = F.lit(False), F.lit(False)
    for i in ids:
        several, none = several | (F.col(f"{i}_matches") > 1), none | (F.col(f"{i}_matches") == 0)
    reason = F.when(several, F.lit("ambiguous_key"))
    if rules.reject_unmatched:
        reason = reason.when(none, F.lit("unmatched_key"))
    return df.withColumn("reason", F.coalesce("reason", reason))


def resolve_patients(prep: Prepared, lookups: Lookups, rules: Rules = Rules()) -> DataFrame:
    """Patients records converted, checked and resolved, with `reason` set on rejects."""
    s = prep.sheets("patients")
    rows = lookups.facility(good_name(s.marked).withColumn("facility_code", clean_text("code", "code"))
                            .withColumn("facility_code", rules.fit("facility_code", "code")))
    axis = lookups.regimen(s.axis.withColumn("label", rules.fit("label", "regimen")).withColumn("regimen_code", F.col("label")))
    recs = unpivot.unpivot_patient_matrix(rows, axis, s.values, extra=PERIOD + found("facility_id"), header_extra=found("regimen_id"))
    recs = recs.withColumns({"conv": rules.measure("value_text"), "facility_code": rules.fit("facility_code", "code"),
                             "period_month": rules.fit("period_month", "month")})
    recs = recs.withColumn("total", F.col("conv.value")).withColumn("reason", first_reason([
        (too_long(F.col("facility_code"), "code"), "too_long"),
        (too_long(F.col("regimen_code"), "regimen"), "too_long"),
        (~F.col("conv.ok"), "bad_value"),
        (too_long(F.col("period_month"), "month"), "too_long"),
    ]))
    return match_reason(recs, ["facility_id", "regimen_id"], rules)


PATIENT_COLS = ["total", "period_year", "period_month", "facility_id", "regimen_id"]
PATIENT_KEYS = ["period_year", "period_month", "facility_id", "regimen_id"]


def resolve_drug_records(prep: Prepared, layout: str, lookups: Lookups, rules: Rules = Rules()) -> DataFrame:
    """Consumption or stock records converted, checked and resolved, with `reason`
    set on rejects."""
    s = prep.sheets(layout)
    rows = lookups.facility(good_name(s.marked).withColumn("facility_code", clean_text("code", "code"))
                            .withColumn("facility_code", rules.fit("facility_code", "code")))
    axis = s.axis.withColumns({"label": rules.fit("label", "drug"), "pack_size": rules.fit("pack_size", "pack")})
    recs = unpivot.unpivot_drug_matrix(rows, lookups.drug(axis.withColumn("drug", F.col("label"))), s.values,
                                       extra=PERIOD + found("facility_id"), header_extra=found("drug_id"))
    recs = recs.withColumns({"conv": rules.measure("value_text"), "facility_code": rules.fit("facility_code", "code"),
                             "period_month": rules.fit("period_month", "month")})
    recs = recs.withColumn("total", F.col("conv.value")).withColumn("reason", first_reason([
        (too_long(F.col("facility_code"), "code"), "too_long"),
        (too_long(F.col("drug"), "drug"), "too_long"),
        (too_long(F.col("pack_size"), "pack"), "too_long"),
        (too_long(F.col("period_month"), "month"), "too_long"),
        (~F.col("conv.ok"), "bad_value"),
    ]))
    return match_reason(recs, ["facility_id", "drug_id"], rules)


DRUG_COLS = ["total", "period_year", "period_month", "facility_id", "drug_id"]
DRUG_KEYS = ["period_year", "period_month", "facility_id", "drug_id"]


NATIONAL_COLS = ["issue_total", "soh_total", "supplier_total", "received_total",
                 "period_year", "period_month", "drug_id"]
NATIONAL_KEYS = ["period_year", "period_month", "drug_id"]


def resolve_national(prep: Prepared, lookups: Lookups, rules: Rules = Rules()) -> DataFrame:
    """Stock Status records: the year comes from the file name, the month from the
    block's header."""
    s = prep.sheets("national")
    cleaned = good_name(s.marked).withColumns({"key_drug": clean_text("drug", "label"), "key_pack": clean_text("pack_size", "label")})
    keyed = cleaned.withColumns({"key_drug": rules.fit("key_drug", "drug"), "key_pack": rules.fit("key_pack", "pack")})
    rows = resolve.lookup(keyed, lookups.drugs, {"name": F.upper("key_drug"), "pack": F.upper("key_pack")}, "drug_id")
    recs = (unpivot.unpivot_stock_blocks(rows, s.axis, s.values, extra=["period_year", "bad_name", *found("drug_id")])
            .withColumnRenamed("month", "period_month"))
    recs = recs.withColumns({"drug": rules.fit("drug", "drug"), "pack_size": rules.fit("pack_size", "pack"),
                             "period_month": rules.fit("period_month", "month"),
                             **{f"{m}_conv": rules.measure(f"{m}_text") for m in unpivot.BLOCK_MEASURES}})
    recs = recs.withColumns({f"{m}_total": F.col(f"{m}_conv.value") for m in unpivot.BLOCK_MEASURES})
    bad_measure = F.lit(False)
    for m in unpivot.BLOCK_MEASURES:
        bad_measure = bad_measure | ~F.col(f"{m}_conv.ok")
    recs = recs.withColumn("reason", first_reason([
        (F.col("short"), "short_block"),
        (too_long(F.col("drug"), "drug"), "too_long"),
        (too_long(F.col("pack_size"), "pack"), "too_long"),
        (too_long(F.col("period_month"), "month"), "too_long"),
        (bad_measure, "bad_value"),
    ]))
    return match_reason(recs, ["drug_id"], rules)


# Per fact target: warehouse columns, natural key, and the arguments of a reject.
FACTS = {
    "patient": (PATIENT_COLS, PATIENT_KEYS, ["facility_code", "regimen_code", "value_text", "period_month", "period_year"]),
    "consumption": (DRUG_COLS, DRUG_KEYS, ["facility_code", "drug", "pack_size", "period_year", "period_month", "value_text"]),
    "stock": (DRUG_COLS, DRUG_KEYS, ["facility_code", "drug", "pack_size", "period_year", "period_month", "value_text"]),
    "national": (NATIONAL_COLS, NATIONAL_KEYS, ["drug", "pack_size", "period_year", "period_month",
                                                *[f"{m}_text" for m in unpivot.BLOCK_MEASURES]]),
}


def load_facts(recs: DataFrame, target: str, existing: DataFrame | None) -> LoadResult:
    """Append the good records of a target whose key it doesn't hold yet."""
    cols, keys, args = FACTS[target]
    good = recs.where(F.col("reason").isNull())
    bad = recs.where(F.col("reason").isNotNull())
    appended = append_rows(good, keys, existing, cols)
    return LoadResult(rows=appended.select(*cols), rejects=to_rejects(bad, target, [F.col(a) for a in args], F.col("col")),
                      records=good, appended=appended)


def records_of_rejects(rejects: DataFrame, target: str, lookups: Lookups, rules: Rules) -> DataFrame:
    """Rejected records of a target, made from their arguments and resolved anew."""
    _, _, args = FACTS[target]
    recs = rejects.where(F.col("target") == target).select(*ORDER, "sheet", *[F.col("args")[i].alias(a) for i, a in enumerate(args)])
    recs = recs.withColumns({"period_year": F.col("period_year").cast("int"), "reason": F.lit(None).cast("string")})
    if target == "national":
        recs = recs.withColumns({f"{m}_total": rules.measure(f"{m}_text")["value"] for m in unpivot.BLOCK_MEASURES})
        return match_reason(lookups.drug(recs), ["drug_id"], rules)
    recs = lookups.facility(recs.withColumn("total", rules.measure("value_text")["value"]))
    if target == "patient":
        return match_reason(lookups.regimen(recs), ["facility_id", "regimen_id"], rules)
    return match_reason(lookups.drug(recs), ["facility_id", "drug_id"], rules)
