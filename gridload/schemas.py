"""Declared schemas of the cell table, the uploads listing, the ledger, the
reject table and the warehouse tables. Nothing is inferred when reading."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


CELLS = _schema(
    ("file", StringType()), ("modified", TimestampType()), ("sheet", StringType()),
    ("row", IntegerType()), ("col", IntegerType()), ("kind", StringType()),
    ("text", StringType()), ("max_row", IntegerType()), ("max_col", IntegerType()),
)

UPLOADS = _schema(
    ("path", StringType()), ("modificationTime", TimestampType()),
    ("length", LongType()), ("content", BinaryType()),
)

LEDGER = _schema(
    ("file", StringType()), ("modified", TimestampType()), ("ok", BooleanType()),
    ("disposition", StringType()), ("log_name", StringType()),
    ("n_sheets", IntegerType()), ("n_rejects", LongType()),
)

REJECTS = _schema(
    ("file", StringType()), ("modified", TimestampType()), ("sheet", StringType()),
    ("row", IntegerType()), ("col", IntegerType()), ("target", StringType()),
    ("reason", StringType()), ("args", ArrayType(StringType())), ("line", StringType()),
)

SHEET_STATUS = _schema(
    ("file", StringType()), ("modified", TimestampType()), ("sheet", StringType()),
    ("ok", BooleanType()), ("message", StringType()), ("n_rejects", LongType()),
)

# Dimensions.
COUNTIES = _schema(("id", LongType()), ("name", StringType()))
SUBCOUNTIES = _schema(("id", LongType()), ("county_id", LongType()), ("name", StringType()))
FACILITIES = _schema(("id", LongType()), ("name", StringType()), ("mflcode", StringType()),
                     ("subcounty_id", LongType()))
REGIMENS = _schema(("id", LongType()), ("code", StringType()))
GENERICS = _schema(("id", LongType()), ("name", StringType()), ("abbreviation", StringType()))
FORMULATIONS = _schema(("id", LongType()), ("name", StringType()))
DRUGS = _schema(("id", LongType()), ("generic_id", LongType()), ("formulation_id", LongType()),
                ("strength", StringType()), ("packsize", StringType()))

# Facts.
CONSUMPTION = _schema(("total", IntegerType()), ("period_year", IntegerType()),
                      ("period_month", StringType()), ("facility_id", LongType()),
                      ("drug_id", LongType()))
STOCK = CONSUMPTION
PATIENTS = _schema(("total", IntegerType()), ("period_year", IntegerType()),
                   ("period_month", StringType()), ("facility_id", LongType()),
                   ("regimen_id", LongType()))
NATIONAL = _schema(("issue_total", IntegerType()), ("soh_total", IntegerType()),
                   ("supplier_total", IntegerType()), ("received_total", IntegerType()),
                   ("period_year", IntegerType()), ("period_month", StringType()),
                   ("drug_id", LongType()))

# Table name -> schema, for the tables a warehouse directory may hold.
TABLES: dict[str, StructType] = {
    "report_cells": CELLS,
    "report_uploads": UPLOADS,
    "upload_ledger": LEDGER,
    "counties": COUNTIES,
    "subcounties": SUBCOUNTIES,
    "facilities": FACILITIES,
    "regimens": REGIMENS,
    "generics": GENERICS,
    "formulations": FORMULATIONS,
    "drugs": DRUGS,
    "consumption_facts": CONSUMPTION,
    "patient_facts": PATIENTS,
    "stock_facts": STOCK,
    "national_stock": NATIONAL,
}

# Load target -> (warehouse table, natural key columns, measure summed in reports).
TARGETS: dict[str, tuple[str, tuple[str, ...], str | None]] = {
    "facility": ("facilities", ("mflcode",), None),
    "patient": ("patient_facts", ("period_year", "period_month", "facility_id", "regimen_id"), "total"),
    "consumption": ("consumption_facts", ("period_year", "period_month", "facility_id", "drug_id"), "total"),
    "stock": ("stock_facts", ("period_year", "period_month", "facility_id", "drug_id"), "total"),
    "national": ("national_stock", ("period_year", "period_month", "drug_id"), "issue_total"),
}

TARGET_SCHEMAS: dict[str, StructType] = {
    "facility": FACILITIES,
    "patient": PATIENTS,
    "consumption": CONSUMPTION,
    "stock": STOCK,
    "national": NATIONAL,
}
