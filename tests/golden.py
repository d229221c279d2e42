"""A hand-made report and warehouse with hand-derived expected loads.

All names, codes and numbers are made up for the tests."""

from __future__ import annotations

import datetime as dt

from workbooks import grid_from_rows

from gridload import schemas

FILE = "ART-Jan_2017.xlsx"
MODIFIED = dt.datetime(2017, 2, 3, 10, 0, tzinfo=dt.timezone.utc)

DIMENSIONS = {
    "counties": [(1, "Nairobi"), (2, "Kisumu")],
    "subcounties": [(10, 1, "a"), (20, 2, "b"), (21, 2, "c")],
    "facilities": [(1, "alpha clinic", "F100", 10)],
    "regimens": [(1, "AF1A"), (2, "AF2B")],
    "generics": [(1, "Abacavir", "ABC"), (2, "Dapsone", ""), (3, "Nevirapine", None)],
    "formulations": [(1, "Tabs")],
    "drugs": [(1, 1, 1, "300mg", "60"), (2, 2, 1, "100mg", "100"), (3, 3, 1, "200mg", "60"),
              (4, 2, 1, "50mg", "28"), (5, 2, 1, "50mg", "28"), (6, 9, 1, "10mg", "30")],
}

SHEETS = {
    "Ordering Points": (7, 3, grid_from_rows({
        1: {"A": "Name", "B": "Code", "C": "County"},
        2: {"A": "Alpha Renamed", "B": "f100", "C": "Nairobi"},
        3: {"A": " St Mary's ", "B": "f200", "C": "KISUMU"},
        4: {"A": "Other Name", "B": "F200", "C": "Nairobi"},
        5: {"A": "Gamma", "B": "F300", "C": "Atlantis"},
        7: {"A": "Last Row", "B": "F400", "C": "Nairobi"},
    })),
    "Current patients by ART site": (12, 8, grid_from_rows({
        5: {"E": "AF1A", "G": "af2b", "H": "Total"},
        7: {"A": 1, "C": "F100", "E": 10, "F": 99, "G": 20, "H": 30},
        8: {"A": 2, "C": "F200", "E": 5, "G": 0, "H": 5},
        9: {"A": 0, "C": "F300", "E": 7, "G": 7, "H": 14},
        10: {"A": 3, "C": "F100", "E": 11, "G": 21, "H": 32},
        11: {"A": 4, "C": "F999", "E": 1, "G": 2, "H": 3},
        12: {"A": 5, "C": "F300", "E": 8, "G": 9, "H": 17},
    })),
    "Facility Cons by ARV Medicine": (11, 8, grid_from_rows({
        7: {"D": "Abacavir  (ABC) 300mg Tabs", "E": "DAPSONE 100mg Tabs", "F": "Dapsone 50mg Tabs",
            "G": "Nevirapine 200mg Tabs", "H": "Total"},
        8: {"D": 60, "E": 100, "F": 28, "H": "all"},
        9: {"A": 1, "C": "F100", "D": 12, "F": 3, "G": 4, "H": 19},
        10: {"A": 2, "C": "F100", "D": 13, "E": 6, "F": 3, "G": 4, "H": 26},
        11: {"C": "Total", "D": 25, "E": 6, "F": 6, "G": 8, "H": 45},
    })),
    "Facility SOH by ARV Medicine": (10, 6, grid_from_rows({
        7: {"D": "Abacavir (ABC) 300mg Tabs", "E": "Nevirapine 200mg Tabs", "F": "Total"},
        8: {"D": 60, "E": 60, "F": "all"},
        9: {"A": 1, "C": "'F200", "D": 40, "E": 7, "F": 47},
        10: {"C": "Total", "D": 40, "E": 7, "F": 47},
    })),
    "Stock Status": (6, 11, grid_from_rows({
        3: {"D": "JAN", "H": "feb "},
        5: {"A": 1, "B": "Abacavir (ABC) 300mg Tabs", "C": 60, "D": 100, "E": 900, "F": 50, "G": 25,
            "H": 110, "I": 815, "J": 0, "K": 26},
        6: {"A": 2, "B": "Dapsone 100mg Tabs", "C": 100, "D": 1, "E": 2, "F": 3, "G": 4, "H": 5,
            "I": 6, "J": 7, "K": 8},
    })),
    "Notes": (2, 1, grid_from_rows({1: {"A": "ignore me"}})),
}

EXPECTED = {
    "facility": {(2, "st marys", "F200", 20), (3, "gamma", "F300", None)},
    "patient": {(10, 2017, "Jan", 1, 1), (20, 2017, "Jan", 1, 2), (5, 2017, "Jan", 2, 1),
                (0, 2017, "Jan", 2, 2), (1, 2017, "Jan", None, 1), (2, 2017, "Jan", None, 2)},
    "consumption": {(12, 2017, "Jan", 1, 1), (6, 2017, "Jan", 1, 2)},
    "stock": {(40, 2017, "Jan", 2, 1), (7, 2017, "Jan", 2, None)},
    "national": {(100, 900, 50, 25, 2017, "Jan", 1), (110, 815, 0, 26, 2017, "Feb", 1)},
}


def write_dimensions(spark, folder: str) -> None:
    for name, rows in DIMENSIONS.items():
        spark.createDataFrame(rows, schemas.TABLES[name]).write.parquet(f"{folder}/{name}.parquet")
