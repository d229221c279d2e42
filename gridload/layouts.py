"""Sheet layouts: where the data rows, key columns, header rows and value
columns of each target sheet sit.

A layout is plain configuration. The grid operators turn layouts into a small
table that is joined to the sheets, so supporting another report format means
adding a layout, not code. `read_layouts` takes them from a table of one's own.
"""

from __future__ import annotations

from dataclasses import dataclass, field, fields

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Layout:
    """Positions on one kind of sheet (rows and columns are 1-based, A = 1).

    name            kind of sheet (list, patients, consumption, stock or national),
                    which decides how its rows are reshaped and checked
    sheet           exact sheet name that selects this layout
    target          warehouse target the sheet loads into
    first_row       first data row
    key_cols        named key fields and their columns
    first_col       first value column (None for sheets without value columns)
    skip_last_cols  how many trailing columns are excluded from the value range
    skip_last_rows  how many trailing rows are excluded from the data rows
    header_rows     header rows of the value columns, in order
    offsets         where a block's issues, stock on hand, supplier and received
                    measures sit, counted from the block's anchor column
    """

    name: str
    sheet: str
    target: str
    first_row: int
    key_cols: dict[str, int] = field(default_factory=dict)
    first_col: int | None = None
    skip_last_cols: int = 0
    header_rows: tuple[int, ...] = ()
    offsets: tuple[int, ...] = ()
    skip_last_rows: int = 1


# The five report sheets and their positions.
LIST = Layout("list", "Ordering Points", "facility", first_row=2,
              key_cols={"name": 1, "code": 2, "county": 3})
PATIENTS = Layout("patients", "Current patients by ART site", "patient", first_row=7,
                  key_cols={"marker": 1, "code": 3}, first_col=5, skip_last_cols=1,
                  header_rows=(5,))
CONSUMPTION = Layout("consumption", "Facility Cons by ARV Medicine", "consumption", first_row=9,
                     key_cols={"marker": 1, "code": 3}, first_col=4, skip_last_cols=1,
                     header_rows=(7, 8))
STOCK = Layout("stock", "Facility SOH by ARV Medicine", "stock", first_row=9,
               key_cols={"marker": 1, "code": 3}, first_col=4, skip_last_cols=1,
               header_rows=(7, 8))
# Stock Status: each month header anchors a block of issues, stock on hand,
# supplier stock and quantity received.
NATIONAL = Layout("national", "Stock Status", "national", first_row=5,
                  key_cols={"marker": 1, "drug": 2, "pack_size": 3}, first_col=4,
                  skip_last_cols=0, header_rows=(3,), offsets=(0, 1, 2, 3))

DEFAULT_LAYOUTS: tuple[Layout, ...] = (LIST, PATIENTS, CONSUMPTION, STOCK, NATIONAL)

# Record fields every layout may fill; unused ones stay NULL.
KEY_FIELDS = ("marker", "code", "name", "county", "drug", "pack_size")


def read_layouts(table: DataFrame) -> tuple[Layout, ...]:
    """Layouts from a table with one row per sheet name and the columns of `Layout`
    (key_cols as a map; NULL or a missing column stands for the default)."""
    known = {f.name for f in fields(Layout)}
    found = []
    for row in table.collect():
        given = {k: v for k, v in row.asDict(recursive=True).items() if k in known and v is not None}
        found.append(Layout(**{k: tuple(v) if isinstance(v, list) else v for k, v in given.items()}))
    return tuple(found)
