"""Reshape the wide monthly home-value index into one row per region and month.

Month columns are recognised from the header (``m`` + ``YYYY_MM_DD``), so the
same code reads any vintage of the file. Only months inside the requested date
range are selected, which prunes the other columns at the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.schemas import INDEX_ID_COLUMNS

MONTH_COLUMN = re.compile(r"^m([0-9]{4})_([0-9]{2})_([0-9]{2})$")


def column_date(column: str) -> dt.date | None:
    """The date that a column's name holds, or None if it is not ``m`` and a date."""
    m = MONTH_COLUMN.match(column)
    if not m:
        return None
    try:
        return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None


def month_date(column: str) -> dt.date | None:
    """The month-end date a month column stands for, or None if the name is not a month column."""
    date = column_date(column)
    return date if date and (date + dt.timedelta(days=1)).day == 1 else None


def month_columns(
    wide: DataFrame, start: str | dt.date | None = None, end: str | dt.date | None = None
) -> list[tuple[str, dt.date]]:
    """(column, date) for each month column dated within [start, end], in header order."""
    lo = dt.date.fromisoformat(start) if isinstance(start, str) else start
    hi = dt.date.fromisoformat(end) if isinstance(end, str) else end
    found = []
    for name in wide.columns:
        d = month_date(name)
        if d is None or (lo and d < lo) or (hi and d > hi):
            continue
        found.append((name, d))
    return found


def pack(
    wide: DataFrame,
    start: str | dt.date | None = None,
    end: str | dt.date | None = None,
    id_columns: list[str] | None = None,
) -> DataFrame:
    """``wide`` with its months as two lists: ``id_columns + [dates, values]``, one row per input row.

    A row with lists takes a small part of the room that its months take as rows of their
    own. Empty and NaN cells are kept as null, in both lists' order of the header.
    """
    ids = [c for c in (id_columns or INDEX_ID_COLUMNS) if c in wide.columns]
    months = month_columns(wide, start, end)
    values = [F.nanvl(F.col(f"`{c}`").cast("double"), F.lit(None).cast("double")) for c, _ in months]
    return wide.select(
        *ids,
        F.array(*[F.lit(d) for _, d in months]).cast("array<date>").alias("dates"),
        F.array(*values).cast("array<double>").alias("values"),
    )


def reshape(
    wide: DataFrame,
    start: str | dt.date | None = None,
    end: str | dt.date | None = None,
    id_columns: list[str] | None = None,
) -> DataFrame:
    """Unpivot ``wide`` to ``id_columns + [date, zhvi]``, one row per input row and month.

    Empty and NaN cells are kept as null. Identifier columns absent from the
    input are left out; other non-month columns are dropped.
    """
    ids = [c for c in (id_columns or INDEX_ID_COLUMNS) if c in wide.columns]
    months = month_columns(wide, start, end)
    if not months:
        return wide.select(
            *ids, F.lit(None).cast("date").alias("date"), F.lit(None).cast("double").alias("zhvi")
        ).where(F.lit(False))
    cells = F.array(
        *[
            F.struct(F.lit(d).alias("date"), F.nanvl(F.col(f"`{c}`").cast("double"), F.lit(None).cast("double")).alias("zhvi"))
            for c, d in months
        ]
    )
    return wide.select(*ids, F.inline(cells))
