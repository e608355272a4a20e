"""Read the published wide index from CSV files, each by its own header.

Vintages and region types come as separate files whose identifier and month columns
differ. Files are grouped by their header, and each group is one scan that parses only
the columns it needs. Columns are found by position, so names may hold any character.
"""

from __future__ import annotations

import csv
import datetime as dt
from collections import defaultdict
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearth.functions import strict_bigint, strict_double
from hearth.sources.store import CSV_OPTIONS, first_line, list_files

# Published identifier names and the columns they become.
IDENTIFIERS: dict[str, tuple[str, type]] = {
    "RegionID": ("region_id", int),
    "SizeRank": ("size_rank", int),
    "RegionName": ("region_name", str),
    "RegionType": ("region_type", str),
    "StateName": ("state_name", str),
}


def long_tables(
    spark: SparkSession, path: str, start: dt.date | None = None, multi_line: bool | None = None
) -> list[DataFrame]:
    """The CSV files at ``path`` (a file or a folder) as long tables, one for each header.

    Each has the identifiers, date and zhvi, one row per line and month. Columns whose name
    starts with a digit are months; those before ``start`` aren't parsed. Identifiers that
    a file lacks are null, its other columns are dropped. Empty cells are null, quoted or
    not, and so are values that aren't numbers; other text stays as it is, with its spaces
    and line breaks (read as ``\\n`` where the file's own lines end with ``\\r\\n``). Empty
    files give no table.

    A file in which a quoted text runs over several lines can only be read by one task;
    all others are split. ``multi_line`` says which it is; None looks, at the price of
    one more pass over the files.
    """
    groups: dict[tuple[str, ...], list[str]] = defaultdict(list)
    for file in list_files(spark, path):
        header = first_line(spark, file)
        if header:
            groups[tuple(next(csv.reader([header.removeprefix("\ufeff")])))].append(file)
    open_names = _files_with_open_lines(spark, path) if multi_line is None and groups else set()
    tables = []
    for header, files in groups.items():
        for whole in (False, True):
            chosen = [f for f in files if bool(multi_line or f.rsplit("/", 1)[1] in open_names) == whole]
            if chosen:
                tables.append(_read_group(spark, chosen, header, start, whole))
    return tables


def _files_with_open_lines(spark: SparkSession, path: str) -> set[str]:
    """Names of the files with a line that ends inside quotes: it holds an odd number of them."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"')))
    lines = spark.read.text(path).select(F.col("_metadata.file_name").alias("file"), (quotes % 2).alias("open"))
    # At most one row per file, and there are as many files as headers read above.
    return {unquote(row.file) for row in lines.where("open = 1").select("file").distinct().collect()}


def _read_group(
    spark: SparkSession, files: list[str], header: tuple[str, ...], start: dt.date | None, multi_line: bool
) -> DataFrame:
    repeated = {name for name in header if header.count(name) > 1 and (name in IDENTIFIERS or name[:1].isdigit())}
    if repeated:
        raise ValueError(f"columns {sorted(repeated)} stand more than once in the header of {files[0]}")
    places = {name: F.nullif(F.col(f"c{i}"), F.lit("")) for i, name in enumerate(header)}
    ids = []
    for name, (target, kind) in IDENTIFIERS.items():
        cell = places.get(name, F.lit(None).cast("string"))
        ids.append((strict_bigint(cell) if kind is int else cell).alias(target))
    months = {name: dt.date.fromisoformat(name) for name in header if name[:1].isdigit()}
    months = {name: date for name, date in months.items() if not start or date >= start}
    kinds = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(len(header))])
    lines = (
        spark.read.schema(kinds)
        .options(**CSV_OPTIONS | {"emptyValue": ""}, multiLine=multi_line, maxColumns=max(20480, len(header)))
        .csv(files)
    )
    cells = F.array(*[places[name] for name in months]).cast("array<string>")
    dates = F.array(*[F.lit(date) for date in months.values()]).cast("array<date>")
    # Numbers are parsed after the cells have become rows: one expression, not one per month.
    return lines.select(*ids, F.posexplode(cells).alias("place", "cell")).select(
        *[target for target, _ in IDENTIFIERS.values()],
        F.get(dates, F.col("place")).alias("date"),
        strict_double(F.col("cell")).alias("zhvi"),
    )
