"""Declared schemas of the staged tables. Nothing here is inferred from data."""

from __future__ import annotations

from pyspark.sql import types as T

from hearth.housing import NATIONAL_SERIES, SURVEY_MEASURES

SURVEY_COLUMNS: list[tuple[str, T.DataType]] = (
    [
        ("state_name", T.StringType()),
        ("state_fips", T.StringType()),
        ("area_code", T.StringType()),
        ("year", T.IntegerType()),
        ("geo_level", T.StringType()),
    ]
    + [(name, T.LongType()) for _, name in SURVEY_MEASURES]
    + [
        ("homeownership_rate", T.DoubleType()),
        ("price_to_income_ratio", T.DoubleType()),
    ]
)

INDEX_ID_COLUMNS: list[str] = ["region_id", "region_name", "state_name", "size_rank", "region_type"]
INDEX_CODE_COLUMNS: list[str] = ["state_code_fips", "area_code"]

INDEX_LONG_COLUMNS: list[tuple[str, T.DataType]] = [
    ("region_id", T.LongType()),
    ("region_name", T.StringType()),
    ("state_name", T.StringType()),
    ("size_rank", T.LongType()),
    ("region_type", T.StringType()),
    ("date", T.DateType()),
    ("zhvi", T.DoubleType()),
]

SERIES_LONG_COLUMNS: list[tuple[str, T.DataType]] = [
    ("series_id", T.StringType()),
    ("date", T.DateType()),
    ("value", T.DoubleType()),
    ("payload_id", T.LongType()),
]

ALIGNED_COLUMNS: list[tuple[str, T.DataType]] = [("date", T.DateType())] + [
    (s, T.DoubleType()) for s in NATIONAL_SERIES
]

PANEL_COLUMNS: list[tuple[str, T.DataType]] = (
    [
        ("region_name", T.StringType()),
        ("year", T.IntegerType()),
        ("zhvi", T.DoubleType()),
    ]
    + [c for c in SURVEY_COLUMNS if c[0] != "year"]
    + [(s, T.DoubleType()) for s in NATIONAL_SERIES]
)


def struct(columns: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in columns])


def names(columns: list[tuple[str, T.DataType]]) -> list[str]:
    return [n for n, _ in columns]


SURVEY_SCHEMA = struct(SURVEY_COLUMNS)
INDEX_LONG_SCHEMA = struct(INDEX_LONG_COLUMNS)
SERIES_LONG_SCHEMA = struct(SERIES_LONG_COLUMNS)
ALIGNED_SCHEMA = struct(ALIGNED_COLUMNS)
PANEL_SCHEMA = struct(PANEL_COLUMNS)
