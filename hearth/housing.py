"""Domain constants: survey codebook, national series, metrics and defaults."""

from __future__ import annotations

# Survey variable codes and the column each one becomes, in output order.
SURVEY_MEASURES: list[tuple[str, str]] = [
    ("B19013_001E", "median_household_income"),
    ("B25077_001E", "median_home_value"),
    ("B25064_001E", "median_gross_rent"),
    ("B25003_001E", "total_occupied_units"),
    ("B25003_002E", "owner_occupied_units"),
    ("B25003_003E", "renter_occupied_units"),
    ("B01003_001E", "total_population"),
]

# Header names a survey response must carry besides the measure codes.
SURVEY_NAME_FIELD = "NAME"
SURVEY_STATE_FIELD = "state"
SURVEY_AREA_FIELD = "area"
SURVEY_REQUIRED_FIELDS: list[str] = (
    [SURVEY_NAME_FIELD] + [code for code, _ in SURVEY_MEASURES] + [SURVEY_STATE_FIELD]
)

# Marker the survey uses for a suppressed value. Other negative numbers are real.
SUPPRESSED = -666666666

# The six national series joined into the panel, in column order:
# median sale price (quarterly), 30-year mortgage rate (weekly), housing starts
# (monthly), national price index (monthly), ownership rate (quarterly) and
# months of supply (monthly).
NATIONAL_SERIES: list[str] = [
    "MSPUS",
    "MORTGAGE30US",
    "HOUST",
    "CSUSHPINSA",
    "RHORUSQ156N",
    "MSACSR",
]
PRICE_INDEX_SERIES = "CSUSHPINSA"
MORTGAGE_RATE_SERIES = "MORTGAGE30US"
SALE_PRICE_SERIES = "MSPUS"

# Metrics a dashboard user may rank or map; the first is the default.
METRICS: list[str] = [
    "price_to_income_ratio",
    "median_home_value",
    "median_household_income",
    "homeownership_rate",
    "median_gross_rent",
    "zhvi",
]

DEFAULT_YEAR = 2020
DEFAULT_START = "2000-01-01"
DEFAULT_REGION = "Calverre"
DEFAULT_TOP_K = 10
# A home loan is paid back over 30 years.
LOAN_MONTHS = 360
LEADERS_K = 15
AXIS_PADDING = 1.1
PREVIEW_ROWS = 100


def check_metric(metric: str) -> str:
    """Return ``metric`` if it is one of :data:`METRICS`, else raise ``ValueError``."""
    if metric not in METRICS:
        raise ValueError(f"unknown metric {metric!r}; expected one of {METRICS}")
    return metric
