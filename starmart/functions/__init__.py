"""Column expressions used across the warehouse jobs."""

from starmart.functions.dates import decade, parse_mdy, parse_padded_mdy, utc_date, utc_month_start
from starmart.functions.geo import EARTH_RADIUS_M, haversine_m
from starmart.functions.postcodes import (
    classify_postcode, field_or_default, is_valid_zip, leading_zip, valid_zip,
)
from starmart.functions.rows import apply_rows
from starmart.functions.values import case_by_year, exact_sum, nan_to_null

__all__ = [
    "decade", "parse_mdy", "parse_padded_mdy", "utc_date", "utc_month_start",
    "EARTH_RADIUS_M", "haversine_m", "classify_postcode", "field_or_default",
    "is_valid_zip", "leading_zip", "valid_zip", "case_by_year", "nan_to_null", "exact_sum", "apply_rows",
]
