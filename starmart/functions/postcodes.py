"""Postcode shape rules.

Geocoders and address files mix plain five-digit zips with ZIP+4 codes,
pairs of zips joined by a colon, placeholders and junk.  Only plain zips can
be joined to the zip-keyed tables, so every postcode is classed first.
No trimming is done: a code with surrounding white space, a final new line
included, is 'other'.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

VALID = "valid"
ZIP_PLUS_4 = "zip_plus_4"
MULTIPLE = "multiple"
MISSING = "missing"
OTHER = "other"

_FIVE_DIGITS = r"^[0-9]{5}\z"
_ZIP_PLUS_4 = r"^[0-9]{5}-[0-9]{4}\z"
_MULTIPLE = r"^[0-9]{5}:[0-9]{5}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_zip(postcode: Column | str) -> Column:
    """True for exactly five ASCII digits; NULL input gives False."""
    return F.coalesce(_col(postcode).rlike(_FIVE_DIGITS), F.lit(False))


def classify_postcode(postcode: Column | str) -> Column:
    """One of 'valid', 'zip_plus_4', 'multiple', 'missing' or 'other'."""
    p = _col(postcode)
    return (
        F.when(p.isNull() | (p == "") | (p == "0"), F.lit(MISSING))
        .when(p.rlike(_FIVE_DIGITS), F.lit(VALID))
        .when(p.rlike(_ZIP_PLUS_4), F.lit(ZIP_PLUS_4))
        .when(p.rlike(_MULTIPLE), F.lit(MULTIPLE))
        .otherwise(F.lit(OTHER))
    )


def leading_zip(postcode: Column | str) -> Column:
    """The first five digits as a number for 'valid' and 'zip_plus_4', else NULL."""
    p = _col(postcode)
    usable = p.rlike(_FIVE_DIGITS) | p.rlike(_ZIP_PLUS_4)
    return F.when(usable, F.substring(p, 1, 5).try_cast("long"))


def valid_zip(postcode: Column | str) -> Column:
    """The zip as a number when the postcode is exactly five digits, else NULL."""
    p = _col(postcode)
    return F.when(p.rlike(_FIVE_DIGITS), p.try_cast("long"))


def field_or_default(value: Column | str, default: str = "0") -> Column:
    """A nested field, or a default when it (or any parent) is NULL."""
    return F.coalesce(_col(value), F.lit(default))
