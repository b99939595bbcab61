"""Typed parsing of dirty text fields; invalid input gives null, never an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# "\z" is the very end of the text; "$" would also match before a final line end.
SIGNED_DIGITS = r"^-?[0-9]+\z"
OPTIONALLY_SIGNED_DIGITS = r"^[+-]?[0-9]+\z"
# A decimal number whose fraction, if any, is all zeros: '12', '12.0', '-3.00'.
WHOLE_DECIMAL = r"^([+-]?[0-9]+)(?:\.0*)?\z"
DAY_FIRST = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
DAY_FIRST_PADDED = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"


def parse_count(raw: Column) -> Column:
    """Export count: every '.' is a thousands separator; blank or missing is 0.

    What remains must be an optional '-' and digits (and fit 64 bits), else null.
    """
    stripped = F.replace(raw, F.lit("."), F.lit(""))
    return (F.when(raw.isNull() | (stripped == ""), F.lit(0).cast("bigint"))
            .when(stripped.rlike(SIGNED_DIGITS), stripped.try_cast("bigint")))


def parse_whole_number(raw: Column, type_name: str) -> Column:
    """Station or weekday key: blank or missing is 0; '12.0' is 12; else null.

    Surrounding spaces are not trimmed, so ' 12' is invalid.
    """
    digits = F.regexp_extract(raw, WHOLE_DECIMAL, 1)
    return (F.when(raw.isNull() | (raw == ""), F.lit(0).cast(type_name))
            .when(raw.rlike(WHOLE_DECIMAL), digits.try_cast(type_name)))


def parse_signed_int(raw: Column, type_name: str = "int", plus: bool = False) -> Column:
    """Optional sign and digits as an integer of ``type_name``, else null."""
    pattern = OPTIONALLY_SIGNED_DIGITS if plus else SIGNED_DIGITS
    return F.when(raw.rlike(pattern), raw.try_cast(type_name))


def parse_day_first(raw: Column, padded: bool = False) -> Column:
    """Day/month/4-digit-year date naming a real day, else null.

    With ``padded`` the day and month must have two digits (``dd/MM/yyyy``);
    otherwise one or two digits are accepted (``d/M/yyyy``).
    """
    shape = DAY_FIRST_PADDED if padded else DAY_FIRST
    return F.when(raw.rlike(shape), F.try_to_date(raw, "d/M/yyyy"))


def parse_station_param(raw: Column) -> Column:
    """Requested station: trimmed digits, optionally '.' and zeros; else null."""
    trimmed = F.regexp_replace(raw, r"^\s+|\s+$", "")
    return F.when(trimmed.rlike(r"^[0-9]+(?:\.0*)?$"),
                  F.regexp_extract(trimmed, r"^([0-9]+)", 1).try_cast("bigint"))
