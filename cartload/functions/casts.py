"""Safe casts that return null for invalid values instead of failing or guessing.

Spark's casts are both too lenient (accepting ``45748`` as a year) and too strict (rejecting
``12.0`` as an integer), so strings must match a pattern before they are cast. Results do not depend
on the session's time zone or ANSI mode.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    FractionalType,
    IntegralType,
    NumericType,
    StringType,
    TimestampType,
)

# Strings that spreadsheet exports use for missing values.
SPREADSHEET_MISSING_MARKERS = (
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_INTEGER_PATTERN = r"^\s*[+-]?\d+(?:\.\d*)?\s*\z"
_BARE_FRACTION_PATTERN = r"^\s*[+-]?\.\d+\s*\z"
_FLOAT_PATTERN = r"^\s*[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\s*\z"
_YMD_PATTERN = r"(?!0000)\d{4}-\d\d?-\d\d?"
_DATE_PATTERN = rf"^\s*{_YMD_PATTERN}(?:[ T]|\s*\z)"
_SIMPLE_TIMESTAMP_PATTERN = rf"^{_YMD_PATTERN}[ T]\d\d:\d\d:\d\d(?:\.\d+)?\z"
_TIMESTAMP_PATTERN = rf"^\s*({_YMD_PATTERN})(?:[ T](\d\d?:\d\d)(:\d\d(?:\.\d+)?)?(Z|[+-]\d\d:\d\d)?)?\s*\z"

_FLOAT_TYPES = (FloatType, DoubleType)


def missing_to_null(
    value: Column, data_type: DataType, markers: Sequence[str] = ()
) -> Column:
    """Replace NaN, empty strings and exact matches of ``markers`` with null."""
    if isinstance(data_type, _FLOAT_TYPES):
        return F.when(~F.isnan(value), value)
    if isinstance(data_type, StringType):
        return F.when(~value.isin("", *markers), value)
    return value


def safe_cast(value: Column, source_type: DataType, target_type: DataType) -> Column:
    """Cast to ``target_type``, or return null. Integer casts truncate and never wrap around."""
    if source_type == target_type:
        return value
    if isinstance(source_type, (NumericType, BooleanType)) and isinstance(
        target_type, NumericType
    ):
        return value.try_cast(target_type)
    if isinstance(source_type, TimestampType):
        epoch = F.lit("1970-01-01").cast("timestamp_ntz")
        value = epoch + F.unix_micros(value) * F.expr("INTERVAL 1 MICROSECOND")
    return _parse_string(value.cast("string"), target_type)


def _parse_string(text: Column, target_type: DataType) -> Column:
    if isinstance(target_type, IntegralType):
        integer_part = F.substring_index(text, ".", 1).try_cast(target_type)
        zero = F.lit(0).cast(target_type)
        return F.when(text.rlike(_INTEGER_PATTERN), integer_part).when(
            text.rlike(_BARE_FRACTION_PATTERN), zero
        )
    if isinstance(target_type, FractionalType):
        return F.when(text.rlike(_FLOAT_PATTERN), text.try_cast(target_type))
    if isinstance(target_type, DateType):
        return F.when(text.rlike(_DATE_PATTERN), text.try_cast(target_type))
    if isinstance(target_type, TimestampType):
        return _normalize_timestamp(text).try_cast(target_type)
    return text.try_cast(target_type)


def _normalize_timestamp(text: Column) -> Column:
    """Fill in the missing parts of a timestamp string, defaulting the time zone to UTC."""

    def extract_group(group: int, default: str) -> Column:
        extracted = F.regexp_extract(text, _TIMESTAMP_PATTERN, group)
        return F.when(extracted == "", default).otherwise(extracted)

    date_part = F.regexp_extract(text, _TIMESTAMP_PATTERN, 1)
    normalized = F.concat(
        date_part,
        F.lit(" "),
        extract_group(2, "00:00"),
        extract_group(3, ":00"),
        extract_group(4, "Z"),
    )
    # Nearly every value is in the simple format, which needs one regex match instead of eight.
    fast_path = F.when(
        text.rlike(_SIMPLE_TIMESTAMP_PATTERN), F.concat(text, F.lit("Z"))
    )
    return fast_path.when(text.rlike(_TIMESTAMP_PATTERN), normalized)
