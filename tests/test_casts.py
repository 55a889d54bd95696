from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartload.errors import MissingColumnsError
from cartload.functions.casts import SPREADSHEET_MISSING_MARKERS
from cartload.operators.conform import cast_to_schema, normalize_missing
from tests.support.frames import NON_DEFAULT_SETTINGS, settings, collect_sorted_tuples

APRIL_1 = date(2025, 4, 1)


def at(*time_parts):
    return datetime(2025, 4, 1, *time_parts, tzinfo=timezone.utc)


def null_cast_cases(*values):
    return [(value, None) for value in values]


CASES = {
    ("string", "int"): [
        *[
            (text, 12)
            for text in ("12", " 12 ", "\t12\r\n", "+12", "0012", "12.0", "12.7", "12.")
        ],
        *[("-12.7", -12), (".5", 0), ("2147483647.9", 2**31 - 1), ("0" * 50 + "1", 1)],
        *null_cast_cases(
            "1e3", "1_000", "1,000", "0x1F", "abc", "", ".", "-", "1 2", "1.2.3", "1.x"
        ),
        *null_cast_cases(
            "2147483648", "\u0661\u0662", "12\u00a0", "12\u2028", "\x0112", "TRUE", None
        ),
    ],
    ("string", "long"): [
        ("9007199254740993.9", 2**53 + 1),
        ("-9223372036854775808", -(2**63)),
        *null_cast_cases("9223372036854775808"),
    ],
    ("long", "int"): [(7, 7), *null_cast_cases(3_000_000_000)],
    ("double", "int"): [
        (6.75, 6),
        (-6.75, -6),
        *null_cast_cases(float("nan"), float("inf"), 3e9),
    ],
    ("boolean", "int"): [(True, 1), (False, 0)],
    ("string", "double"): [
        *[(" 12.50 ", 12.5), ("1.25e+01", 12.5), ("-.5", -0.5), ("3.", 3.0)],
        *null_cast_cases(
            "$12.50", "12,50", "12.5d", "12f", "0x1p3", "e5", "NaN", "1" * 5000 + "x"
        ),
    ],
    ("string", "date"): [
        *[(text, APRIL_1) for text in ("2025-04-01", "2025-4-1", " 2025-04-01\n")],
        *[
            (text, APRIL_1)
            for text in ("2025-04-01T23:00:00-05:00", "2025-04-01 junk\nmore")
        ],
        *null_cast_cases(
            "2025/04/01",
            "04/01/2025",
            "01.04.2025",
            "2025-02-30",
            "45748",
            "2025-04-01x",
        ),
        *null_cast_cases("0000-01-01", "12025-04-01"),
    ],
    ("string", "timestamp"): [
        *[
            ("2025-4-1", at()),
            ("2025-04-01 10:05", at(10, 5)),
            (" 2025-04-01T10:05Z ", at(10, 5)),
        ],
        *[("2025-04-01T10:00:00+02:00", at(8)), ("2025-04-01 10:00-05:30", at(15, 30))],
        ("2025-04-01 10:00:07.03125", at(10, 0, 7, 31250)),
        *null_cast_cases(
            "2025-04-01 24:00:00", "2025-04-01 10:60", "2025-06-31 10:00", "10:00:00"
        ),
        *null_cast_cases(
            "2025-04-01 10", "2025-04-01 10:00:00 CET", "2025", "########"
        ),
    ],
    ("timestamp", "date"): [(at(0, 30), APRIL_1), (at(23, 30), APRIL_1)],
    ("date", "timestamp"): [(APRIL_1, at())],
    ("long", "date"): null_cast_cases(45748),
}


@pytest.mark.parametrize(
    "session_settings", [{}, NON_DEFAULT_SETTINGS], ids=["usual", "unusual"]
)
@pytest.mark.parametrize(("source", "target"), CASES)
def test_cast_to_schema_converts_values(spark, session_settings, source, target):
    inputs, expected = zip(*CASES[source, target])
    with settings(spark, session_settings):
        df = spark.createDataFrame(enumerate(inputs), f"number int, cell {source}")
        typed_df = cast_to_schema(df, StructType.fromDDL(f"cell {target}"))
        assert [
            (inputs[index], value) for index, value in collect_sorted_tuples(typed_df)
        ] == [*zip(inputs, expected)]


def test_normalize_missing_requires_exact_marker_match(spark):
    values = [*SPREADSHEET_MISSING_MARKERS, "", " NA", "na", " "]
    df = spark.range(1).select(F.explode(F.lit(values)).alias("cell"))

    normalized_df = normalize_missing(df, ["cell"], SPREADSHEET_MISSING_MARKERS)
    assert collect_sorted_tuples(normalized_df.dropna()) == [(" ",), (" NA",), ("na",)]
    assert normalize_missing(df, ["cell"]).dropna().count() == len(values) - 1


def test_normalize_missing_converts_nan_to_null_and_skips_other_columns(spark):
    df = spark.sql("SELECT double('NaN') AS amount, '' AS note")
    assert collect_sorted_tuples(normalize_missing(df, ["amount"])) == [(None, "")]


def test_cast_to_schema_requires_case_sensitive_column_match(spark):
    with pytest.raises(MissingColumnsError, match="ID"):
        cast_to_schema(spark.range(1), StructType.fromDDL("ID long"))
