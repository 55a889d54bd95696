"""Conform DataFrames to a declared schema."""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from cartload.errors import MissingColumnsError, SchemaMismatchError
from cartload.functions.casts import safe_cast, missing_to_null


def require_columns(df: DataFrame, columns: Sequence[str]) -> None:
    """Raise ``MissingColumnsError`` if ``df`` lacks any of ``columns`` (case-sensitive)."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise MissingColumnsError(f"missing columns: {', '.join(missing)}", missing)


def normalize_missing(
    df: DataFrame, columns: Sequence[str], null_markers: Sequence[str] = ()
) -> DataFrame:
    """Replace NaN, empty strings and ``null_markers`` with null in the given columns."""
    require_columns(df, columns)
    schema = df.schema
    return df.withColumns(
        {
            name: missing_to_null(F.col(name), schema[name].dataType, null_markers)
            for name in columns
        }
    )


def cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast columns to their declared types, with null on failure. Other columns pass through."""
    require_columns(df, schema.names)
    source_schema = df.schema
    return df.withColumns(
        {
            field.name: safe_cast(
                F.col(field.name), source_schema[field.name].dataType, field.dataType
            )
            for field in schema
        }
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Match columns to ``schema`` by name and drop extras. Missing or incompatible ones raise."""
    missing = [name for name in schema.names if name not in df.columns]
    try:
        conformed = df.to(schema.toNullable())
    except AnalysisException as error:
        incompatible = [field.name for field in schema if not _is_castable(df, field)]
        names = ", ".join([*missing, *incompatible])
        raise SchemaMismatchError(
            f"missing or unfit columns: {names}", {*missing, *incompatible}
        ) from error
    require_columns(df, schema.names)
    return conformed


def _is_castable(df: DataFrame, field: StructField) -> bool:
    try:
        df.to(StructType([field]).toNullable())
    except AnalysisException:
        return False
    return True
