"""Register stored tables in the catalog so they can be queried by name in Spark SQL."""

from collections.abc import Mapping, Sequence

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartload.errors import CartloadError
from cartload.storage.location import Location
from cartload.storage.table import Table


def register_table(table: Table, database: str, name: str) -> str:
    """Register the table in the session catalog, or refresh its existing entry.

    No data is copied. Adds new partitions, drops missing ones and returns the qualified name.
    """
    return register_files(
        table.location, table.schema, database, name, table.partition_by
    )


def register_files(
    folder: Location,
    schema: StructType,
    database: str,
    name: str,
    partition_by: Sequence[str] = (),
    source: str = "parquet",
    options: Mapping[str, object] | None = None,
) -> str:
    """Register or refresh an external table over a folder in any format Spark can read."""
    spark = folder.spark
    qualified_name = f"{_quote_identifier(database)}.{_quote_identifier(name)}"
    # Dropping a database deletes its folder, so keep that folder separate from the table data.
    database_location = folder.parent / "_catalog" / database
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} LOCATION {_quote_literal(database_location)}"
    )

    if spark.catalog.tableExists(qualified_name):
        _require_location(qualified_name, folder)
    else:
        clauses = [f"CREATE TABLE {qualified_name} ({schema.toDDL()}) USING {source}"]
        if options:
            pairs = (
                f"{_quote_literal(option)} = {_quote_literal(value)}"
                for option, value in options.items()
            )
            clauses.append(f"OPTIONS ({', '.join(pairs)})")
        if partition_by:
            clauses.append(
                f"PARTITIONED BY ({', '.join(map(_quote_identifier, partition_by))})"
            )
        spark.sql(" ".join([*clauses, f"LOCATION {_quote_literal(folder)}"]))
    if partition_by:
        spark.sql(f"REPAIR TABLE {qualified_name} SYNC PARTITIONS")
    spark.catalog.refreshTable(qualified_name)
    return qualified_name


def _require_location(qualified_name: str, folder: Location) -> None:
    details = folder.spark.sql(f"DESCRIBE TABLE EXTENDED {qualified_name}")
    registered_uri = (
        details.filter(F.col("col_name") == "Location").tail(1)[0].data_type
    )
    if Location(folder.spark, registered_uri).uri != folder.uri:
        raise CartloadError(
            f"{qualified_name} already names the table at {registered_uri}"
        )


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def _quote_literal(value: object) -> str:
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"
