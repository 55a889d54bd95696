"""Row lineage columns that let streaming and batch loads alternate writes to the same table.

The columns are added on a table's first streaming write and populated by every later load.
Pre-existing rows have nulls, which sort before any delivery.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from cartload.sources.scan import SOURCE_FILE

DELIVERED_AT = "_delivered_at"
DELIVERED_IN = "_source_file"
LINEAGE_SCHEMA = StructType(
    [
        StructField(DELIVERED_AT, TimestampType()),
        StructField(DELIVERED_IN, StringType()),
    ]
)

_MICROS_PER_DAY = 86_400_000_000


def with_lineage_columns(df: DataFrame, delivered_at: Column) -> DataFrame:
    return df.withColumns(
        {DELIVERED_AT: delivered_at, DELIVERED_IN: F.col(SOURCE_FILE)}
    )


def stream_delivery_timestamp(run_date: Column) -> Column:
    """Return the delivery timestamp for streamed rows: midnight UTC on the run date."""
    return F.timestamp_micros(F.unix_date(run_date) * _MICROS_PER_DAY)


def batch_delivery_timestamp(run_date: date) -> Column:
    """Return the batch delivery timestamp: one microsecond after midnight UTC on the run date.

    This orders a batch load after the streamed rows of its run date and before that day's uploads.
    """
    return F.timestamp_micros(F.unix_date(F.lit(run_date)) * _MICROS_PER_DAY + 1)
