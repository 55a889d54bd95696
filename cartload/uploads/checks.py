"""File-level checks on uploads that do not require parsing data rows."""

import io
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartload.errors import UnreadableFileError
from cartload.operators.joins import lookup_join
from cartload.operators.ranking import POSITION_COL, with_position_and_previous
from cartload.spec import Dataset
from cartload.storage.scratch import materialize


def load_positions(files: DataFrame) -> DataFrame:
    """Add each pending file's ``dataset`` and its 1-based position in that dataset's load order."""
    dataset_files = files.select(
        "path", F.substring_index("path", "/", 1).alias("dataset"), "size_bytes"
    )
    return with_position_and_previous(dataset_files, ["dataset"], ["path"]).select(
        "path", "dataset", F.col(POSITION_COL).alias("load_position"), "size_bytes"
    )


def check_headers(uploads: DataFrame, datasets: Sequence[Dataset]) -> DataFrame:
    """Validate the header in each file's ``content`` against its dataset's declared columns.

    Applies to files under ``<dataset>/`` and ``held/<dataset>/``.
    """
    formats = {dataset.name: dataset.file_format for dataset in datasets}

    def parse_header(dataset: str, content: bytes) -> list[str] | None:
        try:
            _, header = next(formats[dataset].records(io.BytesIO(content)), (None, []))
        except UnreadableFileError:
            return None
        return [name for name in header if name]

    @F.pandas_udf("array<string>")
    def parse_header_udf(dataset: pd.Series, content: pd.Series) -> pd.Series:
        return pd.Series(map(parse_header, dataset, content), dtype=object)

    expected_columns = F.coalesce(
        *(
            F.when(F.col("dataset") == dataset.name, F.lit(dataset.columns))
            for dataset in datasets
        )
    )
    missing_columns = F.sort_array(F.array_except(expected_columns, "header"))
    extra_columns = F.sort_array(F.array_except("header", expected_columns))
    status = (
        F.when(F.isnull("header"), "unreadable")
        .when(F.size(missing_columns) > 0, "missing_columns")
        .when(F.size(extra_columns) > 0, "extra_columns")
        .otherwise("ok")
    )
    return (
        uploads.withColumn(
            "dataset", F.regexp_extract("path", "^(?:held/)?([^/]+)/", 1)
        )
        .where(F.col("dataset").isin(*formats))
        .withColumn("header", parse_header_udf("dataset", "content"))
        .select(
            "path",
            "dataset",
            status.alias("status"),
            missing_columns.alias("missing_columns"),
            extra_columns.alias("extra_columns"),
        )
    )


def find_duplicate_uploads(uploads: DataFrame) -> DataFrame:
    """Return each file's checksum and the earliest upload with identical content."""
    # Materialize so that file contents are read and hashed only once.
    checksums = materialize(
        uploads.select("path", "uploaded_at", F.sha2("content", 256).alias("checksum"))
    )
    earliest_path = F.min(F.struct("uploaded_at", "path"))["path"]
    first_uploads = checksums.groupBy("checksum").agg(earliest_path.alias("first_path"))
    return lookup_join(checksums, first_uploads, "checksum").select(
        "path",
        "checksum",
        "first_path",
        (F.col("first_path") != F.col("path")).alias("is_repeat"),
    )
