"""Helpers for reading a corpus and filtering documents by ``doc_id``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartload.storage.location import Location
from cartload.storage.scratch import materialize_with_metrics

# Broadcast up to 8 MB of ids so that filtering by id does not shuffle the document text.
MAX_BROADCAST_IDS = 1_000_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def select_id_and_text(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``extra_cols``, replacing null text with an empty string."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), *extra_cols
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, as required by operators that compare documents.

    Among rows that share an id, the one whose text sorts last is kept. Rows with a null id are
    dropped, since no result could reference them. If the ids are already unique, only the id column
    is shuffled.
    """
    valid_docs = docs.filter(F.col("doc_id").isNotNull())
    if valid_docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return valid_docs
    sort_key = F.struct("text", F.to_json(F.struct("*")))
    rows = valid_docs.select(
        "doc_id", F.struct("*").alias("row"), sort_key.alias("preference")
    )
    return (
        rows.groupBy("doc_id")
        .agg(F.max_by("row", "preference").alias("row"))
        .select("row.*")
    )


def keep_ids(
    docs: DataFrame, ids: DataFrame, scratch: Location | None = None
) -> DataFrame:
    """Return the documents whose ``doc_id`` is in ``ids``."""
    return _join_ids(docs, ids, "left_semi", scratch)


def drop_ids(
    docs: DataFrame, ids: DataFrame, scratch: Location | None = None
) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``ids``."""
    return _join_ids(docs, ids, "left_anti", scratch)


def _join_ids(
    docs: DataFrame, ids: DataFrame, how: str, scratch: Location | None
) -> DataFrame:
    ids, metrics = materialize_with_metrics(
        ids.select("doc_id"), scratch, ids=F.count("*")
    )
    right = F.broadcast(ids) if metrics["ids"] <= MAX_BROADCAST_IDS else ids
    return docs.join(right, docs["doc_id"] == right["doc_id"], how)
