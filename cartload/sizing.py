"""DataFrame size estimates for broadcast and partitioning decisions, based on session settings."""

from pyspark.sql import DataFrame, SparkSession


def get_task_slots(spark: SparkSession) -> int:
    """Return the number of tasks that can run concurrently."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the rows are within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _estimated_bytes(df) <= threshold


def estimate_task_count(df: DataFrame) -> int:
    """How many tasks of ``spark.sql.adaptive.advisoryPartitionSizeInBytes`` the rows call for."""
    spark = df.sparkSession
    advisory_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    parse_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    return _estimated_bytes(df) // parse_bytes(advisory_size) + 1


def estimate_partition_count(df: DataFrame) -> int:
    """Estimate a partition count for cases where adaptive query execution cannot adjust it.

    Use the session's shuffle partition count, or fewer partitions for small inputs.
    """
    spark = df.sparkSession
    return min(
        get_shuffle_partitions(spark), get_task_slots(spark) * estimate_task_count(df)
    )


def _estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for join planning, derived from input file sizes."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
