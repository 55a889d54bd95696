"""Joins that handle data skew by salting hot keys."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from cartload.sizing import fits_broadcast, get_shuffle_partitions, estimate_task_count
from cartload.storage.scratch import cached

MAX_HOT_KEYS = 1000
STREAM_SALTS = 16
_MIN_SAMPLE_FRACTION = 0.001
_NUM_KEY_RANGES = 16


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str = "inner",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join facts to a ``dimension`` with one or a few rows per key (inner, left, semi or anti).

    The result always matches a regular join, which is used directly if either side is within the
    session's broadcast threshold. Otherwise the join key is scanned for hot keys; their fact rows
    are salted across all shuffle partitions, and only their dimension rows are replicated.

    ``keys_like`` is scanned instead of ``facts`` if given. Use it when it has a similar key
    distribution and is cheaper to read.
    """
    if fits_broadcast(dimension):
        return facts.join(dimension, key, how)
    if facts.isStreaming:
        # A stream's hot keys are not known in advance, so use a few salts for every key.
        return _salted_join(facts, dimension, key, how, F.lit(True), STREAM_SALTS)

    num_salts = get_shuffle_partitions(facts.sparkSession)
    keys = (facts if keys_like is None else keys_like).select(key)
    hot_keys = (
        []
        if fits_broadcast(facts)
        else find_hot_keys(keys, key, min(2 * num_salts, MAX_HOT_KEYS))
    )
    if not hot_keys:
        return facts.join(dimension, key, how)
    return _salted_join(
        facts, dimension, key, how, F.isnull(key) | F.col(key).isin(hot_keys), num_salts
    )


@contextmanager
def repeated_lookup(facts: DataFrame, key: str) -> Iterator[Callable[..., DataFrame]]:
    """Yield a function of ``dimension`` and ``how`` that behaves like ``lookup_join`` on ``facts``.

    The facts are salted on hot keys, partitioned once and cached until the context exits, so each
    call shuffles only the dimension.
    """
    num_salts = get_shuffle_partitions(facts.sparkSession)
    max_keys = min(2 * num_salts, MAX_HOT_KEYS)
    hot_keys = (
        [] if fits_broadcast(facts) else find_hot_keys(facts.select(key), key, max_keys)
    )
    is_hot = F.isnull(key) | F.col(key).isin(hot_keys)
    with cached(_add_salt(facts, is_hot, num_salts), key, "_salt") as cached_facts:

        def join(dimension: DataFrame, how: str = "inner") -> DataFrame:
            replicated = _replicate_for_salts(
                dimension.filter(F.isnotnull(key)), is_hot, num_salts
            )
            # A sort-merge join would re-sort the facts on every call.
            return cached_facts.join(
                replicated.hint("shuffle_hash"), [key, "_salt"], how
            ).drop("_salt")

        yield join


def find_hot_keys(df: DataFrame, key: str, max_keys: int) -> list:
    """Return the keys, including null, estimated to account for over ``1 / max_keys`` of the rows.

    Large tables are sampled, which is sufficient to detect keys this frequent.
    """
    fraction = max(1 / estimate_task_count(df), _MIN_SAMPLE_FRACTION)
    counts = df.sample(fraction, seed=0).rollup(key).agg(F.count("*").alias("rows"))
    # The rollup's grand total sorts first: no count exceeds it, and its null key wins ties.
    top_counts = counts.orderBy(F.desc("rows"), F.asc_nulls_first(key)).take(
        max_keys + 1
    )
    return [
        row[key] for row in top_counts[1:] if row.rows * max_keys > top_counts[0].rows
    ]


def key_range_filter(df: DataFrame, key: str, bounds: Sequence | None = None) -> Column:
    """Build a predicate of a few ranges covering all values of an integer ``key`` in ``df``.

    IDs tend to increase over time, so applying it to the other side of a join lets Parquet
    statistics prune most old row groups. If given, ``bounds`` must include the minimum and maximum
    key.
    """
    if not isinstance(df.schema[key].dataType, IntegralType):
        return F.lit(True)
    bounds = [
        bound
        for bound in bounds or df.agg(F.min(key), F.max(key)).first()
        if bound is not None
    ]
    if not bounds:
        return F.lit(False)
    bucket = F.shiftright(
        key, ((max(bounds) - min(bounds)) // _NUM_KEY_RANGES).bit_length()
    )
    ranges = df.dropna(subset=key).groupBy(bucket).agg(F.min(key), F.max(key)).collect()
    return reduce(or_, (F.col(key).between(low, high) for _, low, high in ranges))


def _salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str,
    is_hot: Column,
    num_salts: int,
) -> DataFrame:
    replicated = _replicate_for_salts(dimension, is_hot, num_salts)
    return (
        _add_salt(facts, is_hot, num_salts)
        .join(replicated, [key, "_salt"], how)
        .drop("_salt")
    )


def _add_salt(facts: DataFrame, is_hot: Column, num_salts: int) -> DataFrame:
    # Salt by input partition ID. This distributes even identical rows and, unlike a random salt,
    # sends them to the same shuffle partition when a task is retried.
    return facts.withColumn(
        "_salt", F.when(is_hot, F.spark_partition_id() % num_salts).otherwise(0)
    )


def _replicate_for_salts(
    dimension: DataFrame, is_hot: Column, num_salts: int
) -> DataFrame:
    salt_values = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    )
    return dimension.withColumn("_salt", salt_values)
