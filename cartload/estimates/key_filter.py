"""A split block Bloom filter, stored as a table so that it can scale beyond a single machine.

Each key hashes to one block of four 64-bit words and sets two bits in each word. Building is an
aggregation by block and probing is a join on it. At twelve keys per block the filter uses about
three bytes per key and has a false positive rate of about 0.1%.
"""

from dataclasses import dataclass
from functools import reduce
from math import ceil
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from cartload.operators.joins import lookup_join
from cartload.storage.location import Location
from cartload.storage.table import Table

KEYS_PER_BLOCK = 12
_WORDS = ("word0", "word1", "word2", "word3")
_SCHEMA = StructType(
    [StructField(name, LongType()) for name in ("block", "blocks", *_WORDS)]
)


@dataclass(frozen=True)
class KeyBloomFilter:
    """A persisted Bloom filter over integer keys."""

    location: Location

    def build(self, keys: DataFrame) -> None:
        """Build or overwrite the filter from single-column ``keys``. Duplicates are allowed."""
        keys = keys.toDF("key").dropna()
        (distinct_count,) = keys.agg(F.approx_count_distinct("key")).first()
        num_blocks = max(1, ceil(distinct_count / KEYS_PER_BLOCK))
        word_aggs = (
            F.bit_or(mask).alias(word) for word, mask in _bit_masks("key").items()
        )
        filter_df = keys.groupBy(_block_index("key", num_blocks).alias("block")).agg(
            *word_aggs
        )
        self._table.replace(filter_df.withColumn("blocks", F.lit(num_blocks)))

    def unknown(self, df: DataFrame, column: str) -> DataFrame:
        """Return rows whose key is definitely absent. A few are missed due to false positives."""
        filter_df = self._table.read()
        first_block = filter_df.first()
        if first_block is None:
            return df
        indexed = df.withColumn("block", _block_index(column, first_block.blocks))
        word_matches = (
            F.col(word).bitwiseAND(mask) == mask
            for word, mask in _bit_masks(column).items()
        )
        joined = lookup_join(indexed, filter_df.drop("blocks"), "block", "left")
        return joined.filter(
            ~F.coalesce(reduce(and_, word_matches), F.lit(False))
        ).select(*df.columns)

    @property
    def _table(self) -> Table:
        return Table(self.location, _SCHEMA, ["block"])


def _block_index(column: str, num_blocks: int) -> Column:
    return F.pmod(F.xxhash64(F.col(column).cast("long")), num_blocks)


def _bit_masks(column: str) -> dict[str, Column]:
    """Return each word's mask, with two bit positions from 6-bit slices of a second key hash."""
    digest = F.xxhash64(F.lit("bits"), F.col(column).cast("long"))

    def bit_mask(index: int) -> Column:
        position = F.shiftright(digest, 6 * index).bitwiseAND(63).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("long"), position)

    return {
        word: bit_mask(2 * i).bitwiseOR(bit_mask(2 * i + 1))
        for i, word in enumerate(_WORDS)
    }
