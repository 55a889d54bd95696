"""Baskets built from order lines, materialized once for the analyses in this package."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartload.operators.joins import lookup_join
from cartload.operators.pairs import count_pairs
from cartload.storage.location import Location
from cartload.storage.scratch import materialize


@dataclass(frozen=True)
class Baskets:
    """Distinct (``basket``, ``item``) rows and the basket count of each item.

    Both are materialized in ``scratch``, which must outlive any DataFrame derived from them.
    """

    members: DataFrame
    items: DataFrame
    scratch: Location

    @classmethod
    def of_lines(cls, lines: DataFrame, scratch: Location) -> "Baskets":
        members = (
            lines.select("order_id", "product_id").toDF("basket", "item").distinct()
        )
        members = materialize(members, scratch)
        item_counts = members.groupBy("item").agg(F.count("*").alias("baskets"))
        return cls(members, materialize(item_counts, scratch), scratch)

    @cached_property
    def count(self) -> int:
        return self.members.select("basket").distinct().count()

    def members_among(self, items: DataFrame) -> DataFrame:
        """Filter ``members`` to the given distinct ``items``."""
        return lookup_join(self.members, items.select("item"), "item", "left_semi")

    def pairs(self, min_count: int) -> DataFrame:
        """Return item pairs ``a < b`` that co-occur in at least ``min_count`` baskets."""
        frequent_members = self.members_among(
            self.items.filter(F.col("baskets") >= min_count)
        )
        return materialize(
            count_pairs(frequent_members, min_count, self.scratch), self.scratch
        )

    def with_item_counts(self, pairs: DataFrame) -> DataFrame:
        """Add ``baskets_a`` and ``baskets_b``, the basket count of each item in a pair."""
        result = pairs
        for side in ("a", "b"):
            result = lookup_join(
                result, self.items.toDF(side, f"baskets_{side}"), side, keys_like=pairs
            )
        return result
