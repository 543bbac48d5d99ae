"""Measure definitions shared by batch, multi-snapshot and streaming aggregations."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    count_if,
    lit,
    posexplode,
    when,
)

from inkmeter.functions.numbers import money_sum

MEMBER = ["_slot", "_member"]
_ADDITIVE_SLOT = 0


@dataclass(frozen=True)
class Measures:
    """Named measures of a group of rows.

    Attributes:
        counts: Conditions whose matching rows are counted.
        sums: Integers to sum; null for a group with no values.
        money: Monetary amounts to sum; 0 for a group with no values.
        distinct: Ids whose distinct non-null values are counted exactly.
    """

    counts: Mapping[str, Column] = field(default_factory=dict)
    sums: Mapping[str, Column] = field(default_factory=dict)
    money: Mapping[str, Column] = field(default_factory=dict)
    distinct: Mapping[str, Column] = field(default_factory=dict)

    def aggregates(self) -> list[Column]:
        """Return the measures as expressions for ``agg``. Spark shuffles distinct ids by group *and* id."""
        return [
            *self.additive(),
            *(
                count_distinct(id_col).alias(name)
                for name, id_col in self.distinct.items()
            ),
        ]

    def additive(self) -> list[Column]:
        return [
            *(
                count_if(condition).alias(name)
                for name, condition in self.counts.items()
            ),
            *(F.sum(value).alias(name) for name, value in self.sums.items()),
            *(money_sum(amount).alias(name) for name, amount in self.money.items()),
        ]

    def stack_members(
        self, df: DataFrame, additive_member: Column | None = None
    ) -> DataFrame:
        """Explode each row into one row per non-null id, plus one for the additive measures.

        Grouping the result by key and :data:`MEMBER` gives one row per distinct id, to which callers can
        add their own aggregates, such as when the id was first seen. ``additive_member`` subdivides the
        additive measures in the same way.
        """
        members = [
            lit("") if additive_member is None else additive_member,
            *self.distinct.values(),
        ]
        exploded = posexplode(array(*(member.cast("string") for member in members)))
        return df.select("*", exploded.alias(*MEMBER)).filter(
            col("_member").isNotNull()
        )

    def from_members(self, distinct_filter: Column | None = None) -> list[Column]:
        """Return aggregates that roll member rows with :meth:`additive` columns up into the measures.

        Only ids that satisfy ``distinct_filter`` contribute to the distinct counts.
        """
        slot = col("_slot")
        distinct_filter = lit(True) if distinct_filter is None else distinct_filter

        def additive_value(name: str) -> Column:
            return when(slot == _ADDITIVE_SLOT, col(name))

        return [
            *(
                F.sum(additive_value(name)).alias(name)
                for name in (*self.counts, *self.sums)
            ),
            *(money_sum(additive_value(name)).alias(name) for name in self.money),
            *(
                count_if((slot == index) & distinct_filter).alias(name)
                for index, name in enumerate(self.distinct, start=1)
            ),
        ]

    def from_parts(self) -> list[Column]:
        """Return aggregates that merge partial results, which must cover disjoint sets of ids."""
        return [
            *(
                F.sum(name).alias(name)
                for name in (*self.counts, *self.sums, *self.distinct)
            ),
            *(money_sum(name).alias(name) for name in self.money),
        ]
