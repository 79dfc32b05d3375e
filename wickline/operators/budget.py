"""Allocate a budget to claims in arrival order. Rejected claims consume none of it.

A running sum cannot express this, because whether a claim is accepted depends on the claims accepted before it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickline.functions.numbers import integer_divide
from wickline.operators.lookup import Lookup
from wickline.operators.ranking import top_n
from wickline.session import checkpoint

_IDS_PER_SLICE = 1 << 20


def allocate_budget(
    claims: DataFrame,
    opening: DataFrame,
    keys: Sequence[str],
    order: str,
    limit: float,
    first_wave: int = 1_000,
    later_wave: int = 1_000,
) -> DataFrame:
    """Add ``spent_before`` and ``spent_after`` to each claim, tracking one budget per key.

    ``opening`` holds the amount already ``spent`` per budget; missing budgets start at 0. Each claim has a unique
    integer ``order``, an ``amount`` and a ``charge``. It is accepted if the total spent plus its amount does not exceed
    ``limit``, in which case its charge is added to the total. Claims with a null amount are always rejected.

    Claims are processed in batches (waves) of bounded size. The first batch completes all but the hot keys, whose
    remaining batches run in parallel. Balances and decisions are bit-for-bit identical to those of a sequential loop.
    """
    allocator = _BudgetAllocator(list(keys), order, limit)
    claims = checkpoint(claims)
    first_batch_df = allocator.settle(claims, opening, first_wave)
    watermarks_df = allocator.marks(
        first_batch_df.filter(F.col("position") == first_wave)
    )
    if watermarks_df.isEmpty():
        return first_batch_df.drop("position")
    return first_batch_df.drop("position").unionByName(
        allocator.settle_busy(claims, watermarks_df, later_wave)
    )


@dataclass(frozen=True)
class _BudgetAllocator:
    keys: list[str]
    order: str
    limit: float

    def after(self, spent: Column, amount: Column, charge: Column) -> Column:
        return F.when(spent + amount <= self.limit, spent + charge).otherwise(spent)

    def queue_of(self, claims: DataFrame) -> Column:
        """Return an aggregate that collects claims into an array sorted by ``position``."""
        value_cols = [
            name for name in claims.columns if name not in (*self.keys, "position")
        ]
        return F.sort_array(F.collect_list(F.struct("position", *value_cols))).alias(
            "queue"
        )

    def decided(self, batches_df: DataFrame) -> DataFrame:
        """Evaluate each ``queue`` sequentially from its opening ``spent`` balance and return one row per claim."""

        def append_balance(acc: Column, claim: Column) -> Column:
            return F.concat(
                acc,
                F.array(self.after(F.element_at(acc, -1), claim.amount, claim.charge)),
            )

        balances = F.aggregate(
            "queue", F.array(F.coalesce("spent", F.lit(0.0))), append_balance
        )
        settled_df = batches_df.withColumn("balances", balances).select(
            *self.keys, "balances", F.inline("queue")
        )
        before, after = (
            F.element_at("balances", F.col("position") + offset) for offset in (0, 1)
        )
        return checkpoint(
            settled_df.withColumns({"spent_before": before, "spent_after": after}).drop(
                "balances"
            )
        )

    def settle(self, claims: DataFrame, opening: DataFrame, wave: int) -> DataFrame:
        """Evaluate the first ``wave`` claims of each budget."""
        batches_df = (
            top_n(claims, self.keys, [self.order], wave)
            .groupBy(*self.keys)
            .agg(self.queue_of(claims))
        )
        return self.decided(
            batches_df.join(opening.select(*self.keys, "spent"), self.keys, "left")
        )

    def marks(self, settled_df: DataFrame) -> DataFrame:
        """Return watermarks: each claim's order as ``reached``, and the balance after it as ``spent``."""
        return settled_df.select(
            *self.keys,
            F.col(self.order).alias("reached"),
            F.col("spent_after").alias("spent"),
        )

    def settle_busy(
        self, claims: DataFrame, watermarks: DataFrame, wave: int
    ) -> DataFrame:
        """Evaluate the remaining claims of hot keys, starting after their ``watermarks``.

        All batches are folded in parallel from estimated opening balances. The estimates are then corrected by a
        running sum of the residuals between each closing balance and the next batch's estimate (Parareal; Lions, Maday
        and Turinici, 2001). They are exact once no residual remains. A batch's total depends on its opening balance only
        near the limit, or through last-bit rounding where the balance doubles, so this converges in a few iterations
        for any number of accepted claims.
        """
        pending_df = (
            Lookup(watermarks, self.keys)
            .join(claims, self.order)
            .filter(F.col(self.order) > F.col("reached"))
        )
        pending_df = pending_df.withColumn(
            "stretch", integer_divide(self.order, _IDS_PER_SLICE)
        )
        row_index = (
            F.row_number().over(
                Window.partitionBy(*self.keys, "stretch").orderBy(self.order)
            )
            - 1
        )
        indexed_df = pending_df.withColumns(
            {"wave": integer_divide(row_index, wave), "position": row_index % wave + 1}
        )
        batch_keys = [*self.keys, "stretch", "wave"]
        batches_df = current_df = checkpoint(
            indexed_df.groupBy(*batch_keys, "spent").agg(self.queue_of(claims))
        )

        batch_window = Window.partitionBy(*self.keys).orderBy("stretch", "wave")
        closing = F.aggregate(
            "queue",
            F.col("spent"),
            lambda spent, item: self.after(spent, item.amount, item.charge),
        )
        carryover = F.coalesce(F.lag("closing").over(batch_window), "spent")
        residual = F.when(
            F.col("handed_over") != F.col("spent"),
            F.col("handed_over") - F.col("spent"),
        )
        cumulative_residual = F.sum(residual).over(
            batch_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        corrected = F.col("handed_over") + F.coalesce(cumulative_residual, F.lit(0.0))
        while True:
            closing_df = current_df.select(
                *batch_keys, "spent", closing.alias("closing")
            ).withColumn("handed_over", carryover)
            estimates_df = checkpoint(
                closing_df.select(
                    *batch_keys, residual.alias("gap"), corrected.alias("spent")
                )
            )
            if not estimates_df.agg(F.count("gap")).first()[0]:
                return self.decided(current_df).drop("position")
            current_df = Lookup(estimates_df.drop("gap"), batch_keys).join(
                batches_df.drop("spent")
            )
