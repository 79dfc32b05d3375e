"""Array expressions whose cost stays near linear in the array size, even for very long texts."""

from __future__ import annotations

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK = 256


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. A higher-order function would re-evaluate it per element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def indices(count: Column) -> Column:
    """Return the integers from 0 to ``count - 1``, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def total(values: Column) -> Column:
    """Sum an array of integers."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, value: acc + value)


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = add
) -> Column:
    """Return 0 followed by the prefix sums of an integer array (or another associative scan starting from 0).

    Appending copies the array, so the scan runs within blocks, each seeded from a scan over the block totals.
    """

    def reduce_block(block: Column) -> Column:
        return F.aggregate(block, F.lit(0), lambda acc, value: combine(acc, value))

    def scan_block(block: Column, seed: Column) -> Column:
        return F.aggregate(
            block,
            F.array(seed),
            lambda acc, value: F.concat(
                acc, F.array(combine(F.element_at(acc, -1), value))
            ),
        )

    def split_into_blocks(items: Column) -> Column:
        def get_block(start: Column) -> Column:
            return F.transform(
                F.sequence(start, F.least(start + _BLOCK, F.size(items)) - 1),
                lambda i: items[i],
            )

        return F.transform(
            F.sequence(F.lit(0), F.size(items) - 1, F.lit(_BLOCK)), get_block
        )

    def scan_and_flatten(blocks: Column, seeds: Column) -> Column:
        return F.flatten(
            F.transform(
                blocks, lambda block, i: F.slice(scan_block(block, seeds[i]), 2, _BLOCK)
            )
        )

    return bind_once(
        bind_once(F.concat(F.array(F.lit(0)), values), split_into_blocks),
        lambda blocks: bind_once(
            scan_block(F.transform(blocks, reduce_block), F.lit(0)),
            lambda seeds: scan_and_flatten(blocks, seeds),
        ),
    )
