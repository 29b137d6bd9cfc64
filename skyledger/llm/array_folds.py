"""Prefix scans (cumulative aggregations) over array columns."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.columns import evaluate_once

CombineFn = Callable[[Column, Column], Column]

_BLOCK_SIZE = 64


def _scan(values: Column, start: Column, combine: CombineFn) -> Column:
    """Return ``start`` followed by each cumulative result. Every step copies the array, so use on short arrays."""
    return F.aggregate(
        values,
        F.array(start),
        lambda acc, x: F.array_append(acc, combine(F.element_at(acc, -1), x)),
    )


def prefix_scan(values: Column, combine: CombineFn) -> Column:
    """Return the n + 1 cumulative results of ``combine`` over n non-negative integers, starting with 0.

    The array is scanned in blocks, which keeps the cost manageable for arrays of a million values.
    """

    def scan_blocks(blocks: Column) -> Column:
        block_totals = F.transform(
            blocks,
            lambda block: F.aggregate(block, F.lit(0), lambda acc, x: combine(acc, x)),
        )

        def scan_from_offsets(offsets: Column) -> Column:
            scans = F.transform(
                blocks,
                lambda block, i: F.slice(
                    _scan(block, offsets[i], combine), 2, _BLOCK_SIZE
                ),
            )
            return F.array_prepend(F.flatten(scans), 0)

        return evaluate_once(_scan(block_totals, F.lit(0), combine), scan_from_offsets)

    def split_into_blocks(array: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(array) + 1, F.lit(_BLOCK_SIZE))
        return F.transform(starts, lambda start: F.slice(array, start, _BLOCK_SIZE))

    return evaluate_once(evaluate_once(values, split_into_blocks), scan_blocks)
