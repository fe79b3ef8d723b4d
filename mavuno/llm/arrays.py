"""Running totals over arrays within a row, without Python and without copying the array at every step."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK = 256


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def running(values: Column, merge: Callable[[Column, Column], Column], zero: Column) -> Column:
    """For each element the merge of all up to it; ``merge`` is associative and ``zero`` its neutral element.

    A fold that appends to an array copies it each time. So blocks are folded by
    themselves, then their totals, and both are merged.
    """

    def folded(block: Column) -> Column:
        none = F.slice(F.array(zero), 1, 0)
        step = lambda done, x: F.concat(done, F.array(merge(F.coalesce(F.try_element_at(done, F.lit(-1)), zero), x)))
        return F.aggregate(block, none, step)

    def joined(blocks: Column) -> Column:
        totals = F.transform(blocks, lambda b: F.element_at(b, -1))
        before = bound(totals, lambda t: F.concat(F.array(zero), F.slice(folded(t), F.lit(1), F.size(t) - 1)))
        return F.flatten(F.zip_with(blocks, before, lambda block, all_before: F.transform(block, lambda x: merge(all_before, x))))

    def cut(whole: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(whole), F.lit(BLOCK))
        blocks = bound(F.transform(starts, lambda at: folded(F.slice(whole, at, F.lit(BLOCK)))), joined)
        return F.when(F.size(whole) > 0, blocks).otherwise(whole)

    return bound(values, cut)
