"""Order helpers for windows that are split to spread hot keys.

A window over all flights of a hub airport would run in one task.  Such
windows are split into one per day, and each day's last rows are numbered from
the end, so that the next days can take what they need of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

FROM_END = "_from_end"


def _sort(col: str, ascending: bool, nulls_last: bool) -> Column:
    c = F.col(col)
    if ascending:
        return c.asc_nulls_last() if nulls_last else c.asc_nulls_first()
    return c.desc_nulls_last() if nulls_last else c.desc_nulls_first()


def order_columns(order: Sequence[tuple[str, bool, bool]], reverse: bool = False) -> list[Column]:
    """Sort expressions for ``(column, ascending, nulls_last)`` triples, optionally reversed."""
    if reverse:
        return [_sort(c, not asc, not nl) for c, asc, nl in order]
    return [_sort(c, asc, nl) for c, asc, nl in order]


def rank_from_end(keys: Sequence[str], bucket: str, order: Sequence[tuple[str, bool, bool]]) -> Column:
    """Position of a row counted from the end of its (key, bucket), 1 for the last."""
    return F.row_number().over(Window.partitionBy(*keys, bucket).orderBy(*order_columns(order, reverse=True)))
