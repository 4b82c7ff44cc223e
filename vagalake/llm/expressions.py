"""Column expressions that the operators without Python on the executors share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once per row, even where the body uses it for each array element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def map_sliding_windows(
    words: Column, size: int, function: Callable[[list[Column], Column], Column]
) -> Column:
    """``function`` of the words and the index of each run of ``size`` words. Pass a bound array, not a costly one."""
    firsts = F.slice(words, 1, F.greatest(F.size(words) - size + 1, F.lit(0)))
    return F.transform(
        firsts,
        lambda first, at: function(
            [first, *(words[at + step] for step in range(1, size))], at
        ),
    )
