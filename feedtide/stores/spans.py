"""Time range helpers for partition pruning and Parquet file and page skipping."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtide.functions.times import timestamp_literal, window_start

# Half-open [start, end) ranges in epoch seconds.
Spans = Sequence[tuple[int, int]]

# The minimum and maximum supported dates (0001-01-01 and 9999-12-31) in epoch seconds.
DAWN, DUSK = -62_135_596_800, 253_402_214_400
MAX_SPANS = 32
_MAX_SLOTS = 2048


def within(time_col: Column | str, spans: Spans) -> Column:
    """Return a predicate that is true when ``time_col`` falls in any of ``spans``."""
    time_col = F.col(time_col) if isinstance(time_col, str) else time_col
    return reduce(
        or_,
        (
            (time_col >= timestamp_literal(start)) & (time_col < timestamp_literal(end))
            for start, end in spans
        ),
        F.lit(False),
    )


def covering_spans(
    rows: DataFrame, first: str, last: str, step: int, extent: int
) -> Spans:
    """Return up to ``MAX_SPANS`` spans, aligned to ``step``, that cover each row's ``first`` to ``last`` range.

    The ``first`` timestamps must fall within a range of ``extent`` seconds. They are bucketed to bound the number
    of rows collected to the driver. If there are too many spans, those with the smallest gaps are merged.
    """
    bucket_seconds = step * (1 + extent // (step * _MAX_SLOTS))
    start = F.unix_seconds(window_start(first, bucket_seconds))
    end = F.unix_seconds(window_start(F.max(last), step)) + step
    spans: list[tuple[int, int]] = []
    for start, end in sorted(rows.groupBy(start).agg(end).collect()):
        if spans and start <= spans[-1][1]:
            spans[-1] = spans[-1][0], max(spans[-1][1], end)
        else:
            spans.append((start, end))
    while len(spans) > MAX_SPANS:
        merge_index = min(
            range(1, len(spans)), key=lambda i: spans[i][0] - spans[i - 1][1]
        )
        spans[merge_index - 1 : merge_index + 1] = [
            (spans[merge_index - 1][0], spans[merge_index][1])
        ]
    return spans
