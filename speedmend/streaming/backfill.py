"""Backfill a streaming job's state and results by replaying a historical table."""

from collections.abc import Callable
from functools import partial
from itertools import pairwise
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speedmend.concurrency import run_concurrently
from speedmend.streaming.feeds import Inbox
from speedmend.streaming.job import StreamJob

Job = TypeVar("Job", bound=StreamJob)


def split_by_range(df: DataFrame, column: str, num_splits: int) -> list[DataFrame]:
    """Split `df` into ascending, equal-width ranges of a non-null date or integer column."""
    range_col = F.col(column)
    min_value, max_value = df.agg(F.min(range_col), F.max(range_col)).first()
    if min_value is None:
        return [df]
    starts = sorted(
        {
            max_value - (max_value - min_value) * (i + 1) // num_splits
            for i in range(num_splits)
        }
    )
    bounded_splits = [
        df.where((range_col >= start) & (range_col < stop))
        for start, stop in pairwise(starts)
    ]
    return [*bounded_splits, df.where(range_col >= starts[-1])]


def backfill(
    inbox: Inbox,
    history_df: DataFrame,
    arrival_col: str,
    make_job: Callable[[DataFrame], Job],
    num_deliveries: int = 3,
    partitions: int | None = None,
) -> Job:
    """Replay `history_df` into the inbox in `arrival_col` order, restarting the job for each delivery.

    `partitions` defaults to the session's shuffle partitions. A stateful job keeps it for the life of its checkpoint.
    """
    splits = split_by_range(history_df, arrival_col, num_deliveries)
    staged_ids = run_concurrently(
        inbox.spark, *[partial(inbox.stage, split) for split in splits]
    )
    job = make_job(inbox.stream())
    for delivery_id in staged_ids:
        inbox.release(delivery_id)
        job.catch_up(partitions)
    return job
