"""Rate-limit each key to at most one accepted row per interval.

Whether a row is accepted depends on the previous accepted row, and therefore on the key's full history.
To avoid processing a hot key in a single task, its events are partitioned into time blocks:

1. For each event that could be the first accepted in its block, compute the block's last accepted event.
2. Scan those summaries once per key to find the last accepted event before each block.
3. Throttle each block independently, using that event as its initial state.
"""

from collections import deque
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, timestamp_micros, unix_micros
from pyspark.sql.pandas.types import to_arrow_schema

from loadbay.functions.times import bucket_number
from loadbay.operators.skew import lookup_join
from loadbay.runtime import Batches, rows_to_batch, iter_chunks, map_batches, iter_rows

_INTERVALS_PER_BLOCK = 24


class _ThrottleEvent(NamedTuple):
    """A timestamp in a block and its associated accepted event. Times are in microseconds."""

    block: int
    at: int
    pass_at: int
    pass_id: int


_ThrottleEvents = Iterator[_ThrottleEvent]


def throttle(
    df: DataFrame, keys: Sequence[str], time_col: str, id_col: str, interval: int
) -> DataFrame:
    """Add ``served_by``: the row's own ID if it is accepted, otherwise the ID of the last accepted row.

    Rows are ordered by ``time_col`` and ``id_col``. Each key's first row is accepted, and a later row
    is accepted if it comes at least ``interval`` microseconds after the last accepted one.
    """
    events = (
        df.groupBy(*keys, time_col)
        .agg(F.min(id_col).cast("long").alias("pass_id"))
        .select(
            *keys,
            bucket_number(col(time_col), interval * _INTERVALS_PER_BLOCK).alias(
                "block"
            ),
            unix_micros(time_col).alias("at"),
            unix_micros(time_col).alias("pass_at"),
            "pass_id",
        )
    )
    block_keys = [*keys, "block"]
    summaries = _scan_groups(events, block_keys, _summarize_block, interval)
    initial_states = _scan_groups(summaries, keys, _propagate_block_state, interval)
    assignments = _scan_groups(
        events.union(initial_states), block_keys, _assign_served_by, interval
    ).select(
        *keys, timestamp_micros("at").alias(time_col), col("pass_id").alias("served_by")
    )
    return lookup_join(df, assignments, [*keys, time_col])


def _scan_groups(
    events: DataFrame,
    group_keys: Sequence[str],
    func: Callable[[_ThrottleEvents, int], _ThrottleEvents],
    interval: int,
) -> DataFrame:
    """Stream each group's events through ``func`` in timestamp order."""
    schema = events.schema.toNullable()
    arrow_schema = to_arrow_schema(schema)
    n_keys = len(schema) - len(_ThrottleEvent._fields)

    def scan_partition(batches: Batches) -> Batches:
        results = (
            key[:n_keys] + event
            for key, group_rows in groupby(
                iter_rows(batches), key=lambda row: row[: len(group_keys)]
            )
            for event in func(
                (_ThrottleEvent(*row[n_keys:]) for row in group_rows), interval
            )
        )
        return (rows_to_batch(chunk, arrow_schema) for chunk in iter_chunks(results))

    return map_batches(
        events.repartition(*group_keys).sortWithinPartitions(*group_keys, "at"),
        scan_partition,
        schema,
    )


def _summarize_block(events: _ThrottleEvents, interval: int) -> _ThrottleEvents:
    """Yield the last accepted event for each range of first-accept times leading to it; ``at`` is the range end."""
    chains, could_be_first = deque(), True
    for event in events:
        start_times = [event.at] if could_be_first else []
        while chains and chains[0][0].at + interval <= event.at:
            start_times += chains.popleft()[1]
        if start_times:
            chains.append((event, start_times))
        # An event accepted in an earlier block can only throttle events in this block's first interval.
        could_be_first = event.at < (event.block * _INTERVALS_PER_BLOCK + 1) * interval
    outcomes = sorted(
        (start, last_accepted)
        for last_accepted, start_times in chains
        for start in start_times
    )
    for last_accepted, group in groupby(outcomes, key=lambda outcome: outcome[1]):
        yield last_accepted._replace(at=max(group)[0])


def _propagate_block_state(
    summaries: _ThrottleEvents, interval: int
) -> _ThrottleEvents:
    """Yield the initial state of each block after the first: the last event accepted before that block."""
    state = None
    for block, block_summaries in groupby(summaries, key=lambda summary: summary.block):
        if state is not None:
            yield state._replace(block=block, at=state.pass_at)
        state = next(
            (
                s
                for s in block_summaries
                if state is None or s.at >= state.pass_at + interval
            ),
            state,
        )


def _assign_served_by(events: _ThrottleEvents, interval: int) -> _ThrottleEvents:
    """Yield each timestamp in a block with the latest event accepted at or before it."""
    last_accepted = None
    for event in events:
        if last_accepted is None or event.at >= last_accepted.at + interval:
            last_accepted = event
        if event.at >= event.block * _INTERVALS_PER_BLOCK * interval:
            yield last_accepted._replace(at=event.at)
