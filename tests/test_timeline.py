from itertools import groupby
from random import Random

import pytest
from pyspark.sql.functions import col, timestamp_micros, unix_micros

from loadbay.functions.times import HOUR, MINUTE
from loadbay.operators.throttle import throttle
from loadbay.operators.timeline import (
    change_periods,
    first_event_within,
    sessionize_slots,
    aggregate_time_slots,
)
from tests.support.compare import to_multiset

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def events(seed):
    """Return sorted (key, time, id) tuples for sparse to dense keys, spanning several days around the epoch."""
    rng = Random(seed)
    keyed_timestamps = [
        (f"k{count}", rng.randrange(-3_000, 3_000) * MINUTE + rng.choice([0, 0, 0, 1]))
        for count in (1, 5, 60, 150, 400, 3_000)
        for _ in range(count)
    ]
    return sorted((*event, event_id) for event_id, event in enumerate(keyed_timestamps))


def create_timestamped_df(spark, rows):
    df = spark.createDataFrame(
        Random(0).sample(rows, len(rows)), "key string, at long, n long"
    )
    return df.withColumn("at", timestamp_micros("at"))


def test_throttle_matches_sequential_reference(spark):
    rows, expected, last_allowed = events(1), [], {}
    for key, ts, event_id in rows:
        if key not in last_allowed or ts >= last_allowed[key][0] + HOUR:
            last_allowed[key] = ts, event_id
        expected.append((event_id, last_allowed[key][1]))
    decisions_df = throttle(
        create_timestamped_df(spark, rows), ["key"], "at", "n", HOUR
    )
    assert to_multiset(decisions_df.select("n", "served_by")) == to_multiset(expected)


def test_allowed_event_can_throttle_entire_next_block(spark):
    rows = [
        ("k", minutes * MINUTE, n)
        for n, minutes in enumerate([1_430, 1_445, 1_489, 2_880, 2_880])
    ]
    decisions_df = throttle(
        create_timestamped_df(spark, rows), ["key"], "at", "n", HOUR
    ).orderBy("n")
    assert [row.served_by for row in decisions_df.collect()] == [0, 0, 0, 3, 3]


def test_change_periods_span_hour_boundaries(spark):
    rng, expected = Random(2), []
    keyed_timestamps = sorted({event[:2] for event in events(2)})
    rows = [
        (key, ts, rng.choice([1, 1, 1, 1, 2, None])) for key, ts in keyed_timestamps
    ]
    for key, history in groupby(rows, key=lambda row: row[0]):
        start_rows = [next(run) for _, run in groupby(history, key=lambda row: row[2])]
        end_times = [start_row[1] for start_row in start_rows[1:]] + [None]
        expected += [
            (key, valid_from, valid_to, state)
            for (_, valid_from, state), valid_to in zip(start_rows, end_times)
        ]
    periods_df = change_periods(
        create_timestamped_df(spark, rows), ["key"], "at", col("n")
    )
    periods_micros_df = periods_df.select(
        "key", unix_micros("valid_from"), unix_micros("valid_to"), "state"
    )
    assert to_multiset(periods_micros_df) == to_multiset(expected)


def test_first_event_within_uses_inclusive_bounds(spark):
    requests = events(3)[::3]
    responses = events(4)[::5]
    expected = [
        (
            event_id,
            min(
                (t for k, t, _ in responses if k == key and ts <= t <= ts + HOUR),
                default=None,
            ),
        )
        for key, ts, event_id in requests
    ]
    responses_df = create_timestamped_df(spark, responses).withColumnRenamed(
        "at", "answer"
    )
    matched_df = first_event_within(
        create_timestamped_df(spark, requests),
        "at",
        responses_df,
        "answer",
        ["key"],
        HOUR,
    )
    assert to_multiset(matched_df.select("n", unix_micros("answer"))) == to_multiset(
        expected
    )


def test_sessions_split_only_when_gap_is_exceeded(spark):
    rows, gap, sessions = events(5), 30 * MINUTE, []
    for key, ts, _ in rows:
        if sessions and sessions[-1][0] == key and ts - sessions[-1][2] <= gap:
            sessions[-1][2:] = ts, sessions[-1][3] + 1
        else:
            sessions.append([key, ts, ts, 1])
    sessions_df = sessionize_slots(
        aggregate_time_slots(create_timestamped_df(spark, rows), ["key"], "at", gap),
        ["key"],
        gap,
    )
    assert to_multiset(
        sessions_df.select("key", unix_micros("first_at"), unix_micros("last_at"), "n")
    ) == to_multiset(sessions)
