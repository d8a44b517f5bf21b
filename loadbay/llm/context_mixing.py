"""Bit prediction by logistic context mixing (Mahoney, "Adaptive Weighing of Context Models", 2005).

Each bit is predicted from counters for the contexts formed by the last 0 to ``ORDER`` bytes. A mixer sums
their log odds using a weight set selected by a gate, and an adaptive probability map (APM) refines the
result. Both are trained online: they predict each mini-batch before updating on it.

A prediction depends only on an *event*: a byte and its history, packed into one integer with the most
recent byte in the highest position. This module holds the per-task computation; ``context_model``
distributes it across the cluster.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from loadbay.llm.logistic import sigmoid

ORDER = 4
# Contexts of at least this many bytes are hashed. The 257 shorter contexts have dedicated slots.
LONG_CONTEXT = 2

_HISTORY_MASK = (1 << 8 * ORDER) - 1
_NUM_INPUTS = ORDER + 1
_SHORT = slice(LONG_CONTEXT)
_LONG = slice(LONG_CONTEXT, None)
_NUM_SHORT_SLOTS = 2 << 8 * LONG_CONTEXT
# Either sizing rule keeps the hash table's load factor low, so the smaller size is used.
_SLOTS_PER_EVENT, _SLOTS_PER_HISTORY = 32, 512

_NUM_GATES = (2 * _NUM_INPUTS + 1) * 8
_CONFIDENT_COUNT_THRESHOLD = 8
_PSEUDO_COUNT = np.float32(0.2)
_MAX_LOG_ODDS = 12
_NUM_KNOTS = 2 * _MAX_LOG_ODDS + 2
_MIXER_RATE, _MAP_RATE = 0.08, 0.03

_EVENTS_PER_STEP = 128
_EVENTS_PER_BATCH = 1 << 12


class Mixer:
    """Gated mixing weights and an adaptive probability map, stored in a single ``parameters`` vector."""

    def __init__(self, parameters: np.ndarray | None = None):
        initial = np.concatenate(
            [
                np.full(_NUM_INPUTS * _NUM_GATES, 1 / _NUM_INPUTS),
                np.zeros(256 * _NUM_KNOTS),
            ]
        )
        self.parameters = np.array(
            initial if parameters is None else parameters, np.float32
        )
        self._squared_gradients = np.full(len(initial), 1e-3)
        self._rates = np.repeat(
            [_MIXER_RATE, _MAP_RATE], [_NUM_INPUTS * _NUM_GATES, 256 * _NUM_KNOTS]
        )

    def costs(self, events: np.ndarray, counters: np.ndarray) -> np.ndarray:
        """Return the coding cost of each event in bits."""
        costs = np.empty(len(events), np.float32)
        for batch in _iter_slices(len(events), _EVENTS_PER_BATCH):
            costs[batch] = self._code(events[batch], counters)
        return costs

    def learn(
        self, events: np.ndarray, counts: np.ndarray, counters: np.ndarray
    ) -> None:
        """Train on ``events`` in order, where ``counts`` gives their frequencies in ``counters``.

        Uses leave-one-out counts: one occurrence of each event is subtracted before it is predicted.
        """
        for batch in _iter_slices(len(events), _EVENTS_PER_STEP):
            self._code(events[batch], counters, learn_from=counts[batch])

    def _code(
        self,
        events: np.ndarray,
        counters: np.ndarray,
        learn_from: np.ndarray | None = None,
    ) -> np.ndarray:
        slots, nodes, bits = _bit_slots(events, len(counters))
        bit_counts = counters.take(slots, axis=0)
        zeros = bit_counts[..., 0]
        ones = bit_counts[..., 1]
        if learn_from is not None:
            zeros, ones = zeros - (1 - bits), ones - bits
        inputs = np.log((ones + _PSEUDO_COUNT) / (zeros + _PSEUDO_COUNT))
        totals = zeros + ones
        confidence = (totals > 0).sum(axis=0, dtype=np.uint8) + (
            totals >= _CONFIDENT_COUNT_THRESHOLD
        ).sum(axis=0, dtype=np.uint8)
        gates = confidence * 8 + np.arange(8)[:, None]
        weights, corrections = np.split(self.parameters, [_NUM_INPUTS * _NUM_GATES])
        mixed = (
            weights.reshape(_NUM_INPUTS, _NUM_GATES).take(gates, axis=1) * inputs
        ).sum(axis=0)

        upper_weight, knots = np.modf(
            np.clip(mixed, -_MAX_LOG_ODDS, _MAX_LOG_ODDS) + _MAX_LOG_ODDS
        )
        knots = nodes * _NUM_KNOTS + knots.astype(np.int64)
        refined = (
            mixed
            + corrections.take(knots) * (1 - upper_weight)
            + corrections.take(knots + 1) * upper_weight
        )

        if learn_from is not None:
            mixer_errors, map_errors = (
                learn_from * (bits - sigmoid(log_odds)) for log_odds in (mixed, refined)
            )
            weight_grads = [
                _sum_by_index(gates, mixer_errors * order_input, _NUM_GATES)
                for order_input in inputs
            ]
            knot_grads = _sum_by_index(
                [knots, knots + 1],
                map_errors * [1 - upper_weight, upper_weight],
                len(corrections),
            )
            self._step(np.concatenate([*weight_grads, knot_grads]))
        return np.log2(1 + np.exp(np.minimum((1 - 2 * bits) * refined, 80))).sum(
            axis=0, dtype=np.float64
        )

    def _step(self, gradient: np.ndarray) -> None:
        """Apply an AdaGrad update, which keeps the step size bounded regardless of event frequency."""
        self._squared_gradients += gradient**2
        self.parameters += self._rates * gradient / np.sqrt(self._squared_gradients)


def _sum_by_index(
    indices: np.ndarray | list, values: np.ndarray, size: int
) -> np.ndarray:
    return np.bincount(np.ravel(indices), values.ravel(), size)


def count_bits(long_events: pa.Table, short_events: pa.Table) -> np.ndarray:
    """Count the 0 and 1 bits per slot, given (``event``, ``n``) tables for long and short contexts.

    The hash table is sized from ``long_events``, so the collision rate does not grow with the input.
    """
    n_histories = len(np.unique(long_events["event"].to_numpy() & _HISTORY_MASK))
    n_hashed = min(
        _SLOTS_PER_EVENT * len(long_events), _SLOTS_PER_HISTORY * n_histories
    )
    counters = np.zeros((_NUM_SHORT_SLOTS + 256 * (n_hashed // 256 + 1), 2), np.float32)
    for event_counts, orders in ((long_events, _LONG), (short_events, _SHORT)):
        events = event_counts["event"].to_numpy()
        counts = event_counts["n"].to_numpy().astype(np.float32)
        for batch in _iter_slices(len(events), _EVENTS_PER_BATCH):
            slots, _, bits = _bit_slots(events[batch], len(counters))
            indices = 2 * slots[orders] + bits.astype(np.int64)
            np.add.at(
                counters.ravel(),
                indices.ravel(),
                np.broadcast_to(counts[batch], indices.shape).ravel(),
            )
    return counters


def _bit_slots(
    events: np.ndarray, n_slots: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the per-context counter slots, preceding bits and bit value for each of an event's 8 bits."""
    with_sentinel = events >> 8 * ORDER | 256
    nodes = with_sentinel >> np.arange(8, 0, -1)[:, None]
    bits = (with_sentinel >> np.arange(7, -1, -1)[:, None] & 1).astype(np.float32)
    contexts = (events & _HISTORY_MASK | _HISTORY_MASK + 1) >> 8 * np.arange(
        ORDER, -1, -1
    )[:, None]
    # Two rounds of multiplicative hashing with the golden ratio (Fibonacci hashing).
    hashed = contexts[_LONG].view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    hashed = ((hashed ^ hashed >> 32) * np.uint64(0x9E3779B97F4A7C15) >> 32).view(
        np.int64
    )
    base_slots = np.vstack(
        [
            contexts[_SHORT] << 8,
            _NUM_SHORT_SLOTS + (hashed * (n_slots - _NUM_SHORT_SLOTS) >> 32),
        ]
    )
    return base_slots[:, None] ^ nodes, nodes, bits


def _iter_slices(size: int, step: int) -> Iterator[slice]:
    return (slice(start, start + step) for start in range(0, size, step))
