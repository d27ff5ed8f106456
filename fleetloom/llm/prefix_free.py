"""Prefix-free parsing and the suffix sorting built on it.

A *trigger* is a fixed-width string selected by its rolling hashes, regardless of position. A
*phrase* runs from one trigger to the end of the next. No phrase suffix that ends in a trigger is a
proper prefix of another, so text suffixes are ordered by the rank of their phrase suffix in the
dictionary, and then by the rank of the parse suffix that begins at that trigger (Boucher et al.,
"Prefix-free parsing for building big BWTs", 2019).

Standard triggers, whose hash is zero modulo some number, leave unbounded gaps. Here a string is a
trigger if its minimum rolling hash is its first or its last. This also depends only on the string
itself, and it guarantees a complete trigger in every window of the target length.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from fleetloom.llm.batches import flatten_bytes, concat_ranges

_GRAM_BYTES = 8
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Triggers(NamedTuple):
    """Trigger occurrences. Each is the first trigger of the windows from ``first`` to ``last``."""

    text: np.ndarray
    at: np.ndarray
    first: np.ndarray
    last: np.ndarray
    fingerprint: np.ndarray


@dataclass(frozen=True)
class TriggerParser:
    """Finds triggers for windows of ``window`` bytes."""

    window: int

    def __post_init__(self) -> None:
        if self.window < _GRAM_BYTES + 2:
            raise ValueError(f"Repeats must be at least {_GRAM_BYTES + 2} bytes long.")

    @property
    def longest_step(self) -> int:
        """Maximum distance between consecutive triggers."""
        return (self.window - _GRAM_BYTES) // 2

    @property
    def width(self) -> int:
        """Trigger width in bytes."""
        return self.longest_step + _GRAM_BYTES

    def triggers(self, data: np.ndarray, offsets: np.ndarray) -> Triggers:
        """Find the triggers in concatenated texts, assigning each window to exactly one trigger."""
        if len(data) < self.window:
            return Triggers(*(np.zeros(0, np.int64) for _ in Triggers._fields))
        max_step = self.longest_step
        rolling_hashes = (
            np.ndarray(len(data) - _GRAM_BYTES + 1, "<u8", data, strides=(1,))
            * _HASH_MULTIPLIER
        )
        rolling_hashes ^= rolling_hashes >> np.uint64(29)
        rolling_hashes *= _HASH_MULTIPLIER
        hashes = (rolling_hashes >> np.uint64(32)).astype(np.uint32)
        minima, span = hashes, 1
        while span <= max_step:
            shift = min(span, max_step + 1 - span)
            minima = np.minimum(minima[:-shift], minima[shift:])
            span = span + shift
        positions = np.flatnonzero(
            (minima == hashes[:-max_step]) | (minima == hashes[max_step:])
        )

        text_ids = np.searchsorted(offsets, positions, side="right") - 1
        first = np.maximum(np.append(0, positions[:-1] + 1), offsets[text_ids])
        last = np.minimum(positions, offsets[text_ids + 1] - self.window)
        prefix_sums = np.cumsum(rolling_hashes)
        fingerprints = (
            prefix_sums[positions + max_step]
            - prefix_sums[positions]
            + rolling_hashes[positions]
        ).view(np.int64)
        return Triggers(
            *(
                column[first <= last]
                for column in (text_ids, positions, first, last, fingerprints)
            )
        )


class SuffixOrder(NamedTuple):
    """Sorted suffixes: their ``context``, ``start`` offset in it and longest common prefix (LCP).

    ``shared`` is the LCP length with the previous suffix if both have the same phrase suffix, and
    0 otherwise. Like the sort order, it is exact up to the window length.
    """

    context: np.ndarray
    start: np.ndarray
    shared: np.ndarray


def sort_suffixes(
    parser: TriggerParser, contexts: pa.Array, trigger_offsets: np.ndarray
) -> SuffixOrder:
    """Sort the suffixes that start a window in the given contexts.

    A context is the text spanned by all windows that share the same first trigger occurrence.
    """
    data, offsets = flatten_bytes(contexts)
    starts, lengths = offsets[:-1], np.diff(offsets)

    # Dictionary: deduplicate the phrases and rank their suffixes that contain the whole trigger.
    phrases = _to_padded_matrix(
        data, starts, trigger_offsets + parser.width, 2 * parser.window
    )
    _, unique_indices, phrase_ids = np.unique(
        _dense_ranks(phrases) * parser.window + trigger_offsets,
        return_index=True,
        return_inverse=True,
    )
    suffix_counts = trigger_offsets[unique_indices] + 1
    offsets_in_phrase = concat_ranges(np.zeros_like(suffix_counts), suffix_counts)
    suffix_view = sliding_window_view(phrases, parser.window, axis=1)
    phrase_suffixes = suffix_view[
        np.repeat(unique_indices, suffix_counts), offsets_in_phrase
    ]
    dictionary_rank = _dense_ranks(phrase_suffixes)
    first_suffix = np.cumsum(suffix_counts) - suffix_counts

    # Parse: rank the suffixes starting at each trigger and compute the LCP of adjacent ranks.
    parse_suffixes = _to_padded_matrix(
        data, starts + trigger_offsets, lengths - trigger_offsets, parser.window
    )
    parse_rank = _dense_ranks(parse_suffixes)
    sorted_suffixes = parse_suffixes[np.unique(parse_rank, return_index=True)[1]]
    parse_lcp = (sorted_suffixes[1:] != sorted_suffixes[:-1]).argmax(axis=1)

    # Corpus: sort by phrase suffix rank, breaking ties by parse suffix rank.
    window_counts = lengths - parser.window + 1
    context_ids = np.repeat(np.arange(len(contexts)), window_counts)
    suffix_starts = concat_ranges(np.zeros_like(window_counts), window_counts)
    primary_rank = dictionary_rank[
        first_suffix[phrase_ids[context_ids]] + suffix_starts
    ]
    order = np.argsort(primary_rank * len(contexts) + parse_rank[context_ids])
    context_ids = context_ids[order]
    suffix_starts = suffix_starts[order]
    primary_rank = primary_rank[order]
    ties = np.flatnonzero(primary_rank[1:] == primary_rank[:-1]) + 1
    lcp_from_trigger = _range_minima(
        parse_lcp, parse_rank[context_ids[ties - 1]], parse_rank[context_ids[ties]]
    )
    lcp = np.zeros(len(order), np.int64)
    lcp[ties] = np.minimum(
        trigger_offsets[context_ids[ties]] - suffix_starts[ties] + lcp_from_trigger,
        parser.window,
    )
    return SuffixOrder(context_ids, suffix_starts, lcp)


def _to_padded_matrix(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int
) -> np.ndarray:
    """Return slices of ``data`` as the rows of a zero-padded matrix."""
    rows = sliding_window_view(np.pad(data, (0, width)), width)[starts]
    rows[np.arange(width) >= lengths[:, None]] = 0
    return rows


def _dense_ranks(rows: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each row of a byte matrix."""
    buffers = [None, pa.py_buffer(np.ascontiguousarray(rows))]
    strings = pa.Array.from_buffers(pa.binary(rows.shape[1]), len(rows), buffers)
    return pc.rank(strings, tiebreaker="dense").to_numpy().astype(np.int64) - 1


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute the minimum of each half-open range by doubling. Empty ranges yield the int32 max."""
    minima = np.full(len(starts), np.iinfo(np.int32).max, np.int64)
    width = 1
    while len(active := np.flatnonzero(ends - starts >= width)):
        minima[active] = np.minimum(
            values[starts[active]], values[ends[active] - width]
        )
        values = np.minimum(values[:-width], values[width:])
        width = 2 * width
    return minima
