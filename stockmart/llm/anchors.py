"""Splits texts into segments so that identical byte windows always get the same anchor.

A window's anchor is its minimizer: the minimum hash of its ``anchor_length``-byte substrings, which
depends only on the window. A segment is a run of consecutive windows with the same anchor.
"""

from collections.abc import Callable, Iterator, Sequence
from os.path import commonprefix
from typing import NamedTuple

import numpy as np
from xxhash import xxh3_128_digest

_WINDOWS_PER_BATCH = 1 << 16
_BYTE_HASHES = np.random.PCG64(0).random_raw(256)
_MULTIPLIER = 0x9E3779B97F4A7C15


class Segments(NamedTuple):
    """Per-segment arrays. Only ``periodic`` segments (recurring anchor) can repeat a window."""

    anchor: np.ndarray
    start: np.ndarray
    size: np.ndarray
    periodic: np.ndarray
    digest: list[bytes]


def split_into_segments(
    data: bytes, window: int, anchor_length: int
) -> Iterator[Segments]:
    """Yield segments shorter than ``2 * window`` that cover each window of ``data`` exactly once."""
    hashes_per_window = window - anchor_length + 1
    for offset in range(0, len(data) - window + 1, _WINDOWS_PER_BATCH):
        block = data[offset : offset + _WINDOWS_PER_BATCH + window - 1]
        hashes = _substring_hashes(block, anchor_length)
        anchors = _sliding_reduce(
            hashes, hashes_per_window, lambda left, right, _: np.minimum(left, right)
        )

        anchor_changes = anchors[1:] != anchors[:-1]
        starts = np.concatenate(([0], np.flatnonzero(anchor_changes) + 1))
        periodic = np.zeros(len(starts), bool)
        anchor_recurs = (
            hashes[: len(anchor_changes)] == anchors[:-1]
        ) & ~anchor_changes
        if anchor_recurs.any():
            runs = zip(starts, [*starts[1:], len(anchors)])
            starts = np.concatenate(
                [np.arange(start, end, hashes_per_window) for start, end in runs]
            )
            periodic = np.logical_or.reduceat(np.append(anchor_recurs, False), starts)

        ends = np.concatenate((starts[1:], [len(anchors)])) + window - 1
        digests = [
            xxh3_128_digest(block[a:b]) for a, b in zip(starts.tolist(), ends.tolist())
        ]
        segment_anchors = anchors[starts].view(np.int64)
        yield Segments(
            segment_anchors, starts + offset, ends - starts, periodic, digests
        )


def compact_segments(
    segments: Sequence[bytes], window: int, anchor_length: int, marker: bytes
) -> tuple[Sequence[bytes], int]:
    """Replace the middle bytes shared by all windows of one anchor's segments with ``marker``.

    Returns the segments and their window length. Equal windows have the anchor at the same offset,
    so they stay equal. Distinct windows stay distinct if the marker's first byte occurs nowhere
    else. Segments are returned unchanged unless each has its first anchor inside all its windows.
    """
    anchor_start = int(_substring_hashes(segments[0][:window], anchor_length).argmin())
    anchor = segments[0][anchor_start : anchor_start + anchor_length]
    anchored = [(data, data.find(anchor)) for data in segments]
    if not all(
        len(data) - window <= pos <= window - anchor_length for data, pos in anchored
    ):
        return segments, window
    left_len = len(
        commonprefix([data[len(data) - window : pos][::-1] for data, pos in anchored])
    )
    right_len = len(commonprefix([data[pos:window] for data, pos in anchored]))
    compacted = [
        data[: pos - left_len] + marker + data[pos + right_len :]
        for data, pos in anchored
    ]
    return compacted, window - left_len - right_len + len(marker)


def _substring_hashes(data: bytes, length: int) -> np.ndarray:
    return _sliding_reduce(
        _BYTE_HASHES.take(np.frombuffer(data, np.uint8)), length, _combine_hashes
    )


def _combine_hashes(left: np.ndarray, right: np.ndarray, distance: int) -> np.ndarray:
    combined = left * np.uint64(pow(_MULTIPLIER, distance, 1 << 64))
    combined += right
    return combined


def _sliding_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the width covered at each step."""
    covered = 1
    while covered < width:
        distance = min(covered, width - covered)
        values = combine(values[:-distance], values[distance:], distance)
        covered += distance
    return values
