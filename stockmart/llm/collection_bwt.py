"""Builds a string collection's Burrows-Wheeler transform (BWT) and LCP array column by column.

Each pass takes one more symbol of every string, from the last column to the first, and inserts
the suffixes that start there. It reads the previous pass's file sequentially and writes the
next (following Bauer, Cox, Rosone and Sciortino, 2012).
"""

import io
import tempfile
from collections.abc import Sequence
from typing import BinaryIO

import numpy as np


def longest_repeats(
    strings: Sequence[bytes], temp_dir: str | None = None
) -> np.ndarray:
    """Return, for each string and position, the length of the longest match starting elsewhere.

    Matches never extend past the end of a string. Passes write to anonymous temporary files in
    ``temp_dir``, or to in-memory buffers if it is not given.
    """
    columns, sentinel = _to_symbol_columns(strings)
    with _open_temp_file(temp_dir) as source, _open_temp_file(temp_dir) as target:
        bwt, lcp = _build_bwt_lcp(columns, sentinel, source, target)

    # Following the LF mapping walks each string backwards, visiting its suffixes in turn.
    max_lcp = np.maximum(lcp[:-1], lcp[1:])
    lf_mapping = np.empty(len(bwt), np.intp)
    lf_mapping[bwt.argsort(kind="stable")] = np.arange(len(bwt)) + len(strings)
    rows = np.arange(len(strings))
    repeat_lengths = np.empty(columns.shape, lcp.dtype)
    for column in reversed(range(len(columns))):
        rows = np.where(columns[column] == sentinel, rows, lf_mapping[rows])
        repeat_lengths[column] = max_lcp[rows]
    return repeat_lengths.T


def _open_temp_file(temp_dir: str | None) -> BinaryIO:
    return tempfile.TemporaryFile(dir=temp_dir) if temp_dir else io.BytesIO()


def _to_symbol_columns(strings: Sequence[bytes]) -> tuple[np.ndarray, int]:
    """Return the symbols indexed by (column, string) and the padding sentinel (max symbol + 1)."""
    symbols = np.frombuffer(b"".join(strings), np.uint8)
    sentinel = int(symbols.max(initial=0)) + 1
    lengths = np.array([len(string) for string in strings])
    padded = np.full(
        (len(strings), lengths.max()), sentinel, np.min_scalar_type(sentinel)
    )
    padded[np.arange(lengths.max()) < lengths[:, None]] = symbols
    return np.ascontiguousarray(padded.T), sentinel


def _build_bwt_lcp(
    columns: np.ndarray, sentinel: int, source: BinaryIO, target: BinaryIO
) -> tuple[np.ndarray, np.ndarray]:
    """Build the BWT and the longest common prefix (LCP) of each suffix with its sort predecessor.

    Empty suffixes sort first. The LCP array has a trailing zero.
    """
    width, num_strings = columns.shape
    dtypes = columns.dtype, np.min_scalar_type(width + 1)
    last_inserted = np.arange(num_strings)
    size = num_strings
    _write(
        source,
        np.full(num_strings, sentinel, dtypes[0]),
        np.zeros(num_strings + 1, dtypes[1]),
    )
    for symbols in columns[::-1]:
        bwt, lcp = _read(source, size, *dtypes)
        bwt[last_inserted] = symbols
        active_strings = np.flatnonzero(symbols != sentinel)
        active_strings = active_strings[np.argsort(-last_inserted[active_strings])]
        ranks, pred_lcp, succ_lcp = _extend_suffixes(
            bwt, lcp, last_inserted[active_strings]
        )
        rows = last_inserted[active_strings] = ranks + num_strings

        size += len(rows)
        is_existing = np.ones(size + 1, bool)
        is_existing[rows] = False
        next_bwt = np.full(size, sentinel, dtypes[0])
        next_lcp = np.empty(size + 1, dtypes[1])
        next_bwt[is_existing[:-1]] = bwt
        next_lcp[is_existing] = lcp
        next_lcp[rows + 1] = succ_lcp
        next_lcp[rows] = pred_lcp
        _write(target, next_bwt, next_lcp)
        source, target = target, source
    return _read(source, size, *dtypes)


def _extend_suffixes(
    bwt: np.ndarray, lcp: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rank the suffixes at ``rows`` (in descending order) after prepending their BWT symbols.

    Their new neighbours come from the nearest rows with the same symbol, so each new LCP is one
    plus the minimum LCP in between. Returns the ranks, predecessor LCPs and successor LCPs.
    """
    symbol_order = bwt.argsort(kind="stable")
    row_mask = np.zeros(len(bwt), bool)
    row_mask[rows] = True
    ranks = np.flatnonzero(row_mask.take(symbol_order, mode="wrap"))
    ranks = ranks[np.argsort(-symbol_order[ranks])]

    symbols = bwt[rows]
    pred = symbol_order.take(ranks - 1, mode="clip")
    succ = symbol_order.take(ranks + 1, mode="clip")
    has_pred = (pred < rows) & (bwt[pred] == symbols)
    has_succ = (succ > rows) & (bwt[succ] == symbols)
    bounds = [np.where(has_pred, pred, rows), rows, np.where(has_succ, succ, rows)]
    extended_lcp = np.minimum.reduceat(lcp, np.stack(bounds, axis=1).ravel() + 1) + 1
    return ranks, extended_lcp[0::3] * has_pred, extended_lcp[1::3] * has_succ


def _write(file: BinaryIO, bwt: np.ndarray, lcp: np.ndarray) -> None:
    file.seek(0)
    file.write(bwt)
    file.write(lcp)


def _read(
    file: BinaryIO, size: int, symbol_dtype: np.dtype, lcp_dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    bwt = np.empty(size, symbol_dtype)
    lcp = np.empty(size + 1, lcp_dtype)
    file.seek(0)
    file.readinto(bwt)
    file.readinto(lcp)
    return bwt, lcp
