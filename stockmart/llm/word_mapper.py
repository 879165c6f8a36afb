"""Applies a function to each pre-tokenized BPE word, caching the results for common words."""

import functools
import re
import string
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from tokenizers.pre_tokenizers import ByteLevel

from stockmart.llm.tasks import chunked

# The cache uses 34 MB: each slot holds a key of up to 24 bytes and up to 10 values.
_SLOT_BITS, _KEY_BYTES, _NUMBERS = 19, 24, 10
_BYTES_AT_ONCE, _RUNS_AT_ONCE = 1 << 17, 1 << 15
_HASH_MULTIPLIERS = np.random.PCG64(0).random_raw(_KEY_BYTES // 8) | np.uint64(1)
# Padding masks, indexed by key length. The byte 0xFF never occurs in UTF-8.
_PADDING = np.triu(np.full((_KEY_BYTES + 1, _KEY_BYTES), 0xFF, np.uint8)).view(
    np.uint64
)

_BYTES = np.arange(256)
_IS_SPACE = np.isin(_BYTES, list(string.whitespace.encode()))
_IS_LETTER = np.isin(_BYTES, list(string.ascii_letters.encode()))
# Words never span a transition from non-whitespace to whitespace, or from letter to non-letter.
_WORD_END_FLAGS = (((_BYTES < 0x80) & ~_IS_SPACE) + 2 * _IS_LETTER).astype(np.uint8)
_WORD_START_FLAGS = (_IS_SPACE + 2 * ((_BYTES < 0x80) & ~_IS_LETTER)).astype(np.uint8)


class WordMapper:
    """Maps each word of a text to a list of integers and concatenates the results in order.

    ``map_word`` takes a word in the vocabulary's byte alphabet, and ``special_tokens`` maps each
    special token to its value. Texts are first split into byte runs at guaranteed word boundaries.
    Runs are looked up in a fixed-size cache, and only cache misses are pre-tokenized and mapped.
    """

    def __init__(
        self, map_word: Callable[[str], list[int]], special_tokens: dict[str, int]
    ):
        self._of_word = map_word
        self._split = ByteLevel(add_prefix_space=False).pre_tokenize_str
        self._special = {
            token.encode(): value for token, value in special_tokens.items()
        }
        longest_first = map(re.escape, sorted(self._special, key=len, reverse=True))
        self._special_pattern = re.compile(
            b"(%b)" % (b"|".join(longest_first) or b"(?!)")
        )
        self._keys = np.tile(_PADDING[0], (1 << _SLOT_BITS, 1))
        self._numbers = np.zeros((1 << _SLOT_BITS, _NUMBERS), np.uint32)
        self._counts = np.zeros(1 << _SLOT_BITS, np.uint8)

    def __call__[T](
        self, rows: Iterable[tuple[T, bytes]]
    ) -> Iterator[tuple[T, bytes, np.ndarray]]:
        """Yield each row's id, UTF-8 text and mapped values."""
        for batch in chunked(rows, lambda row: len(row[1]) + 16, _BYTES_AT_ONCE):
            ids, texts = zip(*batch)
            sanitized = [text.decode(errors="replace").encode() for text in texts]
            yield from zip(ids, texts, self._of_texts(sanitized))

    def _of_texts(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        data = b"".join(texts)
        text_offsets = np.cumsum([0, *map(len, texts)])
        buffer = np.frombuffer(data + bytes(_KEY_BYTES), np.uint8)
        is_boundary = _safe_word_boundaries(buffer)[: len(data) + 1]
        for start, end in pairwise(text_offsets.tolist()):
            for match in self._special_pattern.finditer(data, start, end):
                is_boundary[match.start() + 1 : match.end()] = False
        is_boundary[text_offsets] = True

        boundaries = np.flatnonzero(is_boundary)
        windows = sliding_window_view(buffer, _KEY_BYTES)
        batch_results = [
            self._of_runs(
                data, windows, boundaries[batch_start : batch_start + _RUNS_AT_ONCE + 1]
            )
            for batch_start in range(0, len(boundaries), _RUNS_AT_ONCE)
        ]
        values, counts = map(np.concatenate, zip(*batch_results))
        value_offsets = np.append(0, np.cumsum(counts))[
            boundaries.searchsorted(text_offsets)
        ]
        return [values[start:end] for start, end in pairwise(value_offsets.tolist())]

    def _of_runs(
        self, data: bytes, windows: np.ndarray, boundaries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map the runs between ``boundaries``, returning their values and the count per run."""
        lengths = np.diff(boundaries)
        keys = windows[boundaries[:-1]].view(np.uint64) | _PADDING.take(
            lengths, axis=0, mode="clip"
        )
        slots = ((keys ^ keys >> 29) @ _HASH_MULTIPLIERS >> 64 - _SLOT_BITS).astype(
            np.intp
        )
        key_diff = functools.reduce(
            np.bitwise_or, (self._keys.take(slots, axis=0) ^ keys).T
        )
        misses = np.flatnonzero((key_diff != 0) | (lengths > _KEY_BYTES))
        counts = self._counts[slots].astype(np.intp)
        counts[misses] = 0
        cached_values = self._numbers.take(slots, axis=0)[
            np.arange(_NUMBERS) < counts[:, None]
        ]

        map_run = functools.cache(self._of_run)
        spans = zip(boundaries[misses].tolist(), boundaries[misses + 1].tolist())
        mapped = [map_run(data[start:end]) for start, end in spans]
        sizes = np.fromiter(map(len, mapped), np.intp)
        new_values = np.fromiter(chain.from_iterable(mapped), np.uint32)
        values = np.insert(
            cached_values, np.repeat(np.cumsum(counts)[misses], sizes), new_values
        )
        counts[misses] = sizes

        cacheable = np.flatnonzero(
            (lengths[misses] <= _KEY_BYTES) & (sizes <= _NUMBERS)
        )
        target_slots, first_indexes = np.unique(
            slots[misses[cacheable]], return_index=True
        )
        inserts = cacheable[first_indexes]
        value_indexes = (np.cumsum(sizes) - sizes)[inserts, None] + np.arange(_NUMBERS)
        self._keys[target_slots], self._counts[target_slots] = (
            keys[misses[inserts]],
            sizes[inserts],
        )
        self._numbers[target_slots] = new_values.take(value_indexes, mode="clip")
        return values, counts

    def _of_run(self, run: bytes) -> list[int]:
        values = []
        for index, part in enumerate(self._special_pattern.split(run)):
            if index % 2:
                values.append(self._special[part])
            else:
                for word, _ in self._split(part.decode()):
                    values += self._of_word(word)
        return values


def _safe_word_boundaries(buffer: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that follow a word boundary regardless of surrounding context."""
    end_flags = _WORD_END_FLAGS.take(buffer)
    # Two-byte characters from U+00C0 upward are never whitespace.
    end_flags[1:] |= (buffer[:-1] >= 0xC3) & (buffer[:-1] <= 0xDF)
    return np.append(True, end_flags[:-1] & _WORD_START_FLAGS.take(buffer[1:]) != 0)
