import struct
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stockmart.llm import queries
from stockmart.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    pack,
    plan_packs,
)
from tests.llm.samples import (
    to_multiset,
    documents,
    make_edge_case_documents,
    generate_text,
    table,
)


def as_bytes(token_ids):
    return struct.pack(f"<{len(token_ids)}I", *token_ids)


def get_sequence_lengths(placements) -> list[int]:
    """Return each sequence's length from its pieces' (sequence id, offset, length) placements."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    return list(sequence_lengths.values())


def get_planned_placements(histogram, capacity):
    return [
        (
            step.first_sequence + slot // step.per_sequence,
            step.first_offset + slot % step.per_sequence * step.length,
            step.length,
        )
        for step in plan_packs(histogram, capacity)
        for slot in range(step.pieces)
    ]


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 32), st.integers(1, 40)))
def test_plan_places_each_piece_once_within_capacity(histogram):
    placements = get_planned_placements(histogram, 32)
    assert Counter(length for *_, length in placements) == histogram
    assert all(
        sequence_length <= 32 for sequence_length in get_sequence_lengths(placements)
    )


def test_plan_fills_shortest_pack_first_and_groups_equal_lengths():
    assert get_planned_placements({7: 1, 5: 1, 2: 1}, 10) == [
        (0, 0, 7),
        (1, 0, 5),
        (1, 5, 2),
    ]
    assert get_sequence_lengths(get_planned_placements({3: 7}, 10)) == [9, 9, 3]
    assert len(list(plan_packs({1024: 10**12, 3: 10**12}, 1024))) <= 3
    with pytest.raises(ValueError):
        get_planned_placements({11: 1}, 10)


def test_packs_each_token_once_including_edge_case_documents(spark, encode):
    rows = [
        (n, generate_text(n, n * 3) + "<|endoftext|>  x\n\n") for n in range(200)
    ] + make_edge_case_documents()
    pieces = queries.packing_manifest(documents(spark, rows)).collect()
    expected = [
        (doc_id, start, len(piece), zlib.crc32(as_bytes(piece)), len(token_ids))
        for doc_id, token_ids in [(doc_id, encode(text) + [0]) for doc_id, text in rows]
        for start, piece in [
            (offset, token_ids[offset : offset + 1024])
            for offset in range(0, len(token_ids), 1024)
        ]
    ]
    assert to_multiset(piece[:5] for piece in pieces) == to_multiset(expected)
    sequence_lengths = get_sequence_lengths(
        (piece.sequence_id, piece.offset, piece.length) for piece in pieces
    )
    assert max(sequence_lengths) <= 1024 and sum(sequence_lengths) > 0.97 * 1024 * len(
        sequence_lengths
    )


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(spark):
    pieces = [
        (n, 0, length, as_bytes([n] * length)) for n, length in [(1, 5), (2, 7), (3, 4)]
    ]
    schema = "doc_id bigint, start bigint, length bigint, ids binary"
    sequences = assemble_sequences(pack(table(spark, pieces, schema), 8), 8, pad_id=9)
    assert dict(sequences["sequence_id", "ids"].collect()) == {
        0: as_bytes([2] * 7 + [9]),
        1: as_bytes([1] * 5 + [9] * 3),
        2: as_bytes([3] * 4),
    }
    (sequence,) = assemble_sequences(
        pack(table(spark, pieces, schema), 16), 16
    ).collect()
    assert (sequence.ids, sequence.lengths) == (
        as_bytes([2] * 7 + [1] * 5 + [3] * 4),
        [7, 5, 4],
    )


def test_empty_table_returns_no_sequences(spark):
    assert (
        assemble_sequences(pack(split_into_pieces(documents(spark, [])))).collect()
        == []
    )
