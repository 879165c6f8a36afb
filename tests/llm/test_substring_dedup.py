import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stockmart.llm import queries
from stockmart.llm.anchors import split_into_segments
from stockmart.llm.collection_bwt import longest_repeats
from stockmart.llm.substring_dedup import (
    find_repeats,
    remove_repeats,
    find_repeated_runs,
)
from tests.llm.samples import (
    to_multiset,
    documents,
    make_edge_case_documents,
    generate_text,
)


def brute_force_dedup(rows, window):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        hash(t[pos : pos + window]) for t in texts for pos in range(len(t) - window + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        mask = bytearray(len(text))
        for pos in range(len(text) - window + 1):
            if window_counts[hash(text[pos : pos + window])] > 1:
                mask[pos : pos + window] = b"x" * window
        spans = tuple(match.span() for match in re.finditer(b"x+", mask))
        yield doc_id, len(text), spans, bytes(
            b for b, is_duplicate in zip(text, mask) if not is_duplicate
        )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(b"\x00a\xff"), max_size=12).map(bytes), min_size=1
    )
)
def test_longest_common_prefixes_match_brute_force(strings):
    suffixes = {
        (n, pos): s[pos:] for n, s in enumerate(strings) for pos in range(len(s))
    }
    repeats = longest_repeats(strings)
    for location, suffix in suffixes.items():
        other_suffixes = (
            other
            for other_location, other in suffixes.items()
            if other_location != location
        )
        prefix_lengths = (
            len(os.path.commonprefix([suffix, other])) for other in other_suffixes
        )
        assert repeats[location] == max(prefix_lengths, default=0)


def test_disk_backed_passes_clean_up_temp_files(tmp_path):
    repeats = longest_repeats([b"banana", b"nab"], str(tmp_path))
    assert repeats.tolist() == [[1, 3, 2, 3, 2, 1], [2, 1, 1, 0, 0, 0]]
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize("alphabet", [b"ab", b"abcdefgh", b"\x00\x01a", b"\x00\xc0a"])
@pytest.mark.parametrize("window, anchor_length", [(12, 6), (9, 2), (8, 7), (4, 4)])
def test_abbreviating_segments_preserves_repeat_positions(
    alphabet, window, anchor_length
):
    rng = random.Random(1)
    for _ in range(20):
        source, groups = rng.choices(alphabet, k=60), defaultdict(set)
        for _ in range(5):
            source[rng.randrange(60)] = rng.choice(alphabet)
            for segments in split_into_segments(bytes(source), window, anchor_length):
                for anchor, start, size in zip(
                    segments.anchor, segments.start, segments.size
                ):
                    groups[anchor].add(bytes(source[start : start + size]))
        collection = [sorted(group) for group in groups.values()]
        windows = {
            (index, pos): data[pos : pos + window]
            for index, data in enumerate(data for group in collection for data in group)
            for pos in range(len(data) - window + 1)
        }
        window_counts = Counter(windows.values())
        runs = find_repeated_runs(collection, window, anchor_length)
        actual = {
            (index, pos)
            for index, start, end in runs
            for pos in range(start, end - window + 1)
        }
        assert actual == {
            location
            for location, content in windows.items()
            if window_counts[content] > 1
        }


@pytest.mark.parametrize("window, max_group", [(400, 1024), (40, 3)])
def test_spans_match_brute_force_with_skewed_anchors(spark, window, max_group):
    rng = random.Random(1)
    source = generate_text(0, window)
    rows = make_edge_case_documents()
    for doc_id in range(60):
        start = rng.randrange(window * 3)
        excerpt = source[start : start + rng.randrange(window - 10, window * 2)]
        rows.append(
            (
                doc_id,
                f"{generate_text(doc_id + 1, 9)}{excerpt}{generate_text(doc_id + 100, doc_id % 3)}",
            )
        )
    rows += [
        (70, "a" * window),
        (71, "b" * (window + 1)),
        (72, "x" + "cde" * window * 2 + "y"),
    ]
    rows += [
        (73, generate_text(200, window) * 2),
        (74, "z" * (window - 1)),
        (75, "z" * (window - 1)),
    ]

    result_rows = find_repeats(
        documents(spark, rows), window, max_group=max_group
    ).collect()
    actual = [
        (r.doc_id, r.n_bytes, tuple(map(tuple, r.spans)), r.kept) for r in result_rows
    ]
    assert to_multiset(actual) == to_multiset(brute_force_dedup(rows, window))


def test_repeated_passages_report_matches_brute_force(spark, data_root):
    input_dir = str(data_root / "sf0.001")
    rows = queries.read_table(spark, input_dir, "documents")["doc_id", "text"].collect()
    assert to_multiset(queries.repeated_passages(spark, input_dir)) == to_multiset(
        (
            doc_id,
            size,
            size - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, size, spans, deduped in brute_force_dedup(rows, 400)
    )


def test_remove_repeats_respects_utf8_boundaries_and_drops_only_emptied_rows(spark):
    passage = generate_text(1, 20)
    # The characters before the passage share their last UTF-8 byte; those after it share their first.
    rows = [
        (1, f"aé{passage}ñb"),
        (2, f"cĩ{passage}üd"),
        (3, passage),
        (4, None),
        (None, ""),
    ]
    docs_df = documents(spark, rows)
    cleaned_df = remove_repeats(docs_df, min_bytes=50)
    assert cleaned_df.columns == docs_df.columns
    assert to_multiset(cleaned_df["doc_id", "text"]) == to_multiset(
        [(1, "aéñb"), (2, "cĩüd"), *rows[3:]]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_repeats(documents(spark, [])).collect() == []
