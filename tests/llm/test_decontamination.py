import re

import pytest

from stockmart.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    remove_contaminated_spans,
)
from tests.llm.samples import (
    to_multiset,
    documents,
    make_edge_case_documents,
    generate_text,
    table,
)
from tests.support import get_executed_plan

QUESTION = generate_text(1, 30).split()
ITEMS = [
    *[(10, " ".join(QUESTION))] * 2,
    (9, " ".join(QUESTION[5:17])),
    (3, "Short, é-item!"),
    (None, "nameless"),
    (4, None),
    (5, "?!"),
]
ROWS = [
    (1, f"Intro: {'_'.join(QUESTION[3:20])}. Outro"),
    (2, " ".join(QUESTION[:9])),
    (3, "(short É item) but SHORT é item"),
    (4, "short é"),
    *[(None, "a nameless one")] * 2,
    (6, f"{generate_text(2, 20_000)} {' '.join(QUESTION[-10:])}"),
    *make_edge_case_documents(),
]


def words(text):
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def brute_force_contamination(doc_id, text):
    doc_words = words(text)
    hit_positions = set()
    matched_item_ids = set()
    for item_id, item_words in [
        (item_id, words(item_text)) for item_id, item_text in ITEMS if words(item_text)
    ]:
        ngram_size = min(len(item_words), 10)
        ngrams = [
            item_words[start : start + ngram_size]
            for start in range(len(item_words) - ngram_size + 1)
        ]
        for start in range(len(doc_words)):
            if doc_words[start : start + ngram_size] in ngrams:
                hit_positions.update(range(start, start + ngram_size))
                matched_item_ids.add(item_id)
    return (
        doc_id,
        len(doc_words),
        tuple(sorted(hit_positions)),
        tuple(sorted(matched_item_ids - {None})),
    )


@pytest.fixture
def benchmark(spark):
    return table(spark, ITEMS, "item_id bigint, text string")


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_contamination_matches_brute_force_with_and_without_broadcast(
    spark, benchmark, broadcast_bytes
):
    result = find_contamination(
        documents(spark, ROWS), benchmark, broadcast_bytes=broadcast_bytes
    )
    actual = [
        (r.doc_id, r.n_words, tuple(r.hit_words), tuple(r.items))
        for r in result.collect()
    ]
    assert to_multiset(actual) == to_multiset(
        brute_force_contamination(*row) for row in ROWS
    )
    assert not re.search("Python|Pandas|Arrow", get_executed_plan(result))


def test_removes_contaminated_documents_or_spans(spark, benchmark):
    docs = documents(spark, ROWS)
    clean_rows = [ROWS[1], ROWS[3], *make_edge_case_documents()]
    filtered_df = drop_contaminated(docs, benchmark)
    trimmed_df = remove_contaminated_spans(docs, benchmark)
    assert filtered_df.columns == trimmed_df.columns == docs.columns
    assert to_multiset(filtered_df["doc_id", "text"]) == to_multiset(clean_rows)
    trimmed_rows = [
        (1, "Intro: Outro"),
        (3, "(short É item) but "),
        (6, generate_text(2, 20_000) + " "),
    ]
    assert to_multiset(trimmed_df["doc_id", "text"]) == to_multiset(
        [*clean_rows, *trimmed_rows, *[(None, "a one")] * 2]
    )


def test_empty_tables(spark, benchmark):
    assert find_contamination(documents(spark, []), benchmark).collect() == []
    assert drop_contaminated(documents(spark, ROWS), benchmark.limit(0)).count() == len(
        ROWS
    )
