"""Toxicity scoring tests. The "insults" are made-up nonsense words."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stockmart.llm import queries
from stockmart.llm.scoring_segments import maximal_segments
from stockmart.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.samples import (
    to_multiset,
    documents,
    make_edge_case_documents,
    generate_text,
    table,
)

INSULTS = ["grobnik", "snarf", "zlorp"]
REPEATED_TEXT = "a harmless word next to snarf and zlorp"
LABELS_SCHEMA = "doc_id bigint, toxic int"


def find_max_scoring_segments(scores, offset=0):
    """Find the highest-scoring segment (shortest on ties), then recurse to its left and right."""
    spans = [(a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
    a, b = max(
        spans, key=lambda s: (sum(scores[s[0] : s[1]]), s[0] - s[1]), default=(0, 0)
    )
    if sum(scores[a:b]) <= 0:
        return []
    best = (offset + a, offset + b, sum(scores[a:b]))
    return [
        *find_max_scoring_segments(scores[:a], offset),
        best,
        *find_max_scoring_segments(scores[b:], offset + b),
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.sampled_from([-2, -2, -2, -2, 1, 3, 4, 7]), max_size=30))
def test_maximal_segments_match_brute_force(scores):
    positive_scores = [(pos, score) for pos, score in enumerate(scores) if score > 0]
    assert maximal_segments(positive_scores, -2) == find_max_scoring_segments(scores)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = make_edge_case_documents()
    labels = [(None, 1), (1, None), (0, 0)]
    for doc_id in range(400):
        words = generate_text(doc_id, 80).split()
        for pos in rng.sample(range(80), 3 * (doc_id % 8 == 0)):
            words[pos] = rng.choice(INSULTS)
        rows.append((doc_id, " ".join(words)))
        labels.append((doc_id, int(doc_id % 8 == 0)))
    duplicate_doc_ids = range(2000, 2300)
    rows += [(doc_id, REPEATED_TEXT) for doc_id in duplicate_doc_ids]
    labels += [(doc_id, 1) for doc_id in duplicate_doc_ids] + [
        (doc_id, 0) for doc_id in range(1000, 1011)
    ]
    return fit_toxicity(documents(spark, rows), table(spark, labels, LABELS_SCHEMA))


def test_duplicate_documents_do_not_add_lexicon_markers(model):
    assert model.lexicon.markers.keys() & {*INSULTS, *REPEATED_TEXT.split()} == set(
        INSULTS
    )


def test_finds_all_toxic_passages_in_long_text(model):
    text = f"İ {generate_text(1, 9000)} Snarf you ZLORP {generate_text(2, 9000)} grobnik, snarf!"
    score, passages = model.judge(text)
    assert score > 0.7
    assert [text[p["start"] : p["end"]] for p in passages] == [
        "Snarf you ZLORP",
        "grobnik, snarf",
    ]


def test_scores_edge_cases_and_drops_only_toxic_rows(spark, model):
    docs_df = documents(
        spark, [*make_edge_case_documents(), (1, "snarf grobnik zlorp")]
    )
    scored_rows = score_toxicity(docs_df, model).collect()
    assert to_multiset(
        (row.doc_id, 0 <= row.score < 0.1, len(row.passages)) for row in scored_rows
    ) == to_multiset(
        [
            *((doc_id, True, 0) for doc_id, _ in make_edge_case_documents()),
            (1, False, 1),
        ]
    )
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns and to_multiset(
        filtered_df["doc_id", "text"]
    ) == to_multiset(make_edge_case_documents())


def test_empty_training_data_produces_neutral_model(spark):
    empty_model = fit_toxicity(documents(spark, []), table(spark, [], LABELS_SCHEMA))
    assert empty_model.judge("snarf") == (0.5, [])
    assert score_toxicity(documents(spark, []), empty_model).collect() == []


def test_held_out_precision_and_recall(spark, data_root):
    input_dir = str(data_root / "sf0.1")
    labels_df = queries.read_table(spark, input_dir, "labels")
    scores_df = (
        queries.toxicity_scores(spark, input_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    confusion_matrix = to_multiset(scores_df["predicted", "toxic"])
    assert confusion_matrix[1, 1] > 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[1, 1] > 0.7 * (
        confusion_matrix[1, 1] + confusion_matrix[0, 1]
    )
