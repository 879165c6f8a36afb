import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from stockmart.llm.jaccard_join import (
    drop_near_duplicates,
    similar_pairs,
    similarity_classes,
)
from stockmart.llm.signature_tree import SignatureTree
from tests.llm.samples import (
    to_multiset,
    documents,
    make_edge_case_documents,
    generate_text,
)


def shingles(text):
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def links(rows, threshold):
    shingle_sets = [shingles(text) for _, text in rows]
    return {
        (a, b): len(shingle_sets[a] & shingle_sets[b])
        / len(shingle_sets[a] | shingle_sets[b])
        for a, b in combinations(range(len(rows)), 2)
        if not shingle_sets[a].isdisjoint(shingle_sets[b])
        and len(shingle_sets[a] & shingle_sets[b])
        >= threshold * len(shingle_sets[a] | shingle_sets[b])
    }


def classes(rows, threshold=Fraction(4, 5)):
    labels = list(range(len(rows)))
    for a, b in links(rows, threshold):
        labels = [labels[a] if label == labels[b] else label for label in labels]
    ids_by_label = {label: [] for label in labels}
    for (doc_id, _), label in zip(rows, labels):
        ids_by_label[label] += [] if doc_id is None else [doc_id]
    return [
        (doc_id, len(shingles(text)), min(ids_by_label[label], default=None))
        for (doc_id, text), label in zip(rows, labels)
    ]


def make_near_duplicates(count: int) -> list[tuple]:
    """Generate texts by lightly editing earlier ones, giving similarities above and below 0.8."""
    rng = random.Random(3)
    texts = [
        generate_text(seed, num_words).split()
        for seed, num_words in enumerate([12, 40, 60, 90, 200])
    ]
    while len(texts) < count:
        words = list(rng.choice(texts))
        for _ in range(rng.randrange(3)):
            words[rng.randrange(len(words))] = f"edit{rng.randrange(50)}"
        texts.append(words[: len(words) - rng.randrange(3)] or words)
    return list(zip(rng.sample(range(count), count), map(" ".join, texts)))


def test_signature_tree_prunes_most_leaf_pairs_without_false_negatives():
    base_sets = [np.arange(100 * n, 100 * n + 50) for n in range(100)]
    sets = [base_set[start:] for base_set in base_sets for start in (0, 10, 11)]
    tree = SignatureTree(sets)
    actual = {
        (min(a, b), max(a, b), overlap) for a, b, overlap in tree.links(Fraction(4, 5))
    }
    assert actual == {(n, n + 1, 40 - n % 3) for n in range(300) if n % 3 < 2}
    assert len(list(tree.leaf_pairs(Fraction(4, 5)))) < 40


@pytest.mark.parametrize("similarity, tile", [(0.8, 1 << 17), (0.8, 3000), (0.5, 3000)])
def test_similarity_classes_match_brute_force_across_tile_sizes(
    spark, similarity, tile
):
    short_docs = [
        (2000, "One  TWO"),
        (2001, "one\ttwo"),
        (2002, "É two"),
        (2003, "é two"),
        (None, "X"),
    ]
    rows = [*make_near_duplicates(250), *short_docs, *make_edge_case_documents()]
    actual = similarity_classes(documents(spark, rows), similarity, tile=tile)
    assert to_multiset(actual) == to_multiset(classes(rows, Fraction(str(similarity))))


def test_similar_pairs_returns_near_and_exact_duplicates(spark):
    rows = list(
        {text: (doc_id, text) for doc_id, text in make_near_duplicates(120)}.values()
    )
    expected = [
        (*sorted([rows[a][0], rows[b][0]]), similarity)
        for (a, b), similarity in links(rows, Fraction(4, 5)).items()
    ]
    actual = similar_pairs(documents(spark, [*rows, (999, rows[0][1])]), tile=3000)
    assert to_multiset(actual) == to_multiset([*expected, (rows[0][0], 999, 1.0)])


def test_keeps_one_document_per_class_with_inclusive_threshold(spark):
    words = generate_text(1, 14).split()
    other_words = generate_text(2, 13).split()
    at_threshold = [(7, " ".join(words)), (3, " ".join(words[:12]))]
    below_threshold = [(8, " ".join(other_words)), (9, " ".join(other_words[:11]))]
    docs = documents(
        spark, [*at_threshold, *below_threshold, *make_edge_case_documents()]
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert to_multiset(deduplicated_df["doc_id", "text"]) == to_multiset(
        {at_threshold[1], *below_threshold, *make_edge_case_documents()}
    )


def test_empty_table_returns_no_rows(spark):
    assert similarity_classes(documents(spark, [])).collect() == []
