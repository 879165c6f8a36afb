import numpy as np
import pytest
from pyspark.sql import functions as F

from stockmart.llm.top_k import quantize, segment_statistics, top_k
from tests.llm.samples import to_multiset, table

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        scored = [
            (-sum(a * b for a, b in zip(query, v)), n)
            for n, v in candidates
            if n != query_id
        ]
        for rank, (neg_score, vec_id) in enumerate(sorted(scored)[:k], start=1):
            yield query_id, rank, vec_id, -neg_score


def test_dot_product_upper_bounds_hold_and_tighten_at_finer_levels():
    vectors = np.random.default_rng(1).integers(-500, 500, (50, 64))
    bounds = [level @ level.T for level in segment_statistics(vectors)] + [
        vectors @ vectors.T
    ]
    assert len(bounds) == 4
    for coarse, fine in zip(bounds, bounds[1:]):
        assert (coarse >= fine - 1e-3).all() and coarse.mean() > fine.mean()


@pytest.mark.parametrize("query_block, candidate_block", [(4096, 8192), (7, 300)])
def test_top_k_matches_brute_force_with_ties_and_edge_cases(
    spark, query_block, candidate_block
):
    rng = np.random.default_rng(2)
    random_walks = rng.integers(-2, 3, (900, 24)).cumsum(axis=1).tolist()
    rows = [
        *enumerate(random_walks),
        *((n, random_walks[0]) for n in range(1000, 1100)),
        *[(7, random_walks[7])] * 30,
    ]
    edge_cases = [
        (2000, [0] * 24),
        (2001, []),
        (2002, [3, -1]),
        (2003, [2**30 + 1] * 2),
    ]
    rows += [*edge_cases, (2004, [2**30 + 1, 2**30]), (2005, [2**30 + 1] * 2)]
    invalid_rows = [(3000, None), (3001, [1, None]), (None, [5] * 24), (3002, [2**40])]
    queries = rows[:30] + edge_cases

    actual_df = top_k(
        table(spark, queries + queries[:1] + invalid_rows, VECTORS_SCHEMA),
        table(spark, rows + invalid_rows, VECTORS_SCHEMA),
        query_block=query_block,
        candidate_block=candidate_block,
    )
    assert to_multiset(actual_df) == to_multiset(brute_force_top_k(queries, rows, 10))


def test_few_or_no_candidates(spark):
    small_df = table(spark, [(1, [2]), (2, [-3])], VECTORS_SCHEMA)
    empty_df = table(spark, [], VECTORS_SCHEMA)
    assert to_multiset(top_k(small_df, small_df)) == to_multiset(
        [(1, 1, 2, -6), (2, 1, 1, -6)]
    )
    assert (
        top_k(small_df, empty_df).collect() == top_k(empty_df, small_df).collect() == []
    )


def test_quantize_rounds_down_and_nulls_non_finite_or_overflowing_values(spark):
    values = [0.9999, -0.0001, float("nan"), float("-inf"), None, 1e30]
    df = table(spark, [(values,)], "embedding array<float>")
    assert (
        df.select(quantize(F.col("embedding"), 1024)).first()[0]
        == [1023, -1] + [None] * 4
    )
