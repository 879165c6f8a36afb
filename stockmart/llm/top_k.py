"""Exact top-k inner product search, pruned with segment means and standard deviations.

When two vectors are split into the same segments, their squared distance is at least the sum, over
segments, of the length times the squared differences in mean and standard deviation (Hwang et al.,
2012). Given the norms, this lower bound on distance is an upper bound on the inner product. The
bound is refined from coarse to fine segments, and only unpruned candidates are scored exactly.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockmart.llm.tasks import ship_library, shuffle_partitions

QUERY_BLOCK = 4096
CANDIDATE_BLOCK = 8192
SEGMENT_RATIO = 4
_SEEDS = 64
# Rounding errors in the bounds, relative to the product of the norms, stay far below this.
_TOLERANCE = 1e-9


def quantize(vector: Column, scale: int) -> Column:
    """Scale and floor each component. Values that are non-finite or overflow a long become null."""
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    return F.transform(scaled, lambda x: F.when(F.abs(x) < 2.0**63, F.floor(x)))


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    id_column: str = "vec_id",
    vector: str = "vector",
    query_block: int = QUERY_BLOCK,
    candidate_block: int = CANDIDATE_BLOCK,
) -> DataFrame:
    """Return each query's top ``k`` matches as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Vectors hold integers and are scored by inner product. Ranks start at 1, with ties going to the
    smaller id. Candidates with the query's own id are excluded. Each task compares one query block
    with one candidate block, so neither table has to fit in memory.

    Rows are dropped if their id, vector or any component is null, or if their squared norm exceeds
    2**62, above which a score could overflow a long. Shorter and empty vectors are zero-padded.
    Queries are deduplicated, and those with the same id share one ranking, while duplicate
    candidates are ranked separately. Other columns are ignored, and the result is empty if either
    input is empty.
    """
    spark = queries.sparkSession
    ship_library(spark)
    queries = _filter_valid_vectors(queries, id_column, vector).distinct()
    candidates = _filter_valid_vectors(candidates, id_column, vector)
    num_candidate_blocks, num_query_blocks = (
        max(1, ceil(df.count() / block_size))
        for df, block_size in ((candidates, candidate_block), (queries, query_block))
    )
    # Collapse duplicates to avoid skew, since identical rows all hash to the same block.
    candidates = candidates.groupBy("id", "vector").agg(F.count("*").alias("copies"))

    def tile(
        df: DataFrame,
        axis: str,
        num_blocks: int,
        other_axis: str,
        num_other_blocks: int,
    ):
        return (
            df.withColumn(axis, F.pmod(F.hash("id", "vector"), F.lit(num_blocks)))
            .withColumn(
                other_axis, F.explode(F.sequence(F.lit(0), F.lit(num_other_blocks - 1)))
            )
            .repartition(shuffle_partitions(spark), "down", "across")
            .groupBy("down", "across")
        )

    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        tile(queries, "down", num_query_blocks, "across", num_candidate_blocks)
        .cogroup(
            tile(candidates, "across", num_candidate_blocks, "down", num_query_blocks)
        )
        .applyInArrow(
            lambda query_table, candidate_table: _search_tile(
                query_table, candidate_table, k
            ),
            "query_id bigint, vec_id bigint, score bigint, copies bigint",
        )
        .withColumn(
            "copy", F.explode(F.sequence(F.lit(1), F.least("copies", F.lit(k))))
        )
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    typed_df = df.select(
        F.col(id_column).cast("bigint").alias("id"),
        F.col(vector_column).cast("array<bigint>").alias("vector"),
    )
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    return typed_df.filter(F.col("id").isNotNull() & (squared_norm <= 2.0**62))


def _search_tile(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    query_ids = queries["id"].to_numpy()
    ids = candidates["id"].to_numpy()
    matches = np.empty((3, 0), np.int64)
    if len(query_ids) and len(ids):
        query_vectors, vectors = _to_padded_matrices(
            queries["vector"], candidates["vector"]
        )
        matches = np.concatenate(
            [*search(query_ids, query_vectors, ids, vectors, k)], axis=1
        )
    return pa.table(
        {
            "query_id": query_ids[matches[0]],
            "vec_id": ids[matches[1]],
            "score": matches[2],
            "copies": candidates["copies"].to_numpy()[matches[1]],
        }
    )


def _to_padded_matrices(*columns: pa.ChunkedArray) -> Iterator[np.ndarray]:
    """Yield a matrix of row vectors per column, zero-padded to a common power-of-two width."""
    arrays = [column.combine_chunks() for column in columns]
    lengths = [vectors.value_lengths().to_numpy() for vectors in arrays]
    width = 1 << (max(SEGMENT_RATIO, *(int(n.max()) for n in lengths)) - 1).bit_length()
    for vectors, vector_lengths in zip(arrays, lengths):
        matrix = np.zeros((len(vectors), width), np.int64)
        matrix[np.arange(width) < vector_lengths[:, None]] = (
            vectors.flatten().to_numpy()
        )
        yield matrix


def segment_statistics(vectors: np.ndarray) -> list[np.ndarray]:
    """Compute segment means and standard deviations at each level, from coarse to fine.

    The statistics are scaled so that their inner products are upper bounds on the exact scores.
    """
    num_vectors, width = vectors.shape
    levels, length = [], 2
    while length < width:
        segments = vectors.reshape(num_vectors, -1, length).astype(float)
        levels.append(
            np.hstack([segments.mean(axis=2), segments.std(axis=2)]) * np.sqrt(length)
        )
        length *= SEGMENT_RATIO
    return levels[::-1]


def search(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> Iterator[np.ndarray]:
    """Yield a three-row array per query: query index, top-k candidate indexes and their scores."""
    levels = segment_statistics(vectors)
    query_levels = segment_statistics(queries)
    margins = (
        _TOLERANCE
        * np.linalg.norm(queries, axis=1)
        * np.linalg.norm(vectors, axis=1).max()
    )
    for index, query in enumerate(queries):
        remaining = np.flatnonzero(ids != query_ids[index])
        threshold, num_seeds = -np.inf, max(k, _SEEDS)
        for level, query_level in zip(levels, query_levels):
            if len(remaining) <= num_seeds:
                break
            upper_bounds = level[remaining] @ query_level[index] + margins[index]
            # Use exact scores of the candidates with the highest bounds to set a pruning threshold.
            seed_indexes = remaining[
                np.argpartition(upper_bounds, -num_seeds)[-num_seeds:]
            ]
            threshold = max(
                threshold, np.partition(vectors[seed_indexes] @ query, -k)[-k]
            )
            remaining = remaining[upper_bounds >= threshold]
        scores = vectors[remaining] @ query
        top = np.lexsort((ids[remaining], -scores))[:k]
        yield np.stack([np.full(len(top), index), remaining[top], scores[top]])
