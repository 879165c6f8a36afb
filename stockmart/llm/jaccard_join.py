"""Exact Jaccard similarity self-join of documents as sets of word n-grams, using signature trees.

A tree over the whole corpus would have every bit set near its root, so sets are first grouped into
blocks. None of these steps can lose a matching pair:

1. Deduplicate identical sets.
2. Prune sets that have too many unshared shingles to reach the similarity threshold.
3. Apply prefix filtering: block each set by its rarest shingles, as similar sets must share one.

Blocks are split into tiles of bounded size, and tasks traverse signature trees over the tiles.
"""

from collections.abc import Callable, Iterable
from fractions import Fraction
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from stockmart.llm.shingles import SHINGLE_WORDS, shingle_set
from stockmart.llm.signature_tree import SignatureTree
from stockmart.llm.tasks import (
    LowFootprintStaging,
    repartition_and_sort,
    keyed_rows,
    map_partitions,
    row_key,
    sql_type,
    utf8,
)
from stockmart.operators.graph import connected_components
from stockmart.operators.key_filter import build_bloom_filter
from stockmart.operators.skew import skew_join
from stockmart.sources.shared import checkpoint

SIMILARITY = 0.8
TILE_SHINGLES = 1 << 17
# Fixed cost added to each set's shingle count, which limits the number of small sets per tile.
_PER_SET_OVERHEAD = 256


def similarity_classes(
    docs: DataFrame,
    similarity: float = SIMILARITY,
    words: int = SHINGLE_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
    tile: int = TILE_SHINGLES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (its cluster's lowest id).

    Two rows match if their shingle sets have a Jaccard similarity of at least ``similarity``. Texts
    are not truncated; null, empty and blank ones have no shingles and match nothing. Duplicate rows
    are preserved. A row with a null id matches like any other, but ``component_id`` is null only if
    no cluster member has an id. Other columns are ignored, and an empty input returns no rows.
    ``tile`` limits memory per task and does not affect the result.
    """
    with LowFootprintStaging(docs.sparkSession) as staging:
        clusters = _JaccardJoin(
            docs, similarity, words, id_column, text_column, tile, staging
        ).classes()
        return checkpoint(
            clusters.selectExpr(
                "key.id AS doc_id", "size AS n_shingles", "first.id AS component_id"
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: float = SIMILARITY,
    words: int = SHINGLE_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the lowest id in each ``similarity_classes`` cluster, with all its columns.

    Rows without words are kept, but rows with the same id and text are always deduplicated.
    """
    with LowFootprintStaging(docs.sparkSession) as staging:
        clusters = _JaccardJoin(
            docs, similarity, words, id_column, text_column, TILE_SHINGLES, staging
        ).classes()
        duplicates = checkpoint(
            clusters.groupBy("key", "first").count().filter("key != first OR count > 1")
        )
    rows = keyed_rows(docs, id_column, text_column)
    might_match = build_bloom_filter(duplicates.select("key"))
    canonical = rows.filter(might_match).join(
        duplicates.filter("key != first"), "key", "left_anti"
    )
    return (
        rows.filter(~might_match)
        .unionByName(canonical.dropDuplicates(["key"]))
        .select("row.*")
    )


def similar_pairs(
    docs: DataFrame,
    similarity: float = SIMILARITY,
    words: int = SHINGLE_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
    tile: int = TILE_SHINGLES,
) -> DataFrame:
    """Return matching pairs as ``doc_id``, a greater ``other_id`` and their ``jaccard`` similarity.

    Rows with identical sets are represented by their lowest id, which the others match at 1.0. Edge
    cases are handled as in ``similarity_classes``. Prefer that function for large clusters of near
    duplicates, where the number of pairs grows quadratically.
    """
    with LowFootprintStaging(docs.sparkSession) as staging:
        return checkpoint(
            _JaccardJoin(
                docs, similarity, words, id_column, text_column, tile, staging
            ).pairs()
        )


class _JaccardJoin:
    """Stages the intermediate results of one join. A ``node`` is the id of a distinct set."""

    def __init__(
        self,
        docs: DataFrame,
        similarity: float,
        words: int,
        id_column: str,
        text_column: str,
        tile: int,
        staging: LowFootprintStaging,
    ):
        if not 0 < similarity <= 1 or words < 1:
            raise ValueError(
                "similarity must be above 0 and at most 1, and words at least 1"
            )
        self._threshold = Fraction(similarity).limit_denominator(10_000)
        self._words = words
        self._tile = tile
        self._stage = staging.stage

        texts = docs.select(
            row_key(id_column, text_column).alias("key"),
            utf8(text_column).alias("data"),
        )
        self._rows = self._stage(self._profiles(texts))
        self._nodes = self._stage(self._distinct_sets())
        self._sets = self._stage(self._shingled(texts, self._linkable_nodes()))
        self._members = self._stage(self._block_members())

    def classes(self) -> DataFrame:
        """Return each row's ``key`` and ``size``, with its cluster's canonical key as ``first``."""
        components = connected_components(self._spanning_links())
        nodes = self._nodes.join(components, "node", "left")
        nodes = nodes.withColumn("component", F.coalesce("component", "node"))
        canonical_keys = nodes.groupBy("component").agg(_min_key().alias("first"))
        set_clusters = skew_join(
            nodes["digest", "component"], canonical_keys, ["component"], "inner"
        )
        rows = skew_join(self._rows.drop("sample"), set_clusters, ["digest"], "left")
        return rows.select("key", "size", F.coalesce("first", "key").alias("first"))

    def pairs(self) -> DataFrame:
        threshold = self._threshold

        def score_pairs(_block, nodes, tree):
            for a, b, overlap in tree.links(threshold):
                union_size = tree.sizes[a] + tree.sizes[b] - overlap
                yield min(nodes[a], nodes[b]), max(
                    nodes[a], nodes[b]
                ), overlap / union_size

        tasks = self._tile_pairs(self._members.withColumn("settled", F.lit(False)))
        matches = _traverse(
            tasks, self._sets, score_pairs, "a bigint, b bigint, jaccard double"
        ).distinct()
        ids = self._nodes.select("node", "key.id")
        near_pairs = matches.join(ids.toDF("a", "one"), "a").join(
            ids.toDF("b", "other"), "b"
        )
        canonical_keys = self._nodes.selectExpr("digest", "key AS first")
        exact_pairs = (
            skew_join(
                self._rows.select("digest", "key"), canonical_keys, ["digest"], "inner"
            )
            .filter("key != first")
            .selectExpr("first.id", "key.id", "1d")
        )
        sorted_ids = F.array_sort(F.array("one", "other"))
        return near_pairs.select(
            sorted_ids[0].alias("doc_id"), sorted_ids[1].alias("other_id"), "jaccard"
        ).union(exact_pairs.distinct())

    def _profiles(self, texts: DataFrame) -> DataFrame:
        """Compute each row's set size, digest and a sample of shingles from a fixed hash range.

        The sampling rate is 1.5 times the fraction of a set that a matching set may be missing.
        """
        words = self._words
        hash_cutoff = int(min((1 - self._threshold) * 3 / 2, 1) * (2**64 - 1)) - 2**63

        def profile_partition(rows):
            for key, data in rows:
                shingles = shingle_set(data, words)
                sample = shingles[: shingles.searchsorted(hash_cutoff)]
                yield key, len(shingles), xxh3_128_digest(shingles), sample

        schema = f"key {sql_type(texts, 'key')}, size bigint, digest binary, sample array<bigint>"
        profiles = map_partitions(texts, profile_partition, schema)
        return profiles.withColumn("node", F.monotonically_increasing_id())

    def _distinct_sets(self) -> DataFrame:
        by_set = self._rows.filter("size > 0").groupBy("digest", "size")
        return by_set.agg(F.min("node").alias("node"), _min_key().alias("key"))

    def _linkable_nodes(self) -> DataFrame:
        """Prune nodes whose sampled shingles already rule out any match, and return the rest."""
        unshared_counts = (
            self._rows.join(self._nodes.hint("shuffle_hash"), "node", "left_semi")
            .select("node", F.explode("sample").alias("shingle"))
            .groupBy("shingle")
            .agg(F.count("*").alias("holders"), F.min("node").alias("node"))
            .filter("holders = 1")
            .groupBy("node")
            .agg(F.count("*").alias("unshared"))
        )
        max_overlap = F.col("size") - F.coalesce("unshared", F.lit(0))
        nodes = self._nodes.join(unshared_counts, "node", "left")
        return nodes.filter(_meets_min_overlap(max_overlap, self._threshold)).select(
            "key", "node"
        )

    def _shingled(self, texts: DataFrame, nodes: DataFrame) -> DataFrame:
        words = self._words

        def shingle_partition(rows):
            for node, data in rows:
                shingles = shingle_set(data, words)
                yield node, len(shingles), shingles

        nodes = self._stage(nodes)
        candidates = texts.filter(build_bloom_filter(nodes.select("key"))).join(
            nodes, "key"
        )
        candidates = candidates.dropDuplicates(["key"])
        schema = "node bigint, size bigint, shingles array<bigint>"
        return map_partitions(
            candidates.select("node", "data"), shingle_partition, schema
        )

    def _block_members(self) -> DataFrame:
        """Return the nodes to compare in each ``block``, with the block's ``weight`` and ``pivot``.

        Shingles are ordered rarest first. Starting at their first shared shingle, two similar sets
        must both have enough shingles left to reach the minimum overlap, with a stricter bound for
        the smaller set. A shingle's blocking key is the lowest node that contains it, so near
        duplicates are compared in a few blocks rather than once per shingle.
        """
        postings = self._sets.select(
            "node", "size", F.explode("shingles").alias("shingle")
        )
        shared_shingles = (
            postings.groupBy("shingle")
            .agg(F.count("*").alias("holders"), F.min("node").alias("block"))
            .filter("holders > 1")
        )
        frequency_window = Window.partitionBy("node").orderBy(
            F.desc("holders"), F.desc("block")
        )
        members = self._stage(
            skew_join(postings, shared_shingles, ["shingle"], "inner")
            .groupBy("node", "size", "holders", "block")
            .count()
            .withColumn("remaining", F.sum("count").over(frequency_window))
            .filter(_meets_min_overlap(F.col("remaining"), self._threshold))
            .groupBy("node", "size", "block")
            .agg(F.max("remaining").alias("remaining"))
        )
        can_be_smaller = _meets_min_overlap(
            F.col("remaining"), 2 * self._threshold / (1 + self._threshold)
        )
        pivot_node = F.max(F.struct(F.col("remaining") / F.col("size"), "node"))["node"]
        blocks = (
            members.groupBy("block")
            .agg(
                F.sum(F.col("size") + _PER_SET_OVERHEAD).alias("weight"),
                pivot_node.alias("pivot"),
                ((F.count("*") > 1) & F.bool_or(can_be_smaller)).alias("can_link"),
            )
            .filter("can_link")
        )
        joined = skew_join(members, blocks, ["block"], "inner")
        return joined.select("block", "node", "size", "weight", "pivot")

    def _spanning_links(self) -> DataFrame:
        """Return enough edges to connect every cluster.

        Each tile is first processed separately, together with its block's pivot. Nodes connected to
        the pivot are marked ``settled``: an edge between two of them cannot change a cluster. Only
        the rest are compared across tiles, so a large cluster of near duplicates takes linear time.
        """
        threshold = self._threshold

        def emit_star_edges(block, nodes, tree):
            for node, root in zip(nodes, tree.components(threshold).tolist()):
                if node != nodes[root]:
                    yield block, node, nodes[root]

        schema = "block bigint, source bigint, target bigint"
        is_pivot = F.col("node") == F.col("pivot")
        num_tiles = F.ceil(F.col("weight") / self._tile)
        tile_ids = F.when(is_pivot, F.sequence(F.lit(0), num_tiles - 1)).otherwise(
            F.array(_tile_id(num_tiles))
        )
        tile_tasks = self._members.select(
            "block",
            F.explode(tile_ids).alias("task"),
            "node",
            (~is_pivot).alias("follows"),
        )
        local_edges = self._stage(
            _traverse(tile_tasks, self._sets, emit_star_edges, schema)
        )

        multi_tile_members = self._members.filter(num_tiles > 1)
        if multi_tile_members.isEmpty():
            return local_edges.drop("block")
        reached = local_edges.toDF("block", "node", "pivot").withColumn(
            "reached", F.lit(True)
        )
        flagged = multi_tile_members.join(reached, ["block", "node", "pivot"], "left")
        flagged = flagged.withColumn("settled", is_pivot | F.col("reached").isNotNull())
        pair_tasks = self._stage(self._tile_pairs(self._stage(flagged)))
        cross_tile_edges = _traverse(
            pair_tasks,
            self._sets.filter(build_bloom_filter(pair_tasks.select("node"))),
            emit_star_edges,
            schema,
        )
        return local_edges.union(cross_tile_edges).drop("block")

    def _tile_pairs(self, members: DataFrame) -> DataFrame:
        """Create a task for each pair of tiles in a block, unless both hold ``settled`` nodes."""
        is_settled = F.col("settled")
        weight = F.col("size") + _PER_SET_OVERHEAD
        tile_counts = members.groupBy("block").agg(
            F.ceil(F.sum(F.when(is_settled, 0).otherwise(weight)) / self._tile).alias(
                "open"
            ),
            F.ceil(F.sum(F.when(is_settled, weight).otherwise(0)) / self._tile).alias(
                "closed"
            ),
        )
        num_open_tiles = F.col("open")
        num_tiles = F.col("open") + F.col("closed")
        settled_tile_id = F.when(is_settled, num_open_tiles + _tile_id(F.col("closed")))
        partner_tiles = F.sequence(
            F.lit(0), F.when(is_settled, num_open_tiles).otherwise(num_tiles) - 1
        )
        task_id = F.least("tile", "partner") * num_tiles + F.greatest("tile", "partner")
        return (
            skew_join(
                members, tile_counts.filter(num_open_tiles > 0), ["block"], "inner"
            )
            .withColumn("tile", settled_tile_id.otherwise(_tile_id(num_open_tiles)))
            .withColumn("partner", F.explode(partner_tiles))
            .filter((F.col("partner") != F.col("tile")) | (num_tiles == 1))
            .select(
                "block", task_id.alias("task"), "node", (~is_settled).alias("follows")
            )
        )


def _traverse(
    tasks: DataFrame,
    sets: DataFrame,
    visit: Callable[[int, tuple[int, ...], SignatureTree], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Call ``visit`` on a signature tree of each task's nodes, ordering ``follows`` nodes last."""

    def traverse_partition(rows):
        for (block, _), group in groupby(rows, itemgetter(0, 1)):
            *_, nodes, shingles = zip(*sorted(group))
            yield from visit(
                block, nodes, SignatureTree([np.array(hashes) for hashes in shingles])
            )

    # Use a shuffle hash join to avoid sorting the wide shingle set rows.
    task_sets = tasks.hint("shuffle_hash").join(sets, "node")
    task_sets = task_sets.select("block", "task", "follows", "node", "shingles")
    return map_partitions(
        repartition_and_sort(task_sets, "block", "task"), traverse_partition, schema
    )


def _meets_min_overlap(overlap: Column, min_fraction: Fraction) -> Column:
    return overlap * min_fraction.denominator >= F.col("size") * min_fraction.numerator


def _tile_id(num_tiles: Column) -> Column:
    return F.pmod(F.xxhash64("node"), num_tiles)


def _min_key() -> Column:
    return F.min(F.struct(F.col("key.id").isNull(), "key"))["key"]
