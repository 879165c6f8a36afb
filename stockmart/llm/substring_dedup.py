"""Removes every substring of at least ``min_bytes`` that occurs more than once in a corpus.

A single Burrows-Wheeler transform (BWT) of the corpus would be rewritten once per byte of the
longest document. Instead, suffixes are partitioned by anchor: any two that share a ``min_bytes``
prefix have the same anchor. Identical segments are counted and deduplicated, and each task builds
the BWT and longest common prefix (LCP) arrays for small batches of segments, column by column.
"""

from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockmart.llm.anchors import Segments, compact_segments, split_into_segments
from stockmart.llm.collection_bwt import longest_repeats
from stockmart.llm.tasks import (
    LowFootprintStaging,
    chunked,
    repartition_and_sort,
    keyed_rows,
    map_partitions,
    row_key,
    sql_type,
    utf8,
)
from stockmart.operators.key_filter import build_bloom_filter
from stockmart.operators.skew import skew_join
from stockmart.sources.files import hadoop_path
from stockmart.sources.shared import checkpoint, get_checkpoint_dir

MIN_BYTES = 400
MAX_GROUP_SEGMENTS = 1024
_COLLECTION_SEGMENTS = 384
# This byte never occurs in valid UTF-8.
_ESCAPE = b"\xc0"
_SPANS = "array<struct<start: bigint, end: bigint>>"


def find_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_group: int = MAX_GROUP_SEGMENTS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, duplicate ``spans`` and remaining ``kept`` bytes.

    A byte is a duplicate if it lies in a substring of ``min_bytes`` that also occurs at another
    position, in the same row or any other. Spans are maximal runs of such bytes, with exclusive
    ends. Every occurrence is removed, so duplicate rows lose all their text unless it is shorter
    than ``min_bytes``.

    Null text is treated as empty, long text is searched in full, ids may be null or non-unique,
    other columns are ignored, and empty input returns no rows. ``max_group`` limits memory usage
    and does not affect the result.
    """
    annotated = _with_spans(docs, min_bytes, id_column, text_column, max_group)
    return annotated.select(
        F.col("key.id").alias("doc_id"),
        F.length("data").cast("bigint").alias("n_bytes"),
        "spans",
        _remove_spans(F.col("data"), F.col("spans")).cast("binary").alias("kept"),
    )


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove the spans reported by ``find_repeats`` from the text, leaving other columns unchanged.

    Multi-byte characters that are only partly duplicated are preserved. Rows whose entire text is
    removed are dropped, while rows whose text was already null or empty are kept.
    """
    data = F.col("data")
    aligned = F.transform(
        "spans",
        lambda span: F.struct(
            _utf8_boundary(data, span["start"], 1).alias("start"),
            _utf8_boundary(data, span["end"], -1).alias("end"),
        ),
    )
    deduped = _remove_spans(
        data, F.filter(aligned, lambda span: span["start"] < span["end"])
    )
    no_spans = F.size("spans") == 0
    first_span = F.get("spans", 0)
    cleaned = F.when(no_spans, F.col("row")).otherwise(
        F.col("row").withField(text_column, deduped)
    )
    return (
        _with_spans(docs, min_bytes, id_column, text_column, MAX_GROUP_SEGMENTS)
        .filter(no_spans | (first_span["end"] - first_span["start"] < F.length(data)))
        .select(F.inline(F.array(cleaned)))
    )


def _with_spans(
    docs: DataFrame, min_bytes: int, id_column: str, text_column: str, max_group: int
) -> DataFrame:
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    texts = docs.select(
        row_key(id_column, text_column).alias("key"), utf8(text_column).alias("data")
    )
    with LowFootprintStaging(docs.sparkSession) as staging:
        search = _RepeatSearch(
            staging, min_bytes, max_group, _mounted_folder(docs.sparkSession)
        )
        anchor_lengths = sorted(
            {max(1, min_bytes // 2), min_bytes - min_bytes // 16, min_bytes}
        )
        spans = checkpoint(_merge_spans(search.repeated_spans(texts, *anchor_lengths)))
    keyed = keyed_rows(docs, id_column, text_column)
    may_match = build_bloom_filter(spans.select("key"))
    return (
        skew_join(keyed.filter(may_match), spans, ["key"], "left")
        .unionByName(keyed.filter(~may_match), allowMissingColumns=True)
        .withColumn("data", utf8(f"row.{text_column}"))
        .withColumn("spans", F.coalesce("spans", F.array().cast(_SPANS)))
    )


def _mounted_folder(spark: SparkSession) -> str | None:
    """Return the checkpoint directory as a local path, or None if it is on remote storage."""
    path, fs = hadoop_path(spark, get_checkpoint_dir(spark))
    uri = fs.makeQualified(path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


class _RepeatSearch:
    def __init__(
        self,
        staging: LowFootprintStaging,
        window: int,
        max_group: int,
        folder: str | None,
    ):
        self._stage = staging.stage
        self._window = window
        self._max_group = max_group
        self._folder = folder

    def repeated_spans(
        self, texts: DataFrame, anchor_length: int, *next_lengths: int
    ) -> DataFrame:
        """Return (``key``, ``start``, ``end``) rows that together cover all duplicate windows.

        An anchor group that is too large for one batch is split by recursively searching its
        distinct segments with the longer anchors in ``next_lengths``. The last anchor length is
        the full window, at which point all segments in a group are identical.
        """
        segments = self._with_shared_anchor(
            self._stage(self._cut(texts, anchor_length))
        )
        exact = segments.filter("NOT contested").selectExpr(
            "key", "start", "start + size AS end"
        )
        unresolved = segments.filter("contested")
        if unresolved.isEmpty():
            return exact
        distinct = self._stage(_distinct_segments(unresolved))
        candidates = _with_segment_bytes(distinct, texts)

        spans = distinct.filter("copies > 1").selectExpr(
            "digest", "0L AS start", "size AS end"
        )
        if next_lengths and not distinct.filter("crowded").isEmpty():
            candidates = self._stage(candidates)
            skewed = candidates.filter("crowded").selectExpr("digest AS key", "data")
            spans = spans.union(self.repeated_spans(skewed, *next_lengths))
            candidates = candidates.filter("NOT crowded")
        spans = spans.union(self._compare(candidates, anchor_length))

        # A segment is shorter than two windows, so its spans overlap and merge to one row per copy.
        bounds = F.min("start").alias("start"), F.max("end").alias("end")
        spans = spans.groupBy("digest").agg(*bounds)
        occurrences = unresolved.selectExpr("digest", "key", "start AS origin")
        matched = skew_join(occurrences, spans, ["digest"], "inner")
        return exact.union(matched.selectExpr("key", "origin + start", "origin + end"))

    def _cut(self, texts: DataFrame, anchor_length: int) -> DataFrame:
        window = self._window

        def split_partition(rows):
            for key, data in rows:
                for segments in split_into_segments(data, window, anchor_length):
                    yield key, *segments

        schema = (
            f"key {sql_type(texts, 'key')}, anchor array<bigint>, start array<bigint>, "
            "size array<bigint>, periodic array<boolean>, digest array<binary>"
        )
        segmented = map_partitions(
            texts.filter(F.length("data") >= window), split_partition, schema
        )
        return segmented.select("key", F.inline(F.arrays_zip(*Segments._fields)))

    def _with_shared_anchor(self, segments: DataFrame) -> DataFrame:
        """Filter to segments that may contain a duplicate, and add flags for their anchor group.

        ``crowded`` marks groups larger than ``max_group``. ``contested`` marks groups with
        differing or periodic segments; other groups are exact duplicates and need no comparison.
        """
        digest_hash = F.xxhash64("digest")
        shared_anchors = (
            segments.groupBy("anchor")
            .agg(
                F.count("*").alias("holders"),
                (
                    (F.min(digest_hash) != F.max(digest_hash)) | F.bool_or("periodic")
                ).alias("contested"),
            )
            .filter("holders > 1 OR contested")
            .select(
                "anchor",
                "contested",
                (F.col("holders") > self._max_group).alias("crowded"),
            )
        )
        return self._stage(skew_join(segments, shared_anchors, ["anchor"], "inner"))

    def _compare(self, segments: DataFrame, anchor_length: int) -> DataFrame:
        window, folder = self._window, self._folder

        def search_partition(rows):
            groups = (list(group) for _, group in groupby(rows, itemgetter(0)))
            for batch in chunked(groups, len, _COLLECTION_SEGMENTS):
                digests = [digest for group in batch for _, digest, _ in group]
                strings = [[data for _, _, data in group] for group in batch]
                for index, start, end in find_repeated_runs(
                    strings, window, anchor_length, folder
                ):
                    yield digests[index], start, end

        shuffled = repartition_and_sort(
            segments.select("anchor", "digest", "data"), "anchor"
        )
        return map_partitions(
            shuffled, search_partition, "digest binary, start bigint, end bigint"
        )


def _distinct_segments(segments: DataFrame) -> DataFrame:
    """Deduplicate segments, keeping a ``copies`` count and one copy's ``key`` and ``start``."""
    return (
        segments.groupBy("anchor", "digest", "size", "crowded")
        .agg(
            F.count("*").alias("copies"), F.min(F.struct("key", "start")).alias("place")
        )
        .select("anchor", "digest", "size", "crowded", "copies", "place.*")
    )


def _with_segment_bytes(segments: DataFrame, texts: DataFrame) -> DataFrame:
    segment = F.struct("anchor", "digest", "crowded", "start", "size")
    segments_by_key = segments.groupBy("key").agg(
        F.collect_list(segment).alias("wanted")
    )
    return (
        texts.filter(build_bloom_filter(segments.select("key")))
        .join(segments_by_key, "key")
        .dropDuplicates(["key"])
        .select("data", F.inline("wanted"))
        .selectExpr(
            "anchor", "digest", "crowded", "substring(data, start + 1, size) AS data"
        )
    )


def find_repeated_runs(
    groups: Sequence[Sequence[bytes]],
    window: int,
    anchor_length: int,
    folder: str | None = None,
) -> Iterator[tuple[int, int, int]]:
    """Return (segment index, start, end) for each run of duplicate windows in a batch of segments.

    Segments are grouped by anchor and indexed across groups. BWT cost is quadratic in segment
    length, so each group's common middle section is first replaced with a unique marker.
    """
    can_compact = not any(_ESCAPE in data for group in groups for data in group)
    strings, min_lengths = [], []
    for group_index, group in enumerate(groups):
        min_length = window
        if can_compact:
            marker = _ESCAPE + chr(group_index).encode()
            group, min_length = compact_segments(group, window, anchor_length, marker)
        strings += group
        min_lengths += [[min_length]] * len(group)
    is_repeated = (longest_repeats(strings, folder) >= min_lengths).astype(np.int8)
    indices, bounds = np.nonzero(np.diff(is_repeated, axis=1, prepend=0, append=0))
    return zip(
        indices[::2].tolist(),
        bounds[::2].tolist(),
        (bounds[1::2] + window - 1).tolist(),
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent spans, returning one row per key."""
    return (
        spans.selectExpr(
            "*",
            """max(end) OVER (PARTITION BY key ORDER BY start, end
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached""",
        )
        .groupBy("key")
        .agg(
            F.expr(
                "collect_list(start) FILTER (WHERE reached IS NULL OR reached < start) AS a"
            ),
            F.expr(
                "collect_list(reached) FILTER (WHERE reached < start) || array(max(end)) AS b"
            ),
        )
        .select("key", F.arrays_zip(F.sort_array("a"), F.sort_array("b")).cast(_SPANS))
        .toDF("key", "spans")
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    """Concatenate the bytes outside the spans into a string, which may not be valid UTF-8."""
    starts = F.array_prepend(spans["end"], F.lit(0).cast("bigint"))
    ends = F.array_append(spans["start"], F.length(data).cast("bigint"))
    parts = F.zip_with(
        starts, ends, lambda a, b: F.substring(data, a + 1, b - a).cast("string")
    )
    return F.concat_ws("", parts)


def _utf8_boundary(data: Column, position: Column, direction: int) -> Column:
    """Return the UTF-8 character boundary nearest to ``position`` in the given direction."""
    offsets = [position + direction * distance for distance in range(4)]
    mid_char = [
        F.substring(data, i + 1, 1).between(F.lit(b"\x80"), F.lit(b"\xbf"))
        for i in offsets
    ]
    return F.coalesce(
        *[F.when(~is_mid, i) for i, is_mid in zip(offsets, mid_char)], position
    )
