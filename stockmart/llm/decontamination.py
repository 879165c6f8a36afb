"""Detects benchmark contamination in training documents by word n-grams. Runs entirely in the JVM.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased. A window
is ``ngram_size`` consecutive words of a benchmark item, or all words of a shorter item. Document
windows are joined to benchmark windows by hash, then compared by words to rule out collisions.

Null and empty texts have no words, and long texts are not truncated. Duplicate items count once,
while duplicate documents get the same result and are not deduplicated. Ids may be null or
non-unique; an item with a null id still matches but is not listed. An empty benchmark matches
nothing, an empty input returns no rows, and extra columns never collide with internal ones.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockmart.llm.tasks import keyed_rows, row_key
from stockmart.operators.key_filter import build_bloom_filter
from stockmart.sources.shared import checkpoint

WINDOW_WORDS = 10
BROADCAST_BYTES = 64 << 20

# The ASCII characters other than letters and digits.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_WORD = f"[^{_SEPARATORS}]+"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, ``hit_words`` positions and matched ``items``.

    ``benchmark`` has ``item_id`` and ``text`` columns. Its windows are broadcast if their estimated
    size fits ``broadcast_bytes``, so that only hits are shuffled. Otherwise a shuffle join is used.
    """
    hits = _find_hits(
        docs, benchmark, ngram_size, id_column, text_column, broadcast_bytes
    )
    per_row_hits = hits.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    return per_row_hits.select(
        F.col("key.id").alias("doc_id"), "n_words", "hit_words", "items"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop rows that contain a benchmark window, leaving the others unchanged."""
    annotated = _with_hit_words(docs, benchmark, ngram_size, id_column, text_column)
    return annotated.filter(F.col("hit_words").isNull()).select("row.*")


def remove_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove matched words and their trailing separators from the text, keeping all rows."""
    original = F.col("row")[text_column]
    leading_separators = F.regexp_extract(original, f"^[{_SEPARATORS}]*", 0)
    tokens = F.regexp_extract_all(original, F.lit(f"{_WORD}[{_SEPARATORS}]*"), 0)
    clean_spans = F.zip_with(
        F.array_prepend("hit_words", -1),
        F.array_append("hit_words", F.size("pieces")),
        lambda hit, next_hit: F.slice("pieces", hit + 2, next_hit - hit - 1),
    )
    cleaned = F.concat(leading_separators, F.array_join(F.flatten(clean_spans), ""))
    return (
        _with_hit_words(docs, benchmark, ngram_size, id_column, text_column)
        .withColumn("pieces", F.when(F.col("hit_words").isNotNull(), tokens))
        .select(
            F.inline(
                F.array(
                    F.col("row").withField(text_column, F.coalesce(cleaned, original))
                )
            )
        )
    )


def _with_hit_words(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Attach ``hit_words`` to each ``row``, null if there are none. Clean rows skip the shuffle."""
    hits = _find_hits(docs, benchmark, ngram_size, id_column, text_column).filter(
        "size(hit_words) > 0"
    )
    hits = checkpoint(hits.select("key", "hit_words"))
    rows = keyed_rows(docs, id_column, text_column)
    might_match = build_bloom_filter(hits.select("key"))
    joined = rows.filter(might_match).join(hits, "key", "left")
    return joined.unionByName(rows.filter(~might_match), allowMissingColumns=True)


def _words(text_column: str) -> Column:
    lowercased = F.translate(
        text_column, string.ascii_uppercase, string.ascii_lowercase
    )
    return F.regexp_extract_all(F.coalesce(lowercased, F.lit("")), F.lit(_WORD), 0)


def _benchmark_windows(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    """Return each distinct ``window`` with its ``hash`` and the ``items`` that contain it."""
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - ngram_size + 1, F.lit(1))
    )
    return (
        benchmark.select("item_id", _words("text").alias("words"))
        .filter(F.size("words") > 0)
        .withColumn("start", F.explode(starts))
        .groupBy(F.slice("words", F.col("start"), ngram_size).alias("window"))
        .agg(F.collect_set("item_id").alias("items"))
        .withColumn("hash", F.xxhash64("window"))
    )


def _find_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int,
    id_column: str,
    text_column: str,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return one row per ``key`` with ``copies``, ``n_words``, ``hit_words`` and ``items``."""
    windows = checkpoint(_benchmark_windows(benchmark, ngram_size))
    row_bytes = F.octet_length(F.concat_ws("", "window")) + 16 * F.size("window") + 64
    estimated_bytes, window_lengths = windows.agg(
        F.sum(row_bytes + 8 * F.size("items")), F.collect_set(F.size("window"))
    ).first()

    # An array has the same hash as its elements in order, so only build windows on a hash match.
    position = F.col("position")
    hashes = [
        F.xxhash64(
            "word", *[F.get("words", position + offset) for offset in range(1, length)]
        )
        for length in window_lengths or [ngram_size]
    ]
    probes = (
        docs.select(
            row_key(id_column, text_column).alias("key"),
            _words(text_column).alias("words"),
        )
        .select("key", "words", F.posexplode_outer("words").alias("position", "word"))
        .select("*", F.posexplode(F.array(*hashes)).alias("attempt", "probe"))
        .withColumn("n_words", F.size("words").cast("bigint"))
        .withColumn(
            "opens", (F.coalesce(position, F.lit(0)) == 0) & (F.col("attempt") == 0)
        )
        .withColumn("start", position + 1)
    )
    if (estimated_bytes or 0) <= broadcast_bytes:
        windows = F.broadcast(windows)
    else:
        # Slice out each position's window to avoid shuffling the whole document with every row.
        probes = probes.withColumns(
            {"words": F.slice("words", position + 1, ngram_size), "start": F.lit(1)}
        )
    words_match = F.slice("words", F.col("start"), F.size("window")) == F.col("window")
    return (
        probes.join(windows, (F.col("probe") == F.col("hash")) & words_match, "left")
        .filter(F.col("opens") | F.col("hash").isNotNull())
        .groupBy("key", "n_words")
        .agg(
            F.count_if("opens").alias("copies"),
            _union_arrays(
                F.sequence(position, position + F.array_size("window") - 1)
            ).alias("hit_words"),
            _union_arrays(F.col("items")).alias("items"),
        )
    )


def _union_arrays(arrays: Column) -> Column:
    return F.sort_array(F.array_distinct(F.flatten(F.collect_set(arrays))))
