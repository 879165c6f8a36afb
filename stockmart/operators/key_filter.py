"""A Bloom filter that drops non-matching rows before a join's shuffle."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockmart.sources.shared import checkpoint

KEYS_PER_WORD = 4
# 16 MB, sized for 8 million keys. More keys add false positives, but never false negatives.
MAX_WORDS = 1 << 21


def build_bloom_filter(keys_df: DataFrame, max_words: int = MAX_WORDS) -> Column:
    """Build a null-safe membership predicate on columns with the names and types of ``keys_df``.

    There are no false negatives, and the false positive rate is about 0.5%. The filter is built
    eagerly from two scans of ``keys_df`` and evaluated during the other table's scan.
    """
    num_words = min(keys_df.count() // KEYS_PER_WORD + 1, max_words)
    key_hash = F.xxhash64(*keys_df.columns)
    word_index = F.pmod(F.shiftright(key_hash, 24), F.lit(num_words))
    bits = [
        F.call_function("shiftleft", F.expr("1L"), _extract_six_bits(key_hash, n))
        for n in range(4)
    ]
    mask = reduce(lambda left, right: left.bitwiseOR(right), bits)

    zero_words = keys_df.sparkSession.range(num_words, numPartitions=1).withColumn(
        "bits", F.expr("0L")
    )
    bitset = (
        zero_words.union(keys_df.select(word_index, mask))
        .groupBy("id")
        .agg(F.bit_or("bits").alias("bits"))
        .agg(F.sort_array(F.collect_list(F.struct("id", "bits")))["bits"])
    )
    return (
        F.get(checkpoint(bitset).scalar(), word_index.cast("int")).bitwiseAND(mask)
        == mask
    )


def _extract_six_bits(value: Column, index: int) -> Column:
    return F.shiftright(value, 6 * index).bitwiseAND(63).cast("int")
