"""Stratified sampling of stock for cycle counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockmart.operators.running import add_running_totals
from stockmart.schemas import CENTER, STOCK_KEY

# The leading bits of the key hash split each stratum into up to 1,024 evenly sized chunks.
_CHUNK_BITS = 10


def sample_stratified_keys(
    fact: DataFrame, one_in_n: int = 50, seed: int = 0
) -> DataFrame:
    """Sample ``1 / one_in_n`` of the stock keys per centre and status, rounding the count up.

    Selects the distinct keys with the lowest seeded hashes. All keys are equally likely regardless
    of duplicates, and the sample is deterministic for a given seed.
    """
    keys = (
        fact.select(STOCK_KEY)
        .distinct()
        .withColumn("lot", F.xxhash64(F.lit(seed), *STOCK_KEY))
    )
    sampled = add_running_totals(
        keys,
        keys=[CENTER, "stock_status"],
        order=["lot", "stock_sequence_num", "item_id"],
        amounts={"keys": F.lit(1)},
        chunk=F.shiftright("lot", 64 - _CHUNK_BITS),
        until=F.col("keys_before") * one_in_n >= F.col("keys_total"),
    )
    return sampled.select(*STOCK_KEY, F.col("keys_total").alias("stratum_keys"))
