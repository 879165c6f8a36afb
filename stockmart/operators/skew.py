"""Join and salting utilities that preserve parallelism on skewed keys."""

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockmart.sources.shared import checkpoint

SALTS = 1024
# The salt column added by ``SaltedPartitioner.deal``.
SHARE = "_share"
ROWS_PER_SHARE = 20_000
# Small enough for a task to sort wide rows in memory.
ROWS_PER_TASK = 100_000


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast join threshold in bytes; negative if disabled."""
    return get_conf_bytes(spark, "spark.sql.autoBroadcastJoinThreshold")


def get_conf_bytes(spark: SparkSession, name: str) -> int:
    """Parse a size setting from the Spark configuration into bytes."""
    setting = spark.conf.get(name).strip().lower()
    number, unit = re.match(r"(-?\d+)([kmgtp]?)", setting).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


def build_skew_join_condition(
    left_keys: Iterable[str], right_keys: Iterable[str]
) -> str:
    """Build an extra join condition that lets adaptive query execution (AQE) split a hot key.

    Spark splits a skewed partition only if both sides come directly from a shuffle and nothing
    downstream relies on the join's partitioning. An aggregation on the same keys immediately before
    or after the join prevents this. Adding a hash of the keys to the condition gives the join its
    own partitioning.
    """
    return f"xxhash64({', '.join(left_keys)}) = xxhash64({', '.join(right_keys)})"


def skew_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe join that lets AQE split hot keys. Key names and types must match."""
    left_types = dict(df.dtypes)
    right_types = dict(lookup.dtypes)
    if any(left_types[name] != right_types[name] for name in on):
        raise TypeError(
            f"equal values of different types hash differently; cast {list(on)} first"
        )
    aliases = {name: f"_lookup_{name}" for name in on}
    key_conditions = [f"{name} <=> {alias}" for name, alias in aliases.items()]
    condition = F.expr(
        " AND ".join(
            [build_skew_join_condition(aliases, aliases.values()), *key_conditions]
        )
    )
    joined = df.join(lookup.withColumnsRenamed(aliases), condition, how)
    return joined.drop(*aliases.values())


class SaltedPartitioner:
    """Partition rows once for both a join on an id and any grouping by keys that include the id.

    Rows of a hot id are salted by a hash of their keys, and the other side of the join is
    replicated for each salt. Only hot ids are broadcast: at most one per ``ROWS_PER_SHARE`` rows.
    """

    def __init__(self, df: DataFrame, id_col: str):
        self._column = id_col
        id_counts = df.groupBy(F.col(id_col).alias("_busy_id")).count()
        num_salts = F.ceil(F.col("count") / ROWS_PER_SHARE).alias("_shares")
        self._busy = checkpoint(
            id_counts.select("_busy_id", num_salts).filter("_shares > 1")
        )
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        self._tasks = max(df.count() // ROWS_PER_TASK + 1, parallelism)

    def deal(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Repartition by id and salt. Later steps whose keys include ``SHARE`` avoid a shuffle."""
        salt = F.pmod(F.xxhash64(*keys), "_shares").alias(SHARE)
        salted = self._with_shares(df, self._column).select(*df.columns, salt)
        return salted.repartition(self._tasks, self._column, SHARE)

    def repeat(self, lookup: DataFrame, id_col: str, name: str) -> DataFrame:
        """Replicate each row once per salt of its id, adding the salt as column ``name``."""
        salt = F.explode(F.sequence(F.lit(0), F.col("_shares") - 1)).alias(name)
        return self._with_shares(lookup, id_col).select(*lookup.columns, salt)

    def _with_shares(self, df: DataFrame, id_col: str) -> DataFrame:
        joined = df.join(
            F.broadcast(self._busy), F.expr(f"{id_col} = _busy_id"), "left"
        )
        return joined.fillna(1, ["_shares"])


def get_salt_columns(df: DataFrame) -> list[str]:
    """Return the salt columns, if any, to add to grouping keys to avoid another shuffle."""
    return [SHARE] if SHARE in df.columns else []


def add_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    having: Column | None = None,
) -> DataFrame:
    """Add group-level aggregates to each row, keeping only groups that satisfy ``having``.

    A window would shuffle each group to one task. Instead, rows are salted by a content hash and
    the aggregates are replicated once per salt present in the group. This distributes large groups
    at no extra cost to small ones. AQE handles any skew from large numbers of identical rows.
    """
    salted = df.withColumn("_salt", F.pmod(F.hash(*df.columns), F.lit(SALTS)))
    summary = salted.groupBy(*keys).agg(
        *aggregates, F.collect_set("_salt").alias("_salt")
    )
    if having is not None:
        summary = summary.filter(having)
    replicated = summary.withColumn("_salt", F.explode("_salt"))
    return skew_join(salted, replicated, [*keys, "_salt"], "inner").drop("_salt")
