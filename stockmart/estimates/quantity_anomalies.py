"""Detect feed rows whose quantity is anomalous for their item.

Each item's baseline level and spread come from the median and upper quartile of its log
quantities, which are robust to outliers. Items with few observations are shrunk towards the
feed-wide statistics, so even an item with a single observation can be scored.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockmart.functions.numbers import shrink
from stockmart.operators.skew import skew_join
from stockmart.schemas import FILE_KEY, STOCK_KEY

# Prior weight of the feed-wide statistics for an item, as a pseudo-count of observations.
PRIOR_REPORTS = 10
# Prevents every small increase from being flagged for an item with a constant quantity.
MIN_SPREAD = 0.3
# Distance from median to quartile in a normal distribution, in standard deviations.
_NORMAL_QUARTILE_Z = 0.6745


def compute_item_baselines(accepted_df: DataFrame) -> DataFrame:
    """Compute the log-scale ``level`` and ``spread`` of each item's ``stock`` and ``receipt``.

    A null received quantity defaults to the row's current quantity.
    """
    quantities = {"stock": F.col("qty"), "receipt": F.coalesce("origqty", "qty")}
    in_stock_df = accepted_df.filter(F.col("qty") > 0)
    quartiles = F.struct(
        *[
            F.percentile_approx(F.log(quantity), [0.5, 0.75], 200).alias(name)
            for name, quantity in quantities.items()
        ]
    )

    def build_baseline(name: str) -> Column:
        observed = F.col("own")[name]
        prior = F.col("overall")[name]
        level, q3 = (
            shrink(observed[i], F.col("reports"), prior[i], PRIOR_REPORTS)
            for i in (0, 1)
        )
        spread = F.greatest((q3 - level) / _NORMAL_QUARTILE_Z, F.lit(MIN_SPREAD))
        return F.struct(level.alias("level"), spread.alias("spread")).alias(name)

    return (
        in_stock_df.groupBy("item_id")
        .agg(quartiles.alias("own"), F.count("*").alias("reports"))
        .withColumn("overall", in_stock_df.select(quartiles).scalar())
        .select("item_id", *map(build_baseline, quantities))
    )


def flag_quantities(
    accepted_df: DataFrame,
    baselines_df: DataFrame,
    max_score: float = 3.5,
    max_growth: float = 5.0,
) -> DataFrame:
    """Return anomalous rows with the item's ``usual_qty``, a ``score`` and a ``reason``.

    The score is a robust z-score of the log quantity. The reason is 'negative'; 'above_usual' if
    the score exceeds ``max_score`` and no normal-sized receipt explains it; or 'above_receipt' if
    the quantity exceeds ``max_growth`` times the units received, as with a mistyped extra digit.
    """
    qty, received_qty = F.col("qty"), F.col("origqty")
    score = (F.log(qty) - F.col("stock.level")) / F.col("stock.spread")
    receipt_score = (F.log(received_qty) - F.col("receipt.level")) / F.col(
        "receipt.spread"
    )
    explained_by_receipt = (
        (qty <= received_qty) & (receipt_score <= max_score)
    ).eqNullSafe(True)
    reason = (
        F.when(qty < 0, "negative")
        .when((score > max_score) & ~explained_by_receipt, "above_usual")
        .when((received_qty > 0) & (qty > received_qty * max_growth), "above_receipt")
    )
    return (
        skew_join(accepted_df, baselines_df, ["item_id"], "left")
        .select(
            *STOCK_KEY,
            *FILE_KEY,
            "updatetime",
            "qty",
            "origqty",
            F.exp("stock.level").alias("usual_qty"),
            score.alias("score"),
            reason.alias("reason"),
        )
        .filter(F.col("reason").isNotNull())
    )
