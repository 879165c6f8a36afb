"""Predict case weights from case volume and the median density of the merchandise group.

Densities are medians on a log scale, which makes them robust to mistyped weights. Groups with few
weighed cases are shrunk towards the global density, and groups with none fall back to it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockmart.functions.numbers import all_positive_finite, clamp, shrink
from stockmart.operators.skew import skew_join
from stockmart.schemas import STOCK_KEY

CASE_DIMENSION_COLUMNS = ["case_height", "case_width", "case_length"]
# Prior weight of the global density within a group, as a pseudo-count of weighed cases.
PRIOR_CASES = 0.5
# Bound on log values so that exp() does not underflow or overflow a double.
_LOG_LIMIT = 700.0


def predict_weights(fact_df: DataFrame, may_train: Column) -> DataFrame:
    """Return a ``predicted_weight`` per case of known size, trained where ``may_train`` is true."""
    has_weight = all_positive_finite("case_weight")
    cases_df = fact_df.filter(all_positive_finite(*CASE_DIMENSION_COLUMNS)).select(
        *STOCK_KEY,
        "merchandise_group",
        F.when(has_weight, F.col("case_weight")).alias("known_weight"),
        (has_weight & may_train).alias("is_training"),
        sum(F.log(dimension) for dimension in CASE_DIMENSION_COLUMNS).alias(
            "log_volume"
        ),
    )

    training_df = cases_df.filter("is_training")
    median_density = F.percentile_approx(
        F.log("known_weight") - F.col("log_volume"), 0.5, 1000
    )
    global_density = F.coalesce(training_df.select(median_density).scalar(), F.lit(0.0))
    group_stats_df = training_df.groupBy("merchandise_group").agg(
        median_density.alias("density"), F.count("*").alias("cases")
    )

    density = shrink(F.col("density"), F.col("cases"), global_density, PRIOR_CASES)
    log_weight = F.col("log_volume") + density
    return skew_join(cases_df, group_stats_df, ["merchandise_group"], "left").select(
        *STOCK_KEY,
        "known_weight",
        "is_training",
        F.exp(clamp(log_weight, -_LOG_LIMIT, _LOG_LIMIT)).alias("predicted_weight"),
    )
