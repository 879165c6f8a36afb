"""Logistic regression that predicts the result of the upstream data quality check."""

import math
from dataclasses import dataclass
from datetime import timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockmart.functions.keys import is_blank
from stockmart.functions.numbers import all_positive_finite, total
from stockmart.plans.feed import LOOKBACK_YEARS, MEASUREMENTS, passes_quality
from stockmart.schemas import KNOWN_PARENT_TYPES, KNOWN_STATUSES
from stockmart.sources.shared import checkpoint

FAILING_VERDICT = "No"


def label() -> Column:
    """Return 1 if the row failed validation, 0 if it passed, and null for any other flag."""
    failed = F.col("dq_validation_flag") == FAILING_VERDICT
    return F.when(failed, 1).when(passes_quality(), 0).cast("bigint").alias("label")


def build_features() -> dict[str, Column]:
    """Build binary data quality features. None uses the validation flag, avoiding label leakage."""
    qty, received_qty = F.col("qty"), F.col("origqty")
    updated_at = F.col("updatetime")
    delivered_at = F.col("source_filedate")
    checks = {
        "no_quantity": qty.isNull(),
        "negative_quantity": qty < 0,
        "no_receipt": received_qty.isNull() | (received_qty == 0),
        "more_than_received": qty > received_qty,
        "far_more_than_received": qty / 10 > received_qty,
        "more_than_picks_leave": qty > F.try_subtract(received_qty, "pickqty"),
        "thousands_of_units": qty >= 2000,
        "over_allocated": F.col("allocqty") > qty,
        "no_center": is_blank(F.col("dc_identifier")),
        "no_sequence_number": F.col("idx").isNull(),
        "no_item": is_blank(F.col("sku")),
        "unknown_status": ~F.col("status").isin(KNOWN_STATUSES).eqNullSafe(True),
        "unknown_parent_type": ~F.col("parenttype")
        .isin(KNOWN_PARENT_TYPES)
        .eqNullSafe(True),
        "no_parent": is_blank(F.col("parentname")),
        "unmeasured": ~all_positive_finite(*MEASUREMENTS),
        "no_update_time": updated_at.isNull(),
        "updated_after_delivery": updated_at > delivered_at,
        "a_day_late": updated_at < delivered_at - F.lit(timedelta(days=1)),
        "a_week_late": updated_at < delivered_at - F.lit(timedelta(weeks=1)),
        "before_the_lookback": F.year(updated_at)
        < F.year(delivered_at) - LOOKBACK_YEARS,
        "picked_after_update": F.col("lastpicktime") > updated_at,
        "expired": F.col("expirationdate") < updated_at,
    }
    return {name: check.eqNullSafe(True).cast("int") for name, check in checks.items()}


@dataclass(frozen=True)
class RejectModel:
    """Fitted intercept and per-feature weights for the log-odds of a validation failure."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(cls, feed: DataFrame) -> "RejectModel":
        """Fit the model on labelled rows.

        A single scan counts rows per label and feature combination. Using those counts as sample
        weights gives the same fit, and the optimiser's input does not grow with the row count.
        """
        features = build_features()
        train_df = checkpoint(
            feed.groupBy(
                label(), *[value.alias(name) for name, value in features.items()]
            )
            .count()
            .filter(F.col("label").isNotNull())
        )
        class_counts = [
            total("count", where=F.col("label") == value) for value in (0, 1)
        ]
        passed_count, failed_count = train_df.agg(*class_counts).first()
        if not (passed_count and failed_count):
            return cls(math.log((failed_count + 1) / (passed_count + 1)), {})

        assembler = VectorAssembler(inputCols=list(features), outputCol="features")
        regression = LogisticRegression(weightCol="count", regParam=1e-3, tol=1e-4)
        model = regression.fit(assembler.transform(train_df))
        return cls(
            model.intercept, dict(zip(features, model.coefficients.toArray().tolist()))
        )

    def score(self) -> Column:
        """Return a feed row's failure probability. Never null, and usable in streaming queries."""
        features = build_features()
        terms = (features[name] * weight for name, weight in self.weights.items())
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))
