"""Named estimation and ML queries on a snapshot. Models are evaluated on held-out dates."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockmart.estimates import quantity_anomalies, reject_model, sketches
from stockmart.estimates.case_weights import predict_weights
from stockmart.estimates.item_segments import cluster_items
from stockmart.estimates.pick_forecast import forecast_week_ahead
from stockmart.estimates.sampling import sample_stratified_keys
from stockmart.functions.times import time_literal
from stockmart.plans import feed
from stockmart.schemas import FILE_KEY, STOCK_KEY
from stockmart.snapshot import Snapshot, Source
from stockmart.sources.warehouse import Warehouse


def approx_distinct_stock(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct records and items per day, week and overall from stored daily sketches."""
    summaries = sketches.daily_summaries(Snapshot.of(spark, source).accepted)
    return sketches.distinct_per_period(
        Warehouse.fresh(spark).save("daily_summaries", summaries)
    )


def approx_quantity_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate quantiles of reported quantities per centre and status."""
    return sketches.quantity_quantiles(Snapshot.of(spark, source).accepted)


def heavy_hitter_items(spark: SparkSession, source: Source) -> DataFrame:
    """Return items that account for more than 0.2% of accepted feed rows."""
    return sketches.heavy_hitters(Snapshot.of(spark, source).accepted)


def cycle_count_sample(spark: SparkSession, source: Source) -> DataFrame:
    """Draw a deterministic 2% sample of stock keys per centre and status for cycle counting."""
    return sample_stratified_keys(Snapshot.of(spark, source).fact)


def forecast_daily_picks(
    spark: SparkSession, source: Source, start_date: date = date(2024, 1, 24)
) -> DataFrame:
    """Return forecast and actual picks per centre for the week beginning on ``start_date``."""
    return forecast_week_ahead(Snapshot.of(spark, source).accepted, start_date)


def predict_quality_reject(
    spark: SparkSession, source: Source, train_before: date = date(2024, 1, 25)
) -> DataFrame:
    """Train on files before the cutoff and predict upstream rejection probability for the rest."""
    feed_df = Snapshot.of(spark, source).feed
    is_train = F.col("source_filedate") < time_literal(train_before)
    model = reject_model.RejectModel.fit(feed_df.filter(is_train))
    return feed.add_stock_key(feed_df.filter(~is_train)).select(
        *STOCK_KEY, *FILE_KEY, reject_model.label(), model.score().alias("reject_score")
    )


def impute_case_weight(
    spark: SparkSession, source: Source, train_before: date = date(2024, 1, 15)
) -> DataFrame:
    """Predict the weight of every case of known size, training on rows before the cutoff."""
    is_train = F.col("source_created_date") < time_literal(train_before)
    return predict_weights(Snapshot.of(spark, source).fact, may_train=is_train)


def segment_items(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster items into four segments by stocking breadth, units held and units picked."""
    return cluster_items(Snapshot.of(spark, source).fact)


def detect_quantity_anomalies(spark: SparkSession, source: Source) -> DataFrame:
    """Flag accepted feed rows whose quantity is anomalous relative to the item's baseline."""
    df = Snapshot.of(spark, source).accepted
    return quantity_anomalies.flag_quantities(
        df, quantity_anomalies.compute_item_baselines(df)
    )
