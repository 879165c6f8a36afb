"""Named inventory queries on a snapshot's fact table."""

from pyspark.sql import DataFrame, SparkSession

from stockmart.inventory import holdings, picking, risks
from stockmart.snapshot import Snapshot, Source


def stock_by_center_status(spark: SparkSession, source: Source) -> DataFrame:
    """Return stock per centre and status, with centre subtotals and a grand total."""
    return holdings.totals_by_status(Snapshot.of(spark, source).fact)


def merchandise_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Return stock totals for every combination of merchandise group, type and status."""
    return holdings.merchandise_totals(Snapshot.of(spark, source).fact)


def item_availability(spark: SparkSession, source: Source) -> DataFrame:
    """Return current units by status and the available-to-promise quantity per centre and item."""
    return holdings.availability(Snapshot.of(spark, source).fact)


def top_items_per_center(spark: SparkSession, source: Source) -> DataFrame:
    """Return the top ten items by stock quantity in each centre."""
    return holdings.top_items(Snapshot.of(spark, source).fact)


def location_load(spark: SparkSession, source: Source) -> DataFrame:
    """Return units, item count, weight and volume per location or container."""
    return holdings.load_per_location(Snapshot.of(spark, source).fact)


def stock_aging(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize each centre's stock by days since last activity."""
    snapshot = Snapshot.of(spark, source)
    return risks.summarize_by_age_band(snapshot.fact, snapshot.today)


def expiring_stock(spark: SparkSession, source: Source) -> DataFrame:
    """Return stock that has expired or will expire within 30 days."""
    snapshot = Snapshot.of(spark, source)
    return risks.find_expiring_stock(snapshot.fact, snapshot.today)


def locked_stock(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize problem and locked stock per centre and lock code."""
    return risks.summarize_locked_stock(Snapshot.of(spark, source).fact)


def recall_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group shipments that must be recalled together because their stock shared containers."""
    return risks.find_recall_groups(Snapshot.of(spark, source).fact)


def abc_classification(spark: SparkSession, source: Source) -> DataFrame:
    """Rank all items by units picked and classify them as fast, medium or slow movers."""
    return picking.abc_classes(Snapshot.of(spark, source).fact)


def picks_by_weekday_hour(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize last-pick activity by centre, weekday and hour."""
    snapshot = Snapshot.of(spark, source)
    return picking.last_pick_times(snapshot.fact, snapshot.dimensions)


def replenish_from_reserve(spark: SparkSession, source: Source) -> DataFrame:
    """Plan moves from reserve to cover each shortfall in active stock."""
    return picking.plan_replenishment(Snapshot.of(spark, source).fact)


def transfer_between_centers(spark: SparkSession, source: Source) -> DataFrame:
    """Plan transfers of surplus reserve to cover shortfalls that exceed a centre's own reserve."""
    return picking.plan_transfers(Snapshot.of(spark, source).fact)
