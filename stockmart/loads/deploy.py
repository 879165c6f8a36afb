"""Set up a warehouse and migrate existing tables into it."""

from pyspark.sql import DataFrame

from stockmart.control.dependencies import register
from stockmart.errors import LoadRefused
from stockmart.plans.fact_rows import add_row_hash
from stockmart.schemas import FACT_NAME, FEED_NAME
from stockmart.sources.warehouse import Warehouse


def set_up(warehouse: Warehouse) -> str:
    """Register the fact table's upstream, publish its range function and view, and return the view name."""
    register(warehouse.dependencies, FACT_NAME, [FEED_NAME])
    warehouse.publish_range_function()
    return warehouse.publish_view()


def require_unused(warehouse: Warehouse) -> None:
    """Reject a warehouse with a non-empty ledger, which would not match an imported fact table."""
    if not warehouse.ledger.read().isEmpty():
        raise LoadRefused(f"{warehouse.root} is in use; choose a new warehouse")


def move_in(
    warehouse: Warehouse,
    fact: DataFrame,
    ledger: DataFrame | None = None,
    dependencies: DataFrame | None = None,
    daily_counts: DataFrame | None = None,
) -> None:
    """Import tables exported from another system.

    Engines format numbers and timestamps differently, so row hashes are recomputed. Otherwise the
    next load would treat every matched row as changed. The ledger is written last so that a failed
    import can be retried.
    """
    require_unused(warehouse)
    warehouse.fact.replace(add_row_hash(fact))
    if dependencies is not None:
        warehouse.dependencies.append(dependencies)
    if daily_counts is not None:
        warehouse.daily_counts.replace(daily_counts)
    if ledger is not None:
        warehouse.ledger.append(ledger)
