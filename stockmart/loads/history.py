"""One-off historical load from the legacy system's extract."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockmart.errors import LoadRefused
from stockmart.plans import fact_rows, legacy
from stockmart.plans.dimensions import Dimensions
from stockmart.run import Run
from stockmart.sources.inputs import Inputs
from stockmart.sources.shared import Staging
from stockmart.sources.warehouse import Warehouse

# Lineage values that identify fact rows loaded from the legacy extract.
HISTORY_BATCH_ID = -1
HISTORY_SOURCE_SYSTEM = "HANA"


def build_history_rows(inputs: Inputs, run: Run, staging: Staging) -> DataFrame:
    """Build fact rows from the highest-priority legacy row for each stock key.

    Raises ``LoadRefused`` if a selected row has a malformed value. Rows with a malformed
    sequence number are deduplicated separately, so one always remains and fails validation.
    """
    candidates_df = legacy.candidates(
        inputs.read("legacy_stock"), inputs.read("stock_status"), run.today
    )
    deduped_df = staging.stage(
        legacy.conform(legacy.deduplicate_by_priority(candidates_df))
    )
    malformed_count = deduped_df.filter("malformed").count()
    if malformed_count:
        raise LoadRefused(
            f"{malformed_count} stock keys of the legacy extract have malformed values"
        )

    history_df = deduped_df.drop("malformed").withColumns(
        {
            "batch_id": F.lit(HISTORY_BATCH_ID).cast("bigint"),
            "source_system_name": F.lit(HISTORY_SOURCE_SYSTEM),
        }
    )
    return fact_rows.add_fact_columns(history_df, Dimensions.read(inputs), run)


def load_history(warehouse: Warehouse, inputs: Inputs, run: Run) -> None:
    """Overwrite the fact table with the legacy extract. A rejected or failed load leaves it unchanged.

    The ledger is not updated, so running this after hourly loads permanently discards their
    changes. Use ``rebuild`` to replay them.
    """
    with Staging(warehouse.spark) as staging:
        warehouse.fact.replace(build_history_rows(inputs, run, staging))
