"""Hourly incremental load of a single feed file."""

from stockmart.loads.upsert import plan_upsert
from stockmart.plans import fact_rows
from stockmart.plans.feed import FeedFile
from stockmart.run import Run
from stockmart.sources.inputs import Inputs
from stockmart.sources.shared import Staging
from stockmart.sources.warehouse import Warehouse


def load_file(
    warehouse: Warehouse,
    inputs: Inputs,
    file: FeedFile,
    run: Run,
    deduplicate: bool = False,
) -> tuple[int, int]:
    """Upsert one file into the fact table and return the inserted and updated row counts.

    Raises ``LoadRefused`` without modifying the table if the merge is ambiguous or a
    required value is missing. The caller is responsible for updating the ledger.
    """
    with Staging(warehouse.spark) as staging:
        incoming_df = staging.stage(
            fact_rows.build_from_files(inputs, [file], run, deduplicate)
        )
        upsert = plan_upsert(warehouse.fact, incoming_df, staging)
        upsert.write()
    return upsert.inserted, upsert.updated
