"""The fact table's four dimensions and the lookups for its eight surrogate keys."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockmart.functions.keys import coalesce_unknown
from stockmart.functions.times import parse_twelve_hour
from stockmart.operators.lookups import VersionedDimension, lookup_dates, lookup_times
from stockmart.operators.skew import SaltedPartitioner
from stockmart.schemas import CENTER
from stockmart.sources.inputs import Inputs

# Each role has a ``_datetime`` fact column, from which ``_date_sk`` and ``_time_sk`` are derived.
TIME_ROLES = ["last_pick", "expiration", "updated"]
DATE_KEYS = {f"{role}_date_sk": f"{role}_datetime" for role in TIME_ROLES}
TIME_KEYS = {f"{role}_time_sk": f"{role}_datetime" for role in TIME_ROLES}


@dataclass(frozen=True)
class Dimensions:
    """The site, item, date and time dimensions, in the schemas the lookup operators expect."""

    sites: VersionedDimension
    items: VersionedDimension
    calendar: DataFrame
    clock: DataFrame

    @classmethod
    def read(cls, inputs: Inputs) -> "Dimensions":
        return cls.of(
            *map(inputs.read, ["dim_site", "dim_item", "dim_calendar", "dim_time"])
        )

    @classmethod
    def of(
        cls,
        site_df: DataFrame,
        item_df: DataFrame,
        calendar_df: DataFrame,
        time_df: DataFrame,
    ) -> "Dimensions":
        """Build the dimensions from DataFrames with the declared input schemas."""
        second_of_day = parse_twelve_hour(F.col("time_12")).alias("second")
        return cls(
            _to_versioned_dimension(site_df, "site"),
            _to_versioned_dimension(item_df, "item"),
            calendar_df.selectExpr("day_date AS day", "calendar_sk AS surrogate_key"),
            time_df.select(second_of_day, F.col("time_sk").alias("surrogate_key")),
        )

    def unambiguous(self) -> "Dimensions":
        """Resolve overlapping versions to the highest surrogate key to prevent join fan-out."""
        return replace(self, sites=self.sites.flattened(), items=self.items.flattened())

    def for_item_shares(self, partitioner: SaltedPartitioner) -> "Dimensions":
        """Co-partition the item dimension with rows already salted and partitioned by item."""
        return replace(self, items=self.items.for_shares(partitioner))

    def lookup_site_key(
        self, df: DataFrame, time_col: str = "updated_datetime"
    ) -> DataFrame:
        """Add ``distribution_center_sk`` for each valid site version, or -1 if none matches."""
        joined_df = self.sites.lookup(
            df, CENTER, time_col, distribution_center_sk="surrogate_key"
        )
        return joined_df.withColumn(
            "distribution_center_sk", coalesce_unknown(joined_df.distribution_center_sk)
        )

    def lookup_item_key(
        self, df: DataFrame, time_col: str = "updated_datetime"
    ) -> DataFrame:
        """Add ``item_sk`` for each valid item version, or null if none matches."""
        return self.items.lookup(df, "item_id", time_col, item_sk="surrogate_key")

    def lookup_date_keys(self, df: DataFrame) -> DataFrame:
        return lookup_dates(df, self.calendar, DATE_KEYS)

    def lookup_time_keys(self, df: DataFrame) -> DataFrame:
        return lookup_times(df, self.clock, TIME_KEYS)

    def lookup_all_keys(self, conformed_df: DataFrame) -> DataFrame:
        """Add all eight surrogate keys to rows that use the fact table's column names."""
        return (
            conformed_df.transform(self.lookup_site_key)
            .transform(self.lookup_item_key)
            .transform(self.lookup_date_keys)
            .transform(self.lookup_time_keys)
        )


def _to_versioned_dimension(df: DataFrame, prefix: str) -> VersionedDimension:
    return VersionedDimension(
        df.selectExpr(
            f"{prefix}_sk AS surrogate_key",
            f"{prefix}_id AS natural_id",
            "record_eff_start_dttm AS valid_from",
            "record_eff_end_dttm AS valid_to",
        )
    )
