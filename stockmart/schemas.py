"""Table schemas, key definitions and column groups."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BINARY = BinaryType()
DATE = DateType()
DECIMAL = DecimalType(17, 3)
DOUBLE = DoubleType()
STRING = StringType()
TIME = TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


def _nullable_field(name: str, dtype: DataType, description: str) -> StructField:
    return StructField(name, dtype, True, {"comment": description})


def _required_field(name: str, dtype: DataType, description: str) -> StructField:
    return StructField(name, dtype, False, {"comment": description})


def get_column_range(schema: StructType, first: str, last: str) -> list[str]:
    """Return the column names from ``first`` to ``last`` inclusive, in schema order."""
    return schema.names[schema.names.index(first) : schema.names.index(last) + 1]


FEED = _build_schema(
    dc_identifier=STRING,
    idx=BIGINT,
    sku=STRING,
    status=STRING,
    parentname=STRING,
    parenttype=STRING,
    qty=BIGINT,
    origqty=BIGINT,
    pickqty=BIGINT,
    allocqty=BIGINT,
    lastpicktime=TIME,
    flags=BIGINT,
    lockcode=STRING,
    asn=STRING,
    po=STRING,
    merchgroup=STRING,
    merchtype=STRING,
    caseweight=DOUBLE,
    caseheight=DOUBLE,
    casewidth=DOUBLE,
    caselength=DOUBLE,
    expirationdate=TIME,
    updatetime=TIME,
    source_systemname=STRING,
    dq_validation_flag=STRING,
    batch_id=BIGINT,
    source_filedate=TIME,
    ingest_date=TIME,
)

LEGACY = _build_schema(
    zdc_id=STRING,
    zidx=STRING,
    zsku=STRING,
    zstatus=STRING,
    zparna=STRING,
    zpartyp=STRING,
    zqty=DECIMAL,
    zorgqty=DECIMAL,
    zpickqty=DECIMAL,
    zallocqty=DECIMAL,
    zlaspitime=STRING,
    zflags=STRING,
    zlockcode=STRING,
    zasn=STRING,
    zpo=STRING,
    zmergrp=STRING,
    zmertyp=STRING,
    zcaseweig=DECIMAL,
    zcaseheig=DECIMAL,
    zcasewid=DECIMAL,
    zcaselen=DECIMAL,
    zexpdat=STRING,
    zupdtime=STRING,
    ingest_date=TIME,
)

FACT = StructType(
    [
        _required_field(
            "distribution_center_sk", BIGINT, "Centre version at the update; -1 if none"
        ),
        _required_field(
            "distribution_center_id", STRING, "Centre code, zero-padded to 4 characters"
        ),
        _required_field(
            "stock_sequence_num",
            BIGINT,
            "Record number within the centre; -1 if absent",
        ),
        _nullable_field("item_sk", BIGINT, "Item version at the update; null if none"),
        _required_field("item_id", STRING, "Item code as the source spells it"),
        _required_field(
            "stock_status", STRING, "Normally Active, Reserve, On Way or Problem"
        ),
        _nullable_field(
            "parent_name", STRING, "Location or container that holds the stock"
        ),
        _nullable_field(
            "parent_type",
            STRING,
            "Kind of holder: location (PL), carton (RC), tote (TT)",
        ),
        _nullable_field("stock_qty", BIGINT, "Units on hand"),
        _nullable_field("original_qty", BIGINT, "Units received"),
        _nullable_field("pick_qty", BIGINT, "Units picked so far"),
        _nullable_field("allocation_qty", BIGINT, "Units promised to orders"),
        _nullable_field("last_pick_date_sk", BIGINT, "Calendar key of the last pick"),
        _nullable_field(
            "last_pick_time_sk", BIGINT, "Time-of-day key of the last pick"
        ),
        _nullable_field(
            "last_pick_datetime", TIME, "Last pick; null or 0001-01-01 if never picked"
        ),
        _nullable_field("flags", BIGINT, "Bit field of the source system"),
        _nullable_field("lock_code", STRING, "Why the stock is on hold, if it is"),
        _nullable_field(
            "advanced_shipping_notice", STRING, "Notice of the shipment that brought it"
        ),
        _nullable_field(
            "purchase_order", STRING, "Order under which the stock was bought"
        ),
        _nullable_field("merchandise_group", STRING, "Product family of the item"),
        _nullable_field(
            "merchandise_type",
            STRING,
            "Kind of assortment, such as regular or seasonal",
        ),
        _nullable_field("case_weight", DOUBLE, "Weight of one case; 0.0 if unknown"),
        _nullable_field("case_height", DOUBLE, "Height of one case; 0.0 if unknown"),
        _nullable_field("case_width", DOUBLE, "Width of one case; 0.0 if unknown"),
        _nullable_field("case_length", DOUBLE, "Length of one case; 0.0 if unknown"),
        _nullable_field("expiration_date_sk", BIGINT, "Calendar key of the expiry"),
        _nullable_field("expiration_time_sk", BIGINT, "Time-of-day key of the expiry"),
        _nullable_field(
            "expiration_datetime", TIME, "Expiry; null or 0001-01-01 if there is none"
        ),
        _nullable_field("updated_date_sk", BIGINT, "Calendar key of the update"),
        _nullable_field("updated_time_sk", BIGINT, "Time-of-day key of the update"),
        _nullable_field(
            "updated_datetime", TIME, "When the source last touched the record"
        ),
        _required_field(
            "record_type1_hashvalue", BINARY, "SHA-256 of the tracked columns, 32 bytes"
        ),
        _required_field(
            "batch_id", BIGINT, "Feed batch of the last change; -1 for the history load"
        ),
        _nullable_field(
            "source_system_name", STRING, "System that first reported the stock key"
        ),
        _required_field(
            "source_created_date", TIME, "Update time at insert; decides the stored day"
        ),
        _nullable_field("source_updated_date", TIME, "Update time at the last change"),
        _nullable_field(
            "source_created_by", STRING, "Source user at insert; loads write null"
        ),
        _nullable_field(
            "source_updated_by",
            STRING,
            "Source user at the last change; loads write null",
        ),
        _required_field(
            "pz_created_date", TIME, "Clock of the load that inserted the row"
        ),
        _required_field(
            "pz_updated_date", TIME, "Clock of the load that last changed the row"
        ),
        _required_field(
            "pz_created_by", STRING, "Actor of the load; rewritten with every change"
        ),
        _required_field(
            "pz_updated_by", STRING, "Actor of the load that last changed the row"
        ),
    ]
)

ROW_HASH = "record_type1_hashvalue"

# Fact schema exposed to consumers and exports.
PUBLISHED_FACT = StructType([field for field in FACT if field.name != ROW_HASH])

SITES = _build_schema(
    site_sk=BIGINT, site_id=STRING, record_eff_start_dttm=TIME, record_eff_end_dttm=TIME
)
ITEMS = _build_schema(
    item_sk=BIGINT, item_id=STRING, record_eff_start_dttm=TIME, record_eff_end_dttm=TIME
)
CALENDAR = _build_schema(calendar_sk=BIGINT, day_date=DATE)
TIMES_OF_DAY = _build_schema(time_sk=BIGINT, time_12=STRING)
STATUSES = _build_schema(status=STRING, status_code=BIGINT)

LEDGER = _build_schema(
    process=STRING,
    data_datetime=TIME,
    batch_id=BIGINT,
    logged_at=TIME,
    started_at=TIME,
    ended_at=TIME,
)
DEPENDENCIES = _build_schema(table_name=STRING, dependent_table_name=STRING)
DAILY_COUNTS = _build_schema(
    dataset=STRING, table_name=STRING, count_day=DATE, row_count=BIGINT
)


def build_stock_schema(*names: str, **extra_columns: DataType) -> StructType:
    """Build a schema from the named feed or fact columns, followed by ``extra_columns``."""
    dtype_by_name = {field.name: field.dataType for field in [*FEED, *FACT]}
    return _build_schema(
        **{name: dtype_by_name[name] for name in names}, **extra_columns
    )


# Feed and fact table names, also used as process names in the control tables.
FEED_NAME = "raw_stock"
FACT_NAME = "fact_stock"

CENTER = "distribution_center_id"
RECORD_KEY = [CENTER, "stock_sequence_num", "item_id"]
STOCK_KEY = [*RECORD_KEY, "stock_status"]
FILE_KEY = ["batch_id", "source_filedate"]

# Attribute columns that the feed provides for each stock key.
FEED_PAYLOAD = get_column_range(FEED, "parentname", "updatetime")
# A change in any of these columns causes a merge to update the existing row.
TRACKED_COLUMNS = [
    "distribution_center_sk",
    "item_sk",
    *get_column_range(FACT, "parent_name", "updated_datetime"),
]
# Set on insert and never updated, so a row stays in its original date partition.
INSERT_ONLY_COLUMNS = ["source_system_name", "source_created_date", "pz_created_date"]
# Hash, identifier and time columns whose values are mostly unique within a date partition.
HIGH_CARDINALITY_COLUMNS = [
    ROW_HASH,
    "stock_sequence_num",
    "item_sk",
    "item_id",
    "parent_name",
    "advanced_shipping_notice",
    "purchase_order",
    "last_pick_time_sk",
    "last_pick_datetime",
    "updated_time_sk",
    "updated_datetime",
    "source_created_date",
    "source_updated_date",
]

# The documented values, which the loads do not enforce.
KNOWN_STATUSES = ["Active", "Reserve", "On Way", "Problem"]
KNOWN_PARENT_TYPES = ["PL", "RC", "TT"]
# Statuses of stock that has been put away and can be sold.
ON_HAND_STATUSES = ["Active", "Reserve"]
