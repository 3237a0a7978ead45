"""Names, schemas and keys of every table that the jobs read or write."""

from dataclasses import dataclass, replace

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema, key and sort order.

    Upserts replace rows by ``key``, whose first column must not be null. Files are sorted by
    ``sort_by`` to enable data skipping for filters on those columns.
    """

    name: str
    schema: StructType
    key: tuple[str, ...]
    sort_by: tuple[str, ...] = ()

    @property
    def required_column(self) -> str:
        return self.key[0]

    @property
    def column_names(self) -> list[str]:
        return self.schema.fieldNames()

    def named(self, name: str) -> "TableSpec":
        """Return the spec for a working table with the same schema and key."""
        return TableSpec(name, self.schema, self.key)

    def plus(self, **types: DataType) -> "TableSpec":
        return replace(
            self, schema=StructType(self.schema.fields + columns(**types).fields)
        )


# Raw inputs.

# Top-level keys of a feed line that map to columns in the raw log.
FEED_ENVELOPE = (
    "event_id",
    "event_type",
    "event_time",
    "vendor",
    "payload",
    "ingested_at",
)

FEED_LINES = TableSpec(
    "feed_lines",
    columns(line_id=LONG, feed_date=DATE, line_text=STRING),
    key=("line_id",),
)

EXPORT_FILES = TableSpec(
    "export_files", columns(file_path=STRING, file_text=STRING), key=("file_path",)
)

FX_RATES = TableSpec(
    "fx_rates", columns(rate_date=DATE, usdngn=INT), key=("rate_date",)
)

# The raw log and its auxiliary tables.

EVENTS_RAW = TableSpec(
    "events_raw",
    columns(
        event_id=STRING,
        event_type=STRING,
        event_time=STRING,
        vendor=STRING,
        payload=STRING,
        ingested_at=TIMESTAMP,
    ),
    key=("event_id",),
)

LOGGED_IDS = TableSpec(
    "logged_ids",
    columns(event_id=STRING, ingested_at=TIMESTAMP, source_file=STRING, feed_date=DATE),
    key=("event_id",),
)

FEED_REJECTS = TableSpec(
    "feed_rejects",
    columns(
        feed_date=DATE,
        source_file=STRING,
        line_id=LONG,
        reason=STRING,
        line_text=STRING,
    ),
    key=("feed_date", "source_file"),
)

# ``element_no`` identifies a rejected element; a rejected file's text is split into numbered parts.
EXPORT_REJECTS = TableSpec(
    "export_rejects",
    columns(
        file_path=STRING,
        element_no=INT,
        part_no=INT,
        reason=STRING,
        rejected_text=STRING,
    ),
    key=("file_path",),
)

LOAD_METRICS = TableSpec(
    "load_metrics",
    columns(
        run_time=TIMESTAMP,
        source_kind=STRING,
        source_name=STRING,
        total_count=LONG,
        blank_count=LONG,
        rejected_count=LONG,
        inserted_count=LONG,
        duplicate_count=LONG,
    ),
    key=("run_time", "source_kind", "source_name"),
)

# The star schema.

FACT_ORDERS = TableSpec(
    "fact_orders",
    columns(
        order_id=STRING,
        customer_id=STRING,
        vendor_id=STRING,
        status=STRING,
        gross_amount=DOUBLE,
        currency=STRING,
        created_at=TIMESTAMP,
        updated_at=TIMESTAMP,
        _ingested_at=TIMESTAMP,
    ),
    key=("order_id",),
    sort_by=("created_at",),
)

FACT_PAYMENTS = TableSpec(
    "fact_payments",
    columns(
        payment_id=STRING,
        order_id=STRING,
        vendor_id=STRING,
        status=STRING,
        amount=DOUBLE,
        currency=STRING,
        payment_method=STRING,
        attempted_at=TIMESTAMP,
        _ingested_at=TIMESTAMP,
    ),
    key=("payment_id",),
    sort_by=("attempted_at",),
)

FACT_REFUNDS = TableSpec(
    "fact_refunds",
    columns(
        refund_id=STRING,
        order_id=STRING,
        payment_id=STRING,
        vendor_id=STRING,
        amount=DOUBLE,
        currency=STRING,
        reason=STRING,
        refunded_at=TIMESTAMP,
        _ingested_at=TIMESTAMP,
    ),
    key=("refund_id",),
    sort_by=("refunded_at",),
)

FACT_SHIPMENTS = TableSpec(
    "fact_shipments",
    columns(
        shipment_id=STRING,
        order_id=STRING,
        vendor_id=STRING,
        status=STRING,
        carrier=STRING,
        dispatched_at=TIMESTAMP,
        delivered_at=TIMESTAMP,
        _ingested_at=TIMESTAMP,
    ),
    key=("shipment_id",),
    sort_by=("dispatched_at",),
)

# Keyed by date only, because all vendor rows for a date are replaced together.
FACT_ORDER_DAILY = TableSpec(
    "fact_order_daily",
    columns(
        report_date=DATE,
        vendor_id=STRING,
        total_orders=LONG,
        gross_revenue=DOUBLE,
        total_refunds=DOUBLE,
        net_revenue=DOUBLE,
        successful_payments=LONG,
        failed_payments=LONG,
        _computed_at=TIMESTAMP,
    ),
    key=("report_date",),
    sort_by=("report_date",),
)

DIM_DATE = TableSpec(
    "dim_date",
    columns(
        date_key=DATE,
        day_of_week=STRING,
        week_number=LONG,
        month=LONG,
        month_name=STRING,
        quarter=LONG,
        year=LONG,
        is_weekend=BOOLEAN,
    ),
    key=("date_key",),
)

DIM_CUSTOMER = TableSpec(
    "dim_customer",
    columns(
        customer_id=STRING,
        first_order_date=TIMESTAMP,
        customer_name=STRING,
        email=STRING,
        country=STRING,
    ),
    key=("customer_id",),
)

DIM_VENDOR = TableSpec(
    "dim_vendor",
    columns(vendor_id=STRING, vendor_name=STRING, country=STRING, category=STRING),
    key=("vendor_id",),
)

DIM_PRODUCT = TableSpec(
    "dim_product",
    columns(
        product_id=STRING,
        product_name=STRING,
        category=STRING,
        vendor_id=STRING,
        unit_price=DOUBLE,
    ),
    key=("product_id",),
)

FACTS = (FACT_ORDERS, FACT_PAYMENTS, FACT_REFUNDS, FACT_SHIPMENTS)

# Tables created when a warehouse is initialized. The vendor dimension is created on its first refresh.
STAR_SCHEMA = (*FACTS, FACT_ORDER_DAILY, DIM_CUSTOMER, DIM_PRODUCT, DIM_DATE)

# Working tables for the batch loads.

STAGED_ORDERS = replace(
    FACT_ORDERS.plus(row_id=LONG), name="staged_orders", key=("row_id",)
)

ORDERS_STAGING = FACT_ORDERS.named("fact_orders_staging")

LOAD_ALERTS = TableSpec(
    "load_alerts",
    columns(entity=STRING, ingest_date=DATE, event_count=LONG, anomalous_count=LONG),
    key=("entity", "ingest_date"),
)

LOAD_AUDIT = LOAD_ALERTS.named("load_audit").plus(halted=BOOLEAN, loaded_count=LONG)

# Batches halted by a nightly run. Each covers one entity and date within the run's ingestion time range.
HALTED_BATCHES = replace(
    LOAD_ALERTS.plus(
        ingested_after=TIMESTAMP, ingested_until=TIMESTAMP, released_at=TIMESTAMP
    ),
    name="halted_batches",
    key=("entity", "ingest_date", "ingested_until"),
)

# Event ordering keys for the loaded versions of each order. Rerunning a load may add duplicates.
LOADED_ORDER_EVENTS = TableSpec(
    "loaded_order_events",
    columns(
        order_id=STRING, event_at=TIMESTAMP, ingested_at=TIMESTAMP, event_id=STRING
    ),
    key=("order_id",),
)

RELEASED_RECORDS = TableSpec(
    "released_records",
    columns(released_at=TIMESTAMP, entity=STRING, record_id=STRING, outcome=STRING),
    key=("released_at", "entity", "record_id"),
)

CORRECTIONS = TableSpec(
    "corrections",
    columns(
        key_lists=STRING,
        entity=STRING,
        record_id=STRING,
        outcome=STRING,
        old_amount=DOUBLE,
        new_amount=DOUBLE,
    ),
    key=("key_lists", "entity", "record_id"),
)
