"""Order state: event aggregation, upserts from staging, point-in-time snapshots and status history."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.entities import ORDER, Entity
from ordermart.functions.fields import normalize_status
from ordermart.functions.money import nan_to_null
from ordermart.functions.times import timestamp_literal
from ordermart.operators.dedupe import keep_last
from ordermart.operators.merge import build_upsert_rows, stored
from ordermart.operators.ordered import OrderedGroups
from ordermart.plans.events import EVENT_ORDER
from ordermart.plans.normalize import read_versions
from ordermart.schemas import FACT_ORDERS

# Columns that an upsert may update on an existing order, and those it must preserve.
MUTABLE_COLUMNS = ("status", "gross_amount", "updated_at", "_ingested_at")
IMMUTABLE_COLUMNS = ("customer_id", "vendor_id", "currency", "created_at")


def aggregate_order_state(events: DataFrame, entity: Entity = ORDER) -> DataFrame:
    """Build each order's full state from all its events, so partial updates don't erase earlier values.

    This is a single aggregation that is independent of arrival order, so it also supports streaming.
    """
    states = (
        read_versions(events, entity)
        .groupBy("order_id")
        .agg(order_state_agg().alias("state"))
    )
    return states.select("order_id", "state.*")


def order_state_agg(predicate: str = "true") -> Column:
    """Aggregate the order versions that match the SQL ``predicate`` into a state struct.

    Customer, vendor and creation time come from the first version with a creation time. Status and
    update time each take the last non-null value. Amount and currency always come from the same version.
    """
    sort_keys = ", ".join(EVENT_ORDER)

    def last_non_null(column: str, value_expr: str) -> str:
        return f"max_by({value_expr}, CASE WHEN {predicate} AND {column} IS NOT NULL THEN struct({sort_keys}) END)"

    creation = f"""min_by(struct(customer_id, vendor_id, created_at),
                        CASE WHEN {predicate} THEN struct(created_at IS NULL, {sort_keys}) END)"""
    price = last_non_null("gross_amount", "struct(gross_amount, currency)")
    return F.expr(f"""struct({creation}.customer_id AS customer_id,
                   {creation}.vendor_id AS vendor_id,
                   {last_non_null("status", "status")} AS status,
                   {price}.gross_amount AS gross_amount,
                   {price}.currency AS currency,
                   {creation}.created_at AS created_at,
                   {last_non_null("updated_at", "updated_at")} AS updated_at)""")


def orders_as_of(events: DataFrame, as_of: datetime) -> DataFrame:
    """Return each order's state at ``as_of`` and whether later events changed it.

    The cutoff uses ingestion time: events that occurred before it but arrived after it are excluded.
    """
    return (
        read_versions(events, ORDER)
        .withColumn("was_known", F.col("ingested_at") <= timestamp_literal(as_of))
        .groupBy("order_id")
        .agg(
            F.bool_or("was_known").alias("was_known"),
            order_state_agg("was_known").alias("past"),
            order_state_agg().alias("present"),
            F.count_distinct(F.when(~F.col("was_known"), F.col("event_id"))).alias(
                "later_events"
            ),
        )
        .where("was_known")
        .selectExpr(
            "order_id", "past.*", "later_events", "past <> present AS changed_since"
        )
    )


def clean_staged_orders(staged: DataFrame) -> DataFrame:
    """Drop staged rows without an order id and replace NaN amounts with null."""
    return staged.where(F.isnotnull("order_id")).withColumn(
        "gross_amount", nan_to_null("gross_amount")
    )


def get_latest_staged_orders(staged: DataFrame) -> DataFrame:
    """Return the most recently staged version of each order, in the orders fact table's schema."""
    latest = keep_last(clean_staged_orders(staged), ["order_id"], ["row_id"])
    return latest.select(*FACT_ORDERS.column_names)


def merge_orders(orders: DataFrame, batch: DataFrame) -> DataFrame:
    """Build the upsert rows for a batch, updating only the mutable columns of existing orders."""
    return build_upsert_rows(
        orders, batch, "order_id", {name: stored(name) for name in IMMUTABLE_COLUMNS}
    )


def status_periods(staged: DataFrame) -> DataFrame:
    """Return each order's status history, which an upsert would overwrite, as SCD Type 2 intervals."""
    valid_versions = staged.dropna(subset=["order_id", "status", "updated_at"])
    status_updates = keep_last(
        valid_versions, ["order_id", "updated_at"], ["row_id"]
    ).selectExpr(
        "order_id",
        f"{normalize_status('status')} AS status",
        "updated_at AS valid_from",
    )
    return (
        OrderedGroups.of(status_updates, ["order_id"], ["valid_from"])
        .with_previous("previous_status", F.col("status"))
        .where(~F.col("status").eqNullSafe(F.col("previous_status")))
        .with_row_number("version_no")
        .with_next("valid_to", F.col("valid_from"))
        .rows.select(
            "order_id",
            F.col("version_no").cast("int"),
            "status",
            "valid_from",
            "valid_to",
            F.isnull("valid_to").alias("is_current"),
        )
    )
