"""Build the date, customer, vendor and product dimensions."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.entities import ORDER
from ordermart.functions.money import coalesce_zero
from ordermart.functions.times import utc_date
from ordermart.operators.merge import IS_STORED, build_upsert_rows, stored
from ordermart.operators.union import union_by_name
from ordermart.plans.events import EVENT_ORDER, read_events
from ordermart.schemas import DIM_CUSTOMER, DIM_PRODUCT, DIM_VENDOR, TableSpec

CALENDAR_START = date(2023, 1, 1)
CALENDAR_END = date(2026, 12, 31)

# The product dimension's unknown member, used when no product data is available.
UNKNOWN_PRODUCT = {
    "product_id": "UNKNOWN",
    "product_name": "Product data not available",
    "category": "N/A",
    "unit_price": 0.0,
}


def conform_to_dimension(df: DataFrame, dimension: TableSpec) -> DataFrame:
    """Select the columns in the dimension's schema, filling missing ones with typed nulls."""
    return df.select(
        *(
            (
                field.name
                if field.name in df.columns
                else F.lit(None).cast(field.dataType).alias(field.name)
            )
            for field in dimension.schema
        )
    )


def build_date_dimension(
    spark: SparkSession,
    start_date: date = CALENDAR_START,
    end_date: date = CALENDAR_END,
) -> DataFrame:
    """Build one row per day, with the ISO week number and the calendar month, quarter and year."""
    days = spark.range((end_date - start_date).days + 1, numPartitions=1)
    return days.select(
        F.date_add(F.lit(start_date), F.col("id").cast("int")).alias("date_key")
    ).select(
        "date_key",
        F.date_format("date_key", "EEEE").alias("day_of_week"),
        F.weekofyear("date_key").cast("long").alias("week_number"),
        F.month("date_key").cast("long").alias("month"),
        F.date_format("date_key", "MMMM").alias("month_name"),
        F.quarter("date_key").cast("long").alias("quarter"),
        F.year("date_key").cast("long").alias("year"),
        (F.weekday("date_key") >= 5).alias("is_weekend"),
    )


def with_order_counts(dim_date: DataFrame, orders: DataFrame) -> DataFrame:
    """Add daily order counts to the date dimension, with zero for days without orders."""
    daily_counts = orders.groupBy(utc_date("created_at").alias("date_key")).count()
    return dim_date.join(daily_counts, "date_key", "left").select(
        *dim_date.columns, coalesce_zero("count").alias("order_count")
    )


def customers(orders: DataFrame) -> DataFrame:
    """Build customer dimension rows from orders, with each customer's first order timestamp."""
    first_orders = (
        orders.where(F.isnotnull("customer_id"))
        .groupBy("customer_id")
        .agg(F.min("created_at").alias("first_order_date"))
    )
    return conform_to_dimension(first_orders, DIM_CUSTOMER)


def merged_customers(dim_customer: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the customer rows to upsert, each with its ``outcome``: inserted, updated or kept.

    The first order date can only move earlier, and existing attributes are never overwritten with null.
    """
    updates = {
        name: F.coalesce(name, stored(name))
        for name in ("customer_name", "email", "country")
    }
    updates["first_order_date"] = F.least(
        "first_order_date", stored("first_order_date")
    )
    is_unchanged = F.struct(*updates.values()) == F.struct(*map(stored, updates))
    outcome = F.when(is_unchanged, "kept").otherwise("updated")
    batch_df = changes.withColumn("outcome", F.lit("inserted"))
    return build_upsert_rows(
        dim_customer, batch_df, "customer_id", {**updates, "outcome": outcome}
    ).drop(IS_STORED)


def clean_email() -> Column:
    """Trim and lowercase ``email``, converting empty strings to null."""
    return F.nullif(F.lower(F.trim("email")), F.lit("")).alias("email")


def customer_profiles(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Return each customer's first order timestamp, latest order event email and distinct email count."""
    order_events = read_events(
        events, ORDER, "customer_id", "created_at", clean_email()
    )
    customer_records = union_by_name(
        order_events.select(
            "customer_id",
            "created_at",
            "email",
            F.struct(*EVENT_ORDER).alias("position"),
        ),
        orders.select("customer_id", "created_at"),
    ).where(F.isnotnull("customer_id"))
    customer_emails = customer_records.groupBy("customer_id", "email").agg(
        F.min("created_at").alias("created_at"), F.max("position").alias("position")
    )
    return customer_emails.groupBy("customer_id").agg(
        F.min("created_at").alias("first_order_date"),
        F.max_by("email", F.when(F.isnotnull("email"), F.col("position"))).alias(
            "email"
        ),
        F.count("email").alias("email_count"),
    )


def build_vendor_dimension(orders: DataFrame) -> DataFrame:
    """Build the vendor dimension from orders, using each vendor's ID as its name."""
    vendor_ids = orders.select("vendor_id").dropna().distinct()
    return conform_to_dimension(
        vendor_ids.withColumn("vendor_name", F.col("vendor_id")), DIM_VENDOR
    )


def unknown_product(spark: SparkSession) -> DataFrame:
    values = (F.lit(value).alias(name) for name, value in UNKNOWN_PRODUCT.items())
    return conform_to_dimension(
        spark.range(1, numPartitions=1).select(*values), DIM_PRODUCT
    )


def build_product_dimension(order_lines: DataFrame) -> DataFrame:
    """Build one row per SKU sold, with its most frequent vendor and price, plus the unknown member."""
    valid_lines = order_lines.where(F.isnotnull("sku"))
    grouping_cols = ("vendor_id", "unit_price", "order_id")
    value_counts = valid_lines.groupingSets(
        [("sku", column) for column in grouping_cols], "sku", *grouping_cols
    ).agg(
        F.count("*").alias("lines"),
        F.min("created_at").alias("first_sold_at"),
        F.max("created_at").alias("last_sold_at"),
    )
    unknown_member = unknown_product(order_lines.sparkSession).selectExpr(
        "product_id AS sku"
    )
    was_sold = F.count("lines") > 0

    def get_mode(column: str) -> Column:
        return F.min_by(
            column, F.when(F.isnotnull(column), F.struct(-F.col("lines"), column))
        )

    def default_if_unsold(name: str, sold_value: Column | None = None) -> Column:
        return (
            F.when(~was_sold, UNKNOWN_PRODUCT[name]).otherwise(sold_value).alias(name)
        )

    return (
        union_by_name(value_counts, unknown_member)
        .groupBy(F.col("sku").alias("product_id"))
        .agg(
            default_if_unsold("product_name"),
            default_if_unsold("category"),
            get_mode("vendor_id").alias("vendor_id"),
            default_if_unsold("unit_price", get_mode("unit_price")),
            F.count("order_id").alias("order_count"),
            F.min("first_sold_at").alias("first_sold_at"),
            F.max("last_sold_at").alias("last_sold_at"),
        )
    )
