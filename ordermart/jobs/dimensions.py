"""Build and maintain the dimension tables."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.concurrency import run_concurrently
from ordermart.entities import ORDER
from ordermart.plans import dimensions
from ordermart.plans.products import order_lines
from ordermart.schemas import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    DIM_VENDOR,
    FACT_ORDERS,
    TableSpec,
)
from ordermart.sources.csv_files import export_tables
from ordermart.sources.raw_log import RawLog
from ordermart.sources.scratch import checkpointed
from ordermart.sources.warehouse import Warehouse


def refresh_dimensions(
    warehouse: Warehouse,
    export_dir: str,
    start_date: date = dimensions.CALENDAR_START,
    end_date: date = dimensions.CALENDAR_END,
) -> dict[str, int]:
    """Rebuild the four dimensions from the orders, export them as CSV and return their row counts.

    An empty dimension is neither written nor exported: it suggests a missing load, and stale data
    is more useful to dashboards than an empty table.
    """
    spark = warehouse.spark
    orders_df = warehouse.read(FACT_ORDERS)

    def refresh_dimension(spec: TableSpec, dimension_df: DataFrame) -> int:
        key = spec.required_column
        if key in orders_df.columns and orders_df.where(F.isnotnull(key)).isEmpty():
            return 0
        return warehouse.table(spec).overwrite(dimension_df)

    dim_dfs = {
        DIM_DATE: dimensions.build_date_dimension(spark, start_date, end_date),
        DIM_CUSTOMER: dimensions.customers(orders_df),
        DIM_VENDOR: dimensions.build_vendor_dimension(orders_df),
        DIM_PRODUCT: dimensions.unknown_product(spark),
    }
    counts = dict(
        zip(
            dim_dfs,
            run_concurrently(
                spark, [partial(refresh_dimension, *pair) for pair in dim_dfs.items()]
            ),
        )
    )
    export_tables(
        spark,
        {spec.name: warehouse.read(spec) for spec in counts if counts[spec]},
        export_dir,
    )
    return {spec.name: count for spec, count in counts.items()}


def merge_customers(warehouse: Warehouse, updates_df: DataFrame) -> DataFrame:
    """Upsert only new and changed customers into the dimension and return each customer's outcome."""
    table = warehouse.table(DIM_CUSTOMER)
    merged_df = checkpointed(
        dimensions.merged_customers(
            table.read(), dimensions.conform_to_dimension(updates_df, DIM_CUSTOMER)
        )
    )
    table.upsert(merged_df.where(F.col("outcome") != "kept").drop("outcome"))
    return merged_df.select("customer_id", "outcome")


def enrich_customers(warehouse: Warehouse, log: RawLog) -> DataFrame:
    """Populate the customer dimension's emails from order payloads and return the customer profiles."""
    profiles_df = checkpointed(
        dimensions.customer_profiles(
            warehouse.read(FACT_ORDERS), log.read_entity(ORDER)
        )
    )
    merge_customers(warehouse, profiles_df)
    return profiles_df


def rebuild_products(warehouse: Warehouse, log: RawLog) -> DataFrame:
    """Rebuild the product dimension from order lines and return the products with their sales."""
    products_df = checkpointed(
        dimensions.build_product_dimension(order_lines(log.read_entity(ORDER)))
    )
    warehouse.table(DIM_PRODUCT).overwrite(
        dimensions.conform_to_dimension(products_df, DIM_PRODUCT)
    )
    return products_df
