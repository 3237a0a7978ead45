"""Product analytics: order and refund line items, top products and refund rates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.entities import LINE_FIELDS, ORDER, REFUND, Entity
from ordermart.functions.fields import with_fields
from ordermart.functions.json_values import DOCUMENT, JsonValue
from ordermart.functions.money import (
    exact_sum,
    coalesce_zero,
    multiply_and_round,
    round_to_cents,
)
from ordermart.operators.dedupe import keep_first, top_per_key
from ordermart.operators.projection import select_once
from ordermart.operators.union import union_by_name
from ordermart.plans.events import EVENT_ORDER, read_events
from ordermart.plans.normalize import get_latest_versions, read_versions


def order_lines(events: DataFrame) -> DataFrame:
    """Return one row per line item, taken from each order's first event with an item list."""
    header_columns = ("order_id", "customer_id", "vendor_id", "created_at")
    events_with_items = read_events(
        events, ORDER, *header_columns, _item_list(ORDER)
    ).where("order_id IS NOT NULL AND items IS NOT NULL")
    orders = keep_first(events_with_items, ["order_id"], EVENT_ORDER).withColumn(
        "vendor_id", F.coalesce("vendor_id", "vendor")
    )
    line_amount = multiply_and_round("unit_price", "quantity").alias("line_amount")
    return _explode_items(orders, *header_columns).select(
        "order_id",
        "line_no",
        *header_columns[1:],
        "sku",
        "quantity",
        "unit_price",
        line_amount,
    )


def refund_lines(events: DataFrame) -> DataFrame:
    """Return one row per line item of each refund's latest version; full-order refunds have none."""
    refunds = get_latest_versions(
        read_versions(events, REFUND, _item_list(REFUND)), REFUND
    )
    return _explode_items(refunds, "refund_id", "order_id")


def top_products(lines: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each vendor's ``top_n`` products by revenue."""
    sales = (
        lines.dropna(subset=["vendor_id", "sku", "line_amount"])
        .groupBy("vendor_id", "sku")
        .agg(
            round_to_cents(exact_sum("line_amount")).alias("revenue"),
            F.sum("quantity").alias("units"),
            F.count_distinct("order_id").alias("order_count"),
        )
    )
    ranked = top_per_key(
        sales, ["vendor_id"], [F.desc("revenue"), "sku"], top_n, "rank_no"
    )
    return ranked.select(
        "vendor_id", "rank_no", "sku", "revenue", "units", "order_count"
    )


def refund_rates(sold_lines: DataFrame, refunded_lines: DataFrame) -> DataFrame:
    """Compute units sold, units refunded and refund rate per SKU; refunds of SKUs not on the order are unmatched."""
    quantities = union_by_name(
        sold_lines.selectExpr("sku", "order_id", "quantity AS sold"),
        refunded_lines.selectExpr("sku", "order_id", "quantity AS refunded"),
    )
    per_order = (
        quantities.where("sku IS NOT NULL AND coalesce(sold, refunded) IS NOT NULL")
        .groupBy("sku", "order_id")
        .agg(F.sum("sold").alias("sold"), F.sum("refunded").alias("refunded"))
    )
    return (
        per_order.groupBy("sku")
        .agg(
            coalesce_zero(F.sum("sold")).alias("units_sold"),
            coalesce_zero(F.sum("refunded")).alias("units_refunded"),
            coalesce_zero(F.sum(F.when(F.isnull("sold"), F.col("refunded")))).alias(
                "unmatched_units"
            ),
        )
        .withColumn(
            "refund_rate",
            F.expr("try_divide(units_refunded - unmatched_units, units_sold)"),
        )
    )


def _item_list(entity: Entity) -> Column:
    array_exprs = ", ".join(DOCUMENT[key].elements for key in entity.line_keys)
    return F.expr(f"coalesce({array_exprs})").alias("items")


def _explode_items(df: DataFrame, *header_columns: str) -> DataFrame:
    """Explode ``items``, keeping only JSON objects; ``line_no`` is the 1-based position in the full array."""
    item = JsonValue("item")
    items = df.select(*header_columns, F.posexplode("items").alias("position", "item"))
    lines = select_once(
        with_fields(
            items.withColumn("line_no", F.col("position") + 1), item, LINE_FIELDS
        ),
        [*header_columns, "line_no"],
        [
            *(field.name for field in LINE_FIELDS),
            F.expr(item.is_object).alias("is_line"),
        ],
    )
    return lines.where("is_line").drop("is_line")
