"""Pre-load validation of raw events."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.entities import ENTITIES, REFUND, Entity, FieldType
from ordermart.functions.fields import raw_column_name
from ordermart.functions.json_values import DOCUMENT
from ordermart.plans.events import read_per_entity
from ordermart.plans.ingest import BLANK, is_rejected, validate_feed_lines

# A batch is halted if its anomaly rate exceeds this threshold.
ANOMALY_THRESHOLD = Fraction(5, 100)

VALIDATION_CHECKS = ("bad_payload", "missing_key", "bad_time", "bad_amount")


def failure_conditions(entity: Entity) -> dict[str, str]:
    """Return the SQL failure condition for each check. A missing timestamp or amount is not a failure."""

    def any_unparseable(field_type: FieldType) -> str:
        names = entity.field_names(field_type)
        conditions = [
            f"({raw_column_name(name)} IS NOT NULL AND {name} IS NULL)"
            for name in names
        ]
        return " OR ".join(conditions) or "false"

    # A missing refund ID can be derived, so the required key for refunds is order_id.
    required_key = "order_id" if entity.name == REFUND.name else entity.key
    return {
        "bad_payload": f"NOT {DOCUMENT.is_object}",
        "missing_key": f"{required_key} IS NULL AND {DOCUMENT.is_object}",
        "bad_time": any_unparseable(FieldType.TIME),
        "bad_amount": any_unparseable(FieldType.NUMBER),
    }


def is_anomalous(entity: Entity) -> Column:
    return F.expr(
        " OR ".join(
            f"({condition})" for condition in failure_conditions(entity).values()
        )
    ).alias("anomalous")


def exceeds_threshold(
    count: Column, total: Column, threshold: Fraction | float
) -> Column:
    """Check whether ``count / total`` is strictly above the threshold, using exact arithmetic."""
    ratio = Fraction(threshold).limit_denominator(1_000_000)
    return count * ratio.denominator > total * ratio.numerator


def count_validation_failures(events: DataFrame) -> DataFrame:
    """Count the events that fail each check, and those that fail any, per entity and vendor."""

    def build_failure_flags(entity: Entity) -> list[Column]:
        return [
            F.expr(condition).alias(name)
            for name, condition in failure_conditions(entity).items()
        ]

    parsed_events = read_per_entity(
        events.select("vendor", "event_type", "payload"), ENTITIES, build_failure_flags
    )
    return (
        parsed_events.select("vendor", F.inline("readings"))
        .groupBy("entity", "vendor")
        .agg(
            F.count("*").alias("event_count"),
            *(F.count_if(name).alias(name) for name in VALIDATION_CHECKS),
            F.count_if(F.expr(" OR ".join(VALIDATION_CHECKS))).alias("anomalous_count"),
        )
        .withColumn("anomaly_rate", F.col("anomalous_count") / F.col("event_count"))
    )


def feed_health(
    lines: DataFrame, threshold: Fraction | float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Compute the rate of rejected or anomalous lines per feed date and flag rates above ``threshold``."""
    validated_lines = validate_feed_lines(lines.select("feed_date", "line_text")).where(
        F.col("verdict") != BLANK
    )
    parsed_events = read_per_entity(
        validated_lines.select("feed_date", "verdict", "event_type", "payload"),
        ENTITIES,
        lambda entity: [is_anomalous(entity)],
    )
    invalid_count = F.col("rejected_count") + F.col("anomalous_count")
    total = F.col("line_count")
    return (
        parsed_events.groupBy("feed_date")
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(is_rejected()).alias("rejected_count"),
            F.count_if(F.array_contains("readings.anomalous", True)).alias(
                "anomalous_count"
            ),
        )
        .withColumns(
            {
                "anomaly_rate": invalid_count / total,
                "alert": exceeds_threshold(invalid_count, total, threshold),
            }
        )
    )
