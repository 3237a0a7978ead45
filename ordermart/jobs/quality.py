"""The daily data-quality report."""

import json
import logging
from collections.abc import Callable
from datetime import date, datetime
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ordermart.concurrency import run_concurrently
from ordermart.functions.json_values import JsonValue
from ordermart.functions.times import utc_or_now
from ordermart.plans import quality
from ordermart.schemas import FACT_ORDERS, FACT_PAYMENTS, FACT_REFUNDS
from ordermart.sources.files import Location
from ordermart.sources.raw_log import RawLog
from ordermart.sources.scratch import scratch_dir
from ordermart.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Checks that return a list, mapped to the (subject field, metric field) of their entries.
_LIST_CHECKS = {
    "events_by_type": ("event_type", "event_count"),
    "payment_success_rate_by_vendor": ("vendor_id", "success_rate_pct"),
}
_REFUND_FLAGS = {"refunds_without_orders": "is_orphan", "late_refunds": "is_late"}
_COUNT_CHECKS = ("paid_orders_without_payment", *_REFUND_FLAGS)
_KEEP_NULLS_OPTIONS = {"ignoreNullFields": "false"}


def report_path(report_dir: str, run_date: date) -> str:
    return f"{report_dir}/quality_{run_date.isoformat()}.json"


def write_quality_report(
    raw_log: RawLog,
    warehouse: Warehouse,
    report_dir: str,
    run_time: datetime | None = None,
) -> dict:
    """Run the five quality checks and write the report for the run date, overwriting any existing one.

    A check that raises is reported as its error message and does not stop the others. Event types and
    vendors are free text from upstream, so Spark writes those lists and they are streamed into the report.
    Returns the report path and metrics, with each list replaced by its entry count.
    """
    read_table = warehouse.read
    staging_dir = Location(raw_log.spark, scratch_dir(raw_log.spark))

    def write_event_counts() -> _JsonArrayParts:
        return _write_json_array(
            quality.events_by_type(raw_log.read()).orderBy("event_type"),
            staging_dir / "types",
        )

    def count_paid_without_payment() -> int:
        return quality.paid_without_payment(
            read_table(FACT_ORDERS), read_table(FACT_PAYMENTS)
        ).count()

    def write_success_rates() -> _JsonArrayParts:
        rates_df = quality.success_rates(read_table(FACT_PAYMENTS)).orderBy(
            *quality.SUCCESS_RANK_ORDER
        )
        return _write_json_array(
            rates_df.select("vendor_id", "success_rate_pct"), staging_dir / "rates"
        )

    def count_flagged_refunds(*flags: str) -> tuple[int, ...]:
        return (
            quality.with_refund_flags(read_table(FACT_REFUNDS), read_table(FACT_ORDERS))
            .agg(*map(F.count_if, flags))
            .first()
        )

    def run_refund_checks() -> dict[str, object]:
        """Run both refund checks with one join. On failure, retry each separately, since they read different columns."""
        combined_result = _run_check(
            lambda: count_flagged_refunds(*_REFUND_FLAGS.values())
        )
        if not isinstance(combined_result, str):
            return dict(zip(_REFUND_FLAGS, combined_result))
        return {
            name: _run_check(lambda flag=flag: count_flagged_refunds(flag)[0])
            for name, flag in _REFUND_FLAGS.items()
        }

    checks = [
        lambda: {"events_by_type": _run_check(write_event_counts)},
        lambda: {"paid_orders_without_payment": _run_check(count_paid_without_payment)},
        lambda: {"payment_success_rate_by_vendor": _run_check(write_success_rates)},
        run_refund_checks,
    ]
    run_time = utc_or_now(run_time)
    results = reduce(or_, run_concurrently(raw_log.spark, checks))
    report_parts: list[str | Location] = [
        f'{{"generated_at": "{run_time.isoformat()}", "checks": {{'
    ]
    for name, result in results.items():
        value_parts = (
            result.parts
            if isinstance(result, _JsonArrayParts)
            else [json.dumps(result)]
        )
        report_parts += [f'\n"{name}": ', *value_parts, ","]
    path = report_path(report_dir, run_time.date())
    Location(raw_log.spark, path).write_text(*report_parts[:-1], "\n}}\n")
    metrics = {
        name: result.size if isinstance(result, _JsonArrayParts) else result
        for name, result in results.items()
    }
    return {"path": path, "generated_at": run_time.isoformat(), "checks": metrics}


def read_quality_metrics(spark: SparkSession, path: str) -> DataFrame:
    """Read a report, or a directory of reports, as one metric row per check and subject for dashboards.

    ``figure`` is null for a check that raised an error.
    """
    checks = JsonValue("report")["checks"]

    def build_map_entry_sql(check_name: str) -> str:
        list_sql = "NULL"
        if check_name in _LIST_CHECKS:
            list_sql = checks[check_name].cast(
                "array<struct<{}: string, {}: double>>".format(
                    *_LIST_CHECKS[check_name]
                )
            )
        metrics_type = "array<struct<subject: string, figure: double>>"
        scalar_sql = (
            f"array(struct(CAST(NULL AS string), {checks[check_name].cast('double')}))"
        )
        return f"'{check_name}', coalesce(CAST({list_sql} AS {metrics_type}), CAST({scalar_sql} AS {metrics_type}))"

    map_entries_sql = ", ".join(
        map(build_map_entry_sql, (*_LIST_CHECKS, *_COUNT_CHECKS))
    )
    return (
        spark.read.text(path, wholetext=True)
        .select(F.parse_json("value").alias("report"))
        .selectExpr(
            f"{JsonValue('report')['generated_at'].cast('timestamp')} AS generated_at",
            f"explode(map({map_entries_sql})) AS (check_name, figures)",
        )
        .select("generated_at", "check_name", F.inline("figures"))
    )


class _JsonArrayParts(NamedTuple):
    """String fragments and files that form a JSON array when concatenated."""

    parts: list[str | Location]
    size: int


def _write_json_array(sorted_df: DataFrame, output_dir: Location) -> _JsonArrayParts:
    # The lower 33 bits of the generated id are the row number within the partition.
    is_first_row = F.monotonically_increasing_id() % (1 << 33) == 0
    observation = Observation()
    json_df = sorted_df.select(
        F.concat(
            F.when(is_first_row, "  ").otherwise(", "),
            F.to_json(F.struct("*"), _KEEP_NULLS_OPTIONS),
        )
    )
    json_df.observe(observation, F.count("*").alias("size")).write.text(output_dir.path)
    files = [
        output_dir / name
        for name in output_dir.glob("part-*")
        if (output_dir / name).size()
    ]
    return _JsonArrayParts(
        ["[\n", *[part for file in files for part in (",", file)][1:], "]"],
        observation.get["size"],
    )


def _run_check(check: Callable[[], object]) -> object:
    """Run a check and return its result, or the error message if it raises."""
    try:
        return check()
    except Exception as error:
        logger.warning("a quality check failed: %s", error)
        return f"Error: {error}"
