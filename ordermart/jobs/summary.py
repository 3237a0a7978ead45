"""Keep ``fact_order_daily`` in sync with the fact tables."""

from collections.abc import Collection, Mapping
from datetime import date, datetime, timedelta
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.concurrency import run_concurrently
from ordermart.entities import ORDER, PAYMENT, REFUND, Entity
from ordermart.functions.times import (
    Day,
    day_number,
    collect_distinct_dates,
    utc_or_now,
    timestamp_literal,
)
from ordermart.operators.joins import get_hinted_join_keys
from ordermart.operators.union import union_by_name
from ordermart.plans.summary import daily_summary
from ordermart.schemas import FACT_ORDER_DAILY
from ordermart.sources.warehouse import Warehouse

SUMMARY_ENTITIES = (ORDER, PAYMENT, REFUND)


class FactChange(NamedTuple):
    """Full ``rows`` to upsert into a fact table and ``removed`` ids to delete. Both should be materialized or cached.

    Set ``are_new`` if all ids are new, to append the rows without looking up existing keys.
    """

    rows: DataFrame
    removed: DataFrame | None = None
    are_new: bool = False


def summarize_yesterday(
    warehouse: Warehouse, run_date: date | None = None, run_time: datetime | None = None
) -> int:
    """Run the nightly summary load for the day before ``run_date``, which defaults to today in UTC."""
    run_time = utc_or_now(run_time)
    return summarize(
        warehouse, [(run_date or run_time.date()) - timedelta(days=1)], run_time
    )


def summarize(
    warehouse: Warehouse,
    dates: Collection[date] | None,
    run_time: datetime | None = None,
) -> int:
    """Recompute the summary for ``dates`` (all dates if None) and return the number of rows written.

    The table is keyed and sorted by date, so replacing a date writes only that date's rows and date
    filters benefit from data skipping, without the small files that daily partitions would create.
    """
    facts = [warehouse.read(entity.fact) for entity in SUMMARY_ENTITIES]
    return _write_summary(warehouse, facts, dates, utc_or_now(run_time))


def upsert_and_restate(
    warehouse: Warehouse,
    batches: Mapping[Entity, DataFrame],
    run_time: datetime | None = None,
) -> list[np.datetime64]:
    """Upsert batches of full rows and restate the summary. See ``apply_changes_and_restate``."""
    return apply_changes_and_restate(
        warehouse, {entity: FactChange(df) for entity, df in batches.items()}, run_time
    )


def apply_changes_and_restate(
    warehouse: Warehouse,
    changes: Mapping[Entity, FactChange],
    run_time: datetime | None = None,
) -> list[np.datetime64]:
    """Apply fact table changes, restate only the affected summary dates (of any age) and return those dates.

    A changed row affects both its old and its new date. The summary is written first, from a
    post-change view of the facts. The old dates can still be looked up until the fact tables are
    written, so a rerun after a failure restates them too.
    """
    facts = {
        summary_entity.name: warehouse.read(summary_entity.fact)
        for summary_entity in SUMMARY_ENTITIES
    }
    affected_dfs = []
    for entity, (updates_df, deletes_df, are_new) in changes.items():
        if (existing_df := facts.get(entity.name)) is None:
            continue
        business_time = F.col(entity.business_time).alias("time")
        if not are_new:
            keys_df = get_hinted_join_keys(
                (
                    updates_df
                    if deletes_df is None
                    else union_by_name(updates_df, deletes_df)
                ),
                [entity.key],
            )
            affected_dfs.append(
                existing_df.join(keys_df, entity.key, "left_semi").select(business_time)
            )
            existing_df = existing_df.join(keys_df, entity.key, "left_anti")
        affected_dfs.append(updates_df.select(business_time))
        facts[entity.name] = union_by_name(existing_df, updates_df)
    affected_dates = (
        collect_distinct_dates(union_by_name(*affected_dfs), "time")
        if affected_dfs
        else []
    )
    _write_summary(
        warehouse, list(facts.values()), affected_dates, utc_or_now(run_time)
    )

    def apply_change(entity: Entity, change: FactChange) -> int:
        table = warehouse.table(entity.fact)
        return (
            table.append(change.rows)
            if change.are_new
            else table.upsert(change.rows, change.removed)
        )

    run_concurrently(
        warehouse.spark, [partial(apply_change, *change) for change in changes.items()]
    )
    return affected_dates


def _write_summary(
    warehouse: Warehouse,
    facts: list[DataFrame],
    dates: Collection[Day] | None,
    run_time: datetime,
) -> int:
    table = warehouse.table(FACT_ORDER_DAILY)
    table.create()
    if dates is not None and not dates:
        return 0
    summary_df = daily_summary(*facts, dates).withColumn(
        "_computed_at", timestamp_literal(run_time)
    )
    if dates is None:
        return table.overwrite(summary_df)
    # Clear the dates explicitly: a date with no remaining orders has no new row to replace the stale one.
    dates_sql = ", ".join(f"date_from_unix_date({day_number(day)})" for day in dates)
    dates_df = warehouse.spark.range(1, numPartitions=1).select(
        F.expr(f"explode(array({dates_sql}))").alias("report_date")
    )
    return table.upsert(summary_df, clear=dates_df)
