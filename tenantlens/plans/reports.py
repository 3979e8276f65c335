"""Report pages: the card values (one-row results) and the grouped visuals.

Cards aggregate each fact separately and combine one-row results, so a total is never
inflated by a join. Empty counts are 0; empty ratios are NULL.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantlens.functions.columns import EXACT_SUM_TYPE, exact_avg, exact_sum
from tenantlens.functions.columns import (confidence_color, same_value_or_null,
                                          status_color_failed, status_color_rate)

MONTHLY_COST_USD = 7776.0
# Item type groups shown on the overview page; other types count in none of them.
COMPUTE_TYPES = ("Notebook", "DataPipeline")
DATA_TYPES = ("Lakehouse", "SQLEndpoint", "Warehouse", "SQLDatabase")
PRESENTATION_TYPES = ("Report", "SemanticModel", "App")
LIFECYCLE_STATUSES = ("Active", "Inactive", "Cleanup Candidate", "No Activity Recorded")


def _not_failed() -> F.Column:
    return ~F.coalesce(F.col("is_failure"), F.lit(False))


def refresh_cards(refreshes: DataFrame) -> DataFrame:
    """Refresh totals, failures, success rate, mean duration and last successful end."""
    total = F.count(F.lit(1))
    return refreshes.agg(
        total.alias("total_refreshes"), F.count_if(F.col("is_failure")).alias("failed_refreshes"),
        (F.try_divide(F.count_if(_not_failed()), total) * 100).cast("double")
        .alias("success_rate_pct"),
        F.avg("duration_seconds").alias("avg_duration_s"),
        F.max(F.when(_not_failed(), F.col("end_time"))).alias("_last_success"))


def distinct_publishers(activity: DataFrame) -> DataFrame:
    """Distinct acting users over all activity; a missing user counts as one value."""
    return activity.agg((F.countDistinct("user_id")
                         + F.max(F.col("user_id").isNull().cast("int")).cast("long"))
                        .alias("distinct_publishers")).select(
        F.coalesce(F.col("distinct_publishers"), F.lit(0)).cast("long")
        .alias("distinct_publishers"))


def refresh_kpis(refreshes: DataFrame, activity: DataFrame,
                 as_of: dt.date, items: DataFrame | None = None,
                 item_types: Sequence[str] | None = None) -> DataFrame:
    """The refresh page cards; with ``item_types`` refreshes are restricted to items of
    those types (publishers still count all activity)."""
    if item_types is not None:
        chosen = items.where(F.col("item_type").isin(*item_types)).select("item_id")
        refreshes = refreshes.join(chosen, "item_id", "left_semi")
    cards = refresh_cards(refreshes).crossJoin(distinct_publishers(activity))
    return cards.select(
        "total_refreshes", "failed_refreshes", "success_rate_pct", "avg_duration_s",
        F.datediff(F.lit(as_of), F.to_date("_last_success")).alias("days_since_refresh"),
        "distinct_publishers",
        status_color_failed(F.col("failed_refreshes")).alias("failed_color"),
        status_color_rate(F.col("success_rate_pct")).alias("success_color"))


def cost_kpis(daily: DataFrame, monthly_cost: float = MONTHLY_COST_USD) -> DataFrame:
    """Cost page cards from SKU-day usage.

    ``cu_pct_of_base`` divides mean CU per 30-second bucket by mean base units per second,
    as the page defines it; idle cost is not clamped.
    """
    totals = daily.agg(exact_sum("sum_cu").alias("total_cu"), exact_avg("sum_cu").alias("avg_daily_cu"),
                       exact_avg("avg_cu").alias("_m_cu"), F.avg("base_capacity_units").alias("_m_base"))
    per_day = daily.groupBy("date_id").agg(exact_sum("avg_interactive").alias("i"),
                                            exact_sum("avg_background").alias("b"))
    latest = per_day.agg(F.max_by(F.struct("i", "b"), "date_id").alias("_l"))
    both = totals.crossJoin(latest)
    inter = (F.try_divide(F.col("_l.i"), F.col("_l.i") + F.col("_l.b")) * 100).cast("double")
    pct_base = (F.try_divide(F.col("_m_cu"), F.col("_m_base")) * 100).cast("double")
    return both.select(
        "total_cu", "avg_daily_cu", inter.alias("interactive_pct"),
        (F.lit(100.0) - F.coalesce(inter, F.lit(0.0))).alias("background_pct"),
        pct_base.alias("cu_pct_of_base"), F.lit(float(monthly_cost)).alias("monthly_cost_usd"),
        (F.lit(float(monthly_cost)) * (F.lit(100.0) - F.coalesce(pct_base, F.lit(0.0))) / 100)
        .alias("idle_cost_usd"))


def planning_kpis(summary: DataFrame, capacity_id: str | None = None) -> DataFrame:
    """Planning cards: each value shows only when the selection holds a single one."""
    rows = summary if capacity_id is None else summary.where(F.col("capacity_id") == capacity_id)
    single = rows.agg(*[same_value_or_null(c).alias(c) for c in (
        "projected_saturation_date", "weeks_to_saturation", "current_headroom_pct",
        "growth_pct_per_week", "forecast_confidence", "confidence_caveat")])
    text = F.concat(F.coalesce(F.col("forecast_confidence"), F.lit("")), F.lit(" — "),
                    F.coalesce(F.col("confidence_caveat"), F.lit("")))
    return single.select("*", text.alias("forecast_confidence_text"),
                         confidence_color(F.col("forecast_confidence")).alias("confidence_color"))


def cleanup_kpis(lifecycle: DataFrame) -> DataFrame:
    status = F.col("lifecycle_status")
    return lifecycle.agg(
        F.count(F.lit(1)).alias("tracked_items"),
        F.count_if(status == "Active").alias("active_items"),
        F.count_if(status == "Inactive").alias("inactive_items"),
        F.count_if(status == "Cleanup Candidate").alias("cleanup_candidates"),
        F.count_if(status == "No Activity Recorded").alias("no_signal_items"))


def overview_kpis(items: DataFrame) -> DataFrame:
    t = F.col("item_type")
    return items.agg(
        F.count(F.lit(1)).alias("total_items"),
        F.count_if(t.isin(*COMPUTE_TYPES)).alias("compute_items"),
        F.count_if(t.isin(*DATA_TYPES)).alias("data_items"),
        F.count_if(t.isin(*PRESENTATION_TYPES)).alias("presentation_items"))


def items_by_type(items: DataFrame) -> DataFrame:
    return (items.groupBy("item_type").agg(F.count(F.lit(1)).alias("item_count"))
            .orderBy(F.col("item_count").desc(), F.col("item_type").asc_nulls_first()))


def cu_by_item(consumption: DataFrame, items: DataFrame) -> DataFrame:
    """Reported rolling CU by item name (namesakes merge); each operation is counted in
    about 14 snapshots, as the page intends.

    The fact is reduced to one row per item before the name lookup, so the join moves
    one row per item however many snapshots an item has.
    """
    per_item = consumption.groupBy("item_id").agg(
        F.sum(F.col("sum_cu").cast(EXACT_SUM_TYPE)).alias("cu"))
    named = per_item.join(items.select("item_id", "item_name"), "item_id", "left")
    return (named.groupBy("item_name").agg(F.sum("cu").cast("double").alias("total_cu"))
            .orderBy(F.col("total_cu").desc_nulls_last(), F.col("item_name").asc_nulls_first()))


def cu_by_day(daily: DataFrame) -> DataFrame:
    return daily.groupBy("date_id").agg(exact_sum("sum_cu").alias("total_cu")).orderBy("date_id")


def item_cu_by_date(consumption: DataFrame) -> DataFrame:
    return (consumption.groupBy("date_id").agg(exact_sum("sum_cu").alias("total_cu"))
            .orderBy("date_id"))


def forecast_series_by_week(forecast: DataFrame) -> DataFrame:
    cols = ["cu_actual", "cu_forecast", "cu_forecast_lower", "cu_forecast_upper",
            "capacity_weekly_cu_limit"]
    return (forecast.groupBy("week_start_date").agg(*[exact_sum(c).alias(c) for c in cols])
            .orderBy("week_start_date"))


def failures_by_item(refreshes: DataFrame, items: DataFrame) -> DataFrame:
    """Failed refreshes by item name (refreshes reduced per item before the lookup)."""
    per_item = refreshes.groupBy("item_id").agg(F.count_if(F.col("is_failure")).alias("f"))
    named = per_item.join(items.select("item_id", "item_name"), "item_id", "left")
    return (named.groupBy("item_name").agg(F.sum("f").alias("failed_refreshes"))
            .orderBy(F.col("failed_refreshes").desc(), F.col("item_name").asc_nulls_first()))


def refresh_health(refreshes: DataFrame, items: DataFrame, workspaces: DataFrame) -> DataFrame:
    """Refresh totals, failures, success rate and mean duration by item name, type and
    workspace name, most failures first.

    Refreshes are reduced to per-item sums before the dimension lookups; the mean is
    rebuilt from sums and counts, so it equals the mean over the runs.
    """
    per_item = refreshes.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("is_failure")).alias("f"),
        F.sum("duration_seconds").alias("d_sum"), F.count("duration_seconds").alias("d_n"))
    named = (per_item
             .join(items.select("item_id", "item_name", "item_type", "workspace_id"),
                   "item_id", "left")
             .join(workspaces.select("workspace_id", "workspace_name"), "workspace_id", "left"))
    total, failed = F.sum("n"), F.sum("f")
    return (named.groupBy("item_name", "item_type", "workspace_name").agg(
        total.alias("total_refreshes"), failed.alias("failed_refreshes"),
        (F.try_divide(total - failed, total) * 100).cast("double").alias("success_rate_pct"),
        F.try_divide(F.sum("d_sum").cast("double"), F.sum("d_n")).alias("avg_duration_s"))
        .orderBy(F.col("failed_refreshes").desc(), F.col("item_name").asc_nulls_first(),
                 F.col("item_type").asc_nulls_first(), F.col("workspace_name").asc_nulls_first()))


def cleanup_list(lifecycle: DataFrame, items: DataFrame) -> DataFrame:
    joined = lifecycle.join(items.select("item_id", "item_name", "item_type"), "item_id")
    return (joined.select("item_id", "item_name", "item_type", "last_seen_date",
                          "days_since_last_seen", "lifecycle_status")
            .orderBy(F.col("days_since_last_seen").desc_nulls_first(), F.col("item_id")))


def lifecycle_distribution(lifecycle: DataFrame) -> DataFrame:
    return (lifecycle.groupBy("lifecycle_status").agg(F.count(F.lit(1)).alias("item_count"))
            .orderBy(F.col("item_count").desc(), F.col("lifecycle_status")))


def item_type_options(items: DataFrame) -> DataFrame:
    return items.select("item_type").distinct().orderBy(F.col("item_type").asc_nulls_first())
