"""What recorded use says about size and cost: other capacity sizes replayed, and item cost by period."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenantlens.functions.columns import exact_sum
from tenantlens.sources.ingest import first_sighted_feeds, normalize_item_usage

# Capacity sizes on offer, in CU-seconds per second.
SIZES = tuple(2 ** k for k in range(1, 12))
# Interactive use is held back once a capacity is this many seconds behind.
DELAY_AFTER = 600
# Days that one usage snapshot totals.
PERIOD_DAYS = 14


def _exact(value: Column) -> Column:
    return value.cast("decimal(35,9)")


def size_simulation(buckets: DataFrame, fleet_buckets: DataFrame, sizes: Sequence[int] = SIZES,
                    delay_after: float = DELAY_AFTER) -> DataFrame:
    """Per capacity and size: how far behind the recorded use would have brought a capacity of that size.

    A capacity works off ``size`` CU-seconds each second, and what it can't do yet waits. So the work
    waiting at a bucket is the most that any stretch of buckets up to it asked for beyond what the
    size can do in that time: a running sum and one running maximum for each size, in a single pass.
    A capacity has at most 2,880 buckets a day, which bounds that pass. Sums are exact decimals.
    Use that is NULL, NaN, infinite or negative counts as none.
    """
    rows = first_sighted_feeds(buckets, fleet_buckets, ["cus", "base_capacity_units"])
    order = Window.partitionBy("capacity_id").orderBy("window_start_time")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cus, at = F.col("cus"), F.unix_micros("window_start_time")
    used = F.when((cus > 0) & (cus < float("inf")), F.least(cus, F.lit(1e17))).otherwise(0.0).cast("decimal(27,9)")
    age = (at - F.first(at).over(so_far)).cast("decimal(18,0)") * F.lit("0.000001").cast("decimal(6,6)")
    walked = rows.select("capacity_id", "window_start_time", "base_capacity_units", used.alias("used"), age.alias("age"))
    walked = walked.withColumn("asked", _exact(F.sum("used").over(so_far)))

    def waiting(size: int) -> Column:
        done = _exact(F.col("age") * F.lit(size))
        spare = F.max(_exact(done - F.col("asked") + F.col("used"))).over(so_far)
        return _exact(_exact(F.col("asked") - done) + spare).cast("double") / size

    waits = walked.select("capacity_id", "window_start_time", "base_capacity_units", *(waiting(s).alias(f"wait_{s}") for s in sizes))
    each = waits.groupBy("capacity_id").agg(
        F.max_by("base_capacity_units", "window_start_time").alias("current_size"), F.count(F.lit(1)).alias("bucket_count"),
        *(F.struct(F.lit(s).cast("long").alias("size"), F.count_if(F.col(f"wait_{s}") > delay_after).alias("delayed_buckets"),
                   F.max(f"wait_{s}").alias("peak_wait_seconds")).alias(f"at_{s}") for s in sizes))
    return (each.select("capacity_id", "current_size", "bucket_count", F.explode(F.array(*(f"at_{s}" for s in sizes))).alias("at"))
            .select("capacity_id", "at.size", "current_size", "bucket_count", "at.delayed_buckets", "at.peak_wait_seconds"))


def item_cost_periods(usage: DataFrame) -> DataFrame:
    """Each item's use in periods of 14 days that don't overlap, from raw usage snapshots.

    Every snapshot totals the 14 days before it, so only snapshots at least that far apart are
    added up: the first one, then always the next that is. Where snapshots are missing,
    ``uncovered_days`` says how many days lie between a period and the one before. Later snapshots
    never change earlier periods.
    """
    days = usage.agg(F.array_sort(F.collect_set("snapshot_date")).alias("days"))  # at most one a calendar day
    chosen = F.aggregate("days", F.array().cast("array<date>"), lambda ends, day: F.when(
        F.datediff(day, F.array_max(ends)) < PERIOD_DAYS, ends).otherwise(F.array_append(ends, day)))
    periods = days.select(chosen.alias("ends")).select("ends", F.posexplode("ends").alias("number", "period_end")).select(
        "period_end", (F.datediff("period_end", F.get("ends", F.col("number") - 1)) - PERIOD_DAYS).alias("uncovered_days"))
    rows = usage.join(F.broadcast(periods), F.col("snapshot_date") == F.col("period_end"), "left_semi")
    used = normalize_item_usage(rows).groupBy("item_id", F.col("ingestion_date").alias("period_end")).agg(
        F.min("workspace_id").alias("workspace_id"), exact_sum("sum_cu").alias("total_cu"), F.sum("count_operations").alias("operations"))
    return used.join(F.broadcast(periods), "period_end").select(
        "item_id", "period_end", "workspace_id", "total_cu", "operations", "uncovered_days")
