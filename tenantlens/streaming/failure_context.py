"""Keep the context of each failed refresh current as refresh records and activity stream in.

Both landed sources feed one stream. Each micro-batch stores refresh runs and events not
seen before (first sighting wins), by the day they happened. It then recomputes the look-back
summary of the failures on the days that the batch can change, from those days' runs and events
alone, and replaces those days in the result. Activity that arrives after the failure it precedes
therefore updates that failure's row, and a failure fetched again is still counted once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlens.operators.stored_log import StoredLog
from tenantlens.plans.diagnostics import LOOKBACK_HOURS, activity_before_failure
from tenantlens.plans.gold import fact_activity, fact_refresh
from tenantlens.plans.silver import refresh_runs
from tenantlens.sources.ingest import normalize_refreshes
from tenantlens.sources.tables import ACTIVITY_EVENTS, REFRESH_RECORDS
from tenantlens.streaming.activity_dedupe import earliest_deliveries
from tenantlens.streaming.common import file_stream, overwrite_partitions, run_until_caught_up

# The day of runs and events without a usable time.
NO_DAY = dt.date(1970, 1, 1)
RESULT_COLUMNS = ("refresh_id", "item_id", "start_time", "status", "activity_count",
                  "last_activity_time", "last_activity", "last_user_id")


def _signals(spark: SparkSession, refresh_path: str, activity_path: str,
             files_per_batch: int | None) -> DataFrame:
    refreshes = file_stream(spark, refresh_path, REFRESH_RECORDS, files_per_batch) \
        .withColumn("_kind", F.lit("refresh"))
    events = file_stream(spark, activity_path, ACTIVITY_EVENTS, files_per_batch) \
        .withColumn("_kind", F.lit("activity"))
    return refreshes.unionByName(events, allowMissingColumns=True)


def run_failure_context(spark: SparkSession, refresh_path: str, activity_path: str,
                        state_dir: str, files_per_batch: int | None = None,
                        lookback_hours: int = LOOKBACK_HOURS) -> str:
    """Consume both sources; returns the folder of the maintained result."""
    run_store, event_store = StoredLog(spark, f"{state_dir}/refresh_runs"), StoredLog(spark, f"{state_dir}/events")
    result_path = f"{state_dir}/failure_context"
    reach = -(-lookback_hours // 24)  # days after an event on which it can precede a failure

    def by_day(rows: DataFrame, time: str) -> DataFrame:
        return rows.withColumn("day", F.coalesce(F.to_date(time), F.lit(NO_DAY)))

    def days_of(rows: DataFrame) -> set[dt.date]:
        return {r[0] for r in rows.select("day").distinct().collect()}  # one row per day

    def process(batch: DataFrame, batch_id: int) -> None:
        raw_runs = batch.where(F.col("_kind") == "refresh").select(*REFRESH_RECORDS.fieldNames())
        raw_events = batch.where(F.col("_kind") == "activity").select(*ACTIVITY_EVENTS.fieldNames())
        runs = by_day(normalize_refreshes(raw_runs), "start_time")
        events = by_day(earliest_deliveries(raw_events), "creation_time")
        run_store.append_new(runs, ["refresh_id"], "day")
        event_store.append_new(events, ["event_id"], "day")

        changed = days_of(runs) | {day + dt.timedelta(n) for day in days_of(events) for n in range(reach + 1)}
        read = changed | {day - dt.timedelta(n) for day in changed for n in range(1, reach + 1)}
        failures = fact_refresh(refresh_runs(run_store.read().where(F.col("day").isin(list(changed))).drop("day")))
        activity = fact_activity(event_store.read().where(F.col("day").isin(list(read))).drop("day")
                                 .withColumn("is_failure", F.lit(None).cast("boolean")))
        context = activity_before_failure(failures, activity, lookback_hours)
        overwrite_partitions(by_day(context, "start_time"), result_path, "day")

    run_until_caught_up(_signals(spark, refresh_path, activity_path, files_per_batch), process,
                        f"{state_dir}/checkpoint", "failure_context")
    return result_path


def read_result(spark: SparkSession, result_path: str) -> DataFrame:
    return spark.read.parquet(result_path).select(*RESULT_COLUMNS)
