"""Normalising landed raw tables into the typed logs the model is built from."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantlens.functions.columns import (equals_failed, first_non_empty, parse_utc_timestamp,
                                          unwrap_json_string, whole_seconds_between)
from tenantlens.operators.incremental import first_sighting
from tenantlens.sources.tables import CU_BUCKET_DOUBLES, CU_BUCKET_LONGS, CU_BUCKET_TIMES
from tenantlens.sources.tables import ITEM_USAGE_DOUBLES, ITEM_USAGE_LONGS

ACTIVITY_COLUMNS = ("event_id", "creation_time", "activity", "user_id", "workspace_id",
                    "item_name", "object_id", "refresh_type", "result_status", "raw_json",
                    "ingestion_date")


def normalize_activity(raw: DataFrame, extra: tuple[str, ...] = (),
                       distinct: bool = True) -> DataFrame:
    """The typed activity log: one row per event and batch (re-deliveries of an event in a
    later batch are kept here; the enriched log picks one).

    ``creation_time`` is parsed (bad text gives NULL); the object id is the first non-empty
    of ``object_id``, ``dataset_id`` and ``report_id``; the status the first non-empty of
    ``result_status`` and ``status``. Other fields are copied unchanged.
    """
    typed = raw.select(
        "event_id", parse_utc_timestamp("creation_time").alias("creation_time"), "activity",
        "user_id", "workspace_id", "item_name",
        first_non_empty("object_id", "dataset_id", "report_id").alias("object_id"),
        "refresh_type", first_non_empty("result_status", "status").alias("result_status"),
        "raw_json", F.col("batch_date").alias("ingestion_date"), *extra)
    # Rows with the same event and batch are copies of one delivery. A caller that keeps
    # one row per event anyway passes ``distinct=False`` and saves a shuffle.
    return typed.dropDuplicates(["event_id", "ingestion_date"]) if distinct else typed


def previous_day(activity: DataFrame, run_date) -> DataFrame:
    """Events whose creation time lies in the whole UTC day before ``run_date``."""
    end = F.to_timestamp(F.lit(str(run_date)))
    start = end - F.expr("INTERVAL 1 DAY")
    return activity.where((F.col("creation_time") >= start) & (F.col("creation_time") < end))


def normalize_refreshes(raw: DataFrame) -> DataFrame:
    """One row per refresh run (``request_id``), from its earliest fetch.

    Datasets that never refreshed are dropped; a run first seen while running keeps that
    first sighting. An error payload that was JSON-encoded twice is unwrapped once. The figures of
    the last seven days are left out where ``raw`` lacks them, as early fetches do.
    """
    figures = {"refresh_count": "refresh_count_7d", "refresh_failures": "refresh_failures_7d",
               "average_duration": "avg_duration_seconds_7d"}
    figures = {given: name for given, name in figures.items() if given in raw.columns}
    runs = raw.where(F.col("last_refresh").isNotNull()).select(
        F.col("last_refresh.request_id").alias("refresh_id"), "fetched_at", "dataset_id",
        F.col("last_refresh.refresh_type").alias("refresh_type"),
        F.col("last_refresh.start_time").alias("start_text"),
        F.col("last_refresh.end_time").alias("end_text"),
        F.col("last_refresh.status").alias("status"),
        F.col("last_refresh.service_exception_json").alias("error_text"),
        *[F.col(given).alias(name) for given, name in figures.items()],
        F.col("fetched_date").alias("ingestion_date"))
    first = first_sighting(runs, ["refresh_id"], ["fetched_at"])
    return first.select(
        "refresh_id", "dataset_id", "refresh_type",
        parse_utc_timestamp("start_text").alias("start_time"),
        parse_utc_timestamp("end_text").alias("end_time"), "status",
        unwrap_json_string("error_text").alias("error_json"), *figures.values(), "ingestion_date")


def normalize_job_runs(raw: DataFrame) -> DataFrame:
    """One row per job run, from its earliest fetch, with duration and failure flag.

    ``is_failure`` is exactly ``status == 'Failed'`` (a cancelled run is not a failure).
    """
    first = first_sighting(raw, ["job_id"], ["fetched_at"])
    start = parse_utc_timestamp("start_time_utc")
    end = parse_utc_timestamp("end_time_utc")
    return first.select(
        "job_id", "item_id", "item_name", "item_type", "workspace_id", "job_type",
        "invoke_type", "status", F.col("failure.error_code").alias("failure_error_code"),
        F.col("failure.message").alias("failure_message"),
        F.col("failure.is_retriable").alias("failure_is_retriable"), "root_activity_id",
        start.alias("start_time"), end.alias("end_time"),
        whole_seconds_between(start, end).alias("duration_seconds"),
        equals_failed("status").alias("is_failure"),
        F.col("fetched_date").alias("ingestion_date"))


def normalize_item_usage(raw: DataFrame) -> DataFrame:
    """Per-item usage snapshots with lower-cased item and workspace ids.

    Values are rolling 14-day totals and must not be summed across snapshot dates. Rows
    equal in every column count once; rows that differ in the case of an id both stay.
    """
    return raw.distinct().select(
        F.lower("item_id").alias("item_id"), "artifact_kind",
        F.lower("workspace_id").alias("workspace_id"), "premium_capacity_id", "billing_type",
        *ITEM_USAGE_DOUBLES, *ITEM_USAGE_LONGS,
        F.col("snapshot_date").alias("ingestion_date"))


BUCKET_COLUMNS = ("capacity_id", "sku", *CU_BUCKET_TIMES, *CU_BUCKET_LONGS, *CU_BUCKET_DOUBLES,
                  "ingestion_date")


def first_sighted_buckets(raw: DataFrame) -> DataFrame:
    """One row per capacity and bucket start, from the earliest fetch that delivered it.

    Fetches overlap by a few hours and may revise values; the first delivery wins. Value
    columns that ``raw`` lacks are left out.
    """
    rows = raw.withColumnRenamed("fetched_date", "ingestion_date")
    first = first_sighting(rows, ["capacity_id", "window_start_time"], ["ingestion_date"])
    return first.select(*(c for c in BUCKET_COLUMNS if c in first.columns))


def first_sighted_feeds(buckets: DataFrame, fleet_buckets: DataFrame, values: Sequence[str]) -> DataFrame:
    """One row per capacity and bucket start over two tables of raw deliveries, with ``values``.

    The earliest delivery wins, and a bucket found in both tables is taken from ``buckets``.
    """
    columns = ["capacity_id", "window_start_time", "fetched_date", *values]
    rows = buckets.select(*columns, F.lit(0).alias("source")).unionByName(
        fleet_buckets.select(*columns, F.lit(1).alias("source")))
    return first_sighting(rows, ["capacity_id", "window_start_time"], ["source", "fetched_date"])
