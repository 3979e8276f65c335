"""A stored log of refresh and job runs that follows each run to its final outcome.

A fetch shows a run as it stood then, often still in progress. Of every run only the first and the
latest sighting count, whatever the order in which fetches are loaded. A load appends the runs that
it adds or moves on and rewrites nothing; reading takes the earliest and latest of what is stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantlens.functions.columns import contains_fail, equals_failed, parse_utc_timestamp, whole_seconds_between
from tenantlens.operators.stored_log import StoredLog

KEYS = ["run_kind", "item_id", "run_id"]


def _ends(sightings: DataFrame) -> DataFrame:
    """The first and latest sighting of each run."""
    return sightings.groupBy(*KEYS).agg(F.min("first").alias("first"), F.max("latest").alias("latest"))


def sightings(refresh_records: DataFrame, job_runs: DataFrame) -> DataFrame:
    """The first and latest sighting of each run in landed records. Runs without an id or item are dropped."""
    refreshes = refresh_records.where("last_refresh is not null").select(
        F.lit("refresh").alias("run_kind"), F.col("dataset_id").alias("item_id"), F.col("last_refresh.request_id").alias("run_id"),
        "fetched_at", "fetched_date", F.col("last_refresh.status").alias("status"),
        F.col("last_refresh.start_time").alias("start_text"), F.col("last_refresh.end_time").alias("end_text"))
    jobs = job_runs.select(
        F.lit("job").alias("run_kind"), "item_id", F.col("job_id").alias("run_id"), "fetched_at", "fetched_date", "status",
        F.col("start_time_utc").alias("start_text"), F.col("end_time_utc").alias("end_text"))
    seen = F.struct("fetched_at", "fetched_date", "status", parse_utc_timestamp("start_text").alias("start_time"),
                    parse_utc_timestamp("end_text").alias("end_time"))
    rows = refreshes.unionByName(jobs).where("run_id is not null and item_id is not null")
    return _ends(rows.select(*KEYS, seen.alias("first"), seen.alias("latest")))


def update_runs(refresh_records: DataFrame, job_runs: DataFrame, out: str) -> DataFrame:
    """Load fetched records into the run log below ``out`` and return every run with its outcome.

    Only earlier loads that may hold one of the arriving runs are read. Loading a fetch again
    changes nothing.
    """
    log = StoredLog(refresh_records.sparkSession, f"{out}/bronze/run_outcomes")
    arriving = sightings(refresh_records, job_runs)
    earlier = [] if log.schema() is None else log.may_hold(arriving, KEYS)
    if earlier:
        known = _ends(log.read(earlier)).select(*KEYS, F.col("first").alias("known_first"), F.col("latest").alias("known_latest"))
        news = F.col("known_first").isNull() | (F.col("first") < F.col("known_first")) | (F.col("latest") > F.col("known_latest"))
        arriving = arriving.join(known, KEYS, "left").where(news).drop("known_first", "known_latest")
    log.append(arriving)
    runs = _ends(log.read()).select(*KEYS, F.col("first.status").alias("first_status"), "latest.*")
    failed = F.when(F.col("run_kind") == "refresh", contains_fail("status")).otherwise(equals_failed("status"))
    return runs.select(*KEYS, "first_status", "status", "start_time", "end_time",
                       whole_seconds_between("start_time", "end_time").alias("duration_seconds"),
                       failed.alias("is_failure"), F.col("fetched_date").alias("outcome_date"))
