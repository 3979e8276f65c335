"""Fixed input schemas for the landed raw tables, and a validating reader.

Schemas are explicit: inference fails on all-NULL columns and silently drifts when a
source adds a field. A column that the files lack loads as typed NULLs; a column whose
stored type cannot be read as the declared one is an error before any job runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, D, TS, L, DB, I, B = (T.StringType(), T.DateType(), T.TimestampType(), T.LongType(),
                         T.DoubleType(), T.IntegerType(), T.BooleanType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CAPACITY_SNAPSHOTS = _schema(
    ("capacity_id", S), ("snapshot_date", D), ("fetched_at", TS), ("display_name", S),
    ("sku", S), ("region", S), ("state", S))

WORKSPACE_SNAPSHOTS = _schema(
    ("workspace_id", S), ("snapshot_date", D), ("fetched_at", TS), ("name", S), ("type", S),
    ("capacity_id", S), ("state", S))

ITEM_SNAPSHOTS = _schema(
    ("item_id", S), ("snapshot_date", D), ("fetched_at", TS), ("workspace_id", S), ("type", S),
    ("name", S), ("display_name", S), ("state", S), ("description", S))

GATEWAY_SNAPSHOTS = _schema(
    ("gateway_id", S), ("snapshot_date", D), ("name", S), ("type", S), ("gateway_status", S),
    ("gateway_annotation", S))

LOOKUP_RESPONSES = _schema(
    ("parent_id", S), ("fetched_date", D), ("fetched_at", TS), ("endpoint", S),
    ("parent_type", S), ("status_code", I), ("body", S))

ACTIVITY_EVENTS = _schema(
    ("event_id", S), ("batch_date", D), ("ingested_at", TS), ("creation_time", S),
    ("activity", S), ("user_id", S), ("workspace_id", S), ("item_name", S), ("object_id", S),
    ("dataset_id", S), ("report_id", S), ("refresh_type", S), ("result_status", S),
    ("status", S), ("raw_json", S))

LAST_REFRESH = _schema(
    ("request_id", S), ("refresh_type", S), ("start_time", S), ("end_time", S), ("status", S),
    ("service_exception_json", S))

REFRESH_RECORDS = _schema(
    ("dataset_id", S), ("fetched_date", D), ("fetched_at", TS), ("dataset_name", S),
    ("workspace_id", S), ("last_refresh", LAST_REFRESH), ("refresh_count", L),
    ("refresh_failures", L), ("average_duration", DB))

JOB_FAILURE = _schema(("error_code", S), ("message", S), ("is_retriable", B))

JOB_RUNS = _schema(
    ("job_id", S), ("fetched_date", D), ("fetched_at", TS), ("item_id", S), ("item_name", S),
    ("item_type", S), ("workspace_id", S), ("job_type", S), ("invoke_type", S), ("status", S),
    ("failure", JOB_FAILURE), ("root_activity_id", S), ("start_time_utc", S),
    ("end_time_utc", S))

ITEM_USAGE_DOUBLES = ("sum_cu", "sum_duration_s", "avg_duration_ms", "percentile_duration_ms_50",
                      "percentile_duration_ms_90", "throttling_min")
ITEM_USAGE_LONGS = ("count_operations", "count_successful_operations", "count_failure_operations",
                    "count_cancelled_operations", "count_rejected_operations",
                    "count_inprogress_operations", "count_invalid_operations", "count_users")

ITEM_USAGE = _schema(
    ("item_id", S), ("snapshot_date", D), ("artifact_kind", S), ("workspace_id", S),
    ("premium_capacity_id", S), ("billing_type", S),
    *[(c, DB) for c in ITEM_USAGE_DOUBLES], *[(c, L) for c in ITEM_USAGE_LONGS])

CU_BUCKET_TIMES = ("window_start_time", "window_end_time", "start_of_hour", "start_of_6min")
CU_BUCKET_LONGS = ("base_capacity_units", "autoscale_capacity_units")
CU_BUCKET_DOUBLES = (
    "cus", "interactive", "background", "interactive_preview", "background_preview", "cu_limit",
    "threshold", "interactive_delay_pct", "interactive_rejection_pct", "background_rejection_pct",
    "peak6min_interactive", "peak6min_background", "peak6min_interactive_preview",
    "peak6min_background_preview", "peak6min_interactive_delay_pct",
    "peak6min_interactive_rejection_pct", "peak6min_background_rejection_pct")

CU_BUCKETS = _schema(
    ("capacity_id", S), ("fetched_date", D), ("sku", S), *[(c, TS) for c in CU_BUCKET_TIMES],
    *[(c, L) for c in CU_BUCKET_LONGS], *[(c, DB) for c in CU_BUCKET_DOUBLES])

RAW_SCHEMAS: dict[str, T.StructType] = {
    "capacity_snapshots": CAPACITY_SNAPSHOTS,
    "workspace_snapshots": WORKSPACE_SNAPSHOTS,
    "item_snapshots": ITEM_SNAPSHOTS,
    "gateway_snapshots": GATEWAY_SNAPSHOTS,
    "lookup_responses": LOOKUP_RESPONSES,
    "activity_events": ACTIVITY_EVENTS,
    "refresh_records": REFRESH_RECORDS,
    "job_runs": JOB_RUNS,
    "item_usage": ITEM_USAGE,
    "cu_buckets": CU_BUCKETS,
    "fleet_cu_buckets": CU_BUCKETS,
}


class SchemaMismatch(ValueError):
    """A stored column cannot be read as its declared type."""


def _compatible(stored: T.DataType, declared: T.DataType) -> bool:
    if isinstance(declared, T.StructType):
        if not isinstance(stored, T.StructType):
            return False
        stored_fields = {f.name: f.dataType for f in stored.fields}
        return all(f.name not in stored_fields or _compatible(stored_fields[f.name], f.dataType)
                   for f in declared.fields)
    if isinstance(declared, T.TimestampType):
        # Zone-less timestamps are stored UTC wall times; the session zone is UTC.
        return isinstance(stored, (T.TimestampType, T.TimestampNTZType))
    if isinstance(declared, T.LongType):
        return isinstance(stored, (T.LongType, T.IntegerType, T.ShortType, T.ByteType))
    if isinstance(declared, T.DoubleType):
        return isinstance(stored, (T.DoubleType, T.FloatType))
    return type(stored) is type(declared)


def validate_schema(stored: T.StructType, declared: T.StructType, name: str = "table") -> None:
    """Raise :class:`SchemaMismatch` when a stored column has an unreadable type."""
    stored_fields = {f.name: f.dataType for f in stored.fields}
    bad = [f"{f.name}: stored {stored_fields[f.name].simpleString()}, "
           f"declared {f.dataType.simpleString()}"
           for f in declared.fields
           if f.name in stored_fields and not _compatible(stored_fields[f.name], f.dataType)]
    if bad:
        raise SchemaMismatch(f"{name}: " + "; ".join(bad))


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


# Stored schemas already checked in this process, by path and modification time.
_CHECKED: set[tuple[str, int]] = set()


def modified_time(spark: SparkSession, path: str) -> int | None:
    """Modification time of a table path, or None when it does not exist."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return None
    return int(fs.getFileStatus(hpath).getModificationTime())


def read_raw(spark: SparkSession, tables_dir: str, name: str, validate: bool = True) -> DataFrame:
    """Read one landed raw table with its fixed schema.

    The stored footer schema is checked first (a metadata read, no data scan), once per
    version of the table; the data is then read with the declared schema, so missing
    columns come back as typed NULLs.
    """
    schema = RAW_SCHEMAS[name]
    path = table_path(tables_dir, name)
    if validate:
        version = (path, modified_time(spark, path))
        if version not in _CHECKED:
            validate_schema(spark.read.parquet(path).schema, schema, name)
            _CHECKED.add(version)
    return spark.read.schema(schema).parquet(path)


def empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """A typed empty table."""
    return spark.createDataFrame([], schema)
