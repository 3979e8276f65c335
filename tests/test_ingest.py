"""Loading landed rows: field fallbacks, first sightings, failure flags, typed empties."""

from __future__ import annotations

import datetime as dt

import pytest

from tenantlens.functions.columns import parse_utc_timestamp
from tenantlens.sources import ingest
from tenantlens.sources.tables import (ACTIVITY_EVENTS, ITEM_USAGE, JOB_RUNS, REFRESH_RECORDS,
                                       SchemaMismatch, read_raw, validate_schema)
from tenantlens.plans.silver import refresh_runs

B1, B2 = dt.date(2024, 3, 1), dt.date(2024, 3, 2)
T1, T2 = dt.datetime(2024, 3, 1, 6), dt.datetime(2024, 3, 2, 6)


def activity_row(event_id, batch, creation, obj=None, ds=None, rep=None, rs=None, st=None,
                 user="u@x"):
    return (event_id, batch, T1, creation, "ViewReport", user, "w1", "name", obj, ds, rep, None,
            rs, st, "{}")


def test_activity_fallbacks_and_parsing(spark):
    rows = [activity_row("e1", B1, "2024-03-01T10:00:00Z", obj="", ds="d1", rs="", st="Failed"),
            activity_row("e2", B1, "2024-03-01T10:00:00.250Z", rep="r1", rs="Succeeded"),
            activity_row("e3", B1, "not-a-time"), activity_row("e4", B1, ""),
            activity_row("e5", B1, None),
            activity_row("e1", B1, "2024-03-01T10:00:00Z", obj="", ds="d1", rs="", st="Failed")]
    got = {r.event_id: r for r in ingest.normalize_activity(
        spark.createDataFrame(rows, ACTIVITY_EVENTS)).collect()}
    assert len(got) == 5
    assert got["e1"].object_id == "d1" and got["e1"].result_status == "Failed"
    assert got["e2"].object_id == "r1"
    assert got["e2"].creation_time == dt.datetime(2024, 3, 1, 10, 0, 0, 250000)
    assert got["e3"].creation_time is None and got["e4"].creation_time is None
    assert got["e5"].creation_time is None and got["e5"].result_status is None


def refresh_row(ds, fetched_at, req, status, start="2024-03-01T02:00:00.000Z",
                end="2024-03-01T02:05:30.900Z", err=None):
    last = None if req is None and status is None else (req, "Scheduled", start, end, status, err)
    return (ds, fetched_at.date(), fetched_at, "Sales", "w1", last, 3, 1, 200.0)


def test_refresh_first_sighting_and_error_unwrap(spark):
    # Made-up refresh records for the test.
    double = '"{\\"errorCode\\": \\"OutOfMemory\\"}"'
    rows = [refresh_row("d1", T1, "r1", "Unknown", end=None),
            refresh_row("d1", T2, "r1", "Completed"),
            refresh_row("d2", T1, "r2", "Failed", err=double),
            refresh_row("d3", T1, None, None)]
    got = {r.refresh_id: r for r in ingest.normalize_refreshes(
        spark.createDataFrame(rows, REFRESH_RECORDS)).collect()}
    assert set(got) == {"r1", "r2"}
    assert got["r1"].status == "Unknown" and got["r1"].end_time is None
    assert got["r2"].error_json == '{"errorCode": "OutOfMemory"}'


def test_failure_flags(spark):
    statuses = ["Failed", "PartialFailure", "Completed", None]
    rows = [refresh_row("d1", T1, f"r{i}", s) for i, s in enumerate(statuses)]
    runs = refresh_runs(ingest.normalize_refreshes(spark.createDataFrame(rows, REFRESH_RECORDS)))
    flags = {r.status: r.is_failure for r in runs.collect()}
    assert flags == {"Failed": True, "PartialFailure": True, "Completed": False, None: None}
    assert {r.duration_seconds for r in runs.collect()} == {330}

    jobs = [(f"j{i}", B1, T1, "i1", "nb", "Notebook", "w1", "RunNotebook", "Manual", s, None,
             "root", "2024-03-01T01:00:00.000Z", "2024-03-01T01:00:10.999Z")
            for i, s in enumerate(["Failed", "PartialFailure", "Completed", "Cancelled"])]
    got = {r.status: r.is_failure for r in ingest.normalize_job_runs(
        spark.createDataFrame(jobs, JOB_RUNS)).collect()}
    assert got == {"Failed": True, "PartialFailure": False, "Completed": False, "Cancelled": False}


def test_usage_ids_lower_cased(spark):
    rows = [("ITEM-A", B1, "Report", "WS-1", "CAP-X", "Billable", *[1.0] * 6, *[1] * 8),
            ("item-a", B1, "Report", "ws-1", "CAP-X", "Billable", *[1.0] * 6, *[1] * 8)]
    got = ingest.normalize_item_usage(spark.createDataFrame(rows + rows[:1], ITEM_USAGE)).collect()
    assert len(got) == 2 and {r.item_id for r in got} == {"item-a"}
    assert got[0].item_id == "item-a" and got[0].premium_capacity_id == "CAP-X"


def test_all_null_and_missing_columns_load(spark, scratch):
    path = f"{scratch}/activity_events.parquet"
    spark.createDataFrame([("e1", B1, None)], "event_id string, batch_date date, user_id string") \
        .write.parquet(path)
    df = read_raw(spark, scratch, "activity_events")
    assert df.schema == ACTIVITY_EVENTS
    assert df.collect()[0].raw_json is None


def test_incompatible_stored_type_is_rejected(spark):
    stored = spark.createDataFrame([(1,)], "event_id int").schema
    with pytest.raises(SchemaMismatch):
        validate_schema(stored, ACTIVITY_EVENTS, "activity_events")


def test_empty_input_gives_typed_empty_tables(spark):
    assert ingest.normalize_refreshes(spark.createDataFrame([], REFRESH_RECORDS)).count() == 0
    typed = ingest.normalize_activity(spark.createDataFrame([], ACTIVITY_EVENTS))
    assert typed.count() == 0 and dict(typed.dtypes)["creation_time"] == "timestamp"


def test_time_without_a_date_is_null(spark):
    rows = spark.createDataFrame([("10:00",), ("T10",), ("2024-01-02T03:04:05Z",), ("",), (None,)], "t string")
    got = [r[0] for r in rows.select(parse_utc_timestamp("t")).collect()]
    assert [g is None for g in got] == [True, True, False, True, True]
