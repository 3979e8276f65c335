"""Named jobs over a folder of landed raw tables.

Every job is a function ``(spark, tables_dir, **parameters) -> DataFrame``. The folder
holds one Parquet table per raw source (``capacity_snapshots``, ``workspace_snapshots``,
``item_snapshots``, ``gateway_snapshots``, ``lookup_responses``, ``activity_events``,
``refresh_records``, ``job_runs``, ``item_usage``, ``cu_buckets``). Load jobs (histories, typed and
enriched logs, the forecast) store their table below ``out_dir`` and return it as stored; called
again on one folder, they add only what is new. The others return lazy DataFrames. Jobs that keep state between runs (the daily run, the
history replay and the streams) live in :mod:`tenantlens.plans.daily_run` and
:mod:`tenantlens.streaming`.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlens.plans import (capacity_use, checks, diagnostics, forecast, histories, history_store, loads, reports,
                              reviews, run_outcomes)
from tenantlens.plans.model import DEFAULT_AS_OF, GovernanceModel
from tenantlens.session import fresh_state_path
from tenantlens.sources import ingest
from tenantlens.sources.ingest import previous_day

HISTORY_NAMES = ("capacity_history", "workspace_history", "item_history", "gateway_history",
                 "datasource_history", "workspace_role_history", "item_share_history")


def model(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> GovernanceModel:
    """The model over a folder, read anew for every job."""
    return GovernanceModel(spark, tables_dir, as_of)


def _folder(spark: SparkSession, out_dir: str | None, name: str) -> str:
    """Where a job stores its tables: the given folder, or a fresh one below the checkpoint folder."""
    return (out_dir or fresh_state_path(spark, name)).rstrip("/")


def _stored_history(spark: SparkSession, tables_dir: str, name: str, out_dir: str | None) -> DataFrame:
    raw = model(spark, tables_dir).raw(history_store.SOURCES[name][0])
    root = f"{_folder(spark, out_dir, name)}/bronze"
    if name in histories.ENDPOINTS:
        history_store.store_failed_lookups(spark, raw, root)
    return history_store.advance(spark, raw, root, name)


# -- histories -------------------------------------------------------------------------------
def capacity_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Day-grain version history of capacities from every daily capacity listing."""
    return _stored_history(spark, tables_dir, "capacity_history", out_dir)


def workspace_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Day-grain version history of workspaces from every daily workspace listing."""
    return _stored_history(spark, tables_dir, "workspace_history", out_dir)


def item_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Day-grain version history of all items from every daily item listing."""
    return _stored_history(spark, tables_dir, "item_history", out_dir)


def gateway_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Day-grain version history of data gateways."""
    return _stored_history(spark, tables_dir, "gateway_history", out_dir)


def datasource_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Which datasources each semantic model uses, over time, from landed lookups."""
    return _stored_history(spark, tables_dir, "datasource_history", out_dir)


def workspace_role_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Workspace role assignments over time, from landed lookups."""
    return _stored_history(spark, tables_dir, "workspace_role_history", out_dir)


def item_share_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Direct item shares over time, from landed lookups."""
    return _stored_history(spark, tables_dir, "item_share_history", out_dir)


# -- loads -----------------------------------------------------------------------------------
def activity_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The typed activity log, one row per event and batch, with field fallbacks."""
    return loads.load_log(model(spark, tables_dir), _folder(spark, out_dir, "activity_ingest"), "activity")


def activity_previous_day(spark: SparkSession, tables_dir: str,
                          run_date: dt.date = dt.date(2024, 4, 2)) -> DataFrame:
    """The whole previous UTC day of activity for a run date, whatever its batch."""
    return previous_day(model(spark, tables_dir).activity_log, run_date)


def refresh_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per refresh run, first sighting wins; never-refreshed datasets dropped."""
    return loads.load_log(model(spark, tables_dir), _folder(spark, out_dir, "refresh_ingest"), "refreshes")


def job_run_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per job run, first sighting wins, with duration and failure flag."""
    return loads.load_log(model(spark, tables_dir), _folder(spark, out_dir, "job_run_ingest"), "job_runs")


def item_usage_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-item usage snapshots with normalised ids."""
    return loads.load_log(model(spark, tables_dir), _folder(spark, out_dir, "item_usage_ingest"), "item_usage")


def cu_bucket_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per capacity and 30-second bucket, first sighting wins."""
    return loads.load_log(model(spark, tables_dir), _folder(spark, out_dir, "cu_bucket_ingest"), "cu_buckets")


def run_outcome_update(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every refresh and job run with its outcome, kept up to date by each later fetch."""
    m = model(spark, tables_dir)
    return run_outcomes.update_runs(m.raw("refresh_records"), m.raw("job_runs"), _folder(spark, out_dir, "run_outcome_update"))


def failed_lookups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-parent lookups that failed each day (their grants must not read as revoked)."""
    return diagnostics.failed_lookups(model(spark, tables_dir).latest_lookups)


def lookup_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current parents to look up, per lookup endpoint."""
    m = model(spark, tables_dir)
    return diagnostics.lookup_targets(m.item_history, m.workspace_history)


# -- silver ----------------------------------------------------------------------------------
def silver_capacities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Capacity versions with the renamed name column and the trial-SKU flag."""
    return model(spark, tables_dir).silver_capacities


def silver_workspaces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Workspace versions with the capacity name and trial flag valid when each began."""
    return model(spark, tables_dir).silver_workspaces


def silver_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item versions with workspace name, capacity name and trial flag as they stood when each began."""
    return model(spark, tables_dir).silver_items


def silver_activity(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per audit event (earliest batch wins) with item type, workspace name and failure flag."""
    m = model(spark, tables_dir)
    return loads.add_activity(ingest.normalize_activity(m.raw("activity_events"), distinct=False), m.silver_items, _folder(spark, out_dir, "silver_activity"))


def silver_refreshes(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Refresh runs with dataset and workspace names, whole-second duration and failure flag."""
    m = model(spark, tables_dir)
    return loads.add_refreshes(m.refresh_log, m.silver_items, _folder(spark, out_dir, "silver_refreshes"))


def silver_job_runs(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Job runs with the current workspace name."""
    m = model(spark, tables_dir)
    return loads.add_job_runs(m.job_log, m.workspace_history, _folder(spark, out_dir, "silver_job_runs"))


def item_usage_deltas(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Usage snapshots with the change in rolling CU against the item's previous snapshot."""
    m = model(spark, tables_dir)
    return loads.add_usage_deltas(m.usage_log, m.silver_items, _folder(spark, out_dir, "item_usage_deltas"))


def daily_capacity_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """30-second buckets rolled up to one row per SKU and UTC day."""
    return model(spark, tables_dir).daily_capacity_usage


def silver_datasources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Datasource link versions with the current dataset and workspace names."""
    return model(spark, tables_dir).silver_datasources


def silver_workspace_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Workspace role assignment versions with the current workspace name."""
    return model(spark, tables_dir).silver_workspace_roles


def silver_item_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Direct item share versions with the current item and workspace names."""
    return model(spark, tables_dir).silver_item_shares


# -- gold ------------------------------------------------------------------------------------
def dim_capacity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current capacities with their latest attributes and trial flag."""
    return model(spark, tables_dir).dim_capacity


def dim_workspace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current workspaces with capacity link and trial flag (deleted but listed ones included)."""
    return model(spark, tables_dir).dim_workspace


def dim_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every current item of every type, with no filter on state."""
    return model(spark, tables_dir).dim_item


def dim_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct acting user ids of the activity log, compared exactly."""
    return model(spark, tables_dir).dim_user


def dim_date(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The calendar from the earliest observed fact date to 30 days after the latest."""
    return model(spark, tables_dir, as_of).dim_date


def dim_gateway(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current gateways with name, type and status."""
    return model(spark, tables_dir).dim_gateway


def fact_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per deduplicated audit event, keyed to item, user and day."""
    return model(spark, tables_dir).fact_activity


def fact_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per refresh run, keyed to the dataset item and start day."""
    return model(spark, tables_dir).fact_refresh


def fact_capacity_consumption(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per item usage snapshot: rolling CU, its delta and operation counts."""
    return model(spark, tables_dir).fact_capacity_consumption


def fact_item_job_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per notebook or pipeline run, keyed to item and start day."""
    return model(spark, tables_dir).fact_item_job_history


def item_lifecycle(spark: SparkSession, tables_dir: str,
                   as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Active, Inactive, Cleanup Candidate or No Activity Recorded for every current item."""
    return model(spark, tables_dir, as_of).item_lifecycle


def bridge_item_datasource(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current edges between semantic models, datasources and gateways."""
    return model(spark, tables_dir).bridge_item_datasource


def bridge_workspace_access(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current workspace-to-principal role edges (groups not expanded)."""
    return model(spark, tables_dir).bridge_workspace_access


def bridge_item_access(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current item-to-principal direct share edges."""
    return model(spark, tables_dir).bridge_item_access


# -- forecast --------------------------------------------------------------------------------
def weekly_capacity_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly CU per SKU on Monday weeks, indexed over observed weeks."""
    return model(spark, tables_dir).weekly_capacity_usage


def capacity_trend_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares weekly CU trend per SKU with fit quality and a confidence rating."""
    return model(spark, tables_dir).capacity_trend_fit


def capacity_forecast(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fitted history plus a 52-week projection per SKU with a 95% band and the weekly limit."""
    rows = model(spark, tables_dir).capacity_forecast
    return loads.replace_table(rows, f"{_folder(spark, out_dir, 'capacity_forecast')}/gold/capacity_forecast")


def capacity_planning_summary(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per capacity: growth, headroom, projected saturation and confidence."""
    rows = model(spark, tables_dir).capacity_planning_summary
    return loads.replace_table(rows, f"{_folder(spark, out_dir, 'capacity_planning_summary')}/gold/capacity_planning_summary")


def forecast_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations of the forecast's invariants; empty when it is sound."""
    from tenantlens.plans.forecast import forecast_checks as check
    m = model(spark, tables_dir)
    return check(m.daily_capacity_usage, m.capacity_forecast)


# -- diagnostics -----------------------------------------------------------------------------
def activity_before_failure(spark: SparkSession, tables_dir: str,
                            lookback_hours: int = diagnostics.LOOKBACK_HOURS) -> DataFrame:
    """What happened on each failed refresh's item in the hours before it started."""
    m = model(spark, tables_dir)
    return diagnostics.activity_before_failure(m.fact_refresh, m.fact_activity, lookback_hours)


def cost_vs_operations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per item and day: reported rolling CU beside activity and refresh counts."""
    m = model(spark, tables_dir)
    return diagnostics.cost_vs_operations(m.fact_capacity_consumption, m.fact_activity,
                                          m.fact_refresh)


def effective_access(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who can reach each current item, by workspace role or direct share."""
    m = model(spark, tables_dir)
    return diagnostics.effective_access(m.dim_item, m.bridge_workspace_access,
                                        m.bridge_item_access)


def gateway_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed refreshes with each gateway their dataset used that day and its status then."""
    m = model(spark, tables_dir)
    return diagnostics.gateway_impact(m.fact_refresh, m.datasource_history, m.gateway_history)


def inventory_as_of(spark: SparkSession, tables_dir: str,
                    day: dt.date = dt.date(2024, 4, 1)) -> DataFrame:
    """The item inventory as it stood on a past day."""
    return diagnostics.inventory_as_of(model(spark, tables_dir).item_history, day)


def attribute_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each tracked item attribute changed, with old and new values."""
    return diagnostics.attribute_change_log(model(spark, tables_dir).item_history)


def refresh_failure_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What last changed before each failed refresh: the item, its datasources or their gateways."""
    m = model(spark, tables_dir)
    return diagnostics.refresh_failure_changes(m.fact_refresh, diagnostics.attribute_change_log(m.item_history),
                                               m.datasource_history, m.gateway_history)


def access_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each principal gained, lost or changed access to a workspace or item."""
    m = model(spark, tables_dir)
    return diagnostics.access_change_log(m.workspace_role_history, m.item_share_history)


def top_cost_items(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k most expensive usage rows of the latest snapshot."""
    return diagnostics.top_cost_items(model(spark, tables_dir).item_usage_deltas, k)


def run_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run counts and mean durations by item and outcome, for jobs and refreshes."""
    m = model(spark, tables_dir)
    return diagnostics.run_stats(m.job_log, m.refresh_runs)


def approx_daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct acting users per day and workspace."""
    return diagnostics.approx_daily_active_users(model(spark, tables_dir).fact_activity)


def refresh_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile refresh duration per dataset."""
    return diagnostics.refresh_duration_quantiles(model(spark, tables_dir).fact_refresh)


def current_grant_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current workspace roles, item shares and datasource links with names."""
    m = model(spark, tables_dir)
    return diagnostics.current_grant_listing(m.silver_workspace_roles, m.silver_item_shares,
                                             m.silver_datasources)


def cleanup_access_exposure(spark: SparkSession, tables_dir: str,
                            as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Principals still holding access to items marked for clean-up or never used."""
    m = model(spark, tables_dir, as_of)
    access = diagnostics.effective_access(m.dim_item, m.bridge_workspace_access,
                                          m.bridge_item_access)
    return diagnostics.cleanup_access_exposure(m.item_lifecycle, access)


def workspace_cost_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rolling CU per workspace in the latest usage snapshot, with its share."""
    m = model(spark, tables_dir)
    return diagnostics.workspace_cost_latest(m.fact_capacity_consumption, m.dim_workspace)


def refresh_error_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed refreshes grouped by the error code of their payload."""
    return diagnostics.refresh_error_breakdown(model(spark, tables_dir).fact_refresh)


# -- report pages ----------------------------------------------------------------------------
def refresh_kpis(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Refresh page cards: totals, failures, success rate, duration, recency, publishers."""
    m = model(spark, tables_dir, as_of)
    return reports.refresh_kpis(m.fact_refresh, m.fact_activity, as_of)


def refresh_kpis_by_type(spark: SparkSession, tables_dir: str,
                         item_types: Sequence[str] = ("SemanticModel",),
                         as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The refresh page cards restricted to items of chosen types."""
    m = model(spark, tables_dir, as_of)
    return reports.refresh_kpis(m.fact_refresh, m.fact_activity, as_of, m.dim_item,
                                list(item_types))


def cost_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost page cards: CU totals, interactive share, CU against base units, costs."""
    return reports.cost_kpis(model(spark, tables_dir).daily_capacity_usage)


def planning_kpis(spark: SparkSession, tables_dir: str, capacity_id: str | None = None) -> DataFrame:
    """Planning page cards, shown only when the selection holds a single value."""
    return reports.planning_kpis(model(spark, tables_dir).capacity_planning_summary, capacity_id)


def cleanup_kpis(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Clean-up page cards: tracked items and counts per lifecycle status."""
    return reports.cleanup_kpis(model(spark, tables_dir, as_of).item_lifecycle)


def overview_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overview cards: total items and compute, data and presentation counts."""
    return reports.overview_kpis(model(spark, tables_dir).dim_item)


def items_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current items per type, largest first."""
    return reports.items_by_type(model(spark, tables_dir).dim_item)


def cu_by_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reported item CU by item name, largest first (namesakes merge)."""
    m = model(spark, tables_dir)
    return reports.cu_by_item(m.fact_capacity_consumption, m.dim_item)


def cu_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total capacity CU per day over all SKUs, in date order."""
    return reports.cu_by_day(model(spark, tables_dir).daily_capacity_usage)


def item_cu_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reported item CU by date through the date link."""
    return reports.item_cu_by_date(model(spark, tables_dir).fact_capacity_consumption)


def forecast_series_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly actual, forecast, band and limit summed over SKUs."""
    return reports.forecast_series_by_week(model(spark, tables_dir).capacity_forecast)


def failures_by_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed refresh count by item name, most failures first."""
    m = model(spark, tables_dir)
    return reports.failures_by_item(m.fact_refresh, m.dim_item)


def refresh_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh totals, failures, success rate and duration by item, type and workspace."""
    m = model(spark, tables_dir)
    return reports.refresh_health(m.fact_refresh, m.dim_item, m.dim_workspace)


def cleanup_list(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Every current item with its last signal, age and status, oldest first."""
    m = model(spark, tables_dir, as_of)
    return reports.cleanup_list(m.item_lifecycle, m.dim_item)


def lifecycle_distribution(spark: SparkSession, tables_dir: str,
                           as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Current items per lifecycle status."""
    return reports.lifecycle_distribution(model(spark, tables_dir, as_of).item_lifecycle)


def item_type_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The item types offered to filter the refresh views."""
    return reports.item_type_options(model(spark, tables_dir).dim_item)


# -- checks and profiles ---------------------------------------------------------------------
def _histories(m: GovernanceModel) -> dict[str, DataFrame]:
    return {name: m.history(name) for name in HISTORY_NAMES}


def version_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All versions against current versions, per kept history."""
    return checks.version_counts(_histories(model(spark, tables_dir)))


def history_integrity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Structural faults of every kept history; empty when sound."""
    return checks.history_integrity_check(_histories(model(spark, tables_dir)))


def gold_table_counts(spark: SparkSession, tables_dir: str,
                      as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Row counts of every rebuilt model table."""
    m = model(spark, tables_dir, as_of)
    return checks.table_counts({name: m.gold_table(name) for name in m.GOLD_TABLES})


def profile_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load profiles by type, state, batch, action, failure and status."""
    m = model(spark, tables_dir)
    return checks.profile_counts(m.dim_item, m.dim_workspace, m.activity_log, m.silver_activity,
                                 m.refresh_log)


def usage_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and CU per day for the bucket and item usage loads, newest first."""
    m = model(spark, tables_dir)
    return checks.usage_by_day(m.buckets, m.usage_log)


def measure_slice(spark: SparkSession, tables_dir: str, measure: str = "Failed Refreshes",
                  by: Sequence[str] = ("dim_item.item_type",),
                  filters: dict | None = None, use: Sequence[str] = (),
                  as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Any report measure under a grouping, dimension filters and inactive links."""
    from tenantlens.plans.measures import measure_slice as evaluate
    m = model(spark, tables_dir, as_of)
    tables = {name: m.gold_table(name) for name in m.GOLD_TABLES}
    return evaluate(tables, measure, by, filters, use, as_of)


def orphaned_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current items whose workspace is no longer listed or is deleted, for clean-up."""
    m = model(spark, tables_dir)
    return diagnostics.orphaned_items(m.dim_item, m.dim_workspace)


def gateway_failure_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly refresh failure rate of the datasets depending on each gateway."""
    m = model(spark, tables_dir)
    return diagnostics.gateway_failure_rate(m.fact_refresh, m.datasource_history,
                                            m.gateway_history)


# -- reviews ---------------------------------------------------------------------------------
def capacity_throttling_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which a capacity delayed or rejected interactive use, to explain slow reports."""
    m = model(spark, tables_dir)
    return reviews.throttled_days(m.raw("cu_buckets"), m.raw("fleet_cu_buckets"))


def refresh_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each dataset's consecutive failed refreshes, with the time to recovery."""
    return reviews.refresh_outages(model(spark, tables_dir).fact_refresh)


def item_access_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Direct shares that differ from the principal's workspace role, to spot over-sharing."""
    m = model(spark, tables_dir)
    return reviews.access_drift(m.dim_item, m.item_share_history, m.workspace_role_history)


def unused_access_review(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Every user's roles and shares with their last use, to withdraw what nobody uses."""
    m = model(spark, tables_dir, as_of)
    return reviews.unused_access(m.bridge_workspace_access, m.bridge_item_access, m.fact_activity, as_of)


def model_relationship_check(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Rows without a partner and repeated keys, for every link of the report model."""
    m = model(spark, tables_dir, as_of)
    return reviews.relationship_check({name: m.gold_table(name) for name in m.GOLD_TABLES})


def workspaces_by_trial(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many current workspaces end with the trials."""
    return reviews.workspaces_by_trial(model(spark, tables_dir).silver_workspaces)


def source_outage_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What depends on each data source and fails now, to see how far an outage reaches."""
    m = model(spark, tables_dir)
    return reviews.source_outage_reach(m.bridge_item_datasource, m.dim_item, m.fact_refresh)


def capacity_forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Past forecasts against the weeks since, to show how far ahead the forecast can be trusted."""
    m = model(spark, tables_dir)
    own, fleet = (forecast.weekly_capacity_usage(m.daily_usage(feed)).withColumn("feed", F.lit(feed))
                  for feed in ("cu_buckets", "fleet_cu_buckets"))
    return forecast.forecast_backtest(own.unionByName(fleet))


def item_change_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who edited each item that was added, changed or removed between two listings."""
    m = model(spark, tables_dir)
    return reviews.item_change_authors(m.item_history, m.raw("item_snapshots").select("snapshot_date"), m.fact_activity)


def stalled_refreshes(spark: SparkSession, tables_dir: str, as_of: dt.date | dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Time since each semantic model's last run against its usual interval, to find those that silently stopped."""
    m = model(spark, tables_dir)
    return reviews.stalled_refreshes(m.fact_refresh, m.dim_item, as_of)


def capacity_size_simulation(spark: SparkSession, tables_dir: str, sizes: Sequence[int] = capacity_use.SIZES,
                             delay_after: float = capacity_use.DELAY_AFTER) -> DataFrame:
    """Each capacity's recorded use replayed against other sizes, to see if it can shrink or must grow."""
    m = model(spark, tables_dir)
    return capacity_use.size_simulation(m.raw("cu_buckets"), m.raw("fleet_cu_buckets"), sizes, delay_after)


def item_cost_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each item used in consecutive 14-day periods, which add up over months."""
    return capacity_use.item_cost_periods(model(spark, tables_dir).raw("item_usage"))
