"""The governance model over one folder of landed raw tables.

:class:`GovernanceModel` wires the layers together lazily: each attribute is a
DataFrame built from the raw tables on first use and shared by every consumer in the
same process, so a job touches only the tables its output needs (Catalyst prunes the
rest) and related outputs are planned from the same definitions.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlens.plans import forecast as fc
from tenantlens.plans import gold, histories, silver
from tenantlens.session import configure
from tenantlens.sources import ingest
from tenantlens.sources import lookups as lk
from tenantlens.sources.tables import read_raw


DEFAULT_AS_OF = gold.DEFAULT_AS_OF


class GovernanceModel:
    """Lazily built histories, silver tables, gold tables and forecast for a folder."""

    def __init__(self, spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF):
        self.spark = configure(spark)
        self.tables_dir = tables_dir
        self.as_of = as_of
        self._raw: dict[str, DataFrame] = {}

    def raw(self, name: str) -> DataFrame:
        if name not in self._raw:
            self._raw[name] = read_raw(self.spark, self.tables_dir, name)
        return self._raw[name]

    # -- histories ---------------------------------------------------------------------
    @cached_property
    def capacity_history(self) -> DataFrame:
        return histories.capacity_history(self.raw("capacity_snapshots"))

    @cached_property
    def workspace_history(self) -> DataFrame:
        return histories.workspace_history(self.raw("workspace_snapshots"))

    @cached_property
    def item_history(self) -> DataFrame:
        return histories.item_history(self.raw("item_snapshots"))

    @cached_property
    def gateway_history(self) -> DataFrame:
        return histories.gateway_history(self.raw("gateway_snapshots"))

    @cached_property
    def datasource_history(self) -> DataFrame:
        return histories.datasource_history(self.raw("lookup_responses"))

    @cached_property
    def workspace_role_history(self) -> DataFrame:
        return histories.workspace_role_history(self.raw("lookup_responses"))

    @cached_property
    def item_share_history(self) -> DataFrame:
        return histories.item_share_history(self.raw("lookup_responses"))

    def history(self, name: str) -> DataFrame:
        return getattr(self, name)

    # -- typed logs ----------------------------------------------------------------------
    @cached_property
    def activity_log(self) -> DataFrame:
        return ingest.normalize_activity(self.raw("activity_events"))

    @cached_property
    def refresh_log(self) -> DataFrame:
        return ingest.normalize_refreshes(self.raw("refresh_records"))

    @cached_property
    def job_log(self) -> DataFrame:
        return ingest.normalize_job_runs(self.raw("job_runs"))

    @cached_property
    def usage_log(self) -> DataFrame:
        return ingest.normalize_item_usage(self.raw("item_usage"))

    @cached_property
    def buckets(self) -> DataFrame:
        return ingest.first_sighted_buckets(self.raw("cu_buckets"))

    @cached_property
    def latest_lookups(self) -> DataFrame:
        return lk.latest_responses(self.raw("lookup_responses"))

    # -- silver --------------------------------------------------------------------------
    @cached_property
    def silver_capacities(self) -> DataFrame:
        return silver.silver_capacities(self.capacity_history)

    @cached_property
    def silver_workspaces(self) -> DataFrame:
        return silver.silver_workspaces(self.workspace_history, self.silver_capacities)

    @cached_property
    def silver_items(self) -> DataFrame:
        return silver.silver_items(self.item_history, self.silver_workspaces)

    @cached_property
    def silver_activity(self) -> DataFrame:
        typed = ingest.normalize_activity(self.raw("activity_events"), distinct=False)
        return silver.silver_activity(typed, self.silver_items)

    @cached_property
    def silver_refreshes(self) -> DataFrame:
        return silver.silver_refreshes(self.refresh_log, self.silver_items)

    @cached_property
    def silver_job_runs(self) -> DataFrame:
        return silver.silver_job_runs(self.job_log, self.workspace_history)

    @cached_property
    def item_usage_deltas(self) -> DataFrame:
        return silver.item_usage_deltas(self.usage_log, self.silver_items)

    @cached_property
    def daily_capacity_usage(self) -> DataFrame:
        return self.daily_usage("cu_buckets")

    def daily_usage(self, feed: str) -> DataFrame:
        """Daily usage from one table of bucket deliveries."""
        # Peak values are the last to break ties between deliveries, and nothing here reads them.
        raw = self.raw(feed)
        kept = [c for c in raw.columns if not c.startswith("peak6min_")]
        return silver.daily_capacity_usage(ingest.first_sighted_buckets(raw.select(*kept)))

    @cached_property
    def silver_datasources(self) -> DataFrame:
        return silver.silver_datasources(self.datasource_history, self.silver_items)

    @cached_property
    def silver_workspace_roles(self) -> DataFrame:
        return silver.silver_workspace_roles(self.workspace_role_history, self.workspace_history)

    @cached_property
    def silver_item_shares(self) -> DataFrame:
        return silver.silver_item_shares(self.item_share_history, self.silver_items)

    # -- gold ----------------------------------------------------------------------------
    @cached_property
    def dim_capacity(self) -> DataFrame:
        return gold.dim_capacity(self.silver_capacities)

    @cached_property
    def dim_workspace(self) -> DataFrame:
        return gold.dim_workspace(self.silver_workspaces)

    @cached_property
    def dim_item(self) -> DataFrame:
        # The dimension carries no enriched names, and each item version meets at most
        # one workspace version, so the current item versions give the same rows without
        # the silver as-of joins.
        return gold.dim_item(self.item_history)

    @cached_property
    def dim_user(self) -> DataFrame:
        return gold.dim_user(self.activity_events)

    @cached_property
    def dim_gateway(self) -> DataFrame:
        return gold.dim_gateway(self.gateway_history)

    @cached_property
    def dim_date(self) -> DataFrame:
        observed = [self.activity_events.select(F.to_date("creation_time")),
                    self.refresh_log.select(F.to_date("start_time")),
                    self.job_log.select(F.to_date("start_time")),
                    self.usage_log.select("ingestion_date"),
                    self.daily_capacity_usage.select("date_id")]
        return gold.dim_date(observed, self.as_of)

    # The facts carry no enriched names, so they are built from the deduplicated logs
    # directly; the history joins of the silver tables stay out of their plans.
    @cached_property
    def activity_events(self) -> DataFrame:
        # The raw record only breaks ties between rows that agree in everything else.
        typed = ingest.normalize_activity(self.raw("activity_events"), distinct=False).drop("raw_json")
        return silver.deduplicated_activity(typed)

    @cached_property
    def refresh_runs(self) -> DataFrame:
        return silver.refresh_runs(self.refresh_log)

    @cached_property
    def fact_activity(self) -> DataFrame:
        return gold.fact_activity(self.activity_events)

    @cached_property
    def fact_refresh(self) -> DataFrame:
        return gold.fact_refresh(self.refresh_runs)

    @cached_property
    def fact_capacity_consumption(self) -> DataFrame:
        return gold.fact_capacity_consumption(silver.usage_with_delta(self.usage_log))

    @cached_property
    def fact_item_job_history(self) -> DataFrame:
        return gold.fact_item_job_history(self.job_log)

    @cached_property
    def fact_capacity_utilization(self) -> DataFrame:
        return self.daily_capacity_usage

    @cached_property
    def item_lifecycle(self) -> DataFrame:
        return gold.item_lifecycle(self.dim_item, self.fact_refresh, self.fact_item_job_history,
                                   self.fact_activity, self.as_of)

    @cached_property
    def bridge_item_datasource(self) -> DataFrame:
        return gold.bridge_item_datasource(self.datasource_history)

    @cached_property
    def bridge_workspace_access(self) -> DataFrame:
        return gold.bridge_workspace_access(self.workspace_role_history)

    @cached_property
    def bridge_item_access(self) -> DataFrame:
        return gold.bridge_item_access(self.item_share_history)

    # -- forecast ------------------------------------------------------------------------
    @cached_property
    def weekly_capacity_usage(self) -> DataFrame:
        return fc.weekly_capacity_usage(self.daily_capacity_usage)

    @cached_property
    def capacity_trend_fit(self) -> DataFrame:
        return fc.capacity_trend_fit(self.weekly_capacity_usage)

    @cached_property
    def capacity_forecast(self) -> DataFrame:
        return fc.capacity_forecast(self.weekly_capacity_usage, self.capacity_trend_fit)

    @cached_property
    def capacity_planning_summary(self) -> DataFrame:
        return fc.capacity_planning_summary(self.capacity_trend_fit, self.capacity_forecast,
                                            self.dim_capacity)

    # The model tables the daily run rebuilds, by name.
    GOLD_TABLES = (
        "dim_capacity", "dim_workspace", "dim_item", "dim_user", "dim_date", "dim_gateway",
        "fact_activity", "fact_refresh", "fact_capacity_consumption", "fact_capacity_utilization",
        "fact_item_job_history", "fact_item_lifecycle", "bridge_item_datasource",
        "bridge_workspace_access", "bridge_item_access", "fact_capacity_forecast",
        "capacity_planning_summary")

    def gold_table(self, name: str) -> DataFrame:
        alias = {"fact_item_lifecycle": "item_lifecycle",
                 "fact_capacity_forecast": "capacity_forecast"}
        return getattr(self, alias.get(name, name))
