"""Diagnostic analyses over the model: what happened before failures, cost against
operations, who can reach what, gateway impact, inventory and access over time."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenantlens.functions.columns import exact_sum, json_field
from tenantlens.operators.history import change_log, current_versions, state_as_of, valid_at
from tenantlens.operators.temporal import latest_change, lookback_summary, point_in_time_join
from tenantlens.sources.lookups import failed_responses

LOOKBACK_HOURS = 24


def activity_before_failure(refreshes: DataFrame, activity: DataFrame,
                            lookback_hours: int = LOOKBACK_HOURS) -> DataFrame:
    """Each failed refresh with the activity on its item in ``[start - lookback, start)``:
    event count, time of the latest event, and its action and user (ties: largest event
    id). Failures with no match keep a zero count."""
    failures = refreshes.where(F.col("is_failure")).select(
        "refresh_id", "item_id", "start_time", "status")
    events = activity.select("item_id", "creation_time", "event_id", "activity", "user_id")
    summary = lookback_summary(failures, events, key="item_id", anchor_id="refresh_id",
                               anchor_time="start_time", event_time="creation_time",
                               event_id="event_id", carried=["activity", "user_id"],
                               lookback_seconds=lookback_hours * 3600)
    return summary.select(
        "refresh_id", "item_id", "start_time", "status", "activity_count",
        F.col("last_time").alias("last_activity_time"),
        F.col("last_activity").alias("last_activity"), F.col("last_user_id").alias("last_user_id"))


def cost_vs_operations(consumption: DataFrame, activity: DataFrame,
                       refreshes: DataFrame) -> DataFrame:
    """Per item and day: reported rolling CU beside activity and refresh counts.

    The three facts are stacked and grouped once, so each is pre-aggregated on the map
    side and there is a single shuffle instead of two full outer joins.
    """
    none_d, zero = F.lit(None).cast("double"), F.lit(0).cast("long")
    cu = consumption.select("item_id", "date_id", F.col("sum_cu").alias("cu"), zero.alias("a"),
                            zero.alias("r"), zero.alias("f"))
    act = activity.select("item_id", "date_id", none_d.alias("cu"), F.lit(1).cast("long").alias("a"),
                          zero.alias("r"), zero.alias("f"))
    ref = refreshes.select("item_id", "date_id", none_d.alias("cu"), zero.alias("a"),
                           F.lit(1).cast("long").alias("r"),
                           F.when(F.col("is_failure"), 1).otherwise(0).cast("long").alias("f"))
    stacked = cu.unionByName(act).unionByName(ref).where(
        F.col("item_id").isNotNull() & F.col("date_id").isNotNull())
    return stacked.groupBy("item_id", "date_id").agg(
        exact_sum("cu").alias("cu_14d"), F.sum("a").alias("activity_count"),
        F.sum("r").alias("refresh_count"), F.sum("f").alias("failed_refresh_count"))


def effective_access(items: DataFrame, workspace_access: DataFrame,
                     item_access: DataFrame) -> DataFrame:
    """Who can reach each current item: by a role on its workspace or by a direct share.

    Groups are not expanded. The workspace path is an equi-join of items to role edges;
    its output is the grant list itself, and a workspace with very many items is split
    by the adaptive planner's skew handling.
    """
    by_role = items.select("item_id", "workspace_id").join(
        workspace_access.select("workspace_id", "principal_id", "principal_display_name",
                                "principal_type", "role"), "workspace_id")
    by_role = by_role.select("item_id", F.lit("workspace_role").alias("grant_source"),
                             F.col("principal_id").alias("principal"), "principal_display_name",
                             "principal_type", F.col("role").alias("access"))
    by_share = item_access.join(items.select("item_id"), "item_id", "left_semi").select(
        "item_id", F.lit("item_share").alias("grant_source"),
        F.col("principal_identifier").alias("principal"), "principal_display_name",
        "principal_type", F.col("access_right").alias("access"))
    return by_role.unionByName(by_share)


def gateway_impact(refreshes: DataFrame, datasource_history: DataFrame,
                   gateway_history: DataFrame) -> DataFrame:
    """Failed refreshes paired with each gateway their dataset used that day, and the
    gateway's name and status on that day."""
    failures = refreshes.where(F.col("is_failure")).select(
        "refresh_id", "item_id", "start_time", F.to_date("start_time").alias("_d"))
    links = datasource_history.where(F.col("gateway_id").isNotNull()).select(
        F.col("dataset_id").alias("_ds"), "datasource_id", "gateway_id",
        F.col("valid_from").alias("_l_valid_from"), F.col("valid_to").alias("_l_valid_to"))
    used = failures.join(links, (F.col("item_id") == F.col("_ds"))
                         & valid_at(F.col("_d"), "_l_"))
    with_gw = point_in_time_join(used, gateway_history, {"gateway_id": "gateway_id"},
                                 F.col("_d"), {"display_name": "gateway_name",
                                               "gateway_status": "gateway_status"})
    return with_gw.select("refresh_id", "item_id", "start_time", "datasource_id", "gateway_id",
                          "gateway_name", "gateway_status")


def version_changes(history: DataFrame, owner: str) -> DataFrame:
    """(owner, changed_on): the days on which versions of an owner began or ended, without the day
    on which its first one began."""
    edges = history.select(owner, F.explode(F.array("valid_from", "valid_to")).alias("changed_on"),
                           F.min("valid_from").over(Window.partitionBy(owner)).alias("_first"))
    return edges.where(F.col("changed_on") > F.col("_first")).select(owner, "changed_on")


def refresh_failure_changes(refreshes: DataFrame, item_changes: DataFrame, datasource_history: DataFrame,
                            gateway_history: DataFrame) -> DataFrame:
    """For each failed refresh, when its item, its datasource links and the gateways used by them
    that day last changed, and whether that was after the last run that did not fail.

    The three kinds of change are searched in one pass, once per item and day however many runs
    failed that day. A kind without any change up to the day gives no row.
    """
    started = F.unix_micros("start_time")
    earlier = Window.partitionBy("item_id").orderBy(started).rangeBetween(Window.unboundedPreceding, -1)
    succeeded = F.when(~F.coalesce("is_failure", F.lit(False)), F.col("start_time"))
    failures = refreshes.where(F.col("start_time").isNotNull()).select(
        "refresh_id", "item_id", "start_time", F.to_date("start_time").alias("day"), "is_failure",
        F.max(succeeded).over(earlier).alias("last_success")).where("is_failure")
    days = failures.select("item_id", "day").distinct()
    links = datasource_history.where(F.col("gateway_id").isNotNull())
    used = days.join(links, (days["item_id"] == links["dataset_id"]) & valid_at(F.col("day"))).select(
        "item_id", "day", F.col("gateway_id").alias("owner")).distinct()

    own = [(source, days.withColumn("owner", F.col("item_id"))) for source in ("item", "datasource")]
    asked = reduce(DataFrame.unionByName, (
        table.select(F.lit(source).alias("source"), "item_id", "owner", "day") for source, table in [*own, ("gateway", used)]))
    changes = reduce(DataFrame.unionByName, (
        table.select(F.lit(source).alias("source"), F.col(owner).alias("owner"), "changed_on") for source, owner, table in [
            ("item", "item_id", item_changes), ("datasource", "dataset_id", version_changes(datasource_history, "dataset_id")),
            ("gateway", "gateway_id", version_changes(gateway_history, "gateway_id"))]))
    latest = latest_change(asked, changes, ["source", "owner"], "day", "changed_on").where("changed_on is not null")
    found = asked.join(latest, ["source", "owner", "day"]).groupBy("item_id", "day", "source").agg(
        F.max("changed_on").alias("last_changed_on"))
    return failures.join(found, ["item_id", "day"]).select(
        "refresh_id", "item_id", "start_time", "source", "last_changed_on",
        F.datediff("day", "last_changed_on").alias("days_before"),
        F.coalesce(F.to_date("last_success") < F.col("last_changed_on"), F.lit(True)).alias("since_last_success"))


def inventory_as_of(item_history: DataFrame, day: dt.date | str) -> DataFrame:
    """The item inventory as it stood on a past day."""
    return state_as_of(item_history, day).select(
        "item_id", "item_name", "item_type", "workspace_id", "state", "valid_from")


def attribute_change_log(item_history: DataFrame) -> DataFrame:
    """When each tracked item attribute changed, with old and new values."""
    return change_log(item_history, ["item_id"], ["item_name", "workspace_id", "state"])


def access_change_log(role_history: DataFrame, share_history: DataFrame) -> DataFrame:
    """Grants, changes and revocations of workspace roles and item shares.

    Per (scope, object, principal), versions in order: ``granted`` when a version starts
    and none ends that day, ``changed`` when the previous version ends that day with a
    different access, ``revoked`` when a version ends and none starts that day.
    """
    roles = role_history.select(F.lit("workspace").alias("scope"),
                                F.col("workspace_id").alias("object_id"),
                                F.col("principal_id").alias("principal"),
                                F.col("role").alias("access"), "valid_from", "valid_to")
    shares = share_history.select(F.lit("item").alias("scope"),
                                  F.col("item_id").alias("object_id"),
                                  F.col("principal_identifier").alias("principal"),
                                  F.col("access_right").alias("access"), "valid_from", "valid_to")
    versions = roles.unionByName(shares)
    w = Window.partitionBy("scope", "object_id", "principal").orderBy("valid_from")
    v = versions.select(
        "*", F.lag("valid_to").over(w).alias("prev_to"),
        F.lag("access").over(w).alias("prev_access"),
        F.lag("valid_from").over(w).isNotNull().alias("has_prev"),
        F.lead("valid_from").over(w).alias("next_from"))
    continues = F.col("has_prev") & (F.col("prev_to") == F.col("valid_from"))
    granted = F.when(~F.coalesce(continues, F.lit(False)), F.struct(
        F.col("valid_from").alias("changed_on"), F.lit("granted").alias("change"),
        F.lit(None).cast("string").alias("old_access"), F.col("access").alias("new_access")))
    changed = F.when(F.coalesce(continues, F.lit(False))
                     & ~F.col("prev_access").eqNullSafe(F.col("access")), F.struct(
        F.col("valid_from").alias("changed_on"), F.lit("changed").alias("change"),
        F.col("prev_access").alias("old_access"), F.col("access").alias("new_access")))
    revoked = F.when(F.col("valid_to").isNotNull()
                     & ~F.coalesce(F.col("next_from") == F.col("valid_to"), F.lit(False)),
                     F.struct(F.col("valid_to").alias("changed_on"),
                              F.lit("revoked").alias("change"),
                              F.col("access").alias("old_access"),
                              F.lit(None).cast("string").alias("new_access")))
    events = F.filter(F.array(granted, changed, revoked), lambda x: x.isNotNull())
    return v.select("scope", "object_id", "principal", F.explode(events).alias("e")).select(
        "scope", "object_id", "principal", "e.changed_on", "e.change", "e.old_access",
        "e.new_access")


def failed_lookups(latest_lookups: DataFrame) -> DataFrame:
    """Per-parent lookups whose latest response of the day failed, with the error code."""
    return failed_responses(latest_lookups)


def top_cost_items(deltas: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most expensive usage rows of the latest snapshot (ties: item, billing).

    The latest date is one global aggregate; the top-k is Spark's bounded top-k (a
    per-partition heap, then a merge of k rows per partition).
    """
    latest = deltas.agg(F.max("ingestion_date").alias("_latest"))
    rows = deltas.join(F.broadcast(latest), F.col("ingestion_date") == F.col("_latest")) \
        .where(F.col("sum_cu").isNotNull())
    order = [F.col("sum_cu").desc(), F.col("item_id").asc(), F.col("billing_type").asc()]
    top = rows.orderBy(*order).limit(k)
    ranked = top.withColumn("cost_rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select(F.col("cost_rank").cast("int").alias("cost_rank"), "item_id",
                         "item_name", "billing_type", "sum_cu", "count_operations")


def run_stats(jobs: DataFrame, refreshes: DataFrame) -> DataFrame:
    """Run counts and mean durations by item and outcome, for jobs and refreshes."""
    runs = jobs.select(F.lit("job").alias("run_source"), "item_id", "is_failure",
                       "duration_seconds").unionByName(
        refreshes.select(F.lit("refresh").alias("run_source"),
                         F.col("dataset_id").alias("item_id"), "is_failure", "duration_seconds"))
    return runs.groupBy("run_source", "item_id", "is_failure").agg(
        F.count(F.lit(1)).alias("run_count"),
        F.avg("duration_seconds").alias("avg_duration_seconds"))


def approx_daily_active_users(activity: DataFrame, log_size: int = 14) -> DataFrame:
    """Approximate distinct acting users per day and workspace.

    The sketches list small sets and count them nearly exactly; they are merged across
    partitions, so a busy day never gathers its user ids in one place."""
    return activity.where(F.col("date_id").isNotNull()).groupBy("date_id", "workspace_id").agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", log_size)), F.lit(0))
        .cast("long").alias("approx_users"),
        F.count(F.lit(1)).alias("event_count"))


def refresh_duration_quantiles(refreshes: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of refresh duration per dataset.

    ``percentile_approx`` keeps a bounded sketch per group, so a dataset with very many
    runs is summarised without sorting its runs in one task; each result is an observed
    duration with rank error at most ``n / accuracy``.
    """
    runs = refreshes.where(F.col("duration_seconds").isNotNull())
    q = F.percentile_approx("duration_seconds", [0.5, 0.9], accuracy)
    return runs.groupBy("item_id").agg(F.count(F.lit(1)).alias("run_count"), q.alias("_q")).select(
        "item_id", "run_count", F.col("_q")[0].cast("long").alias("p50_seconds"),
        F.col("_q")[1].cast("long").alias("p90_seconds"))


# Which current parents each lookup endpoint reads.
DATASOURCE_TYPES = ("SemanticModel",)
JOB_TYPES = ("Notebook", "DataPipeline")
SHARE_TYPES = ("SemanticModel", "Report", "Dataflow")


def lookup_targets(item_history: DataFrame, workspace_history: DataFrame) -> DataFrame:
    """The current parents to look up each run, per endpoint."""
    items = current_versions(item_history).select("item_id", "item_type", "workspace_id")

    def pick(endpoint: str, types: tuple[str, ...]) -> DataFrame:
        return items.where(F.col("item_type").isin(*types)).select(
            F.lit(endpoint).alias("endpoint"), F.col("item_id").alias("parent_id"),
            F.col("item_type").alias("parent_type"), "workspace_id")

    workspaces = current_versions(workspace_history).select(
        F.lit("role_assignments").alias("endpoint"), F.col("workspace_id").alias("parent_id"),
        F.lit("Workspace").alias("parent_type"), "workspace_id")
    return (pick("datasources", DATASOURCE_TYPES).unionByName(pick("job_instances", JOB_TYPES))
            .unionByName(pick("item_users", SHARE_TYPES)).unionByName(workspaces))


def current_grant_listing(roles: DataFrame, shares: DataFrame, datasources: DataFrame) -> DataFrame:
    """Current workspace roles, item shares and datasource links with readable names."""
    r = current_versions(roles).select(
        F.lit("workspace_role").alias("kind"), F.col("workspace_id").alias("object_id"),
        F.col("workspace_name").alias("object_name"), F.col("principal_id").alias("subject"),
        F.col("principal_display_name").alias("subject_name"), F.col("role").alias("detail"))
    s = current_versions(shares).select(
        F.lit("item_share").alias("kind"), F.col("item_id").alias("object_id"),
        F.col("item_name").alias("object_name"), F.col("principal_identifier").alias("subject"),
        F.col("principal_display_name").alias("subject_name"),
        F.col("access_right").alias("detail"))
    d = current_versions(datasources).select(
        F.lit("datasource").alias("kind"), F.col("dataset_id").alias("object_id"),
        F.col("dataset_name").alias("object_name"), F.col("datasource_id").alias("subject"),
        F.col("datasource_type").alias("subject_name"), F.col("gateway_id").alias("detail"))
    return r.unionByName(s).unionByName(d)


CLEANUP_STATUSES = ("Cleanup Candidate", "No Activity Recorded")


def cleanup_access_exposure(lifecycle: DataFrame, access: DataFrame) -> DataFrame:
    """Principals who still hold access to items marked for clean-up or never used."""
    flagged = lifecycle.where(F.col("lifecycle_status").isin(*CLEANUP_STATUSES)).select(
        "item_id", "lifecycle_status", "days_since_last_seen")
    return access.join(flagged, "item_id").select(
        "item_id", "grant_source", "principal", "access", "lifecycle_status",
        "days_since_last_seen")


def workspace_cost_latest(consumption: DataFrame, workspaces: DataFrame) -> DataFrame:
    """Rolling 14-day CU per workspace in the latest usage snapshot, with its share."""
    latest = consumption.agg(F.max("date_id").alias("_latest"))
    rows = consumption.join(F.broadcast(latest), F.col("date_id") == F.col("_latest"))
    per_ws = rows.groupBy("workspace_id").agg(exact_sum("sum_cu").alias("total_cu"),
                                               F.countDistinct("item_id").alias("item_count"))
    tenant = per_ws.agg(exact_sum("total_cu").alias("_tenant_cu"))
    named = (per_ws.join(workspaces.select("workspace_id", "workspace_name"), "workspace_id", "left")
             .crossJoin(F.broadcast(tenant)))
    return named.select("workspace_id", "workspace_name", "total_cu", "item_count",
                        (F.try_divide(F.col("total_cu"), F.col("_tenant_cu")) * 100)
                        .alias("share_pct"))


def refresh_error_breakdown(refreshes: DataFrame) -> DataFrame:
    """Failed refreshes grouped by the error code of their service exception payload."""
    failures = refreshes.where(F.col("is_failure")).withColumn(
        "error_code", json_field("error_json", "$.errorCode"))
    return failures.groupBy("error_code").agg(
        F.count(F.lit(1)).alias("failed_refreshes"),
        F.countDistinct("item_id").alias("datasets"), F.max("start_time").alias("last_failure"))


def orphaned_items(items: DataFrame, workspaces: DataFrame) -> DataFrame:
    """Current items whose workspace has no current version or is in state ``Deleted``.

    Both inputs hold one row per current key, so the join is one-to-one at most.
    """
    ws = workspaces.select("workspace_id", F.col("state").alias("workspace_state"),
                           F.lit(True).alias("_listed"))
    joined = items.select("item_id", "item_name", "item_type", "workspace_id").join(
        ws, "workspace_id", "left")
    reason = (F.when(F.col("_listed").isNull(), F.lit("workspace_missing"))
              .when(F.col("workspace_state") == "Deleted", F.lit("workspace_deleted")))
    return (joined.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("item_id", "item_name", "item_type", "workspace_id", "workspace_state",
                    "reason"))


def gateway_failure_rate(refreshes: DataFrame, datasource_history: DataFrame,
                         gateway_history: DataFrame) -> DataFrame:
    """Per gateway and Monday week: refreshes of datasets that used the gateway on the
    refresh day, the failed ones, and the failure rate in percent.

    A refresh counts once per gateway even when several of its datasources use it.
    Refreshes are first reduced to one row per dataset, day and outcome, so the join with
    the datasource versions moves counts, not runs.
    """
    per_day = (refreshes.where(F.col("start_time").isNotNull())
               .groupBy("item_id", F.to_date("start_time").alias("_d"))
               .agg(F.count(F.lit(1)).alias("runs"), F.count_if(F.col("is_failure")).alias("failed")))
    links = (datasource_history.where(F.col("gateway_id").isNotNull())
             .select(F.col("dataset_id").alias("_ds"), "gateway_id",
                     F.col("valid_from").alias("_l_valid_from"),
                     F.col("valid_to").alias("_l_valid_to")))
    used = per_day.join(links, (F.col("item_id") == F.col("_ds")) & valid_at(F.col("_d"), "_l_"))
    # One row per dataset, day and gateway, however many datasources share the gateway.
    used = used.groupBy("gateway_id", "item_id", "_d").agg(F.max("runs").alias("runs"),
                                                            F.max("failed").alias("failed"))
    week = F.date_trunc("week", F.col("_d")).cast("date")
    weekly = used.groupBy("gateway_id", week.alias("week_start_date")).agg(
        F.sum("runs").alias("refreshes"), F.sum("failed").alias("failed_refreshes"))
    names = current_versions(gateway_history).select("gateway_id",
                                                      F.col("display_name").alias("gateway_name"))
    return weekly.join(names, "gateway_id", "left").select(
        "gateway_id", "gateway_name", "week_start_date", "refreshes", "failed_refreshes",
        (F.try_divide(F.col("failed_refreshes"), F.col("refreshes")) * 100).cast("double")
        .alias("failure_rate_pct"))
