"""Reviews for operators and access owners: throttled days, outages, access that drifts or
goes unused, and broken links between the model's tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenantlens.operators.history import current_versions
from tenantlens.plans.gold import DEFAULT_AS_OF
from tenantlens.sources.ingest import first_sighted_feeds

# Activities that edit an item begin with one of these words, in any case.
EDITS = ("Create", "Publish", "Edit", "Update", "Rename", "Move", "Delete")

# The report model's links: column of the table that holds many rows -> dimension and its key.
RELATIONSHIPS = {
    "fact_activity": {"item_id": ("dim_item", "item_id"), "workspace_id": ("dim_workspace", "workspace_id"),
                      "date_id": ("dim_date", "date_id"), "user_id": ("dim_user", "user_key")},
    "fact_refresh": {"item_id": ("dim_item", "item_id"), "date_id": ("dim_date", "date_id")},
    "fact_capacity_consumption": {"item_id": ("dim_item", "item_id"), "date_id": ("dim_date", "date_id"),
                                  "workspace_id": ("dim_workspace", "workspace_id")},
    "fact_capacity_utilization": {"sku": ("dim_capacity", "sku"), "date_id": ("dim_date", "date_id")},
    "fact_item_lifecycle": {"item_id": ("dim_item", "item_id")},
    "fact_capacity_forecast": {"sku": ("dim_capacity", "sku"), "week_start_date": ("dim_date", "date_id")},
    "capacity_planning_summary": {"capacity_id": ("dim_capacity", "capacity_id")},
    "dim_item": {"workspace_id": ("dim_workspace", "workspace_id")},
    "dim_workspace": {"capacity_id": ("dim_capacity", "capacity_id")},
}


def throttled_days(buckets: DataFrame, fleet_buckets: DataFrame) -> DataFrame:
    """Per capacity and UTC day with delayed or rejected interactive use: how much and when.

    Both inputs are raw bucket deliveries. A bucket counts once, by its earliest delivery; one
    found in both inputs is taken from ``buckets``. NULL and NaN percentages are not throttling.
    """
    delay, reject = "interactive_delay_pct", "interactive_rejection_pct"
    once = first_sighted_feeds(buckets, fleet_buckets, [delay, reject])

    def real(name: str) -> Column:
        return F.when(~F.isnan(name), F.col(name))

    start = F.col("window_start_time")
    marked = once.select(
        "capacity_id", start, F.to_date(start).alias("date_id"), real(delay).alias("delay"), real(reject).alias("reject"),
        F.coalesce(real(delay) > 0, F.lit(False)).alias("delayed"), F.coalesce(real(reject) > 0, F.lit(False)).alias("rejected"))
    throttled = F.col("delayed") | F.col("rejected")
    return marked.groupBy("capacity_id", "date_id").agg(
        F.count(F.lit(1)).alias("buckets_captured"), F.count_if(throttled).alias("throttled_buckets"),
        F.count_if("delayed").alias("delayed_buckets"), F.count_if("rejected").alias("rejected_buckets"),
        F.max("delay").alias("max_delay_pct"), F.max("reject").alias("max_rejection_pct"),
        F.min(F.when(throttled, start)).alias("first_throttled_at"),
        F.max(F.when(throttled, start)).alias("last_throttled_at")).where("throttled_buckets > 0")


def refresh_outages(refreshes: DataFrame) -> DataFrame:
    """Each dataset's unbroken runs of failed refreshes: begin, length and recovery.

    Runs without a start time have no place in the order and are left out.
    """
    order = Window.partitionBy("item_id").orderBy("start_time", "refresh_id")
    failed = F.coalesce("is_failure", F.lit(False))
    runs = refreshes.where("start_time is not null").select("item_id", "refresh_id", "start_time", failed.alias("failed"))
    runs = runs.select(
        "*", (F.col("failed") & ~F.lag("failed", 1, False).over(order)).cast("long").alias("begins"),
        F.when(~F.lead("failed").over(order), F.lead("start_time").over(order)).alias("recovery"))
    numbered = runs.withColumn("outage", F.sum("begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    outages = numbered.where("failed").groupBy("item_id", "outage").agg(
        F.min(F.struct("start_time", "refresh_id")).alias("first"), F.max("start_time").alias("last_failure_at"),
        F.count(F.lit(1)).alias("failed_runs"), F.max("recovery").alias("recovered_at"))
    return outages.select(
        "item_id", F.col("first.refresh_id").alias("first_refresh_id"), F.col("first.start_time").alias("started_at"),
        "last_failure_at", "failed_runs", "recovered_at",
        (F.unix_seconds("recovered_at") - F.unix_seconds("first.start_time")).alias("outage_seconds"))


def access_drift(items: DataFrame, share_history: DataFrame, role_history: DataFrame) -> DataFrame:
    """Direct shares that allow more or less than the principal's role on the item's workspace.

    Compared are writing and resharing. Groups are not expanded.
    """
    roles = current_versions(role_history).select("workspace_id", F.col("principal_id").alias("graph_id"), "role")
    both = (current_versions(share_history).select("item_id", "principal_identifier", "principal_display_name", "graph_id", "access_right")
            .join(items.select("item_id", "workspace_id"), "item_id").join(roles, ["workspace_id", "graph_id"]))

    def right(word: str) -> Column:
        return F.coalesce((F.col("access_right") == "Owner") | F.col("access_right").contains(word), F.lit(False))

    def role(*names: str) -> Column:
        return F.coalesce(F.col("role").isin(*names), F.lit(False))

    write, reshare = right("Write"), right("Reshare")
    may_write, may_reshare = role("Admin", "Member", "Contributor"), role("Admin", "Member")
    broader = (write & ~may_write) | (reshare & ~may_reshare)
    return both.where((write != may_write) | (reshare != may_reshare)).select(
        "item_id", "principal_identifier", "principal_display_name", "workspace_id", "role", "access_right",
        F.when(broader, "broader").otherwise("narrower").alias("drift"))


def unused_access(workspace_access: DataFrame, item_access: DataFrame, activity: DataFrame,
                  as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Every user's current role or share with how often and when it was last used.

    Events are reduced to one row per user and object before the join. Use through groups does
    not count; a user without an email has no uses.
    """
    def edges(access: DataFrame, scope: str, object_id: str, principal: str, email: str, right: str) -> DataFrame:
        return access.where("principal_type = 'User'").select(
            F.lit(scope).alias("scope"), F.col(object_id).alias("object_id"), F.col(principal).alias("principal"),
            F.col(email).alias("user_email"), F.col(right).alias("access"))

    granted = edges(workspace_access, "workspace", "workspace_id", "principal_id", "user_principal_name", "role").unionByName(
        edges(item_access, "item", "item_id", "principal_identifier", "email_address", "access_right"))
    places = F.explode(F.array(F.struct(F.lit("workspace").alias("scope"), F.col("workspace_id").alias("object_id")),
                               F.struct(F.lit("item").alias("scope"), F.col("item_id").alias("object_id"))))
    uses = (activity.select(F.lower(F.trim("user_id")).alias("who"), "creation_time", places.alias("at"))
            .where("who <> '' and at.object_id is not null").groupBy("at.scope", "at.object_id", "who")
            .agg(F.count(F.lit(1)).alias("uses"), F.max("creation_time").alias("last_used_at")))
    found = granted.withColumn("who", F.lower(F.trim("user_email"))).join(uses, ["scope", "object_id", "who"], "left")
    return found.select("scope", "object_id", "principal", "user_email", "access",
                        F.coalesce("uses", F.lit(0)).cast("long").alias("use_count"), "last_used_at",
                        F.datediff(F.lit(as_of), F.to_date("last_used_at")).alias("days_since_last_use"))


def relationship_check(tables: dict[str, DataFrame]) -> DataFrame:
    """Per link of the report model: rows without a partner, and keys that are not unique.

    Each table is read once. Its key values are counted per link and both sides meet in one
    grouping, so a frequent value is a single row by then. Sound links are listed too.
    """
    links = [(many, column, *one) for many, columns in RELATIONSHIPS.items() for column, one in columns.items()]
    sides: dict[str, list[Column]] = {}
    for number, (many, column, one, key) in enumerate(links):
        for table, name, side in ((many, column, "many"), (one, key, "one")):
            sides.setdefault(table, []).append(F.struct(
                F.lit(number).alias("link"), F.lit(side).alias("side"), F.col(name).cast("string").alias("value")))
    spark = next(iter(tables.values())).sparkSession
    names = spark.createDataFrame([(n, *link[:3]) for n, link in enumerate(links)],
                                  "link int, many_table string, many_column string, one_table string")
    stacked = names.select("link", F.lit("none").alias("side"), F.lit(None).cast("string").alias("value"))
    for table, values in sides.items():
        stacked = stacked.unionByName(tables[table].select(F.explode(F.array(*values)).alias("v")).select("v.*"))
    counted = stacked.groupBy("link", "value").agg(
        F.count_if(F.col("side") == "many").alias("many"), F.count_if(F.col("side") == "one").alias("one"))
    known = F.col("value").isNotNull()
    checked = counted.groupBy("link").agg(
        F.sum("many").alias("many_rows"), F.sum(F.when(known, 0).otherwise(F.col("many"))).alias("null_keys"),
        F.sum(F.when(known & (F.col("one") == 0), F.col("many")).otherwise(0)).alias("orphan_rows"),
        F.count_if(known & (F.col("one") > 1)).alias("repeated_keys"))
    return names.join(checked, "link").drop("link")


def workspaces_by_trial(workspaces: DataFrame) -> DataFrame:
    """Current workspaces on trial capacities, on paid ones, and on none."""
    return current_versions(workspaces).groupBy("is_trial_sku").agg(F.count(F.lit(1)).alias("workspace_count"))


def source_outage_reach(links: DataFrame, items: DataFrame, refreshes: DataFrame) -> DataFrame:
    """Per data source: the models and workspaces that depend on it, and the models that now fail.

    Links share a source if type and connection details are equal; without details, if type and
    id are. Links are reduced to one row per source and model before anything is joined.
    """
    alone = F.when(F.col("connection_details_json").isNull(), F.col("datasource_id"))
    source = ["datasource_type", "connection_details_json", "alone"]
    uses = links.withColumn("alone", alone).groupBy(*source, "item_id").agg(F.min("datasource_id").alias("source_id"))
    latest = (refreshes.where("start_time is not null").groupBy("item_id")
              .agg(F.max_by("is_failure", F.struct("start_time", "refresh_id")).alias("failing")))
    placed = uses.join(items.select("item_id", "workspace_id"), "item_id", "left").join(latest, "item_id", "left")
    return placed.groupBy(*source).agg(
        F.min("source_id").alias("source_id"), F.count_distinct("item_id").alias("dataset_count"),
        F.count_distinct("workspace_id").alias("workspace_count"),
        F.count_distinct(F.when(F.col("failing"), F.col("item_id"))).alias("failing_datasets"),
    ).select("source_id", "datasource_type", "dataset_count", "workspace_count", "failing_datasets")


def item_change_authors(versions: DataFrame, listing_days: DataFrame, activity: DataFrame) -> DataFrame:
    """Who edited each item that was added, changed or removed between two inventory listings.

    ``listing_days`` holds the days of the listings in its only column. A change found on one
    lies between it and the listing before, both days included, so edits of a listing day count
    for the change found that day and for the next. Edits are reduced to one row per item and
    listing before they meet the changes.
    """
    day = F.col(listing_days.columns[0])
    # One row per listing day: a window over all of them stays within the calendar.
    days = listing_days.select(day.alias("changed_on")).distinct().select(
        "changed_on", F.lag("changed_on").over(Window.orderBy("changed_on")).alias("before")).where("before is not null")
    ends = F.explode(F.array(F.struct(F.col("valid_from").alias("changed_on"), F.lit(True).alias("opens")),
                             F.struct(F.col("valid_to").alias("changed_on"), F.lit(False).alias("opens"))))
    changes = (versions.select("item_id", ends.alias("end")).groupBy("item_id", "end.changed_on")
               .agg(F.bool_or("end.opens").alias("opens"), F.bool_and("end.opens").alias("only_opens"))
               .join(F.broadcast(days.select("changed_on")), "changed_on"))
    covered = days.select("changed_on", F.explode(F.sequence("before", "changed_on")).alias("date_id"))
    who = F.nullif(F.lower(F.trim("user_id")), F.lit(""))
    edits = (activity.where(F.col("activity").rlike(f"(?i)^({'|'.join(EDITS)})") & ~F.coalesce("is_failure", F.lit(False)))
             .join(F.broadcast(covered), "date_id").groupBy("item_id", "changed_on")
             .agg(F.count(F.lit(1)).alias("edits"), F.count_distinct(who).alias("editors"),
                  F.max(F.struct("creation_time", "event_id", "activity", "user_id")).alias("last")))
    return changes.join(edits, ["item_id", "changed_on"], "left").select(
        "item_id", "changed_on",
        F.when(F.col("only_opens"), "added").when(F.col("opens"), "changed").otherwise("removed").alias("change"),
        F.coalesce("edits", F.lit(0)).cast("long").alias("edit_count"), F.coalesce("editors", F.lit(0)).cast("long").alias("editor_count"),
        F.col("last.creation_time").alias("last_edited_at"), F.col("last.activity").alias("last_edit"), F.col("last.user_id").alias("last_editor"))


def stalled_refreshes(refreshes: DataFrame, items: DataFrame, as_of: dt.date | dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """How long each listed model has been idle before ``as_of`` (UTC), against its usual interval.

    A model can stop refreshing without any failed run; ``gaps_idle`` well above 1 shows it. Runs
    that start within the same second count once. A model with one run has no usual interval.
    """
    now = F.lit(str(as_of)).cast("timestamp")
    runs = (refreshes.where(F.col("start_time") < now).join(items.select("item_id").distinct(), "item_id", "left_semi")
            .groupBy("item_id", F.unix_seconds("start_time").alias("second"))
            .agg(F.max(F.struct("start_time", "refresh_id", "status")).alias("run")))
    gap = F.col("second") - F.lag("second").over(Window.partitionBy("item_id").orderBy("second"))
    idle = F.unix_seconds(now) - F.col("second")
    return (runs.select("item_id", "run", "second", gap.alias("gap")).groupBy("item_id")
            .agg(F.max("run").alias("last"), F.median("gap").alias("usual_gap_seconds"), F.max("second").alias("second"))
            .select("item_id", F.col("last.start_time").alias("last_run_at"), F.col("last.status").alias("last_status"), "usual_gap_seconds",
                    idle.alias("idle_seconds"), (idle / F.col("usual_gap_seconds")).alias("gaps_idle")))
