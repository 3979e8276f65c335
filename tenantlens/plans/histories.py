"""The seven kept version histories and the daily listings they are built from.

Inventory histories (capacities, workspaces, items, gateways) read daily listings;
access and lineage histories (datasources, role assignments, item shares) read the
landed per-parent lookup responses, where a failed lookup exempts its parent that day.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantlens.operators.history import build_history, merge_listing
from tenantlens.sources import lookups as lk


@dataclass(frozen=True)
class HistorySpec:
    """Key, tracked and untracked columns of a history, and its output column order."""
    name: str
    keys: tuple[str, ...]
    tracked: tuple[str, ...]
    untracked: tuple[str, ...] = ()
    columns: tuple[str, ...] = field(default=())
    scope: str | None = None

    @property
    def output(self) -> list[str]:
        return list(self.columns) + ["valid_from", "valid_to", "is_current"]


CAPACITY = HistorySpec(
    "capacity_history", ("capacity_id",), ("display_name", "sku", "region", "state"), (),
    ("capacity_id", "display_name", "sku", "region", "state"))
WORKSPACE = HistorySpec(
    "workspace_history", ("workspace_id",), ("workspace_name", "capacity_id", "state"),
    ("workspace_type",),
    ("workspace_id", "workspace_name", "workspace_type", "capacity_id", "state"))
ITEM = HistorySpec(
    "item_history", ("item_id",), ("item_name", "workspace_id", "state"),
    ("item_type", "description"),
    ("item_id", "workspace_id", "item_name", "item_type", "state", "description"))
GATEWAY = HistorySpec(
    "gateway_history", ("gateway_id",),
    ("display_name", "type", "gateway_status", "gateway_annotation"), (),
    ("gateway_id", "display_name", "type", "gateway_status", "gateway_annotation"))
DATASOURCE = HistorySpec(
    "datasource_history", ("dataset_id", "datasource_id"),
    ("datasource_type", "gateway_id", "connection_details_json"), (),
    ("dataset_id", "datasource_id", "datasource_type", "gateway_id", "connection_details_json"),
    scope="dataset_id")
WORKSPACE_ROLE = HistorySpec(
    "workspace_role_history", ("workspace_id", "principal_id"),
    ("principal_display_name", "role"), ("principal_type", "user_principal_name", "group_type"),
    ("workspace_id", "principal_id", "principal_display_name", "principal_type",
     "user_principal_name", "group_type", "role"),
    scope="workspace_id")
ITEM_SHARE = HistorySpec(
    "item_share_history", ("item_id", "principal_identifier"), ("access_right",),
    ("principal_display_name", "principal_type", "email_address", "graph_id", "user_type"),
    ("item_id", "principal_identifier", "principal_display_name", "principal_type",
     "email_address", "graph_id", "access_right", "user_type"),
    scope="item_id")

SPECS = {s.name: s for s in (CAPACITY, WORKSPACE, ITEM, GATEWAY, DATASOURCE, WORKSPACE_ROLE,
                             ITEM_SHARE)}
ENDPOINTS = {"datasource_history": "datasources", "workspace_role_history": "role_assignments",
             "item_share_history": "item_users"}


def snapshot_days(snapshots: DataFrame) -> DataFrame:
    return snapshots.select(F.col("snapshot_date").alias("day")).distinct()


def lookup_listing(latest: DataFrame, spec: HistorySpec) -> DataFrame:
    """A lookup history's listing rows; a key listed twice in one response is resolved
    by the history build (``order_by="_copy"``, ties broken by value)."""
    decoder = {"datasource_history": lk.datasource_listing,
               "workspace_role_history": lk.role_assignment_listing,
               "item_share_history": lk.item_user_listing}[spec.name]
    return decoder(latest).withColumn("_copy", F.lit(0))


def lookup_skips(latest: DataFrame, spec: HistorySpec) -> DataFrame:
    """(parent, day) pairs whose latest lookup failed."""
    return (latest.where(F.col("status_code") != 200)
            .select(F.col("parent_id").alias(spec.scope), F.col("fetched_date").alias("day")))


def history_from_listing(spec: HistorySpec, listing: DataFrame, days: DataFrame,
                         skips: DataFrame | None = None, order_by: str | None = None) -> DataFrame:
    hist = build_history(listing, days, spec.keys, spec.tracked, spec.untracked,
                         scope=spec.scope, skips=skips, order_by=order_by)
    return hist.select(*spec.output)


def capacity_rows(snapshots: DataFrame) -> DataFrame:
    """All capacity listing rows of every day (several fetches per day possible)."""
    return snapshots.select("capacity_id", F.col("snapshot_date").alias("day"), "fetched_at",
                            "display_name", "sku", "region", "state")


def workspace_rows(snapshots: DataFrame) -> DataFrame:
    return snapshots.select("workspace_id", F.col("snapshot_date").alias("day"), "fetched_at",
                            F.col("name").alias("workspace_name"),
                            F.col("type").alias("workspace_type"), "capacity_id", "state")


def item_rows(snapshots: DataFrame) -> DataFrame:
    """Item listing rows; the name falls back to the display name when NULL or empty."""
    return snapshots.select(
        "item_id", F.col("snapshot_date").alias("day"), "fetched_at", "workspace_id",
        F.coalesce(F.nullif(F.col("name"), F.lit("")), F.col("display_name")).alias("item_name"),
        F.col("type").alias("item_type"), "state", "description")


def gateway_rows(snapshots: DataFrame) -> DataFrame:
    """Gateway listing rows; repeated rows of a day are copies and count once."""
    return snapshots.select("gateway_id", F.col("snapshot_date").alias("day"), F.lit(0).alias("_copy"),
                            F.col("name").alias("display_name"), "type", "gateway_status",
                            "gateway_annotation")


# Each inventory history's listing rows, and the column that says which of a day's rows wins.
INVENTORY_ROWS = {"capacity_history": (capacity_rows, "fetched_at"),
                  "workspace_history": (workspace_rows, "fetched_at"),
                  "item_history": (item_rows, "fetched_at"), "gateway_history": (gateway_rows, "_copy")}


def daily_listing(spec: HistorySpec, raw: DataFrame) -> DataFrame:
    """One row per key and day of a history's raw table, picked as in the full build."""
    if spec.scope is None:
        make, order = INVENTORY_ROWS[spec.name]
        rows = make(raw)
    else:
        rows, order = lookup_listing(lk.latest_responses(raw, ENDPOINTS[spec.name]), spec), "_copy"
    values = [*spec.tracked, *spec.untracked]
    picked = rows.groupBy(*spec.keys, "day").agg(F.max(F.struct(order, *values)).alias("_r"))
    return picked.select(*spec.keys, "day", *[F.col(f"_r.{c}").alias(c) for c in values])


def capacity_history(capacity_snapshots: DataFrame) -> DataFrame:
    return history_from_listing(CAPACITY, capacity_rows(capacity_snapshots),
                                snapshot_days(capacity_snapshots), order_by="fetched_at")


def workspace_history(workspace_snapshots: DataFrame) -> DataFrame:
    return history_from_listing(WORKSPACE, workspace_rows(workspace_snapshots),
                                snapshot_days(workspace_snapshots), order_by="fetched_at")


def item_history(item_snapshots: DataFrame) -> DataFrame:
    return history_from_listing(ITEM, item_rows(item_snapshots), snapshot_days(item_snapshots),
                                order_by="fetched_at")


def gateway_history(gateway_snapshots: DataFrame) -> DataFrame:
    return history_from_listing(GATEWAY, gateway_rows(gateway_snapshots),
                                snapshot_days(gateway_snapshots), order_by="_copy")


def lookup_history(lookup_responses: DataFrame, spec: HistorySpec) -> DataFrame:
    endpoint = ENDPOINTS[spec.name]
    latest = lk.latest_responses(lookup_responses, endpoint)
    return history_from_listing(spec, lookup_listing(latest, spec),
                                lk.lookup_days(lookup_responses, endpoint),
                                lookup_skips(latest, spec), order_by="_copy")


def datasource_history(lookup_responses: DataFrame) -> DataFrame:
    return lookup_history(lookup_responses, DATASOURCE)


def workspace_role_history(lookup_responses: DataFrame) -> DataFrame:
    return lookup_history(lookup_responses, WORKSPACE_ROLE)


def item_share_history(lookup_responses: DataFrame) -> DataFrame:
    return lookup_history(lookup_responses, ITEM_SHARE)


def merge_day(spec: HistorySpec, history: DataFrame, day_listing: DataFrame, day: dt.date,
              skipped: DataFrame | None = None, through: dt.date | None = None) -> DataFrame:
    """Advance a stored history by one day's listing (rows of that day only)."""
    merged = merge_listing(history, day_listing, day, spec.keys, spec.tracked, spec.untracked,
                           scope=spec.scope, skipped=skipped, through=through)
    return merged.select(*spec.output)
