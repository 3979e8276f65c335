"""Decoding landed per-parent lookup responses (role assignments, item users, datasources).

Each response row holds one parent's lookup on one day: ``parent_id``, ``fetched_date``,
``fetched_at``, ``endpoint``, ``parent_type``, ``status_code`` and the JSON ``body``. Only
the latest response per parent and day counts. A 200 body's ``value`` list is the
parent's listing; any other status is a failed lookup, whose parent must be exempt from
retirement that day rather than read as "every grant revoked".
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantlens.functions.columns import json_field

ROLE_ASSIGNMENT = ("struct<id:string,principal:struct<id:string,displayName:string,type:string,"
                   "userDetails:struct<userPrincipalName:string>,"
                   "groupDetails:struct<groupType:string>>,role:string>")
ITEM_USER = ("struct<identifier:string,displayName:string,emailAddress:string,graphId:string,"
             "principalType:string,userType:string,datasetUserAccessRight:string,"
             "reportUserAccessRight:string,dataflowUserAccessRight:string>")
DATASOURCE = ("struct<datasourceId:string,datasourceType:string,gatewayId:string,"
              "connectionDetails:variant>")


def latest_responses(lookups: DataFrame, endpoint: str | None = None) -> DataFrame:
    """The latest response per (endpoint, parent, day), by ``fetched_at``.

    A grouped ``max`` over a struct led by ``fetched_at`` is pre-aggregated map-side and
    breaks ties by the response's own values, so the pick is deterministic.
    """
    rows = lookups if endpoint is None else lookups.where(F.col("endpoint") == endpoint)
    latest = rows.groupBy("endpoint", "parent_id", "fetched_date").agg(
        F.max(F.struct("fetched_at", "status_code", "parent_type", "body")).alias("r"))
    return latest.select("endpoint", "parent_id", "fetched_date", "r.fetched_at",
                         "r.status_code", "r.parent_type", "r.body")


def lookup_days(lookups: DataFrame, endpoint: str) -> DataFrame:
    """Every day on which the endpoint was looked up (its listing days)."""
    return (lookups.where(F.col("endpoint") == endpoint)
            .select(F.col("fetched_date").alias("day")).distinct())


def failed_responses(latest: DataFrame) -> DataFrame:
    """Latest responses that failed, with the error code from an ``{"error": ...}`` body."""
    return (latest.where(F.col("status_code") != 200)
            .select("fetched_date", "endpoint", "parent_id", "parent_type", "status_code",
                    json_field("body", "$.error.code").alias("error_code")))


def decode_values(latest: DataFrame, element: str) -> DataFrame:
    """One row per element of each successful response's ``value`` list."""
    ok = latest.where(F.col("status_code") == 200)
    parsed = F.from_json(F.col("body"), f"struct<value:array<{element}>>")
    return ok.select("parent_id", "parent_type", F.col("fetched_date").alias("day"),
                     F.explode(parsed.getField("value")).alias("v"))


def role_assignment_listing(latest: DataFrame) -> DataFrame:
    """Workspace role assignments per workspace and day."""
    v = decode_values(latest, ROLE_ASSIGNMENT)
    return v.select(
        F.col("parent_id").alias("workspace_id"), "day",
        F.col("v.principal.id").alias("principal_id"),
        F.col("v.principal.displayName").alias("principal_display_name"),
        F.col("v.principal.type").alias("principal_type"),
        F.col("v.principal.userDetails.userPrincipalName").alias("user_principal_name"),
        F.col("v.principal.groupDetails.groupType").alias("group_type"),
        F.col("v.role").alias("role"))


def item_user_listing(latest: DataFrame) -> DataFrame:
    """Direct item shares per item and day; the right field depends on the item type."""
    v = decode_values(latest, ITEM_USER)
    right = (F.when(F.col("parent_type") == "SemanticModel", F.col("v.datasetUserAccessRight"))
             .when(F.col("parent_type") == "Report", F.col("v.reportUserAccessRight"))
             .when(F.col("parent_type") == "Dataflow", F.col("v.dataflowUserAccessRight")))
    return v.select(
        F.col("parent_id").alias("item_id"), "day",
        F.col("v.identifier").alias("principal_identifier"),
        F.col("v.displayName").alias("principal_display_name"),
        F.col("v.principalType").alias("principal_type"),
        F.col("v.emailAddress").alias("email_address"),
        F.col("v.graphId").alias("graph_id"),
        right.alias("access_right"),
        F.col("v.userType").alias("user_type"))


def datasource_listing(latest: DataFrame) -> DataFrame:
    """Datasources per semantic model and day.

    Connection details are kept as JSON text with sorted keys, so that a change of key
    order is not mistaken for a change; absent or empty details are NULL.
    """
    v = decode_values(latest, DATASOURCE)
    details = F.to_json(F.col("v.connectionDetails"))
    return v.select(
        F.col("parent_id").alias("dataset_id"), "day",
        F.col("v.datasourceId").alias("datasource_id"),
        F.col("v.datasourceType").alias("datasource_type"),
        F.col("v.gatewayId").alias("gateway_id"),
        F.when(~details.isin("{}", "null"), details).alias("connection_details_json"))
