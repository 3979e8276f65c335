"""Version histories kept as stored tables, advanced by one day's rows at a time.

Every merged day is a folder below ``<root>/<history>`` with the versions it opened and those it
closed, so what is stored grows with the changes. Reading the open versions starts from the last
day that holds all of them and applies the days since. Once those days hold as many changes as
there were open versions, the next merged day holds all open ones again. A day whose folder was
left incomplete by a stop does not count and is written anew.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenantlens.operators.incremental import complete_parts, new_keys
from tenantlens.operators.stored_log import StoredLog
from tenantlens.plans import histories
from tenantlens.sources import lookups as lk

# Each history's raw table and the column with its listing day.
SOURCES = {"capacity_history": ("capacity_snapshots", "snapshot_date"),
           "workspace_history": ("workspace_snapshots", "snapshot_date"),
           "item_history": ("item_snapshots", "snapshot_date"),
           "gateway_history": ("gateway_snapshots", "snapshot_date"),
           "datasource_history": ("lookup_responses", "fetched_date"),
           "workspace_role_history": ("lookup_responses", "fetched_date"),
           "item_share_history": ("lookup_responses", "fetched_date")}
FAILED = "failed_lookups"


def _schema(spec: histories.HistorySpec) -> str:
    return ", ".join(f"{c} string" for c in spec.columns) + ", valid_from date, valid_to date, is_current boolean"


def _days(spark: SparkSession, root: str, name: str, until: dt.date | None = None) -> list[dt.date]:
    days = [dt.date.fromisoformat(d) for d in complete_parts(spark, f"{root}/{name}", "day")]
    return [d for d in days if until is None or d <= until]


def _store(versions: DataFrame, root: str, name: str, day: dt.date, whole: bool) -> None:
    """Write a day's versions: all open ones, or only those that began on the day, and the closed."""
    kind = F.when(~F.col("is_current"), "closed").when(F.lit(whole), "open").when(F.col("valid_from") == F.lit(day), "opened")
    marked = versions.withColumn("version_kind", kind).where("version_kind is not null")
    marked.write.mode("overwrite").partitionBy("version_kind").parquet(f"{root}/{name}/day={day}")


def _stored(spark: SparkSession, root: str, name: str, days: list[dt.date]) -> DataFrame:
    spec = histories.SPECS[name]
    return spark.read.schema(f"{_schema(spec)}, day date, version_kind string").parquet(f"{root}/{name}").where(F.col("day").isin(days))


def _since_whole(stored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The open versions of the last day that holds all of them, and the changes since."""
    last = F.lit(stored.where("version_kind = 'open'").agg(F.max("day")).first()[0] or dt.date.min)
    return (stored.where((F.col("version_kind") == "open") & (F.col("day") == last)),
            stored.where((F.col("version_kind") != "open") & (F.col("day") > last)))


def read_history(spark: SparkSession, root: str, name: str, until: dt.date | None = None,
                 only_open: bool = False) -> DataFrame:
    """A stored history as it stood after its last merged day, or the last one up to ``until``."""
    spec, days = histories.SPECS[name], _days(spark, root, name, until)
    if not days:
        return spark.createDataFrame([], _schema(spec))
    stored = _stored(spark, root, name, days)
    closed = stored.where("version_kind = 'closed'")
    if len(days) == 1:  # nothing to apply
        rows = stored.where("version_kind <> 'closed'")
    else:
        whole, since = _since_whole(stored)
        began = whole.unionByName(since.where("version_kind = 'opened'"))
        rows = new_keys(began, since.where("version_kind = 'closed'"), [*spec.keys, "valid_from"])
    return (rows if only_open else rows.unionByName(closed)).select(*spec.output)


def _rows(raw: DataFrame, name: str) -> DataFrame:
    endpoint = histories.ENDPOINTS.get(name)
    return raw if endpoint is None else raw.where(F.col("endpoint") == endpoint)


def load_history(spark: SparkSession, raw: DataFrame, root: str, name: str) -> bool:
    """Store a history from all days of its raw table at once, unless it has been stored before;
    return whether it was loaded."""
    if _days(spark, root, name):
        return False
    last = _rows(raw, name).agg(F.max(SOURCES[name][1])).first()[0]
    if last is not None:
        _store(getattr(histories, name)(raw), root, name, last, whole=True)
    return True


def merge_day(spark: SparkSession, raw: DataFrame, root: str, name: str, day: dt.date) -> None:
    """Merge one day's rows of the raw table into a stored history.

    A day that is already merged, lies before a merged one or has no rows changes nothing.
    """
    spec, days = histories.SPECS[name], _days(spark, root, name)
    rows = _rows(raw, name).where(F.col(SOURCES[name][1]) == F.lit(day))
    if (days and day <= days[-1]) or rows.isEmpty():
        return
    skipped = None if spec.scope is None else histories.lookup_skips(lk.latest_responses(rows), spec)
    merged = histories.merge_day(spec, read_history(spark, root, name, only_open=True), histories.daily_listing(spec, rows),
                                 day, skipped, through=days[-1] if days else None)
    due = not days
    if days:
        whole, since = _since_whole(_stored(spark, root, name, days))
        due = since.count() >= max(1, whole.count())
    _store(merged, root, name, day, due)


def advance(spark: SparkSession, raw: DataFrame, root: str, name: str) -> DataFrame:
    """Bring a stored history up to date: all days at once the first time, then each new day."""
    day = F.col(SOURCES[name][1])
    if not load_history(spark, raw, root, name):
        merged = _days(spark, root, name)
        # one row per day that landed since
        for row in _rows(raw, name).where(day > F.lit(merged[-1])).select(day).distinct().orderBy(day).collect():
            merge_day(spark, raw, root, name, row[0])
    return read_history(spark, root, name)


def store_failed_lookups(spark: SparkSession, lookups: DataFrame, root: str) -> None:
    """Add the failed lookups of every day that is not stored yet."""
    failed = lk.failed_responses(lk.latest_responses(lookups)).select("fetched_date", "endpoint", "parent_id", "parent_type", "status_code", "error_code")
    StoredLog(spark, f"{root}/{FAILED}").append_batches(failed, "fetched_date")


def merge_report(spark: SparkSession, root: str, day: dt.date) -> DataFrame:
    """Per history: versions opened and closed on ``day``, open and all versions after it, and
    the day's failed lookups. ``day`` may be any day that the stored histories cover."""
    report = None
    on = F.lit(day)
    for name in histories.SPECS:
        began = F.col("valid_from") <= on
        counts = read_history(spark, root, name).agg(
            F.count_if(F.col("valid_from") == on).alias("versions_opened"), F.count_if(F.col("valid_to") == on).alias("versions_closed"),
            F.count_if(began & (F.col("valid_to").isNull() | (F.col("valid_to") > on))).alias("current_versions"), F.count_if(began).alias("total_versions"))
        counts = counts.select(F.lit(name).alias("history"), F.lit(histories.ENDPOINTS.get(name)).cast("string").alias("endpoint"), "*")
        report = counts if report is None else report.unionByName(counts)
    failed = (StoredLog(spark, f"{root}/{FAILED}").read().where(F.col("fetched_date") == on)
              .groupBy("endpoint").agg(F.count(F.lit(1)).alias("failed")))
    return report.join(failed, "endpoint", "left").select(
        "history", "versions_opened", "versions_closed", "current_versions", "total_versions",
        F.coalesce("failed", F.lit(0)).cast("long").alias("failed_lookups"))


def version_changes_by_day(history: DataFrame, days: DataFrame) -> DataFrame:
    """Per listing day (``snapshot_date``): versions opened and closed, open and all versions after it."""
    edges = history.select(F.explode(F.array(
        F.struct(F.col("valid_from").alias("snapshot_date"), F.lit(1).alias("opened"), F.lit(0).alias("closed")),
        F.struct(F.col("valid_to").alias("snapshot_date"), F.lit(0).alias("opened"), F.lit(1).alias("closed")))).alias("e")).select("e.*")
    listed = days.select("snapshot_date", F.lit(0).alias("opened"), F.lit(0).alias("closed"))
    by_day = edges.where("snapshot_date is not null").unionByName(listed).groupBy("snapshot_date").agg(
        F.sum("opened").alias("versions_opened"), F.sum("closed").alias("versions_closed"))
    so_far = Window.orderBy("snapshot_date")  # one row per listing day
    total, ended = F.sum("versions_opened").over(so_far), F.sum("versions_closed").over(so_far)
    return by_day.select("*", (total - ended).alias("current_versions"), total.alias("total_versions"))
