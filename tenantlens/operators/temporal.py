"""Temporal joins: as-of lookups against version histories, and look-back summaries."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenantlens.operators.history import valid_at


def point_in_time_join(left: DataFrame, versions: DataFrame, on: Mapping[str, str],
                       at: Column, columns: Mapping[str, str]) -> DataFrame:
    """Left join each row to the version valid at ``at`` (day-grain).

    ``on`` maps left key columns to version key columns and ``columns`` maps version
    columns to output names. Versions of a key never overlap, so a row meets at most one
    version; rows with no valid version keep NULLs. The plan is an equi-join on the key
    with the validity range as a residual condition, so the adaptive planner can
    broadcast a small history or split a skewed key.
    """
    right = versions.select(
        *[F.col(r).alias(f"_pit_k{i}") for i, r in enumerate(on.values())],
        F.col("valid_from").alias("_pit_valid_from"), F.col("valid_to").alias("_pit_valid_to"),
        *[F.col(src).alias(dst) for src, dst in columns.items()])
    cond = valid_at(at, "_pit_")
    for i, l_col in enumerate(on.keys()):
        cond = cond & (left[l_col] == F.col(f"_pit_k{i}"))
    joined = left.join(right, cond, "left")
    return joined.drop(*[f"_pit_k{i}" for i in range(len(on))], "_pit_valid_from", "_pit_valid_to")


def lookup_current(left: DataFrame, versions: DataFrame, on: Mapping[str, str],
                   columns: Mapping[str, str]) -> DataFrame:
    """Left join each row to the current version of a key; unmatched rows survive."""
    right = versions.where(F.col("is_current")).select(
        *[F.col(r).alias(f"_cur_k{i}") for i, r in enumerate(on.values())],
        *[F.col(src).alias(dst) for src, dst in columns.items()])
    cond = None
    for i, l_col in enumerate(on.keys()):
        e = left[l_col] == F.col(f"_cur_k{i}")
        cond = e if cond is None else cond & e
    return left.join(right, cond, "left").drop(*[f"_cur_k{i}" for i in range(len(on))])


def latest_change(marks: DataFrame, changes: DataFrame, keys: Sequence[str], day: str,
                  changed: str) -> DataFrame:
    """Each distinct (keys, ``day``) of ``marks`` with the latest ``changed`` day of the same keys up
    to and including it, as ``changed``; NULL where nothing had changed yet.

    Marks and changes go through one ordered pass per key. Both count once a day, so no key holds
    more rows than twice the days of the calendar.
    """
    stream = marks.select(*keys, F.col(day).alias("_day"), F.lit(True).alias("_marked")).unionByName(
        changes.select(*keys, F.col(changed).alias("_day"), F.lit(False).alias("_marked"))).distinct()
    so_far = (Window.partitionBy(*keys).orderBy("_day")
              .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    last = F.max(F.when(~F.col("_marked"), F.col("_day"))).over(so_far)
    return stream.withColumn(changed, last).where("_marked").select(
        *keys, F.col("_day").alias(day), changed)


_NO_BUCKET = -(2 ** 62)


def lookback_summary(anchors: DataFrame, events: DataFrame, key: str, anchor_id: str,
                     anchor_time: str, event_time: str, event_id: str,
                     carried: Sequence[str], lookback_seconds: int) -> DataFrame:
    """For each anchor row, the events of the same key in ``[t - lookback, t)``.

    Returns the anchor columns plus ``activity_count``, ``last_time`` and the ``carried``
    columns of the latest event (ties: largest ``event_id``), prefixed ``last_``.

    No anchor-event pairs are formed. Events share one time-ordered stream per key and time
    bucket as wide as the look-back; every event is also copied into the next bucket, so a busy
    key is spread over its buckets. Each anchor puts a mark at both ends of its window. Running
    counts at the marks are subtracted, and the latest event so far is kept if it lies inside
    the window, so the work after the sort grows with the rows alone.
    """
    span = int(lookback_seconds) * 1_000_000
    at = F.unix_micros(F.col(anchor_time))
    # Anchors without a key or time go to buckets that no event can reach (count 0).
    apart = F.lit(_NO_BUCKET) + F.pmod(F.xxhash64(anchor_id), F.lit(1024))
    bucket = F.when(F.col(key).isNull() | at.isNull(), apart).otherwise(F.floor(at / span))
    end = F.coalesce(at, F.lit(0))
    marks = anchors.select(
        F.col(key).alias("_key"), bucket.alias("_b"), F.struct(*anchors.columns).alias("_anchor"),
        F.explode(F.array(F.struct((end - span).alias("t"), F.lit(False).alias("is_end")),
                          F.struct(end.alias("t"), F.lit(True).alias("is_end")))).alias("_mark"))
    marks = marks.select("_key", "_b", "_anchor", F.col("_mark.t").alias("_t"), F.col("_mark.is_end").alias("_is_end"))
    when = F.unix_micros(F.col(event_time))
    seen = events.where(F.col(key).isNotNull() & F.col(event_time).isNotNull()).select(
        F.col(key).alias("_key"), when.alias("_t"),
        F.struct(when.alias("t"), F.col(event_id).alias("id"), *carried).alias("_event"),
        F.explode(F.array(F.floor(when / span), F.floor(when / span) + 1)).alias("_b"))
    stream = marks.unionByName(seen, allowMissingColumns=True)

    # At equal times marks come first: a window holds its start and not its end.
    so_far = (Window.partitionBy("_key", "_b").orderBy("_t", F.col("_event").isNotNull())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    read = stream.select("*", F.count("_event").over(so_far).alias("_n"),
                         F.max("_event").over(so_far).alias("_last")).where(F.col("_anchor").isNotNull())
    # Both marks of an anchor are in one partition already; equal anchors stay as many as they were.
    found = read.groupBy("_key", "_b", "_anchor").agg(
        F.count_if("_is_end").cast("int").alias("_copies"),
        (F.max(F.when(F.col("_is_end"), F.col("_n"))) - F.max(F.when(~F.col("_is_end"), F.col("_n")))).alias("activity_count"),
        F.max(F.when(F.col("_is_end"), F.col("_last"))).alias("_last"))
    inside = F.when(F.col("activity_count") > 0, F.col("_last"))
    return found.withColumn("_last", inside).select(
        "_anchor", "activity_count", "_last", F.explode(F.array_repeat(F.lit(0), F.col("_copies")))).select(
        "_anchor.*", "activity_count", F.timestamp_micros(F.col("_last.t")).alias("last_time"),
        *[F.col(f"_last.{c}").alias(f"last_{c}") for c in carried])
