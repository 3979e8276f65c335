"""Day-grain version histories (slowly changing dimension, type 2).

A history holds one row per version of a business key: the tracked values, the
untracked values of the version's first day, and a half-open validity interval
``[valid_from, valid_to)`` in days, with ``valid_to`` NULL and ``is_current`` true for
the open version. Rules:

* a version opens when a key first appears, reappears, or a tracked value differs
  (NULL-safely) from its open version, which then closes that day;
* a key missing from a day's listing is closed that day, with no tombstone;
* a listing scope (for example the parent of a per-parent lookup) whose listing failed
  on a day is skipped: its open versions stay open through that day.

:func:`build_history` computes the whole history from every listing day in one plan
(gaps and islands over a per-key window), which is how a backfill or a full rebuild
runs. :func:`merge_listing` applies one more day to a stored history, which is how the
daily run and a day-by-day replay advance it. Both give the same result.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenantlens.functions.columns import null_safe_differs

VALIDITY = ("valid_from", "valid_to", "is_current")


def index_days(days: DataFrame, day_col: str = "day") -> DataFrame:
    """Number the distinct listing days 1, 2, ... and attach the next listing day.

    The input holds one row per calendar day on which a listing ran, so it is bounded by
    the length of the calendar, not by the data; the global window runs on that handful
    of rows, and the result is small enough to broadcast.
    """
    distinct_days = days.select(F.col(day_col).alias("day")).where(F.col("day").isNotNull()).distinct()
    w = Window.orderBy("day")
    return distinct_days.select("day", F.row_number().over(w).alias("idx"),
                                F.lead("day").over(w).alias("next_day"))


def _skip_runs(skips: DataFrame, day_index: DataFrame, scope: str) -> DataFrame:
    """Runs of consecutive listing days on which a scope's listing failed, with the first
    listing day after each run (NULL when the run reaches the last day)."""
    indexed = skips.select(F.col(scope), F.col("day")).distinct().join(
        F.broadcast(day_index), "day")
    w = Window.partitionBy(scope).orderBy("idx")
    grouped = indexed.withColumn("grp", F.col("idx") - F.row_number().over(w))
    return grouped.groupBy(scope, "grp").agg(
        F.min("idx").alias("run_start"), F.max("idx").alias("run_end"),
        F.max_by("next_day", "idx").alias("after_run"))


def build_history(listing: DataFrame, days: DataFrame, keys: Sequence[str],
                  tracked: Sequence[str], untracked: Sequence[str] = (),
                  scope: str | None = None, skips: DataFrame | None = None,
                  day_col: str = "day", order_by: str | None = None) -> DataFrame:
    """The full version history from every day's listing.

    ``listing`` has one row per key and listing day (``day_col``) with the tracked and
    untracked columns, or several when ``order_by`` names the column whose greatest value
    wins within a day (ties broken by the values, so the pick is deterministic); ``days``
    lists every listing day, including days whose listing was empty; ``skips`` lists
    ``(scope, day)`` pairs whose listing failed.

    The plan shuffles once by key: the per-day pick, the window that flags changes and
    numbers versions, and the per-version aggregate all reuse that partitioning. A key
    holds at most one row per listing day, so no key can grow a partition beyond the
    calendar. A version ends on the first listing day after its last row on which its
    scope's listing did not fail.
    """
    keys, tracked, untracked = list(keys), list(tracked), list(untracked)
    day_index = index_days(days, day_col)
    rows = listing.withColumnRenamed(day_col, "day").join(F.broadcast(day_index), "day")
    if order_by is not None:
        rows = rows.repartition(*keys)
        pick = Window.partitionBy(*keys, "day").orderBy(
            *[F.col(c).desc() for c in [order_by, *tracked, *untracked]])
        rows = rows.withColumn("_pick", F.row_number().over(pick)) \
            .where(F.col("_pick") == 1).drop("_pick", order_by)

    if skips is not None and scope is not None:
        runs = _skip_runs(skips.withColumnRenamed(day_col, "day"), day_index, scope)
        rows = (rows.alias("r")
                .join(runs.alias("s"),
                      (F.col(f"r.{scope}") == F.col(f"s.{scope}"))
                      & (F.col("r.idx") + 1 == F.col("s.run_start")), "left")
                .select("r.*",
                        F.coalesce(F.col("s.run_end") + 1, F.col("r.idx") + 1).alias("next_live"),
                        F.when(F.col("s.run_start").isNotNull(), F.col("s.after_run"))
                        .otherwise(F.col("r.next_day")).alias("end_day")))
    else:
        rows = rows.select("*", (F.col("idx") + 1).alias("next_live"),
                           F.col("next_day").alias("end_day"))

    w = Window.partitionBy(*keys).orderBy("idx")
    prev = [F.lag(c).over(w) for c in tracked]
    prev_next_live = F.lag("next_live").over(w)
    starts = (prev_next_live.isNull() | (prev_next_live != F.col("idx"))
              | null_safe_differs([F.col(c) for c in tracked], prev))
    flagged = rows.withColumn("starts", starts.cast("int"))
    numbered = flagged.withColumn(
        "vid", F.sum("starts").over(w.rowsBetween(Window.unboundedPreceding, 0)))

    values = tracked + untracked
    versions = numbered.groupBy(*keys, "vid").agg(
        F.min("day").alias("valid_from"),
        F.min_by(F.struct(*values), F.col("idx")).alias("v"),
        F.max_by(F.col("end_day"), F.col("idx")).alias("valid_to"))
    return versions.select(
        *keys, *[F.col(f"v.{c}").alias(c) for c in values], "valid_from", "valid_to",
        F.col("valid_to").isNull().alias("is_current"))


def loaded_through(history: DataFrame) -> dt.date | None:
    """The latest day recorded in a history (one scalar from a global aggregate)."""
    row = history.agg(F.max(F.greatest(F.col("valid_from"),
                                       F.coalesce(F.col("valid_to"), F.col("valid_from"))))
                      ).first()
    return row[0] if row else None


def merge_listing(history: DataFrame, listing: DataFrame, day: dt.date, keys: Sequence[str],
                  tracked: Sequence[str], untracked: Sequence[str] = (),
                  scope: str | None = None, skipped: DataFrame | None = None,
                  through: dt.date | None = None) -> DataFrame:
    """The history after applying one more day's listing.

    A day earlier than the latest day already in the history has been loaded and changes
    nothing; re-applying the latest day's listing changes nothing either. ``skipped``
    holds the scopes (one column named ``scope``) whose listing failed that day. A second
    change within one day replaces that day's version instead of leaving an empty one.

    The result is computed in one plan (a full outer join of the open versions with the
    listing), to be written once.
    """
    keys, tracked, untracked = list(keys), list(tracked), list(untracked)
    values = tracked + untracked
    through = loaded_through(history) if through is None else through
    if through is not None and day < through:
        return history

    cols = keys + values + list(VALIDITY)
    current = history.where(F.col("is_current")).select(*cols)
    closed = history.where(~F.col("is_current")).select(*cols)
    lst = listing.select(*keys, *values).withColumn("_listed", F.lit(True))
    if skipped is not None and scope is not None:
        skip = skipped.select(F.col(scope).alias("_skip_scope")).distinct() \
            .withColumn("_skipped", F.lit(True))
        current = (current.join(skip, current[scope].eqNullSafe(skip["_skip_scope"]), "left")
                   .drop("_skip_scope"))
    else:
        current = current.withColumn("_skipped", F.lit(False))

    c, n = current.alias("c"), lst.alias("n")
    cond = None
    for k in keys:
        e = F.col(f"c.{k}").eqNullSafe(F.col(f"n.{k}"))
        cond = e if cond is None else cond & e
    joined = c.join(n, cond, "full_outer")

    d = F.lit(day).cast("date")
    in_cur = F.col("c.valid_from").isNotNull()
    in_new = F.coalesce(F.col("n._listed"), F.lit(False))
    same = in_cur & in_new & ~null_safe_differs([F.col(f"c.{v}") for v in tracked],
                                                 [F.col(f"n.{v}") for v in tracked])
    kept_open = same | (in_cur & ~in_new & F.coalesce(F.col("c._skipped"), F.lit(False)))
    closes = in_cur & ~kept_open & (F.col("c.valid_from") < d)
    opens = in_new & ~same

    def version(prefix: str, vf: Column, vt: Column, cur: Column) -> Column:
        return F.struct(*[F.col(f"{prefix}.{x}").alias(x) for x in keys + values],
                        vf.alias("valid_from"), vt.alias("valid_to"), cur.alias("is_current"))

    untouched = version("c", F.col("c.valid_from"), F.col("c.valid_to"), F.col("c.is_current"))
    ended = version("c", F.col("c.valid_from"), d, F.lit(False))
    opened = version("n", d, F.lit(None).cast("date"), F.lit(True))
    out = F.filter(F.array(F.when(kept_open, untouched), F.when(closes, ended),
                           F.when(opens, opened)), lambda x: x.isNotNull())
    advanced = joined.select(F.explode(out).alias("v")).select("v.*")
    return closed.unionByName(advanced)


def current_versions(history: DataFrame) -> DataFrame:
    """The open version of each key."""
    return history.where(F.col("is_current"))


def valid_at(at: Column, prefix: str = "") -> Column:
    """A version is valid at day ``at`` when ``valid_from <= at < valid_to`` (NULL: open)."""
    vf, vt = F.col(f"{prefix}valid_from"), F.col(f"{prefix}valid_to")
    return (vf <= at) & (vt.isNull() | (at < vt))


def state_as_of(history: DataFrame, day: dt.date | str) -> DataFrame:
    """The versions valid on a past day."""
    return history.where(valid_at(F.lit(day).cast("date")))


def change_log(history: DataFrame, keys: Sequence[str], tracked: Sequence[str],
               at: str = "changed_on") -> DataFrame:
    """One row per tracked attribute that differs from the key's previous version.

    Versions are compared with the immediately earlier version of the same key, even
    across a retirement, so a return with equal values logs nothing.
    """
    w = Window.partitionBy(*keys).orderBy("valid_from")
    prev = history.select(*keys, "valid_from", *tracked,
                          *[F.lag(c).over(w).alias(f"_prev_{c}") for c in tracked],
                          F.lag("valid_from").over(w).alias("_prev_from"))
    changes = F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col(f"_prev_{c}")),
               F.struct(F.lit(c).alias("attribute"),
                        F.col(f"_prev_{c}").cast("string").alias("old_value"),
                        F.col(c).cast("string").alias("new_value")))
        for c in tracked])
    return (prev.where(F.col("_prev_from").isNotNull())
            .select(*keys, F.col("valid_from").alias(at),
                    F.explode(F.filter(changes, lambda x: x.isNotNull())).alias("c"))
            .select(*keys, at, "c.attribute", "c.old_value", "c.new_value"))


def integrity_faults(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Structural faults per key: ``multiple_current``, ``overlap``, ``flag_mismatch`` and
    ``empty_interval``; one row per (key, fault)."""
    keys = list(keys)
    key_text = F.concat_ws("|", *[F.col(k).cast("string") for k in keys])
    w = Window.partitionBy(*keys).orderBy("valid_from", F.col("valid_to").asc_nulls_last())
    prev_to = F.lag("valid_to").over(w)
    prev_exists = F.lag("valid_from").over(w).isNotNull()
    rows = history.select(
        *keys, "valid_from", "valid_to", "is_current",
        (prev_exists & (prev_to.isNull() | (prev_to > F.col("valid_from")))).alias("_overlap"))
    per_key = rows.groupBy(*keys).agg(
        (F.count_if(F.col("is_current")) > 1).alias("multiple_current"),
        F.max(F.col("_overlap")).alias("overlap"),
        F.max(F.col("is_current") != F.col("valid_to").isNull()).alias("flag_mismatch"),
        F.max(F.coalesce(F.col("valid_to") <= F.col("valid_from"), F.lit(False)))
        .alias("empty_interval"))
    faults = ["multiple_current", "overlap", "flag_mismatch", "empty_interval"]
    found = F.filter(F.array(*[F.when(F.col(f), F.lit(f)) for f in faults]),
                     lambda x: x.isNotNull())
    return per_key.select(key_text.alias("key_text"), F.explode(found).alias("fault"))
