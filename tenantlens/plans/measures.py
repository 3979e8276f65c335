"""The 32 report measures, evaluated under a grouping, dimension filters and optional
inactive relationships.

A measure aggregates one fact. Dimension attributes reach a fact along the model's
many-to-one links; filters flow from a dimension to the facts it reaches, and a filter
on a dimension the fact cannot reach does not apply. Rows without a matching dimension
row form a NULL group. Each measure aggregates its own fact, so combining measures never
inflates a total through a join.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantlens.functions.columns import exact_avg, exact_sum
from tenantlens.functions.columns import (confidence_color, same_value_or_null,
                                          status_color_failed, status_color_rate)
from tenantlens.plans.reports import (COMPUTE_TYPES, DATA_TYPES, MONTHLY_COST_USD,
                                      PRESENTATION_TYPES)

# Links from a table to a dimension: (table column, dimension column, active).
LINKS: dict[str, dict[str, tuple[str, str, bool]]] = {
    "fact_refresh": {"dim_item": ("item_id", "item_id", True),
                     "dim_date": ("date_id", "date_id", False)},
    "fact_activity": {"dim_item": ("item_id", "item_id", True),
                      "dim_user": ("user_id", "user_key", True),
                      "dim_date": ("date_id", "date_id", True),
                      "dim_workspace": ("workspace_id", "workspace_id", False)},
    "fact_capacity_consumption": {"dim_item": ("item_id", "item_id", True),
                                  "dim_workspace": ("workspace_id", "workspace_id", False),
                                  "dim_date": ("date_id", "date_id", False)},
    "fact_capacity_utilization": {"dim_date": ("date_id", "date_id", True)},
    "fact_item_lifecycle": {"dim_item": ("item_id", "item_id", True)},
    "fact_capacity_forecast": {"dim_date": ("week_start_date", "date_id", True)},
    "capacity_planning_summary": {"dim_capacity": ("capacity_id", "capacity_id", True)},
    "dim_item": {"dim_workspace": ("workspace_id", "workspace_id", True)},
    "dim_workspace": {"dim_capacity": ("capacity_id", "capacity_id", True)},
}


@dataclass(frozen=True)
class Measure:
    name: str
    table: str
    build: Callable[[Callable[[str], Column]], Column]
    scope: str = "group"  # "group", "selection" (ignores grouping) or "all" (ignores both)


def _not_failed() -> Column:
    return ~F.coalesce(F.col("is_failure"), F.lit(False))


def _success_rate() -> Column:
    return (F.try_divide(F.count_if(_not_failed()), F.count(F.lit(1))) * 100).cast("double")


def _pct_of_base() -> Column:
    return (F.try_divide(exact_avg("avg_cu"), F.avg("base_capacity_units")) * 100).cast("double")


def _status(value: str) -> Column:
    return F.count_if(F.col("lifecycle_status") == value)


def _confidence_text() -> Column:
    return F.concat(F.coalesce(same_value_or_null("forecast_confidence"), F.lit("")), F.lit(" — "),
                    F.coalesce(same_value_or_null("confidence_caveat"), F.lit("")))


MEASURES: dict[str, Measure] = {m.name: m for m in [
    Measure("Total Refreshes", "fact_refresh", lambda _: F.count(F.lit(1))),
    Measure("Failed Refreshes", "fact_refresh", lambda _: F.count_if(F.col("is_failure"))),
    Measure("Success Rate %", "fact_refresh", lambda _: _success_rate()),
    Measure("Avg Duration (s)", "fact_refresh", lambda _: F.avg("duration_seconds")),
    Measure("Days Since Refresh", "fact_refresh",
            lambda as_of: F.datediff(as_of("as_of"), F.to_date(
                F.max(F.when(_not_failed(), F.col("end_time"))))), scope="selection"),
    Measure("Failed Refreshes Color", "fact_refresh",
            lambda _: status_color_failed(F.count_if(F.col("is_failure")))),
    Measure("Refresh Success Rate Color", "fact_refresh",
            lambda _: status_color_rate(_success_rate())),
    Measure("Distinct Publishers", "fact_activity",
            lambda _: (F.countDistinct("user_id")
                       + F.coalesce(F.max(F.col("user_id").isNull().cast("int")), F.lit(0))),
            scope="all"),
    Measure("Total Items", "dim_item", lambda _: F.count(F.lit(1))),
    Measure("Compute", "dim_item", lambda _: F.count_if(F.col("item_type").isin(*COMPUTE_TYPES))),
    Measure("Data", "dim_item", lambda _: F.count_if(F.col("item_type").isin(*DATA_TYPES))),
    Measure("Presentation", "dim_item",
            lambda _: F.count_if(F.col("item_type").isin(*PRESENTATION_TYPES))),
    Measure("Total CU (Item Trend)", "fact_capacity_consumption", lambda _: exact_sum("sum_cu")),
    Measure("Total CU", "fact_capacity_utilization", lambda _: exact_sum("sum_cu")),
    Measure("Total CU (Item, by Date)", "fact_capacity_consumption",
            lambda _: exact_sum("sum_cu")),
    Measure("Avg Daily CU", "fact_capacity_utilization", lambda _: exact_avg("sum_cu")),
    Measure("Interactive %", "fact_capacity_utilization", lambda _: F.lit(None)),
    Measure("Background %", "fact_capacity_utilization", lambda _: F.lit(None)),
    Measure("CU % of Base", "fact_capacity_utilization", lambda _: _pct_of_base()),
    Measure("Monthly Cost (USD)", "fact_capacity_utilization", lambda _: F.lit(MONTHLY_COST_USD)),
    Measure("Idle Cost (USD)", "fact_capacity_utilization",
            lambda _: F.lit(MONTHLY_COST_USD) * (100 - F.coalesce(_pct_of_base(), F.lit(0.0))) / 100),
    Measure("Tracked Items", "fact_item_lifecycle", lambda _: F.count(F.lit(1))),
    Measure("Active Items", "fact_item_lifecycle", lambda _: _status("Active")),
    Measure("Inactive Items", "fact_item_lifecycle", lambda _: _status("Inactive")),
    Measure("Cleanup Candidates", "fact_item_lifecycle", lambda _: _status("Cleanup Candidate")),
    Measure("No Signal Items", "fact_item_lifecycle", lambda _: _status("No Activity Recorded")),
    Measure("Projected Saturation Date", "capacity_planning_summary",
            lambda _: same_value_or_null("projected_saturation_date")),
    Measure("Weeks to Saturation", "capacity_planning_summary",
            lambda _: same_value_or_null("weeks_to_saturation")),
    Measure("Current Headroom %", "capacity_planning_summary",
            lambda _: same_value_or_null("current_headroom_pct")),
    Measure("Weekly CU Growth %", "capacity_planning_summary",
            lambda _: same_value_or_null("growth_pct_per_week")),
    Measure("Forecast Confidence", "capacity_planning_summary", lambda _: _confidence_text()),
    Measure("Forecast Confidence Color", "capacity_planning_summary",
            lambda _: confidence_color(same_value_or_null("forecast_confidence"))),
]}

# Measures that need the date link of the consumption fact switched on.
IMPLIED_LINKS = {"Total CU (Item, by Date)": ("dim_date",)}


def measure_column_name(measure: str) -> str:
    cleaned = "".join(ch.lower() if ch.isalnum() else "_" for ch in measure)
    return "_".join(p for p in cleaned.split("_") if p) or "value"


def _path(table: str, dim: str, use: Sequence[str]) -> list[tuple[str, str, str]] | None:
    """The chain of (from table, to dimension, ...) hops from ``table`` to ``dim``."""
    if table == dim:
        return []
    for target, (_, _, active) in LINKS.get(table, {}).items():
        if not active and target not in use:
            continue
        if target == dim:
            return [(table, target)]
        rest = _path(target, dim, use)
        if rest is not None:
            return [(table, target)] + rest
    return None


def measure_slice(tables: Mapping[str, DataFrame], measure: str, by: Sequence[str] = (),
                  filters: Mapping[str, Sequence] | None = None, use: Sequence[str] = (),
                  as_of=None) -> DataFrame:
    """Evaluate one measure grouped by ``by`` under ``filters``.

    ``tables`` maps model table names to DataFrames; ``by`` and ``filters`` name
    dimension attributes as ``"dim_table.column"``; ``use`` switches on inactive links
    by dimension name. The result has the grouping columns and one column named after
    the measure. A grouping that does not reach the measure's table does not split it: every
    value of the attribute gets the same result.
    """
    apart = [ref for ref in by if _path(MEASURES[measure].table, ref.split(".", 1)[0],
                                        tuple(use) + IMPLIED_LINKS.get(measure, ())) is None]
    if apart:
        found = measure_slice(tables, measure, [ref for ref in by if ref not in apart], filters, use, as_of)
        for ref in apart:  # distinct values of a report's grouping, beside one row per other group
            dim, column = ref.split(".", 1)
            values = tables[dim].where(F.col(column).isin(*(filters or {})[ref])) if ref in (filters or {}) else tables[dim]
            found = values.select(column).distinct().crossJoin(found)
        return found.select(*[ref.split(".", 1)[1] for ref in by], measure_column_name(measure))
    m = MEASURES[measure]
    filters = dict(filters or {})
    use = tuple(use) + IMPLIED_LINKS.get(measure, ())
    out_name = measure_column_name(measure)

    def attach(df: DataFrame, attributes: Sequence[str]) -> tuple[DataFrame, dict]:
        """Join every dimension on the way to the attributes once, and name their columns."""
        names, joined = {}, set()
        for ref in dict.fromkeys(attributes):
            dim, col = ref.split(".", 1)
            path = _path(m.table, dim, use)
            if path is None:
                continue
            for src, dst in path:
                if dst in joined:
                    continue
                left_col, right_col, _ = LINKS[src][dst]
                left_key = left_col if src == m.table else f"{src}__{left_col}"
                right = tables[dst].select(*[F.col(c).alias(f"{dst}__{c}")
                                             for c in tables[dst].columns])
                df = df.join(right, df[left_key] == right[f"{dst}__{right_col}"], "left")
                joined.add(dst)
            names[ref] = col if dim == m.table else f"{dim}__{col}"
        return df, names

    base = tables[m.table]
    if m.table.startswith("dim_"):
        base = base.select(*base.columns, *[F.col(c).alias(f"{m.table}__{c}") for c in base.columns])
    if m.scope == "all":
        filters = {}
    rows, attached = attach(base, [*by, *filters])
    for ref, values in filters.items():
        if ref in attached:
            rows = rows.where(F.col(attached[ref]).isin(*values))
    keys = [F.col(attached[r]).alias(r.split(".", 1)[1]) for r in by]
    as_of_col = (lambda _: F.lit(as_of).cast("date"))

    if measure in ("Interactive %", "Background %"):
        # The share on the latest day of each group. A grouping column may carry the name of the
        # fact's own day, so both go by names of their own until the end.
        groups = [F.col(attached[r]).alias(f"_group_{i}") for i, r in enumerate(by)]
        per_day = rows.groupBy(*groups, F.col("date_id").alias("_day")).agg(
            exact_sum("avg_interactive").alias("_i"), exact_sum("avg_background").alias("_b"))
        own = [f"_group_{i}" for i in range(len(by))]
        latest = per_day.groupBy(*own).agg(F.max_by(F.struct("_i", "_b"), "_day").alias("_l"))
        inter = (F.try_divide(F.col("_l._i"), F.col("_l._i") + F.col("_l._b")) * 100).cast("double")
        value = inter if measure == "Interactive %" else 100 - F.coalesce(inter, F.lit(0.0))
        named = [F.col(g).alias(r.split(".", 1)[1]) for g, r in zip(own, by)]
        return latest.select(*named, value.alias(out_name))
    if m.scope in ("selection", "all") and by:
        overall = rows.agg(m.build(as_of_col).alias(out_name))
        groups = rows.select(*keys).distinct()
        return groups.crossJoin(F.broadcast(overall))
    return rows.groupBy(*keys).agg(m.build(as_of_col).alias(out_name))
