"""Built-in column expressions (no Python UDFs), so every rule stays inside codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "GOOD", "WARNING", "BAD", "NEUTRAL", "parse_utc_timestamp", "first_non_empty",
    "contains_fail", "equals_failed", "trial_sku", "canonical_json", "unwrap_json_string",
    "json_field", "whole_seconds_between", "null_safe_differs", "status_color_failed",
    "status_color_rate", "confidence_color", "same_value_or_null", "exact_sum", "exact_avg",
]

# Report status colours: good, warning, bad and neutral.
GOOD, WARNING, BAD, NEUTRAL = "#45B499", "#DCB35A", "#C76A5F", "#A89C86"


def parse_utc_timestamp(text: Column | str) -> Column:
    """ISO-8601 UTC text (with or without fractional seconds) to a timestamp.

    Null, empty or unparseable text gives NULL instead of an error, and so does a time
    without a date, which Spark alone would place on the current day.
    """
    text = F.col(text) if isinstance(text, str) else text
    return F.try_to_timestamp(F.when(text.rlike(r"^\s*\d{4}-\d{1,2}-\d{1,2}"), text))


def first_non_empty(*cols: str | Column) -> Column:
    """The first argument that is neither NULL nor the empty string."""
    return F.coalesce(*[F.nullif(F.col(c) if isinstance(c, str) else c, F.lit(""))
                        for c in cols])


def contains_fail(status: str | Column) -> Column:
    """True when the status mentions a failure in any case; NULL status gives NULL."""
    c = F.col(status) if isinstance(status, str) else status
    return F.lower(c).contains("fail")


def equals_failed(status: str | Column) -> Column:
    """Exactly ``Failed``; NULL status gives NULL."""
    c = F.col(status) if isinstance(status, str) else status
    return c == F.lit("Failed")


def trial_sku(sku: str | Column) -> Column:
    """Trial capacities: the SKU starts with ``trial`` or ``ft1`` in any case."""
    c = F.lower(F.col(sku) if isinstance(sku, str) else sku)
    return c.startswith("trial") | c.startswith("ft1")


def canonical_json(text: Column) -> Column:
    """JSON text with object keys in sorted order, so equal values compare equal.

    Unparseable text is kept as it is; an empty object becomes NULL.
    """
    canon = F.to_json(F.try_parse_json(text))
    return F.nullif(F.coalesce(canon, text), F.lit("{}"))


def unwrap_json_string(text: str | Column) -> Column:
    """If the text is a JSON string literal whose content is JSON, the inner text."""
    c = F.col(text) if isinstance(text, str) else text
    parsed = F.try_parse_json(c)
    inner = F.try_variant_get(parsed, "$", "string")
    is_string = F.schema_of_variant(parsed) == F.lit("STRING")
    return F.when(is_string & F.try_parse_json(inner).isNotNull(), inner).otherwise(c)


def json_field(text: str | Column, path: str) -> Column:
    """A string field of JSON text; NULL when the text is not JSON or lacks the field."""
    c = F.col(text) if isinstance(text, str) else text
    return F.try_variant_get(F.try_parse_json(c), path, "string")


def whole_seconds_between(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in seconds, each first truncated to whole epoch seconds."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.unix_seconds(e) - F.unix_seconds(s)


def null_safe_differs(left: list[Column], right: list[Column]) -> Column:
    """True when any pair differs, treating two NULLs as equal."""
    cond = F.lit(False)
    for a, b in zip(left, right):
        cond = cond | ~a.eqNullSafe(b)
    return cond


def status_color_failed(failed: Column) -> Column:
    return F.when(failed > 0, F.lit(BAD)).otherwise(F.lit(GOOD))


def status_color_rate(rate: Column) -> Column:
    return (F.when(rate >= 90, F.lit(GOOD)).when(rate >= 70, F.lit(WARNING))
            .otherwise(F.lit(BAD)))


def confidence_color(confidence: Column) -> Column:
    return (F.when(confidence == "High", F.lit(GOOD))
            .when(confidence == "Medium", F.lit(WARNING))
            .when(confidence == "Low", F.lit(BAD))
            .otherwise(F.lit(NEUTRAL)))


def same_value_or_null(col: str) -> Column:
    """Aggregate: the value when every selected row holds the same non-NULL value."""
    c = F.col(col)
    return F.when((F.count(c) == F.count(F.lit(1))) & (F.min(c) == F.max(c)), F.min(c))


# Scale of the exact sums: CU figures carry four decimals, so six keep them exactly.
EXACT_SUM_TYPE = "decimal(38,6)"


def exact_sum(col: str | Column) -> Column:
    """Sum of doubles computed exactly (as decimals) and converted once to double.

    A double sum depends on the order rows are added, which depends on partitioning; the
    decimal sum does not, so totals are identical across runs, cluster sizes and engines.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c.cast(EXACT_SUM_TYPE)).cast("double")


def exact_avg(col: str | Column) -> Column:
    """Mean of the non-NULL values from the exact sum; NULL when there are none."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_divide(exact_sum(c), F.count(c).cast("double"))
