"""Keep each audit event once as landed activity streams in.

Rows arrive in ``ingested_at`` order. Within a micro-batch the earliest delivery of an
event wins (then the earliest batch); an event already stored is dropped however late
its copy arrives. The target keeps a key filter for each micro-batch it stored, so a new one
reads those filters and only the few stored batches that may hold one of its events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tenantlens.operators.incremental import first_sighting
from tenantlens.operators.stored_log import StoredLog
from tenantlens.sources.ingest import ACTIVITY_COLUMNS, normalize_activity
from tenantlens.sources.tables import ACTIVITY_EVENTS
from tenantlens.streaming.common import file_stream, run_until_caught_up


def earliest_deliveries(batch: DataFrame) -> DataFrame:
    """One row per event in a batch of raw activity: its earliest delivery, normalised."""
    typed = normalize_activity(batch, extra=("ingested_at",), distinct=False)
    first = first_sighting(typed, ["event_id"], ["ingested_at", "ingestion_date"])
    return first.select(*ACTIVITY_COLUMNS)


def run_activity_dedupe(spark: SparkSession, source_path: str, target_path: str,
                        checkpoint_path: str, files_per_batch: int | None = None) -> None:
    """Consume the landed activity files into the deduplicated target table."""
    def process(batch: DataFrame, batch_id: int) -> None:
        StoredLog(spark, target_path).append_new(earliest_deliveries(batch), ["event_id"])

    run_until_caught_up(file_stream(spark, source_path, ACTIVITY_EVENTS, files_per_batch),
                        process, checkpoint_path, "activity_dedupe")
