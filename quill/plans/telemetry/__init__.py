"""Pipeline health reports and alerts over the telemetry table."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from quill.operators import telemetry as T
from quill.session import scratch_path
from quill.sources.tables import read_table, stream_table
from quill.sources.versions import VersionedTables
from quill.streaming import incidents

# Evaluation time of alerts on silence.
NO_OUTPUT_AS_OF = "2026-03-01 00:00:00"


def _t(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "telemetry")


def throughput(spark: SparkSession, root: str) -> DataFrame:
    """Records, batches, mean batch size and rate per stage and model, per five minutes."""
    return T.throughput(_t(spark, root))


def ingestion_lag(spark: SparkSession, root: str) -> DataFrame:
    """Worst event-time lag and last backlog per stage, per five minutes."""
    return T.ingestion_lag(_t(spark, root))


def latency_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact median, p95 and maximum batch latency per stage, per five minutes."""
    return T.latency_percentiles(_t(spark, root))


def approx_latency_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate hourly latency percentiles per stage and model."""
    return T.approx_latency_percentiles(_t(spark, root))


def reliability(spark: SparkSession, root: str) -> DataFrame:
    """Errors, retries, dead letters, failures and error rate per stage, per five minutes."""
    return T.reliability(_t(spark, root))


def alert_sustained_lag(spark: SparkSession, root: str) -> DataFrame:
    """Workers whose backlog stays above 100,000 for ten minutes or more."""
    return T.alert_sustained_lag(_t(spark, root), 100_000, 600)


def alert_batch_delay(spark: SparkSession, root: str) -> DataFrame:
    """Batches slower than twice their worker's recent baseline."""
    return T.alert_batch_delay(_t(spark, root), 2.0, 20)


def alert_error_rate(spark: SparkSession, root: str) -> DataFrame:
    """Scoring models whose error rate exceeds 1% over a five-minute window."""
    return T.alert_error_rate(_t(spark, root), 0.01)


def alert_no_output(spark: SparkSession, root: str) -> DataFrame:
    """Extractors with no records for more than two minutes, open gaps included."""
    return T.alert_no_output(_t(spark, root), NO_OUTPUT_AS_OF, 120)


def live_alerts(spark: SparkSession, root: str, store: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Incidents of all four kinds of alert, followed on the telemetry stream.  A
    further run with the same ``store`` takes up where the last one ended."""
    base = store or scratch_path(spark, "incidents")
    tables = VersionedTables(spark, os.path.join(base, "tables"))
    query = incidents.follow_stream(stream_table(spark, root, "telemetry", max_files_per_trigger), tables,
                                    os.path.join(base, "checkpoint"), dt.datetime.fromisoformat(NO_OUTPUT_AS_OF))
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return incidents.current_incidents(tables).select("kind", "subject", "started_at", "ended_at", "alerts")
