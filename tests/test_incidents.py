"""Incidents from a telemetry stream, whatever its order and batches."""

import datetime as dt
import os
import time

from pyspark.sql import functions as F

from compare import assert_same_rows
from quill.plans.telemetry import live_alerts
from quill.sources.tables import read_table
from quill.sources.versions import VersionedTables
from quill.streaming import incidents

AS_OF = dt.datetime(2026, 3, 1)
COLUMNS = ["kind", "subject", "started_at", "ended_at", "alerts"]


def reported(tables):
    """The last report of each incident, without withdrawn ones."""
    changes = tables.read(incidents.CHANGES)
    last = changes.groupBy(*incidents.INCIDENT).agg(F.max_by(F.struct("ended_at", "alerts", "status"), "step").alias("r"))
    return last.select(*incidents.INCIDENT, "r.*").where("status != 'withdrawn'")


def test_late_mixed_and_repeated_batches_give_the_same_incidents(spark, odd, tmp_path):
    tables = VersionedTables(spark, str(tmp_path / "tables"))
    telemetry = read_table(spark, odd, "telemetry")
    part = F.pmod(F.xxhash64("batch_id"), F.lit(3))
    early = F.col("ts") < "2026-02-27 12:00:00"
    for batch, as_of in ((telemetry.where((part == 0) & ~early), dt.datetime(2026, 2, 28, 20)), (telemetry.where(early), AS_OF),
                         (telemetry.where(part > 0), AS_OF), (telemetry.where(part == 1), AS_OF), (telemetry.limit(0), AS_OF)):
        incidents.follow(tables, batch, as_of)
    expected = live_alerts(spark, odd).toPandas()
    assert set(expected["kind"]) == {"lag", "delay", "errors", "silence"}
    assert_same_rows(incidents.current_incidents(tables).select(*COLUMNS).toPandas(), expected)
    assert_same_rows(reported(tables).where("status = 'closed'").select(*COLUMNS).toPandas(),
                     incidents.current_incidents(tables).where("not lasting").select(*COLUMNS).toPandas())
    steps = [r.step for r in tables.read(incidents.CHANGES).select("step").distinct().collect()]
    assert sorted(steps) == [0, 1, 2]  # what came twice, or not at all, is no news


def test_trouble_over_midnight_is_one_incident(spark, tmp_path):
    """Made-up reports of one extractor whose backlog stays high, and which then falls silent."""
    tables = VersionedTables(spark, str(tmp_path / "tables"))
    start = dt.datetime(2026, 2, 1, 20)
    rows = [(i, start + dt.timedelta(minutes=2 * i), "extract", "w", None, 5, 0, 10.0, 200_000) for i in range(900)]
    df = spark.createDataFrame(rows, incidents.COLUMNS.replace(", day date", ""))
    end, cut = rows[-1][1], dt.datetime(2026, 2, 2)
    incidents.follow(tables, df.where(F.col("ts") < F.lit(cut)), cut)
    assert [(r.kind, r.status) for r in reported(tables).collect()] == [("lag", "open")]
    incidents.follow(tables, df.where(F.col("ts") >= F.lit(cut)), end)
    incidents.follow(tables, df.limit(0), end + dt.timedelta(hours=30))
    got = {r.kind: r for r in incidents.current_incidents(tables).collect()}
    assert set(got) == {"lag", "silence"}
    assert (got["lag"].started_at, got["lag"].ended_at, got["lag"].alerts) == (start, end, 1)
    assert (got["silence"].started_at, got["silence"].ended_at) == (end, end + dt.timedelta(hours=30))


def test_silence_is_reported_while_nothing_arrives(spark, tmp_path):
    """Made-up reports that end a minute and a half ago."""
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    rows = [(i, now - dt.timedelta(seconds=90 + 20 * i), "extract", "w", None, 5, 0, 10.0, 1) for i in range(5)]
    source = str(tmp_path / "telemetry")
    schema = incidents.COLUMNS.replace(", day date", "")
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(source)
    tables = VersionedTables(spark, str(tmp_path / "tables"))
    query = incidents.follow_stream(spark.readStream.schema(schema).parquet(source), tables, str(tmp_path / "checkpoint"), every="5 seconds")
    try:
        deadline = time.time() + 120
        while time.time() < deadline and not tables.parts(incidents.CHANGES):
            time.sleep(2)
            assert query.exception() is None
    finally:
        query.stop()
    assert [(r.kind, r.status, r.started_at) for r in reported(tables).collect()] == [("silence", "open", rows[0][1])]


def test_a_second_run_on_the_same_store_changes_nothing(spark, odd, tmp_path):
    first = live_alerts(spark, odd, str(tmp_path)).toPandas()
    versions = len(os.listdir(tmp_path / "tables"))
    assert_same_rows(live_alerts(spark, odd, str(tmp_path)).toPandas(), first)
    assert len(os.listdir(tmp_path / "tables")) == versions
