"""Pipeline health from the telemetry table: one row per processing batch
per worker.  Doubled reports share a batch_id and are counted once.  Windows
are tumbling (or sliding) and half-open, aligned to the epoch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quill.operators.ordered import in_blocks, running_totals, with_global_index


def batches(telemetry: DataFrame) -> DataFrame:
    """Each batch once (reports sharing a batch_id are copies)."""
    if telemetry.isStreaming:
        return telemetry.withWatermark("ts", "1 hour").dropDuplicatesWithinWatermark(["batch_id"])
    return telemetry.dropDuplicates(["batch_id"])


def _by_window(df: DataFrame, width: str, *keys, slide: str | None = None):
    """Groups by a tumbling (or sliding) window of ``ts`` and ``keys``.  The
    window itself is the grouping key, so on a stream the watermark on ``ts``
    closes it; its start is projected afterwards."""
    w = F.window("ts", width, slide) if slide else F.window("ts", width)
    return df.groupBy(w.alias("w"), *keys)


def _start(agg: DataFrame, name: str = "window_start") -> DataFrame:
    cols = [c for c in agg.columns if c != "w"]
    return agg.select(F.col("w.start").alias(name), *cols)


def _model() -> Column:
    return F.coalesce(F.col("model"), F.lit(""))


def throughput(telemetry: DataFrame, width: str = "5 minutes", seconds: int = 300) -> DataFrame:
    """Per window, stage and model: batches, records, mean batch size and
    records per second."""
    b = batches(telemetry)
    agg = _by_window(b, width, "stage", _model().alias("model")).agg(
        F.count(F.lit(1)).alias("batches"),
        F.sum(F.coalesce(F.col("records"), F.lit(0))).alias("records"))
    return _start(agg).withColumn("mean_batch", F.col("records") / F.col("batches")) \
        .withColumn("records_per_s", F.col("records") / F.lit(float(seconds)))


def ingestion_lag(telemetry: DataFrame, width: str = "5 minutes") -> DataFrame:
    """Per window and stage: the worst event-time lag in seconds and the
    backlog of the latest batch that reported one."""
    b = batches(telemetry)
    lag = (F.unix_micros("ts") - F.unix_micros("max_event_time")) / F.lit(1e6)
    latest = F.when(F.col("backlog").isNotNull(), F.struct("ts", "batch_id"))
    return _start(_by_window(b, width, "stage").agg(
        F.max(lag).alias("max_lag_s"), F.max_by("backlog", latest).alias("last_backlog")))


def latency_percentiles(telemetry: DataFrame, width: str = "5 minutes") -> DataFrame:
    """Per window and stage: batches with a latency, exact p50 and p95
    (linear interpolation) and maximum."""
    b = batches(telemetry).filter(F.col("latency_ms").isNotNull())
    q = F.percentile("latency_ms", F.array(F.lit(0.5), F.lit(0.95)))
    agg = _start(_by_window(b, width, "stage").agg(
        F.count(F.lit(1)).alias("batches"), q.alias("q"), F.max("latency_ms").alias("max_ms")))
    return agg.select("window_start", "stage", "batches", F.col("q")[0].alias("p50_ms"),
                      F.col("q")[1].alias("p95_ms"), "max_ms")


def approx_latency_percentiles(telemetry: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per hour, stage and model: exact batch count and maximum, and p50, p95
    and p99 from a bounded-size quantile sketch (rank error about
    1 / ``accuracy``)."""
    b = batches(telemetry).filter(F.col("latency_ms").isNotNull())
    q = F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], accuracy)
    return b.groupBy(F.date_trunc("hour", "ts").alias("hour_start"), "stage", _model().alias("model")).agg(
        F.count(F.lit(1)).alias("batches"), q.alias("q"), F.max("latency_ms").alias("max_ms"),
    ).select("hour_start", "stage", "model", "batches", F.col("q")[0].alias("p50_ms"),
             F.col("q")[1].alias("p95_ms"), F.col("q")[2].alias("p99_ms"), "max_ms")


def reliability(telemetry: DataFrame, width: str = "5 minutes") -> DataFrame:
    """Per window and stage: batches, records, errors, retries, dead letters,
    failed batches and the error rate (null when no records)."""
    b = batches(telemetry)
    agg = _start(_by_window(b, width, "stage").agg(
        F.count(F.lit(1)).alias("batches"),
        F.sum(F.coalesce(F.col("records"), F.lit(0))).alias("records"),
        F.sum("errors").alias("errors"), F.sum("retries").alias("retries"),
        F.sum("dead_letters").alias("dead_letters"),
        F.count_if(F.col("failed")).alias("failed_batches")))
    return agg.withColumn("error_rate", F.try_divide(F.col("errors").cast("double"),
                                            F.when(F.col("records") != 0, F.col("records"))))


WORKER_ORDER = ["worker", "ts", "batch_id"]


def _per_worker():
    """A worker's reports in order, within a block: a long history is cut over tasks."""
    return Window.partitionBy("_block", "worker").orderBy("ts", "batch_id")


def alert_sustained_lag(telemetry: DataFrame, threshold: int = 100_000,
                        duration_s: int = 600) -> DataFrame:
    """Runs of consecutive batches of one worker whose backlog exceeds
    ``threshold`` and that last at least ``duration_s`` seconds."""
    b = batches(telemetry).withColumn(
        "breach", F.coalesce(F.col("backlog") > F.lit(threshold), F.lit(False)))
    # A run is named by how many batches without a breach the worker had before.
    reports = with_global_index(b, WORKER_ORDER, "_at").withColumns(
        {"_back": -F.col("_at"), "run": (~F.col("breach")).cast("long")})
    runs = running_totals(reports, "worker", "_back", ["run"])
    fired = runs.filter("breach").groupBy("worker", "run").agg(
        F.min("stage").alias("stage"), F.min("ts").alias("run_start"), F.max("ts").alias("run_end"),
        F.count(F.lit(1)).alias("batches"), F.max("backlog").alias("max_backlog"))
    span = F.unix_micros("run_end") - F.unix_micros("run_start")
    return fired.filter(span >= F.lit(duration_s * 1_000_000)).select(
        "worker", "stage", "run_start", "run_end", "batches", "max_backlog")


def alert_batch_delay(telemetry: DataFrame, factor: float = 2.0, n: int = 20) -> DataFrame:
    """Batches slower than ``factor`` times the mean latency of the worker's
    previous ``n`` batches with a latency."""
    b = batches(telemetry).filter(F.col("latency_ms").isNotNull())
    baseline = F.avg("latency_ms").over(_per_worker().rowsBetween(-n, -1))
    return in_blocks(b, WORKER_ORDER, before=n).withColumn("baseline_ms", baseline).filter("_own").filter(
        F.col("latency_ms") > F.lit(factor) * F.col("baseline_ms")
    ).select("batch_id", "worker", "ts", "latency_ms", "baseline_ms")


def alert_error_rate(telemetry: DataFrame, limit: float = 0.01, width: str = "5 minutes",
                     slide: str = "1 minute", stage: str = "score") -> DataFrame:
    """Sliding windows per model of ``stage`` whose error ratio exceeds
    ``limit``."""
    b = batches(telemetry).filter(F.col("stage") == stage)
    agg = _start(_by_window(b, width, "model", slide=slide).agg(
        F.sum(F.coalesce(F.col("errors"), F.lit(0))).alias("errors"),
        F.sum(F.coalesce(F.col("records"), F.lit(0))).alias("records")))
    rate = F.col("errors") / F.col("records")
    return agg.filter((F.col("records") > 0) & (rate > F.lit(limit))).withColumn("error_rate", rate)


def alert_no_output(telemetry: DataFrame, as_of, gap_s: int = 120, stage: str = "extract") -> DataFrame:
    """Gaps longer than ``gap_s`` between a worker's consecutive non-empty
    batches, plus the gap still open from its last one to ``as_of``."""
    b = batches(telemetry).filter((F.col("stage") == stage) & (F.col("records") > 0))
    cut = F.lit(as_of).cast("timestamp")
    nxt = F.lead("ts").over(_per_worker())
    rows = in_blocks(b, WORKER_ORDER, after=1).select("worker", F.col("ts").alias("gap_start"), nxt.alias("next_ts"), "_own").filter("_own")
    gaps = rows.select(
        "worker", "gap_start",
        F.coalesce("next_ts", cut).alias("gap_end"),
        F.col("next_ts").isNull().alias("open"))
    seconds = (F.unix_micros("gap_end") - F.unix_micros("gap_start")) / F.lit(1e6)
    return gaps.withColumn("gap_s", seconds).filter(F.col("gap_s") > gap_s).select(
        "worker", "gap_start", "gap_end", "gap_s", "open")
