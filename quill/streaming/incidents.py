"""Incidents of the pipeline, kept current from a stream of telemetry.

Alerts are those of ``quill.operators.telemetry``.  They depend on earlier
batches of a worker, so each day is stored with the few earlier batches that its
alerts need.  New telemetry, however late, only has its own day and those after
it evaluated again.  Each step stores what it changes in one version, with the
changes of incidents to report, so that none is lost or reported twice.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quill.operators import telemetry as T
from quill.sources.versions import Table, VersionedTables, distinct_values
from quill.streaming.pipelines import run_query

BACKLOG = 100_000
BASELINE = 20  # batches
WINDOW = "INTERVAL 5 MINUTES"

COLUMNS = ("batch_id long, ts timestamp, stage string, worker string, model string, records long, errors long, "
           "latency_ms double, backlog long, day date")
BATCHES = Table("batches", COLUMNS, ("day",))
CONTEXT = Table("context", COLUMNS, ("day",))
INCIDENT = ("kind", "subject", "started_at")
ALERTS = Table("alerts", "kind string, subject string, started_at timestamp, ended_at timestamp, lasting boolean, day date", ("day",))
CHANGES = Table("changes", "kind string, subject string, started_at timestamp, ended_at timestamp, alerts long, "
                "status string, step long", ("step",))


def needed_later(batches: DataFrame, until: str) -> DataFrame:
    """The batches that alerts from ``until`` on depend on.  Per worker: its
    last one, its last with output, those of the delay baseline, and where its
    backlog was last in bounds and then began to exceed them; also the last
    minutes of scoring."""
    marked = batches.withColumns({
        "_place": F.struct("ts", "batch_id"),
        "_calm": F.coalesce(F.col("backlog") <= BACKLOG, F.lit(True)),
        "_timed": F.col("latency_ms").isNotNull(),
        "_filled": F.coalesce((F.col("stage") == "extract") & (F.col("records") > 0), F.lit(False))})
    last_calm = F.max(F.when(F.col("_calm"), F.col("_place"))).over(Window.partitionBy("worker"))
    marked = marked.withColumn("_run", F.coalesce(F.col("_place") > last_calm, F.lit(True)))

    def last(*alike: str):
        return F.row_number().over(Window.partitionBy("worker", *alike).orderBy(F.desc("_place")))

    began = F.row_number().over(Window.partitionBy("worker", "_run").orderBy("_place"))
    wanted = ((last() == 1) | (F.col("_filled") & (last("_filled") == 1)) | (F.col("_timed") & (last("_timed") <= BASELINE))
              | (F.col("_calm") & (last("_calm") == 1)) | (F.col("_run") & (began == 1))
              | ((F.col("stage") == "score") & (F.col("ts") >= F.lit(until).cast("timestamp") - F.expr(WINDOW))))
    return marked.withColumn("_wanted", wanted).where("_wanted").select(*batches.columns)


def alerts_between(batches: DataFrame, since: str, until: str, newest: bool) -> DataFrame:
    """Alerts of all kinds that last into the time from ``since`` to ``until``.
    Windows that end later belong to the next day, unless this is the ``newest``."""
    start, end = F.lit(since).cast("timestamp"), F.lit(until).cast("timestamp")
    seen = batches.groupBy("worker").agg(F.max("ts").alias("seen"))
    lag = T.alert_sustained_lag(batches, BACKLOG).join(seen, "worker").select(
        F.lit("lag").alias("kind"), F.col("worker").alias("subject"), F.col("run_start").alias("started_at"),
        F.col("run_end").alias("ended_at"), (F.col("run_end") == F.col("seen")).alias("lasting"))
    lag = lag.where((F.col("ended_at") >= start) | F.col("lasting"))
    delay = T.alert_batch_delay(batches, n=BASELINE).where(F.col("ts") >= start).select(
        F.lit("delay"), "worker", "ts", "ts", F.lit(False))
    closes = F.col("window_start") + F.expr(WINDOW)
    errors = T.alert_error_rate(batches).where((closes > start) & (F.lit(newest) | (closes <= end))).select(
        F.lit("errors"), "model", "window_start", closes, closes > end)
    silence = T.alert_no_output(batches, until).where(F.col("gap_end") >= start).select(
        F.lit("silence"), "worker", "gap_start", "gap_end", "open")
    return reduce(DataFrame.union, [lag, delay, errors, silence])


def incidents(alerts: DataFrame, newest_day: str) -> DataFrame:
    """One row per incident: alerts of a kind and subject that start together or
    overlap, directly or through others.  An alert that goes on over midnight is
    stored with each of its days, and the last one counts."""
    lasting = F.col("lasting") & (F.col("day") == F.lit(newest_day).cast("date"))
    daily = alerts.groupBy(*INCIDENT, "day").agg(
        F.max("ended_at").alias("ended_at"), F.bool_or(lasting).alias("lasting"), F.count("*").alias("n"))
    latest = daily.groupBy(*INCIDENT).agg(F.max_by(F.struct("ended_at", "lasting", "n"), "day").alias("a")).select(*INCIDENT, "a.*")
    subject = Window.partitionBy("kind", "subject").orderBy("started_at")
    ended = F.max("ended_at").over(subject.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("started_at") >= ended, F.lit(True)).cast("int")
    return (latest.withColumn("apart", apart).withColumn("number", F.sum("apart").over(subject))
            .groupBy("kind", "subject", "number").agg(
                F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
                F.sum("n").alias("alerts"), F.bool_or("lasting").alias("lasting")).drop("number"))


def changed_incidents(before: DataFrame, after: DataFrame) -> DataFrame:
    """What to report: incidents that are new, over, corrected or withdrawn.  One
    that just goes on is no news."""
    state = F.struct("ended_at", "alerts", "lasting")
    nothing = F.lit(None).cast("struct<ended_at: timestamp, alerts: long, lasting: boolean>")
    both = before.select(*INCIDENT, state.alias("old"), nothing.alias("new")).union(
        after.select(*INCIDENT, nothing, state)).groupBy(*INCIDENT).agg(F.max("old").alias("old"), F.max("new").alias("new"))
    goes_on = F.coalesce(F.col("old.lasting") & F.col("new.lasting"), F.lit(False))
    status = F.when(F.col("new").isNull(), "withdrawn").when(F.col("new.lasting"), "open").otherwise("closed")
    return both.where(~goes_on & ~F.col("old").eqNullSafe(F.col("new"))).withColumn("now", F.coalesce("new", "old")).select(
        *INCIDENT, "now.ended_at", "now.alerts", status.alias("status"))


def follow(tables: VersionedTables, telemetry: DataFrame, as_of: dt.datetime) -> None:
    """Takes in a batch of telemetry, which may be empty, and brings incidents up
    to ``as_of`` (UTC).  Days are evaluated one after another, as each gives the
    next its context; that is one or two of them while telemetry comes in time."""
    new = telemetry.where("batch_id is not null").withColumn("day", F.to_date("ts")).select(*BATCHES.names)
    days = distinct_values(new, BATCHES.part())
    stored_days, known = tables.parts(BATCHES), tables.parts(BATCHES) | tables.parts(CONTEXT)
    if not days | known:
        return
    first = min(days | ({max(known)} if known else set()))
    first = max((d for d in known if d <= first), default=first)
    order = sorted(d for d in stored_days | days if d >= first)
    today = str((as_of - dt.timedelta(microseconds=1)).date())
    order += [today] if today > max(order, default="") else []

    stored, written = tables.write(BATCHES, tables.read(BATCHES, days).unionByName(new).dropDuplicates(["batch_id"]))
    context, contexts, alerts = tables.read(CONTEXT, {first}), {}, []
    for day, following in zip(order, [*order[1:], None]):
        rows = (stored.where(F.col("day") == day) if day in days else tables.read(BATCHES, {day})).unionByName(context)
        since, until = f"{day} 00:00:00", f"{following} 00:00:00" if following else str(as_of)
        alerts.append(alerts_between(rows, since, until, following is None).withColumn("day", F.lit(day).cast("date")))
        if following:
            later = needed_later(rows, until).withColumn("day", F.lit(following).cast("date"))
            context, more = tables.write(CONTEXT, later)
            contexts |= more

    known_alerts = tables.parts(ALERTS)
    outdated = {d for d in known_alerts if d >= first}
    now, alert_days = tables.write(ALERTS, reduce(DataFrame.union, alerts))
    before = incidents(tables.read(ALERTS), max(known, default=first))
    after = incidents(tables.read(ALERTS, known_alerts - outdated).unionByName(now), order[-1])
    step = F.lit(len(tables.parts(CHANGES))).cast("long").alias("step")
    _, reported = tables.write(CHANGES, changed_incidents(before, after).select("*", step))
    tables.commit({BATCHES: (days, written), CONTEXT: ({d for d in tables.parts(CONTEXT) if d > first}, contexts),
                   ALERTS: (outdated, alert_days), CHANGES: (set(), reported)})


def current_incidents(tables: VersionedTables) -> DataFrame:
    newest = max(tables.parts(BATCHES) | tables.parts(CONTEXT), default="1970-01-01")
    return incidents(tables.read(ALERTS), newest)


def follow_stream(telemetry: DataFrame, tables: VersionedTables, checkpoint: str, as_of: dt.datetime | None = None,
                  every: str = "30 seconds"):
    """Follows a stream of telemetry.  With ``as_of``, takes what there is and
    stops.  Otherwise it goes on by the clock, and a ticking source sees to it that
    silence is noticed although nothing arrives."""
    def now() -> dt.datetime:
        return as_of or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)

    if as_of is None:
        ticks = telemetry.sparkSession.readStream.format("rate").load().select(F.col("value").alias("tick"))
        telemetry = telemetry.unionByName(ticks, allowMissingColumns=True)
    writer = telemetry.writeStream.foreachBatch(lambda batch, _: follow(tables, batch, now()))
    return run_query(writer if as_of else writer.trigger(processingTime=every), checkpoint, available_now=as_of is not None)
