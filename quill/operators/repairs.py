"""Dead letters that producers have repaired: validated again and, if they now
pass, published to the raw topic once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quill.operators import messages as M
from quill.sources.versions import Table, VersionedTables

PLACE = ["topic", "partition", "offset"]  # names a message
HEADERS = "array<struct<key:string,value:binary>>"
# Published messages carry the place of the dead letter, which is the record of what was published.
PUBLISHED = Table("raw", f"key binary, value binary, headers {HEADERS}, topic string, partition int, offset long, run long", ("run",))
DEAD = Table("dead", f"topic string, partition int, offset long, value binary, headers {HEADERS}, reason string", ("reason",))


def repaired_letters(raw: DataFrame, fixes: DataFrame) -> DataFrame:
    """One row per dead letter with its ``value`` and ``headers`` after the
    latest repair, ``reason``, null if it now passes, and its parsed ``payload``.

    The latest repair counts, ties to the greater id, even if an earlier one was
    better.  Repairs of valid or absent messages have no effect."""
    dead = M.dead_letters(raw).dropDuplicates(PLACE).select(*PLACE, "value", "headers")
    latest = fixes.groupBy(*PLACE).agg(F.max_by(F.struct("value", "headers"), F.struct("fixed_at", "fix_id")).alias("fix"))
    joined = dead.join(latest, PLACE, "left")
    now = {c: F.when(F.col("fix").isNull(), F.col(c)).otherwise(F.col(f"fix.{c}")) for c in ("value", "headers")}
    return M.with_validation(joined.withColumns(now).drop("fix"))


def publish_repaired(tables: VersionedTables, letters: DataFrame) -> None:
    """Publishes the letters that pass and were not published before, keyed by
    decimal comment id, and stores the others with their current reason.  Both
    happen in one step, so a rerun after any stop publishes nothing twice."""
    before = tables.read(PUBLISHED)
    run = (before.agg(F.max("run")).first()[0] or 0) + 1
    passing = M.decode_events(letters.where("reason is null"), keep=[*PLACE, "value", "headers"])
    new = passing.join(before.select(*PLACE), PLACE, "left_anti").select(
        F.col("comment_id").cast("string").cast("binary").alias("key"), "value", "headers", *PLACE, F.lit(run).cast("long").alias("run"))
    _, published = tables.write(PUBLISHED, new)
    _, dead = tables.write(DEAD, letters.where("reason is not null").select(*DEAD.names))
    tables.commit({PUBLISHED: (set(), published), DEAD: (tables.parts(DEAD), dead)})
