"""The results lake as a stored table that is updated partition by partition.

Results are partitioned by processing date and language.  A second table tells
in which partition each key is, by ranges of comment ids, so an upsert finds the
old row of a key that was processed again on another day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quill.operators.results import KEY
from quill.sources.versions import Table, VersionedTables, distinct_values

RESULTS = Table("results", "comment_id long, model_version string, sentiment double, toxicity double, "
                "embedding array<float>, processed_at timestamp, dt date, language string", ("dt", "language"))
PLACES = Table("places", "comment_id long, model_version string, part string, id_range long", ("id_range",))
RANGE = 1_000_000  # comment ids
LATEST = ("processed_at", "toxicity", "sentiment", "embedding", "dt", "language")


def id_range(comment_id: str = "comment_id") -> Column:
    return F.floor(F.col(comment_id) / RANGE).cast("long")


def upsert_lake(tables: VersionedTables, incoming: DataFrame, table: Table = RESULTS, order: tuple[str, ...] = LATEST) -> None:
    """Applies rows with ``dt`` and ``language`` to a stored lake.  Per comment
    and model version the row that is greatest in ``order`` stays, by default the
    latest result by the same rules as in ``upsert_results``.  Only partitions
    that hold one of these keys, before or after, are written again; a batch
    applied twice changes nothing."""
    incoming = incoming.persist()
    keys = incoming.select(*KEY).distinct()
    ranges = {str(r) for r in distinct_values(incoming, id_range())}
    places = tables.read(PLACES, ranges)
    held = places.join(keys, list(KEY), "left_semi")
    touched = distinct_values(held, F.col("part")) | distinct_values(incoming, table.part())
    values = [c for c in table.names if c not in KEY]
    latest = (tables.read(table, touched).unionByName(incoming.select(*table.names)).groupBy(*KEY)
              .agg(F.max_by(F.struct(*values), F.struct(*order)).alias("r")).select(*KEY, "r.*"))
    ordered = latest.repartitionByRange("dt", "language", "comment_id").sortWithinPartitions("dt", "language", "comment_id")
    stored, written = tables.write(table, ordered)
    now = stored.select(*KEY, table.part().alias("part")).join(keys, list(KEY), "left_semi")
    rest = places.join(keys, list(KEY), "left_anti").select(*KEY, "part")
    _, placed = tables.write(PLACES, rest.unionByName(now).withColumn("id_range", id_range()))
    tables.commit({table: (touched, written), PLACES: (ranges, placed)})
    incoming.unpersist()
