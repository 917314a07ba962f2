"""Shards of near equal size by histogram sort.

Documents are ordered by a 128-bit key, the hashes of text and id.  Each round
counts the exact bytes below candidate boundaries over the whole table and
brings the candidates closer, until every boundary is near enough to its
target; then the documents move once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quill.session import ensure_checkpoint_dir

HALF, WORD = 1 << 63, 1 << 64
PROBES = 12  # new candidates per boundary and round
BUCKET_BYTES = 256 << 20  # of a shard, ordered by one task


def _key(doc_id: str, text: str) -> Column:
    return F.struct(F.xxhash64(text).alias("a"), F.xxhash64(doc_id).alias("b"))


def _below(key: Column, boundaries: list[int]) -> Column:
    """How many of the sorted boundaries are at or below the key."""
    if not boundaries:
        return F.lit(0)
    pairs = F.array(*[F.struct(F.lit(x // WORD - HALF).alias("a"), F.lit(x % WORD - HALF).alias("b"))
                      for x in boundaries])
    return F.size(F.filter(pairs, lambda pair: pair <= key))


def find_boundaries(sizes: DataFrame, shards: int, tolerance: float) -> list[int]:
    """Keys that cut ``sizes`` (columns ``key``, ``size``) into shards whose
    bytes differ from the mean by about ``tolerance`` of it, or by the one row
    that stands at a boundary.  Only counts of the candidate intervals, at most
    ``shards`` times ``PROBES``, come to this process.
    """
    total = sizes.agg(F.sum("size")).first()[0] or 0
    targets = [total * i // shards for i in range(1, shards)]
    slack = tolerance * total / shards
    # For each boundary: (key, bytes below it) on either side of the target.
    sides = [((0, 0), (WORD * WORD - 1, total)) for _ in targets]
    settled: dict[int, int] = {}
    while len(settled) < len(targets):
        open_ = [i for i in range(len(targets)) if i not in settled]
        probes = sorted({low[0] + (high[0] - low[0]) * j // (PROBES + 1)
                         for low, high in (sides[i] for i in open_) for j in range(PROBES + 2)})
        counts = {r[0]: (r[1], r[2]) for r in
                  sizes.groupBy(_below(F.col("key"), probes)).agg(F.sum("size"), F.count("*")).collect()}
        below, passed = [], 0
        for i in range(len(probes)):
            passed += counts.get(i, (0, 0))[0]
            below.append(passed)
        for i in open_:
            at = max(j for j in range(len(probes)) if below[j] <= targets[i])
            after = min(at + 1, len(probes) - 1)
            low, high = (probes[at], below[at]), (probes[after], below[after])
            nearest = min(low, high, key=lambda side: abs(side[1] - targets[i]))
            rows_between = counts.get(at + 1, (0, 0))[1]
            if abs(nearest[1] - targets[i]) <= slack or rows_between <= 1 or high[0] - low[0] <= 1:
                settled[i] = nearest[0]
            sides[i] = (low, high)
    return [settled[i] for i in range(len(targets))]


def shard_documents(docs: DataFrame, shards: int = 16, doc_id: str = "doc_id", text: str = "text",
                    tolerance: float = 0.001) -> DataFrame:
    """Adds ``size`` (UTF-8 bytes of the text plus one), ``shard`` and ``slot``
    (gapless from 0 in each shard); existing columns of those names are replaced.

    Equal texts stand together, so a group of copies is in one shard unless a
    boundary has to cut it.  Nulls are keys like any other.  Rows equal in id
    and text can't be told apart and share a shard.  An empty table stays empty.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    size = F.coalesce(F.octet_length(F.col(text)), F.lit(0)).cast("long") + 1
    sizes = docs.select(_key(doc_id, text).alias("key"), size.alias("size")).checkpoint()
    total = sizes.agg(F.sum("size")).first()[0] or 0
    boundaries = find_boundaries(sizes, shards, tolerance)
    buckets = max(1, total // shards // BUCKET_BYTES)

    def placed(key: Column) -> tuple[Column, Column]:
        return _below(key, boundaries), F.pmod(key["b"], F.lit(buckets))

    shard, bucket = placed(F.col("key"))
    starts = sizes.groupBy(shard.alias("shard"), bucket.alias("bucket")).count().selectExpr(
        "shard", "bucket",
        "sum(count) over (partition by shard order by bucket) - count as before")
    rest = [c for c in docs.columns if c not in ("size", "shard", "slot")]
    shard, bucket = placed(_key(doc_id, text))
    rows = docs.select(F.struct(*rest).alias("row"), _key(doc_id, text).alias("key"), size.alias("size"),
                       shard.alias("shard"), bucket.alias("bucket"))
    ranked = rows.selectExpr("*", "row_number() over (partition by shard, bucket order by key) - 1 as place")
    return ranked.join(starts, ["shard", "bucket"]).select(
        *[F.col("row")[c].alias(c) for c in rest], "size", "shard", (F.col("before") + F.col("place")).alias("slot"))
