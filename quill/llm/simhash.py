"""Near-duplicate documents by SimHash fingerprints.

Two fingerprints that differ in at most k bits agree on at least ``blocks - k``
of any ``blocks`` blocks they are cut into.  So each distinct fingerprint is
filed under every choice of ``blocks - k`` blocks, only fingerprints filed
together are compared, and each comparison verifies the Hamming distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quill.llm.batches import slices
from quill.llm.components import connected_components
from quill.session import ensure_checkpoint_dir

SEED = 42
BITS = 64
EXTRA_BLOCKS = 3  # blocks that must agree beyond the bits that may differ
BUCKET_PART = 20_000  # fingerprints of one bucket that a task compares with as many others
PACK_ROWS = 50_000  # filed fingerprints handed to one call
FEW = 8  # buckets up to this size are compared by shifting whole columns
TEXT_PART = 1 << 20
SPACE = regex.compile(rb"[\x20\x09-\x0D]")


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """A bit is 1 if it is set in over half of the hashes of the text's word
    shingles, repeats included.  ASCII letters are lower-cased.  A text with
    fewer words is one shingle; one without words has fingerprint 0."""
    data = (text or "").encode().lower()
    ones, count, tail, start = np.zeros(BITS, np.int64), 0, [], 0
    while start < len(data):
        cut = SPACE.search(data, min(len(data), start + TEXT_PART))
        stop = cut.start() if cut else len(data)
        words = tail + data[start:stop].split()
        start = stop + 1
        if len(words) < shingle and start < len(data):
            tail = words
            continue
        tail = words[len(words) - shingle + 1:] if shingle > 1 else []
        if len(words) < shingle:
            if not words or count:
                break
            shingle = len(words)
        ends = list(accumulate(len(w) + 1 for w in words))
        joined = b" ".join(words)
        digest = xxhash.xxh64_intdigest
        hashes = np.array([digest(joined[a:b - 1], SEED) for a, b in zip([0, *ends], ends[shingle - 1:])], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
        count += len(hashes)
    return int.from_bytes(np.packbits(2 * ones > count).tobytes(), "big")


def with_fingerprints(docs: DataFrame, text: str = "text", output: str = "fingerprint", shingle: int = 3) -> DataFrame:
    """Adds each whole text's fingerprint as a (signed) long.  An existing
    column named ``output`` is replaced."""
    docs = docs.drop(output)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                prints = np.array([fingerprint(t, shingle) for t in part[text].to_pylist()], np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(prints)], [*part.schema.names, output])

    return docs.mapInArrow(run, docs.select("*", F.lit(0).cast("long").alias(output)).schema)


def _close(one: np.ndarray, other: np.ndarray, bits: int) -> np.ndarray:
    return np.bitwise_count((one ^ other).view(np.uint64)) <= bits  # of signed numbers it would count the magnitude


def _bucket_links(prints: np.ndarray, bits: int) -> list[tuple[int, int]]:
    """Links that connect what is connected inside one bucket, one per
    fingerprint at most: each search step only looks at fingerprints that no
    earlier step has reached."""
    left, links = np.unique(prints), []
    while len(left) > 1:
        root, left = left[0], left[1:]
        front = [root]
        while front and len(left):
            near = _close(left, front.pop(), bits)
            if near.any():
                found = left[near]
                left = left[~near]
                links += [(int(x), int(root)) for x in found]
                front += list(found)
    return links


def _pack_links(table: pa.Table, bits: int) -> pa.Table:
    keys = table["bucket"].to_numpy()
    prints = table["fingerprint"].to_numpy()
    order = np.argsort(keys, kind="stable")
    keys, prints = keys[order], prints[order]
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    sizes = np.diff(np.r_[starts, len(keys)])
    rows = np.repeat(sizes, sizes)
    links = []
    small = np.flatnonzero((rows > 1) & (rows <= FEW))
    for shift in range(1, FEW):
        at = small[small + shift < len(keys)]
        at = at[keys[at] == keys[at + shift]]
        at = at[_close(prints[at], prints[at + shift], bits)]
        links.append(np.stack([prints[at], prints[at + shift]], axis=1))
    for start, size in zip(starts[sizes > FEW], sizes[sizes > FEW]):
        links.append(np.array(_bucket_links(prints[start:start + size], bits), np.int64).reshape(-1, 2))
    found = np.concatenate(links)
    found = np.unique(found[found[:, 0] != found[:, 1]], axis=0)
    return pa.table({"a": found[:, 0], "b": found[:, 1]})


def close_links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links (``a``, ``b``) between the distinct values of column
    ``fingerprint`` that connect exactly those which chains of distances up to
    ``max_bits`` connect.

    A bucket beyond ``BUCKET_PART`` fingerprints is cut into parts, and each
    pair of parts is compared on its own, so no task holds a whole bucket.
    """
    blocks = max_bits + EXTRA_BLOCKS
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    masks = [sum(((1 << edges[i + 1]) - (1 << edges[i])) for i in some)
             for some in combinations(range(blocks), blocks - max_bits)]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m).cast("long")))
                     for i, m in enumerate(signed)])
    filed = prints.select("fingerprint", F.explode(keys).alias("key"))
    sizes = filed.groupBy("key").count().where("count > 1")
    parts = F.ceil(F.col("count") / BUCKET_PART).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    tiled = (filed.join(sizes, "key").withColumn("parts", parts)
             .withColumn("own", own)
             .select("fingerprint", "key", "own", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
             .select("fingerprint", F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("bucket")))
    packs = max(1, prints.count() * len(masks) // PACK_ROWS)
    return (tiled.groupBy(F.pmod("bucket", F.lit(packs)).alias("pack"))
            .applyInArrow(lambda table: _pack_links(table, max_bits), "a long, b long").distinct())


def duplicate_groups(prints: DataFrame, doc_id: str = "doc_id", max_bits: int = 3) -> DataFrame:
    """For each distinct ``fingerprint``: ``component_id``, the smallest
    document id among all fingerprints reachable from it, and
    ``component_rows``, how many equal rows that document has in the table."""
    firsts = (prints.groupBy("fingerprint", F.col(doc_id).alias("id")).count()
              .groupBy("fingerprint").agg(F.min(F.struct(F.col("id").isNull().alias("none"), "id", "fingerprint", "count")).alias("first"))
              .checkpoint())
    components = connected_components(close_links(firsts.select("fingerprint"), max_bits))
    joined = firsts.join(components, firsts.fingerprint == components.node, "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("root"))
    roots = joined.groupBy("root").agg(F.min("first").alias("lowest"))
    return joined.join(roots, "root").select(
        "fingerprint", F.col("lowest.id").alias("component_id"),
        F.col("lowest.fingerprint").alias("component_fingerprint"), F.col("lowest.count").alias("component_rows"))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """One row per document: its id, ``fingerprint`` and ``component_id``, the
    smallest id it is linked with, itself included.

    Null and wordless texts have fingerprint 0 and link like any other.  Rows
    with a null id take part; their group's smallest known id is used.  Other
    columns are ignored; an empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    prints = with_fingerprints(docs.select(doc_id, text), text, shingle=shingle).drop(text).checkpoint()
    groups = duplicate_groups(prints, doc_id, max_bits)
    return prints.join(groups, "fingerprint").select(doc_id, "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                         shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """Keeps the row with the smallest id of each group of near duplicates,
    with the columns of ``docs``.  Of fully repeated ids and texts one row
    stays."""
    ensure_checkpoint_dir(docs.sparkSession)
    columns = docs.columns
    keyed = docs.select(F.struct("*").alias("row"), F.col(doc_id).alias("id"), F.col(text).alias("text"))
    prints = with_fingerprints(keyed.select("id", "text"), shingle=shingle).drop("text").checkpoint()
    groups = duplicate_groups(prints, "id", max_bits).where("fingerprint = component_fingerprint")
    kept = (with_fingerprints(keyed, shingle=shingle)
            .join(groups.select("fingerprint", "component_id", "component_rows"), "fingerprint")
            .where(F.col("id").eqNullSafe(F.col("component_id"))))
    single = kept.where("component_rows = 1").select("row")
    repeated = kept.where("component_rows > 1").dropDuplicates(["fingerprint"]).select("row")
    return single.unionByName(repeated).select(*[F.col("row")[c].alias(c) for c in columns])
