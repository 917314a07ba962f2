"""k-means whose distances and centroids are split by columns.

Vectors are cut into blocks of columns.  Every block adds its exact part of
each distance, the parts are summed per vector, and the nearest centroid wins.
The new centroids are then averaged column by column, so no task needs whole
vectors or whole centroids.  All numbers are whole, so the result does not
depend on how the work is divided.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quill.llm.batches import flat, list_array
from quill.llm.tables import stored
from quill.session import ensure_checkpoint_dir

BLOCK = 16  # columns
PART_CELLS = 1 << 17  # distances a task holds at once for a block
LARGEST = 1 << 27  # squared distances between smaller components fit 64 bits


def whole_numbers(vector: Column, scale: int) -> Column:
    """Each component times ``scale``, rounded down and held to +-2**27."""
    return F.transform(vector, lambda x: F.floor(F.greatest(F.least(x.cast("double") * scale, F.lit(float(LARGEST))),
                                                            F.lit(-float(LARGEST)))).cast("int"))


def usable(vector: Column, width: int) -> Column:
    """Whether a vector has ``width`` components, all of them finite."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce((F.size(vector) == width) & ~odd, F.lit(False))


def column_blocks(vectors: DataFrame, width: int, clusters: int) -> DataFrame:
    """From ``id`` and ``values``: one row per ``part`` of the vectors and
    ``block`` of columns, with the values as a matrix.  The ids go with block 0."""
    rows = max(1, PART_CELLS // clusters)
    schema = T.StructType([T.StructField("part", T.LongType()), T.StructField("block", T.IntegerType()),
                           T.StructField("ids", T.ArrayType(vectors.schema["id"].dataType)),
                           T.StructField("matrix", T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                some = batch.slice(start, rows)
                values = some["values"].flatten().to_numpy().reshape(-1, width)
                cuts = [values[:, i:i + BLOCK] for i in range(0, width, BLOCK)]
                ids = pa.array([some["id"].to_pylist()] + [[]] * (len(cuts) - 1), pa.list_(some["id"].type))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part] * len(cuts)), pa.array(range(len(cuts)), pa.int32()), ids,
                     pa.array([np.ascontiguousarray(x).tobytes() for x in cuts], pa.binary())], schema.names)
                part += 1

    return vectors.select("id", "values").mapInArrow(run, schema)


def partial_distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each block's share of the squared distances to its slice of the centroids."""
    for batch in batches:
        slices, bounds = flat(batch["slice"])
        for i in range(batch.num_rows):
            wide = batch["columns"][i].as_py()
            centroids = slices[bounds[i]:bounds[i + 1]].reshape(-1, wide)
            values = np.frombuffer(batch["matrix"][i].as_buffer(), np.int32).reshape(-1, wide).astype(np.int64)
            shares = (values ** 2).sum(1)[:, None] - 2 * (values @ centroids.T) + (centroids ** 2).sum(1)
            yield pa.RecordBatch.from_arrays([batch["part"].slice(i, 1), batch["ids"].slice(i, 1), pa.array([shares.tobytes()])],
                                             ["part", "ids", "shares"])


def nearest(table: pa.Table) -> pa.Table:
    """Adds up the shares of one part of the vectors and takes the smallest
    distance, the first one if several are equal."""
    ids = pa.concat_arrays([x.flatten() for x in table["ids"].chunks])
    total = sum(np.frombuffer(x.as_buffer(), np.int64) for x in table["shares"]).reshape(len(ids), -1)
    clusters = total.argmin(axis=1)
    distances = total[np.arange(len(total)), clusters]
    return pa.table({"part": table["part"][:1], "ids": pa.ListArray.from_arrays([0, len(ids)], ids),
                     "clusters": list_array([clusters], pa.int32()), "distances": list_array([distances], pa.int64())})


def assign(blocks: DataFrame, centroids: DataFrame) -> DataFrame:
    """Per part of the vectors: their ids, nearest clusters and distances.
    ``centroids`` has ``clusters`` x columns rows, a size set by the caller."""
    ordered = F.sort_array(F.collect_list(F.struct("cluster", "column", "value")))
    slices = centroids.groupBy(F.floor(F.col("column") / BLOCK).cast("int").alias("block")).agg(
        ordered.getField("value").alias("slice"), F.countDistinct("column").cast("int").alias("columns"))
    ids = blocks.schema["ids"].dataType.simpleString()
    shares = blocks.join(F.broadcast(slices), "block").select("part", "ids", "matrix", "slice", "columns").mapInArrow(
        partial_distances, f"part long, ids {ids}, shares binary")
    return shares.groupBy("part").applyInArrow(nearest, f"part long, ids {ids}, clusters array<int>, distances array<long>")


def column_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum and number of values per cluster and column of each matrix."""
    for batch in batches:
        clusters, bounds = flat(batch["clusters"])
        for i in range(batch.num_rows):
            own = clusters[bounds[i]:bounds[i + 1]]
            values = np.frombuffer(batch["matrix"][i].as_buffer(), np.int32).reshape(len(own), -1)
            found, at, sizes = np.unique(own, return_inverse=True, return_counts=True)
            sums = np.zeros((len(found), values.shape[1]), np.int64)
            np.add.at(sums, at, values)
            columns = np.arange(values.shape[1]) + batch["block"][i].as_py() * BLOCK
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(found, len(columns)), pa.int32()), pa.array(np.tile(columns, len(found)), pa.int32()),
                 pa.array(sums.ravel()), pa.array(np.repeat(sizes, len(columns)), pa.int64())],
                ["cluster", "column", "total", "rows"])


def averaged(blocks: DataFrame, assigned: DataFrame, centroids: DataFrame) -> DataFrame:
    """Centroids at the mean of their vectors, rounded down; empty ones stay."""
    sums = blocks.join(assigned.select("part", "clusters"), "part").select("block", "matrix", "clusters").mapInArrow(
        column_sums, "cluster int, column int, total long, rows long")
    sums = sums.groupBy("cluster", "column").agg(F.sum("total").alias("total"), F.sum("rows").alias("rows"))
    mean = F.expr("(total - pmod(total, rows)) div rows")
    return centroids.join(sums, ["cluster", "column"], "left").select(
        "cluster", "column", F.coalesce(mean, F.col("value")).alias("value"))


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> DataFrame:
    """The vectors whose ids have the smallest hashes, numbered in that order."""
    order = [F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256).asc_nulls_last(), "values"]
    chosen = vectors.orderBy(*order).limit(clusters).agg(F.collect_list("values").alias("chosen"))
    return chosen.select(F.posexplode("chosen").alias("cluster", "values")).select(
        "cluster", F.posexplode("values").alias("column", "value")).withColumn("value", F.col("value").cast("long"))


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, seed: int = 2, width: int = 64, scale: int = 256,
                    vec_id: str = "vec_id", vector: str = "embedding") -> tuple[DataFrame, DataFrame]:
    """Clusters vectors by Lloyd's method.  Returns their ``cluster`` and squared
    ``distance`` by id, and the centroids as ``cluster``, ``column``, ``value``.

    Components become whole numbers, ``scale`` to the unit.  Vectors that are
    null, have another width, or hold null or non-finite components are left
    out.  Repeated rows all count; a null id can only start a centroid when
    there are too few others.  With fewer vectors than ``clusters`` there are
    fewer clusters, and none for an empty table.  Other columns are ignored.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    kept = vectors.where(usable(F.col(vector), width)).select(
        F.col(vec_id).alias("id"), whole_numbers(F.col(vector), scale).alias("values"))
    blocks = stored(column_blocks(kept, width, clusters), "column-blocks")
    centroids = first_centroids(kept, clusters, seed).checkpoint()
    for _ in range(rounds):
        centroids = averaged(blocks, assign(blocks, centroids), centroids).checkpoint()
    pairs = F.explode(F.arrays_zip("ids", "clusters", "distances")).alias("x")
    found = assign(blocks, centroids).select(pairs).select(
        F.col("x.ids").alias(vec_id), F.col("x.clusters").alias("cluster"), F.col("x.distances").alias("distance"))
    return found, centroids
