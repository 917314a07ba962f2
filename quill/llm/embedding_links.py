"""Near-duplicate vectors by cosine, found with one small-world graph per shard.

Equal vectors are taken together first.  Each shard's graph is built once, and
each pair of shards is then searched: the vectors of one query the graph of the
other.  A link holds for both ends, so every vector is compared with every
shard.  A search audits itself: some of its queries are compared with all
vectors, and beams are widened until enough of the true links are found.
Searches return one row per linked vector, never single links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quill.llm.batches import flat, list_array
from quill.llm.components import connected_components
from quill.llm.small_world import SEEN_CELLS, SmallWorld, layer_sizes, links_in
from quill.llm.tables import stored

SHARD_ROWS = 50_000  # distinct vectors in a shard
FEWEST_SHARDS = 4
BREADTH = 16  # of a beam at first
AUDITED = 256  # queries of a search that are compared with all vectors
RECALL = 0.98  # share of the true links that an audit asks for
ROUNDING = 1e-4  # single precision may be this far off


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: finite components, not all zero."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~odd & F.exists(vector, lambda x: x != 0), F.lit(False))


def directions(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled ** 2).sum(axis=1, keepdims=True))


def matrix(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy().astype(np.float64).reshape(len(lists), -1)


def build_graph(table: pa.Table) -> pa.Table:
    """Adds to each vector of a shard its place and its neighbours, those of
    the lowest layer first."""
    table = table.sort_by([("lot", "ascending"), ("id", "ascending")])
    world = SmallWorld.build(directions(matrix(table["vector"])).astype(np.float32))
    links = [[layer[i] for layer in world.layers if i < len(layer)] for i in range(len(table))]
    return (table.drop_columns("lot").append_column("place", pa.array(np.arange(len(table)), pa.int32()))
            .append_column("links", list_array([np.concatenate(x) for x in links], pa.int32())))


def read_graph(table: pa.Table) -> tuple[np.ndarray, SmallWorld]:
    """The directions of a shard's vectors, by place, and their graph."""
    exact = directions(matrix(table["vector"]))
    links, bounds = flat(table["links"].combine_chunks())
    layers, start = [], bounds[:-1]
    for layer, size in enumerate(layer_sizes(len(table))):
        layers.append(links[start[:size, None] + np.arange(links_in(layer))])
        start = start[:size] + links_in(layer)
    return exact, SmallWorld(exact.astype(np.float32), layers)


def links_found(queries: np.ndarray, exact: np.ndarray, world: SmallWorld, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of a query and a vector, in bounded portions.  The beams are as
    wide as an audit of some queries asks for."""
    audited = np.unique(np.linspace(0, len(queries) - 1, AUDITED).astype(np.int64))
    true = np.count_nonzero(queries[audited] @ exact.T >= cosine)
    breadth, rows = BREADTH, audited
    step = max(1, SEEN_CELLS // len(exact))

    def search(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at, found = world.search(queries[rows].astype(np.float32), breadth, cosine - ROUNDING)
        at = rows[at]
        sure = np.einsum("ij,ij->i", queries[at], exact[found]) >= cosine
        return at[sure], found[sure]

    while len(search(audited)[0]) < RECALL * true and breadth < len(exact):
        breadth *= 2
    for start in range(0, len(queries), step):
        yield search(np.arange(start, min(start + step, len(queries))))


def unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Joins the trees of linked nodes; ``root`` names each node's smallest."""
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        if np.array_equal(low, high):
            return root
        np.minimum.at(root, high, low)
        while not np.array_equal(root, root[root]):
            root = root[root]


def link_shards(table: pa.Table, cosine: float) -> pa.Table:
    """Lets the vectors of one shard query the graph of another, or their own.
    Per linked vector of both: how many others it is linked with, copies
    included, and the smallest id reached."""
    table = table.sort_by("place")
    graph, queries = table.filter(~pc.field("asks")), table.filter(pc.field("asks"))
    if not len(graph) or not len(queries):
        return pa.table({"id": table["id"][:0], "others": pa.array([], pa.int64()), "low": table["id"][:0]})
    exact, world = read_graph(graph)
    own = table["graph"][0].as_py() == table["query"][0].as_py()
    # Nodes are numbered by id, so the smallest number is the smallest id.
    ids = pa.concat_arrays([x for side in (graph, queries) for x in side["id"].chunks])
    nodes, number = np.unique(ids.to_numpy(zero_copy_only=False), return_inverse=True)
    graph_node, query_node = number[:len(graph)], number[len(graph):]
    graph_copies, query_copies = graph["copies"].to_numpy(), queries["copies"].to_numpy()
    others, root = np.zeros(len(nodes), np.int64), np.arange(len(nodes))
    for at, found in links_found(directions(matrix(queries["vector"])), exact, world, cosine):
        if own:  # each pair once
            at, found = at[at > found], found[at > found]
        np.add.at(others, query_node[at], graph_copies[found])
        np.add.at(others, graph_node[found], query_copies[at])
        root = unite(root, query_node[at], graph_node[found])
    some = np.flatnonzero(others)
    return pa.table({"id": nodes[some], "others": others[some], "low": nodes[root[some]]})


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.95, vec_id: str = "vec_id", vector: str = "embedding",
                           shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Per row its id, ``n_links``, the number of other vectors with a cosine
    of at least ``cosine``, ``component_id``, the smallest id that links lead
    to, itself included, and ``kept``, whether that is its own.

    Vectors that are null, empty or zero, or hold null or non-finite
    components, link with nothing, nor do rows with a null id or vectors of
    different lengths.  Repeated rows are vectors like any other; links of rows
    that share an id add up.  Other columns are ignored.
    """
    rows = vectors.select(F.col(vec_id).alias("id"), F.col(vector).alias("vector"))
    distinct = stored(rows.where(usable(F.col("vector")) & F.col("id").isNotNull()).groupBy("vector").agg(
        F.min("id").alias("id"), F.count("*").alias("copies")), "distinct-vectors")
    shards = max(FEWEST_SHARDS, -(-distinct.count() // shard_rows))
    dealt = distinct.select("id", "copies", "vector", F.size("vector").alias("width"), F.xxhash64("id", "vector").alias("lot"))
    dealt = dealt.withColumn("shard", F.pmod(F.hash("lot"), F.lit(shards)))
    kind = rows.schema["vector"].dataType.simpleString()
    key = rows.schema["id"].dataType.simpleString()
    graphs = stored(dealt.groupBy("width", "shard").applyInArrow(
        build_graph, f"id {key}, copies long, vector {kind}, width int, shard int, place int, links array<int>"), "graphs")
    every = F.sequence(F.lit(0), F.lit(shards - 1))
    asked = graphs.select("*", F.lit(False).alias("asks"), F.col("shard").alias("graph"),
                          F.explode(F.filter(every, lambda i: i >= F.col("shard"))).alias("query"))
    asking = graphs.withColumn("links", F.array().cast("array<int>")).select(
        "*", F.lit(True).alias("asks"), F.explode(F.filter(every, lambda i: i <= F.col("shard"))).alias("graph"),
        F.col("shard").alias("query"))
    found = stored(asked.unionByName(asking).groupBy("width", "graph", "query").applyInArrow(
        lambda table: link_shards(table, cosine), f"id {key}, others long, low {key}"), "linked-vectors")
    others = found.groupBy("id").agg(F.sum("others").alias("others"))
    components = connected_components(found.select(F.col("id").alias("a"), F.col("low").alias("b")))
    groups = (distinct.join(others, "id", "left").join(components, F.col("id") == F.col("node"), "left")
              .select("vector", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
                      F.coalesce("component", "id").alias("component_id")))
    linked = F.col("id").isNotNull() & F.col("n_links").isNotNull()
    return rows.join(groups, "vector", "left").select(
        F.col("id").alias(vec_id), F.when(linked, F.col("n_links")).otherwise(0).cast("long").alias("n_links"),
        F.when(linked, F.col("component_id")).otherwise(F.col("id")).alias("component_id")).withColumn(
        "kept", F.col(vec_id).eqNullSafe(F.col("component_id")))
