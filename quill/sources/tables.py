"""Reading the project's tables from a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def path_exists(spark: SparkSession, path: str, with_data: bool = False) -> bool:
    """Whether ``path`` exists on its file system (with ``with_data``: holds
    at least one data file, not only metadata)."""
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return False
    if not with_data:
        return True
    return any(not st.getPath().getName().startswith(("_", ".")) for st in fs.listStatus(hpath))


def version_path(store: str, version: int) -> str:
    return os.path.join(store, f"version={version}")


def newest_version(spark: SparkSession, store: str, complete: bool = True) -> int:
    """Number of the newest ``version=N`` table in ``store``, by default among
    the completely written ones; 0 if there is none."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(os.path.join(store, "version=*", "_SUCCESS" if complete else ""))
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
    folders = [st.getPath().getParent() if complete else st.getPath() for st in found or ()]
    return max((int(folder.getName().partition("=")[2]) for folder in folders), default=0)


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def use_utc(spark: SparkSession) -> None:
    """Times in the tables are UTC instants and every report is defined on
    UTC dates and hours, so jobs evaluate dates, hours and ISO text in UTC
    whatever zone the session was started with."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


# Tables that grow with the data and feed CPU-heavy work (text cleaning,
# payload parsing, embeddings).
GROWING_TABLES = frozenset({"comments", "raw_messages", "change_events", "results_feed", "documents"})


def spread(df: DataFrame) -> DataFrame:
    """Splits a scan that arrived in fewer partitions than the cluster has
    cores (a table written as one large row group, say) across all cores.
    A scan that already has enough splits, as any large table does, is left
    alone.  Filters and column pruning still reach the scan."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


# For rows that take about a kilobyte each in memory once they are embedded.
EMBEDDED_ROWS = 50_000


def in_small_parts(df: DataFrame, most: int | None = None) -> DataFrame:
    """Splits a table so that no partition has more than about ``most`` rows.
    Splits of a scan follow its size on disk, which says little where each row
    then becomes a vector that is kept and read many times; and where files have
    large row groups, some splits hold many rows and others none."""
    most = most or EMBEDDED_ROWS
    held = df.groupBy(F.spark_partition_id()).agg(F.count("*").alias("rows")) \
        .agg(F.count("*").alias("parts"), F.sum("rows").alias("total"), F.max("rows").alias("largest")).first()
    if (held.largest or 0) <= most:
        return df
    return df.repartition(max(held.parts, -(-held.total // most)))


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of ``<root>/<name>.parquet``.  Column pruning and filter
    pushdown reach the scan through Catalyst, so callers just select."""
    use_utc(spark)
    df = spark.read.parquet(table_path(root, name))
    return spread(df) if name in GROWING_TABLES else df


def stream_table(spark: SparkSession, root: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The same table as a streaming file source, so stream jobs can run over
    the folder a producer appends files to."""
    use_utc(spark)
    path = table_path(root, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if os.path.isdir(path):
        source = path
    else:
        # A single file: stream the folder, admitting only that file.
        source = os.path.dirname(path) or "."
        reader = reader.option("pathGlobFilter", os.path.basename(path))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)
