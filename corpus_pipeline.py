"""The documents table made ready for training, stage by stage.

Each stage is written as Parquet and read again as the next one's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quill.llm import bpe, decontaminate, jobs, line_templates, quality, simhash
from quill.llm.tables import stored
from quill.sources.tables import table_path


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that fail the base rules or are outliers of their group."""
    measured = stored(quality.with_statistics(docs), "measured-texts")
    return quality.judge(measured).where("kept").select(*docs.columns)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes recurring template lines out of the texts."""
    return line_templates.drop_template_lines(docs).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle=3, max_bits=3)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that contain a benchmark item."""
    items = decontaminate.split_items(spark.read.parquet(table_path(sf_dir, "benchmark")))
    return decontaminate.find_leaks(docs, items).where("size(leaks) = 0").select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Gives the token ids of each text, and digests of the text and of what the
    ids decode to; they are equal unless encoding lost something."""
    tokens = bpe.encode(docs.withColumn("text_sha256", jobs.sha256(F.coalesce("text", F.lit("")))), jobs.rank_file())
    decoded = bpe.decode(tokens.drop("text").withColumn("copy", F.col("token_ids")), jobs.rank_file(), ids="copy")
    return decoded.withColumn("decoded_sha256", jobs.sha256(F.col("decoded"))).drop("decoded")


STAGES = [
    ("quality rules", keep_good_texts),
    ("line dedup", drop_boilerplate_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("tokenizing", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = jobs.documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
