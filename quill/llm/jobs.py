"""Jobs over the ``documents``, ``benchmark`` and ``conversations`` tables.

Each takes the session and the folder that holds the tables as Parquet.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quill.llm import (bpe, decontaminate, embedding_links, line_templates, lloyd, phrase_dedup, quality, sentence_spans, sharding,
                       simhash, surrogates, token_pairs)
from quill.llm.tables import stored
from quill.sources.tables import table_path

RANK_FILE = "byte_bpe_50k.tiktoken"
BYTE_LEVEL_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(root, "documents"))


def rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def sha256(value: Column) -> Column:
    return F.sha2(value, 256)


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Encodes every text, decodes the ids again and gives the digests of both,
    so that a change of tokenizer or runtime shows as a changed row."""
    tokens = bpe.encode(documents(spark, root).select("doc_id", "text"), rank_file()).drop("text")
    digests = tokens.select("doc_id", "token_ids", F.size("token_ids").cast("long").alias("n_tokens"),
                            sha256(F.concat_ws(" ", F.col("token_ids").cast("array<string>"))).alias("ids_sha256"))
    return bpe.decode(digests, rank_file()).select("doc_id", "n_tokens", "ids_sha256",
                                                   sha256(F.col("decoded")).alias("decoded_sha256"))


def tokenizer_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of the byte-level and the piece tokenizer correspond in
    each text, to carry token labels or scores from one to the other."""
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (BYTE_LEVEL_FILE, PIECE_FILE)]
    found = token_pairs.align_tokenizers(documents(spark, root).select("doc_id", "text"), *files)
    digest = F.when(F.col("groups") == "", "").otherwise(sha256(F.col("groups")))
    return found.select("doc_id", *token_pairs.COUNTS, digest.alias("groups_sha256"))


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Forty clusters of the embeddings, with how tight each one is and a
    digest of its centroid."""
    vectors = spark.read.parquet(table_path(root, "embeddings")).select("vec_id", "embedding")
    found, centroids = lloyd.cluster_vectors(vectors, clusters=40, rounds=5)
    found = stored(found, "clusters")
    tightness = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    inertia = found.agg(F.sum("distance")).first()[0]
    components = F.sort_array(F.collect_list(F.struct("column", "value"))).getField("value").cast("array<string>")
    digests = centroids.groupBy("cluster").agg(sha256(F.array_join(components, ",")).alias("centroid_sha256"))
    return found.join(F.broadcast(tightness.join(digests, "cluster")), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", F.lit(inertia).cast("long").alias("inertia"), "centroid_sha256")


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Groups of embeddings with cosines of 0.95 or more; one of each is kept."""
    vectors = spark.read.parquet(table_path(root, "embeddings")).select("vec_id", "embedding")
    return embedding_links.near_duplicate_vectors(vectors, cosine=0.95)


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups documents whose fingerprints of three-word shingles are linked
    by distances of up to three bits."""
    found = simhash.near_duplicates(documents(spark, root), shingle=3, max_bits=3)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def training_shards(spark: SparkSession, root: str) -> DataFrame:
    """Deals all documents into sixteen shards of near equal bytes."""
    docs = documents(spark, root).select("doc_id", "text")
    checked = docs.withColumn("text_crc32", F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")))
    return sharding.shard_documents(checked, shards=16).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def without_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the runs of sentences that an earlier one has."""
    return sentence_spans.drop_repeated_passages(documents(spark, root).select("doc_id", "text"))


def without_template_lines(spark: SparkSession, root: str) -> DataFrame:
    """Documents without boilerplate lines that recur across the corpus."""
    return line_templates.drop_template_lines(documents(spark, root).select("doc_id", "text"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics per document, and whether it is kept."""
    measured = quality.with_statistics(documents(spark, root).select("doc_id", "text", "lang", "source")).drop("text")
    return quality.judge(stored(measured, "text-statistics")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")


def repeated_bytes_removed(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without strings of 100 bytes that stand
    earlier in the corpus."""
    cut = phrase_dedup.remove_repeated_bytes(documents(spark, root), window=100)
    return cut.select("doc_id", (F.length("kept") + F.col("n_removed")).alias("n_bytes"), "n_removed", "n_spans",
                      sha256(F.col("kept")).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of documents and the benchmark items that they contain."""
    items = decontaminate.split_items(spark.read.parquet(table_path(root, "benchmark")))
    found = decontaminate.find_leaks(documents(spark, root).select("doc_id", "text"), items)
    return found.select("doc_id", F.explode("leaks").alias("leak")).select(
        "doc_id", F.col("leak.item").cast("long").alias("item_id"), "leak.score",
        F.col("leak.question").alias("question_overlap"), F.col("leak.answer").alias("answer_overlap"))


def without_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Documents with personal data replaced by surrogates.  The key comes from
    ``SURROGATE_KEY``; whoever knows it could test guesses of real values.
    Without one, a random key is drawn and forgotten, and further runs give other
    surrogates."""
    key = os.environ.get("SURROGATE_KEY", "").encode() or secrets.token_bytes(32)
    return surrogates.replace_personal_data(documents(spark, root).select("doc_id", "text"), key)
