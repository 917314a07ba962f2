"""quill: comment analytics on Spark.

Extract user comments incrementally, validate and normalize them, route them by
size, score them for sentiment, toxicity and an embedding, keep results in an
idempotent Parquet lake, and report on pipeline health.  Every operator is a
function from DataFrame (or Column) to DataFrame, so batch jobs and Structured
Streaming queries share the same transforms.
"""

__version__ = "0.1.0"
