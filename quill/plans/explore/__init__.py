"""Exploration of what users write: embedding clusters and near copies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quill.functions import text as T
from quill.operators.clean import cleaned_source_comments
from quill.session import ensure_checkpoint_dir
from quill.sources.tables import in_small_parts, read_table
