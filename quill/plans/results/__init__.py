"""Jobs over model results: the lake, the serving table and result reports."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from quill.operators.clean import cleaned_source_comments
from quill.operators.lake import RESULTS, upsert_lake
from quill.session import scratch_path
from quill.sources.tables import read_table
from quill.sources.versions import VersionedTables

TIER_AS_OF = "2026-03-01"
DRIFT_BASELINE = "v1.0.0"
DRIFT_CANDIDATE = "v1.1.0"
