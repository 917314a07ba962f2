"""Structured Streaming jobs.  Topics are folders of Parquet files with
Kafka's column names; each batch is written under ``batch_id=N`` with
overwrite, so replaying a batch after a failure replaces its own output
instead of adding to it.  The same jobs run on Kafka by swapping the
source and sink formats."""
