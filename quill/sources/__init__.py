"""Sources and sinks: Parquet tables, message topics, JDBC databases."""
