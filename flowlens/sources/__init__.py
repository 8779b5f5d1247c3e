"""Sources and sinks: stored tables, text exports, flow records, telemetry, Parquet and TSV writers."""
