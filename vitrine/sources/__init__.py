"""Sources and sinks: Parquet and JDBC tables, REST replies, versioned snapshots."""
