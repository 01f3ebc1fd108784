"""Sources and sinks: Parquet tables, versioned outputs, CSV, JDBC, workbooks."""
