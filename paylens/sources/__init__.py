"""Sources and sinks: typed table reads, JDBC, CSV, snapshot tables."""
