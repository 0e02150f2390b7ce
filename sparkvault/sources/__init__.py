"""Sources and sinks: staging tables, feed files and the table store."""
