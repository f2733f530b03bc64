"""Source tables, the raw layer, layer sinks and readers for JDBC, CSV and XLSX."""
