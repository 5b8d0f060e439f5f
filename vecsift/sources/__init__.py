"""Table schemas, ordered scans, sinks and file listings."""
