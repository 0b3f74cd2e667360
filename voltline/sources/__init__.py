"""Sources and sinks: API fetch, JSON landing and scans, catalog tables and views."""
