"""Sources and sinks: raw CSV landing, staged tables, clustered layout, set publishing."""
