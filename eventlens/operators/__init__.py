"""DataFrame -> DataFrame operators: windows, rankings, running scans, joins,
lateness, sequence patterns, routing and partitioning."""
