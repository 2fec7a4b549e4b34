"""Sources and sinks: tables, CSV files, raw snapshots, stage logs and scratch space."""
