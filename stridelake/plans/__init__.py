"""Multi-step jobs that write tables: imports, merges and the dashboard refresh."""
