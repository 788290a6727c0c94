"""Read-only copies of both systems, bucketed or partitioned to reduce shuffles and scans in reports."""
