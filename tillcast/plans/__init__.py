"""End-to-end batch jobs and the table-level query catalogue."""
