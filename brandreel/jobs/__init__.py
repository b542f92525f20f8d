"""Batch jobs that write tables or files. Each is safe to interrupt at any point and rerun."""
