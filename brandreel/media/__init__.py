"""Helpers for processing binary media content inside Spark tasks."""
