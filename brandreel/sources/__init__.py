"""Data sources and sinks: media folders, exported tables and the warehouse."""
