"""Deterministic train/holdout split."""

# Hold out 20% of files by path hash, so each file stays in the same split as the library grows.
HELD_OUT_EXPR = "crc32(file_path) % 5 = 0 AS held_out"
