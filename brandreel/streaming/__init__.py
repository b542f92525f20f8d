"""Structured Streaming jobs. Each returns its started query.

`interval` is the trigger interval; with None, a query processes the available data and stops. No
query uses a watermark, since files must be included no matter how late they are reported.
"""
