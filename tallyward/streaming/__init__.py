"""Structured Streaming jobs over the source folders.

Rows can arrive months late and duplicates arbitrarily far apart, and no row may be lost or double-counted. These
streams therefore have no watermark: state is retained indefinitely in RocksDB and checkpointed next to the output.
"""
