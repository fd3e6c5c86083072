"""Structured Streaming jobs. Each run processes the available data, stops, and can be resumed.

No job sets a watermark, so late messages are never dropped. Each module pairs functions that accept
any stream with jobs that run them on a dataset from a data folder.
"""
