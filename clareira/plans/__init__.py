"""Batch jobs: each reads datasets from a data directory, applies operators and returns a DataFrame.

Jobs that write output take ``out``, a directory or a :class:`~clareira.workspace.Workspace`, and
return the data read back from that location.
"""
