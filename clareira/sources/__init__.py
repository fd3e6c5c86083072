"""Readers and writers: input datasets, CSV folders, web pages, databases, topics and tables."""
