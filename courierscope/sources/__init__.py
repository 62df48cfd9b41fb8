"""Readers and writers: stored tables, CSV exports, JSON documents, the order topic."""
