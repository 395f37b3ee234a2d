"""Readers and writers: declared-schema scans, log ingestion, the registry store."""
