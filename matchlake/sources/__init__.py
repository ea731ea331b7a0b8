"""Readers and landing jobs for the raw feeds: files, catalog tables, documents, JDBC."""
