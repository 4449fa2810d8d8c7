"""Readers for logs, shards and the catalog, and writers for tables and named results."""
