"""Readers and writers: landed tables, rating files, nested payloads and
per-station files."""
