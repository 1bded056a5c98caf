"""Readers and writers: typed table scans, CSV, JSON feeds, HTML pages, sessions."""
