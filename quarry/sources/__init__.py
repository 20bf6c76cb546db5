"""Readers and writers: schema-checked table scans and format conversion."""
