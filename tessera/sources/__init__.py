"""Readers of the catalog tables and of a file-per-blob payload store."""
