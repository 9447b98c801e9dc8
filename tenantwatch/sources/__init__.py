"""Readers and writers: raw tables, feeds, layers and the catalog."""
