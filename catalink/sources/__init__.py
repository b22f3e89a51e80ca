"""Readers and writers: feed tables, delivered files, catalog snapshots."""
