"""Readers, writers and persisted state. Paths may be on any file system that Spark supports."""
