"""Readers and writers. All paths are passed as arguments and may be on any file system that Spark can access."""
