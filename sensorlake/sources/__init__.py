"""Readers and writers. A location is any path or URI accessible with Spark's Hadoop config."""
