"""Routines that process a single batch, shard or byte range inside a Spark task."""
