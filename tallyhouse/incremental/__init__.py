"""Incremental table updates from new batches of data, without a full refresh."""
