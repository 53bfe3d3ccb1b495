"""Warehouse maintenance: catalog registration, compaction and customer data erasure."""
