"""Data I/O: feed schemas, CSV files, warehouse tables and scratch space."""
