"""The bronze, silver and gold tables, and the full refresh that builds them."""
