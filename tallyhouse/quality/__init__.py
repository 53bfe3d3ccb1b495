"""Data quality checks, audits of rows dropped during cleaning, and fault injection to test both."""
