"""Column expressions shared by the jobs: money, time, keys and text."""
