"""Incremental jobs that process only newly arrived files."""
